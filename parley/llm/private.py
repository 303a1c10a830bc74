"""Personal data and credentials in texts, found by patterns and by weak supervision.

Mail addresses, IP addresses, card and phone numbers follow rules that patterns
and check digits state.  Credentials don't: a key is a run of letters and digits
like any other identifier.  Several weak labelers vote on such runs (patterns, a
list of known prefixes, words before the run) and may abstain.  Expectation-
maximisation finds out from their agreement how far to trust each, without
labelled data, and gives every run a probability.  On these a span classifier is
trained that also judges runs on which all labelers abstain.

Detection works on one row at a time; only counts are shuffled for training.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Possessive repeats can't overflow the stack on long runs, and a run that can't
#: begin a match is tried once, not from each of its characters.
PATTERNS: dict[str, str] = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = "secret"
KINDS = [*PATTERNS, SECRET]

#: Runs of twelve or more characters with a letter and a digit.
_RUN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+"
_SPANS = "array<struct<start:int,end:int,found:string,before:string>>"
_PREFIXES = "^(AKIA|ASIA|AIza|ghp_|gho_|ghs_|glpat-|xox[abp]-|sk-|sk_live_|pk_live_|eyJ|npm_)"
_CUE = "(?i)(password|passwd|pwd|token|secret|api.?key|credential|authorization|bearer)[^A-Za-z0-9]*$"
_NAME = "(?i)(id|ref|version|model|serial|isbn|order|commit|file|page)[^A-Za-z0-9]*$"


#: Long arrays are folded in parts of so many elements, since each step of a fold copies what it has so far.
PART = 64


def _parts(array: Column) -> Column:
    """An array cut into arrays of PART elements."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(array) - 1) / PART).cast("int")), lambda i: F.slice(array, i * PART + 1, PART))


def _before(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What all numbers before each one come to, from 0 on."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(add(F.element_at(done, -1), n).cast("int"))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: (start, end, found, before), in characters."""
    parts = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    step = lambda done, pair: F.struct(
        (done["end"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"),
        F.concat(done["spans"], F.array(F.struct(
            (done["end"] + F.length(pair["gap"])).alias("start"), (done["end"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"),
            pair["found"].alias("found"), F.right(pair["gap"], F.lit(24)).alias("before")))).alias("spans"))
    none = F.array().cast(_SPANS)
    pairs = lambda p: F.zip_with(F.slice(p["gaps"], 1, F.size(p["found"])), p["found"], lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    size = lambda part: F.aggregate(part, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["found"]))
    place = lambda part, begin: F.aggregate(part, F.struct(begin.alias("end"), none.alias("spans")), step, lambda done: done["spans"])
    placed = lambda pairs: _with(_parts(pairs), lambda cut: F.flatten(F.zip_with(
        cut, F.slice(_before(F.transform(cut, size), lambda a, b: a + b), 1, F.size(cut)), place)))
    return F.when(text.rlike(pattern), _with(parts, lambda p: _with(pairs(p), placed))).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double."""
    digit = lambda char, i: F.when(i % 2 == 0, char.cast("int")).otherwise((char.cast("int") * 2) % 10 + F.floor(char.cast("int") / 5).cast("int"))
    chars = F.split(F.reverse(_digits(found)), "(?!^)(?=.)")
    return F.aggregate(F.transform(chars, digit), F.lit(0), lambda a, b: (a + b).cast("int")) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    size = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: (F.length(F.regexp_replace(p, "^0+", "")) < 4) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when((size >= 14) & (size <= 19), _luhn(found)).otherwise(False)
    return (size >= 10) & (size <= 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid spans of one of the PATTERNS; a match that fails is dropped without another try inside it."""
    spans = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
    # Most texts have no @ at all, which is found out faster than by the pattern.
    return F.when(text.contains("@"), spans).otherwise(F.array().cast(_SPANS)) if kind == "email" else spans


def _votes(run: Column) -> list[Column]:
    """What each labeler says of a run: 1 credential, 0 something else, null nothing."""
    token, before = run["found"], run["before"]
    return [
        F.when(token.rlike(r"^([0-9a-f]{16,}|[0-9A-F]{16,})$"), 1),
        F.when(token.rlike("[a-z]") & token.rlike("[A-Z]") & token.rlike("[0-9].*[0-9]") & ~token.rlike("[/-]"), 1).when(token.rlike("[/-].*[/-]"), 0),
        F.when(token.rlike(_PREFIXES), 1),
        F.when(before.rlike(_CUE), 1).when(before.rlike(_NAME), 0),
        F.when(token.rlike("^[A-Za-z]+[-_/]?[0-9]{1,4}$") | token.rlike("^[0-9]{1,4}[-_/]?[A-Za-z]+$"), 0),
    ]


def _features(run: Column) -> Column:
    """What the classifier sees of a run; it doesn't see the votes."""
    token, before = run["found"], run["before"]
    size, digits = F.length(token), F.length(_digits(token))
    has = lambda pattern: F.when(token.rlike(pattern), "1").otherwise("0")
    return F.array(
        F.concat(F.lit("length "), F.least(F.floor(size / 4), F.lit(12)).cast("string")),
        F.concat(F.lit("digits "), F.floor(8 * digits / size).cast("string")),
        F.concat(F.lit("letters "), has("[a-z]"), has("[A-Z]"), has("[g-zG-Z]")),
        F.concat(F.lit("marks "), has("_"), has("/"), has("-"), has(r"\+")),
        F.concat(F.lit("changes "), F.least(F.size(F.split(token, "[0-9]+")), F.lit(8)).cast("string")),
        F.concat(F.lit("before "), F.when(before.rlike("[=:\"']\\s*$"), "mark").when(before.rlike(r"\s$"), "space").otherwise("other")))


@dataclass
class SpanModel:
    """Log odds of a credential: the prior and what each feature adds.  No features: nothing was learned."""

    prior: float
    odds: dict[str, float]

    def accepts(self, run: Column) -> Column:
        if not self.odds:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for pair in self.odds.items() for x in pair])
        score = F.aggregate(_features(run), F.lit(self.prior), lambda sum_, name: sum_ + F.coalesce(F.try_element_at(table, name), F.lit(0.0)))
        return score > 0


def train(documents: DataFrame, rounds: int = 8) -> SpanModel:
    """Learn from all runs in the documents what a credential looks like.

    Only counts leave the executors: first one per combination of votes (at most
    3**5), then one per feature value.
    """
    runs = documents.select(F.explode(_matches(F.coalesce("text", F.lit("")), _RUN)).alias("run")).select(
        _features(F.col("run")).alias("features"), *[v.alias(f"vote{k}") for k, v in enumerate(_votes(F.col("run")))])
    votes = [c for c in runs.columns if c != "features"]
    counts = runs.groupBy("features", *votes).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    patterns = counts.groupBy(*votes).agg(F.sum("n").alias("n")).coalesce(1).checkpoint()

    agree = sum((F.coalesce(F.col(v), F.lit(0.5)) - 0.5 for v in votes), F.lit(0.0))
    probability = 1 / (1 + F.exp(-3 * agree))  # to begin with, the majority
    for _ in range(rounds):
        # How often each labeler gives each vote on credentials and on the rest.
        sums = {}
        for side, weight in (("yes", probability), ("no", 1 - probability)):
            sums[side] = F.sum(F.col("n") * weight)
            for vote in votes:
                for value in (0, 1):
                    sums[f"{side} {vote} {value}"] = F.sum(F.when(F.col(vote) == value, F.col("n") * weight).otherwise(0.0))
        found = patterns.agg(*[column.alias(name) for name, column in sums.items()]).first()
        if not found["yes"]:
            return SpanModel(0.0, {})
        rate = lambda side, vote, value: (found[f"{side} {vote} {value}"] + 0.1) / (found[side] + 1)
        odds = F.lit(math.log((found["yes"] + 1) / (found["no"] + 1)))
        for vote in votes:
            weigh = {value: math.log(rate("yes", vote, value) / rate("no", vote, value)) for value in (0, 1)}
            odds = odds + F.when(F.col(vote) == 1, weigh[1]).when(F.col(vote) == 0, weigh[0]).otherwise(0.0)
        probability = 1 / (1 + F.exp(-odds))

    labelled = counts.withColumn("p", probability)
    yes, no = labelled.agg(F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p")))).first()
    values = labelled.select(F.explode("features").alias("name"), "n", "p").groupBy("name").agg(
        F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect()
    return SpanModel(math.log((yes + 1) / (no + 1)),
                     {r["name"]: math.log((r["yes"] + 0.5) / (yes + 1) * (no + 1) / (r["no"] + 0.5)) for r in values})


def find_private(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add `private`, an array of (start, place, end, kind) sorted by start, to rows with a `text`.

    `place` is the kind's place in KINDS, which orders spans that begin together.
    Start and end count characters.  Null and empty texts have none.  Without a
    model, one is trained on the same documents.  A `private` column is replaced.
    """
    model = model or train(documents)
    text = F.coalesce("text", F.lit(""))
    span = lambda kind: lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("place"), m["end"], F.lit(kind).alias("kind"))
    found = [F.transform(pattern_spans(text, kind), span(kind)) for kind in PATTERNS]
    found.append(F.transform(F.filter(_matches(text, _RUN), model.accepts), span(SECRET)))
    return documents.withColumn("private", F.array_sort(F.concat(*found)))


def redact(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Put the kind in angle brackets where a span was; of spans that overlap, the first one's kind stands for all.

    The columns stay as they are; `n_chars`, where there is one, follows the new text.
    """
    def cut(part: Column, begin: Column, passage: Column) -> Column:
        """The passage of the text from `begin` on without the spans of a part."""
        step = lambda done, s: F.when(s["start"] < done["upto"], F.struct(F.greatest(done["upto"], s["end"]).alias("upto"), done["text"].alias("text"))).otherwise(
            F.struct(s["end"].alias("upto"), F.concat(
                done["text"], passage.substr(done["upto"] - begin + 1, s["start"] - done["upto"]), F.lit("<"), s["kind"], F.lit(">")).alias("text")))
        return F.aggregate(part, F.struct(begin.alias("upto"), F.lit("").alias("text")), step, lambda done: done["text"])

    last = lambda part: F.array_max(F.transform(part, lambda s: s["end"]))

    def clean(part: Column, begin: Column) -> Column:
        passage = F.col("text").substr(begin + 1, F.greatest(last(part) - begin, F.lit(0)))
        return _with(passage, lambda passage: cut(part, begin, passage))

    def joined(parts: Column) -> Column:
        return _with(_before(F.transform(parts, last), F.greatest), lambda begins: F.concat(
            F.array_join(F.zip_with(parts, F.slice(begins, 1, F.size(parts)), clean), ""),
            F.col("text").substr(F.element_at(begins, -1) + 1, F.length("text"))))

    text = _with(_parts(F.col("private")), joined)
    found = find_private(documents, model).withColumn("text", F.when(F.size("private") > 0, text).otherwise(F.col("text")))
    return found.select(*[F.length("text").cast(f.dataType).alias("n_chars") if f.name == "n_chars" else F.col(f.name) for f in documents.schema])


def digest_private(documents: DataFrame) -> DataFrame:
    """One row per document: counts of the pattern kinds, a digest of their spans, and all spans as text."""
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_private(documents).select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(told(F.filter("private", lambda s: s["kind"] != SECRET)).cast("binary"), 256).alias("base_sha256"),
        told(F.col("private")).alias("spans"))
