"""Quality rules for documents: repetition within a text, and lines that a host repeats across documents.

Menus, notices and other boilerplate recur in many different documents of a
host.  Lines are normalised and hashed, the documents that hold them are counted
per host, and lines above the limit don't count as a document's own text.  What
is left with too little of its own is rejected.

A document that was copied a thousand times must not pass for boilerplate.  So lines
that many texts of a host share are only candidates, and the rest of each text tells
whether the texts differ.  Texts whose rests have one of their smallest hashes of word
triples in common are copies of each other, edited or not, and count as one.  Texts whose
rest is an eighth or less of what they share are near copies too, which comparing whole
documents finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import shared_dir

SPACES = " \t\n\x0b\f\r"
#: A line is boilerplate when more different documents of one host than this hold it.
LINE_LIMIT = 10
#: Smallest hashes of word triples that tell a text's copies.
MARKS = 3
#: Share of a line's documents that may be copies edited beyond recognition.
EDITED = 0.2
#: Groups of copies that one text gives, if each copy has another of its lines edited.
SPLIT = 8
#: Texts with more of their own, for each character that they share, are less than 0.8 similar.
REST = 1 / 8
#: Texts of fewer words have the places of their words packed into 16 bits.
PACKED = 1 << 16
#: A document is rejected when boilerplate makes up more of its characters than this.
DEPLETED = 0.8


def line_key(line: Column) -> Column:
    """Hash of a line without case, outer spaces and the values of its numbers."""
    return F.xxhash64(F.btrim(F.regexp_replace(F.lower(line), "[0-9]+", "0"), F.lit(SPACES)))


def _measure(documents: DataFrame, host: str) -> DataFrame:
    """One narrow row per document with its own measures and its lines."""
    text = F.coalesce("text", F.lit(""))
    cut = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.xxhash64(text).alias("copy"), F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))
    cut = cut.withColumn("cut", F.transform("lines", lambda line: F.split(F.btrim(line, F.lit(SPACES)), r"[ \t-\r]+")))
    cut = cut.withColumn("words", F.flatten("cut"))
    # A triple's hash in the high bits and its place in the low ones: sorting brings equal triples together.
    # The places of long texts would leave too few bits for the hash, so these sort pairs of both.
    triples = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> {})"
    triple = "xxhash64(w, get(words, i + 1), get(words, i + 2))"
    packed = cut.withColumns({
        "sorted": F.expr(f"if(size(words) < {PACKED}, sort_array({triples.format(f'{triple} div (4 * {PACKED}L) * {PACKED} + i')}), null)"),
        "long": F.expr(f"if(size(words) < {PACKED}, null, sort_array({triples.format(f'struct({triple} as hash, i as place)')}))")})
    close = packed.withColumn("close", F.expr(
        f"array_compact(transform(sorted, (x, i) -> if(get(sorted, i + 1) - x < {PACKED}, i, null)))")).withColumn("long_close", F.expr(
        "array_compact(transform(long, (x, i) -> if(get(long, i + 1).hash = x.hash, i, null)))"))
    # Close hashes are confirmed on the words themselves.
    pairs = close.withColumn("pairs", F.expr(
        f"coalesce(transform(close, i -> array(int(pmod(sorted[i], {PACKED})), int(pmod(sorted[i + 1], {PACKED})))),"
        " transform(long_close, i -> array(long[i].place, long[i + 1].place)))"))
    places = pairs.withColumn("places", F.expr(
        "array_sort(array_distinct(flatten(filter(pairs, p -> slice(words, p[0] + 1, 3) = slice(words, p[1] + 1, 3)))))"))
    return places.select(
        "doc_id", "key", "copy", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(places, named_struct('last', -3, 'n', 0L),"
               " (a, x) -> named_struct('last', x, 'n', a.n + least(3, x - a.last)), a -> a.n)").alias("n_repeat_words"),
        F.zip_with("lines", F.expr(
            "transform(cut, words -> slice(sort_array(transform(slice(words, 1, greatest(size(words) - 2, 1)), (w, i) ->"
            f" xxhash64(w, get(words, i + 1), get(words, i + 2)))), 1, {MARKS}))"),
            lambda line, marks: F.struct(line_key(line).alias("line"), F.length(line).alias("size"), marks.alias("marks"))).alias("lines"))


def _common_lines(measured: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines (host, line) that more than LINE_LIMIT different documents of a host hold."""
    held = measured.select("host", "copy", F.explode("lines.line").alias("line")).distinct()
    shared = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LINE_LIMIT).drop("n")
    found = lines.join(shared, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("shared"))
    rest = F.filter("lines", lambda line: ~F.array_contains("shared", line.line))
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + line.size)
    told = measured.join(found, "row").select("host", "copy", "shared", "lines", rest.alias("rest")).select(
        "host", "copy", "shared", F.when(size("rest") > REST * (size("lines") - size("rest")), F.slice(F.array_sort(F.flatten("rest.marks")), 1, MARKS)).alias("marks"))
    told = told.dropDuplicates(["host", "copy"])
    # Each text goes by the first text that has a mark in common with it; those without a rest go by one name.
    marked = told.select("host", "copy", F.explode("marks").alias("mark"))
    first = marked.groupBy("host", "mark").agg(F.min("copy").alias("first"))
    group = marked.join(first, ["host", "mark"]).groupBy("host", "copy").agg(F.min("first").alias("group"))
    counted = told.select("host", "copy", F.explode("shared").alias("line")).join(group, ["host", "copy"], "left").groupBy("host", "line", "group").agg(
        F.count(F.lit(1)).alias("n"))
    copied, single = F.count_if(F.col("n") > 1), F.count_if(F.col("n") == 1)
    different = F.greatest(copied - SPLIT, F.lit(0)) + F.greatest(single - EDITED * F.sum(F.when(F.col("group").isNull(), 1).otherwise(F.col("n"))), F.lit(0))
    return counted.groupBy("host", "line").agg(different.alias("different")).filter(
        F.col("different") > LINE_LIMIT * (1 - EDITED)).select("host", "line")


def judge_quality(documents: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its measures and whether to keep it.

    doc_id, key (equal rows share it), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in triples that occur again), base_failed (under 50 words,
    or over half of them repeated), common_chars (of lines that the host repeats),
    common_lines (their keys) and kept.  Null texts are empty and fail; null hosts
    are one host.
    """
    shared_dir(documents.sparkSession)
    # The texts are read once; all that follows works on hashes.
    measured = _measure(documents, host).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    lines = measured.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.line", "at.size")
    common = _common_lines(measured, lines)
    lost = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("size").alias("common_chars"), F.collect_set("line").alias("common_lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line.size)
    return (measured.withColumn("chars", total).drop("lines", "copy", "host").join(lost, "row", "left")
            .withColumn("common_chars", F.coalesce("common_chars", F.lit(0)))
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("common_chars") <= DEPLETED * F.col("chars")))
            .drop("row", "chars"))


def clean_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without the lines that their host repeats; columns stay as they are.

    `n_chars`, where there is one, follows the new text.
    """
    verdicts = judge_quality(documents, host).filter("kept").select("key", "common_lines").dropDuplicates(["key"])
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common_lines", line_key(line))), "\n")
    joined = documents.withColumn("key", F.xxhash64("doc_id", "text")).join(verdicts.withColumnRenamed("key", "kept_key"), F.col("key") == F.col("kept_key"))
    text = F.when(F.col("common_lines").isNull(), F.col("text")).otherwise(own)
    return joined.withColumn("text", text).select(
        *[F.length("text").cast(f.dataType).alias("n_chars") if f.name == "n_chars" else F.col(f.name) for f in documents.schema])
