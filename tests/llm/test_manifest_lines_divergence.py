"""Manifests, shared lines and source distances against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parley.llm import divergence, lines, manifest, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, place string, keep string"
LONG = "\n".join(f"line number {i % 700} of a long text" for i in range(3000))
TEXTS = [None, "", "\n", "Shared line here\nown line of one\nShared line here", " shared LINE here \t\nshort\nshort", LONG, LONG + "\nmore",
         "Ünïcode line ß\nshared line here", "ÜNÏCODE line ß", "tenletters", "TENLETTERS\r\n\n", "nineletts\nnineletts", "nineletts"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % 13, text, ["a", "b", None, ""][i % 4], ["en", None, "", "de"][i // 4 % 4], i if i % 3 else None, "x", "y") for i, text in enumerate(TEXTS)]
    # A repeated row, two texts with one id, and rows without one.
    rows += [rows[3], (rows[3][0], "Shared line here\nanother text", "a", "en", 1, "x", "y"), (None, "shared line here\nonly without an id", "a", "en", 1, "x", "y"),
             (None, "only without an id", "a", "fr", 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings from below."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                paths[i].append(nodes[place ^ 1])
        nodes, at = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = defaultdict(list)
    for r in rows:
        parts[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, digest("".join(told(r[f]) for f in FIELDS)), r["doc_id"]))
    langs = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(parts[lang], key=lambda x: x[:3])]) for lang in langs]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return Counter((str(key), leaf, subroot, root, digest("".join(path + up)))
                   for lang, (subroot, paths), up in zip(langs, trees, above) for (_, _, leaf, key), path in zip(sorted(parts[lang], key=lambda x: x[:3]), paths))


def test_proofs_equal_those_of_a_plain_tree(documents, stored):
    for frame, step in [(documents, 8), (stored, 3)]:
        got = manifest.prove(frame, FIELDS, step=step).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn(
            "digest", manifest.path_digest(F.col("path"))).collect()
        assert Counter((str(r.doc_id), r.leaf, r.subroot, r.root, r.digest) for r in got) == plain_manifest(frame.collect())
        assert all(r.folded == r.root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark, stored):
    changed = stored.withColumn("now", manifest.leaf(*[F.concat("text", F.lit("!")) if f == "text" else F.col(f) for f in FIELDS]))
    proofs = manifest.prove(changed, FIELDS, carry=["now"])
    assert proofs.filter(manifest.fold(F.col("now"), F.col("path")) == F.col("root")).filter("leaf <> now").count() == 0
    assert manifest.prove(stored.limit(0), FIELDS).count() == 0


def plain_lines(rows):
    ascii_lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    keys = lambda text: [ascii_lower(line.strip(" \t\n\x0b\f\r")) for line in (text or "").split("\n")]
    rank = lambda i: (i is None, i or 0)
    holders = defaultdict(set)
    for r in rows:
        for key in keys(r["text"]):
            holders[key].add(rank(r["doc_id"]))
    found = []
    for r in rows:
        kept = [line for line, key in zip((r["text"] or "").split("\n"), keys(r["text"])) if len(key) < 10 or min(holders[key]) == rank(r["doc_id"])]
        found.append((str(r["doc_id"]), len((r["text"] or "").split("\n")) - len(kept), "\n".join(kept)))
    return Counter(found)


def test_shared_lines_stay_in_the_first_document(spark, documents, stored):
    for frame in (documents, stored, stored.limit(0)):
        got = lines.drop_repeated_lines(frame)
        assert got.columns == [*frame.columns, "n_dropped"]
        assert Counter((str(r.doc_id), r.n_dropped, r.text or "") for r in got.collect()) == plain_lines(frame.collect())


def test_a_line_that_fills_many_ranges_has_one_first_document(spark):
    text = F.concat(F.lit("a line that all documents hold\n"), F.lit("own line number "), F.col("doc_id").cast("string"))
    frame = spark.range(5, 4005).select(F.col("id").alias("doc_id"), text.alias("text")).repartition(8)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = lines.drop_repeated_lines(frame).filter("n_dropped = 0").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [r.doc_id for r in got] == [5]


def test_bitmaps_reach_as_far_as_lines_go(spark):
    texts = ["\n".join(f"numbered line {i}" for i in range(n)) for n in (9, 17)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame).collect()}
    assert got == {0: texts[0], 1: "\n".join(texts[1].split("\n")[9:])}


def plain_divergence(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r["lang"] or "", r["source"] or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        every = sum((c for (of, _), c in counts.items() if of == lang), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        shares, q = {s: share(c) for (of, s), c in counts.items() if of == lang}, share(every)
        for s, p in shares.items():
            pair = [(-sum(f(p[t], o[t]) for t in kept), name.encode()) for name, o in shares.items() if name != s]
            term = [(-f(p[t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_distances_equal_sums_over_all_terms(documents, stored):
    rows = stored.unionByName(documents.select(stored.columns))
    for frame, most in ((rows, 50), (documents, 500_000), (documents.limit(0), 50)):
        got = [tuple(r) for r in divergence.source_divergence(frame, most).select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(got) == len(set(got)) and set(got) == plain_divergence(frame.collect())


def test_queries_cover_every_document(spark, sf0001, stored):
    got = queries.repeated_lines(spark, sf0001).collect()
    assert Counter((str(r.doc_id), r.n_dropped, r.kept_sha256) for r in got) == Counter(
        (i, n, digest(text)) for i, n, text in plain_lines(stored.collect()).elements())
    assert queries.source_divergence(spark, sf0001).columns == ["lang", "source", "part", "item", "value", "rank"]
