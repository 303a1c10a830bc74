"""How much the vocabularies of sources differ, within each language.

Every task counts terms in memory; when its block is full, it passes the counts on as
a run in the order of its terms and starts anew.  Runs are dealt out by hash, Spark
merges those of a shard in order, and equal terms are added up as they stream by.

The distance of two sources is a sum over all terms of the language.  Most terms are missing
in most sources, and there all have their source's least share.  So each pair starts
from the sum that it would have with no terms at all, and only the terms that one of
the two has correct it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.words import text_bytes, word_spans
from parley.session import run_dir

#: Counts of terms that a task holds before it passes them on, and sums of pairs.
HELD = 500_000
#: A language's terms occur in so many of its documents.
LEAST_DOCUMENTS = 10
#: Shares are counted in billionths, with so many occurrences added to every term.
SCALE, ADDED = 1_000_000_000, 2
TOP_TERMS = 10

#: Terms are runs of A-Z, a-z and all that isn't ASCII; other bytes become spaces.
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))
KEYS = ["term", "lang", "source"]
_RUNS = "term string, lang string, source string, n long, docs long"


def _count_batch(batch: pa.RecordBatch) -> pa.Table:
    """How often each source of a batch has each term, and in how many documents, sorted by term; an empty term counts the documents."""
    data, bounds = text_bytes(batch.column(2))
    data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    starts, ends, before = word_spans(data, bounds)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 32])]).dictionary_encode()
    terms = pa.concat_arrays([pa.array([""], pa.large_string()), words.dictionary])
    order = pc.sort_indices(terms)
    terms, rank = terms.take(order), np.argsort(order.to_numpy())
    group = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
    names = pa.table({"lang": batch.column(0), "source": batch.column(1)}).group_by(["lang", "source"]).aggregate([]).to_pylist()
    number = {(name["lang"], name["source"]): i for i, name in enumerate(names)}
    of = np.array([number[g["lang"], g["source"]] for g in group.to_pylist()], np.int64)

    document = np.repeat(np.arange(len(batch)), np.diff(before))
    seen, n = np.unique(document * len(terms) + rank[words.indices.to_numpy() + 1], return_counts=True)
    document, term = np.divmod(seen, len(terms))
    # One more for each document: the empty term, which doesn't count as an occurrence.
    document, term = np.append(document, np.arange(len(batch))), np.append(term, np.zeros(len(batch), np.int64))
    seen, place, docs = np.unique(term * len(names) + of[document], return_inverse=True, return_counts=True)
    total = np.bincount(place, np.append(n, np.zeros(len(batch))), len(seen)).astype(np.int64)
    term, of = np.divmod(seen, len(names))
    name = lambda key: pa.array([x[key] for x in names], pa.string()).take(pa.array(of))
    return pa.table({"term": terms.take(pa.array(term)).cast(pa.string()), "lang": name("lang"), "source": name("source"), "n": total, "docs": docs})


def _block_postings(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Term counts of blocks of documents, each a run in the order of its terms."""
    block: list[pa.Table] = []

    def added() -> pa.Table:
        if len(block) == 1:
            return block[0]
        sums = pa.concat_tables(block).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")]).sort_by([(key, "ascending") for key in KEYS])
        return sums.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])

    for batch in batches:
        if len(batch):
            block.append(_count_batch(batch))
        if sum(map(len, block)) > 2 * most:
            block = [added()]
            if len(block[0]) > most:
                yield from block.pop().to_batches()
    if block:
        yield from added().to_batches()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up neighbouring rows of the same term, language and source as the merged runs of a shard stream by."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        if not len(rows):
            continue
        new = np.zeros(len(rows), bool)
        new[0] = True
        for name in KEYS:
            column = rows[name].chunk(0)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(new)
        summed = rows.select(KEYS).take(pa.array(first))
        for name in ("n", "docs"):
            summed = summed.append_column(name, pa.array(np.add.reduceat(rows[name].to_numpy(), first)))
        *_, last = summed.slice(len(summed) - 1).to_batches()
        yield from summed.slice(0, len(summed) - 1).to_batches()
    if last is not None:
        yield last


def count_terms(documents: DataFrame, most: int = HELD) -> DataFrame:
    """One row for each kept term of a language: lang, term, n and postings (source, n).

    The empty term of each language has a posting for every source, with n = 0.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    runs = documents.select(text("lang"), text("source"), text("text")).mapInArrow(lambda batches: _block_postings(batches, most), _RUNS)
    counted = runs.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_merge, _RUNS)
    return counted.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings")).filter(
        (F.col("docs") >= LEAST_DOCUMENTS) | (F.col("term") == "")).drop("docs")


def _share(n: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + ({SCALE} * cast({n} + {ADDED} as decimal(20,0))) div ({total} + {ADDED} * {terms})")


def _shares(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As `_share`, by long division of three digits at a time, which can't overflow."""
    share, rest = np.zeros(len(n), np.int64), n + ADDED
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return 1 + share


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(least: np.ndarray, totals: np.ndarray, term: np.ndarray, at: np.ndarray, n: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """What the postings (term, source, n), sorted by term, add to a source's distances to all sources of the language.

    Works on about `most` distances at a time.
    """
    share, every = _shares(n, totals[at]), np.arange(len(least))
    size = max(1, most // len(least))
    # Parts end where a term does.
    firsts = np.flatnonzero(np.diff(term, prepend=-1))
    cuts = firsts[np.flatnonzero(np.diff(firsts // size, prepend=-1))]
    for begin, end in zip(cuts, [*cuts[1:], len(term)]):
        row = np.cumsum(np.diff(term[begin:end], prepend=-1) != 0) - 1
        shares = np.tile(least, (row[-1] + 1, 1))
        shares[row, at[begin:end]] = share[begin:end]
        has = np.zeros(shares.shape, bool)
        has[row, at[begin:end]] = True
        for low in range(begin, end, size):
            part = slice(low, min(low + size, end))
            mine, rows = at[part], row[part.start - begin : part.stop - begin]
            more = _distance(share[part, None], shares[rows]) - _distance(least[mine, None], least)
            more[has[rows] & (every > mine[:, None])] = 0  # A pair that both have the term is counted once.
            order = np.argsort(mine, kind="stable")
            first = np.flatnonzero(np.diff(mine[order], prepend=-1))
            yield from zip(mine[order][first].tolist(), np.add.reduceat(more[order], first))


def _pair_corrections(terms: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """What terms add to the distances of sources, over the distances without terms: lang, source, item and more."""
    # A row for each source: fewer than the rows of the result, which has all their pairs.
    rows = sources.select("lang", "source", "least", F.expr(f"total + {ADDED} * terms")).orderBy("lang", "source").collect()
    groups = {lang: tuple(zip(*(r[1:] for r in own))) for lang, own in groupby(rows, key=lambda r: r[0])}

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, one), more in sums.items():
                other = np.flatnonzero(more)
                names = pa.array(groups[lang][0], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(other), pa.string()), names.take(pa.array(np.full(len(other), one))), names.take(pa.array(other)),
                     pa.array(more[other])], names=["lang", "source", "item", "more"])
            sums.clear()

        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                names, least, totals = groups[lang]
                at = pc.index_in(own.column(1).flatten(), pa.array(names, pa.string())).to_numpy()
                term = np.repeat(np.arange(len(own)), pc.list_value_length(own.column(1)).to_numpy())
                for one, more in _corrections(np.array(least), np.array(totals), term, at, own.column(2).flatten().to_numpy(), most):
                    sums[lang, one] = sums.get((lang, one), 0) + more
                    if len(sums) * len(names) > 4 * most:
                        yield from summed()
        yield from summed()

    half = terms.select("lang", "postings.source", "postings.n").mapInArrow(correct, "lang string, source string, item string, more long")
    return half.union(half.select("lang", "item", "source", "more")).groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))


def source_divergence(documents: DataFrame, most: int = HELD) -> DataFrame:
    """Distances of each source to the others of its language, and the terms that mark it most.

    Rows have lang, source, part, item, value and rank.  Part `pair`: the item is another
    source, the value their distance over all terms.  Part `term`: the item is one of the ten terms that the
    source has more of than its language and that add most to their distance.  With shares p and
    q in billionths, a term adds (p - q)^2 / (p + q), rounded down.  Nulls count as empty texts;
    a language without terms has distances of 0, and an empty table gives no rows.
    A task holds about `most` counts at a time.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'divergence')}/terms"
    count_terms(documents, most).write.parquet(path)
    counted = spark.read.parquet(path)
    terms = counted.filter("term <> ''")
    each = counted.select("lang", "term", F.col("n").alias("lang_n"), F.inline("postings"))
    sizes = counted.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("n").alias("lang_total"))
    sources = each.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang").withColumn(
        "least", F.when(F.col("terms") > 0, _share("0L", "total", "greatest(terms, 1)")).otherwise(1))

    other = sources.select("lang", F.col("source").alias("item"), F.col("least").alias("q"))
    pairs = sources.join(other, "lang").filter("source <> item").join(_pair_corrections(terms, sources, most), ["lang", "source", "item"], "left")
    pair = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.expr(
        "terms * ((least - q) * (least - q) div (least + q)) + coalesce(more, 0L)").alias("value"))

    shares = each.filter("term <> '' and n > 0").join(sources, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    term = shares.filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).drop("p", "q")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pair.withColumn("rank", rank).unionByName(term.withColumn("rank", rank).filter(F.col("rank") <= TOP_TERMS))
