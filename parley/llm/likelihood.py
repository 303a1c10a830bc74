"""Probability of texts under a subword model that sums over all segmentations.

The pieces of a public subword vocabulary get unigram scores from the training
documents.  A word's probability is the sum over every way to cut it into pieces,
found by one forward pass over its lattice in log space; a text's is the product
over its words and an end mark.  Since no piece crosses white space, each distinct
word needs one lattice only, however often it occurs.  A plain smoothed word
model is scored beside it for comparison.

Words are counted once over all documents.  The most frequent ones, a table of
bounded size, are looked up where the documents are read; only the rare rest of
each document is joined with the word table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.words import text_bytes
from parley.session import run_dir

#: Words looked up without a join; 100,000 take about 20 MB in each Python worker.
FREQUENT = 100_000
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 300_000
FOLDS, HELD_OUT = 7, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document stays out of training: a seventh does, by a checksum of its id; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def _texts(column: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text, A-Z in lower case; bytes split at ASCII white space only."""
    data, bounds = text_bytes(column)
    data = data.tobytes()
    for begin, end in zip(bounds[:-1], bounds[1:]):
        yield data[begin:end].lower().split()


class Pieces:
    """A subword vocabulary with log10 scores, as a tree of characters."""

    def __init__(self, model: str, counts: dict[int, int], ends: int):
        processor = _processor(model)
        total = sum(counts.values()) + ends + processor.get_piece_size()
        score = lambda n: math.log10((n + 1) / total)
        self.end = score(ends)
        self.tree: dict = {}
        self.bytes = [score(0)] * 256
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = score(counts.get(i, 0))
            elif not processor.is_control(i) and not processor.is_unknown(i):
                node = self.tree
                for char in piece:
                    node = node.setdefault(char, {})
                node[""] = score(counts.get(i, 0))

    def word(self, word: str) -> float:
        """log10 of the summed probability of all segmentations; a character may also be cut into its bytes."""
        text = "▁" + word
        forward = [-math.inf] * (len(text) + 1)
        forward[0] = 0.0
        for i in range(len(text)):
            so_far, node = forward[i], self.tree
            spelled = so_far + sum([self.bytes[b] for b in text[i].encode()])
            forward[i + 1] = _add(forward[i + 1], spelled)
            for j in range(i, len(text)):
                node = node.get(text[j])
                if node is None:
                    break
                if "" in node:
                    forward[j + 1] = _add(forward[j + 1], so_far + node[""])
        return forward[-1]


def _add(a: float, b: float) -> float:
    """log10(10**a + 10**b); what doesn't reach the fifteenth digit is left out."""
    if a < b:
        a, b = b, a
    return a + math.log10(1 + 10 ** (b - a)) if b > a - 15 else a


@lru_cache(maxsize=1)
def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word of the documents: word and n, its count in the training ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained: Counter = Counter()
        other: set[bytes] = set()

        def rows() -> pa.RecordBatch:
            words = list(trained) + list(other - trained.keys())
            n = np.zeros(len(words), np.int64)
            n[: len(trained)] = list(trained.values())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for kept_out, words in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                if kept_out:
                    other.update(words)
                else:
                    trained.update(words)
                if len(trained) + len(other) > GATHERED:
                    yield rows()
                    trained, other = Counter(), set()
        yield rows()

    counts = documents.select(held_out(F.col("doc_id")), "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _count_pieces(words: DataFrame, model: str) -> dict[int, int]:
    """How often each piece occurs in the training words; at most one count for each piece of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        total = np.zeros(processor.get_piece_size(), np.int64)
        for batch in batches:
            ids = processor.encode(batch.column(0).to_pylist(), num_threads=1)
            sizes = [len(x) for x in ids]
            flat = np.fromiter((i for x in ids for i in x), np.int64, sum(sizes))
            total += np.bincount(flat, np.repeat(batch.column(1).to_numpy(), sizes), len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["piece", "n"])

    found = words.filter("n > 0").mapInArrow(count, "piece long, n long")
    return dict(map(tuple, found.groupBy("piece").agg(F.sum("n").alias("n")).collect()))


def score_texts(documents: DataFrame, model: str) -> DataFrame:
    """Score every document: one row each, repeated rows included.

    doc_id, held_out, n_tokens (words and the end mark), n_known (tokens that occur in
    training), train_tokens, base_score (smoothed word model) and score (the subword
    model), both log10 probabilities of the whole text.  Null and empty texts
    consist of the end mark.  `model` is the vocabulary file; every executor needs it.
    The word table is written below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "likelihood")
    count_words(documents).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    ends = documents.filter(~held_out(F.col("doc_id"))).count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = sums[0] + ends, sums[1] + (ends > 0)
    base = lambda n: math.log10((n + 1) / (total + distinct + 1))
    pieces = spark.sparkContext.broadcast(Pieces(model, _count_pieces(words, model), ends))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [pieces.value.word(word) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["word", "n", "score"])

    words.mapInArrow(score, "word string, n long, score double").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    top = scored.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pydict()
    frequent = spark.sparkContext.broadcast(
        {word.encode(): (n > 0, base(n), s) for word, n, s in zip(top["word"], top["n"], top["score"])})
    end = (ends > 0, base(ends), pieces.value.end)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of rare words, and one row for each document with the sums of its frequent words and end mark.

        That row's word is a space and the row's number: no word of a text, and another one for each document.
        """
        known = frequent.value
        for batch in batches:
            rare, sums = [], []
            for row, words in zip(batch.column(0).to_pylist(), _texts(batch.column(2))):
                seen, plain, lattice = end
                for word, n in Counter(words).items():
                    if found := known.get(word):
                        seen, plain, lattice = seen + n * found[0], plain + n * found[1], lattice + n * found[2]
                    else:
                        rare.append((row, word, n))
                sums.append((row, b" %d" % row, len(words) + 1, int(seen), plain, lattice))
            for rows in filter(None, (rare, sums)):
                columns = [pa.array(x) for x in zip(*rows)]
                columns[1] = columns[1].cast(pa.string())
                if rows is rare:
                    columns += [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.float64(), pa.float64())]
                ids = pa.nulls(len(rows), batch.column(1).type) if rows is rare else batch.column(1)
                yield pa.RecordBatch.from_arrays([*columns, ids], names=["row", "word", "times", "seen", "plain", "lattice", "doc_id"])

    # The ids go along, since another read of the documents may number them otherwise.
    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        look_up, f"row long, word string, times long, seen long, plain double, lattice double, doc_id {kind}")
    table = scored.select(F.xxhash64("word").alias("key"), "n", F.col("score").alias("word_score"))
    rare = F.col("plain").isNull()
    sums = (parts.withColumn("key", F.xxhash64("word")).drop("word").join(table, "key", "left").groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"),
        F.sum(F.when(~rare, F.col("times"))).alias("n_tokens"),
        F.sum(F.when(~rare, F.col("seen")).when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.when(~rare, F.col("plain")).otherwise(
            F.col("times") * F.log10((F.col("n") + 1) / (total + distinct + 1)))).alias("base_score"),
        F.sum(F.when(~rare, F.col("lattice")).otherwise(F.col("times") * F.col("word_score"))).alias("score")))
    return sums.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
