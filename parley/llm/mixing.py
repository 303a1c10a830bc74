"""A training mix with wanted shares of sources, languages and topics.

Each kind of share is known, their combinations are not.  Iterative proportional
fitting scales the token weights of all combinations to one set of shares after
the other until all hold.  Documents are then drawn with the probability that
their combination's weight asks for, by a hash, so that a repeated run draws the
same ones.  Topics come from a small clustering of word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import text_words
from parley.session import shared_dir

DIMENSIONS = ("source", "lang", "topic")
#: Groups of words whose counts describe a text, topics, and the different texts that their first centres are chosen from.
GROUPS, TOPICS, STARTS = 256, 8, 4_000
#: Profiles are stored in whole steps, so that their sums don't depend on the order.
STEPS = (1 << 16) - 1
#: Combinations of source, language and topic that are fitted, on the driver.
MOST_CELLS = 1_000_000


def _profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the damped share of every word group, of length one, and its number of words."""
    words, before = text_words(column)
    sizes = np.diff(before)
    cell = np.repeat(np.arange(len(sizes)) * GROUPS, sizes) + (words >> np.uint64(56)).astype(np.int64)
    counts = np.sqrt(np.bincount(cell, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), sizes


def profile_texts(documents: DataFrame) -> DataFrame:
    """Narrow rows: key (shared by equal rows), doc_id, source, lang, n_words and profile."""
    columns = [F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id"),
               *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in DIMENSIONS[:2]], F.col("text")]
    kind = documents.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = _profiles(batch.column(4))
            stored = np.rint(found * STEPS).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sizes, pa.int64()), pa.array([row.tobytes() for row in stored], pa.binary())],
                names=["key", "doc_id", *DIMENSIONS[:2], "n_words", "profile"])

    return documents.select(columns).mapInArrow(
        profile, f"key long, doc_id {kind}, source string, lang string, n_words long, profile binary")


def _points(column: pa.Array | list[bytes]) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else column
    return np.frombuffer(b"".join(rows), np.uint16).reshape(-1, GROUPS).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_topics(profiles: DataFrame, rounds: int = 20) -> np.ndarray:
    """Centres of the topics, by k-means on all texts with words.

    Partitions add up the profiles nearest to each centre, so a round brings one sum
    for each centre and word group to the driver.  The first centres are chosen from
    the different profiles with the smallest hashes.
    """
    known = profiles.filter("n_words > 0").select("profile", F.xxhash64("profile").alias("mark"))
    last = known.select("mark").distinct().orderBy("mark").limit(STARTS).agg(F.max("mark")).first()[0]
    if last is None:
        return np.zeros((1, GROUPS))
    rows = known.filter(F.col("mark") <= last).dropDuplicates(["mark"]).select("profile").collect()
    points = _unit(_points(sorted(bytes(row[0]) for row in rows)))
    centres = points[[0]]
    while len(centres) < min(TOPICS, len(points)):  # each further centre is the point least like the others
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape, np.int64)
            for batch in batches:
                own = _points(batch.column(0))
                nearest = (own @ centres.T).argmax(axis=1)
                for k in range(len(centres)):
                    sums[k] += own[nearest == k].sum(axis=0).astype(np.int64)
            cells = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(sums.ravel()[cells])], names=["cell", "total"])

        found = known.select("profile").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(centres.size)
        sums[found["cell"].to_numpy()] = found["total"].to_numpy()
        sums = sums.reshape(centres.shape)
        before, centres = centres, np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
        if np.array_equal(before, centres):
            break
    return centres


def label_topics(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """The rows with the nearest topic in place of their profile."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = (_points(batch.column(5)) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([f"topic {k}" for k in topics], pa.string()), batch.column(4)],
                names=["key", "doc_id", *DIMENSIONS, "n_words"])

    kind = profiles.schema["doc_id"].dataType.simpleString()
    return profiles.mapInArrow(label, f"key long, doc_id {kind}, source string, lang string, topic string, n_words long")


def flatten(tokens: np.ndarray, group: np.ndarray, power: float) -> np.ndarray:
    """A share for each group, in proportion to a power of its tokens: 1 keeps the shares, 0 makes them equal."""
    part = np.bincount(group, tokens) ** power
    return part / part.sum()


def rake(tokens: np.ndarray, groups: list[np.ndarray], shares: list[np.ndarray], tolerance: float = 1e-6, rounds: int = 1000) -> np.ndarray:
    """Weights of cells, scaled from their tokens until the groups of every dimension have their shares.

    Ends when no share is off by more than the tolerance, or after the rounds:
    shares that contradict each other can't all be met.
    """
    weight = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        off = 0.0
        for group, share in zip(groups, shares):
            now = np.bincount(group, weight, len(share))
            off = max(off, np.abs(now - share).max(initial=0.0))
            weight = weight * np.divide(share, now, out=np.zeros(len(share)), where=now > 0)[group]
        if off <= tolerance:
            break
    return weight


def chances(tokens: np.ndarray, weight: np.ndarray, size: float) -> np.ndarray:
    """Each cell's probability to draw a document, so that `size` of all tokens are drawn in proportion to the weights.

    A cell that has too few tokens gives all; the others make up for it.
    """
    full = np.zeros(len(tokens), dtype=bool)
    while True:
        goal, rest = size * tokens.sum() - tokens[full].sum(), weight[~full].sum()
        chance = np.where(full, 1.0, weight * (goal / rest if rest > 0 else 0.0) / tokens)
        if not (more := ~full & (chance > 1)).any():
            return chance
        full |= more


def mix(documents: DataFrame, size: float = 0.5, power: float = 0.7, shares: dict[str, dict[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """One row per document: key, doc_id, source, lang, topic, n_words, probability and sampled.

    The sample has about `size` of all words.  `shares` gives the wanted share of each
    value of a dimension (0 where none is given); a dimension without any has its
    shares flattened by `power`, which lifts what is rare.  Null sources and
    languages are groups of their own; texts without words aren't sampled.
    Shares are set by people, so sources must be named at that level: more than
    MOST_CELLS combinations are refused.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    profiles = profile_texts(documents).checkpoint()
    labelled = label_topics(profiles, fit_topics(profiles)).checkpoint()
    cells = labelled.groupBy(*DIMENSIONS).agg(F.sum("n_words").alias("tokens")).filter("tokens > 0").limit(MOST_CELLS + 1).toArrow()
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of {', '.join(DIMENSIONS)}; group the sources first")
    tokens = cells["tokens"].to_numpy().astype(float)
    groups, wanted = [], []
    for dimension in DIMENSIONS:
        values, group = np.unique(cells[dimension].to_numpy().astype(str), return_inverse=True)
        given = (shares or {}).get(dimension)
        groups.append(group)
        wanted.append(np.array([given.get(v, 0.0) for v in values]) if given else flatten(tokens, group, power))
    chance = chances(tokens, rake(tokens, groups, wanted), size)
    table = spark.createDataFrame(cells.drop_columns(["tokens"]).append_column("probability", pa.array(chance, pa.float64())))
    drawn = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (labelled.join(table, [*DIMENSIONS], "left")
            .withColumn("probability", F.when(F.col("n_words") > 0, F.col("probability")).otherwise(0.0))
            .withColumn("sampled", drawn < F.col("probability"))
            .select("key", "doc_id", *DIMENSIONS, "n_words", "probability", "sampled"))
