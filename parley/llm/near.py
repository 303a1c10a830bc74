"""Near copies of documents by compressed sketches, confirmed on full shingle sets.

1.  Sketch: a document's distinct shingles (runs of words) fall into buckets; of the
    smallest hash in each, the number of leading zeros and a few bits after them
    are kept (HyperMinHash).  Documents with equal sets become one from here on.
2.  Bands: registers are compared in groups.  In every group of documents that
    agree on a band, each is linked to the first, so links grow with the documents
    and not with their pairs.
3.  Estimate: the share of equal registers, corrected for chance, drops links that
    only a shared passage made.  What remains ties documents into clusters.
4.  Split: pages from one template make large clusters without being copies.  Sets as
    similar as copies have one of their rarest shingles in common, so large clusters
    fall apart into cells that share such shingles (a prefix filter).
5.  Confirm: inside a cell, full sets are compared until the exact components
    are known.  Large cells are cut into chunks.  A few members of each visit
    another chunk, and the cell's smallest sets, which are like most others, visit all.
    What this doesn't join to the cell's largest family is held
    against every chunk, in parties of bounded size, so no cell comes to one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parley.llm.components import connected_components
from parley.llm.words import mix, shingles, text_words
from parley.session import run_dir

#: A pair at the least similarity of 0.8 agrees on none of the bands once in 30,000 cases.
BANDS, ROWS = 44, 7
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Registers that the estimate looks at, and the estimate that keeps a link: four standard errors below 0.8.
ESTIMATED, LIKELY = 128, 0.65
#: Shingles and documents that are compared in one task.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 2_000_000, 1_500
#: Documents of a chunk that visit another one first.
VISITORS = 40
#: Counters that tell common shingles from rare ones; where two shingles share one, only the order changes.
COUNTERS = 1 << 18

#: Where an empty bucket takes its register from: the filled bucket with the smallest number in its row.
_BORROW = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (REGISTERS, REGISTERS), dtype=np.uint32)


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of hashes that isn't empty."""
    spread = (shingle_set >> np.uint64(32)) * np.uint64(REGISTERS)
    bucket = (spread >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # the smallest hash of each bucket
    value = (spread[first] & np.uint64(0xFFFFFFFF)).astype(np.int64) | 1
    bits = np.frexp(value.astype(np.float64))[1].astype(np.int64)
    mantissa = (value << MANTISSA >> np.maximum(bits - 1, 0)) & ((1 << MANTISSA) - 1)
    sketch = np.zeros(REGISTERS, np.uint16)
    filled = bucket[first]
    sketch[filled] = (32 - bits) << MANTISSA | mantissa
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        sketch[empty] = sketch[filled[_BORROW[np.ix_(empty, filled)].argmin(axis=1)]]
    return sketch


def chance(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How often registers of two disjoint sets of these sizes are equal."""
    at_least = 1 - 0.5 ** np.arange(34)
    zeros = lambda n: np.diff(at_least ** np.maximum(1, n / REGISTERS)[:, None])  # of a bucket's smallest hash
    return (zeros(n_a) * zeros(n_b)).sum(axis=1) / 2**MANTISSA


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    runs, after = shingles(*text_words(column), width)
    for begin, end in zip(after[:-1], after[1:]):
        yield np.unique(runs[begin:end])


def _row_key() -> Column:
    """One key for each different row, the same whenever the row is read."""
    return F.xxhash64("doc_id", "text")


def sketch(documents: DataFrame, width: int) -> DataFrame:
    """key, doc_id, n_shingles, a checksum of the shingle set (`set`) and its registers."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, sketches = [], [], []
            for found in _sets(batch.column(2), width):
                sizes.append(len(found))
                sums.append(mix(found).sum(dtype=np.uint64).tobytes() + mix(~found).sum(dtype=np.uint64).tobytes() if len(found) else None)
                sketches.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.binary()), pa.array(sketches, pa.binary())],
                names=["key", "doc_id", "n_shingles", "set", "registers"])

    return documents.select(_row_key().alias("key"), "doc_id", "text").mapInArrow(
        work, f"key long, doc_id {kind}, n_shingles long, set binary, registers binary")


def likely_links(sketches: DataFrame) -> DataFrame:
    """Links (a, b) between keys that share a band and seem similar."""
    band = lambda i: F.xxhash64(i, F.expr(f"substring(registers, {2 * ROWS} * band + 1, {2 * ROWS})"))
    bands = (sketches.select("key", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
             .select("key", band(F.col("band")).alias("band")))
    first = bands.groupBy("band").agg(F.min("key").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    links = bands.join(first.hint("shuffle_hash"), "band").filter("key <> b").select(F.col("key").alias("a"), "b").distinct()
    short = sketches.select("key", "n_shingles", F.substring("registers", 1, 2 * ESTIMATED).alias("registers"))
    side = lambda name: short.select(F.col("key").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            of = {name: column for name, column in zip(batch.schema.names, batch.columns)}
            left, right = (np.frombuffer(b"".join(of[r].to_pylist()), np.uint16).reshape(-1, ESTIMATED) for r in ("r_a", "r_b"))
            by_chance = chance(of["n_a"].to_numpy(), of["n_b"].to_numpy())
            similar = ((left == right).mean(axis=1) - by_chance) / (1 - by_chance) >= LIKELY
            yield pa.RecordBatch.from_arrays([of["a"], of["b"]], names=["a", "b"]).filter(pa.array(similar))

    return links.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a long, b long")


class Sets:
    """Sets of numbers that can be compared with one set at a time."""

    def __init__(self, column: pa.Array):
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        self.sizes = np.diff(column.offsets.to_numpy())
        self.begin = np.cumsum(self.sizes) - self.sizes
        numbers, self.flat = np.unique(column.flatten().to_numpy(), return_inverse=True)
        self.mark = np.zeros(len(numbers), np.int32)

    def linked(self, one: int, others: np.ndarray, flat: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Which of the others have a similarity of 0.8 or more with set `one`; flat and begin hold their numbers."""
        own = self.flat[self.begin[one] : self.begin[one] + self.sizes[one]]
        self.mark[own] = 1
        shared = np.add.reduceat(self.mark[flat], begin)
        self.mark[own] = 0
        return 100 * shared >= 80 * (self.sizes[one] + self.sizes[others] - shared)

    def part(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of some sets one after the other, and where each set begins."""
        sizes = self.sizes[rows]
        begin = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(self.begin[rows] - begin, sizes) + np.arange(sizes.sum())], begin


def exact_components(sets: Sets, rows: np.ndarray) -> np.ndarray:
    """For each of the rows, the first row of its component.  Every row is held against all that aren't reached yet."""
    root = np.full(len(sets.sizes), -1)
    left = rows
    while len(left):
        start, left = left[0], left[1:]
        root[start], queue = start, [start]
        flat, begin = sets.part(left)
        while queue and len(left):
            hit = sets.linked(queue.pop(), left, flat, begin)
            if hit.any():
                root[left[hit]] = start
                queue += left[hit].tolist()
                left = left[~hit]
                flat, begin = sets.part(left)
    return root[rows]


def _confirm(table: pa.Table) -> pa.Table:
    """Exact components of each cluster, or chunk of one, in the table."""
    cluster, keys = table["cluster"].to_numpy(), table["key"].to_numpy()
    sets = Sets(table["shingles"])
    order = np.argsort(cluster, kind="stable")
    labels = np.empty_like(keys)
    for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
        labels[rows] = keys[exact_components(sets, rows)]
    return pa.table({"key": keys, "label": labels})


def _meet(table: pa.Table) -> pa.Table:
    """Links between the components of a chunk and those of its visitors, each pair once."""
    labels, guest = table["label"].to_numpy(), table["guest"].to_numpy(zero_copy_only=False)
    home, links, sets = np.flatnonzero(~guest), set(), Sets(table["shingles"])
    flat, begin = sets.part(home)
    for row in np.flatnonzero(guest) if len(home) else []:
        hit = sets.linked(row, home, flat, begin)
        links |= {(labels[row], other) for other in np.unique(labels[home[hit]])}
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _rarest(members: DataFrame) -> DataFrame:
    """The rarest shingles of each set: key, run (a shingle within its cluster) and small.

    Of two sets with a similarity of 0.8 or more, the larger has one of its rarest
    fifth (and one more) among the rarest ninth (and one more) of the smaller.  Those are `small`.
    """
    spark = members.sparkSession
    counter = F.pmod("shingle", F.lit(COUNTERS)).alias("counter")
    found = members.select(F.explode("shingles").alias("shingle")).groupBy(counter).count().toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"]] = found["count"]
    counts = spark.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, sizes = batch.column(2).flatten().to_numpy(), np.diff(batch.column(2).offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingle, counts.value[shingle % COUNTERS], row))
            rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rare = rank <= sizes[row] // 5
            rows = pa.array(row[rare])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(shingle[order][rare]), pa.array((rank <= sizes[row] // 9)[rare])],
                names=["key", "cluster", "shingle", "small"])

    return members.select("key", "cluster", "shingles").mapInArrow(
        choose, "key long, cluster long, shingle long, small boolean").select("key", F.xxhash64("cluster", "shingle").alias("run"), "small")


def _with_sets(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The members (key, cluster, chunks, chunk) and their shingle sets, each key once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch.column(4), width))
            ends = np.cumsum([0, *map(len, found)])
            numbers = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))],
                names=["key", "cluster", "chunks", "chunk", "shingles"])

    texts = documents.select(_row_key().alias("key"), "text")
    return members.join(texts, "key").select("key", "cluster", "chunks", "chunk", "text").dropDuplicates(["key"]).mapInArrow(
        work, "key long, cluster long, chunks long, chunk long, shingles array<long>")


def _in_chunks(sketches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Members of the clusters (node, root), dealt out to chunks: key, cluster, chunks, chunk."""
    sizes = (clusters.join(sketches.select(F.col("key").alias("node"), "n_shingles"), "node").groupBy("root")
             .agg(F.greatest(F.ceil(F.count(F.lit(1)) / CHUNK_DOCUMENTS), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).alias("chunks")))
    return clusters.join(sizes, "root").select(
        F.col("node").alias("key"), F.col("root").alias("cluster"), "chunks", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))


def _split(documents: DataFrame, sketches: DataFrame, clusters: DataFrame, folder: str, width: int) -> DataFrame:
    """The clusters (node, root), large ones split into cells without similar sets in different ones."""
    _in_chunks(sketches, clusters).write.parquet(f"{folder}/clusters")
    members = documents.sparkSession.read.parquet(f"{folder}/clusters")
    large = members.filter("chunks > 1")
    if large.isEmpty():
        return clusters
    _with_sets(documents, large, width).write.parquet(f"{folder}/large")
    _rarest(documents.sparkSession.read.parquet(f"{folder}/large")).write.parquet(f"{folder}/rarest")
    rarest = documents.sparkSession.read.parquet(f"{folder}/rarest")
    first = rarest.groupBy("run").agg(F.min(F.when(F.col("small"), F.col("key"))).alias("b"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1 and b is not null").drop("n")
    links = rarest.join(first.hint("shuffle_hash"), "run").filter("key <> b").select(F.col("key").alias("a"), "b").distinct()
    return members.filter("chunks = 1").select(F.col("key").alias("node"), F.col("cluster").alias("root")).union(
        connected_components(links).select("node", "root"))


def _confirmed_links(documents: DataFrame, sketches: DataFrame, clusters: DataFrame, folder: str, width: int) -> DataFrame:
    """Links (a, b) that give the exact components of the clustered documents."""
    _with_sets(documents, _in_chunks(sketches, clusters), width).write.parquet(f"{folder}/members")
    members = documents.sparkSession.read.parquet(f"{folder}/members")

    # Small clusters share a task, chunks of large ones have their own.
    tasks = members.agg(F.ceil(F.count(F.lit(1)) / CHUNK_DOCUMENTS), F.ceil(F.sum(F.size("shingles")) / CHUNK_SHINGLES)).first()
    tasks = max(1, *(x or 1 for x in tasks)) * 4
    task = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.xxhash64("cluster", "chunk"))
    members.select(task.alias("task"), "cluster", "key", "shingles").groupBy("task").applyInArrow(
        _confirm, "key long, label long").write.parquet(f"{folder}/labels")
    labels = documents.sparkSession.read.parquet(f"{folder}/labels")
    links = labels.select(F.col("key").alias("a"), F.col("label").alias("b"))

    large = members.filter("chunks > 1").join(labels, "key")
    if large.isEmpty():
        return links
    # A few members of each chunk's largest component visit another chunk, which mostly joins a family of copies.
    main = large.groupBy("cluster", "chunk", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster", "chunk").agg(
        F.max_by("label", F.struct("n", "label")).alias("label"))
    place = F.row_number().over(Window.partitionBy("cluster", "chunk").orderBy("key"))
    chosen = (large.filter("chunk > 0").select("key", "cluster", "chunk", "label").join(main, ["cluster", "chunk", "label"])
              .withColumn("place", place).filter(F.col("place") <= VISITORS))
    # The smallest sets visit all chunks: a page with little text of its own is like most pages of its template.
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy("size", "key"))
    smallest = (large.select("key", "cluster", "chunks", "label", F.size("shingles").alias("size")).withColumn("rank", rank)
                .filter(F.col("rank") <= VISITORS).withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)"))))
    columns = ["cluster", "chunk", "party", "label", "shingles", "guest"]
    visits = chosen.select("key", F.expr("(chunk - 1) div 2").alias("chunk"), "cluster", "label").union(
        smallest.select("key", "chunk", "cluster", "label")).join(members.select("key", "shingles"), "key")
    home = lambda frame, guest: frame.withColumn("guest", F.lit(guest))
    meet = lambda frame: frame.select(columns).groupBy("cluster", "chunk", "party").applyInArrow(_meet, "a long, b long")
    meet(home(large, False).withColumn("party", F.lit(0)).select(columns).union(
        home(visits, True).withColumn("party", F.lit(0)).select(columns))).write.parquet(f"{folder}/visits")
    links = links.union(documents.sparkSession.read.parquet(f"{folder}/visits"))

    # Whoever isn't in the cluster's largest family by now is held against all members, in parties of bounded size.
    families = connected_components(links.join(large.select(F.col("key").alias("a")), "a", "left_semi"))
    placed = large.drop("label").join(families.select(F.col("node").alias("key"), F.col("root").alias("label")), "key", "left").withColumn(
        "label", F.coalesce("label", "key"))
    largest = placed.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"))
    loose = placed.join(largest, "cluster").filter("label <> largest")
    parties = loose.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / CHUNK_DOCUMENTS), F.ceil(F.sum(F.size("shingles")) / CHUNK_SHINGLES)).alias("parties"))
    guests = loose.join(parties, "cluster").withColumn("party", F.expr("pmod(xxhash64(key, 1), parties)")).withColumn(
        "chunk", F.explode(F.expr("sequence(0L, chunks - 1)")))
    hosts = placed.join(parties, "cluster").withColumn("party", F.explode(F.expr("sequence(0L, parties - 1)")))
    return links.union(meet(home(hosts, False).select(columns).union(home(guests, True).select(columns))))


def near_copies(documents: DataFrame, width: int = 4) -> DataFrame:
    """Group documents whose sets of shingles, runs of `width` words, have a similarity of 0.8 or more, directly or over others.

    Returns a row for each row given: doc_id, n_shingles, component_id (the smallest
    doc_id of the group), kept (whether that is the row's own) and key (equal rows
    share it).  Null texts and texts without words are alone.  Shorter texts than
    `width` words are one shingle.  Null ids come last in a group and are kept only
    where a group has no other.  Intermediate tables go below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-copies")
    sketch(documents, width).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set").agg(F.min("key").alias("key"), F.min("doc_id").alias("first_id"))
    different = sketches.drop("doc_id", "set").join(classes.select("key"), "key").dropDuplicates(["key"])
    clusters = _split(documents, different, connected_components(likely_links(different)), folder, width)
    groups = connected_components(_confirmed_links(documents, different, clusters, folder, width))
    rooted = classes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("set", "component_id")
    return sketches.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "key").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "key")
