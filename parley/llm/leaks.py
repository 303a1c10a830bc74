"""Copies of benchmark items in documents, edited ones included.

Runs of four words seed the search.  Where one occurs, the item is aligned word by
word with the passage around it (Smith-Waterman), which holds up when words were
changed, put in or left out.  Passages with too few of the item's words can't reach
the score and are left out, and equal ones are aligned once.

A run that many items share, such as a common opening, would pair each document
that holds it with all of them.  Near such runs, the items' rarest pairs of
neighbouring words are the seeds, as many as the score needs to miss nothing: a
score of s leaves s - 1 of an item's n - 1 pairs as they are, so one of any n - s + 1 is there.

A benchmark is small beside a corpus: its items go to all executors in blocks
of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import shingles, text_words

#: Words of a seed, the items that may share one, and the least words that a passage may be shifted against its item.
SEED, SHARED, DRIFT = 4, 20, 16
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 50_000
#: Pairs of a seed's place and an item, and words of passages, that are worked on at once.
PLACES, PASSAGE_WORDS = 1_000_000, 200_000
_ONE = np.int64(1 << 32)


class Seeds:
    """Runs of words, each with the items that have it and its place there."""

    def __init__(self, runs: np.ndarray, item: np.ndarray, offset: np.ndarray):
        order = np.argsort(runs, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.keys, self.first, self.count = np.unique(runs[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self._slot(self.keys)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(42)).astype(np.int64)

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `runs` that hold a seed, and the seeds' places in `keys`."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.flatnonzero(self.filter[self._slot(runs)])
        keys = np.minimum(np.searchsorted(self.keys, runs[places]), len(self.keys) - 1)
        same = self.keys[keys] == runs[places]
        return places[same], keys[same]


class Items:
    """The words and seeds of a block of benchmark items, of which a passage must score `least` a word."""

    def __init__(self, ids: list, texts: list[str | None], least: float):
        self.ids = ids
        self.words, self.before = text_words(pa.array(texts, pa.string()))
        self.length = np.diff(self.before)
        self.score = np.ceil(least * self.length - 1e-9).astype(np.int64)
        self.drift = np.maximum(DRIFT, self.length - self.score)
        self.runs, self.after, item, offset = self._runs(SEED)
        long = self.length[item] >= SEED
        _, seed, count = np.unique(self.runs, return_inverse=True, return_counts=True)
        # An item that may score below 2 needn't keep any pair.
        shared = long & (count[seed] > SHARED) & (self.score[item] > 1)
        self.seeds = Seeds(self.runs[long & ~shared], item[long & ~shared], offset[long & ~shared])
        self.shared = Seeds(self.runs[shared], item[shared], offset[shared])
        self.pairs = self._rare_pairs(np.unique(item[shared]))
        self.reach = int((self.length + self.drift)[item[shared]].max(initial=0))

    def _runs(self, width: int) -> tuple[np.ndarray, ...]:
        """All runs of so many words, the number before each item, and each one's item and place."""
        runs, after = shingles(self.words, self.before, width)
        item = np.repeat(np.arange(len(self.length)), np.diff(after))
        return runs, after, item, np.arange(len(runs)) - after[item]

    def _rare_pairs(self, items: np.ndarray) -> Seeds:
        """Of each of these items, the pairs that the fewest items have, as many as the score needs."""
        pairs, _, item, offset = self._runs(2)
        pairs, item, offset = (x[np.isin(item, items)] for x in (pairs, item, offset))
        _, pair, count = np.unique(pairs, return_inverse=True, return_counts=True)
        order = np.lexsort((pair, count[pair], item))
        pairs, item, offset = pairs[order], item[order], offset[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        rare = rank <= (self.length - self.score)[item]
        return Seeds(pairs[rare], item[rare], offset[rare])


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment of each pair: score, first and end word of the passage.

    An equal word counts 1, another word, a gap or an added word -1.  All pairs are
    worked on at once, a word of the items at a time.  A cell packs its score above
    the place where its alignment begins.
    """
    width, height = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(items), width), np.uint64)
    item = np.zeros((len(items), height), np.uint64)
    for row, (a, b) in enumerate(zip(items, passages)):
        item[row, : len(a)], text[row, : len(b)] = a, b
    in_text = np.arange(width) < np.array([[len(b)] for b in passages])
    places = np.arange(width + 1, dtype=np.int64)
    above = np.broadcast_to(places, (len(items), width + 1)).copy()
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for k in range(height):
        equal = (text == item[:, k : k + 1]) & in_text & (k < np.array([[len(a)] for a in items]))
        cells = np.maximum(above - _ONE, places)
        cells[:, 1:] = np.maximum(cells[:, 1:], above[:, :-1] + np.where(equal, _ONE, -_ONE))
        above = np.maximum.accumulate(cells + places * _ONE, axis=1) - places * _ONE
        top = above.argmax(axis=1)
        value = above[np.arange(len(items)), top]
        better = value >> 32 > best >> 32
        best, end = np.where(better, value, best), np.where(better, top, end)
    return np.stack([best >> 32, best & 0xFFFFFFFF, end], axis=1)


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges, and the range of each."""
    sizes = end - begin
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)


def _around(items: Items, seeds: Seeds, places: np.ndarray, keys: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item and passage (first and end word) around each seed found, neighbouring ones merged; in parts."""
    # A passage whose seeds fall into two parts comes twice.
    part = np.cumsum(seeds.count[keys]) // PLACES
    for rows in np.split(np.arange(len(places)), np.flatnonzero(np.diff(part)) + 1) if len(places) else []:
        post, row = _spread(seeds.first[keys[rows]], (seeds.first + seeds.count)[keys[rows]])
        text, item = np.searchsorted(after, places[rows], side="right")[row] - 1, seeds.item[post]
        shift = (places[rows][row] - after[text] - seeds.offset[post]) // items.drift[item]
        low, span = shift.min(), shift.max() - shift.min() + 1
        found, shift = np.divmod(np.unique((text * len(items.ids) + item) * span + shift - low), span)
        text, item = np.divmod(found, len(items.ids))
        begin = np.clip((shift + low - 1) * items.drift[item], 0, sizes[text])
        end = np.clip((shift + low + 2) * items.drift[item] + items.length[item], 0, sizes[text])
        # Passages of like length are aligned together.
        order = np.argsort(end - begin, kind="stable")
        upto = np.cumsum((end - begin)[order]) // PASSAGE_WORDS
        for some in np.split(order, np.flatnonzero(np.diff(upto)) + 1):
            yield text[some], item[some], begin[some], end[some]


def _passages(items: Items, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item and passage (first and end word) wherever a text has a run of words of an item."""
    runs, after = shingles(words, before, SEED)
    sizes = np.diff(before)
    yield from _around(items, items.seeds, *items.seeds.hits(runs), after, sizes)

    places, _ = items.shared.hits(runs)
    if not len(places):
        return
    text = np.searchsorted(after, places, side="right") - 1
    at = places - after[text] + before[text]
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(at - items.reach, before[text]), 1)
    np.add.at(near, np.minimum(at + SEED + items.reach, before[text + 1]), -1)
    near = np.cumsum(near) > 0
    pairs, upto = shingles(words, before, 2)
    places, keys = items.pairs.hits(pairs)
    text = np.searchsorted(upto, places, side="right") - 1
    close = near[places - upto[text] + before[text]]
    for text, item, begin, end in _around(items, items.pairs, places[close], keys[close], upto, sizes):
        low = after[text] + begin
        high = np.clip(after[text] + end - SEED + 1, low, after[text + 1])
        has = shared(items.runs, items.after, item, runs, low, high) > 0
        yield text[has], item[has], begin[has], end[has]


def shared(own: np.ndarray, before: np.ndarray, item: np.ndarray, words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words (or runs) of each item its passage has anywhere: no alignment scores more."""
    tell = lambda pair: pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    places, pair = _spread(begin, end)
    mine, of = _spread(before[item], before[item + 1])
    has = np.isin(own[mine] ^ tell(of), words[places] ^ tell(pair))
    return np.bincount(of[has], minlength=len(item))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Passages of documents that repeat a benchmark item: doc_id, item_id, score, begin, end.

    `score` is the alignment's score over the item's number of words, `least` or
    more; `begin` and `end` count the document's words.  The best passage of each
    document and item is returned; equal documents give equal rows, once.  Items
    of fewer than four words are too short to tell a copy from chance and are never
    found, nor are null or empty texts, nor copies without four of the item's words in a row.  An empty benchmark gives no rows.
    """
    spark = documents.sparkSession
    kinds = [f"{name} {frame.schema[name].dataType.simpleString()}" for name, frame in (("doc_id", documents), ("item_id", benchmark))]
    schema = f"{kinds[0]}, {kinds[1]}, score double, begin long, end long"
    texts = documents.select("doc_id", "text")
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        found = found.unionByName(_find_block(texts, Items([r[0] for r in rows], [r[1] for r in rows], least), schema, least))
    best = F.max_by(F.struct("begin", "end"), F.struct("score", "begin", "end"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), best.alias("best")).select(
        "doc_id", "item_id", "score", "best.begin", "best.end")


def _find_block(texts: DataFrame, index: Items, schema: str, least: float) -> DataFrame:
    every = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = every.value
        for batch in batches:
            words, before = text_words(batch.column(1))
            for text, item, begin, end in _passages(items, words, before):
                low, high = before[text] + begin, before[text] + end
                able = shared(items.words, items.before, item, words, low, high) >= items.score[item]
                text, item, begin, low, high = (x[able] for x in (text, item, begin, low, high))
                if not len(text):
                    continue
                different = {}
                place = [different.setdefault((i, words[a:b].tobytes()), len(different)) for i, a, b in zip(item.tolist(), low, high)]
                scores = align([items.words[items.before[i] : items.before[i + 1]] for i, _ in different],
                               [np.frombuffer(passage, np.uint64) for _, passage in different])[place]
                share = scores[:, 0] / items.length[item]
                good = scores[:, 0] >= items.score[item]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[good])), pa.array([items.ids[i] for i in item[good]]).cast(
                        pa.array(items.ids).type), pa.array(share[good]),
                     pa.array((begin + scores[:, 1])[good]), pa.array((begin + scores[:, 2])[good])],
                    names=["doc_id", "item_id", "score", "begin", "end"])

    return texts.mapInArrow(search, schema)
