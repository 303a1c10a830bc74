"""Token counts of document sections, from one encoding of the whole document.

Encoding a section alone gives other tokens than the document has there.  So
each text is encoded once, every token keeps the characters it covers, and the
tokens are then joined with the sections' intervals.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that are encoded by themselves, as the tokenizer's own search for their end runs out of stack.
LONG_RUN = 10_000


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """The tokenizer of a rank file, and the number of bytes of each of its tokens."""
    import tiktoken

    ranks = _ranks(path)
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


@lru_cache(maxsize=2)
def _whole_encoder(path: str):
    """The same tokenizer for text that is a single piece already."""
    import tiktoken

    return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(path), special_tokens={})


def encode(text: str, path: str) -> list[int]:
    """The tokens of a text, also of one with very long runs of white space.

    A run is one piece for the tokenizer, but for its last character where a word
    follows.  So cutting the text there leaves all tokens as they are.
    """
    encoding, found, done = encoder(path)[0], [], 0
    for run in re.finditer(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}", text):
        end = run.end() - (run.end() < len(text))
        found += encoding.encode_ordinary(text[done : run.start()])
        found += _whole_encoder(path).encode_ordinary(text[run.start() : end])
        done = end
    return found + encoding.encode_ordinary(text[done:])


def token_starts(text: str, path: str) -> np.ndarray:
    """The character at which each token of the text begins, and the text's length at the end.

    A token that begins inside a character counts as beginning with that character.
    """
    ends = np.cumsum(encoder(path)[1][encode(text, path)])
    starts = np.concatenate([[0], ends]).astype(np.int64)
    if len(text) == starts[-1]:
        return starts
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.cumsum((data & 0xC0) != 0x80) - 1
    return np.concatenate([chars[starts[:-1]], [len(text)]])


def line_bounds(text: str) -> np.ndarray:
    """First and end character of each line; the line feed belongs to its line."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cuts = np.concatenate([[0], np.flatnonzero(points == 10) + 1, [len(points)]])
    cuts = cuts[:-1] if len(cuts) > 2 and cuts[-1] == cuts[-2] else cuts
    return np.stack([cuts[:-1], cuts[1:]], axis=1)


def count_section_tokens(documents: DataFrame, ranks: str = "", sections: str | None = None, crossing: str = "first") -> DataFrame:
    """One row per document and section: doc_id, section, start, end, n_tokens and the document's doc_tokens.

    `sections` names a column of arrays of (start, end) in characters; they may
    overlap or leave gaps.  Without it, the lines of the text are its sections.  A
    token over a boundary counts for the section that holds its `first` or its
    `last` character, so sections that cover the text share out all its tokens.
    Null and empty texts have one section without tokens, or the given ones.
    Each row of a repeated document is counted.  `ranks` is the vocabulary file,
    by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing must be first or last, not {crossing}")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            given = batch.column(2).to_pylist() if sections else None
            spans, counts, totals = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                starts = token_starts(text, path)
                at = starts[:-1] if crossing == "first" else np.maximum(starts[1:] - 1, starts[:-1])
                if given is None:
                    bounds = line_bounds(text)
                else:
                    bounds = np.array([(s["start"], s["end"]) for s in given[row] or [] if s], np.int64).reshape(-1, 2)
                spans.append(bounds)
                counts.append(np.maximum(0, np.searchsorted(at, bounds[:, 1]) - np.searchsorted(at, bounds[:, 0])))
                totals.append(len(at))
            sizes = np.array([len(x) for x in spans], np.int64)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            if not len(rows):
                continue
            bounds = np.concatenate(spans).astype(np.int64)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(place), pa.array(bounds[:, 0]), pa.array(bounds[:, 1]),
                 pa.array(np.concatenate(counts).astype(np.int64)), pa.array(np.array(totals, np.int64)[rows])],
                names=["doc_id", "section", "start", "end", "n_tokens", "doc_tokens"])

    columns = ["doc_id", "text", *([F.col(sections)] if sections else [])]
    return documents.select(*columns).mapInArrow(
        count, f"doc_id {kind}, section long, start long, end long, n_tokens long, doc_tokens long")
