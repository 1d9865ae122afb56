"""Removal of word passages that an earlier document already holds, by compacted De Bruijn paths.

A word goes if it lies in a window of ``length`` words that also starts in a
document with a smaller ``doc_id``.

Windows are the edges of a De Bruijn graph: each leads from its first words to
its last ones. Neighbouring edges that share a minimizer, the group of words with the
smallest hash inside them, form a path, so equal edges always lie in paths with equal
minimizers. Paths whose minimizer lies in one document alone are dropped first.
Of the rest, paths with the same words are compacted: all later copies
are repeats as a whole, whatever the number of their edges. Only where different
paths share a minimizer does the graph branch; there the coordinates of the first copy lead back to
its text, and its edges are compared one by one.

Two passages count as equal if the 64-bit hashes of their minimizers and of all their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# Words of a minimizer, at most.
GRAM = 16
# Words hashed at once; longer texts are taken in overlapping pieces.
BLOCK = 1 << 18

# Odd multipliers of the rolling hashes of letters, minimizers and passages, and of the final mixing.
LETTERS, GRAMS, PASSAGES, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD

Piece = tuple[int, int, list[bytes]]


class Rolling:
    """Hashes of any slices of ``values``, equal for equal slices wherever they lie."""

    def __init__(self, values: np.ndarray, base: int):
        steps = np.full(len(values) + 1, base, np.uint64)
        steps[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(steps)[:-1], dtype=np.uint64)])
        steps[1:] = pow(base, -1, 1 << 64)
        self.back = np.cumprod(steps)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(MIX)
        return h ^ (h >> np.uint64(29))


def _word_hashes(pieces: list[Piece]) -> np.ndarray:
    text = np.frombuffer(b" ".join(w for *_, words in pieces for w in words), np.uint8)
    stops = np.append(np.flatnonzero(text == 32), len(text))
    return Rolling(text.astype(np.uint64), LETTERS)(np.append(0, stops[:-1] + 1), stops)


def _windows(pieces: list[Piece], length: int) -> np.ndarray:
    """Where the windows of all pieces start, the pieces' words laid end to end."""
    sizes = np.array([len(words) for *_, words in pieces])
    at = np.arange(sizes.sum())
    return at[at + length <= np.repeat(np.cumsum(sizes), sizes)]


def _grouped(pieces: Iterator[Piece]) -> Iterator[list[Piece]]:
    """Pieces in groups of about BLOCK words."""
    group, held = [], 0
    for piece in pieces:
        group.append(piece)
        held += len(piece[2])
        if held >= BLOCK:
            yield group
            group, held = [], 0
    if group:
        yield group


def _whole_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Piece]:
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = (text.as_py() or b"").split()
            for at in range(0, len(words) - length + 1, BLOCK):
                yield doc, at, words[at : at + BLOCK + length - 1]


def _cut_paths(pieces: list[Piece], length: int) -> pa.RecordBatch:
    """The paths of the pieces: document, first word, number of words, minimizer and hash of all words."""
    words = _word_hashes(pieces)
    gram = min(GRAM, (length + 2) // 3)
    at = np.arange(len(words) - gram + 1)
    lowest = Rolling(words, GRAMS)(at, at + gram)
    span, want = 1, length - gram + 1
    while span < want:
        step = min(span, want - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    at = _windows(pieces, length)
    key = lowest[at]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(new)
    start = at[first]
    size = np.diff(np.append(first, len(at))) + length - 1
    ends = np.cumsum([len(w) for *_, w in pieces])
    piece = np.searchsorted(ends, start, side="right")
    doc, offset = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
    begin = ends - np.array([len(w) for *_, w in pieces])
    content = Rolling(words, PASSAGES)(start, start + size)
    columns = [doc[piece], start - begin[piece] + offset[piece], size, key[first].view(np.int64), content.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "at", "size", "key", "content"])


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and bytes. Both joins take them in this very form, so Spark shuffles the texts once and reads them twice."""
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("utf8"))


def _shared_paths(texts: DataFrame, length: int) -> DataFrame:
    """Paths whose minimizer lies in several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _grouped(_whole_texts(batches, length)):
            yield _cut_paths(pieces, length)

    paths = texts.mapInArrow(run, "id long, at long, size long, key long, content long")
    shared = paths.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key")
    return paths.join(shared, "key", "left_semi").checkpoint()


def _edges(texts: DataFrame, paths: DataFrame, length: int) -> DataFrame:
    """Every edge of the given paths, hashed from the text at the path's coordinates."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                for s in spans:
                    yield s["key"], s["at"], words[s["at"] : s["at"] + s["size"]], doc

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(pieces(batches)):
            kept = [p for p in group if len(p[2]) >= length]
            if not kept:
                continue
            part = [p[:3] for p in kept]
            counts = [len(p[2]) - length + 1 for p in kept]
            at = _windows(part, length)
            edge = Rolling(_word_hashes(part), PASSAGES)(at, at + length)
            key, start, doc = (np.repeat(np.array([p[i] for p in kept], np.int64), counts) for i in (0, 1, 3))
            within = np.concatenate([np.arange(n) for n in counts])
            columns = [key, edge.view(np.int64), doc, start + within]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "edge", "id", "at"])

    by_doc = paths.groupBy(F.col("id").alias("doc")).agg(F.collect_list(F.struct("key", "at", "size")).alias("spans"))
    found = texts.join(by_doc, F.col("id") == F.col("doc")).select("id", "utf8", "spans")
    return found.mapInArrow(run, "key long, edge long, id long, at long")


def repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans ``(doc_id, start, stop)`` of words that smaller documents hold too, by word number; they may overlap."""
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs)
    paths = _shared_paths(texts, length)
    # Each path once, with the first document that holds it; a minimizer branches if these differ.
    compact = paths.groupBy("key", "content").agg(F.min("id").alias("first"))
    branches = compact.groupBy("key").agg((F.min("first") < F.max("first")).alias("branching"))
    judged = paths.join(compact, ["key", "content"]).join(branches, "key")
    whole = judged.where("id > first").select("id", "at", (F.col("at") + F.col("size")).alias("stop"))

    edges = _edges(texts, judged.where("id = first AND branching"), length).checkpoint()
    sources = edges.groupBy("key", "edge").agg(F.min("id").alias("first"))
    single = edges.join(sources, ["key", "edge"]).where("id > first").select("id", "at", (F.col("at") + length).alias("stop"))
    return whole.unionByName(single).select(F.col("id").alias("doc_id"), F.col("at").alias("start"), "stop")


def _without(text: bytes, spans: list[dict] | None) -> tuple[str, int, int]:
    words = text.split()
    kept, end = [], 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        kept += words[end:start]
        end = max(end, stop)
    kept += words[end:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def cut_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the words that a smaller document holds in a run of ``length`` words or more.

    Takes ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``kept`` (the remaining words with one space between), ``n_words`` and ``n_removed``.
    Words end at ASCII white space only and are compared as they stand. NULL texts have
    no words. Rows without ``doc_id`` have no place in the order: they stay whole
    and remove nothing elsewhere. Rows that share a ``doc_id`` are taken as copies of one row, so none
    removes words of another. Other columns are ignored, and an empty table gives an empty one.
    """
    by_doc = repeated_words(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(t.as_py() or b"", s.as_py()) for t, s in zip(batch.column(1), batch.column(2), strict=True)]
            kept, n, removed = zip(*rows, strict=True) if rows else ([], [], [])
            arrays = [batch.column(0), pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "kept", "n_words", "n_removed"])

    named = _texts(docs).join(by_doc, F.col("id") == F.col("doc_id"), "left").select("id", "utf8", "spans")
    unnamed = docs.where("doc_id IS NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("utf8"), F.lit(None).alias("spans")
    )
    return named.unionByName(unnamed).mapInArrow(cut, "doc_id long, kept string, n_words long, n_removed long")
