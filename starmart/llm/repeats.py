"""Removal of passages that an earlier document already holds, by suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller ``doc_id``.

Equal strings have to meet in one place first. Neighbouring windows of
``length`` bytes that share a minimizer, the gram with the smallest hash inside
them, form a segment, so equal windows always lie in segments with equal
minimizers. A first pass deals only hashes of segments to shards: it finds the
segments that a smaller document holds whole, and those whose minimizer other
documents have in other surroundings. Only the text of the latter travels, about
a tenth of all segments. Each shard sorts its suffixes, takes the common prefixes of
neighbours, and marks every window whose run of equal strings starts in a
smaller document. A minimizer too large for one suffix array is spread over
several; windows of the later ones are looked up in the earlier ones by binary
search. Segments that repeat within one task are reduced to their first document
before any shuffle, which keeps very common passages small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of a minimizer.
GRAM = 16
# Bytes of text that a task handles at once; longer texts are cut into overlapping pieces.
SLICE = 4 << 20
# Bytes of one suffix array.
ARRAY = 2 << 20
NO_ID = np.iinfo(np.int64).max

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_U29, _U32 = np.uint64(29), np.uint64(32)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a big-endian number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Start of each run of rows that are equal in all columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


# --- suffix arrays ------------------------------------------------------------------------------------


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order of non-zero bytes by Larsson and Sadakane's refinement.

    Suffixes start out in groups of equal first eight bytes. Each pass sorts
    every group by the rank of the suffix that many bytes further on, which
    doubles the sorted depth; suffixes alone in their group are never touched
    again.
    """
    n = len(text)
    order = np.argsort(words := _words(text))
    starts, slots = _firsts(words[order]), np.arange(n)
    rank, depth = np.zeros(n + 1, np.int64), 8
    while True:
        sizes = np.diff(np.r_[starts, len(slots)])
        rank[order[slots]] = np.repeat(slots[starts], sizes) + 1
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots) or depth >= 2 * n:
            return order
        at = order[slots]
        key = (rank[at] << 32) | rank[np.minimum(at + depth, n)]
        by = np.argsort(key)
        order[slots] = at[by]
        starts = _firsts(key[by])
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one sorted before it, as Kasai et al. derive it.

    In text order, a suffix shares one byte less than its left neighbour did
    unless the bytes before the two compared suffixes differ; only there are
    bytes compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = (before <= 0) | (text[np.arange(n) - 1] != text[np.maximum(before, 1) - 1])
    fresh[:1] = True
    words = np.concatenate([_words(text), np.zeros(1, np.uint64)])
    at = np.flatnonzero(fresh & (before >= 0))
    shared = np.zeros(n, np.int64)
    while len(at):
        a, b = np.minimum(at + shared[at], n), np.minimum(before[at] + shared[at], n)
        differ = words[a] ^ words[b]
        for bits in range(8, 64, 8):
            shared[at] += differ < np.uint64(1 << (64 - bits))
        same = (differ == 0) & (a < n) & (b < n)
        shared[at[same]] += 1
        at = at[same]
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return (shared[last] - (np.arange(n) - last))[order]


# --- segments -----------------------------------------------------------------------------------------


class Segments:
    """Pieces of documents that hold all their windows with one minimizer: columns plus one byte array."""

    kinds = {"key": "<i8", "doc": "<i8", "at": "<i4", "size": "<u2"}

    def __init__(self, columns: dict[str, np.ndarray], text: np.ndarray, begin: np.ndarray | None = None):
        self.columns, self.text = columns, text
        self.begin = np.cumsum(columns["size"], dtype=np.int64) - columns["size"] if begin is None else begin

    def __len__(self) -> int:
        return len(self.begin)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def take(self, rows: np.ndarray) -> Segments:
        columns = {k: v[rows] for k, v in self.columns.items()}
        return Segments(columns, self.text[_spread(self.begin[rows], columns["size"].astype(np.int64))])

    @classmethod
    def joined(cls, parts: list[Segments]) -> Segments:
        return cls({k: np.concatenate([p[k] for p in parts]) for k in cls.kinds}, np.concatenate([p.text for p in parts]))

    def content(self) -> np.ndarray:
        """A 64-bit hash of each segment's bytes, sizes included."""
        size = self["size"].astype(np.int64)
        words = _words(self.text)
        h = size.astype(np.uint64) * _MIX[0]
        for step in range(0, int(size.max(initial=0)), 8):
            rows = np.flatnonzero(size > step)
            x = (h[rows] ^ words[self.begin[rows] + np.minimum(step, size[rows] - 8)]) * _MIX[1]
            h[rows] = x ^ (x >> _U29)
        return h

    def repeated(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments worth a closer look, and those that equal a segment of a smaller document."""
        doc = self["doc"]
        by = np.lexsort((doc, content))
        starts = _firsts(content[by])
        first = np.repeat(doc[by][starts], np.diff(np.r_[starts, len(by)]))
        later = doc[by] > first
        return np.sort(by[~later]), np.sort(by[later])


def cut_segments(text: np.ndarray, doc: np.ndarray, at: np.ndarray, size: np.ndarray, length: int) -> Segments:
    """Segments of the pieces of text laid end to end in ``text``; piece i starts at byte ``at[i]`` of ``doc[i]``."""
    words = _words(text)
    grams = (words * _MIX[0]) ^ ((np.concatenate([words[GRAM - 8 :], np.zeros(GRAM - 8, np.uint64)]) + _MIX[2]) * _MIX[1])
    grams ^= grams >> _U32
    grams *= _MIX[2]
    n = len(text)
    # The smallest gram of every window and, in the low half, where it lies.
    low = ((grams >> _U32) << _U32) | np.arange(n, dtype=np.uint64)
    span, want = 1, length - GRAM + 1
    while span < want:
        step = min(span, want - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    ends = np.repeat(np.cumsum(size), size)
    starts = np.flatnonzero(np.arange(n) + length <= ends)
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    del words, low
    first = _firsts(starts - np.arange(len(starts)), anchor)
    begin, windows = starts[first], np.diff(np.r_[first, len(starts)])
    piece = np.searchsorted(np.cumsum(size), begin, side="right")
    offset = begin - (np.cumsum(size) - size)[piece]
    columns = {"key": grams[anchor[first]], "doc": doc[piece], "at": at[piece] + offset, "size": windows + length - 1}
    return Segments(columns, text, begin)


Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Spans:
    """Overlapping or touching spans of one document as one."""
    by = np.lexsort((start, doc))
    doc, start, stop = doc[by], start[by], stop[by]
    if not len(doc):
        return doc, start, stop
    # Offsets keep the running maximum of one document below the next one's spans.
    group = np.cumsum(np.r_[0, doc[1:] != doc[:-1]]) << 32
    reach = np.maximum.accumulate(stop + group)
    first = np.flatnonzero(np.r_[True, (start + group)[1:] > reach[:-1]])
    last = np.r_[first[1:], len(doc)] - 1
    return doc[first], start[first], reach[last] - group[last]


def find_repeats(segments: Segments, length: int) -> Spans:
    """Spans of the segments' documents whose windows also start in a smaller document."""
    by = np.lexsort((segments["doc"], segments["key"]))
    key, doc = segments["key"][by], segments["doc"][by]
    starts = _firsts(key)
    last = np.r_[starts[1:], len(by)] - 1
    shared = np.repeat(doc[starts] != doc[last], last - starts + 1) if len(by) else np.zeros(0, bool)
    segments = segments.take(by[shared])
    if not len(segments):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    rest, whole = segments.repeated(segments.content())
    found = [(segments["doc"][whole], segments["at"][whole].astype(np.int64), segments["at"][whole] + segments["size"][whole].astype(np.int64))]
    segments = segments.take(rest)
    cuts = np.flatnonzero(np.diff(np.r_[-1, segments.begin // ARRAY])).tolist() + [len(segments)]
    earlier: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in zip(cuts, cuts[1:]):
        if a and segments["key"][a] != segments["key"][a - 1]:
            earlier = []
        part = segments.take(np.arange(a, b))
        *spans, seen = _repeats_in_array(part, length, earlier, b < len(segments) and segments["key"][b] == segments["key"][b - 1])
        found.append(tuple(spans))
        if seen is not None:
            earlier = [*(earlier if part["key"][0] == part["key"][-1] else []), seen]
    return tuple(np.concatenate(x) for x in zip(*found))


def _repeats_in_array(part: Segments, length: int, earlier: list, more: bool):
    """Repeats inside one suffix array and against the earlier arrays of the same minimizer."""
    text = part.text + np.uint8(1)
    order = suffix_array(text)
    runs = np.flatnonzero(common_prefixes(text, order) < length)
    size = part["size"].astype(np.int64)
    owner = np.repeat(np.arange(len(part)), size)
    usable = (np.arange(len(text)) - part.begin[owner] + length <= size[owner])[order]
    doc = np.where(usable, part["doc"][owner[order]], NO_ID)
    first = np.minimum.reduceat(doc, runs)
    repeat = np.zeros(len(text), bool)
    repeat[order] = usable & (doc > np.repeat(first, np.diff(np.r_[runs, len(text)])))
    windows = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(length, np.uint8)], length)
    as_keys = lambda at: np.ascontiguousarray(windows[at]).view(f"V{length}").ravel()
    if earlier:
        mine = np.flatnonzero(part["key"] == part["key"][0])
        at = _spread(part.begin[mine], size[mine] - length + 1)
        keys = as_keys(at)
        for known, docs in earlier:
            slot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            repeat[at] |= (known[slot] == keys) & (docs[slot] < part["doc"][owner[at]])
    seen = None
    if more:
        # One window of each run, still in sorted order, with its smallest document.
        held = first < NO_ID
        seen = as_keys(order[runs[held]]), first[held]
    at = np.flatnonzero(repeat)
    begins = _firsts(at - np.arange(len(at)))
    ends = np.r_[begins[1:], len(at)][: len(begins)] - 1
    seg = owner[at[begins]]
    shift = part["at"][seg] - part.begin[seg]
    return part["doc"][seg], at[begins] + shift, at[ends] + length + shift, seen


# --- the Spark job ------------------------------------------------------------------------------------

# Columns of a hashed segment. The key's 32 bits come on top of those that the shard tells.
HASHED = {"key": "<u4", "content": "<u4", "more": "<u2", "doc": "<i8", "at": "<i4", "size": "<u2"}
PACKED = "shard int, n int, bytes int, packed binary"
SPANS = "doc_id long, start int, stop int"


def _pack(shard: int, columns: dict[str, np.ndarray], kinds: dict[str, str], text: bytes = b"") -> dict:
    """One row for ``shard``; a negative ``n`` marks finished spans, which only pass through."""
    data = b"".join([*(columns[k].astype(kind).tobytes() for k, kind in kinds.items()), text])
    n = len(columns["doc"])
    return {"shard": int(shard), "n": n, "bytes": len(data), "packed": pa.compress(data, "zstd", asbytes=True)}


def _unpack(row: dict, kinds: dict[str, str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    data, at, columns = pa.decompress(row["packed"], row["bytes"], "zstd", asbytes=True), 0, {}
    for k, kind in kinds.items():
        columns[k] = np.frombuffer(data, kind, abs(row["n"]), at)
        at += columns[k].nbytes
    return columns, np.frombuffer(data, np.uint8, offset=at)


def _pack_spans(shard: int, spans: Spans) -> list[dict]:
    if not len(spans[0]):
        return []
    row = _pack(shard, dict(zip(FINISHED, spans, strict=True)), FINISHED)
    return [row | {"n": -row["n"]}]


FINISHED = {"doc": "<i8", "start": "<i4", "stop": "<i4"}


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    by = np.argsort(shard, kind="stable")
    starts = _firsts(shard[by])
    for rows in np.split(by, starts[1:]):
        if len(rows):
            yield shard[rows[0]], rows


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("shard", pa.int32()), ("n", pa.int32()), ("bytes", pa.int32()), ("packed", pa.binary())]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Texts laid end to end, up to SLICE bytes a time; longer texts in pieces that overlap by a window."""
    texts, ids, ats, held = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = np.frombuffer(text.as_py() or b"", np.uint8)
            for at in range(0, max(1, len(text) - length + 1), SLICE):
                piece = text[at : at + SLICE + length - 1]
                if len(piece) >= length:
                    texts.append(piece)
                    ids.append(doc)
                    ats.append(at)
                    held += len(piece)
                if held >= SLICE:
                    yield texts, ids, ats
                    texts, ids, ats, held = [], [], [], 0
    if texts:
        yield texts, ids, ats


def _hashed_segments(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Hashes of all segments, dealt by minimizer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (pieces, ids, ats) in enumerate(_pieces(batches, length)):
            sizes = np.array([len(t) for t in pieces])
            cut = cut_segments(np.concatenate(pieces), np.array(ids), np.array(ats), sizes, length)
            content = cut.content()
            first, later = cut.repeated(content)
            spans = merged(cut["doc"][later], cut["at"][later], cut["at"][later] + cut["size"][later])
            key, content = cut["key"][first].astype(np.uint64), content[first]
            hashed = {k: cut[k][first] for k in ("doc", "at", "size")}
            hashed |= {"key": (key // np.uint64(shards)) & np.uint64(0xFFFFFFFF), "content": content >> _U32, "more": content & np.uint64(0xFFFF)}
            rows = [
                _pack(shard, {k: v[at] for k, v in hashed.items()}, HASHED)
                for shard, at in _by_shard((key % np.uint64(shards)).astype(np.int64))
            ]
            yield _batch(rows + _pack_spans(turn % shards, spans))

    return texts.mapInArrow(run, PACKED)


def _compare_hashes(shard: pa.Table, shards: int) -> pa.Table:
    """Spans that a smaller document holds whole (no key), and segments (with key) whose text has to be compared."""
    found, parts = [tuple(np.zeros(0, np.int64) for _ in range(4))], []
    for row in shard.to_pylist():
        columns, _ = _unpack(row, FINISHED if row["n"] < 0 else HASHED)
        if row["n"] < 0:
            found.append((*columns.values(), np.full(-row["n"], -1)))
        else:
            parts.append(columns)
    if parts:
        number = row["shard"]
        key, content, more, doc, at, size = (np.concatenate([p[k] for p in parts]) for k in HASHED)
        content = (key.astype(np.uint64) << _U32) | content
        by = np.lexsort((doc, more, content))
        content, more, doc, at, size = content[by], more[by], doc[by], at[by], size[by]
        starts = _firsts(content, more)
        later = doc > np.repeat(doc[starts], np.diff(np.r_[starts, len(doc)]))
        found.append((doc[later], at[later], at[later] + size[later], np.full(later.sum(), -1)))
        key, doc, at, size = (content[~later] >> _U32).astype(np.int64), doc[~later], at[~later], size[~later]
        starts = _firsts(key)
        runs = np.diff(np.r_[starts, len(key)])
        open_ = np.repeat(np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts), runs)
        found.append((doc[open_], at[open_], at[open_] + size[open_], key[open_] * shards + number))
    doc, start, stop, key = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"doc_id": doc, "start": start.astype(np.int32), "stop": stop.astype(np.int32), "key": key})


def _deal_texts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Texts of the segments that are still open, dealt by minimizer; finished spans pass through."""
    for turn, batch in enumerate(batches):
        spans, ids, texts = batch.columns[:3]
        ids, texts = ids.to_numpy(zero_copy_only=False), texts.cast(pa.large_binary())
        owner = np.repeat(np.arange(len(ids)), spans.value_lengths().to_numpy(zero_copy_only=False))
        start, stop, key = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
        done, left = np.flatnonzero(key < 0), np.flatnonzero(key >= 0)
        segments = Segments(
            {"key": key[left], "doc": ids[owner[left]], "at": start[left], "size": (stop - start)[left]},
            np.frombuffer(texts.buffers()[2], np.uint8),
            offsets[owner[left]] + start[left],
        )
        rows = []
        for shard, at in _by_shard(key[left] % shards):
            part = segments.take(at)
            rows.append(_pack(shard, part.columns, Segments.kinds, part.text.tobytes()))
        yield _batch(rows + _pack_spans(turn % shards, merged(ids[owner[done]], start[done], stop[done])))


def _compare_texts(shard: pa.Table, length: int) -> pa.Table:
    found, parts = [], []
    for row in shard.to_pylist():
        columns, text = _unpack(row, FINISHED if row["n"] < 0 else Segments.kinds)
        if row["n"] < 0:
            found.append(tuple(columns.values()))
        else:
            parts.append(Segments(columns, text))
    if parts:
        found.append(find_repeats(Segments.joined(parts), length))
    doc, start, stop = merged(*(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)))
    return pa.table({"doc_id": doc, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Byte spans ``(doc_id, start, stop)`` of texts that smaller documents hold too; they may overlap."""
    return _spans_of(_texts(docs), length)


def _spans_of(texts: DataFrame, length: int) -> DataFrame:
    shards = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = _hashed_segments(texts.select("id", "utf8"), length, shards).groupBy("shard")
    compared = hashed.applyInArrow(lambda t: _compare_hashes(t, shards), f"{SPANS}, key long")
    by_doc = compared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "key")).alias("spans"))
    dealt = texts.join(by_doc, F.col("id") == F.col("doc_id")).select("spans", *texts.columns).mapInArrow(lambda batches: _deal_texts(batches, shards), PACKED)
    return dealt.groupBy("shard").applyInArrow(lambda t: _compare_texts(t, length), SPANS)


def _texts(docs: DataFrame, *carried: Column) -> DataFrame:
    """Ids, bytes and ``carried`` columns.

    Both joins take them in this very form, so Spark shuffles the texts once and reads them twice.
    """
    return docs.where("doc_id IS NOT NULL").select(*_text_columns(), *carried)


def _text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("utf8")]


def cut_repeats(docs: DataFrame, length: int = 50, *carried: Column) -> DataFrame:
    """Texts without the bytes that a smaller document holds in a run of ``length`` bytes or more.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs), and with the ``carried`` columns. NULL texts count as empty. Rows without
    ``doc_id`` have no place in the order: they stay whole and remove nothing
    elsewhere. Rows that share a ``doc_id`` are taken as copies of one row, so
    none removes bytes of another.
    """
    texts = _texts(docs, *carried)
    spans = _spans_of(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    unnamed = docs.where("doc_id IS NULL").select(F.lit(None).alias("spans"), *_text_columns(), *carried)
    more = texts.columns[2:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(t.as_py() or b"", s.as_py()) for s, t in zip(batch.column(0), batch.column(2), strict=True)]
            kept, size, removed, n = zip(*rows, strict=True) if rows else ([], [], [], [])
            arrays = [batch.column(1), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, n))]
            yield pa.RecordBatch.from_arrays(
                [*arrays, *batch.columns[3:]], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *more]
            )

    named = texts.join(spans, F.col("id") == F.col("doc_id"), "left").select("spans", *texts.columns)
    kinds = T.StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return named.unionByName(unnamed).mapInArrow(cut, T.StructType([*kinds, *texts.schema[2:]]))


def _without(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int, int]:
    if not spans:
        return text, len(text), 0, 0
    start, stop = (np.array([s[k] for s in spans], np.int64) for k in ("start", "stop"))
    _, start, stop = merged(np.zeros(len(spans), np.int64), start, np.minimum(stop, len(text)))
    edges = [0, *np.stack([start, stop], 1).ravel().tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(text), len(text) - len(kept), len(start)


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated bytes cut out of ``text`` and ``n_chars`` counted anew; documents left without a word go.

    Characters that a cut splits are dropped, as are replacement characters in
    such texts. Rows that repeat a ``doc_id`` are taken as copies, which are cut alike and all stay.
    Documents that were empty before stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.col("text").isNull().alias("text")).alias("row")
    changed = F.col("n_removed") > 0
    whole = F.col("kept").cast("string")
    valid = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    cut = cut_repeats(docs, length, row).select("row", changed.alias("changed"), F.when(changed, valid).otherwise(whole).alias("text"))
    left = cut.where(~F.col("changed") | (F.length(F.btrim("text", F.lit(" \t\n\r\x0b\x0c"))) > 0))
    new = {
        "text": F.when(~F.col("row.text"), F.col("text")),
        "n_chars": F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(F.col("row.n_chars") if "n_chars" in docs.columns else None),
    }
    return left.select([new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
