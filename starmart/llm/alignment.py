"""Alignment of two tokenizers: which tokens of one stand where which tokens of the other do.

Every text is encoded by a byte-level BPE and by a piece tokenizer. Where tokens of both end at
the same byte, the text falls into groups; all tokens of a group are linked
with each other. How many documents link two entries of the vocabularies tells which of them
correspond, as is needed to carry embeddings or probabilities over.

Tasks work on Arrow columns: token lists are flattened with their parent
document, cumulative sums of token sizes give the bytes at which tokens end,
a hash join on document and end finds the cuts, and a second one on the groups the links. Each
task counts its own pairs, and Spark adds these counts up.
To look counts up again, the most frequent pairs are broadcast as a table of bounded
size; rarer ones, none of which many documents share, are joined.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import BYTE_LETTERS, PRE_TOKENS
from starmart.session import checkpoint_root

# Bytes of text encoded at once.
SLICE = 1 << 20
# Links expanded at once, as far as single groups allow.
LINKS = 1 << 22
# Pairs that a task counts before it hands them on, and pairs that are broadcast.
PARTIAL = 1 << 20
FREQUENT = 1 << 20

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, links array<long>"
)


class Tokenizers:
    """Both tokenizers and the bytes of their entries, built from the files' content on first use in a process.

    The byte-level one runs in a faster library, which takes the order of merges
    as ranks and splits texts by the same pattern.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.sources = byte_level_json, piece_model

    def __getstate__(self) -> dict:
        return {"sources": self.sources}

    def load(self) -> Tokenizers:
        if "first" in vars(self):
            return self
        import sentencepiece
        import tiktoken

        model = json.loads(self.sources[0])["model"]
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        letters = {ord(letter): byte for byte, letter in BYTE_LETTERS.items()}
        tokens = list(dict.fromkeys([*BYTE_LETTERS.values(), *merges]))
        as_bytes = [t.translate(letters).encode("latin-1") for t in tokens]
        self.ids = np.array([model["vocab"][t] for t in tokens])
        first = tiktoken.Encoding("byte level", pat_str=PRE_TOKENS, mergeable_ranks={b: i for i, b in enumerate(as_bytes)}, special_tokens={})
        by_id = dict(zip(self.ids.tolist(), as_bytes, strict=True))
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())

        second = sentencepiece.SentencePieceProcessor(model_proto=self.sources[1])
        pieces = [second.id_to_piece(i) for i in range(second.vocab_size())]
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            pa.binary(),
        )
        self.width = max(len(self.bytes_a), len(self.bytes_b))
        # Ids as text with the mark that follows: inside a side, between sides, between groups, at the end.
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.width)])
        self.second, self.first = second, first
        return self

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token lists of both; empty in both for texts that either does not give back byte by byte."""
        a = _lists([self.first.encode_ordinary(" " + t) for t in texts])
        a = pa.ListArray.from_arrays(a.offsets, pa.array(self.ids[a.values.to_numpy()]))
        b = _lists(self.second.encode(texts, num_threads=1))
        wholes = zip(texts, _joined(a, self.bytes_a), _joined(b, self.bytes_b), strict=True)
        fit = [bool(text) and one == other == b" " + text.encode() for text, one, other in wholes]
        if not all(fit):
            a, b = (_lists([ids if ok else [] for ok, ids in zip(fit, x.to_pylist(), strict=True)]) for x in (a, b))
        return a, b


def _lists(rows: list[list[int]]) -> pa.ListArray:
    return pa.array(rows, pa.list_(pa.int64()))


def _slices(strings: pa.Array, bounds: np.ndarray) -> Iterator[bytes]:
    """The strings from each bound to the next one as one; Arrow keeps them end to end already."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset :]
    data = memoryview(strings.buffers()[2] or b"")
    for start, stop in zip(offsets[bounds[:-1]].tolist(), offsets[bounds[1:]].tolist()):
        yield bytes(data[start:stop])


def _joined(lists: pa.ListArray, entries: pa.Array) -> Iterator[bytes]:
    return _slices(entries.take(lists.flatten()), lists.offsets.to_numpy())


def _ends(lists: pa.ListArray, entries: pa.Array, name: str) -> pa.Table:
    """Document, last byte and number of every token."""
    ids, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(pc.binary_length(entries).cast(pa.int64()).take(ids)).to_numpy()
    before = np.append(0, total)[lists.offsets.to_numpy()[:-1]]
    return pa.table({"doc": doc, "end": total - before[doc.to_numpy()], name: np.arange(len(ids))})


def _groups(a: pa.ListArray, b: pa.ListArray, both: Tokenizers) -> tuple[np.ndarray, ...]:
    """Every group's document and the numbers of its last tokens."""
    cuts = _ends(a, both.bytes_a, "a").join(_ends(b, both.bytes_b, "b"), ["doc", "end"], join_type="inner", use_threads=False)
    doc, last_a, last_b = (cuts[c].to_numpy() for c in ("doc", "a", "b"))
    by = np.argsort(last_a)
    return doc[by], last_a[by], last_b[by]


def _link(ids_a: np.ndarray, ids_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, doc: np.ndarray, width: int) -> pa.Table:
    """Pairs of ids that share a group, by document, with their number of links."""
    sides = []
    for ids, size, name in ((ids_a, size_a, "a"), (ids_b, size_b, "b")):
        side = pa.table({"group": np.repeat(np.arange(len(size)), size), name: ids})
        # Equal ids of a group become one row, so a long group of few ids stays small.
        sides.append(side.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"]))
    met = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
    pair = met["a"].to_numpy() * width + met["b"].to_numpy()
    found = pa.table({"doc": doc[met["group"].to_numpy()], "pair": pair, "links": pc.multiply(met["n_a"], met["n_b"])})
    return found.group_by(["doc", "pair"], use_threads=False).aggregate([("links", "sum")])


def _pairs(a: pa.ListArray, b: pa.ListArray, groups: tuple[np.ndarray, ...], width: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Each document's linked pairs in ascending order, and how often it links them."""
    doc, *last = groups
    starts = [np.append(0, x + 1) for x in last]
    sizes = [np.diff(s) for s in starts]
    ids = [a.flatten().to_numpy(), b.flatten().to_numpy()]
    # Most groups are one token on either side and need no join.
    single = (sizes[0] == 1) & (sizes[1] == 1)
    one, other = (x[at[single]] for x, at in zip(ids, last, strict=True))
    pairs = {"doc": doc[single].astype(np.int64), "pair": one * width + other, "links_sum": np.ones(len(one), np.int64)}
    parts = [pa.table(pairs)]

    long = np.repeat(~single, sizes[0]), np.repeat(~single, sizes[1])
    ids = [x[kept] for x, kept in zip(ids, long, strict=True)]
    doc, sizes = doc[~single], [x[~single] for x in sizes]
    starts = [np.append(0, np.cumsum(x)) for x in sizes]
    block = np.cumsum(sizes[0] * sizes[1]) // LINKS
    bounds = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(doc)]
    for lo, hi in zip(bounds, bounds[1:]):
        tokens = [x[s[lo] : s[hi]] for x, s in zip(ids, starts, strict=True)]
        parts.append(_link(*tokens, *(s[lo:hi] for s in sizes), doc[lo:hi].astype(np.int64), width))
    merged = pa.concat_tables(parts).group_by(["doc", "pair"], use_threads=False).aggregate([("links_sum", "sum")])
    owner, pair, links = (merged[c].to_numpy() for c in ("doc", "pair", "links_sum_sum"))
    by = np.lexsort((pair, owner))
    offsets = pa.array(np.searchsorted(owner[by], np.arange(len(a) + 1)).astype(np.int32))
    return tuple(pa.ListArray.from_arrays(offsets, pa.array(x[by], pa.int64())) for x in (pair, links))


def _group_digests(a: pa.ListArray, b: pa.ListArray, groups: tuple[np.ndarray, ...], both: Tokenizers) -> list[str]:
    """SHA-256 of each document's groups as ``a1,a2|b1;a3|b2,b3``; documents without tokens have an empty one."""
    doc, last_a, last_b = groups
    marks = [np.zeros(len(x.flatten()), np.int64) for x in (a, b)]
    marks[0][last_a] = 1
    marks[1][last_b] = np.where(np.append(doc[1:] != doc[:-1], True)[: len(doc)], 3, 2)
    # A token stands behind its own side's earlier tokens and those of the other side's earlier groups.
    ahead_a = np.repeat(np.append(0, last_b + 1)[: len(doc)], np.diff(np.append(-1, last_a)))
    ahead_b = np.repeat(last_a + 1, np.diff(np.append(-1, last_b)))
    text = np.zeros(len(marks[0]) + len(marks[1]), np.int64)
    text[np.arange(len(marks[0])) + ahead_a] = a.flatten().to_numpy() + marks[0] * both.width
    text[np.arange(len(marks[1])) + ahead_b] = b.flatten().to_numpy() + marks[1] * both.width
    bounds = a.offsets.to_numpy() + b.offsets.to_numpy()
    return [hashlib.sha256(t).hexdigest() if t else "" for t in _slices(both.names.take(pa.array(text)), bounds)]


def _aligned(batch: pa.RecordBatch, both: Tokenizers) -> pa.RecordBatch:
    row, doc_id, texts = batch.columns
    a, b = both.encode([t or "" for t in texts.to_pylist()])
    groups = _groups(a, b, both)
    pairs, links = _pairs(a, b, groups, both.width)
    counts = [pa.array(np.diff(x.offsets.to_numpy()), pa.int64()) for x in (a, b)]
    n_groups = pa.array(np.bincount(groups[0], minlength=len(row)), pa.int64())
    columns = [row, doc_id, *counts, n_groups, pa.array(_group_digests(a, b, groups, both), pa.string()), pairs, links]
    return pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"])


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about SLICE bytes of text."""
    for batch in batches:
        block = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy(), dtype=np.int64) // SLICE
        bounds = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(batch)]
        for lo, hi in zip(bounds, bounds[1:]):
            yield batch.slice(lo, hi - lo)


def align(docs: DataFrame, both: Tokenizers) -> DataFrame:
    """Each row's token counts, groups and linked pairs, stored in the checkpoint folder.

    ``pairs`` holds the linked ids as ``a * width + b``, ``links`` how often the text links
    them; ``row`` tells rows apart that share a ``doc_id``. Texts that are NULL or empty, or that a tokenizer
    does not give back byte by byte, have no tokens.
    """
    data = docs.sparkSession.sparkContext.broadcast(both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(batches):
            yield _aligned(batch, data.value.load())

    rows = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = f"{checkpoint_root(docs.sparkSession)}/aligned-{uuid.uuid4().hex}"
    rows.mapInArrow(run, ALIGNED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(ALIGNED).parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how many documents link each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            new = pc.list_flatten(batch.column(0))
            new = pa.table({"pair": new, "n": np.ones(len(new), np.int64)})
            held = pa.concat_tables([held, new]).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            if len(held) >= PARTIAL:
                yield from held.to_batches()
                held = held.slice(0, 0)
        yield from held.to_batches()

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent pairs, FREQUENT at most: all that occur at least some power of two times."""
    power = F.length(F.bin("n")).alias("power")
    least, held = 64, 0
    for row in counts.groupBy(power).count().orderBy(F.desc("power")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["power"]
    return counts.where(power >= least)


def score_links(docs: DataFrame, both: Tokenizers) -> DataFrame:
    """Per row of ``docs``: tokens, groups and links of both tokenizers, and how common the links are in the corpus.

    ``count_sum`` adds up, over all links, how many documents link the same two
    ids, and ``n_best`` counts the links that no other id of the second tokenizer beats for
    their id of the first one, ties included. An empty table gives an empty one; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    sc = docs.sparkSession.sparkContext
    aligned = align(docs, both)
    counts = pair_counts(aligned).checkpoint()
    width = both.load().width
    # One number for each entry of the first vocabulary.
    best = np.zeros(width, np.int64)
    for row in counts.groupBy((F.col("pair") / width).cast("long").alias("a")).agg(F.max("n").alias("n")).toLocalIterator():
        best[row["a"]] = row["n"]
    known = _frequent(counts).toArrow().sort_by("pair")
    table = sc.broadcast((known["pair"].to_numpy(), known["n"].to_numpy(), best))

    def look_up(pairs: np.ndarray) -> np.ndarray:
        """Documents that link each pair; 0 for pairs that are not in the table."""
        keys, n, _ = table.value
        if not len(keys):
            return np.zeros(len(pairs), np.int64)
        slot = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        return np.where(keys[slot] == pairs, n[slot], 0)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, links = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("pairs", "links"))
            n = look_up(pairs)
            first = n == table.value[2][pairs // width]
            bounds = np.append(0, np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (links, links * (first & (n > 0)), links * n)]
            kept = batch.select(["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], names=[*kept.schema.names, "n_links", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, links = (pc.list_flatten(batch.column(c)) for c in ("pairs", "links"))
            row = batch.column("row").take(pc.list_parent_indices(batch.column("pairs")))
            left = pa.array(look_up(pairs.to_numpy()) == 0)
            yield pa.RecordBatch.from_arrays([x.filter(left) for x in (row, pairs, links)], names=["row", "pair", "links"])

    sums = aligned.mapInArrow(
        frequent,
        "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long",
    )
    top = counts.groupBy((F.col("pair") / width).cast("long").alias("a")).agg(F.max("n").alias("top"))
    ranked = counts.withColumn("a", (F.col("pair") / width).cast("long")).join(F.broadcast(top), "a")
    rest = (
        aligned.select("row", "pairs", "links")
        .mapInArrow(rare, "row long, pair long, links long")
        .join(ranked, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("links")).otherwise(0)).alias("best"), F.sum(F.col("links") * F.col("n")).alias("sum"))
    )
    more = lambda column, extra: (F.col(column) + F.coalesce(F.col(extra), F.lit(0))).alias(column)
    return sums.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", more("n_best", "best"), more("count_sum", "sum"), "groups_sha256"
    )
