"""Near-duplicate grouping by SimHash fingerprints and covering hash tables.

Every document gets a 64-bit fingerprint of its word shingles. Two documents
are near copies if their fingerprints differ in at most ``max_distance`` bits;
groups are the connected components of that relation.

Pairs are found by covering locality-sensitive hashing. Each bit position
carries a non-zero code of ``max_distance + 1`` bits, and table ``v`` keeps the
positions whose code has an odd overlap with ``v``. For any ``max_distance``
positions some ``v`` is orthogonal to all their codes, so the fingerprints of
any pair within the radius are equal under that table's mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import checkpoint_root

HASH_SEED = 42
BITS = 64
# Fingerprints under one key of one table before the key is split by a second set of masks.
CROWDED = 2048
# Runs up to this length are compared in bulk; longer ones by a search that never lists all pairs.
SHORT_RUN = 8

_LANE = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the ASCII-lower-cased word shingles of ``text``; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)))
    else:
        words = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w, HASH_SEED) for w in words), np.uint64, len(words))
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255 * 256):
        # One byte lane per bit counts up to 255 hashes before the lanes are widened.
        lanes = (hashes[None, at : at + 255 * 256] >> _SHIFTS) & _LANE
        sums = np.add.reduceat(lanes, np.arange(0, lanes.shape[1], 255), axis=1)
        ones += np.ascontiguousarray(sums).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    packed = np.packbits((2 * ones.T > len(words)).ravel(), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``; any ``radius`` of them are all left out by at least one mask."""
    codes = range(1, 2 ** (radius + 1))
    coded = list(zip(positions, cycle(codes)))
    return [sum(1 << p for p, code in coded if (code & v).bit_count() % 2) for v in codes]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _run_links(fps: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that connect all of ``fps`` that are connected within the radius, at most one per fingerprint."""
    left, right, rest = [], [], fps
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found)
                rest = rest[~near]
    return left, right


def _bucket_links(table: np.ndarray, key: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal (table, key) of sorted rows."""
    starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[starts, len(fps)])
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    after = np.repeat(starts + sizes, sizes) - np.arange(len(fps))
    for step in range(1, SHORT_RUN):
        at = np.flatnonzero(short & (after > step))
        at = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= radius]
        left.append(fps[at])
        right.append(fps[at + step])
    for i in np.flatnonzero(sizes > SHORT_RUN):
        more = _run_links(fps[starts[i] : starts[i] + sizes[i]], radius)
        left += more[0]
        right += more[1]
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fp``) that connect every pair within ``radius`` bits.

    A key shared by more than ``CROWDED`` fingerprints is split by a second set
    of masks over the bits that its table leaves free, which again covers every
    pair. The bits then still free bound how many fingerprints can share a key.
    """
    first = covering_masks(list(range(BITS)), radius)
    second = [
        [m | n for n in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)] for m in first
    ]
    tables = F.array(
        *[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(first)]
    )
    keyed = distinct.select("fp", F.inline(tables))
    shared = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in second])
    split = F.when(
        F.col("n") > CROWDED,
        F.transform(
            F.get(finer, F.col("t")),
            lambda m, i: F.struct(
                ((F.col("t") + 1) * 1000 + i).cast("int").alias("t"), F.col("fp").bitwiseAND(m).alias("key")
            ),
        ),
    ).otherwise(F.array(F.struct("t", "key")))
    rows = keyed.join(shared, ["t", "key"]).select("fp", split.alias("keys")).select("fp", F.inline("keys"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                new[2] = new[2].view(np.uint64)
                held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
                if held[0][0] == held[0][-1] and held[1][0] == held[1][-1]:
                    continue
                # The last key may go on in the next batch.
                cut = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))[-1] + 1
            elif held is None:
                return
            else:
                cut = len(held[0])
            a, b = _bucket_links(*(x[:cut] for x in held), radius)
            held = [x[cut:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return (
        rows.select("t", "key", "fp")
        .repartition("t", "key")
        .sortWithinPartitions("t", "key")
        .mapInArrow(run, "a long, b long")
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups documents (``doc_id``, ``text``) whose fingerprints are linked by at most ``max_distance`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group. Texts without
    words, NULL ones included, share fingerprint zero. A row without ``doc_id``
    takes part, but never names a group; a group of only such rows has a NULL
    ``component_id``. Other columns of ``docs`` are ignored.

    Only fingerprints are shuffled, each distinct one once, so any number of
    exact copies costs no more than one.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fp"), max_distance))
    grouped = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    Rows that repeat a document (same ``doc_id`` and text) are reduced to one.
    Rows without ``doc_id`` cannot be matched to a group and stay.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id IS NULL"))
