"""A Merkle manifest: one hash for a whole dataset, and for every row the proof that it belongs to it.

Rows are the leaves. Those of one part of the dataset (a language, say) stand in
order and are hashed in pairs, level by level, up to the part's subroot; a last
node without a partner is hashed alone. Subroots are hashed in the same way up to the root.

Every node is labelled with the interval of leaf ranks that it covers, so an
ancestor's interval contains those of its descendants, and a node's sibling
covers what remains of the parent's interval without its own. Levels are dealt
in buckets of ten: one bucket of a subtree holds at most 1024 nodes of its
lowest level, whatever share of the rows a part has. Subtrees are hashed upwards
bucket by bucket; on the way down, a join by the containing interval hands each
subtree the path that leads from its top to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.operators.keys import assign_ordered_keys
from starmart.session import checkpoint_root

# Levels of one bucket.
LEVELS = 10
PATH = "array<struct<on_left: boolean, digest: string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value; ``-`` stands for NULL."""
    texts = [c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(node: Column, step: Column) -> Column:
        pair = F.when(step["on_left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"]))
        return F.sha2(pair.cast("binary"), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, one after another; a level without a sibling adds nothing."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["digest"]), "").cast("binary"), 256)


def _tiers(nodes: pa.Table, level: int) -> list[dict[int, tuple[int, str]]]:
    """The levels of one bucket, lowest first: the start of each node's interval with its end and digest."""
    size, height = nodes["size"][0].as_py(), nodes["height"][0].as_py()
    ranked = sorted(zip(nodes["rank"].to_pylist(), nodes["digest"].to_pylist(), strict=True))
    tiers = [{rank << level: (min((rank + 1) << level, size), digest) for rank, digest in ranked}]
    for width in (2 << up for up in range(level, min(level + LEVELS, height))):
        parents: dict[int, tuple[int, str]] = {}
        for start, (end, digest) in tiers[-1].items():
            begin = start - start % width
            parents[begin] = (end, parents[begin][1] + digest if begin in parents else digest)
        tiers.append({start: (end, hashlib.sha256(pair.encode()).hexdigest()) for start, (end, pair) in parents.items()})
    return tiers


def _path(tiers: list[dict[int, tuple[int, str]]], start: int, level: int) -> list[dict]:
    """The siblings that a node meets on its way to the top of its bucket."""
    path = []
    for step, (tier, above) in enumerate(zip(tiers, tiers[1:])):
        end = tier[start][0]
        parent = start - start % (2 << (level + step))
        if parent < start:
            path.append({"on_left": True, "digest": tier[parent][1]})
        elif end < above[parent][0]:
            path.append({"on_left": False, "digest": tier[end][1]})
        else:
            path.append({"on_left": False, "digest": ""})
        start = parent
    return path


def _tops(nodes: DataFrame, level: int) -> DataFrame:
    """The highest node of every subtree in a bucket, as the next bucket's lowest nodes."""

    def top(subtree: pa.Table) -> pa.Table:
        (_, digest), = _tiers(subtree, level)[-1].values()
        row = {k: subtree[k][0].as_py() for k in ("tree", "size", "height", "block")}
        return pa.Table.from_pylist([{**row, "rank": row["block"], "digest": digest}]).select(kinds.names)

    kinds = nodes.select("tree", "size", "height", "rank", "digest").schema
    return _by_subtree(nodes, F.shiftright("rank", LEVELS)).applyInArrow(top, kinds)


def _by_subtree(nodes: DataFrame, block: Column) -> GroupedData:
    """``nodes`` grouped by tree and ``block``.

    The key is one text, so Spark cannot take rows that already lie together by
    tree for grouped, which would leave a large tree to one task.
    """
    return nodes.withColumn("block", block).groupBy(F.concat(F.col("block").cast("string"), F.lit(" "), "tree"))


def _paths(nodes: DataFrame, above: DataFrame, level: int) -> DataFrame:
    """``nodes`` with the path to the root: within their subtree, then on from the subtree's top as ``above`` has it."""
    kept = [c for c in nodes.columns if c not in ("size", "height")]

    def attach(subtree: pa.Table, tops: pa.Table) -> pa.Table:
        if not len(subtree):
            return kinds.empty_table()
        tiers = _tiers(subtree, level)
        rest, root = tops["path"][0].as_py(), tops["root"][0].as_py()
        paths = [_path(tiers, rank << level, level) + rest for rank in subtree["rank"].to_pylist()]
        columns = [*(subtree[c].cast(kinds.field(c).type) for c in kept), pa.array(paths, kinds.field("path").type)]
        return pa.Table.from_arrays([*columns, pa.array([root] * len(paths))], schema=kinds)

    out = nodes.select(*kept, F.lit(None).cast(PATH).alias("path"), F.lit("").alias("root"))
    kinds = _arrow(out)
    tops = _by_subtree(above.select("tree", "rank", "path", "root"), F.col("rank"))
    return _by_subtree(nodes, F.shiftright("rank", LEVELS)).cogroup(tops).applyInArrow(attach, out.schema)


def _arrow(df: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)


def _hash_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The lowest nodes of every bucket, and each tree's top."""
    highest = nodes.agg(F.max("height")).first()[0] or 0
    buckets = [nodes]
    for level in range(0, max(highest, 1), LEVELS):
        buckets.append(_tops(buckets[-1], level).checkpoint())
    return buckets[:-1], buckets[-1]


def _hand_down(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    for number in reversed(range(len(buckets))):
        above = _paths(buckets[number], above, number * LEVELS)
    return above


def _height(size: Column) -> Column:
    """Levels above the leaves: how often ``size`` nodes can be paired until one remains."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("long")


def prove(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` and returns each with its ``subroot``, ``root`` and ``proof``.

    ``leaves`` has a ``part`` (text or NULL), an ``id`` that orders its leaves, and a
    ``digest``; other columns come back as they are. NULL sorts first among parts and ids, and leaves with
    the same id stand in the order of their digests. A ``proof`` lists the siblings from
    the leaf up to the root; where a node has none, its digest is empty. No leaves give no rows.
    """
    checkpoint_root(leaves.sparkSession)
    # Marks tell a NULL part from an empty one and keep the order of bytes.
    part = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    rows = leaves.select(part.alias("tree"), F.col("id"), "digest", F.struct("*").alias("row")).checkpoint()
    placed = assign_ordered_keys(rows, "place", [F.col(c).asc_nulls_first() for c in ("tree", "id", "digest")])
    sizes = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    lowest = placed.join(sizes, "tree").select(
        "tree", "size", _height(F.col("size")).alias("height"), (F.col("place") - F.col("first")).alias("rank"), "digest", "row"
    )
    buckets, subroots = _hash_up(lowest)

    parts = assign_ordered_keys(subroots.select(F.col("tree").alias("name"), "digest"), "place", ["name"])
    n = F.lit(parts.count()).cast("long")
    over = parts.select(F.lit("").alias("tree"), n.alias("size"), _height(n).alias("height"), (F.col("place") - 1).alias("rank"), "digest", "name")
    over_buckets, root = _hash_up(over)
    to_root = root.select("tree", "rank", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = _hand_down(over_buckets, to_root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), "path", "root").checkpoint()

    proven = _hand_down(buckets, tops)
    subroot = subroots.select("tree", F.col("digest").alias("subroot"))
    return proven.join(subroot, "tree").select("row.*", "subroot", "root", F.col("path").alias("proof"))
