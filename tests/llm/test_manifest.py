"""The Merkle manifest against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of the nodes' tree and, for each of them, its siblings with their side."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            other = at[i] ^ 1
            if other < len(nodes):
                proof.append((other < at[i], nodes[other]))
            else:
                proof.append((False, ""))
            at[i] //= 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain(rows):
    """leaf, subroot, root and proof by (id, digest) of ``rows`` = (part, id, digest)."""
    parts = defaultdict(list)
    for part, key, digest in rows:
        parts[part].append((key is not None, key or 0, digest))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    tops, own = zip(*(tree([d for *_, d in sorted(parts[p])]) for p in order))
    root, over = tree(list(tops))
    return sorted(
        (part or "", digest, top, root, tuple(proof + up))
        for part, top, proofs, up in zip(order, tops, own, over, strict=True)
        for (*_, digest), proof in zip(sorted(parts[part]), proofs, strict=True)
    )


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(part, i, sha(str(part), str(i))) for part, n in ((None, 3), ("", 1), ("de", 21), ("é", 8), ("en", 1)) for i in range(n)]
    rows += [("de", 5, sha("again")), ("de", None, sha("unnamed")), rows[9]]
    leaves = spark.createDataFrame(rows, "part string, id long, digest string").withColumn("tree", F.lit("clash"))
    found = merkle.prove(leaves)
    assert {"part", "id", "digest", "tree", "subroot", "root", "proof"} == set(found.columns)
    folded = found.withColumn("folded", merkle.folded(F.col("digest"), F.col("proof"))).collect()
    assert all(r["folded"] == r["root"] for r in folded)
    got = sorted((r["part"] or "", r["digest"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in folded)
    assert got == plain(rows)
    assert merkle.prove(leaves.limit(0)).count() == 0


def test_changed_documents_lead_to_another_root(spark, docs, made_up):
    counted = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    changed = F.col("doc_id") % 3 == 0
    rows = jobs.manifest_proofs(counted.withColumn("found_n_chars", F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars")))).collect()
    texts = {r[0]: r[1] for r in made_up}
    assert len(rows) == len(made_up)
    for r in rows:
        assert r["verified"] == (r["doc_id"] is None or r["doc_id"] % 3 != 0 or texts[r["doc_id"]] is None)
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want = {sha(*map(frame, (r[0], r[3], r[2], None if r[1] is None else len(r[1]), r[1]))) for r in made_up}
    assert {r["leaf"] for r in rows} == want
