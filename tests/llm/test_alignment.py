"""Alignment of two tokenizers against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starmart.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the folder of tokenizer files")


@pytest.fixture(scope="module")
def both():
    return alignment.Tokenizers(
        Path(FOLDER, "byte_bpe_50k.json").read_text(encoding="utf-8"), Path(FOLDER, "piece_bpe_32k.model").read_bytes()
    )


def groups_of(text, both):
    """Lists (ids of the first, ids of the second) of every group, token by token."""
    both.load()
    first = Tokenizer.from_str(both.sources[0])
    first.encode_special_tokens = True
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = both.second.encode(text) if text else []
    ends = []
    for ids, entries in ((a, both.bytes_a), (b, both.bytes_b)):
        whole, at = b"", []
        for i in ids:
            whole += entries[i].as_py()
            at.append(len(whole))
        if text and whole != b" " + text.encode():
            return []
        ends.append(at)
    found, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        one, other = ends[0].index(end) + 1, ends[1].index(end) + 1
        found.append((a[i:one], b[j:other]))
        i, j = one, other
    return found


def plain(rows, both):
    texts = [(r[0], groups_of(r[1] or "", both)) for r in rows]
    links = [Counter((a, b) for one, other in groups for a in one for b in other) for _, groups in texts]
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for (doc, groups), found in zip(texts, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sums = [sum(found.values()), sum(n for p, n in found.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in found.items())]
        sizes = [sum(len(g[s]) for g in groups) for s in (0, 1)]
        out.append((doc, *sizes, len(groups), *sums, hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent, links", [(1 << 20, 1 << 22), (300, 50), (0, 1)])
def test_links_match_a_plain_search(spark, monkeypatch, both, frequent, links):
    """Also with few or no pairs in the broadcast table, and with few links expanded at once."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "LINKS", links)
    monkeypatch.setattr(alignment, "SLICE", 500)
    texts = ["The cat sat.", "the  cat\n sat 1234567 naïve 漢字 🙂", None, "", " ", "x" * 90, "a ▁ b", "<s> <|endoftext|> <0x41>", "\x00\x01"]
    texts += ["The cat sat on unbelievable electroencephalograms. " * 30, "The cat sat."]
    rows = [*enumerate(texts), (1, "repeated id"), (None, "The cat")]
    table = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'clash' AS row", "1 AS pairs")
    found = alignment.score_links(table.repartition(3), both)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, both)


def test_empty_table(both, no_docs):
    assert alignment.score_links(no_docs, both).collect() == []
