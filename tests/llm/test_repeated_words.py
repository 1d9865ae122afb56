"""Removal of repeated word passages against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm import debruijn, jobs


def plain(rows, length):
    """(id, kept, words, removed) of every row, from a dictionary of all windows."""
    first = {}
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    for doc, words in texts:
        for i in range(len(words) - length + 1) if doc is not None else ():
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - length + 1) if doc is not None else ():
            if first[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, kept, len(words), len(gone)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("length", [4, 50])
def test_removed_words_match_a_plain_search(spark, docs, made_up, length):
    found = [tuple(r) for r in debruijn.cut_repeated_words(docs, length).collect()]
    assert order(found) == order(plain(made_up, length))


def test_branching_passages_and_long_texts(spark, monkeypatch):
    """A passage that third documents share inside other words, runs of one word, and texts longer than a block."""
    monkeypatch.setattr(debruijn, "BLOCK", 64)
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n))
    shared = prose(30)
    rows = [(i, f"{prose(rng.randint(0, 40))} {shared} {prose(rng.randint(0, 40))}") for i in range(12)]
    rows += [(20 + i, "la " * (30 + 10 * i) + prose(3)) for i in range(4)]
    rows += [(30, f"{prose(200)} {shared}"), (31, rows[0][1] + " " + prose(150)), (32, rows[5][1].replace(" ", "\r\n\t"))]
    found = debruijn.cut_repeated_words(spark.createDataFrame(rows, "doc_id int, text string").repartition(5), 12)
    assert order(map(tuple, found.collect())) == order(plain(rows, 12))


def test_empty_table_and_digests(spark, no_docs, docs, made_up, tmp_path):
    assert debruijn.cut_repeated_words(no_docs).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, kept, n, gone in plain(made_up, 50)]
    assert order(map(tuple, jobs.repeated_word_passages(spark, str(tmp_path)).collect())) == order(want)
