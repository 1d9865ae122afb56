"""Frames of made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


@pytest.fixture(scope="session")
def made_up():
    """Rows invented for the tests: prose from a few syllables, copies, near copies, shared passages and odd texts.

    The column ``n_words`` clashes with a name that several operators use.
    """
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "né", "tu", "Ri", "so"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(60)
    texts = [prose(rng.randint(60, 150)) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{prose(70)} {shared} {prose(5)}", f"{shared}\n{prose(80)}"]
    texts += [None, "", " \t\n", "one", "Two words", "same line\n" * 40, "x" * 300, prose(20_000), "<|endoftext|> \u212a \x1f | # 12"]
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 4}", "?") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[2], None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
