"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters, one per word or word beginning
that is far more common in texts marked toxic, and pattern voters for shouting.
Voters that mostly vote together are joined into one. A generative label model
then estimates by expectation maximisation how often each voter is right, with
the given marks as one more fallible voter, and gives every training text a
posterior label. A linear classifier trained on those labels scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that the voters and the classifier are fitted on, and voters at most.
MAX_LABELLED = 30_000
MAX_VOTERS = 400
# How much more common a term must be in toxic texts, and in how many of them it must be.
MIN_LIFT = 20.0
MIN_TEXTS = 5
# Bytes of the word beginnings that are terms, besides whole words.
BEGINNINGS = (4, 5, 6, 8)
# Agreement (correlation) from which voters count as one.
TOGETHER = 0.6
PATTERNS = ("!shout", "!marks")

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def terms(text: str | None) -> set[bytes]:
    """Words, word beginnings (with a trailing ``*``) and patterns of a text."""
    text = text or ""
    found = set(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    for size in BEGINNINGS:
        found |= {w[:size] + b"*" for w in found if len(w) > size and w[-1:] != b"*"}
    return found | _patterns(text)


def _patterns(text: str) -> set[bytes]:
    found = set()
    if len(text) > 20 and text.isupper():
        found.add(b"!shout")
    if text.count("!") * 50 > len(text) > 0:
        found.add(b"!marks")
    return found


def matching(text: str | None, known: dict[bytes, int], sizes: tuple[int, ...] = BEGINNINGS) -> list[int]:
    """Numbers of the known terms that a text has."""
    text = text or ""
    words = set(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    found = [known[w] for w in words & known.keys()]
    for size in sizes:
        beginnings = {w[:size] for w in words if len(w) > size}
        found += [known[k] for b in beginnings if (k := b + b"*") in known]
    return found + [known[p] for p in _patterns(text) if p in known]


def find_lexicon(labelled: DataFrame) -> list[bytes]:
    """Terms much more common in toxic texts, from ``text`` and ``toxic`` of a bounded set of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[toxic].update(terms(text.as_py()))
            keys = list(counts[0].keys() | counts[1].keys())
            arrays = [pa.array(keys, pa.binary()), *(pa.array([counts[y][k] for k in keys], pa.int64()) for y in (1, 0))]
            yield pa.RecordBatch.from_arrays(arrays, names=["term", "toxic", "clean"])

    sizes = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return []
    counted = labelled.select("text", "toxic").mapInArrow(run, "term binary, toxic long, clean long")
    totals = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") / sizes["toxic"]) / ((F.col("clean") + 0.5) / sizes["clean"])
    least = max(2, min(MIN_TEXTS, sizes["toxic"] // 10))
    best = totals.where((F.col("toxic") >= least) & (lift >= MIN_LIFT)).orderBy(F.desc("toxic"), F.length("term"), "term")
    return [bytes(r["term"]) for r in best.limit(MAX_VOTERS).collect()]


def join_voters(votes: np.ndarray) -> np.ndarray:
    """The group of each voter (column): voters whose votes correlate strongly share one."""
    centred = votes - votes.mean(axis=0)
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-12
    close = (centred.T @ centred) / np.outer(scale, scale) >= TOGETHER
    group = np.arange(votes.shape[1])
    for _ in range(votes.shape[1]):
        smallest = np.where(close, group[None, :], len(group)).min(axis=1, initial=len(group))
        smallest = np.minimum(smallest, group)
        if (smallest == group).all():
            break
        group = smallest
    return np.unique(group, return_inverse=True)[1]


def posterior_labels(votes: np.ndarray, marks: np.ndarray, steps: int = 50) -> np.ndarray:
    """P(toxic) of each text from the votes of joined voters and its given mark, by expectation maximisation."""
    seen = np.column_stack([votes, marks]).astype(float)
    p = np.where(marks == 1, 0.95, 0.05)
    for _ in range(steps):
        prior = p.mean()
        # Smoothed rates at which each voter speaks up on toxic and on clean texts.
        hit = (p @ seen + 0.5) / (p.sum() + 1)
        false = ((1 - p) @ seen + 0.05) / ((1 - p).sum() + 1)
        odds = np.log(prior / (1 - prior)) + seen @ np.log(hit / false) + (1 - seen) @ np.log((1 - hit) / (1 - false))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            return new
        p = np.clip(new, 1e-6, 1 - 1e-6)
    return p


def fit_linear(votes: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``score``, the probability that a text is toxic.

    ``labels`` (``doc_id``, ``toxic``) marks the training texts; of more than
    ``max_labelled`` rows a fixed, hash-ordered part is used. Returns
    ``doc_id`` and ``score`` per row of ``docs``. NULL and empty texts have no
    terms and get the score of such texts. Without toxic or without clean
    labels every score is 0.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = find_lexicon(labelled)
    known = {t: i for i, t in enumerate(dict.fromkeys([*found, *(p.encode() for p in PATTERNS)]))}
    groups, weights = np.zeros(len(known), int), np.array([0.0, -30.0])
    if found:

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [matching(t.as_py(), known) for t in batch.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int32())), batch.column(1)], names=["hits", "toxic"])

        rows = labelled.select("text", "toxic").mapInArrow(vote, "hits array<int>, toxic int").collect()
        votes = np.zeros((len(rows), len(known)), np.float32)
        for i, r in enumerate(rows):
            votes[i, r["hits"]] = 1
        groups = join_voters(votes)
        joined = np.zeros((len(rows), groups.max() + 1), np.float32)
        for j, g in enumerate(groups):
            joined[:, g] = np.maximum(joined[:, g], votes[:, j])
        weights = fit_linear(joined, posterior_labels(joined, np.array([r["toxic"] for r in rows])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights[-1] + sum(weights[g] for g in {groups[t] for t in matching(x.as_py(), known)}) for x in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores if found else scores * 0)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
