"""Ready-to-run corpus jobs: each takes a SparkSession and the folder of the corpus tables.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as
``<name>.parquet``. Every job reads whole tables and returns one row per
document (or page) with digests of the operator's output, which are easy to
compare between runs; the operators themselves return texts, spans and rows.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import alignment, contamination, debruijn, merkle, mixing, quality, repeats, scoring, simhash, tokens, toxicity, urls

# Hosts (with their subdomains) and path prefixes with a known verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group (3-word shingles, up to 3 differing bits)."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), shingle=3, max_distance=3)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document earlier documents hold already in runs of 50 bytes, and a digest of the rest."""
    cut = repeats.cut_repeats(table(spark, source_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document earlier documents hold already in runs of 50 words, and a digest of the rest."""
    cut = debruijn.cut_repeated_words(table(spark, source_dir, "documents"), length=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and a digest of those items."""
    found = contamination.find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.judge(table(spark, source_dir, "documents"))


def remainder(column: str, n: int):
    """A fixed assignment of ids to ``n`` folds: the CRC-32 of the id's decimal text modulo ``n``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``.

    ``tokenizer`` is a tokenizer file on the driver; by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = tokens.count_tokens(table(spark, source_dir, "documents"), Path(path).read_text(encoding="utf-8"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_links(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document.

    ``tokenizers`` is a folder on the driver with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default the one named by TOKENIZER_DIR.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    first, second = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    return alignment.score_links(table(spark, source_dir, "documents"), alignment.Tokenizers(first, second))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from training."""
    return scoring.score(table(spark, source_dir, "documents"), held_out=remainder("doc_id", 5) == 1)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return urls.filter_urls(table(spark, source_dir, "pages"), URL_RULES)


def mixed_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents sampled towards flatter shares of sources, languages and topics, about half of all tokens."""
    sample = mixing.sample_mix(table(spark, source_dir, "documents"), share=0.5)
    return sample.select("row.doc_id", "row.source", "row.lang", "topic", "expected", "copies")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from the training labels."""
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    labels = table(spark, source_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(table(spark, source_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Whether every document, as found, still belongs to the dataset that the manifest of ``docs`` describes.

    ``found_n_chars`` is the character count as found later; a row that differs
    from the one in the manifest leads to another root.
    """
    leaf = merkle.leaf_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = merkle.leaf_digest([F.col(c) for c in ("doc_id", "source", "lang", "found_n_chars", "text")])
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), leaf.alias("digest"), found.alias("found"))
    rows = merkle.prove(leaves).withColumn("folded_root", merkle.folded(F.col("found"), F.col("proof")))
    return rows.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
