"""Sampling of documents towards target shares of sources, languages and topics.

Iterative proportional fitting: the tokens of every (source, language, topic)
cell are scaled to match the target share of each source, then of each language,
then of each topic, and again until all three match. A cell's factor is the
expected number of copies of its documents in the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.native import broadcast_if_small, text_of, words
from starmart.session import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
# Target shares are the observed ones to this power: below one, small groups gain.
FLATTEN = 0.7
TOLERANCE = 0.001
SWEEPS = 50
NONE = "(none)"


def form_topic(text: Column) -> Column:
    """What a text is about, as far as its form tells: symbols, figures, tables, lists or prose."""
    size = F.length(text) + 1
    count = lambda chars: F.size(F.split(text, f"[{chars}]")) - 1
    return (
        F.when(20 * count("#*$%&<>") > size, "symbols")
        .when(20 * count("0-9") > size, "figures")
        .when(50 * count("|") > size, "tables")
        .when(40 * count("\\n") > size, "lists")
        .otherwise("prose")
    )


def cells(rows: DataFrame) -> DataFrame:
    """Tokens per cell, from one row per document with the three dimensions and ``tokens``."""
    return rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").cast("double").alias("tokens"))


def default_targets(table: DataFrame, power: float = FLATTEN) -> dict[str, DataFrame]:
    """Per dimension a table ``(value, share)``: observed shares, flattened."""
    found = {}
    for d in DIMENSIONS:
        flat = table.groupBy(F.col(d).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("w")).where("w > 0")
        found[d] = flat.join(F.broadcast(flat.agg(F.sum("w").alias("all")))).select("value", (F.col("w") / F.col("all")).alias("share"))
    return found


def rake(table: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, sweeps: int = SWEEPS) -> DataFrame:
    """``table`` with ``weight``: its tokens scaled so that every dimension's shares match its target.

    Targets have to add up to one. Values without a target keep no weight. Stops when
    no share is off by more than ``tolerance``; targets that contradict each
    other have no solution, and then the last of ``sweeps`` sweeps stands.
    """
    checkpoint_root(table.sparkSession)
    total = table.agg(F.sum("tokens")).first()[0] or 0.0
    targets = {d: t.checkpoint() for d, t in targets.items()}
    fitted = table.where("tokens > 0").withColumn("weight", F.col("tokens")).checkpoint()
    for _ in range(sweeps if total else 0):
        for d, target in targets.items():
            sums = fitted.groupBy(F.col(d).alias("value")).agg(F.sum("weight").alias("now")).join(target, "value")
            scale = sums.select(F.col("value").alias(d), (F.col("share") * total / F.col("now")).alias("scale"), (F.abs(F.col("share") - F.col("now") / total)).alias("off"))
            fitted = fitted.join(broadcast_if_small(scale), d).withColumn("weight", F.col("weight") * F.col("scale"))
            fitted = fitted.withColumnRenamed("off", f"off_{d}").drop("scale")
        fitted = fitted.checkpoint()
        worst = fitted.agg(F.max(F.greatest(*[F.col(f"off_{d}") for d in targets]))).first()[0]
        fitted = fitted.drop(*[f"off_{d}" for d in targets])
        if worst is None or worst <= tolerance:
            break
    return fitted


def sample_mix(docs: DataFrame, share: float = 0.5, targets: dict[str, DataFrame] | None = None, topic: Column | None = None) -> DataFrame:
    """Samples ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) so that tokens follow the targets.

    The sample has about ``share`` of all tokens. Returns the sampled rows of
    ``docs`` with ``topic``, ``expected`` (copies that the calibration asks for)
    and ``copies``: its whole part, plus one with the probability of the rest,
    drawn from a hash of the row, so a rerun gives the same sample. NULL sources and
    languages form a group of their own. Texts without words are never sampled.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(NONE))
    labelled = docs.select(
        F.struct("*").alias("row"), name("source").alias("source"), name("lang").alias("lang"),
        (form_topic(text_of()) if topic is None else F.coalesce(topic, F.lit(NONE))).alias("topic"),
    )
    counted = labelled.select(*DIMENSIONS, F.size(words(text_of("row.text"), " \\t-\\r")).alias("tokens"))
    checkpoint_root(docs.sparkSession)
    table = cells(counted).checkpoint()
    fitted = rake(table, targets or default_targets(table))
    factors = fitted.select(*DIMENSIONS, (share * F.col("weight") / F.col("tokens")).alias("expected"))
    drawn = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    whole = F.floor("expected")
    sampled = labelled.where(F.trim(text_of("row.text"), F.lit(" \t\n\x0b\f\r")) != "").join(broadcast_if_small(factors), list(DIMENSIONS))
    copies = whole + (drawn < F.col("expected") - whole).cast("long")
    return sampled.withColumn("copies", copies).where("copies > 0").select("row", "topic", "expected", "copies")
