"""Quality rules per document, with a verdict on whole hosts.

Each document is measured and held against fixed rules. Failures are then
counted by host (the ``source`` column), and each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so a host with few documents is not judged on chance. Documents of a host whose
shrunk rate is too high go, even those that pass by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.native import broadcast_if_small, let, text_of, words
from starmart.session import checkpoint_root

MIN_WORDS = 50
# Share of words in repeated three-word windows, in percent.
MAX_REPEATED = 50
# A host is rejected if more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` packed into the struct column ``row``, with a struct ``counts`` of its text's measures.

    Words are runs of characters other than space and tab to carriage return;
    ``word_chars`` counts their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words inside three-word windows that occur at least
    twice. A NULL text has no words.
    """
    return docs.select(F.struct("*").alias("row"), let(text_of(), _counts).alias("counts"))


def _counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    symbols = F.size(F.split(text, "[#*$%&|<>]")) - 1
    repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    judged = lambda c: F.struct(*[c[x].alias(x) for x in COUNTS], base_failure(c).alias("base_failed"), any_failure(c).alias("failed"))
    return let(let(words(text, " \\t-\\r"), measured), judged)


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    A window's hash keeps its high bits; the low ones, as many as positions
    need, hold its position. Sorting then brings equal windows together.
    """
    low = F.pow(F.lit(2), F.length(F.bin(F.size(w)))).cast("long") - 1
    first = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def count(mask: Column) -> Column:
        key = lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))
        return let(F.sort_array(F.transform(first, key)), lambda keys: _covered(keys, mask))

    return let(low, count)


def _covered(keys: Column, mask: Column) -> Column:
    same = lambda key, other: F.coalesce(key.bitwiseXOR(F.get(keys, other)).between(F.lit(0), mask), F.lit(False))
    repeated = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
    places = F.transform(repeated, lambda key: key.bitwiseAND(mask))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2)))))


def base_failure(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def any_failure(counts: Column) -> Column:
    """A base failure, mostly symbols, mostly repeated lines, or words of implausible mean length."""
    n, chars = counts["n_words"], counts["word_chars"]
    return (
        base_failure(counts)
        | (counts["n_symbols"] > n)
        | (2 * counts["n_dup_lines"] > n)
        | (chars < 2 * n)
        | (chars > 20 * n)
    )


def rejected_hosts(judged: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts (``host``) to reject, from one row per document with ``host`` and ``failed``.

    The prior's mean and strength come from the mean and the spread of the
    hosts' own rates (method of moments). Documents without a host are not
    counted. Rows are pre-aggregated before the shuffle, however many a host has.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures")
    )
    rates = hosts.agg(F.avg(F.col("failures") / F.col("n")).alias("m"), F.var_samp(F.col("failures") / F.col("n")).alias("v"))
    # One host alone, or equal rates, say nothing about the spread: no pull towards the mean.
    strength = F.when((F.col("v") > 0) & (F.col("v") < F.col("m") * (1 - F.col("m"))), F.col("m") * (1 - F.col("m")) / F.col("v") - 1)
    prior = rates.select("m", F.coalesce(strength, F.lit(0.0)).alias("s"))
    shrunk = (F.col("failures") + F.col("m") * F.col("s")) / (F.col("n") + F.col("s"))
    return hosts.join(F.broadcast(prior)).where(shrunk > max_failures).select("host")


def judge(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per document (``doc_id``, ``text``, ``source``): its counts, ``base_failed`` and ``kept``.

    ``kept`` is false for base failures and for documents of rejected hosts.
    """
    checkpoint_root(docs.sparkSession)
    rows = measure(docs.select("doc_id", "text", "source")).select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("host"), "counts",
        "counts.base_failed", "counts.failed",
    ).checkpoint()
    verdicts = rejected_hosts(rows, max_failures).withColumn("rejected", F.lit(True))
    return rows.join(broadcast_if_small(verdicts), "host", "left").select(
        "doc_id", *[f"counts.{c}" for c in COUNTS], "base_failed", (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept")
    )


def keep_good(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    rows = measure(docs)
    judged = rows.select(F.col("row.source").alias("host"), F.col("counts.failed"))
    hosts = broadcast_if_small(rejected_hosts(judged, max_failures))
    passed = rows.where(~F.col("counts.base_failed")).select("row")
    return passed.join(hosts, F.col("row.source") == F.col("host"), "left_anti").select("row.*")
