"""URL filtering by listed rules and by rules mined from the URLs that the list labels.

A listed rule names a host with all its subdomains and a path prefix; the
longest that fits a URL decides. URLs that no listed rule fits are judged by
association rules: FP-growth finds combinations of URL tokens that are frequent
among labelled URLs, and those that tell one label with enough confidence
become rules. A URL's tokens are looked up in an inverted index of the rules;
the most confident rule whose tokens it has all decides.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.native import ascii_lower, broadcast_if_small

# Share of labelled URLs that a combination of tokens must have, and of those, the share with one label.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.7
LABEL = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    place = F.coalesce(F.regexp_extract(rest, "(?s)^([^?#]*)", 1), F.lit(""))
    slash = F.instr(place, "/")
    host = F.when(slash > 0, F.substring(place, F.lit(1), slash - 1)).otherwise(place)
    return ascii_lower(host), F.when(slash > 0, F.substring(place, slash, F.length(place))).otherwise("")


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or NULL."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """A bounded set of tokens: top-level and registered domain, first host label, first folder, file type, depth."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    folder = F.when(F.size(folders) > 2, F.get(folders, F.lit(1)))
    named = {
        "top": F.element_at(labels, -1),
        "domain": F.substring_index(host, ".", -2),
        "first": F.get(labels, F.lit(0)),
        "folder": folder,
        "type": F.regexp_extract(path, r"\.([a-zA-Z0-9]{1,5})$", 1),
        "depth": F.least(F.size(folders), F.lit(9)).cast("string"),
    }
    tokens = F.array(*[F.when(value != "", F.concat(F.lit(f"{name}="), value)) for name, value in named.items()])
    return F.array_distinct(F.array_compact(tokens))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``(tokens, verdict, confidence, support)`` from rows with ``tokens`` and ``verdict``.

    A URL has at most six tokens, so at most ``2 ** 7 / min_support`` combinations are frequent.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    frequent = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).freqItemsets
    told = lambda x: x.startswith(LABEL)
    sets = frequent.select(
        F.array_sort(F.filter("items", lambda x: ~told(x))).alias("tokens"), F.get(F.filter("items", told), F.lit(0)).alias("label"), "freq"
    ).where(F.size("tokens") > 0)
    whole = sets.where("label IS NULL").select("tokens", F.col("freq").alias("all"))
    return (
        sets.where("label IS NOT NULL")
        .join(whole, "tokens")
        .withColumn("confidence", F.col("freq") / F.col("all"))
        .where(F.col("confidence") >= min_confidence)
        .select("tokens", F.expr(f"substring(label, {len(LABEL) + 1})").alias("verdict"), "confidence", F.col("freq").alias("support"))
    )


def filter_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Judges every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule that
    decided, or NULL) and ``verdict``: the listed rule's, else that of the best
    mined rule, else ``default``. NULL URLs and those without ``://`` have an
    empty host and path. Of equally confident mined rules the better supported
    one decides, then the longer, then ``block``.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", listed_rule(F.col("host"), F.col("path"), rules)
    )
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    judged = parts.withColumn("listed", F.try_element_at(verdicts, F.col("rule")))
    judged = judged.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(judged.where("listed IS NOT NULL").select("tokens", F.col("listed").alias("verdict")))
    index = mined.select(
        F.explode("tokens").alias("token"),
        F.struct("confidence", "support", F.size("tokens").alias("n"), "verdict", "tokens").alias("mined"),
    )
    # Pages with equal tokens get equal verdicts, so each distinct set is looked up once.
    kinds = judged.where("listed IS NULL").groupBy("tokens").agg(F.lit(1).alias("one")).select("tokens")
    best = (
        kinds.select("tokens", F.explode("tokens").alias("token"))
        .join(broadcast_if_small(index), "token")
        .groupBy("tokens", "mined").agg(F.count(F.lit(1)).alias("matched"))
        .where("matched = mined.n")
        .groupBy("tokens").agg(F.max("mined").alias("best"))
        .select("tokens", F.col("best.verdict").alias("mined"))
    )
    return judged.join(broadcast_if_small(best), "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(default)).alias("verdict")
    )
