"""Detection of benchmark passages in documents by a prefix-filtered join.

An item's windows are its runs of ten consecutive words (all of a shorter item).
A document holds a window only if it holds the window's rarest word, so only
that word, the window's prefix, is joined with the documents' words. The word's
place in both gives the only possible position of the window, which must lie
inside the document; there the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.native import ascii_lower, broadcast_if_small, let, text_of, words

WINDOW = 10
# ASCII characters other than letters and digits.
SEPARATORS = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (``window``: lower-cased words) with the sorted ids of their items."""
    split = items.select(F.col("item_id").cast("string").alias("item"), words(ascii_lower(text_of()), SEPARATORS).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (
        split.where(F.size("w") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _word_key() -> Column:
    """Hash of a word under full case folding: equal for all words that match, whatever their case."""
    return F.xxhash64(F.lower("word"))


def _word_rows(docs: DataFrame) -> DataFrame:
    split = words(text_of(), SEPARATORS)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), split.alias("w"))
    return rows.select("doc", F.size("w").alias("n"), F.posexplode("w").alias("at", "word")).select(
        "doc", "n", "at", _word_key().alias("key")
    )


def prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with the key and place of its word that is rarest in the documents."""
    tokens = windows.select("*", F.posexplode("window").alias("offset", "word")).withColumn("key", _word_key())
    counts = (
        _word_rows(docs).join(broadcast_if_small(tokens.select("key").distinct()), "key").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    )
    # A window with a word that no document has cannot occur; the inner join may drop that word, and the comparison decides.
    return (
        tokens.join(counts, "key")
        .groupBy("window")
        .agg(F.min(F.struct("n", "offset", "key")).alias("rarest"), F.first("items").alias("items"))
        .select("window", "items", "rarest.offset", "rarest.key")
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document (``doc_id``, ``text``) of ``items`` (``item_id``, ``text``).

    Returns per row of ``docs``: ``row`` (all its columns), ``n_words``,
    ``n_hit`` (words inside an occurrence of a window) and ``items`` (sorted ids,
    as strings, of the items with an occurring window). NULL and empty texts
    have no words; a NULL ``item_id`` counts as a hit but is not listed.
    """
    wanted = broadcast_if_small(prefixes(item_windows(items, window), docs))
    start = F.col("at") - F.col("offset")
    places = (
        _word_rows(docs).join(wanted, "key").where((start >= 0) & (start + F.size("window") <= F.col("n")))
        .groupBy("doc").agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("places"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))

    def found(w: Column) -> Column:
        return F.filter("places", lambda p: F.slice(w, p["start"] + 1, F.size(p["window"])) == p["window"])

    split = rows.join(places, "doc", "left").select(
        "row", F.size(words(text_of("row.text"), SEPARATORS)).alias("n_words"),
        F.when(F.col("places").isNotNull(), let(words(ascii_lower(text_of("row.text")), SEPARATORS), found)).alias("hits"),
    )
    hits = split.select("row", "n_words", F.coalesce("hits", F.array()).alias("hits"))
    covered = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["window"]) - 1))
    return hits.select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a full window of an item, or the whole of a shorter one."""
    return find_passages(docs, items, window).where("n_hit = 0").select("row.*")
