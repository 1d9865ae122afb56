"""People registered twice under slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.plans.history import customer_history

MAX_DISTANCE = 2


def named_people(raw_customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers with a full name and a birth date: ``customer_id``, ``name``, ``birth_date``.

    Takes the raw customer extract and silver demographics. The name is the
    one now in force. A customer whose records lead to several birth dates has
    one row for each; one without a first or last name has none.
    """
    current = customer_history(raw_customers).where("valid_to IS NULL AND first_name IS NOT NULL AND last_name IS NOT NULL")
    names = current.select("customer_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    numbers = raw_customers.where("cst_id > 0 AND cst_key IS NOT NULL").select(
        F.col("cst_id").alias("customer_id"), fold("cst_key").alias("number")
    ).distinct()
    born = demographics.where("cid IS NOT NULL AND bdate IS NOT NULL").select(
        fold("cid").alias("number"), F.col("bdate").alias("birth_date")
    ).distinct()
    births = numbers.join(born, "number").select("customer_id", "birth_date").distinct()
    return names.join(births, "customer_id").select("customer_id", "name", "birth_date")


def similar_customers(people: DataFrame) -> DataFrame:
    """Pairs of customers who share a birth date and whose lower-cased names differ by at most two edits.

    Takes rows like those of :func:`named_people`. Each name is cut into three
    parts. Two edits leave at least one part whole, at most two characters
    from its place, so only names that share such a part are compared, and no
    pair is missed however many people share a birth date. Equal names are
    joined as one.
    """
    parts = MAX_DISTANCE + 1
    named = people.where("name IS NOT NULL AND birth_date IS NOT NULL").select(
        "customer_id", "birth_date", F.lower("name").alias("name")
    ).distinct()
    names = named.select("birth_date", "name").distinct().withColumn("size", F.char_length("name"))
    # Part i of a name of n characters starts after i * n div 3 of them.
    held = names.select(
        "birth_date", F.col("name").alias("shorter"), "size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    ).withColumn("text", F.expr(f"substring(shorter, part * size div {parts} + 1, (part + 1) * size div {parts} - part * size div {parts})"))
    sought = (
        names.select("birth_date", F.col("name").alias("longer"), F.col("size").alias("own"), F.explode(F.expr(f"sequence(greatest(size - {MAX_DISTANCE}, 0), size)")).alias("size"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("start", F.expr(f"part * size div {parts}"))
        .withColumn("length", F.expr(f"(part + 1) * size div {parts} - start"))
        .withColumn("moved", F.expr(f"sequence(-(({MAX_DISTANCE} - own + size) div 2), ({MAX_DISTANCE} + own - size) div 2)"))
        .withColumn("moved", F.expr("filter(moved, m -> start + m >= 0 AND start + m + length <= own)"))
        # A text that a name repeats counts once, so no two of these rows are equal.
        .withColumn("text", F.explode(F.expr(
            "array_distinct(transform(moved, m -> substring(longer, cast(start + m + 1 AS int), cast(length AS int))))"
        )))
        .select("birth_date", "longer", "size", "part", "text")
    )
    distance = F.levenshtein("shorter", "longer", MAX_DISTANCE)
    close = (
        held.join(sought, ["birth_date", "size", "part", "text"])
        .where((F.col("size") < F.char_length("longer")) | (F.col("shorter") <= F.col("longer")))
        .select("birth_date", "shorter", "longer", distance.alias("distance"))
        .where("distance >= 0")
        .distinct()
    )
    one = named.select("birth_date", F.col("name").alias("shorter"), F.col("customer_id").alias("_a"))
    other = named.select("birth_date", F.col("name").alias("longer"), F.col("customer_id").alias("_b"))
    pairs = close.join(one, ["birth_date", "shorter"]).join(other, ["birth_date", "longer"])
    # Two customers with one name meet twice, in either order.
    pairs = pairs.where((F.col("_a") < F.col("_b")) | ((F.col("_a") > F.col("_b")) & (F.col("shorter") != F.col("longer"))))
    return pairs.select(F.least("_a", "_b").alias("customer_a"), F.greatest("_a", "_b").alias("customer_b"), "distance").distinct()
