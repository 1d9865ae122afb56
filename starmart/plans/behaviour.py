"""How customers buy over time: when they return, what they buy next, and which days stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold, long_sum
from starmart.operators import deal_rows
from starmart.plans.gold import Star
from starmart.session import checkpoint_root

# Weeks on either side of a day whose same weekdays tell what to expect of it.
NEIGHBOUR_WEEKS = 8
# A day stands out beyond this many times the usual distance from what is expected.
UNUSUAL = 8


def repurchase_curve(sales: DataFrame) -> DataFrame:
    """The share of customers who have not bought again, by days since their first purchase (Kaplan-Meier estimate).

    Takes silver sales lines. Customers who have not returned yet count as at
    risk for as long as they were observed, up to the latest order date of
    all. Lines without a customer or a date don't count; an empty table gives
    no rows. Everything after the grouping by customer has at most two rows
    per calendar day.
    """
    known = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    days = F.sort_array(F.collect_set("sls_order_dt"))
    customers = known.groupBy("sls_cust_id").agg(days.alias("days")).select(
        F.get("days", F.lit(0)).alias("first"),
        F.datediff(F.get("days", F.lit(1)), F.get("days", F.lit(0))).alias("waited"),
        F.element_at("days", -1).alias("last"),
    )
    back = F.col("waited").isNotNull()
    groups = customers.groupBy("waited", F.when(~back, F.col("first")).alias("since")).agg(
        F.count(F.lit(1)).alias("customers"), F.max("last").alias("last")
    )
    observed = F.datediff(F.max("last").over(Window.partitionBy()), "since")
    waits = groups.select(
        F.coalesce("waited", observed).alias("days_since_first"), "customers", F.when(back, F.col("customers")).otherwise(0).alias("returned")
    ).groupBy("days_since_first").agg(F.sum("customers").alias("customers"), F.sum("returned").alias("returned"))
    still_waiting = F.sum("customers").over(Window.orderBy(F.desc("days_since_first")))
    steps = waits.withColumn("at_risk", still_waiting).where("returned > 0")
    kept = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days_since_first"))
    return steps.select("days_since_first", "at_risk", "returned", kept.alias("not_returned_share"))


def _median(values: Column) -> Column:
    """The median of an array of doubles; NULL for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def sales_anomalies(sales: DataFrame) -> DataFrame:
    """Days whose total sales stand out from the same weekday in the weeks around them.

    Takes silver sales lines. Days without sales between the first and the
    last order date count with a total of 0. Median and median distance keep
    an outlier from hiding itself or its neighbours. Lines are summed per day
    first; what follows has one row per calendar day.
    """
    totals = sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_order_dt").agg(
        F.coalesce(long_sum("sls_sales"), F.lit(0)).alias("total")
    )
    until_next = F.coalesce(F.date_sub(F.lead("sls_order_dt").over(Window.orderBy("sls_order_dt")), 1), "sls_order_dt")
    days = totals.withColumn("until", until_next).select(
        F.explode(F.sequence("sls_order_dt", "until")).alias("order_date"), "sls_order_dt", "total"
    ).select("order_date", F.when(F.col("order_date") == F.col("sls_order_dt"), F.col("total")).otherwise(0).alias("total_sales"))
    weekday = Window.partitionBy(F.dayofweek("order_date")).orderBy("order_date")
    value = F.collect_list(F.col("total_sales").cast("double"))
    around = F.concat(value.over(weekday.rowsBetween(-NEIGHBOUR_WEEKS, -1)), value.over(weekday.rowsBetween(1, NEIGHBOUR_WEEKS)))
    judged = days.withColumn("around", around).withColumn("expected_sales", _median(F.col("around")))
    judged = judged.withColumn("spread", _median(F.transform("around", lambda v: F.abs(v - F.col("expected_sales")))))
    unusual = F.abs(F.col("total_sales") - F.col("expected_sales")) > UNUSUAL * F.col("spread")
    return judged.where(unusual).select("order_date", "total_sales", "expected_sales", "spread")


def _numbered_subcategories(star: Star) -> DataFrame:
    """Every spelling of a subcategory with a ``spelling`` number, ascending, and the ``item`` that all its spellings share."""
    names = star.product_attrs().select("subcategory").where("subcategory IS NOT NULL").distinct()
    numbered = names.withColumn("spelling", F.row_number().over(Window.orderBy("subcategory")))
    return numbered.withColumn("item", F.min("spelling").over(Window.partitionBy(fold("subcategory")))).checkpoint()


def purchase_sequences(star: Star, min_share: float = 0.02) -> DataFrame:
    """Two or three subcategories that at least ``min_share`` of all buyers bought one after another.

    Each further one is bought on a later date than the one before. A buyer's
    lines shrink to one row per subcategory before any are combined, so the
    paths of a buyer are bounded by the number of subcategories, however much
    was bought. Only pairs that are frequent themselves are followed further:
    a longer sequence never has more buyers than its beginning. All of a
    buyer's rows stay in one task, where paths are told apart by numbers.
    """
    checkpoint_root(star.lines.sparkSession)
    names = _numbered_subcategories(star)
    shelves = star.product_attrs().select("product_ref", "subcategory").join(F.broadcast(names), "subcategory")
    lines = star.lines.where(F.col("customer_ref").isNotNull() & F.col("order_date").isNotNull())
    known = lines.select("customer_ref", "product_ref", "order_date").join(shelves.select("product_ref", "item", "spelling"), "product_ref")
    dealt = deal_rows(known.select("customer_ref", "item", "spelling", "order_date"), star.lines.count(), "customer_ref")
    bought = dealt.groupBy("customer_ref", "item").agg(
        F.min("spelling").alias("spelling"), F.sort_array(F.collect_set("order_date")).alias("days")
    ).select("*", F.get("days", F.lit(0)).alias("earliest"), F.element_at("days", -1).alias("latest")).persist()
    buyers = bought.select("customer_ref").distinct().count()

    def frequent(paths: DataFrame, *items: str) -> DataFrame:
        counted = paths.groupBy(*items).agg(F.count(F.lit(1)).alias("customers"))
        return counted.withColumn("share", F.col("customers") / F.lit(buyers)).where(F.col("share") >= min_share)

    # A path goes on at the earliest date possible, so whatever can follow does.
    starts = bought.select("customer_ref", F.col("item").alias("first"), F.col("earliest").alias("since"))
    steps = bought.select("customer_ref", F.col("item").alias("second"), "days", "earliest", "latest")
    later = F.array_min(F.filter("days", lambda day: day > F.col("since")))
    pairs = starts.join(steps, "customer_ref").where("latest > since").select(
        "customer_ref", "first", "second", F.when(F.col("earliest") > F.col("since"), F.col("earliest")).otherwise(later).alias("reached")
    )
    common = frequent(pairs, "first", "second").checkpoint()
    # Every buyer has few pairs, so few can be frequent, however many buyers there are.
    followed = pairs.join(F.broadcast(common.select("first", "second")), ["first", "second"])
    ends = bought.select("customer_ref", F.col("item").alias("third"), "latest")
    longer = followed.join(ends, "customer_ref").where("latest > reached")
    found = common.withColumn("third", F.lit(None).cast("int")).unionByName(frequent(longer, "first", "second", "third")).checkpoint()
    labels = bought.groupBy("item").agg(F.min("spelling").alias("spelling")).join(F.broadcast(names.drop("item")), "spelling").checkpoint()
    bought.unpersist()
    for name in ("first", "second", "third"):
        shown = labels.select(F.col("item").alias(name), F.col("subcategory").alias(f"{name}_subcategory"))
        found = found.join(F.broadcast(shown), name, "left")
    return found.select("first_subcategory", "second_subcategory", "third_subcategory", "customers", "share")
