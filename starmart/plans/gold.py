"""Gold layer: the sales star (customer and product dimensions, sales fact).

Dimensions get dense surrogate keys in a documented order; the fact looks
both keys up by business key and gets its own key. Validity rules that a
database would enforce with constraints are embedded in the plans as
failing filters (see ``operators.checks.require``), so any query that reads a
dimension fails instead of silently fanning out.

Joins are plain left equi-joins without hints: the adaptive planner
broadcasts a dimension when its measured size allows and otherwise
sort-merges, splitting the partition of a hot product across tasks.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold, resolve_gender
from starmart.operators import assign_ordered_keys, assign_scan_keys, require
from starmart.plans.silver import Silver, load_stamp
from starmart.session import checkpoint_root
from starmart.sources.extracts import Extracts

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
    "dwh_create_date",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
    "dwh_create_date",
]

# ERP tables that complete a customer, with the columns they add.
ERP_LOOKUPS = {"demographics": ("bdate", "gen"), "locations": ("cntry",)}


def _look_up(customers: DataFrame, side: DataFrame, columns: tuple[str, ...], validate: bool) -> DataFrame:
    cid = fold("cid").alias("_cid")
    if not validate:
        return customers.join(side.select(cid, *columns), fold("cst_key") == F.col("_cid"), "left").drop("_cid")
    single = side.groupBy(cid).agg(F.count(F.lit(1)).alias("_n"), *[F.max(c).alias(c) for c in columns])
    joined = customers.join(single, fold("cst_key") == F.col("_cid"), "left")
    matched_once = F.coalesce(F.col("_n"), F.lit(0)) <= 1
    return require(joined, matched_once, "dim_customers: a customer matches more than one ERP row").drop("_cid", "_n")


def customer_rows(
    silver: Silver,
    validate: bool = True,
    load_time: _dt.datetime | None = None,
    lookups: Iterable[str] = tuple(ERP_LOOKUPS),
) -> DataFrame:
    """Customer dimension rows without keys.

    ``lookups`` names the ERP tables to join; a report that asks for fewer
    neither reads nor checks the others, and their columns are left out.

    ERP rows match when the customer number equals their cid, ignoring case
    and trailing spaces. With ``validate`` each ERP side is first reduced to
    one row per folded cid with a match count, and a customer matching more
    than one row fails the job; without it, duplicate ERP rows fan out, as a
    plain join does (used to report such problems).
    """
    joined = silver.customers
    for name in lookups:
        joined = _look_up(joined, getattr(silver, name), ERP_LOOKUPS[name], validate)
    if validate:
        joined = require(joined, F.col("cst_id").isNotNull(), "dim_customers: customer_id is NULL")
    stamp = load_stamp(load_time) if load_time else F.col("dwh_create_date")
    looked_up = []
    if "demographics" in lookups:
        looked_up += [resolve_gender("cst_gndr", "gen").alias("gender"), F.col("bdate").alias("birthdate")]
    if "locations" in lookups:
        looked_up.append(F.col("cntry").alias("country"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        *looked_up,
        F.col("cst_create_date").alias("create_date"),
        stamp.alias("dwh_create_date"),
    )


def product_rows(silver: Silver, validate: bool = True, load_time: _dt.datetime | None = None) -> DataFrame:
    """Product dimension rows without keys: the open version of each raw key.

    Category data matches when cat_id equals the lookup id, ignoring case and
    trailing spaces. With ``validate`` a repeated product number (case and
    trailing spaces ignored) fails the job, since it would fan out every
    lookup. A NULL product number matches no sales line, so reports tolerate
    it; the dimension table itself rejects it (``Star.dim_products_table``).
    """
    cats = silver.categories.select(fold("id").alias("_ck"), "cat", "subcat", "maintenance")
    current = silver.products.where(F.col("prd_end_dt").isNull())
    joined = current.join(cats, fold("cat_id") == F.col("_ck"), "left")
    if validate:
        per_number = F.count(F.lit(1)).over(Window.partitionBy(fold("prd_key")))
        joined = require(
            joined.withColumn("_pn", per_number),
            F.col("prd_key").isNull() | (F.col("_pn") == 1),
            "dim_products: product_number is not unique",
        )
    stamp = load_stamp(load_time) if load_time else F.col("dwh_create_date")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        stamp.alias("dwh_create_date"),
    )


def key_customers(rows: DataFrame) -> DataFrame:
    """Adds customer_key = 1..N in ascending customer_id order."""
    return assign_ordered_keys(rows, "customer_key", [F.col("customer_id").asc_nulls_first()])


def key_products(rows: DataFrame) -> DataFrame:
    """Adds product_key = 1..N ordered by start_date, then product_number."""
    order = [
        F.col("start_date").asc_nulls_first(),
        F.col("product_number").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]
    return assign_ordered_keys(rows, "product_key", order)


# Fan-out copies of one line get keys offset by a multiple of this stride.
FAN_OUT_STRIDE = 1 << 42
# Estimated bytes per row of a key map (text or integer key plus a long) in a broadcast hash table.
KEY_MAP_ROW_BYTES = 64


# Estimated bytes per row of a dimension's full attribute row in a broadcast hash table.
ATTRIBUTE_ROW_BYTES = 256


def broadcast_limit_rows(spark, row_bytes: int = KEY_MAP_ROW_BYTES) -> int:
    """Largest table, in rows of ``row_bytes``, that fits the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", threshold).groups()
    return max(int(number) * 1024 ** " kmgtp".index(unit or " "), 0) // row_bytes


def sized_broadcast(df: DataFrame, rows: int | None, row_bytes: int = KEY_MAP_ROW_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast when its known row count fits the threshold; else leaves it to a shuffle join."""
    if rows is not None and rows <= broadcast_limit_rows(df.sparkSession, row_bytes):
        return F.broadcast(df)
    return df


def look_up(
    lines: DataFrame, key: Column, dimension: DataFrame, dimension_key: str, rows: int | None, named_by: DataFrame, row_bytes: int = KEY_MAP_ROW_BYTES
) -> DataFrame:
    """Left join of ``lines`` with the ``rows`` of a dimension whose ``dimension_key`` equals ``key``.

    Lines name some dimension rows far more often than others. If a dimension
    is too large for a broadcast, those that are named most are broadcast, as
    many as fit, and only the other lines are shuffled. ``named_by`` has the
    column(s) of ``key`` for every line; it is read to count them.
    """
    limit = broadcast_limit_rows(lines.sparkSession, row_bytes)
    if rows is None or not 0 < limit < rows:
        return lines.join(sized_broadcast(dimension, rows, row_bytes), key == F.col(dimension_key), "left")
    checkpoint_root(lines.sparkSession)
    named = named_by.select(key.alias("_named")).where("_named IS NOT NULL").groupBy("_named").count()
    most = named.orderBy(F.desc("count"), "_named").limit(limit).select("_named")
    # Stored, as both halves have to agree on it.
    often = dimension.join(F.broadcast(most), F.col(dimension_key) == F.col("_named"), "left_semi").checkpoint()
    near = lines.join(F.broadcast(often), key == F.col(dimension_key))
    others = lines.join(F.broadcast(often.select(F.col(dimension_key).alias("_often"))), key == F.col("_often"), "left_anti")
    return near.unionByName(others.join(dimension, key == F.col(dimension_key), "left"))


def fact_rows(
    sales: DataFrame,
    dim_products: DataFrame | None,
    dim_customers: DataFrame | None,
    with_key: bool = False,
    require_order_number: bool = False,
    load_time: _dt.datetime | None = None,
    may_fan_out: bool = False,
    product_rows_known: int | None = None,
    customer_rows_known: int | None = None,
) -> DataFrame:
    """Sales fact rows: every silver line with its surrogate keys looked up.

    ``product_key`` matches product_number to the line's product number,
    ignoring case and trailing spaces; ``customer_key`` matches customer_id.
    A missing dimension (None) leaves its key out of the lookup and NULL.

    ``with_key`` numbers lines 1..N in scan order, before any shuffle. When
    unchecked dimensions repeat a business key (``may_fan_out``), a line
    joins several rows; each copy then gets the line's key plus its fan-out
    index times ``FAN_OUT_STRIDE``, so keys stay unique, and the index comes
    from ranks computed on the small dimensions rather than a window over
    the fact.

    A key map is broadcast only when its dimension's exact row count
    (``*_rows_known``) fits the session's broadcast threshold; otherwise
    lines of rarer products (see :func:`look_up`) and all customers meet in a shuffle join.
    """
    lines = assign_scan_keys(sales, "sales_key") if with_key else sales.withColumn(
        "sales_key", F.lit(None).cast("long")
    )
    fan_out = F.lit(0)
    if dim_products is not None:
        pmap = dim_products.select(fold("product_number").alias("_pk"), "product_key")
        if may_fan_out:
            pmap = pmap.withColumn(
                "_pj", F.row_number().over(Window.partitionBy("_pk").orderBy("product_key")) - 1
            )
            fan_out = F.coalesce(F.col("_pj"), F.lit(0))
        lines = look_up(lines, fold("sls_prd_key"), pmap, "_pk", product_rows_known, sales)
    else:
        lines = lines.withColumn("product_key", F.lit(None).cast("long"))
    if dim_customers is not None:
        cmap = dim_customers.select(F.col("customer_id").alias("_ck"), "customer_key")
        if may_fan_out:
            by_id = Window.partitionBy("_ck")
            cmap = cmap.withColumn("_cj", F.row_number().over(by_id.orderBy("customer_key")) - 1).withColumn(
                "_cn", F.count(F.lit(1)).over(by_id)
            )
            fan_out = fan_out * F.coalesce(F.col("_cn"), F.lit(1)) + F.coalesce(F.col("_cj"), F.lit(0))
        lines = lines.join(sized_broadcast(cmap, customer_rows_known), F.col("sls_cust_id") == F.col("_ck"), "left")
    else:
        lines = lines.withColumn("customer_key", F.lit(None).cast("long"))
    if may_fan_out and with_key:
        lines = lines.withColumn("sales_key", F.col("sales_key") + fan_out.cast("long") * F.lit(FAN_OUT_STRIDE))
    if require_order_number:
        lines = require(lines, F.col("sls_ord_num").isNotNull(), "fact_sales: order_number is NULL")
    return fact_columns(lines, load_stamp(load_time) if load_time else F.col("dwh_create_date"))


def fact_columns(lines: DataFrame, stamp: Column) -> DataFrame:
    """Keyed sales lines under the fact's column names."""
    return lines.select(
        "sales_key",
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        stamp.alias("dwh_create_date"),
    )


class Star:
    """The star schema of one run: keyed dimensions and the sales fact.

    Built lazily from silver tables (``Star.build``) or read from stored gold
    tables (``Star.stored``).

    Reports aggregate ``lines`` first and attach dimension attributes after:
    ``lines`` carries a ``product_ref`` and a ``customer_ref`` that identify
    the dimension row (the folded product number and the customer id when
    built from silver, the surrogate keys when read from gold), and
    ``product_attrs`` / ``customer_attrs`` carry the same reference. A line
    whose reference matches no row gets NULL attributes, exactly as the
    fact's NULL key does. Aggregating before the join shrinks the join to
    one row per product or customer, and map-side partial aggregation
    absorbs a product that holds a large share of all lines.
    """

    def __init__(self, silver: Silver | None = None, validate: bool = True, tables: dict | None = None):
        self.silver = silver
        self.validate = validate
        self._tables = tables or {}
        self._dim_rows: dict[str, int] = {}

    @classmethod
    def build(
        cls,
        raw: Extracts,
        as_of: _dt.datetime | _dt.date | None = None,
        validate: bool = True,
        on_invalid: str = "error",
    ) -> Star:
        return cls(Silver.build(raw, as_of=as_of, on_invalid=on_invalid), validate=validate)

    @classmethod
    def stored(cls, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame) -> Star:
        return cls(tables={"dim_customers": dim_customers, "dim_products": dim_products, "fact_sales": fact_sales})

    def hold(self, **dimensions: DataFrame) -> Star:
        """Takes ``dim_customers`` or ``dim_products`` from given tables instead of building them from the extracts."""
        for name, table in dimensions.items():
            rows = name.removeprefix("dim_")
            setattr(self, name, table)
            setattr(self, rows, table.drop(f"{rows.removesuffix('s')}_key"))
        return self

    @property
    def is_stored(self) -> bool:
        return bool(self._tables)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer attributes, without surrogate keys."""
        if self.is_stored:
            return self._tables["dim_customers"].drop("customer_key")
        return customer_rows(self.silver, self.validate)

    @cached_property
    def products(self) -> DataFrame:
        """Product attributes, without surrogate keys."""
        if self.is_stored:
            return self._tables["dim_products"].drop("product_key")
        return product_rows(self.silver, self.validate)

    @cached_property
    def dim_customers(self) -> DataFrame:
        if self.is_stored:
            return self._tables["dim_customers"]
        return key_customers(self.customers).select("customer_key", *CUSTOMER_COLUMNS)

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.is_stored:
            return self._tables["dim_products"]
        return key_products(self.products).select("product_key", *PRODUCT_COLUMNS)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per sales line with fact column names plus product_ref and customer_ref."""
        if self.is_stored:
            f = self._tables["fact_sales"]
            return f.select(
                "order_number",
                F.col("product_key").alias("product_ref"),
                F.col("customer_key").alias("customer_ref"),
                "order_date",
                "shipping_date",
                "due_date",
                "sales_amount",
                "quantity",
                "price",
            )
        return self.silver.sales.select(
            F.col("sls_ord_num").alias("order_number"),
            fold("sls_prd_key").alias("product_ref"),
            F.col("sls_cust_id").alias("customer_ref"),
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        )

    def product_attrs(self, keyed: bool = False) -> DataFrame:
        """Product dimension rows with ``product_ref`` (and product_key when ``keyed``)."""
        if self.is_stored:
            return self.dim_products.withColumn("product_ref", F.col("product_key"))
        rows = self.dim_products if keyed else self.products
        return rows.withColumn("product_ref", fold("product_number"))

    def customers_with(self, *lookups: str) -> DataFrame:
        """Customer attributes of the CRM and of the named ERP tables (see ``ERP_LOOKUPS``) only."""
        return self.customers if self.is_stored else customer_rows(self.silver, self.validate, lookups=lookups)

    def customer_refs(self, *lookups: str) -> DataFrame:
        """As :meth:`customers_with`, with ``customer_ref``."""
        if self.is_stored:
            return self.customer_attrs()
        return self.customers_with(*lookups).withColumn("customer_ref", F.col("customer_id"))

    @cached_property
    def customer_keys(self) -> DataFrame:
        """(customer_ref, customer_key) of every customer; numbers the ids alone, not whole rows."""
        if self.is_stored or not self.validate or "dim_customers" in vars(self):
            return self.customer_attrs(keyed=True).select("customer_ref", "customer_key")
        return key_customers(self.customer_ids().select("customer_id")).withColumnRenamed("customer_id", "customer_ref")

    def customer_attrs(self, keyed: bool = False) -> DataFrame:
        """Customer dimension rows with ``customer_ref`` (and customer_key when ``keyed``)."""
        if self.is_stored:
            return self.dim_customers.withColumn("customer_ref", F.col("customer_key"))
        rows = self.dim_customers if keyed else self.customers
        return rows.withColumn("customer_ref", F.col("customer_id"))

    def customer_ids(self) -> DataFrame:
        """(customer_ref, customer_id) of every customer, for reports that only need to know who exists.

        Built from the deduplicated CRM records alone, without the ERP lookups.
        """
        if self.is_stored:
            return self.dim_customers.select(F.col("customer_key").alias("customer_ref"), "customer_id")
        return self.silver.customers.select(F.col("cst_id").alias("customer_ref"), F.col("cst_id").alias("customer_id"))

    def fact(
        self,
        keys: Iterable[str] = ("product", "customer"),
        with_key: bool = False,
        require_order_number: bool = False,
        checked: bool = False,
    ) -> DataFrame:
        """Fact rows; ``keys`` names the lookups to perform ('product', 'customer').

        ``checked`` says that the dimensions of an unvalidated star turned out to have unique business keys.
        """
        if self.is_stored:
            return self._tables["fact_sales"]
        keys = set(keys)
        return fact_rows(
            self.silver.sales,
            self.dim_products if "product" in keys else None,
            self.dim_customers if "customer" in keys else None,
            with_key=with_key,
            require_order_number=require_order_number,
            may_fan_out=not (self.validate or checked),
            product_rows_known=self.dim_rows("products") if "product" in keys else None,
            customer_rows_known=self.dim_rows("customers") if "customer" in keys else None,
        )

    def dim_rows(self, which: str) -> int:
        """Exact row count of a keyed dimension (its data is checkpointed, so this is a cheap scan)."""
        if which not in self._dim_rows:
            dim = self.dim_products if which == "products" else self.dim_customers
            self._dim_rows[which] = dim.count()
        return self._dim_rows[which]

    def dim_products_table(self) -> DataFrame:
        """The product dimension as the gold load writes it: product numbers must be present."""
        dim = self.dim_products
        if self.validate:
            dim = require(dim, F.col("product_number").isNotNull(), "dim_products: product_number is NULL")
        return dim

    def fact_sales(self) -> DataFrame:
        """The complete fact table as the gold load writes it, over dimensions that pass their checks."""
        if self.validate and not self.is_stored:
            if not self.dim_products.where(F.col("product_number").isNull()).isEmpty():
                raise ValueError("dim_products: product_number is NULL")
        return self.fact(with_key=True, require_order_number=self.validate)
