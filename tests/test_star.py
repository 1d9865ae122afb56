"""Silver and gold builds on small hand-built extracts, with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import queries
from starmart.operators import check_foreign_key, check_primary_key
from starmart.plans import gold, quality, reports
from starmart.plans.gold import Star
from starmart.schemas import BRONZE
from starmart.sources.extracts import Extracts

AS_OF = dt.datetime(2025, 1, 1)
D = dt.date
TS = dt.datetime


def make_extracts(spark, **rows) -> Extracts:
    """Extracts built from row lists; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in BRONZE.items()}
    return Extracts.from_tables(frames)


CATEGORIES = [("AA_BB", "Bikes", "Road Bikes", "Yes"), ("CC_DD", "Parts", "Chains", "No")]


def base_customers():
    return [
        (1, "CU1", " Ann ", "Lee", "M", "F", D(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", D(2021, 1, 1)),
        (1, "CU1", "Stale", "Lee", "S", "F", None),
        (None, "CU9", "NoId", "X", "M", "M", D(2022, 1, 1)),
        (2, "CU2", "Bob", None, " M", "Male", D(2020, 5, 5)),
        (3, "cu3 ", "Cy", "Poe", None, None, D(2019, 1, 1)),
    ]


def base_products():
    return [
        (10, "AA-BB-P1", "Road One ", 100, "R ", TS(2020, 1, 1), TS(2005, 1, 1)),
        (11, "AA-BB-P1", "Road One", None, "r", TS(2020, 3, 1), None),
        (12, "CC-DD-C1", "Chain", 5, None, TS(2019, 6, 1), None),
        (13, "ZZ-ZZ-Q1", "Orphan Cat", 7, "Q", TS(2018, 1, 1), None),
    ]


def base_star(spark, sales=None, customers=None, products=None, demographics=None, locations=None, validate=True):
    raw = make_extracts(
        spark,
        crm_cust_info=customers if customers is not None else base_customers(),
        crm_prd_info=products if products is not None else base_products(),
        crm_sales_details=sales or [],
        erp_cust_az12=demographics
        if demographics is not None
        else [("NASCU1", D(1980, 2, 3), "F"), ("CU2", D(1899, 12, 31), " male "), ("nasCU3", D(2025, 1, 2), "other")],
        erp_loc_a101=locations if locations is not None else [("CU-1", "DE"), ("CU-2", "  ")],
        erp_px_cat_g1v2=CATEGORIES,
    )
    return Star.build(raw, as_of=AS_OF, validate=validate)


def sale(order, prd, cust, day, sales, qty=1, price=None):
    return (order, prd, cust, day, day, day, sales, qty, price if price is not None else sales)


def test_silver_customers_keep_latest_dated_record(spark):
    star = base_star(spark)
    rows = {r["cst_id"]: r for r in star.silver.customers.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["cst_create_date"] == D(2021, 1, 1)
    assert rows[1]["cst_marital_status"] == "Single"
    assert rows[2]["cst_marital_status"] == "Unknown" and rows[2]["cst_gndr"] == "Unknown"


def test_silver_products_derive_end_dates_from_next_start(spark):
    star = base_star(spark)
    rows = {r["prd_id"]: r for r in star.silver.products.collect()}
    assert rows[10]["prd_end_dt"] == D(2020, 2, 29)
    assert rows[11]["prd_end_dt"] is None
    assert rows[11]["prd_cost"] == 0 and rows[11]["prd_line"] == "Road"
    assert rows[10]["cat_id"] == "AA_BB" and rows[10]["prd_key"] == "P1"


def test_dim_customers_attributes_and_dense_keys(spark):
    dim = {r["customer_id"]: r for r in base_star(spark).dim_customers.collect()}
    assert [dim[i]["customer_key"] for i in (1, 2, 3)] == [1, 2, 3]
    assert dim[1]["country"] == "Germany" and dim[1]["birthdate"] == D(1980, 2, 3) and dim[1]["gender"] == "Female"
    assert dim[2]["country"] == "n/a" and dim[2]["birthdate"] is None and dim[2]["gender"] == "Male"
    assert dim[3]["country"] is None and dim[3]["birthdate"] is None and dim[3]["gender"] == "n/a"


def test_dim_products_keeps_open_versions_ordered_by_start(spark):
    dim = base_star(spark).dim_products.orderBy("product_key").collect()
    assert [(r["product_key"], r["product_id"]) for r in dim] == [(1, 13), (2, 12), (3, 11)]
    assert dim[0]["category"] is None and dim[2]["category"] == "Bikes"


def test_duplicate_location_rows_fail_the_customer_dimension(spark):
    star = base_star(spark, locations=[("CU-1", "DE"), ("CU1", "US")])
    with pytest.raises(PySparkException, match="more than one ERP row"):
        star.dim_customers.collect()
    loose = base_star(spark, locations=[("CU-1", "DE"), ("CU1", "US")], validate=False)
    dupes = quality.check_business_keys_unique(loose).collect()
    assert [(r["table_name"], r["key_value"], r["row_count"]) for r in dupes] == [("dim_customers", "1", 2)]


def test_duplicates_in_an_unread_extract_do_not_stop_a_report(spark):
    star = base_star(spark, sales=[sale("SO1", "P1", 1, 20240105, 30)], demographics=[("CU1", None, "F"), ("NASCU1", None, "M")])
    assert [(r["country"], r["total_sales"]) for r in reports.country_share(star).collect()] == [("Germany", 30)]
    assert [r["customer_key"] for r in reports.days_between_orders(star).collect()] == [1]


def test_key_checks_list_null_repeated_and_dangling_keys(spark):
    keys = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    repeated = {(r["key_value"], r["row_count"]) for r in check_primary_key(keys, "k", "t").collect()}
    assert repeated == {(1, 2), (None, 1)}
    parents = spark.createDataFrame([(3,), (None,)], "k long")
    dangling = check_foreign_key(keys, "k", parents, "k", "parent").collect()
    assert [tuple(r) for r in dangling] == [("parent", 1, 2)]


def test_products_without_a_category_form_one_subcategory_group(spark):
    sales = [sale("SO1", "Q1", 1, 20240105, 30), sale("SO2", "C1", 1, 20240105, 10)]
    star = base_star(spark, sales=sales)
    # A made-up lookup row with a subcategory but no category.
    rows = star.products.withColumn("category", F.lit(None).cast("string"))
    star.products = rows
    assert [(r["category"], r["subcategory"], r["total_sales"]) for r in reports.subcategory_share(star).collect()] == [(None, None, 40)]


def test_product_number_under_two_raw_keys_fails_the_product_dimension(spark):
    products = base_products() + [(14, "CC-DD-P1", "Other One", 1, "M", TS(2021, 1, 1), None)]
    with pytest.raises(PySparkException, match="not unique"):
        base_star(spark, products=products).dim_products.collect()
    loose = base_star(spark, products=products, validate=False)
    dupes = quality.check_business_keys_unique(loose).collect()
    assert [(r["table_name"], r["key_value"], r["row_count"]) for r in dupes] == [("dim_products", "P1", 2)]


def test_orphan_sales_keep_null_keys_and_pass_foreign_key_checks(spark):
    sales = [sale("SO1", "p1 ", 1, 20240105, 30), sale("SO2", "NOPE", 99, 20240106, 20), sale("SO3", "C1", None, 0, 10)]
    star = base_star(spark, sales=sales)
    fact = {r["order_number"]: r for r in star.fact_sales().collect()}
    assert fact["SO1"]["product_key"] == 3 and fact["SO1"]["customer_key"] == 1
    assert fact["SO2"]["product_key"] is None and fact["SO2"]["customer_key"] is None
    assert fact["SO3"]["order_date"] is None
    assert sorted(r["sales_key"] for r in fact.values()) == [1, 2, 3]
    assert quality.check_foreign_keys(star).count() == 0
    shares = {r["category"]: r for r in reports.category_share(star).collect()}
    assert shares[None]["total_sales"] == 20 and shares["Bikes"]["total_sales"] == 30
    assert shares["Parts"]["percentage_of_total"] == 16.67


def test_missing_order_number_fails_the_fact(spark):
    star = base_star(spark, sales=[sale(None, "P1", 1, 20240105, 30)])
    with pytest.raises(PySparkException, match="order_number"):
        star.fact_sales().collect()
    loose = base_star(spark, sales=[sale(None, "P1", 1, 20240105, 30)], validate=False)
    got = [tuple(r) for r in quality.check_required_columns(loose).collect()]
    assert got == [("fact_sales", "order_number", 1)]


def test_segments_follow_lifespan_and_spending_thresholds(spark):
    customers = [(i, f"CU{i}", "F", "L", "M", "M", D(2020, 1, 1)) for i in range(1, 6)]
    sales = [
        sale("A1", "P1", 1, 20200131, 2500), sale("A2", "P1", 1, 20210101, 2501),  # 12 months, 5001 -> VIP
        sale("B1", "P1", 2, 20200115, 2500), sale("B2", "P1", 2, 20210115, 2500),  # 12 months, 5000 -> Regular
        sale("C1", "P1", 3, 20200101, 9000), sale("C2", "P1", 3, 20201201, 0, 0, 1),  # 11 months -> New
        sale("D1", "P1", 4, 0, 9000),  # no dated order -> New
        sale("E1", "P1", 99, 20200101, 10), sale("E2", "P1", 99, 20220101, 9990),  # orphans: VIP group, counts 0
    ]
    star = base_star(spark, customers=customers, sales=sales, demographics=[], locations=[])
    got = {r["customer_segment"]: r["total_customers"] for r in reports.customer_segments(star).collect()}
    assert got == {"VIP": 1, "Regular": 1, "New": 2}
    life = {r["customer_key"]: r["customer_segment"] for r in reports.customer_lifecycle(star).collect()}
    assert life == {1: "VIP", 2: "Regular", 3: "New", 4: "New", None: "VIP"}


def test_empty_fact_gives_null_measures(spark):
    star = base_star(spark, sales=[])
    assert [tuple(r) for r in reports.order_date_range(star).collect()] == [(None, None, None)]
    metrics = {r["measure_name"]: r["measure_value"] for r in reports.key_metrics(star).collect()}
    assert metrics["Total Sales"] is None and metrics["Total Orders"] == 0 and metrics["Total Customers"] == 3
    assert reports.category_share(star).count() == 0
    assert reports.monthly_sales(star).count() == 0


def test_customer_age_range_counts_calendar_years(spark):
    star = base_star(spark)
    row = reports.customer_age_range(star, "2025-01-01").first()
    assert tuple(row) == (D(1980, 2, 3), 45, D(1980, 2, 3), 45)


def test_reports_match_on_any_input_partitioning(spark, sf_small):
    one = queries.star(spark, sf_small)
    raw = queries.extracts(spark, sf_small)
    spread = Extracts.from_tables({k: v.repartition(7) for k, v in raw.by_name().items()})
    other = Star.build(spread)
    for report in (reports.country_share, reports.customer_segments, reports.monthly_sales):
        assert sorted(map(repr, report(one).collect())) == sorted(map(repr, report(other).collect()))


def test_star_invariants(spark, sf_small):
    star = queries.star(spark, sf_small)
    raw = queries.extracts(spark, sf_small)
    fact = star.fact_sales()
    stats = fact.agg(F.count("*"), F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first()
    n = raw.sales_details.count()
    assert tuple(stats) == (n, 1, n, n)
    for dim, key in ((star.dim_customers, "customer_key"), (star.dim_products, "product_key")):
        s = dim.agg(F.count("*"), F.min(key), F.max(key), F.count_distinct(key)).first()
        assert s[0] == s[2] == s[3] and s[1] == 1
    total = sum(r["total_sales"] for r in reports.category_share(star).collect())
    assert total == sum(r["total_sales"] for r in reports.country_share(star).collect())
    metrics = {r["measure_name"]: r["measure_value"] for r in reports.key_metrics(star).collect()}
    assert metrics["Total Sales"] == total


def test_broadcast_limit_understands_size_units(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for text, limit in {"100MB": 100 << 20, "1g": 1 << 30, "2048": 2048, "-1": 0, "10485760b": 10 << 20}.items():
            spark.conf.set(key, text)
            assert gold.broadcast_limit_rows(spark, 1) == limit
    finally:
        spark.conf.set(key, before)
