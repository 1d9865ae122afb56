"""Layer loads: full refresh, reruns, rejections that leave tables intact, CSV sources."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans import loads, reports
from starmart.plans.loads import LoadRejected
from starmart.schemas import BRONZE, EXTRACTS
from starmart.sources.warehouse import Superseded, Warehouse

from helpers import write_extracts


def table_rows(wh: Warehouse, layer: str, name: str, drop=("dwh_create_date",)):
    df = wh.read(layer, name)
    return sorted(repr(tuple(r)) for r in df.drop(*[c for c in drop if c in df.columns]).collect())


def copy_extracts(spark, source_dir, folder, replace=None):
    frames = {name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name in EXTRACTS}
    frames.update(replace or {})
    return write_extracts(spark, folder, frames)


def test_refresh_twice_gives_the_same_tables(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in loads.refresh_warehouse(wh, sf_small).collect()}
    raw = queries.extracts(spark, sf_small)
    assert first[("bronze", "crm_sales_details")] == raw.sales_details.count()
    assert first[("gold", "fact_sales")] == raw.sales_details.count()
    assert len(first) == 15
    snapshot = {name: table_rows(wh, "gold", name) for name in ("dim_customers", "dim_products")}
    fact_before = table_rows(wh, "gold", "fact_sales", drop=("dwh_create_date", "sales_key"))
    second = {(r["layer"], r["table_name"]): r["row_count"] for r in loads.refresh_warehouse(wh, sf_small).collect()}
    assert second == first
    for name, rows in snapshot.items():
        assert table_rows(wh, "gold", name) == rows
    assert table_rows(wh, "gold", "fact_sales", drop=("dwh_create_date", "sales_key")) == fact_before
    keys = wh.read("gold", "fact_sales").agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first()
    assert tuple(keys) == (1, first[("gold", "fact_sales")], first[("gold", "fact_sales")])


def test_reports_over_stored_gold_equal_reports_over_built_star(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.refresh_warehouse(wh, sf_small)
    stored = loads.stored_star(wh)
    built = queries.star(spark, sf_small)
    for report in (reports.category_share, reports.country_share, reports.customer_segments, reports.top_customers):
        assert sorted(map(repr, report(stored).collect())) == sorted(map(repr, report(built).collect()))


def test_too_many_over_wide_rows_reject_bronze_and_keep_the_old_table(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_bronze(wh, sf_small)
    before = table_rows(wh, "bronze", "erp_px_cat_g1v2", drop=())
    wide = "x" * 51
    # Made-up category rows whose names exceed the declared width.
    bad = spark.createDataFrame([(f"Z{i}", wide, "s", "No") for i in range(11)], BRONZE["erp_px_cat_g1v2"])
    src = copy_extracts(spark, sf_small, tmp_path / "src", {"erp_px_cat_g1v2": bad})
    with pytest.raises(LoadRejected, match="erp_px_cat_g1v2"):
        loads.load_bronze(wh, src)
    assert table_rows(wh, "bronze", "erp_px_cat_g1v2", drop=()) == before


def test_a_few_over_wide_rows_are_quarantined(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    cats = spark.read.parquet(f"{sf_small}/erp_px_cat_g1v2.parquet")
    # One made-up row with a 51-character category; width counts characters, not bytes.
    extra = spark.createDataFrame([("ZZ_ZZ", "é" * 51, "s", "No"), ("ZZ_ZY", "é" * 50, "s", "No")], BRONZE["erp_px_cat_g1v2"])
    src = copy_extracts(spark, sf_small, tmp_path / "src", {"erp_px_cat_g1v2": cats.unionByName(extra)})
    audit = {r["table_name"]: r["row_count"] for r in loads.load_bronze(wh, src).collect()}
    assert audit["erp_px_cat_g1v2"] == cats.count() + 1
    assert wh.read("bronze", "quarantine_erp_px_cat_g1v2").select("id").collect()[0][0] == "ZZ_ZZ"


def test_impossible_sales_date_rejects_silver_before_any_table_changes(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_bronze(wh, sf_small)
    loads.load_silver(wh)
    before = table_rows(wh, "silver", "crm_cust_info")
    sales = spark.read.parquet(f"{sf_small}/crm_sales_details.parquet")
    # A made-up line dated 30 February.
    bad = spark.createDataFrame([("SO1", "X", 1, 20230230, 20230301, 20230302, 10, 1, 10)], BRONZE["crm_sales_details"])
    src = copy_extracts(spark, sf_small, tmp_path / "src", {"crm_sales_details": sales.unionByName(bad)})
    loads.load_bronze(wh, src)
    with pytest.raises(LoadRejected, match="calendar date"):
        loads.load_silver(wh)
    assert table_rows(wh, "silver", "crm_cust_info") == before


def test_duplicate_erp_rows_reject_gold_and_keep_previous_gold(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.refresh_warehouse(wh, sf_small)
    before = table_rows(wh, "gold", "dim_customers")
    loc = spark.read.parquet(f"{sf_small}/erp_loc_a101.parquet")
    first = loc.where(F.col("cid").isNotNull()).orderBy("cid").first()
    dup = spark.createDataFrame([(first["cid"].replace("-", ""), "Peru")], BRONZE["erp_loc_a101"])
    src = copy_extracts(spark, sf_small, tmp_path / "src", {"erp_loc_a101": loc.unionByName(dup)})
    loads.load_bronze(wh, src)
    loads.load_silver(wh)
    with pytest.raises(LoadRejected, match="unique business keys"):
        loads.load_gold(wh)
    assert table_rows(wh, "gold", "dim_customers") == before


def test_csv_extracts_load_with_corrupt_rows_set_aside(spark, tmp_path):
    src = tmp_path / "csv"
    (src / "source_crm").mkdir(parents=True)
    (src / "source_erp").mkdir(parents=True)
    files = {
        "source_crm/cust_info.csv": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        "1,CU1, Ann ,Lee,M,F,2021-01-01\n2,CU2,Bob,,S,M,2021-02-01\nnot-a-number,CU3,X,Y,M,M,2021-03-01\n",
        "source_crm/prd_info.csv": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "10,AA-BB-P1,Road One ,100,R ,2020-01-01 00:00:00,\n",
        "source_crm/sales_details.csv": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
        'SO1,P1,1,20240105,20240110,20240115,30,1,30\n"SO2, ""quoted""",P1,2,20240106,20240110,20240115,20,2,10\n',
        "source_erp/CUST_AZ12.csv": "CID,BDATE,GEN\nNASCU1,1980-02-03,F\n",
        "source_erp/LOC_A101.csv": "CID,CNTRY\nCU-1,DE\nCU-2,  \n",
        "source_erp/PX_CAT_G1V2.csv": "ID,CAT,SUBCAT,MAINTENANCE\nAA_BB,Bikes,Road Bikes,Yes",
    }
    for rel, text in files.items():
        (src / rel).write_text(text, encoding="utf-8")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    audit = {r["table_name"]: r["row_count"] for r in loads.load_bronze(wh, str(src), fmt="csv").collect()}
    assert audit == {
        "crm_cust_info": 2,
        "crm_prd_info": 1,
        "crm_sales_details": 2,
        "erp_cust_az12": 1,
        "erp_loc_a101": 2,
        "erp_px_cat_g1v2": 1,
    }
    cust = {r["cst_id"]: r for r in wh.read("bronze", "crm_cust_info").collect()}
    assert cust[1]["cst_firstname"] == " Ann " and cust[2]["cst_lastname"] is None
    orders = sorted(r["sls_ord_num"] for r in wh.read("bronze", "crm_sales_details").collect())
    assert orders == ["SO1", 'SO2, "quoted"']
    assert wh.read("bronze", "erp_loc_a101").where("cid = 'CU-2'").first()["cntry"] == "  "
    assert wh.read("bronze", "quarantine_crm_cust_info").count() == 1
    loads.load_silver(wh, as_of=dt.datetime(2025, 1, 1))
    gold = {r["table_name"]: r["row_count"] for r in loads.load_gold(wh).collect()}
    assert gold == {"dim_customers": 2, "dim_products": 1, "fact_sales": 2}


def test_missing_order_number_rejects_gold_and_keeps_previous_fact(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.refresh_warehouse(wh, sf_small)
    before = table_rows(wh, "gold", "fact_sales", drop=("dwh_create_date",))
    sales = spark.read.parquet(f"{sf_small}/crm_sales_details.parquet")
    # A made-up line without an order number.
    bad = spark.createDataFrame([(None, "X", 1, 20230101, 20230105, 20230110, 10, 1, 10)], BRONZE["crm_sales_details"])
    src = copy_extracts(spark, sf_small, tmp_path / "src", {"crm_sales_details": sales.unionByName(bad)})
    loads.load_bronze(wh, src)
    loads.load_silver(wh)
    with pytest.raises(LoadRejected, match="without an order number"):
        loads.load_gold(wh)
    assert table_rows(wh, "gold", "fact_sales", drop=("dwh_create_date",)) == before


def test_recreate_table_leaves_an_empty_table_with_the_declared_schema(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_layers()
    wh.overwrite("gold", "dim_products", spark.createDataFrame([(1,)], "product_key bigint"))
    from starmart.schemas import GOLD

    wh.recreate_table("gold", "dim_products", GOLD["dim_products"])
    df = wh.read("gold", "dim_products")
    assert df.count() == 0 and df.schema.names == GOLD["dim_products"].names


def test_dimension_checks_report_null_ids_and_wide_text(spark):
    from starmart.plans.gold import Star
    from starmart.plans.loads import dimension_violations

    # Made-up dimension rows: a NULL customer id and an over-wide product name.
    customers = spark.createDataFrame(
        [(1, None, "CU1", "A", "B", None, "Single", "Male", None, None, None)],
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
        "country string, marital_status string, gender string, birthdate date, create_date date, dwh_create_date timestamp_ntz",
    )
    products = spark.createDataFrame(
        [(1, 10, "P1", "x" * 51, None, None, None, None, 1, None, None, None)],
        "product_key bigint, product_id bigint, product_number string, product_name string, category_id string, "
        "category string, subcategory string, maintenance string, cost int, product_line string, start_date date, "
        "dwh_create_date timestamp_ntz",
    )
    facts = spark.createDataFrame([], "sales_key bigint")
    star = Star.stored(customers, products, facts)
    found = {r["table_name"]: r["stats"] for r in dimension_violations(star)["keys, required columns and widths"].collect()}
    assert '"null_customer_id":1' in found["dim_customers"]
    assert '"wide_product_name":1' in found["dim_products"]


def test_repeated_fact_keys_are_reported(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for keys, problems in (([2, 1, 3], 0), ([1, 1, 3], 1), ([], 0)):
        fact = spark.createDataFrame([(k, "SO1") for k in keys], "sales_key long, order_number string")
        _, seen = wh.stage("gold", "fact_sales", fact, *loads.fact_statistics())
        assert len(loads.fact_problems(spark, seen)) == problems


def test_catalog_tables_follow_the_latest_warehouse(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path / "one"), prefix="catalogtest_")
    second = Warehouse(spark, str(tmp_path / "two"), prefix="catalogtest_")
    for wh, n in ((first, 1), (second, 2)):
        wh.create_layers()
        wh.overwrite("gold", "numbers", spark.range(n))
    assert spark.table("catalogtest_gold.numbers").count() == 2


def test_loads_started_together_all_succeed(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    jobs = (queries.load_bronze, queries.load_silver, queries.load_gold, queries.refresh_warehouse)
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(lambda job=job: job(spark, sf_small, root).count()) for job in jobs]
    assert [job.result() for job in started] == [6, 6, 3, 15]
    wh = Warehouse(spark, root)
    assert loads.stored_star(wh).dim_products.count() == wh.read("gold", "dim_products").count() > 0


def test_a_write_that_fails_leaves_the_table_readable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("silver", "numbers", spark.range(5))
    with pytest.raises(Exception, match="stop here"):
        wh.overwrite("silver", "numbers", spark.range(5).where(F.when(F.col("id") == 3, F.raise_error(F.lit("stop here"))).otherwise(True)))
    assert wh.read("silver", "numbers").count() == 5


def test_parallel_writes_keep_every_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="parallel_")
    names = [f"numbers_{i}" for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(lambda name: wh.overwrite("silver", name, spark.range(3)), names)) == [3] * 8
    assert set(wh.current("silver")) == set(names)
    stale = wh.state()
    wh.overwrite("silver", "numbers_0", spark.range(4))
    with pytest.raises(Superseded):
        wh.commit({"silver": {"numbers_1": []}}, base=stale)
    assert wh.read("silver", "numbers_0").count() == 4 and wh.read("silver", "numbers_0", stale).count() == 3


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    part, _ = warehouse.stage("bronze", "numbers", spark.range(10))
    files = list((tmp_path / "w" / "bronze" / "numbers" / part).glob("*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
