"""Deliveries against a full refresh over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads
from starmart.plans.deliveries import WAITING, load_delivery, named_sales
from starmart.schemas import EXTRACTS
from starmart.sources.extracts import Extracts
from starmart.sources.warehouse import Warehouse

from helpers import write_extracts

AS_OF = dt.date(2025, 1, 1)
KEYS = ("sales_key", "customer_key", "product_key", "dwh_create_date")


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def tables(warehouse):
    """All tables of the three layers without surrogate keys and load times; lines with what their keys stand for."""
    found = {(layer, name): rows(warehouse.read(layer, name).drop(*KEYS)) for layer in ("bronze", "silver") for name in EXTRACTS}
    star = loads.stored_star(warehouse)
    found |= {("gold", name): rows(getattr(star, name).drop(*KEYS)) for name in ("dim_customers", "dim_products")}
    return found | {("gold", "fact_sales"): rows(named_sales(star).drop(*KEYS))}


def keys(warehouse):
    star = loads.stored_star(warehouse)
    return {
        **{r[0]: r[1] for r in star.dim_customers.select("customer_id", "customer_key").collect()},
        **{r[0]: r[1] for r in star.dim_products.select("product_number", "product_key").collect()},
    }


def by_hash(name, df):
    return F.pmod(F.xxhash64(*df.columns), F.lit(3))


def sales_first(name, df):
    """Sales lines come first in two halves; what they refer to follows, half of the customers last."""
    if name == "crm_sales_details":
        return F.pmod(F.col("sls_quantity"), F.lit(2))
    return F.when(F.lit(name == "crm_cust_info") & (F.col(df.columns[0]).cast("string").endswith("3")), 2).otherwise(1)


@pytest.mark.parametrize("deal", [by_hash, sales_first])
def test_deliveries_equal_full_refreshes_and_keep_keys(spark, sf_small, tmp_path, deal):
    extracts = Extracts.read(spark, sf_small).by_name()
    added, known = Warehouse(spark, str(tmp_path / "added"), prefix="added_"), {}
    for turn in range(3):
        share = {name: df.where(F.coalesce(deal(name, df), F.lit(0)) == turn) for name, df in extracts.items()}
        audit = load_delivery(added, f"delivery {turn}", share, as_of=AS_OF)
        assert audit.where("layer = 'bronze'").count() == 6
        now = keys(added)
        assert {k: now[k] for k in known} == known
        known = now
        if turn == 0:
            state = added.state()
            assert load_delivery(added, "delivery 0", share, as_of=AS_OF).count() == 0
            assert added.state() == state
        if turn == 2 or (turn == 1 and deal is by_hash):
            so_far = {name: df.where(F.coalesce(deal(name, df), F.lit(0)) <= turn) for name, df in extracts.items()}
            full = Warehouse(spark, str(tmp_path / f"full{turn}"), prefix="full_")
            loads.refresh_warehouse(full, write_extracts(spark, tmp_path / f"src{turn}", so_far), as_of=AS_OF)
            assert tables(added) == tables(full)
    fact = added.read("gold", "fact_sales")
    n = fact.count()
    assert tuple(fact.agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first()) == (1, n, n)


def test_full_loads_between_deliveries_and_rejected_ones(spark, sf_small, tmp_path):
    extracts = Extracts.read(spark, sf_small).by_name()
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    loads.refresh_warehouse(warehouse, sf_small, as_of=AS_OF)
    before, known, n = warehouse.state(), keys(warehouse), warehouse.read("gold", "fact_sales").count()
    # Made-up category rows whose names are wider than the declared width.
    wide = spark.createDataFrame([("Z", "x" * 51, "s", "No")] * 11, extracts["erp_px_cat_g1v2"].schema)
    with pytest.raises(loads.LoadRejected, match="erp_px_cat_g1v2"):
        load_delivery(warehouse, "wide", {"erp_px_cat_g1v2": wide})
    assert warehouse.state() == before
    load_delivery(warehouse, "more", {"crm_sales_details": extracts["crm_sales_details"].limit(5)}, as_of=AS_OF)
    assert warehouse.read("gold", "fact_sales").count() == n + 5
    assert keys(warehouse) == known


def test_waiting_lines_keep_the_key_they_have(spark, sf_small, tmp_path):
    """Customers come last: until then, lines wait with the key of their product and without its number."""
    extracts = Extracts.read(spark, sf_small).by_name()
    warehouse = Warehouse(spark, str(tmp_path / "wh"), prefix="waiting_")
    load_delivery(warehouse, "sales", {"crm_sales_details": extracts["crm_sales_details"]}, as_of=AS_OF)
    products = {name: extracts[name] for name in ("crm_prd_info", "erp_px_cat_g1v2")}
    load_delivery(warehouse, "products", products, as_of=AS_OF)
    waiting = warehouse.read("gold", WAITING)
    found = waiting.where("product_key IS NOT NULL")
    assert found.count() > 0 == found.where("sls_prd_key IS NOT NULL").count()
    assert waiting.where("product_key IS NULL AND sls_prd_key IS NOT NULL").count() < found.count()
    keyed = warehouse.read("gold", "fact_sales").where("product_key IS NOT NULL").count()
    load_delivery(warehouse, "customers", {"crm_cust_info": extracts["crm_cust_info"]}, as_of=AS_OF)
    fact = warehouse.read("gold", "fact_sales")
    assert fact.where("product_key IS NOT NULL").count() == keyed
    assert fact.where("customer_key IS NOT NULL").count() > 0
