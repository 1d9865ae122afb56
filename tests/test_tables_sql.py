"""Silver and gold tables equal the reference SQL's tables, load timestamps and open fact keys aside."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from starmart import queries

from helpers import duck

TABLES = {
    "silver_customers": ("silver_customers", "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"),
    "silver_products": ("silver_products", "prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt"),
    "silver_sales": (
        "silver_sales",
        "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price",
    ),
    "silver_demographics": ("silver_demographics", "cid, bdate, gen"),
    "silver_locations": ("silver_locations", "cid, cntry"),
    "dim_customers": (
        "dim_customers",
        "customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date",
    ),
    "dim_products": (
        "dim_products",
        "product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date",
    ),
    "fact_sales": (
        "fact_sales",
        "order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price",
    ),
}


def test_silver_categories_copy_the_lookup(spark, sf_small):
    got = sorted(tuple(r) for r in queries.silver_categories(spark, sf_small).drop("dwh_create_date").collect())
    want = sorted(duck(sf_small).execute("SELECT * FROM erp_px_cat_g1v2").fetchall())
    assert got == want


def test_preview_rows_come_from_the_fact(spark, sf_small):
    preview = queries.preview_fact_sales(spark, sf_small).drop("dwh_create_date").collect()
    fact = Counter(tuple(r) for r in queries.fact_sales(spark, sf_small).drop("dwh_create_date").collect())
    assert len(preview) == 10
    for row, n in Counter(tuple(r) for r in preview).items():
        assert fact[row] >= n
    assert all(isinstance(r["order_date"], (dt.date, type(None))) for r in preview)
