"""Silver layer: cleaned, standardised copies of the six extracts.

Each builder is a pure DataFrame -> DataFrame function. All rules of one
table sit in one projection that reads the raw row, so a repair never sees
another repair's output (the price repair divides the *raw* amount). Only
customers (deduplication) and products (end dates) shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    as_date,
    category_id,
    country_name,
    crm_gender,
    date_literal,
    erp_gender,
    int_to_date,
    marital_status,
    null_outside,
    product_line,
    product_number,
    repair_price,
    repair_sales,
    replace_text,
    strip_prefix,
    timestamp_literal,
    trim_spaces,
)
from starmart.operators import keep_latest, next_start_minus_one
from starmart.sources.extracts import Extracts

EARLIEST_BIRTHDATE = _dt.date(1900, 1, 1)


def load_stamp(load_time: _dt.datetime | None) -> Column:
    """The run's load timestamp as a literal (one value for every row of a run)."""
    return timestamp_literal(load_time or _dt.datetime.now()).alias("dwh_create_date")


def silver_customers(raw: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """Newest record per customer id, with trimmed names and decoded codes."""
    cols = [
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
    ]
    latest = keep_latest(raw.select(*cols).where(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date")
    return latest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        marital_status("cst_marital_status").alias("cst_marital_status"),
        crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_stamp(load_time),
    )


def silver_products(
    raw: DataFrame, load_time: _dt.datetime | None = None, keep_raw_key: bool = False
) -> DataFrame:
    """Product versions with split keys, decoded lines and derived end dates.

    The source end date is discarded: a version ends the day before the next
    version of the same full raw key starts, and the latest stays open.
    """
    start = F.col("prd_start_dt")
    end = next_start_minus_one(start, [F.col("prd_key")], [F.col("prd_id")])
    out = [
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        product_line("prd_line").alias("prd_line"),
        as_date(start).alias("prd_start_dt"),
        end.alias("prd_end_dt"),
        load_stamp(load_time),
    ]
    if keep_raw_key:
        out.insert(0, F.col("prd_key").alias("raw_key"))
    return raw.select(*out)


def silver_sales(raw: DataFrame, load_time: _dt.datetime | None = None, on_invalid: str = "error") -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices; no shuffle."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt", on_invalid).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", on_invalid).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", on_invalid).alias("sls_due_dt"),
        repair_sales(s, q, p).cast("int").alias("sls_sales"),
        q.alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
        load_stamp(load_time),
    )


def silver_demographics(
    raw: DataFrame, as_of: _dt.datetime | _dt.date | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """ERP demographics: NAS prefix removed, impossible birth dates NULLed, gender decoded."""
    as_of = as_of or _dt.datetime.now()
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_outside("bdate", date_literal(EARLIEST_BIRTHDATE), date_literal(as_of)).alias("bdate"),
        erp_gender("gen").alias("gen"),
        load_stamp(load_time),
    )


def silver_locations(raw: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """ERP locations: hyphens removed from the customer number, country names standardised."""
    return raw.select(
        replace_text("cid", "-", "").alias("cid"),
        country_name("cntry").alias("cntry"),
        load_stamp(load_time),
    )


def silver_categories(raw: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """The category lookup, unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(load_time))


class Silver:
    """The six silver tables of one run, each built on first use.

    Building lazily keeps a query's plan to the tables it reads: a product
    report never analyses the customer tables.
    """

    NAMES = {
        "crm_cust_info": "customers",
        "crm_prd_info": "products",
        "crm_sales_details": "sales",
        "erp_cust_az12": "demographics",
        "erp_loc_a101": "locations",
        "erp_px_cat_g1v2": "categories",
    }

    def __init__(self, builders: dict):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._built:
            self._built[attr] = self._builders[attr]()
        return self._built[attr]

    customers = property(lambda self: self._get("customers"))
    products = property(lambda self: self._get("products"))
    sales = property(lambda self: self._get("sales"))
    demographics = property(lambda self: self._get("demographics"))
    locations = property(lambda self: self._get("locations"))
    categories = property(lambda self: self._get("categories"))

    @classmethod
    def build(
        cls,
        raw: Extracts,
        as_of: _dt.datetime | _dt.date | None = None,
        load_time: _dt.datetime | None = None,
        on_invalid: str = "error",
    ) -> Silver:
        load_time = load_time or _dt.datetime.now()
        return cls(
            {
                "customers": lambda: silver_customers(raw.cust_info, load_time),
                "products": lambda: silver_products(raw.prd_info, load_time),
                "sales": lambda: silver_sales(raw.sales_details, load_time, on_invalid),
                "demographics": lambda: silver_demographics(raw.cust_az12, as_of or load_time, load_time),
                "locations": lambda: silver_locations(raw.loc_a101, load_time),
                "categories": lambda: silver_categories(raw.px_cat, load_time),
            }
        )

    @classmethod
    def from_tables(cls, frames: dict[str, DataFrame]) -> Silver:
        return cls({attr: (lambda df=frames[name]: df) for name, attr in cls.NAMES.items()})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(attr) for name, attr in self.NAMES.items()}
