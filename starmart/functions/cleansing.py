"""Cleansing rules applied when raw extracts become silver tables.

Each rule is a native column expression, so a whole silver table is one
projection that Spark compiles into a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col, fold, replace_text, rest_from, trim_spaces

# Code tables of the source systems: raw code -> business label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "Unknown"
NOT_AVAILABLE = "n/a"


def map_codes(key: Column, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Decodes ``key`` (already folded) by ``mapping``; otherwise ``default`` (NULL if None)."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, F.lit(label)) if expr is None else expr.when(key == code, F.lit(label))
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def marital_status(c: ColumnOrName) -> Column:
    """M -> Married, S -> Single, else Unknown. Leading spaces are not removed."""
    return map_codes(fold(c), MARITAL_STATUS, F.lit(UNKNOWN))


def crm_gender(c: ColumnOrName) -> Column:
    """M -> Male, F -> Female, else Unknown. Leading spaces are not removed."""
    return map_codes(fold(c), CRM_GENDER, F.lit(UNKNOWN))


def erp_gender(c: ColumnOrName) -> Column:
    """Trimmed M/MALE -> Male, F/FEMALE -> Female, anything else NULL."""
    return map_codes(F.upper(trim_spaces(c)), ERP_GENDER)


def product_line(c: ColumnOrName) -> Column:
    """Trimmed M/R/S/T -> Mountain/Road/Other Sales/Touring, anything else NULL."""
    return map_codes(F.upper(trim_spaces(c)), PRODUCT_LINE)


def country_name(c: ColumnOrName) -> Column:
    """Standard country names; blank or NULL -> n/a; else the trimmed input."""
    trimmed = trim_spaces(c)
    blank = trimmed.isNull() | (trimmed == "")
    decoded = map_codes(F.upper(trimmed), COUNTRY, trimmed)
    return F.when(blank, F.lit(NOT_AVAILABLE)).otherwise(decoded)


def category_id(prd_key: ColumnOrName) -> Column:
    """Characters 1-5 of the raw product key with '-' written as '_'."""
    return replace_text(F.substr(_col(prd_key), F.lit(1), F.lit(5)), "-", "_")


def product_number(prd_key: ColumnOrName) -> Column:
    """The raw product key from character 7 to its end."""
    return rest_from(prd_key, 7)


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times the absolute price (overflow raises under ANSI mode)."""
    return _col(quantity) * F.abs(_col(price))


def repair_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Recomputes a NULL, non-positive or inconsistent amount from raw quantity and price.

    A comparison involving NULL never counts as inconsistent.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    amount = line_amount(q, p)
    bad = s.isNull() | (s <= 0) | F.coalesce(s != amount, F.lit(False))
    return F.when(bad, amount).otherwise(s)


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Replaces a NULL or non-positive price by raw sales div quantity (NULL on 0)."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.when(q != 0, F.call_function("div", s, q)).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def resolve_gender(crm: ColumnOrName, erp: ColumnOrName) -> Column:
    """CRM gender unless Unknown or NULL; then the ERP gender; then n/a."""
    return F.coalesce(F.nullif(_col(crm), F.lit(UNKNOWN)), _col(erp), F.lit(NOT_AVAILABLE))


def null_outside(c: ColumnOrName, lo: Column, hi: Column) -> Column:
    """NULLs values below ``lo`` or above ``hi``; both bounds are kept."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)
