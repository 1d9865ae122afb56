"""Column expressions: text folding, date parsing, integer arithmetic, cleansing rules."""

from starmart.functions.cleansing import (
    category_id,
    country_name,
    crm_gender,
    erp_gender,
    line_amount,
    map_codes,
    marital_status,
    null_outside,
    product_line,
    product_number,
    repair_price,
    repair_sales,
    resolve_gender,
)
from starmart.functions.dates import (
    as_date,
    date_literal,
    impossible_int_date,
    int_to_date,
    month_diff,
    period_start,
    timestamp_literal,
    year_diff,
)
from starmart.functions.numbers import int_div, int_mean, long_sum, percent
from starmart.functions.text import (
    char_length,
    fold,
    min_spelling,
    replace_text,
    rest_from,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "as_date",
    "category_id",
    "char_length",
    "country_name",
    "crm_gender",
    "date_literal",
    "erp_gender",
    "fold",
    "impossible_int_date",
    "int_div",
    "int_mean",
    "int_to_date",
    "line_amount",
    "long_sum",
    "map_codes",
    "marital_status",
    "min_spelling",
    "month_diff",
    "null_outside",
    "percent",
    "period_start",
    "product_line",
    "product_number",
    "repair_price",
    "repair_sales",
    "replace_text",
    "resolve_gender",
    "rest_from",
    "strip_prefix",
    "timestamp_literal",
    "trim_spaces",
    "year_diff",
]
