"""Reusable DataFrame operators: deduplication, analytic windows, dense keys, checks."""

from starmart.operators.checks import (
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_primary_key,
    check_unique,
    require,
    row_too_wide,
)
from starmart.operators.keys import assign_ordered_keys, assign_scan_keys, dense_keys_of
from starmart.operators.tasks import deal_rows
from starmart.operators.windows import (
    keep_latest,
    next_start_minus_one,
    running_int_mean,
    running_total,
    share_of_total,
    stack_measures,
    top_k,
    top_k_per_group,
)

__all__ = [
    "assign_ordered_keys",
    "assign_scan_keys",
    "check_foreign_key",
    "check_max_length",
    "check_not_null",
    "check_primary_key",
    "check_unique",
    "deal_rows",
    "dense_keys_of",
    "keep_latest",
    "next_start_minus_one",
    "require",
    "row_too_wide",
    "running_int_mean",
    "running_total",
    "share_of_total",
    "stack_measures",
    "top_k",
    "top_k_per_group",
]
