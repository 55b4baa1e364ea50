"""Reusable DataFrame operators, each a function usable with ``DataFrame.transform``."""

from saleslake.operators.aggregates import (
    distinct_count,
    order_key,
    pick_first,
    row_count,
    sales_by_period,
    sales_totals,
)
from saleslake.operators.columns import (
    coerce,
    derive,
    drop,
    flatten,
    keep_matched,
    keep_positive,
    rename,
    require,
    stamp,
    with_constants,
)
from saleslake.operators.joins import enrich, frequent_keys, spread_join
from saleslake.operators.ordering import first_rows, number_rows, paginate, sort_keys, sum_above
from saleslake.operators.ranking import keep_top, rank_within, top_k

__all__ = [
    "coerce",
    "derive",
    "distinct_count",
    "drop",
    "enrich",
    "frequent_keys",
    "first_rows",
    "flatten",
    "keep_matched",
    "keep_positive",
    "keep_top",
    "spread_join",
    "order_key",
    "number_rows",
    "paginate",
    "pick_first",
    "rank_within",
    "rename",
    "require",
    "row_count",
    "sales_by_period",
    "sales_totals",
    "sort_keys",
    "sum_above",
    "stamp",
    "top_k",
    "with_constants",
]
