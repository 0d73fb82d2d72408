"""DataFrame -> DataFrame building blocks, composable with DataFrame.transform."""

from trackmart.operators.filters import (
    rename_and_trim,
    conform,
    filter_above,
    filter_not_null,
    filter_not_blank,
)
from trackmart.operators.lists import explode_list, cross_explode, unordered_pairs
from trackmart.operators.aggregates import (
    count_and_avg,
    avg_and_max,
    count_distinct_by,
    join_distinct,
    select_distinct,
    drop_duplicate_rows,
    union_lists,
    count_copies,
)
from trackmart.operators.ordering import sort_by, top_k, top_k_per_group
from trackmart.operators.sets import union_all

__all__ = [
    "rename_and_trim", "conform", "filter_above", "filter_not_null", "filter_not_blank",
    "explode_list", "cross_explode", "unordered_pairs", "count_and_avg", "avg_and_max",
    "count_distinct_by", "join_distinct", "select_distinct", "drop_duplicate_rows",
    "union_lists", "count_copies", "sort_by", "top_k", "top_k_per_group", "union_all",
]
