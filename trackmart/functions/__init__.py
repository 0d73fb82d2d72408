"""Column -> Column functions built from Spark's native expressions."""

from trackmart.functions.text import (
    CSV_FIELD,
    VALID_CSV_LINE,
    STRAY_QUOTE,
    is_valid_csv_line,
    repair_quotes,
    csv_fields,
    unquote_field,
    strip_spaces,
    split_list,
    split_tokens,
    empty_to_null,
)
from trackmart.functions.values import (
    digits_to_int,
    digits_to_double,
    strict_bool,
    parse_timestamp,
    complete_date,
    parse_date,
    ms_to_minutes,
    year_of,
    other_members,
    first_of_month,
)
from trackmart.functions.records import (
    join_field,
    format_copyrights,
    optional_field,
    row_to_json,
)

__all__ = [
    "CSV_FIELD", "VALID_CSV_LINE", "STRAY_QUOTE", "is_valid_csv_line", "repair_quotes",
    "csv_fields", "unquote_field", "strip_spaces", "split_list", "split_tokens",
    "empty_to_null", "digits_to_int", "digits_to_double", "strict_bool", "parse_timestamp",
    "complete_date", "parse_date", "ms_to_minutes", "year_of", "other_members",
    "first_of_month", "join_field", "format_copyrights", "optional_field", "row_to_json",
]
