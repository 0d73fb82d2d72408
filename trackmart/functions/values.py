"""Typed value parsing for dirty text, in the forgiving style of the exports.

Every parser yields NULL instead of failing, so ANSI mode can stay on.
"""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c) -> Column:
    """Delete every non-digit, then read an int: '#3' -> 3, '-5' -> 5, '7.0' -> 70.

    NULL when no digit is left or the number overflows an int.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def digits_to_double(c) -> Column:
    """Keep digits and dots, then read a double: '210000 ms' -> 210000, '1.2.3' -> NULL."""
    return F.regexp_replace(_col(c), "[^0-9.]", "").try_cast("double")


def strict_bool(c) -> Column:
    """Exactly 'true' or 'false' (case-sensitive); anything else is NULL."""
    col = _col(c)
    return (
        F.when(col == "true", F.lit(True))
        .when(col == "false", F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


# yyyy-MM-dd, 'T' or a space, HH:mm:ss, then an optional zone (Z or +hh:mm).
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"  # \z, as $ would let a final line break pass


def parse_timestamp(c) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    The zone is made explicit before parsing, so the result does not depend on
    the session time zone.  Anything else, fractions of a second included, is NULL.
    """
    col = _col(c)
    zoned = F.when(F.length(col) == 19, F.concat(col, F.lit("Z"))).otherwise(col)
    # A cast reads such text much faster than a parser with a pattern.
    return F.when(col.rlike(_TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def complete_date(c) -> Column:
    """Pad a bare year to 1 January and a year-month to its first day."""
    col = _col(c)
    return (
        F.when(F.length(col) == 4, F.concat(col, F.lit("-01-01")))
        .when(F.length(col) == 7, F.concat(col, F.lit("-01")))
        .otherwise(col)
    )


def parse_date(c) -> Column:
    """Strict yyyy-MM-dd text to a date; year 0 and impossible dates are NULL."""
    col = _col(c)
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}\z") & ~col.startswith("0000"), col.try_cast("date"))


def ms_to_minutes(c) -> Column:
    """Milliseconds to minutes as a double, without rounding."""
    return _col(c).cast("double") / F.lit(60000.0)


def year_of(c) -> Column:
    """Calendar year of a date, as a long."""
    return F.year(_col(c)).cast("long")


def first_of_month(c) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def other_members(arr) -> Column:
    """Array length minus one: the number of co-members, as a long."""
    return (F.size(_col(arr)) - 1).cast("long")
