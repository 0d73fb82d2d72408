"""Functions over nested records: joined fields, copyright lines, JSON."""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def optional_field(struct, field: str) -> Column:
    """A field of a struct that may itself be NULL (NULL propagates)."""
    return _col(struct).getField(field)


def join_field(arr, field: str, sep: str = ", ") -> Column:
    """Take one field of every struct in an array and join them in order.

    Repeats are kept; NULL entries are skipped; an empty array gives ''.
    """
    return F.array_join(_col(arr).getField(field), sep)


def format_copyrights(arr, sep: str = ", ") -> Column:
    """Render copyright entries as 'type text', joined by ', '.

    A missing type or text is '', an empty list gives '' and a NULL list NULL.
    """
    return F.array_join(
        F.transform(
            _col(arr),
            lambda e: F.concat(
                F.coalesce(e.getField("type"), F.lit("")),
                F.lit(" "),
                F.coalesce(e.getField("text"), F.lit("")),
            ),
        ),
        sep,
    )


def row_to_json(*cols) -> Column:
    """Encode columns as one JSON object, keeping NULL fields."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
