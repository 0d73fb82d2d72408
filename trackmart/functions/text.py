"""Text handling: CSV quote repair and field splitting, trimming, list splitting.

All functions are Java regular expressions evaluated inside Spark, so a line
never leaves the JVM.
"""

from pyspark.sql import Column, functions as F

# One RFC 4180 field: quoted with inner quotes doubled, or free of quotes and
# commas.  Possessive quantifiers keep the match linear on long lines.
CSV_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
# A whole line of such fields separated by commas (an empty line is one empty field).
VALID_CSV_LINE = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+\z"
# A double quote with a character other than a comma on both sides.
STRAY_QUOTE = '(?<=[^,])"(?=[^,])'
# Each field preceded by its separator; the line is given a leading comma so
# that no match is empty.
_FIELD_AFTER_COMMA = ',("(?:[^"]++|"")*+"|[^",]*+)'
# The same, capturing a quoted field's inside (group 1) or an unquoted field (group 2).
_FIELD_PARTS = ',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_csv_line(line) -> Column:
    """True when the line is a comma-separated sequence of RFC 4180 fields."""
    return _col(line).rlike(VALID_CSV_LINE)


def repair_quotes(line) -> Column:
    """Leave valid lines alone; on other lines delete every stray double quote.

    A quote is stray when the characters right before and right after it are
    both present and neither is a comma, as in ``12" edit``.  Quotes at either
    end of the line or next to a comma stay, because they may delimit fields.
    """
    c = _col(line)
    return F.when(is_valid_csv_line(c), c).otherwise(F.regexp_replace(c, STRAY_QUOTE, ""))


def unquote_field(field) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    f = _col(field)
    return F.when(
        f.startswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f)


def csv_fields(line) -> Column:
    """Split a valid CSV line into its unquoted fields (array of strings).

    Only meaningful for lines accepted by :func:`is_valid_csv_line`.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(raw, unquote_field)


def csv_field_parts(line):
    """Two arrays over the fields of a valid CSV line, both of the field count.

    Element i of the first is the inside of field i when it is quoted, else
    ''; element i of the second is field i when it is unquoted, else ''.  So
    :func:`csv_field_at` needs no per-element lambda and stays in generated code.
    """
    text = F.concat(F.lit(","), _col(line))
    return (F.regexp_extract_all(text, F.lit(_FIELD_PARTS), 1),
            F.regexp_extract_all(text, F.lit(_FIELD_PARTS), 2))


def csv_field_at(quoted, unquoted, pos) -> Column:
    """Field ``pos`` (1-based) from the arrays of :func:`csv_field_parts`, unquoted.

    Unquoted fields hold no quotes, so undoubling the concatenation is safe.
    """
    q = _col(quoted)
    u = _col(unquoted)
    return F.replace(F.concat(F.element_at(q, pos), F.element_at(u, pos)), F.lit('""'), F.lit('"'))


def strip_spaces(c) -> Column:
    """Strip U+0020 spaces from both ends; other whitespace is kept."""
    return F.trim(_col(c), F.lit(" "))


def empty_to_null(c) -> Column:
    """NULL for the empty string, the value otherwise."""
    col = _col(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def split_list(c, sep: str = ",") -> Column:
    """Split on a literal delimiter, keeping empty tokens; NULL stays NULL."""
    return F.split(_col(c), _quote_regex(sep), -1)


def split_tokens(c, sep: str = ",") -> Column:
    """Split a list string and strip U+0020 spaces from each token.

    NULL gives NULL (no tokens once exploded), '' gives one '' token and
    repeated tokens stay; case and other whitespace are kept.
    """
    return F.transform(split_list(c, sep), lambda t: F.trim(t, F.lit(" ")))


def _quote_regex(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
