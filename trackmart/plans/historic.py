"""Historic feed: raw CSV export lines to the canonical track table.

Every line is classified as a header, a quarantined line or a parsed record.
Headers are lines equal to line 1 of their file, repeated headers included.
A line that is not valid RFC 4180 first loses its stray quotes; a line that
still does not parse, or has a different number of fields than its file's
header, is quarantined.  Fields are matched to the header by name, so files
may order their columns differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackmart.functions.text import (
    csv_field_at,
    csv_field_parts,
    csv_fields,
    empty_to_null,
    is_valid_csv_line,
    repair_quotes,
    strip_spaces,
)
from trackmart.functions.values import (
    complete_date,
    digits_to_double,
    digits_to_int,
    ms_to_minutes,
    parse_date,
    parse_timestamp,
    strict_bool,
)
from trackmart.schemas import EXPORT_HEADER_TO_COLUMN, TRACK_COLUMNS, TYPED_EXPORT_COLUMNS

HEADER = "header"
QUARANTINED = "quarantined"
PARSED = "parsed"


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Every line with its quote-repaired text: columns line_id, value."""
    return lines.select("line_id", repair_quotes("value").alias("value"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its header text, field count and the position of each used column.

    Positions are 1-based; 0 means the header lacks that name.
    """
    named = lines.where(F.col("line_no") == 1).select(
        "source_file", F.col("value").alias("header"), csv_fields("value").alias("names"))
    return named.select(
        "source_file", "header", F.size("names").alias("header_fields"),
        *[F.array_position("names", src).cast("int").alias(f"pos_{dst}")
          for src, dst in EXPORT_HEADER_TO_COLUMN.items()],
    )


def classify_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Classify lines and split parsed ones into raw string fields.

    Columns: line_id, source_file, line_no, value (raw), status, and for every
    canonical column its raw field text (empty fields NULL, spaces not yet
    stripped; NULL unless the line parsed).  ``header_lines`` is where the files'
    first lines are found, if ``lines`` may lack them.
    """
    headers = file_headers((lines if header_lines is None else header_lines).select("source_file", "line_no", "value"))
    # One short row for each file goes to every task, so that the lines need not be dealt out by file.
    with_header = lines.join(F.broadcast(headers), "source_file", "left")
    repaired = with_header.select(
        "line_id", "source_file", "line_no", "value", "header", "header_fields",
        *[f"pos_{c}" for c in EXPORT_HEADER_TO_COLUMN.values()],
        repair_quotes("value").alias("repaired"),
    )
    quoted, unquoted = csv_field_parts("repaired")
    staged = repaired.select(
        "line_id", "source_file", "line_no", "value", "header", "header_fields",
        *[f"pos_{c}" for c in EXPORT_HEADER_TO_COLUMN.values()],
        F.when(is_valid_csv_line("repaired"), quoted).alias("quoted"),
        F.when(is_valid_csv_line("repaired"), unquoted).alias("unquoted"),
    )
    is_header = F.coalesce(F.col("value") == F.col("header"), F.lit(False))
    parses = F.coalesce(F.size("quoted") == F.col("header_fields"), F.lit(False))
    status = F.when(is_header, F.lit(HEADER)).when(parses, F.lit(PARSED)).otherwise(F.lit(QUARANTINED))
    raw = [
        F.when(
            (F.col("status") == PARSED) & (F.col(f"pos_{c}") > 0),
            empty_to_null(csv_field_at("quoted", "unquoted", F.col(f"pos_{c}"))),
        ).alias(c)
        for c in EXPORT_HEADER_TO_COLUMN.values()
    ]
    with_status = staged.select("*", status.alias("status"))
    return with_status.select("line_id", "source_file", "line_no", "value", "status", *raw)


def clean_record_exprs() -> dict:
    """Canonical column name -> expression over the raw field of the same name."""
    s = {c: strip_spaces(F.col(c)) for c in TRACK_COLUMNS}
    typed = {
        "release_date": parse_date(complete_date(s["release_date"])),
        "disk_number": digits_to_int(s["disk_number"]),
        "track_number": digits_to_int(s["track_number"]),
        "duration_min": ms_to_minutes(digits_to_double(s["duration_min"])),
        "explicit": strict_bool(s["explicit"]),
        "popularity": digits_to_int(s["popularity"]),
        "added_at": parse_timestamp(s["added_at"]),
    }
    return {c: typed.get(c, s[c]) for c in TRACK_COLUMNS}


def clean_record_columns():
    """The 18 canonical columns computed from raw fields of the same names."""
    return [e.alias(c) for c, e in clean_record_exprs().items()]


def parsed_records(classified: DataFrame, keep=()) -> DataFrame:
    """Cleaned records of the parsed lines, before de-duplication.

    The record is kept as a zero- or one-element array and inlined, rather
    than filtered: a filter on the status would be pushed below the
    projection and evaluate the repair, validation and split of every line a
    second time.
    """
    record = F.struct(*[F.col(k) for k in keep], *clean_record_columns())
    one_if_parsed = F.when(F.col("status") == PARSED, F.lit(1)).otherwise(F.lit(0))
    return classified.select(F.inline(F.slice(F.array(record), F.lit(1), one_if_parsed)))


def ingest_historic(lines: DataFrame) -> DataFrame:
    """Raw export lines to distinct canonical track records."""
    return parsed_records(classify_lines(lines)).dropDuplicates()


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that could not be parsed into their header's fields, unrepaired."""
    return classified.where(F.col("status") == QUARANTINED).select(
        "line_id", "source_file", "line_no", "value")


def export_file_summary(classified: DataFrame) -> DataFrame:
    """Per export file: lines, header lines, quarantined, parsed and distinct clean records."""
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == HEADER, 1)).alias("header_lines"),
        F.count(F.when(F.col("status") == QUARANTINED, 1)).alias("quarantined"),
        F.count(F.when(F.col("status") == PARSED, 1)).alias("parsed"),
    )
    distinct = (
        parsed_records(classified, keep=["source_file"]).distinct()
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_records"))
    )
    return counts.join(distinct, "source_file", "left").select(
        "source_file", "lines", "header_lines", "quarantined", "parsed",
        F.coalesce("distinct_records", F.lit(0)).cast("long").alias("distinct_records"),
    )


def export_value_rejections(classified: DataFrame) -> DataFrame:
    """Per typed column: parsed lines with a non-empty field, and those cleaning turned NULL.

    One pass with conditional counts, then an unpivot to one row per column.
    """
    parsed = classified.where(F.col("status") == PARSED)
    exprs = clean_record_exprs()
    aggs = []
    for c in TYPED_EXPORT_COLUMNS:
        stripped = strip_spaces(F.col(c))
        present = stripped.isNotNull() & (stripped != "")
        aggs.append(F.count(F.when(present, 1)).alias(f"{c}__non_empty"))
        aggs.append(F.count(F.when(present & exprs[c].isNull(), 1)).alias(f"{c}__rejected"))
    totals = parsed.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__non_empty`, `{c}__rejected`" for c in TYPED_EXPORT_COLUMNS)
    return totals.select(
        F.expr(f"stack({len(TYPED_EXPORT_COLUMNS)}, {stack}) as (column_name, non_empty, rejected)")
    ).select("column_name", F.col("non_empty").cast("long"), F.col("rejected").cast("long"))
