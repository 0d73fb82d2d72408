"""File sources and sinks, and catalog tables.

Sinks write to folders; stored tables are external Parquet tables, each
version in a fresh folder under the work folder.  Replacing a table re-points
the catalog entry to the new folder, so readers never see half-overwritten
files and no job deletes data it did not write in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from trackmart.functions.text import csv_fields, is_valid_csv_line, repair_quotes
from trackmart.schemas import PAGE_SCHEMA
from trackmart.sources.storage import new_run_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below a folder: line_id, source_file, line_no (from 1) and value.

    A line ends at LF, CR or CR LF.  Large files are read in splits by many
    tasks: lines are counted per split, and a split's first line follows those
    of the file's earlier splits.  The lines are stored once, so that both
    steps see the same splits, and stay where they are: one short row for each
    split goes to every task.
    """
    path = f"{new_run_dir(spark, 'numbered_lines')}/lines"
    spark.read.option("recursiveFileLookup", True).text(folder).select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id")).write.parquet(path)
    lines = spark.read.schema("value string, source_file string, split long, line_id long").parquet(path)
    splits = lines.groupBy("source_file", "split").agg(F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return lines.join(F.broadcast(splits), ["source_file", "split"]).select(
        "line_id", "source_file", (F.col("before") + F.col("line_id") - F.col("first_id") + 1).alias("line_no"), "value")


def write_lines(df: DataFrame, path: str, col: str = "value") -> None:
    """Overwrite a folder with one text line per row."""
    df.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


def read_csv_strings(spark: SparkSession, path: str, repair: bool = True) -> DataFrame:
    """Parse a CSV file with a header into string columns named by the header.

    With ``repair`` the lines are quote-repaired first and parsed as RFC 4180;
    a line with the wrong number of fields gets all-NULL fields and its text in
    ``_corrupt_record``.  Lines equal to the header are dropped, so a header
    repeated mid-file never becomes a row.  Empty fields are NULL.  Without
    ``repair`` Spark's CSV reader is used, with ``"`` as the escape character.
    """
    if not repair:
        return (spark.read.option("header", True).option("escape", '"')
                .option("mode", "PERMISSIVE").csv(path))
    lines = read_lines(spark, path)
    first = lines.limit(1).collect()
    if not first:
        return spark.createDataFrame([], T.StructType([]))
    header = first[0]["value"]
    names = spark.range(1).select(csv_fields(F.lit(header)).alias("f")).first()["f"]
    fixed = lines.where(F.col("value") != F.lit(header)).select(
        repair_quotes("value").alias("line"), F.col("value").alias("raw"))
    parsed = fixed.select("raw", F.when(is_valid_csv_line("line"), csv_fields("line")).alias("f"))
    ok = F.coalesce(F.size("f") == len(names), F.lit(False))
    cols = [F.when(ok, F.nullif(F.col("f")[i], F.lit(""))).alias(n) for i, n in enumerate(names)]
    return parsed.select(*cols, F.when(~ok, F.col("raw")).alias("_corrupt_record"))


def read_playlist_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed playlist pages stored as JSON lines, read with the page schema."""
    return spark.read.schema(PAGE_SCHEMA).json(path)


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item over all pages, with its page's keys; an empty page adds nothing."""
    return pages.select(
        "page_id", "snapshot_id", "playlist_id", "page_no", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    )


def write_ndjson(df: DataFrame, path: str) -> None:
    """Replace a folder with one JSON object per row, NULL fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def load_ndjson(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """Replace a table with the rows of a JSON-lines folder read with ``schema``."""
    return materialize(spark.read.schema(schema).json(path), table)


def write_parquet(df: DataFrame, path: str, rebase: str = "CORRECTED") -> None:
    """Write a Parquet folder; ``rebase`` picks the calendar for ancient dates.

    CORRECTED stores proleptic Gregorian dates, which every reader agrees on;
    LEGACY stores the hybrid Julian calendar of Spark 2.
    """
    spark = df.sparkSession
    keys = ("spark.sql.parquet.datetimeRebaseModeInWrite", "spark.sql.parquet.int96RebaseModeInWrite")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, rebase)
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def load_parquet(spark: SparkSession, path: str, table: str, partitioned: bool = False,
                 schema: T.StructType | None = None) -> DataFrame:
    """Point a table at the Parquet files under ``path``, replacing its previous version.

    The files are not copied.  A known ``schema`` saves reading it back from the
    files, and if the table has it already, only its location changes, in one
    step of the catalog: readers find the old or the new version, never none.
    For a folder written with ``partitionBy`` the partitions are registered too.
    """
    if schema is not None and not partitioned and _same_columns(spark, table, schema):
        location = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    _drop_external(spark, table)
    if schema is None or partitioned:
        spark.catalog.createTable(table, path=path, source="parquet")
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    if partitioned:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)  # another session may have dropped the version that this one remembers
    return spark.table(table)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a stored table by name."""
    return spark.table(name)


def materialize(df: DataFrame, table: str, partition_by=None) -> DataFrame:
    """Store a result as a table in a fresh folder, replace the previous version, scan it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"tables/{table.replace('.', '/')}")
    if partition_by:
        # One writer task per partition value, so each value gets few files.
        writer = df.repartition(*partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    else:
        writer = df.write.mode("errorifexists")
    writer.parquet(path)
    return load_parquet(spark, path, table, partitioned=bool(partition_by), schema=df.schema).select(*df.columns)


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a fresh folder and read them back, so that they are computed once."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame; unlike one made from a list it starts no Python workers."""
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def _same_columns(spark: SparkSession, table: str, schema: T.StructType) -> bool:
    """Whether a table exists, is external and unpartitioned, and has these columns in this order."""
    if not spark.catalog.tableExists(table):
        return False
    columns = spark.catalog.listColumns(table)
    kind = spark.catalog.getTable(table).tableType
    return kind == "EXTERNAL" and not any(c.isPartition for c in columns) and (
        [(c.name, c.dataType) for c in columns] == [(f.name, f.dataType.simpleString()) for f in schema.fields])


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Remove a table's catalog entry, never its files; a managed table is refused."""
    _drop_external(spark, table)


def _drop_external(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind and kind.upper() == "MANAGED":
        raise RuntimeError(f"table {table} is managed; refusing to delete its data")
    spark.sql(f"DROP TABLE {table}")
