"""Ingest historic export files incrementally as they land.

An export file's lines may come in several micro-batches; their header is then
looked up among the first lines of all files landed so far.
A batch is classified, cleaned and quarantined exactly as the batch job
does; its distinct records are anti-joined (NULL-safe, on all 18 columns)
against the rows already stored and the rest appended.  A replayed batch or
a file received twice therefore appends nothing new, and the final table
equals a full batch load.

Stored rows are partitioned by a hash bucket of the whole record, so a
batch reads back only the buckets its own records fall in rather than the
whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from trackmart.plans import historic as hist
from trackmart.schemas import EXPORT_LINE_SCHEMA, TRACK_COLUMNS, TRACK_SCHEMA
from trackmart.sources.files import write_once

# Hash buckets of the stored records; a batch touching few buckets reads few folders.
RECORD_BUCKETS = 256
STORED_SCHEMA = StructType(TRACK_SCHEMA.fields + [StructField("record_bucket", IntegerType())])


def record_bucket(buckets: int = RECORD_BUCKETS):
    """Hash bucket of a canonical record over all 18 columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in TRACK_COLUMNS]), F.lit(buckets)).cast("int")


def new_records(records: DataFrame, stored: DataFrame, keys=()) -> DataFrame:
    """Distinct records not already stored, compared NULL-safely on every column."""
    cond = [records[c].eqNullSafe(stored[c]) for c in [*TRACK_COLUMNS, *keys]]
    return records.dropDuplicates().join(stored, cond, "left_anti")


def stored_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The canonical rows stored so far under ``table_path``."""
    return spark.read.schema(STORED_SCHEMA).parquet(table_path).select(*TRACK_COLUMNS)


def _ensure_folder(spark: SparkSession, path: str, schema, partition_by=None) -> None:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except Exception:
        writer = spark.createDataFrame([], schema).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def ingest_export_stream(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    table: str = "historic",
    trigger: dict | None = None,
    header_lines: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the incremental ingest of a streaming DataFrame of export lines.

    Clean rows are appended under ``table_path`` (registered as ``table``,
    partitioned by ``record_bucket``), quarantined lines under
    ``quarantine_path``.  ``header_lines`` returns the first lines of all files
    landed so far; it is needed if a file's lines may come in several batches.
    """
    spark = lines.sparkSession
    _ensure_folder(spark, table_path, STORED_SCHEMA, ["record_bucket"])
    _ensure_folder(spark, quarantine_path, EXPORT_LINE_SCHEMA)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (record_bucket) "
                  f"LOCATION '{table_path}'")

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Every line is parsed once, for the records and the quarantine alike; only quarantined text is kept.
        classified = hist.classify_lines(batch, header_lines() if header_lines else None)
        text = F.when(F.col("status") == hist.QUARANTINED, F.col("value")).alias("value")
        parsed = write_once(
            classified.select("line_id", "source_file", "line_no", text, "status", *hist.clean_record_columns()),
            "export_batches")
        records = parsed.where(F.col("status") == hist.PARSED).select(*TRACK_COLUMNS, record_bucket().alias("record_bucket"))
        touched = [r[0] for r in records.select("record_bucket").distinct().collect()]
        stored = session.read.schema(STORED_SCHEMA).parquet(table_path).where(
            F.col("record_bucket").isin(touched))
        fresh = new_records(records, stored, keys=["record_bucket"])
        fresh.repartition("record_bucket").write.mode("append").partitionBy("record_bucket").parquet(table_path)
        q = hist.quarantined_lines(parsed)
        known_q = session.read.schema(EXPORT_LINE_SCHEMA).parquet(quarantine_path).select("line_id")
        q.join(known_q, "line_id", "left_anti").write.mode("append").parquet(quarantine_path)
        session.catalog.recoverPartitions(table)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
