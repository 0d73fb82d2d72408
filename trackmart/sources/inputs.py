"""The raw input tables, one Parquet dataset per name under a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INPUT_TABLES = (
    "export_lines",
    "playlist_pages",
    "snapshot_manifests",
    "artist_profiles",
    "album_details",
    "release_feed",
)


def read_input(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; columns are pruned and filters pushed by Spark.

    Spark reads the items of a list whole; a ``schema`` with fewer fields leaves out the others.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
