"""Where jobs keep staged files, stream checkpoints and lineage cuts.

Everything lives under the shared folder named by ``spark.checkpoint.dir``,
which a cluster points at distributed storage.  Each run takes a fresh
sub-folder, so no job ever deletes or overwrites files it did not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data (``spark.checkpoint.dir``)."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared storage"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/trackmart/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` write under the work folder."""
    d = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{d}/trackmart/lineage")
    return d
