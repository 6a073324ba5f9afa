"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import hadoop_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session without that setting falls back on a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that all later reads see the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` fully qualified or, if unset, a new directory deleted when Spark exits."""
    if out_dir:
        fs, out_path = hadoop_path(spark, str(out_dir))
        return fs.makeQualified(out_path).toString()
    temp_dir = f"{ensure_checkpoint_dir(spark)}/riskloom-{uuid.uuid4().hex}"
    fs, temp_path = hadoop_path(spark, temp_dir)
    fs.mkdirs(temp_path)
    fs.deleteOnExit(temp_path)
    return temp_dir
