"""Marker files, metadata and directory listings using Spark's Hadoop FileSystem."""

import hashlib
import json
import re
from contextlib import closing, suppress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark creates this file in the output directory once a write has been committed.
SUCCESS_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def safe_folder_name(run_id: str) -> str:
    """Encode a run ID as a non-hidden directory name that is safe on any file system."""
    return "run-" + re.sub(
        r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", run_id
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as reported by Spark."""
    fs, fs_path = hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(fs_path).getLen()


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in ``folder``, creating the directory if needed."""
    fs, fs_path = hadoop_path(spark, f"{folder}/{marker}")
    fs.createNewFile(fs_path)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of direct subdirectories of ``parent`` that contain the marker."""
    fs, glob_path = hadoop_path(spark, f"{escape_glob(parent)}/*/{marker}")
    statuses = fs.globStatus(glob_path) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def write_metadata(spark: SparkSession, path: str, content: dict) -> None:
    """Write table metadata to a small JSON file."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.create(fs_path)) as stream:
        stream.write(json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_metadata``, or return None if it is missing or truncated."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    with closing(fs.open(fs_path)) as stream, suppress(ValueError):
        return json.loads(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        )
    return None


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a path's data files without opening them. Return None if the path is missing."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    status = fs.getFileStatus(fs_path)
    if status.isFile():
        return f"{status.getLen()}-{status.getModificationTime()}"
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    names = sorted("/".join(uri.split("/")[-2:]) for uri in files_df.inputFiles())
    total_bytes = files_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return f"{total_bytes}-{hashlib.sha256(repr(names).encode()).hexdigest()}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins on it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
