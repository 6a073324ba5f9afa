"""File-based append-only and snapshot tables that make interrupted jobs safe to rerun."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.sources import files


@dataclass(frozen=True)
class AppendLog:
    """An append-only table. Each write goes to its own ``batch=<name>`` partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        if not self.exists():
            return files.empty_dataframe(self.spark, self.schema)
        schema = schemas.build_schema(*self.schema, batch=schemas.STRING)
        df = self.spark.read.load(self.path, self.file_format, schema, **self.options)
        if batch is not None:
            df = df.filter(F.col("batch") == batch)
        return df.drop("batch")

    def append(self, df: DataFrame, batch: str | None = None) -> str:
        """Append rows as a batch and return its name. Reusing a name overwrites that batch."""
        batch = batch or f"run-{uuid.uuid4().hex}"
        df = df.selectExpr(*self.schema.names).withColumn("batch", F.lit(batch))
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.options(**self.options, partitionOverwriteMode="dynamic")
        writer.save(
            self.path, self.file_format, "overwrite", [*self.partition_by, "batch"]
        )
        return batch

    def append_new(
        self, df: DataFrame, *keys: str, within: Column | None = None
    ) -> str:
        """Append rows whose unique ``keys`` are not yet in the table, and return the batch name.

        ``within`` is a partition filter that limits the scan for existing keys.
        """
        if self.exists():
            existing_df = self.read() if within is None else self.read().filter(within)
            existing_keys = existing_df.select(F.struct(*keys).alias("_key")).distinct()
            df = df.join(existing_keys, F.struct(*keys) == F.col("_key"), "left_anti")
        return self.append(df)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that stores each full snapshot in its own numbered directory.

    Readers only see committed versions, so an interrupted write leaves the previous one current.
    Old versions are never deleted here; retention must be managed externally.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        names = files.list_folders_with_marker(
            self.spark, self.path, files.SUCCESS_MARKER
        )
        return [int(name) for name in names if name.isdigit()]

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return files.exists(
            self.spark, f"{self._folder(version)}/{files.SUCCESS_MARKER}"
        )

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the latest version or the union of ``versions``. Return no rows if there are none."""
        versions = self.versions()[-1:] if versions is None else versions
        if not versions:
            return files.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write a snapshot as ``version``, defaulting to the next version number."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        df.selectExpr(*self.schema.names).write.parquet(
            self._folder(version), mode="overwrite"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write rows to ``check=accepted`` or ``check=quarantined`` based on their ``violations``.

    Both partitions are written in one pass, so together they hold exactly the input rows, which
    are read back and returned.
    """
    status = F.when(F.size("violations") == 0, "accepted").otherwise("quarantined")
    output_df = validated_df.withColumn("check", status)
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "check"
    )
    return (
        validated_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .drop("check")
    )
