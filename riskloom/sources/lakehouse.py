"""The bronze, silver, gold, results and metrics tables under one root directory."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.sources import files
from riskloom.sources.dated import ROWS_PER_FILE, DatePartitionedTable
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.stores import replace_table


@dataclass(frozen=True)
class Table:
    """A table definition: ``database.table`` name, schema, partition column and direct sources."""

    name: str
    schema: StructType
    date_column: str | None = None
    sources: tuple["Table", ...] = ()

    def upstream(self) -> list["Table"]:
        """Return all direct and transitive upstream tables."""
        return [
            table for source in self.sources for table in (source, *source.upstream())
        ]


_DATE_COLUMN = "transaction_date"

CARD_BRONZE = Table("bronze.creditcard_transactions", schemas.CARD_BRONZE, _DATE_COLUMN)
CARD_SILVER = Table(
    "silver.creditcard_cleaned", schemas.CARD_SILVER, sources=(CARD_BRONZE,)
)
CARD_GOLD = Table("gold.cc_features", schemas.CARD_GOLD, sources=(CARD_SILVER,))
TRANSACTION_BRONZE = Table(
    "bronze.synthetic_transactions", schemas.TRANSACTION_BRONZE, _DATE_COLUMN
)
TRANSACTION_GOLD = Table(
    "gold.synthetic_features",
    schemas.TRANSACTION_GOLD,
    _DATE_COLUMN,
    (TRANSACTION_BRONZE,),
)
TRANSACTION_DECISIONS = Table(
    "results.transaction_decisions",
    schemas.TRANSACTION_DECISIONS,
    sources=(TRANSACTION_GOLD,),
)
REPLAY_RESULTS = Table(
    "results.agent_decisions",
    schemas.REPLAY_RESULTS,
    sources=(CARD_GOLD, TRANSACTION_GOLD),
)
DECISION_METRICS = Table("metrics.agent_eval", schemas.DECISION_METRICS)

# Tables that are fully overwritten, followed by the history table that each run appends to.
LAYERS = (
    CARD_BRONZE,
    CARD_SILVER,
    CARD_GOLD,
    TRANSACTION_BRONZE,
    TRANSACTION_GOLD,
    TRANSACTION_DECISIONS,
    REPLAY_RESULTS,
    DECISION_METRICS,
)
MODEL_METRICS = Table("metrics.model_eval", schemas.MODEL_RUNS)

_ALL_RUNS_READ_OPTIONS = {"mergeSchema": "true", "recursiveFileLookup": "true"}
_ORIGIN_MARKER = "_ORIGIN"
_AMENDED_MARKER = "_AMENDED"


class MissingTableError(RuntimeError):
    """Raised when a required table is missing, incomplete or stale."""


@dataclass(frozen=True)
class Lakehouse:
    """Parquet tables under ``root``, registered in the catalog as ``<prefix><database>.<table>``.

    Jobs read the files directly, so they also work in a session that starts with an empty catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lakehouse":
        """Return the lakehouse at ``root``, or a temporary one with a unique database prefix."""
        prefix = "" if root else f"trial_{uuid.uuid4().hex[:12]}_"
        return cls(spark, resolve_output_dir(spark, root), prefix)

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name.replace('.', '/')}"

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return self.prefix + table.name

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed write."""
        return files.exists(self.spark, f"{self.path(table)}/{files.SUCCESS_MARKER}")

    def is_amended(self, table: Table) -> bool:
        """Return whether rows were merged, ingested or removed since the table's full load."""
        return files.exists(self.spark, f"{self.path(table)}/{_AMENDED_MARKER}")

    def is_current(self, table: Table, input_path: str | None = None) -> bool:
        """Return whether the table is complete and no upstream table changed since it was written.

        A table built from an input table must also match the fingerprint of ``input_path``, if that
        path exists. An amended table is never stale, because it cannot be rebuilt.
        """
        lineage = self._origin(table)
        if self.is_amended(table) or lineage is None:
            return self.is_amended(table) and self.has(table)
        input_fingerprint = (
            input_path
            and lineage["input"]
            and files.fingerprint(self.spark, input_path)
        )
        input_matches = input_fingerprint in (None, lineage["input"])
        return (
            self.has(table)
            and input_matches
            and lineage["layers"] == self._upstream_files(table)
        )

    def read(self, table: Table, view: str | None = None) -> DataFrame:
        """Read a complete, up-to-date table, optionally registering it as a temporary view."""
        self._require(table)
        if table.date_column and self._dated(table).has_unfinished_changes():
            raise MissingTableError(
                f"A change to {table.name} was stopped. Run that job again."
            )
        if not self.is_current(table):
            raise MissingTableError(
                f"Table {table.name} is out of date. Build it again."
            )
        rows = self._scan(table)
        if view:
            rows.createOrReplaceTempView(view)
        return rows

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        input_path: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a table's data and schema, record its lineage and return the stored rows.

        Rebalancing compacts a small date partition into one file and splits a large one across
        tasks. Set ``gather=False`` to skip it for rows that are already partitioned by date.
        """
        input_fingerprint = (
            files.fingerprint(self.spark, input_path)
            if input_path
            else self._inherited(table)
        )
        lineage = {"layers": self._upstream_files(table), "input": input_fingerprint}
        self._create_database(table)
        rows = rows.selectExpr(*table.schema.names)
        if table.date_column and gather:
            rows = rows.hint("rebalance", table.date_column)
        rows.write.saveAsTable(
            self.sql_name(table),
            format="parquet",
            mode="overwrite",
            partitionBy=table.date_column,
            path=self.path(table),
            partitionOverwriteMode="static",
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        files.write_metadata(
            self.spark, f"{self.path(table)}/{_ORIGIN_MARKER}", lineage
        )
        return self._scan(table)

    def by_date(self, table: Table) -> DatePartitionedTable:
        """Mark a table as amended and return it for partition updates. Call ``refresh`` after."""
        self._require(table)
        files.mark(self.spark, self.path(table), _AMENDED_MARKER)
        return self._dated(table)

    def finish_changes(self, table: Table) -> None:
        """Recover any interrupted partition updates to the table."""
        self._dated(table).finish_changes()

    def refresh(self, table: Table) -> None:
        """Register the table's new date partitions in the catalog."""
        self.spark.catalog.recoverPartitions(self._register(table))

    def attach(self) -> None:
        """Register the stored tables in the session catalog so that SQL can query them."""
        for table in filter(self.has, LAYERS):
            self._register(table)
            if table.date_column:
                self.refresh(table)
        if self.has_runs(MODEL_METRICS):
            self._register(MODEL_METRICS, **_ALL_RUNS_READ_OPTIONS)

    def has_runs(self, table: Table) -> bool:
        """Return whether a history table contains any committed runs."""
        return bool(
            files.list_folders_with_marker(
                self.spark, self.path(table), files.SUCCESS_MARKER
            )
        )

    def add_run(self, table: Table, rows: DataFrame, run_id: str) -> DataFrame:
        """Append a run to a history table, adding any new columns, and return the stored rows.

        Each run has its own directory, so earlier runs are never rewritten and a rerun overwrites
        only its own output.
        """
        stored_df = replace_table(
            rows, f"{self.path(table)}/{files.safe_folder_name(run_id)}"
        )
        name = self._register(table, **_ALL_RUNS_READ_OPTIONS)
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION :path", {"path": self.path(table)}
        )
        existing_columns = self.spark.table(name).columns
        if new_fields := [
            field for field in stored_df.schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.catalog.refreshTable(name)
        return stored_df

    def read_runs(self, table: Table) -> DataFrame:
        """Read all runs of a history table, merging their schemas."""
        if not self.has_runs(table):
            return files.empty_dataframe(self.spark, table.schema)
        return self.spark.read.options(**_ALL_RUNS_READ_OPTIONS).parquet(
            self.path(table)
        )

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a job's summary under ``reports/`` and return it."""
        return replace_table(rows, f"{self.root}/reports/{name}")

    def _dated(self, table: Table) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(table), table.schema, table.date_column
        )

    def _origin(self, table: Table) -> dict | None:
        return files.read_metadata(self.spark, f"{self.path(table)}/{_ORIGIN_MARKER}")

    def _inherited(self, table: Table) -> str | None:
        """Return the source's input fingerprint if the table has a single, unamended source."""
        if len(table.sources) != 1 or self.is_amended(*table.sources):
            return None
        return (self._origin(*table.sources) or {}).get("input")

    def _upstream_files(self, table: Table) -> dict[str, str | None]:
        return {
            source.name: files.fingerprint(self.spark, self.path(source))
            for source in table.upstream()
        }

    def _scan(self, table: Table) -> DataFrame:
        stored_df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return stored_df.selectExpr(*table.schema.names)

    def _require(self, table: Table) -> None:
        if not self.has(table):
            raise MissingTableError(
                f"Table {table.name} is missing from {self.root}. Run the job that builds it first."
            )

    def _register(self, table: Table, **options: str) -> str:
        name = self.sql_name(table)
        if not self.spark.catalog.tableExists(name):
            self._create_database(table)
            self.spark.catalog.createTable(name, self.path(table), "parquet", **options)
        return name

    def _create_database(self, table: Table) -> None:
        database = table.name.partition(".")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{database} LOCATION :folder",
            {"folder": f"{self.root}/{database}"},
        )
