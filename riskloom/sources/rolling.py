"""A keyed merge-on-read table that supports incremental updates without a full scan or rewrite."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.times import utc_date
from riskloom.sources import files

BUCKETS_SETTING = "spark.riskloom.stateBuckets"
COMPACTION_INTERVAL = 10

_DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class MergeOnReadTable:
    """A Parquet table laid out as ``part=<p>/slot=<s>``; ``fold`` merges rows by key on read.

    Data is partitioned by the UTC date of ``by_day`` if set, otherwise by a hash bucket of ``key``.
    Each write adds one slot to every affected partition, and a partition with many slots is
    compacted into one. Superseded slots are reused, limiting storage to about twice the live size.

    A metadata file lists the active slots of each version. It is written last, so an interrupted
    write leaves the previous version current.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    fold: Callable[[DataFrame], DataFrame]
    by_day: str | None = None
    compact_every: int = COMPACTION_INTERVAL

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._state()["version"]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Read the latest version, merging any uncompacted partitions."""
        slots = self._state()["slots"]
        compacted = {
            partition
            for partition, active_slots in slots.items()
            if len(active_slots) == 1
        }
        merged_df = self.fold(self._rows(slots, slots.keys() - compacted))
        return self._rows(slots, compacted).unionByName(merged_df)

    def near(self, rows: DataFrame, before: int) -> DataFrame:
        """Read only the partitions that ``rows`` map to, unmerged, prior to version ``before``."""
        state = self._state(before)
        return self._rows(
            state["slots"], self._parts_of(rows, state) if state["slots"] else ()
        )

    def add(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit checkpointed changes as the next version, unless ``version`` is already committed."""
        state = self._state()
        if version is None or version > state["version"]:
            self._write(changes, state, state["slots"], gather=True)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be deterministic, as the next version.

        Merging and writing happen in the same tasks, so input that was just grouped by the key is
        not shuffled again.
        """
        self._write(rows, self._state(), {}, gather=False)

    def _state(self, before: int | None = None) -> dict:
        manifests = (
            files.read_metadata(self.spark, f"{self.path}/_slots-{index}")
            for index in (0, 1)
        )
        candidates = (
            m for m in manifests if m and (before is None or m["version"] < before)
        )
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        initial_state = {"version": -1, "buckets": num_buckets, "slots": {}}
        return max(
            candidates, key=lambda manifest: manifest["version"], default=initial_state
        )

    def _part(self, state: dict) -> Column:
        if self.by_day:
            return F.unix_date(utc_date(self.by_day))
        return F.pmod(F.xxhash64(self.key), F.lit(state["buckets"]))

    def _parts_of(self, rows: DataFrame, state: dict) -> set[str]:
        return {
            str(row[0]) for row in rows.select(self._part(state)).distinct().collect()
        }

    def _rows(self, slots: dict, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/part={p}/slot={slot}"
            for p in partitions
            for slot in slots.get(p, ())
        ]
        if not paths:
            return files.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self, changes: DataFrame, state: dict, base_slots: dict, gather: bool
    ) -> None:
        changes = changes.selectExpr(*self.schema.names)
        partition = self._part(state)
        affected = self._parts_of(changes, state)
        appendable = {
            p for p in affected if 0 < len(base_slots.get(p, ())) < self.compact_every
        }
        is_append = partition.isin([int(p) for p in appendable])
        to_compact = self._rows(base_slots, affected - appendable).unionByName(
            changes.filter(~is_append)
        )
        rows = (
            changes.filter(is_append)
            .unionByName(self.fold(to_compact))
            .withColumn("part", partition)
        )

        free_slots = {p: _first_free_slot(state["slots"].get(p, ())) for p in affected}
        if affected:
            slot = F.expr(
                f"map({', '.join(f'{p}L, {n}' for p, n in free_slots.items())})[part]"
            )
            output_df = (rows.hint("rebalance", "part") if gather else rows).withColumn(
                "slot", slot
            )
            writer = output_df.sortWithinPartitions("part", "slot", self.key).write
            writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite", ["part", "slot"])
        slots = base_slots | {
            p: [*(base_slots[p] if p in appendable else ()), free_slots[p]]
            for p in affected
        }
        manifest = {**state, "version": state["version"] + 1, "slots": slots}
        files.write_metadata(
            self.spark, f"{self.path}/_slots-{manifest['version'] % 2}", manifest
        )


def _first_free_slot(used_slots: Collection[int]) -> int:
    return min(set(range(len(used_slots) + 1)) - set(used_slots))
