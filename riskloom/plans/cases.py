"""The case store for manual review, and case lifecycle reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.validation import case_rules, violations
from riskloom.operators import cases
from riskloom.operators.skew import broadcast_if_small, last_per_key, lookup_join
from riskloom.plans.analysis import decide_request_table
from riskloom.sources.rolling import MergeOnReadTable
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.stores import AppendLog, SnapshotTable, write_with_quarantine
from riskloom.sources.tables import read_table


class CaseStore:
    """Stores the initial case records, the full update log and the merged current state.

    Retaining every update makes the state independent of arrival order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        saved_schema = schemas.build_schema(
            *schemas.REVIEW_CASES, request_id=schemas.LONG
        )
        merged_schema = schemas.build_schema(*saved_schema, update_count=schemas.LONG)
        self.saved = AppendLog(spark, f"{folder}/cases/saved", saved_schema)
        self.updates = AppendLog(spark, f"{folder}/cases/updates", schemas.CASE_UPDATES)
        self.unmatched = SnapshotTable(
            spark, f"{folder}/quarantine/case_updates", schemas.CASE_UPDATES
        )
        get_latest_per_case = partial(
            last_per_key, keys=["case_id"], order=["update_count", "updated_at"]
        )
        self._merged = MergeOnReadTable(
            spark,
            f"{folder}/cases/merged",
            merged_schema,
            "case_id",
            get_latest_per_case,
        )

    def load(self, existing_cases: DataFrame) -> None:
        """Import cases from a previous store, skipping any that are already present."""
        imported_cases = existing_cases.withColumn(
            "request_id", F.lit(None).cast("long")
        )
        self.saved.append_new(imported_cases, "case_id")

    def open(self, decisions: DataFrame) -> DataFrame:
        """Open a case for each escalated transaction without one, and return the new cases."""
        return self.saved.read(
            self.saved.append_new(cases.create_cases(decisions), "transaction_id")
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply a change feed and return all cases. Updates for unknown cases are quarantined.

        Quarantined updates are applied in the first merge after their case arrives. Only new or
        newly updated cases are recomputed and rewritten. The update log is appended last, so an
        interrupted merge can be completed by rerunning it.
        """
        prior_updates = self.updates.read()
        new_updates = checkpoint_dataframe(
            cases.deduplicate_updates(updates).join(
                prior_updates, "update_id", "left_anti"
            )
        )
        saved_cases = self.saved.read()
        all_updates = prior_updates.unionByName(new_updates)
        unmerged_cases = saved_cases.join(self._merged.read(), "case_id", "left_anti")
        affected_ids = broadcast_if_small(
            unmerged_cases.select("case_id")
            .union(new_updates.select("case_id"))
            .distinct()
        )
        if not affected_ids.isEmpty():
            merge_inputs = [
                lookup_join(df, affected_ids, ["case_id"], "left_semi")
                for df in (saved_cases, all_updates)
            ]
            self._merged.add(
                checkpoint_dataframe(cases.apply_case_updates(*merge_inputs))
            )
            pending_updates = cases.deduplicate_updates(
                self.unmatched.read().unionByName(new_updates)
            )
            self.unmatched.publish(
                cases.find_orphan_updates(saved_cases, pending_updates)
            )
            self.updates.append(new_updates)
        return self._merged.read()

    def current(self) -> DataFrame:
        """Return all cases as of the last merge, plus any saved since."""
        merged_cases = self._merged.read()
        unmerged_cases = self.saved.read().join(merged_cases, "case_id", "left_anti")
        initial_states = unmerged_cases.withColumn("update_count", F.lit(0)).fillna(
            {"status": "open"}
        )
        return merged_cases.unionByName(initial_states)


def open_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute request decisions and open a case for each escalated transaction without one."""
    folder = resolve_output_dir(spark, out_dir)
    decisions = decide_request_table(spark, data_dir, folder).decisions.read()
    new_cases = _load_case_store(spark, data_dir, folder).open(decisions)
    return new_cases.select(
        "transaction_id",
        "case_id",
        "request_id",
        "decision",
        "risk_score",
        "risk_level",
        "reasons",
        "status",
        "created_at",
    )


def case_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the case store; return each case's status, analyst and notes."""
    store = _load_case_store(spark, data_dir, resolve_output_dir(spark, out_dir))
    return store.merge(read_table(spark, data_dir, "case_updates")).select(
        "case_id",
        "transaction_id",
        "status",
        "assigned_to",
        "resolution_notes",
        "updated_at",
        "update_count",
    )


def validate_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid cases, quarantine invalid ones, and return each case's failing fields."""
    review_cases = read_table(spark, data_dir, "review_cases")
    validated = review_cases.withColumn("violations", violations(case_rules()))
    stored = write_with_quarantine(
        validated, f"{resolve_output_dir(spark, out_dir)}/checked_cases"
    )
    return stored.select(
        "case_id", "violations", (F.size("violations") == 0).alias("accepted")
    )


def case_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case status transition, its duration and whether the lifecycle allows it."""
    return cases.status_changes(*_read_cases_and_updates(spark, data_dir)).drop(
        "created_at"
    )


def case_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases in each status at the end of each day."""
    return cases.daily_backlog(*_read_cases_and_updates(spark, data_dir))


def _load_case_store(spark: SparkSession, data_dir: str, folder: str) -> CaseStore:
    store = CaseStore(spark, folder)
    store.load(read_table(spark, data_dir, "review_cases"))
    return store


def _read_cases_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the input cases and updates, combined with those of any case store in ``data_dir``."""
    review_cases, updates = (
        read_table(spark, data_dir, name) for name in ("review_cases", "case_updates")
    )
    store = CaseStore(spark, data_dir)
    if store.saved.exists():
        stored_cases = store.saved.read().drop("request_id")
        review_cases = stored_cases.unionByName(
            review_cases.join(stored_cases, "case_id", "left_anti")
        )
        updates = updates.unionByName(store.updates.read())
    return review_cases, cases.deduplicate_updates(updates)
