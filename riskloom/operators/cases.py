"""Create review cases, apply their change feed, and track status transitions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.ids import deterministic_uuid
from riskloom.functions.times import utc_date
from riskloom.operators.frames import union_all
from riskloom.operators.running import (
    EVENT_TIME_COL,
    MAX,
    SLICE_COL,
    with_preceding_aggregates,
    with_quantile_slices,
)
from riskloom.operators.skew import (
    apply_with_skew_split,
    first_per_key,
    heavy_keys,
    lookup_join,
)
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.vocabulary import CASE_STATUSES, SCHEMA_VERSION

# Maps each status to its valid next statuses.
ALLOWED_TRANSITIONS = {
    "open": ("under_review",),
    "under_review": ("resolved_fraud", "resolved_legit"),
    "resolved_fraud": ("closed",),
    "resolved_legit": ("closed",),
}

_CASE_KEY = ("case_id",)
_UPDATE_ORDER = ("updated_at", "update_id")
_MICROS_PER_HOUR = 3_600_000_000
_ID_BLOCK_BITS = 14


def create_cases(decisions: DataFrame) -> DataFrame:
    """Create one open case per escalated transaction, from its earliest escalation."""
    escalated = decisions.filter(F.col("decision") == "escalate")
    null_string = F.lit(None).cast("string")
    first_escalations = first_per_key(
        escalated, ["transaction_id"], ["received_at", "request_id"]
    )
    return first_escalations.withColumns(
        {
            "case_id": deterministic_uuid("case", F.col("transaction_id")),
            "schema_version": F.lit(SCHEMA_VERSION),
            "status": F.lit("open"),
            "assigned_to": null_string,
            "resolution_notes": null_string,
            "created_at": F.col("received_at"),
            "updated_at": F.col("received_at"),
        }
    ).select(*schemas.REVIEW_CASES.names, "request_id")


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Drop redelivered updates by ``update_id``. The functions below expect deduplicated input."""
    return updates.dropDuplicates(["update_id"])


def _filter_applicable_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates that match an existing case and are no older than its stored state."""
    stored_cases = cases.select(
        "case_id",
        F.coalesce("status", F.lit("open")).alias("saved_status"),
        F.col("updated_at").alias("saved_at"),
        "created_at",
    )
    matched = lookup_join(updates, stored_cases, _CASE_KEY, "inner")
    return matched.filter(F.col("updated_at") >= F.col("saved_at"))


def find_orphan_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates with no matching case."""
    return lookup_join(updates, cases.select(*_CASE_KEY), _CASE_KEY, "left_anti")


def apply_case_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the latest value of each updated field into the cases and add ``update_count``.

    Null values and unknown status codes leave the existing field unchanged.
    """
    update_conditions = {
        "status": F.col("status").isin(*CASE_STATUSES),
        "assigned_to": F.isnotnull("assigned_to"),
        "resolution_notes": F.isnotnull("resolution_notes"),
    }
    latest_values = (
        F.max_by(name, F.when(condition, F.struct(*_UPDATE_ORDER))).alias(f"new_{name}")
        for name, condition in update_conditions.items()
    )
    changes = (
        _filter_applicable_updates(cases, updates)
        .groupBy(*_CASE_KEY)
        .agg(
            *latest_values,
            F.max("updated_at").alias("changed_at"),
            F.count("*").alias("update_count"),
        )
    )
    merged = cases.join(changes, "case_id", "left").withColumns(
        {
            **{name: F.coalesce(f"new_{name}", name) for name in update_conditions},
            "updated_at": F.greatest("updated_at", "changed_at"),
        }
    )
    return merged.select(*cases.columns, "update_count").fillna(
        {"status": "open", "update_count": 0}
    )


def _lag_by_window(updates: DataFrame, column: str) -> DataFrame:
    case_window = Window.partitionBy(*_CASE_KEY).orderBy(*_UPDATE_ORDER)
    return updates.withColumn("previous", F.lag(column).over(case_window))


def _lag_by_slices(updates: DataFrame, column: str) -> DataFrame:
    """Compute ``lag`` for skewed keys, slicing by time and then by ID block within a timestamp."""
    with_event_time = checkpoint_dataframe(updates).withColumn(
        EVENT_TIME_COL, F.unix_micros("updated_at")
    )
    sliced = with_quantile_slices(with_event_time, EVENT_TIME_COL).withColumns(
        {
            "_block": F.struct(
                EVENT_TIME_COL, F.shiftright("update_id", _ID_BLOCK_BITS).alias("ids")
            ),
            "_step": F.struct(*_UPDATE_ORDER, F.col(column).alias("value")),
        }
    )
    aggregated = with_preceding_aggregates(
        sliced, _CASE_KEY, [SLICE_COL, "_block", "update_id"], ["_step"], MAX
    )
    return aggregated.select(
        *updates.columns, F.col("_step_before.value").alias("previous")
    )


def _find_transitions(
    steps: DataFrame, with_previous: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Return transitions with ``from_status`` and the prior transition's time as ``previous``."""
    lagged = with_previous(steps, "status")
    with_from_status = lagged.withColumn(
        "from_status", F.coalesce("previous", "saved_status")
    )
    transitions = with_from_status.filter(F.col("from_status") != F.col("status")).drop(
        "previous"
    )
    return with_previous(transitions, "updated_at")


def status_changes(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per status transition, flagging whether the case lifecycle allows it."""
    status_updates = updates.filter(F.col("status").isin(*CASE_STATUSES))
    applicable_updates = _filter_applicable_updates(
        cases, status_updates.select(*_CASE_KEY, *_UPDATE_ORDER, "status")
    )
    transitions = apply_with_skew_split(
        heavy_keys(status_updates, _CASE_KEY),
        partial(_find_transitions, with_previous=_lag_by_window),
        partial(_find_transitions, with_previous=_lag_by_slices),
        applicable_updates,
    )
    is_allowed = F.lit(False)
    for status, next_statuses in ALLOWED_TRANSITIONS.items():
        is_allowed |= (F.col("from_status") == status) & F.col("status").isin(
            *next_statuses
        )
    micros_in_status = F.unix_micros("updated_at") - F.unix_micros(
        F.coalesce("previous", "saved_at")
    )
    return transitions.select(
        "update_id",
        "case_id",
        "from_status",
        F.col("status").alias("to_status"),
        "updated_at",
        is_allowed.alias("lawful"),
        (micros_in_status / _MICROS_PER_HOUR).alias("hours_in_status"),
        "created_at",
    )


def daily_backlog(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return end-of-day case counts by status for each day with a new case or status change.

    Cases are first aggregated to net deltas per day and status, so the running sum only reads those.
    """

    def build_delta(day: Column, status: Column, delta: int) -> Column:
        return F.struct(
            day.alias("status_date"), status.alias("status"), F.lit(delta).alias("net")
        )

    created_date = utc_date("created_at")
    updated_date = utc_date("updated_at")
    effective_date = F.greatest(created_date, updated_date)
    from_status = F.col("from_status")
    to_status = F.col("to_status")
    creation_deltas = F.array(
        build_delta(created_date, F.coalesce("status", F.lit("open")), 1)
    )
    transition_deltas = F.array(
        build_delta(effective_date, from_status, -1),
        build_delta(effective_date, to_status, 1),
        build_delta(updated_date, to_status, 0),
    )
    deltas = union_all(
        [
            cases.select(F.inline(creation_deltas)),
            status_changes(cases, updates).select(F.inline(transition_deltas)),
        ]
    )
    daily_deltas = checkpoint_dataframe(
        deltas.groupBy("status_date", "status").agg(F.sum("net").alias("net"))
    )

    activity_dates = daily_deltas.select("status_date").distinct()
    sorted_dates = activity_dates.agg(
        F.sort_array(F.collect_list("status_date"))
    ).scalar()
    status_window = Window.partitionBy("status").orderBy("status_date")
    running_counts = daily_deltas.select(
        "status",
        F.sum("net").over(status_window).alias("case_count"),
        F.col("status_date").alias("since"),
        F.lead("status_date").over(status_window).alias("until"),
        sorted_dates.alias("days"),
    ).filter("case_count > 0")
    dates_in_range = F.filter(
        "days",
        lambda day: (day >= F.col("since"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    return running_counts.select(
        F.explode(dates_in_range).alias("status_date"), "status", "case_count"
    )
