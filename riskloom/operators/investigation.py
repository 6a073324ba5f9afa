"""LLM investigation of queued requests, with a daily call budget and a response cache.

A request's outcome (called, cached or gated) depends on the responses to all earlier requests
that day. Only a small page of each day's queue is processed sequentially, and the model is called
there. Calls are appended to a ledger, and all remaining requests are resolved by joining against
it. The ledger also persists budget usage across reruns and later runs. Calls are repeated only
if an executor is lost mid-page, in which case that page is reprocessed.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom import schemas
from riskloom.functions.reuse import built_once
from riskloom.functions.times import to_micros, utc_date
from riskloom.operators.decisions import no_review
from riskloom.operators.frames import Steps, with_steps
from riskloom.operators.prompts import ARRIVAL_ORDER, with_prompts, with_verdicts
from riskloom.operators.skew import (
    broadcast_if_small,
    last_per_key,
    top_n_per_key,
    lookup_join,
)
from riskloom.settings import DEFAULT_LIMITS, ReviewLimits
from riskloom.sources.dated import distinct_dates, date_partition_filter
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.sources.stores import AppendLog

_PAGE_ROWS_PER_CALL = 4


@dataclass(frozen=True)
class Investigator:
    """A backend that responds to investigation prompts.

    ``ask`` runs on the executors. It takes a queue row with its ``evidence`` and returns the raw
    response. ``briefing`` may add columns to that row, with at most one row per ``transaction_id``.
    """

    ask: Callable[[Mapping], str | None]
    briefing: DataFrame | None = None


def recorded_investigator(replies: DataFrame) -> Investigator:
    """Create an investigator that returns the latest recorded response for each transaction."""
    recorded = replies.select("transaction_id", "reply_id", "response")
    latest = last_per_key(recorded, ["transaction_id"], ["reply_id"])
    return Investigator(itemgetter("response"), latest.drop("reply_id"))


def investigate(
    queue: DataFrame,
    investigator: Investigator,
    ledger: AppendLog,
    limits: ReviewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add the ``outcome`` (called, cached or gated) and the finding columns to each queue row.

    The budget and cache are scoped to a UTC day. Once the budget is exhausted, the day's remaining
    requests are gated and escalated. Checkpoint the queue first, as it is read several times.
    """
    prompts = with_prompts(queue, limits).withColumn(
        "batch_date", utc_date("received_at")
    )
    remaining = prompts
    # Each page makes at least one call, so the call budget bounds the number of pages.
    while True:
        pending = _resolve_outcomes(remaining, ledger, limits).where(
            F.isnull("outcome")
        )
        batch = ledger.append(
            with_verdicts(_process_next_page(pending, investigator, limits))
        )
        pending_dates = distinct_dates(
            ledger.read(batch).where("page_ran_out"), "batch_date"
        )
        if not pending_dates:
            return _extract_findings(_resolve_outcomes(prompts, ledger, limits))
        remaining = checkpoint_dataframe(
            pending.where(date_partition_filter("batch_date", pending_dates)).select(
                prompts.columns
            )
        )


def with_findings(requests: DataFrame, investigated: DataFrame) -> DataFrame:
    """Join findings onto requests for ``decide``, using defaults for unreviewed requests."""
    defaults = no_review()
    findings = investigated.where(F.col("outcome") != "gated").select(
        "request_id", *defaults
    )
    return requests.join(
        broadcast_if_small(findings), "request_id", "left"
    ).withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _resolve_outcomes(
    prompts: DataFrame, ledger: AppendLog, limits: ReviewLimits
) -> DataFrame:
    """Add ``calls_left``, ``outcome`` (null if unresolved) and the matching ledger ``call``.

    The daily call budget bounds the size of the lists collected here.
    """
    calls = ledger.read()
    calls_by_prompt = calls.groupBy("batch_date", "prompt_hash").agg(
        F.collect_list(_call_details()).alias("calls")
    )
    daily_usage = calls.groupBy("batch_date").agg(
        F.count("*").alias("spent"), F.max(F.struct(*ARRIVAL_ORDER)).alias("last_call")
    )
    with_calls = lookup_join(prompts, calls_by_prompt, ["batch_date", "prompt_hash"])
    with_usage = lookup_join(with_calls, daily_usage, ["batch_date"])
    return with_steps(with_usage, _outcome_steps(limits)).drop(
        "calls", "spent", "last_call"
    )


@built_once
def _call_details() -> Column:
    return F.struct(
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        (F.col("response") != "").alias("answered"),
        *("decision", "confidence", "reasoning", "latency_ms"),
    )


@built_once
def _outcome_steps(limits: ReviewLimits) -> Steps:
    arrival = F.struct(*ARRIVAL_ORDER)

    def matches_request(call: Column) -> Column:
        age = F.unix_micros("received_at") - F.unix_micros(
            call["arrival"]["received_at"]
        )
        within_ttl = (call["arrival"] < arrival) & (
            age < to_micros(limits.cache_lifetime)
        )
        return (call["arrival"] == arrival) | (call["answered"] & within_ttl)

    unmatched = F.isnull("call")
    budget_exhausted = F.col("calls_left") <= 0
    return [
        {
            "call": F.array_max(F.filter("calls", matches_request)),
            "calls_left": limits.calls_per_batch - F.coalesce("spent", F.lit(0)),
        },
        {
            "outcome": F.when(F.col("call.arrival") == arrival, "called")
            .when(
                budget_exhausted & (unmatched | (arrival > F.col("last_call"))), "gated"
            )
            .when(~unmatched, "cached")
        },
    ]


def _process_next_page(
    pending: DataFrame, investigator: Investigator, limits: ReviewLimits
) -> DataFrame:
    """Process each day's next page of pending rows in arrival order and return the calls made."""
    page_size = max(1, _PAGE_ROWS_PER_CALL * limits.calls_per_batch)
    call_model = investigator.ask
    cache_ttl = limits.cache_lifetime
    arrow_schema = to_arrow_schema(schemas.MODEL_REPLIES)

    def process_page(page: pa.Table) -> pa.Table:
        rows = sorted(page.to_pylist(), key=itemgetter(*ARRIVAL_ORDER))
        budget = rows[0]["calls_left"]
        calls, cached_at_by_hash = [], {}
        for row in rows:
            if len(calls) == budget:
                break
            cached_at = cached_at_by_hash.get(row["prompt_hash"])
            if cached_at is not None and row["received_at"] - cached_at < cache_ttl:
                continue
            start_time = time.perf_counter()
            response = call_model(row) or ""
            latency_ms = (time.perf_counter() - start_time) * 1000
            calls.append({**row, "response": response, "latency_ms": latency_ms})
            if response:
                cached_at_by_hash[row["prompt_hash"]] = row["received_at"]
        calls[-1]["page_ran_out"] = len(rows) == page_size and len(calls) < budget
        return pa.Table.from_pylist(calls, arrow_schema)

    columns = (
        "batch_date",
        *ARRIVAL_ORDER,
        "transaction_id",
        "evidence",
        "prompt_hash",
        "calls_left",
    )
    pages = top_n_per_key(
        pending.select(*columns), "batch_date", ARRIVAL_ORDER, page_size
    )
    if investigator.briefing is not None:
        pages = lookup_join(pages, investigator.briefing, ["transaction_id"])
    repartitioned = pages.repartition(limits.concurrency, "batch_date")
    return repartitioned.groupBy("batch_date").applyInArrow(
        process_page, schemas.MODEL_REPLIES
    )


def _extract_findings(resolved: DataFrame) -> DataFrame:
    is_called = F.col("outcome") == "called"
    review_columns = {
        "review_decision": F.col("call.decision"),
        "confidence": F.col("call.confidence"),
        "reasoning": F.col("call.reasoning"),
        "llm_used": is_called & F.col("call.answered"),
        "prompt_hash": F.col("prompt_hash"),
        "latency_ms": F.when(is_called, F.col("call.latency_ms")).otherwise(0.0),
    }
    is_gated = F.col("outcome") == "gated"
    findings = {
        name: F.when(is_gated, default).otherwise(review_columns[name])
        for name, default in no_review().items()
    }
    return resolved.withColumns(findings).drop(
        "evidence", "cache_key", "call", "calls_left"
    )
