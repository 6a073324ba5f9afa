"""Replay gold rows through the rules or an external scorer, and report on the results."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import external, replay, reports
from riskloom.operators.frames import union_all
from riskloom.parallel import run_concurrently
from riskloom.plans import inputs, transactions
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources import layout
from riskloom.sources.chunks import process_in_chunks
from riskloom.sources.dated import (
    DatePartitionedTable,
    distinct_dates,
    date_partition_filter,
)
from riskloom.sources.http_services import Post, service_scorer
from riskloom.sources.lakehouse import (
    CARD_GOLD,
    DECISION_METRICS,
    REPLAY_RESULTS,
    TRANSACTION_DECISIONS,
    TRANSACTION_GOLD,
    Lakehouse,
)
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)


def replay_gold(
    lake: Lakehouse, feature_store: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a decision for every row of both gold tables and overwrite the results table."""
    cards_df = lake.read(CARD_GOLD)
    transactions_df = lake.read(TRANSACTION_GOLD)
    return lake.replace(
        REPLAY_RESULTS,
        replay.replay_gold_tables(cards_df, transactions_df, feature_store, rules),
    )


def decide_bronze(
    lake: Lakehouse, feature_store: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute decisions for the stored bronze rows, whether bulk-loaded, landed or merged.

    Gold is rebuilt if bronze has changed since the last build. Bronze itself is not modified.
    """
    is_current = lake.is_current(TRANSACTION_GOLD)
    gold_df = (
        lake.read(TRANSACTION_GOLD) if is_current else transactions.build_gold(lake)
    )
    input_df = replay.transaction_inputs(
        gold_df, feature_store, "transaction_timestamp", "line_id"
    )
    return lake.replace(TRANSACTION_DECISIONS, replay.replay(input_df, rules))


def replay_days(
    gold_df: DataFrame,
    feature_store: DataFrame,
    results_table: DatePartitionedTable,
    first: date | None = None,
    last: date | None = None,
    redo: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Replay the gold dates from ``first`` to ``last`` (default: all) and return those processed.

    Unless ``redo`` is set, a date is skipped if its rows and features are unchanged since its last
    replay. This picks up late-arriving and corrected rows and removes the results of deleted rows.
    A date is marked done only after its results are committed.
    """
    input_df = replay.transaction_inputs(
        _filter_date_range(gold_df, first, last), feature_store
    )
    checksums = replay.daily_checksums(input_df)
    processed = results_table.done_dates()
    pending = {
        day: checksum
        for day, checksum in checksums.items()
        if redo or processed.get(day) != checksum
    }
    orphaned_df = _filter_date_range(results_table.read(), first, last).filter(
        ~date_partition_filter("transaction_date", checksums)
    )
    results_table.empty_dates(distinct_dates(orphaned_df, "transaction_date"))
    if pending:
        results_table.overwrite_dates(
            replay.replay(
                input_df.filter(date_partition_filter("transaction_date", pending)),
                rules,
            )
        )
        results_table.mark_done(pending)
    log.info("Replayed %d dates", len(pending))
    return sorted(pending)


def _filter_date_range(
    rows: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    date_col = F.col("transaction_date")
    rows = rows.filter(date_col >= str(first)) if first else rows
    return rows.filter(date_col <= str(last)) if last else rows


def batch_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay both gold tables into the results table, building them only if missing or stale."""
    lake = Lakehouse.at(spark, out_dir)
    run_concurrently(
        spark,
        lambda: inputs.materialize_layer(lake, CARD_GOLD, data_dir),
        lambda: inputs.materialize_layer(lake, TRANSACTION_GOLD, data_dir),
    )
    return replay_gold(lake, inputs.feature_store(spark, data_dir), rules)


def incremental_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_through: date = date(2024, 1, 15),
    redo: Sequence[date] = (date(2024, 1, 17),),
) -> DataFrame:
    """Backfill early dates, replay the rest, reprocess the ``redo`` dates and summarize by date."""
    lake = Lakehouse.at(spark, out_dir)
    gold_df = inputs.materialize_layer(lake, TRANSACTION_GOLD, data_dir)
    feature_store = inputs.feature_store(spark, data_dir)
    results_table = layout.daily_results(spark, lake.root)
    replay_days(gold_df, feature_store, results_table, last=backfill_through)
    replay_days(gold_df, feature_store, results_table)
    for day in redo:
        replay_days(
            gold_df, feature_store, results_table, first=day, last=day, redo=True
        )
    return reports.daily_decisions(results_table.read())


def replay_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a deterministic scorer sample: the first ``size`` rows of each gold table by id."""
    return replay.capped_sample(inputs.gold_tables(spark, data_dir).values(), size)


def external_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scorer: external.Scorer | None = None,
    concurrency: int = external.CONCURRENCY,
) -> DataFrame:
    """Run a scorer (default: an amount limit) over the raw transactions and write all results."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    score_chunk = partial(
        external.score_externally, scorer=scorer or external.amount_limit_scorer()
    )
    output_path = f"{resolve_output_dir(spark, out_dir)}/results/external_scores"
    return process_in_chunks(raw_df, score_chunk, output_path, concurrency)


def replay_against_service(
    spark: SparkSession,
    data_dir: str,
    endpoint: Post,
    out_dir: str | None = None,
    concurrency: int = external.CONCURRENCY,
) -> DataFrame:
    """Send every gold row to a scoring service and write the responses, errors and latencies."""
    requests_df = union_all(
        map(replay.service_requests, inputs.gold_tables(spark, data_dir).values())
    )
    score_chunk = partial(external.score_externally, scorer=service_scorer(endpoint))
    output_path = f"{resolve_output_dir(spark, out_dir)}/results/service_decisions"
    return process_in_chunks(requests_df, score_chunk, output_path, concurrency)


def decision_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of decisions in a replay of both sources."""
    return reports.decision_share(inputs.replay_results(spark, data_dir))


def replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the replay results by source and decision."""
    return reports.replay_summary(inputs.replay_results(spark, data_dir))


def scenario_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of the replayed decisions per attack scenario, lowest first."""
    return reports.scenario_accuracy(
        inputs.replay_results(spark, data_dir, needs_cards=False)
    )


def decision_eval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the accuracy, precision and recall of the replayed decisions for each source."""
    metrics_df = reports.decision_metrics(inputs.replay_results(spark, data_dir))
    return Lakehouse.at(spark, out_dir).replace(DECISION_METRICS, metrics_df)
