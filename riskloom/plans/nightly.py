"""Nightly job that builds the layers, model metrics and replayed decisions from both CSV sources."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators import quality, requests
from riskloom.operators.frames import union_all
from riskloom.parallel import run_concurrently
from riskloom.plans import cards, model, replay, transactions
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources import files, lakehouse
from riskloom.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

_LABEL_COLUMNS = (
    (lakehouse.CARD_BRONZE, "class"),
    (lakehouse.CARD_SILVER, "label"),
    (lakehouse.CARD_GOLD, "label"),
    (lakehouse.TRANSACTION_BRONZE, "label"),
    (lakehouse.TRANSACTION_GOLD, "label"),
    (lakehouse.REPLAY_RESULTS, "label"),
)


def run_nightly(
    lake: Lakehouse,
    card_csv: str,
    transaction_csv: str,
    feature_loads: DataFrame,
    run_id: str,
    previous_runs: DataFrame | None = None,
    card_row_floor: int = quality.CARD_ROW_COUNT_THRESHOLD,
    rules: Rules = DEFAULT_RULES,
    discard_changes: bool = False,
) -> DataFrame:
    """Run the nightly tasks in dependency order and return the row counts of the output tables.

    Each task reads the stored output of its upstream tasks, and a failure stops downstream tasks.
    Rerunning with the same ``run_id``, such as the date, skips completed tasks.
    """
    feature_store = requests.latest_loads(feature_loads)

    def validate_card_source() -> None:
        balance = cards.check_source(lake.spark, card_csv, card_row_floor, strict=True)
        lake.report("card_source", balance)

    def evaluate_baseline() -> None:
        if previous_runs is not None:
            model.seed_metrics_history(lake, previous_runs)
        model.train_and_evaluate(lake, f"nightly-{run_id}")

    def load_transactions() -> None:
        transactions.load_bronze(lake, transaction_csv, discard_changes)

    tasks = {
        "card_source": validate_card_source,
        "card_bronze": lambda: cards.load_bronze(lake, card_csv),
        "card_silver": lambda: cards.build_silver(lake),
        "card_gold": lambda: cards.build_gold(lake),
        "baseline": evaluate_baseline,
        "transaction_bronze": load_transactions,
        "transaction_gold": lambda: transactions.build_gold(lake),
        "replay": lambda: replay.replay_gold(lake, feature_store, rules),
    }
    marker_dir = f"{lake.root}/nightly/{files.safe_folder_name(run_id)}"

    def run_tasks(*names: str) -> None:
        for name in names:
            if not files.exists(lake.spark, f"{marker_dir}/{name}"):
                log.info("Nightly run %s: %s", run_id, name)
                tasks[name]()
                files.mark(lake.spark, marker_dir, name)

    run_tasks("card_source", "card_bronze", "card_silver", "card_gold")
    run_concurrently(
        lake.spark,
        lambda: run_tasks("baseline"),
        lambda: run_tasks("transaction_bronze", "transaction_gold"),
    )
    run_tasks("replay")
    return table_sizes(lake)


def table_sizes(lake: Lakehouse) -> DataFrame:
    """Return the row count of each nightly table, plus the fraud count for labelled tables."""

    def count_rows(
        table: lakehouse.Table, df: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        table_name = F.lit(table.name).alias("table_name")
        return df.agg(table_name, F.count("*").alias("row_count"), *extra_aggs)

    labelled_counts = (
        count_rows(
            table,
            lake.read(table),
            F.count_if(F.col(label_col) == 1).alias("fraud_count"),
        )
        for table, label_col in _LABEL_COLUMNS
    )
    metrics_table = lakehouse.MODEL_METRICS
    return union_all(
        [*labelled_counts, count_rows(metrics_table, lake.read_runs(metrics_table))]
    )
