"""Training, saving and evaluating the logistic regression baseline."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import metrics, replay
from riskloom.operators.baseline import (
    SEED,
    TEST_FRACTION,
    BaselineModel,
    fit_baseline,
    random_split,
    stratified_split,
    with_identity_hash,
)
from riskloom.operators.layers import AmountScale
from riskloom.plans import inputs
from riskloom.sources import layout
from riskloom.sources.lakehouse import (
    CARD_GOLD,
    MODEL_METRICS,
    Lakehouse,
    MissingTableError,
)
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import read_table
from riskloom.vocabulary import ADVERSE_DECISIONS

log = logging.getLogger(__name__)

BASELINE_VERSION = "lr-baseline-v1"
CARD_DATASET = "kaggle_creditcard"


def save_baseline(
    spark: SparkSession, folder: str, model: BaselineModel, scale: AmountScale
) -> None:
    """Publish a model together with the amount scale used to build its features."""
    values = {**asdict(model), **asdict(scale), "terms": list(model.terms)}
    model_df = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    layout.baseline_models(spark, folder).publish(model_df)


def load_baseline(
    spark: SparkSession, folder: str
) -> tuple[BaselineModel, AmountScale]:
    """Load the most recently published model and its amount scale."""
    row = layout.baseline_models(spark, folder).read().first()
    if row is None:
        raise MissingTableError(f"No baseline model has been saved in {folder}.")
    model = BaselineModel(row.terms, row.coefficients, row.intercept, row.fraud_weight)
    return model, AmountScale(row.mean, row.deviation)


def fit_and_save(gold: DataFrame, folder: str) -> None:
    """Fit the baseline on all gold card rows and publish it."""
    train_df = checkpoint_dataframe(gold.select("features", "label", "amount"))
    model = fit_baseline(train_df, schemas.CARD_FEATURES)
    save_baseline(gold.sparkSession, folder, model, AmountScale.of(train_df))


def seed_metrics_history(lake: Lakehouse, previous_runs: DataFrame) -> None:
    """Seed the metrics history with externally recorded runs if it is empty."""
    if not lake.has_runs(MODEL_METRICS):
        lake.add_run(MODEL_METRICS, previous_runs, "earlier")


def build_run_record(
    evaluation: DataFrame,
    version: str,
    split: str,
    train_size: int,
    evaluated_at: datetime,
) -> DataFrame:
    """Convert the single row from ``metrics.evaluate_predictions`` to a metrics history record."""
    evaluated_at_utc = evaluated_at.astimezone(UTC).replace(tzinfo=None)
    return evaluation.withColumns(
        {
            "model_version": F.lit(version),
            "dataset": F.lit(CARD_DATASET),
            "split": F.lit(split),
            "train_size": F.lit(train_size).cast("long"),
            "evaluated_at": F.lit(evaluated_at_utc.isoformat()),
        }
    ).selectExpr(*schemas.MODEL_RUNS.names)


def train_and_evaluate(lake: Lakehouse, run_id: str | None = None) -> DataFrame:
    """Train and evaluate on a train/test split of card gold, and append to the metrics history.

    Logs the class counts of both splits and saves their confusion matrices as a report.
    """
    scored = _split_and_score(with_identity_hash(lake.read(CARD_GOLD)))
    confusion_matrix = lake.report(
        "baseline_confusion", metrics.confusion_matrix(scored, "split")
    )
    class_counts = (
        confusion_matrix.groupBy("split", metrics.is_fraud()).sum("row_count").collect()
    )
    log.info(
        "Rows by split and whether they are fraud: %s", sorted(map(tuple, class_counts))
    )
    train_size = sum(count for split, _, count in class_counts if split == "train")
    test_metrics = metrics.evaluate_predictions(
        scored.filter(_is_test()), "probability", _predicts_fraud()
    )
    record = build_run_record(
        test_metrics, BASELINE_VERSION, "test", train_size, datetime.now(UTC)
    )
    return lake.add_run(MODEL_METRICS, record, run_id or uuid.uuid4().hex)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible train/test split of card gold, stratified by label."""
    labelled = inputs.card_gold(spark, data_dir).select("transaction_id", "label")
    return stratified_split(labelled, test_fraction, seed)


def baseline_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the baseline on all gold card rows, save it and return its coefficients."""
    folder = resolve_output_dir(spark, out_dir)
    fit_and_save(inputs.card_gold(spark, data_dir), folder)
    terms = F.arrays_zip(
        F.array_append("terms", F.lit("intercept")).alias("term"),
        F.array_append("coefficients", F.col("intercept")).alias("coefficient"),
    )
    return (
        layout.baseline_models(spark, folder)
        .read()
        .select(F.inline(terms), "fraud_weight")
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the baseline, then score every gold card row with the stored model."""
    folder = resolve_output_dir(spark, out_dir)
    gold = inputs.card_gold(spark, data_dir)
    fit_and_save(gold, folder)
    model, _ = load_baseline(spark, folder)
    return model.predict(gold).select(
        "transaction_id", "label", "raw_score", "probability", "prediction"
    )


def baseline_train_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build card gold, evaluate the baseline on held-out rows, and record the run's metrics."""
    lake = Lakehouse.at(spark, out_dir)
    inputs.materialize_layer(lake, CARD_GOLD, data_dir)
    seed_metrics_history(lake, read_table(spark, data_dir, "model_runs"))
    return train_and_evaluate(lake)


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's train and test confusion matrices; a gap indicates overfitting."""
    scored = _split_and_score(with_identity_hash(inputs.card_gold(spark, data_dir)))
    return metrics.confusion_matrix(scored, "split")


def transaction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline on the four transaction features and evaluate it per attack scenario."""
    labelled = inputs.transaction_gold(spark, data_dir).filter(
        F.col("label").isin(0, 1)
    )
    hashed = with_identity_hash(labelled)
    scored = _split_and_score(
        hashed, "scenario_type", terms=schemas.TRANSACTION_FEATURES
    )
    roc_auc = metrics.ranking_metrics(scored.filter(_is_test()), "probability").select(
        "roc_auc"
    )
    scenario_stats = scored.groupBy("scenario_type").agg(
        F.count("*").alias("row_count"),
        F.count_if(_is_test()).alias("test_rows"),
        F.count_if(_is_test() & _predicts_fraud()).alias("predicted_fraud"),
        F.avg(F.when(_is_test(), F.col("probability"))).alias("avg_probability"),
    )
    return scenario_stats.withColumn("roc_auc", roc_auc.scalar())


def rules_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based decisions with the trained baseline on the same held-out card rows."""
    gold = with_identity_hash(inputs.card_gold(spark, data_dir))
    rule_decisions = replay.replay(replay.card_inputs(gold, "features", "identity"))
    scored = _split_and_score(rule_decisions, "decision")
    predictions_by_model = {
        BASELINE_VERSION: _predicts_fraud(),
        "rules-v1": F.col("decision").isin(*ADVERSE_DECISIONS),
    }
    comparison = metrics.compare_predictions(
        scored.filter(_is_test()), predictions_by_model
    )
    gold_row_count = scored.agg(F.count("*")).scalar().alias("gold_rows")
    return comparison.select("model_version", gold_row_count, *comparison.columns[1:])


def _split_and_score(
    rows: DataFrame,
    *passthrough_cols: str,
    terms: Sequence[str] = schemas.CARD_FEATURES,
) -> DataFrame:
    """Assign a random ``split``, fit a model on the training rows only, and score all rows."""
    split_df = random_split(
        rows.select("identity", "features", "label", *passthrough_cols)
    )
    return fit_baseline(split_df.filter(~_is_test()), terms).predict(split_df)


def _is_test() -> Column:
    return F.col("split") == "test"


def _predicts_fraud() -> Column:
    return F.col("prediction") == 1
