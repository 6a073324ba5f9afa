import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import metrics
from riskloom.operators.baseline import fit_baseline, random_split, stratified_split
from riskloom.plans import model, rule_quality
from riskloom.sources.lakehouse import MODEL_METRICS, Lakehouse, MissingTableError
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.scoring import stream_model_scoring
from tests.support import (
    assert_same_rows,
    card,
    collect_column_by_key,
    list_data_files,
    make_df,
    collect_rows,
    write_tables,
)


class LogisticObjective:
    """Class-weighted, L2-regularised logistic loss over the gold rows, with its exact minimiser."""

    def __init__(self, rows):
        self.x = np.array([[*row["features"], 1.0] for row in rows])
        self.y = np.array([row["label"] == 1 for row in rows])
        self.fraud_weight = (~self.y).sum() / self.y.sum()
        self.weights = np.where(self.y, self.fraud_weight, 1.0) / (2 * (~self.y).sum())
        self.variance = self.weights @ (self.x - self.weights @ self.x) ** 2
        self.best = np.zeros(self.x.shape[1])
        for _ in range(30):
            p = self.probabilities(self.best)
            gradient = (
                self.x.T @ (self.weights * (p - self.y))
                + 0.01 * self.variance * self.best
            )
            hessian = (self.x.T * self.weights * p * (1 - p)) @ self.x + np.diag(
                0.01 * self.variance
            )
            self.best -= np.linalg.solve(hessian, gradient)

    def probabilities(self, coefficients):
        return 1 / (1 + np.exp(-self.x @ coefficients))

    def __call__(self, coefficients):
        margins = self.x @ coefficients
        loss = self.weights @ (np.logaddexp(0, margins) - self.y * margins)
        return loss + 0.005 * self.variance @ coefficients**2


def test_saved_model_minimises_objective(spark, data_dir, plain, out_dir):
    gold_rows = plain("card_gold_features")
    objective = LogisticObjective(gold_rows)
    coefficient_by_term = collect_column_by_key(
        model.baseline_fit(spark, data_dir, out_dir), "coefficient", by="term"
    )
    coefficients = np.array(
        [
            coefficient_by_term.pop(name)
            for name in (*schemas.CARD_FEATURES, "intercept")
        ]
    )
    assert not coefficient_by_term
    assert objective(coefficients) == pytest.approx(objective(objective.best), rel=1e-4)

    saved_model, scale = model.load_baseline(spark, out_dir)
    amounts = [row["amount"] for row in gold_rows]
    assert [*saved_model.coefficients, saved_model.intercept] == list(coefficients)
    assert saved_model.fraud_weight == pytest.approx(objective.fraud_weight)
    assert scale.mean == pytest.approx(np.mean(amounts))
    assert scale.deviation == pytest.approx(np.std(amounts, ddof=1))


def test_predictions_match_optimal_model(spark, data_dir, plain):
    gold_rows = plain("card_gold_features")
    objective = LogisticObjective(gold_rows)
    ids = [row["transaction_id"] for row in gold_rows]
    expected = sorted(zip(ids, objective.probabilities(objective.best)))
    rows = collect_rows(model.baseline_predictions(spark, data_dir))
    actual = sorted((row["transaction_id"], row["probability"]) for row in rows)
    assert [key for key, _ in actual] == [key for key, _ in expected]
    assert (
        np.mean(
            [
                abs(actual_p - expected_p)
                for (_, actual_p), (_, expected_p) in zip(actual, expected)
            ]
        )
        < 1e-3
    )
    assert all(row["prediction"] == (row["raw_score"] > 0) for row in rows)


@pytest.mark.parametrize(
    ("labels", "prediction"), [([0, 0, 2], 0), ([1, 1], 1), ([], 0)]
)
def test_single_class_yields_constant_model(spark, labels, prediction):
    schema = "features array<double>, label int"
    fitted_model = fit_baseline(
        make_df(spark, schema, [([1.0], label) for label in labels]), ["x"]
    )
    assert (
        fitted_model.predict(make_df(spark, schema, [([9.0], 0)])).first().prediction
        == prediction
    )


def test_constant_feature_has_zero_coefficient(spark):
    rows = [([0.1, float(n)], int(n > 30)) for n in range(40)]
    fitted_model = fit_baseline(
        make_df(spark, "features array<double>, label int", rows), ["c", "x"]
    )
    assert fitted_model.coefficients[0] == 0 < fitted_model.coefficients[1]


def test_holdout_metrics_meet_thresholds_and_are_appended_to_history(
    spark, data_dir, plain, out_dir
):
    run = model.baseline_train_evaluate(spark, data_dir, out_dir).first()
    gold_count = len(plain("clean_card_rows", "label"))
    assert run.train_size + run.test_size == gold_count
    assert (
        run.tp + run.fp + run.tn + run.fn
        == run.test_size
        == pytest.approx(gold_count / 5, 0.15)
    )
    assert run.roc_auc >= 0.85 and run.fraud_recall >= 0.7
    assert datetime.fromisoformat(run.evaluated_at).replace(tzinfo=UTC) <= datetime.now(
        UTC
    )
    history_df = Lakehouse.at(spark, out_dir).read_runs(MODEL_METRICS)
    assert_same_rows(history_df, [*plain("model_runs"), run.asDict()])


def test_confusion_matrix_covers_all_rows_and_is_diagonally_dominant(
    spark, data_dir, plain
):
    cells = model.baseline_confusion_matrix(spark, data_dir).collect()
    counts = Counter(
        {(row.split, row.label, row.prediction): row.row_count for row in cells}
    )
    label_counts = Counter(label for _, label, _ in counts.elements())
    assert label_counts == Counter(
        row["label"] for row in plain("clean_card_rows", "label")
    )
    for label in label_counts:
        assert counts["test", label, label] > 2 * counts["test", label, 1 - label]


def test_metrics_history_append_preserves_existing_files(
    spark, data_dir, plain, out_dir
):
    rule_quality.metrics_history_append(spark, data_dir, out_dir)
    files_before = list_data_files(out_dir)
    second_run_at = datetime(2024, 2, 2, tzinfo=UTC)
    history_df = rule_quality.metrics_history_append(
        spark, data_dir, out_dir, second_run_at
    )
    assert files_before < list_data_files(out_dir)
    assert history_df.count() == len(plain("model_runs")) + 2
    assert spark.sql("SELECT sum(threshold) FROM metrics.model_eval").first()[0] == 1.0


def test_rules_and_baseline_are_evaluated_on_same_rows(spark, data_dir, plain):
    baseline, rules = (
        model.rules_vs_baseline(spark, data_dir).orderBy("model_version").collect()
    )
    assert (
        baseline.gold_rows == rules.gold_rows == len(plain("clean_card_rows", "label"))
    )
    assert baseline.tp + baseline.fn == rules.tp + rules.fn
    assert baseline.tp - baseline.only_caught == rules.tp - rules.only_caught
    assert baseline.fraud_recall >= 0.7
    for row in (baseline, rules):
        assert row.tp + row.fp + row.tn + row.fn == row.test_size == baseline.test_size


def test_card_jobs_use_same_test_split_regardless_of_file_layout(
    spark, data_dir, tmp_path
):
    cards_df = read_table(spark, data_dir, "card_rows")
    cards_df.repartition(7).write.parquet(table_path(str(tmp_path), "card_rows"))
    run = model.baseline_train_evaluate(spark, data_dir).first()
    baseline = (
        model.rules_vs_baseline(spark, str(tmp_path)).orderBy("model_version").first()
    )
    assert (run.tp, run.fp, run.tn, run.fn) == (
        baseline.tp,
        baseline.fp,
        baseline.tn,
        baseline.fn,
    )


def test_random_split_keeps_test_ratio_for_duplicate_rows(spark):
    split_df = random_split(spark.range(250_000).select(F.lit(1).alias("identity")))
    split_counts = dict(split_df.groupBy("split").count().collect())
    assert sum(split_counts.values()) == 250_000 and split_counts[
        "test"
    ] == pytest.approx(50_000, rel=0.02)


def test_train_test_split_holds_out_20_percent_of_each_label(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, card_rows=[card(float(n), fraud=int(n < 10)) for n in range(50)]
    )
    test_df = model.train_test_split(spark, input_dir).filter("split = 'test'")
    assert dict(test_df.groupBy("label").count().collect()) == {0: 8, 1: 2}


def test_scoring_stream_fits_model_if_none_is_saved(spark, tmp_path):
    rows = [card(float(n), fraud=int(n < 5), v14=-8.0 * (n < 5)) for n in range(20)]
    scores_df = stream_model_scoring(
        spark, write_tables(tmp_path, card_rows=[*rows, card(v1=None)])
    )
    assert Counter(row.prediction for row in scores_df.collect()) == {0: 15, 1: 5}


def test_transaction_baseline_beats_chance(spark, data_dir, plain):
    gold_rows = plain("transaction_gold_features", "scenario_type, label")
    expected_counts = Counter(
        row["scenario_type"] for row in gold_rows if row["label"] in (0, 1)
    )
    scenarios = model.transaction_baseline(spark, data_dir).collect()
    assert {row.scenario_type: row.row_count for row in scenarios} == expected_counts
    for row in scenarios:
        assert abs(row.test_rows - row.row_count / 5) <= 2 + 2 * row.row_count**0.5
        assert (row.avg_probability is None) == (row.test_rows == 0)
        assert row.roc_auc >= 0.58


def test_stratified_split_is_proportional_and_deterministic(spark):
    label_counts = {0: 5000, 1: 37, None: 10}
    rows = [
        (f"id{n}", label) for label, size in label_counts.items() for n in range(size)
    ]
    rows += [rows[0]] * 3000
    labelled_df = make_df(spark, "transaction_id string, label int", rows)

    def collect_test_ids(df):
        return set(
            df.filter("split = 'test'").select("transaction_id", "label").collect()
        )

    split_df = stratified_split(labelled_df)
    test_ids = collect_test_ids(split_df)
    assert split_df.count() == len(rows)
    for label, count in Counter(label for _, label in test_ids).items():
        assert abs(count - label_counts.pop(label) / 5) <= 1
    assert not label_counts
    assert collect_test_ids(stratified_split(labelled_df.repartition(5))) == test_ids
    assert (
        len(collect_test_ids(stratified_split(labelled_df, seed=7)) & test_ids)
        < len(test_ids) / 2
    )


@pytest.mark.parametrize("digits", [1, 12])
def test_metrics_match_mllib(spark, digits, either_weight):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.2) for _ in range(2000)]
    rows = [(round(rng.gauss(label, 1), digits) + 0.0, label) for label in labels]
    scored_df = make_df(spark, "score double, label int", rows)
    actual = metrics.evaluate_predictions(
        scored_df, "score", F.col("score") > 0.5
    ).first()

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for metric, mllib_metric in {
        "pr_auc": "areaUnderPR",
        "roc_auc": "areaUnderROC",
    }.items():
        assert actual[metric] == pytest.approx(
            evaluator.setMetricName(mllib_metric).evaluate(scored_df)
        )
    predictions_df = scored_df.withColumn(
        "prediction", (F.col("score") > 0.5).cast("double")
    )
    metric_names = {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "f1": "f1",
    }
    for metric, mllib_metric in metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            predictions_df
        )
        assert actual[f"{metric}_weighted"] == pytest.approx(expected)


@pytest.mark.parametrize("rows", [[], [(0.3, 1)], [(0.3, 0), (0.4, 5)]])
def test_auc_is_null_without_both_classes(spark, rows):
    actual = metrics.ranking_metrics(
        make_df(spark, "score double, label int", rows), "score"
    ).first()
    assert (actual.row_count, actual.pr_auc, actual.roc_auc) == (len(rows), None, None)


def test_load_baseline_raises_if_no_model_is_saved(spark, out_dir):
    with pytest.raises(MissingTableError, match="No baseline model"):
        model.load_baseline(spark, out_dir)
