"""Baseline model: train/test splits of gold data and a class-weighted logistic regression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.metrics import is_fraud
from riskloom.operators.skew import broadcast_if_small, lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

TEST_FRACTION = 0.2
SEED = 42

_HASH_BINS = 2**16
_COPIES_PER_BLOCK = 100_000


def with_identity_hash(gold_df: DataFrame) -> DataFrame:
    """Add an ``identity`` row hash, excluding the z-score because its last digits can vary."""
    stable_cols = gold_df.drop("normalised_amount", "features").columns
    return gold_df.withColumn("identity", F.xxhash64(*stable_cols))


def random_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by hashing the seed and each row's ``identity``, and checkpoint the result.

    The assignment is independent of row order and file layout. Duplicate rows are counted and
    then sampled individually, so the test fraction holds even for heavily duplicated data.
    """
    last_index = F.col("_copies") - 1
    block_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK)))
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    blocks = row_counts.withColumn("_first", block_starts)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned = blocks.filter("_first = 0").union(
        blocks.filter("_first > 0").repartition(num_partitions)
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_BLOCK - 1, last_index)
    )
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "identity", "_copy"), _HASH_BINS) / _HASH_BINS
    )
    split = (
        F.when(hash_fraction < test_fraction, "test").otherwise("train").alias("split")
    )
    return checkpoint_dataframe(
        repartitioned.withColumn("_copy", F.explode(copy_indices)).select(
            *df.columns, split
        )
    )


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by transaction ID, stratified by label and independent of row order.

    IDs are hashed into a fixed number of bins. Each label's test set takes its lowest bins, up to
    the cutoff closest to ``test_fraction``. Only the bin histogram is sorted.
    """
    binned = df.withColumns(
        {
            "_class": F.struct("label"),
            "_bin": F.pmod(F.xxhash64(F.lit(seed), "transaction_id"), _HASH_BINS),
        }
    )
    bin_counts = binned.groupBy("_class", "_bin").agg(
        F.count_distinct("transaction_id").alias("ids")
    )
    class_window = Window.partitionBy("_class")
    midpoint = F.sum("ids").over(class_window.orderBy("_bin")) - F.col("ids") / 2
    is_test_bin = midpoint <= F.sum("ids").over(class_window) * test_fraction
    cutoffs = (
        bin_counts.withColumn("fits", is_test_bin)
        .groupBy("_class")
        .agg(F.max(F.when(F.col("fits"), F.col("_bin"))).alias("_last_test_bin"))
    )
    split = F.when(F.col("_bin") <= F.col("_last_test_bin"), "test").otherwise("train")
    with_cutoffs = lookup_join(binned, broadcast_if_small(cutoffs), ["_class"])
    return with_cutoffs.select(*df.columns, split.alias("split"))


@dataclass(frozen=True)
class BaselineModel:
    """A fitted model with one coefficient per term of the unstandardised ``features`` array."""

    terms: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    fraud_weight: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``probability`` and ``prediction`` using native column expressions."""
        features = F.col("features")
        raw_score = F.lit(self.intercept)
        for index, coefficient in enumerate(self.coefficients):
            raw_score = raw_score + features[index] * coefficient
        probability = 1 / (1 + F.exp(-F.col("raw_score")))
        return df.withColumn("raw_score", raw_score).withColumns(
            {"probability": probability, "prediction": (probability > 0.5).cast("int")}
        )


def fit_baseline(
    df: DataFrame, terms: Sequence[str], l2: float = 0.01, max_iterations: int = 100
) -> BaselineModel:
    """Fit a logistic regression on ``features`` and ``label`` with balanced class weights."""
    n_fraud, n_non_fraud = df.agg(
        F.count_if(is_fraud()), F.count_if(~is_fraud())
    ).first()
    fraud_weight = n_non_fraud / n_fraud if n_fraud else 1.0
    if not n_fraud or not n_non_fraud:
        smoothed_odds = (n_fraud + 0.5) / (n_non_fraud + 0.5)
        return BaselineModel(
            terms, [0.0] * len(terms), math.log(smoothed_odds), fraud_weight
        )

    # MLlib standardises by the unbiased weighted variance, but l2 assumes the population variance.
    bias_correction = (
        1
        - (n_fraud * fraud_weight**2 + n_non_fraud)
        / (n_fraud * fraud_weight + n_non_fraud) ** 2
    )
    train_df = df.select(
        array_to_vector(F.col("features")).alias("features"),
        is_fraud().cast("double").alias("label"),
        F.when(is_fraud(), fraud_weight).otherwise(1.0).alias("weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=l2 * bias_correction, maxIter=max_iterations
    )
    model = estimator.fit(train_df)
    return BaselineModel(
        terms, model.coefficients.toArray().tolist(), model.intercept, fraud_weight
    )
