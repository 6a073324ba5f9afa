"""Streaming job that scores card rows with the saved baseline model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.operators import layers
from riskloom.plans import inputs, model
from riskloom.sources import layout
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runtime import build_stream_writer

_SCORES_SCHEMA = schemas.build_schema(
    transaction_id=schemas.STRING,
    transaction_timestamp=schemas.TIMESTAMP,
    normalised_amount=schemas.DOUBLE,
    probability=schemas.DOUBLE,
    prediction=schemas.INT,
)


class LiveScoring:
    """Appends a score for each complete card row, using the model saved under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._model, self._scale = model.load_baseline(spark, folder)
        self._folder = f"{folder}/live_scores"
        self._table = f"{self._folder}/scores"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring. Amounts are normalised with the scaling parameters used in training."""
        silver = layers.card_silver(
            layers.card_bronze(stream_df, "stream"), self._scale
        )
        scores = self._model.predict(layers.card_gold(silver)).selectExpr(
            *_SCORES_SCHEMA.names
        )
        return build_stream_writer(scores, self._folder, interval).start(
            self._table, "parquet"
        )

    def scores(self) -> DataFrame:
        """Read the scores from all committed batches."""
        return self._spark.read.schema(_SCORES_SCHEMA).parquet(self._table)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream card rows and score them with the saved baseline model, fitting one if none exists."""
    folder = resolve_output_dir(spark, out_dir)
    if not layout.baseline_models(spark, folder).versions():
        model.fit_and_save(inputs.card_gold(spark, data_dir), folder)
    job = LiveScoring(spark, folder)
    job.start(stream_table(spark, data_dir, "card_rows"), interval).awaitTermination()
    return job.scores()
