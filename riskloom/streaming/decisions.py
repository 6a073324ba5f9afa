"""Streaming job that applies the decision rules to scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schemas
from riskloom.operators import audit, requests
from riskloom.operators.decisions import decide
from riskloom.parallel import run_concurrently
from riskloom.plans import inputs
from riskloom.plans.analysis import DecisionRecords
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources.scratch import checkpoint_dataframe, resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runtime import build_stream_writer


class LiveDecisions:
    """Applies the batch validation and decision rules to a stream. Investigations are escalated."""

    def __init__(
        self,
        feature_store: DataFrame,
        profiles: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ):
        self._store = feature_store
        self._profiles = profiles
        self._rules = rules
        self._folder = f"{folder}/live_decisions"
        self.records = DecisionRecords.at(feature_store.sparkSession, self._folder)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing requests, resuming from the last checkpoint."""
        return (
            build_stream_writer(stream_df, self._folder, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's results under its batch ID, so that a replay overwrites them."""
        batch = f"stream-{batch_id}"
        decision_inputs = requests.prepare_decision_inputs(
            batch_df, self._store, self._profiles
        )
        decisions = checkpoint_dataframe(
            decide(decision_inputs, self._rules).selectExpr(*schemas.DECISIONS.names)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.records.quarantine.append(
                requests.filter_invalid_requests(batch_df), batch
            ),
            lambda: self.records.audit_log.append(
                audit.build_stage_events(decisions), batch
            ),
            lambda: self.records.decisions.append(decisions, batch),
        )

    def reconciled(self) -> DataFrame:
        """Return each decision with its audit event count."""
        event_counts = (
            self.records.audit_log.read().groupBy(audit.logged_request_id()).count()
        )
        joined_df = self.records.decisions.read().join(
            event_counts, "request_id", "left"
        )
        return joined_df.select(
            "request_id",
            "transaction_id",
            "decision",
            "risk_score",
            "risk_level",
            "model_version",
            F.coalesce("count", F.lit(0)).alias("audit_event_count"),
        )


def stream_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream scoring requests, write decisions and audit events, and quarantine invalid requests."""
    job = LiveDecisions(
        checkpoint_dataframe(inputs.feature_store(spark, data_dir)),
        inputs.profiles(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        rules,
    )
    job.start(
        stream_table(spark, data_dir, "score_requests"), interval
    ).awaitTermination()
    return job.reconciled()
