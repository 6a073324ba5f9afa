"""Checkpoint and trigger configuration for streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def build_stream_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under ``folder``.

    It triggers every ``interval`` (e.g. "1 minute") or, if None, processes available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/progress")
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)
