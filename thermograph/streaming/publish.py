"""Publishing readings from a stream as unkeyed JSON messages, to a topic or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermograph.operators.messages import as_messages


def publish_stream(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query that publishes every reading of a streaming DataFrame as one message.

    ``fmt="kafka"`` writes to topic ``target`` with ``acks=1`` (each record acknowledged by
    the partition leader); any other format appends ``(key, value)`` rows to folder ``target``.
    Nothing is deduplicated: publishing the same reading twice sends two messages.
    """
    opts = dict(options or {})
    w = as_messages(readings).writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        w = w.format("kafka").option("topic", target).options(**{"kafka.acks": "1", **opts})
    else:
        w = w.format(fmt).option("path", target).options(**opts)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
