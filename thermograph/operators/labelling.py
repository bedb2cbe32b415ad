"""Turning decoded log records into label writes, and relabelling stored readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.operators import messages as msg
from thermograph.operators.resolve import has_valid_key, keep_latest
from thermograph.schema import KEY
from thermograph.sources.results_store import RECORD_SCHEMA, STORE_COLUMNS, with_event_date

# A log position packs into one write-order number: partition in the high bits, offset in
# the low 40 bits, so that for equal record times the larger partition, then the larger
# offset, is the later write.
OFFSET_BITS = 40
#: Readings from the log replace any others in the store.
LOG_PRIORITY = 1


def log_write_seq(partition: Column, offset: Column) -> Column:
    return F.shiftleft(partition.cast("long"), OFFSET_BITS).bitwiseOR(offset)


def label_records(log: DataFrame, detector: dm.Detector) -> DataFrame:
    """Every record of a message log, batch or stream, as one row for the results store.

    A record that forms a key becomes a labelled write whose order is the record time and log
    position; any other one keeps its raw payload, with a reason. The log is read once. As the source
    of truth, it replaces what was stored otherwise, whatever the times.
    """
    decoded = msg.decode(log).withColumn("reason", msg.rejection_reason())
    labelled = with_event_date(
        dm.label(decoded, detector)
        .withColumn("ingest_ts", F.col("record_time"))
        .withColumn("ingest_seq", log_write_seq(F.col("partition"), F.col("offset")))
    )
    accepted = F.col("reason").isNull()
    return labelled.select(
        *[F.when(accepted, F.col(c)).alias(c) for c in STORE_COLUMNS],
        F.when(accepted, F.lit(LOG_PRIORITY)).alias("priority"),
        "partition",
        "offset",
        *[F.when(~accepted, F.col(c)).alias(c) for c in ("value", "reason")],
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
    ).select(*RECORD_SCHEMA.names)


def merge_batch(stored_history: DataFrame, batch_writes: DataFrame) -> DataFrame:
    """Current rows after merging a batch into the stored table, with ``from_batch``.

    Both sides resolve in one shuffle on the key: a batch row beats any stored row, and
    within a side the latest write wins.
    """
    stored = stored_history.filter(has_valid_key()).select(*KEY, "temperature", "is_anomaly", F.lit(0).alias("_side"), "ingest_ts", "ingest_seq")
    batch = batch_writes.filter(has_valid_key()).select(*KEY, "temperature", "is_anomaly", F.lit(1).alias("_side"), "ingest_ts", "ingest_seq")
    both = stored.unionByName(batch)
    latest = keep_latest(both, KEY, [F.col("_side").desc(), F.col("ingest_ts").desc(), F.col("ingest_seq").desc()])
    return latest.select(*KEY, "temperature", "is_anomaly", (F.col("_side") == 1).alias("from_batch"))


def drift_report(current: DataFrame, detector: dm.Detector) -> DataFrame:
    """How many stored labels the detector keeps, and how many it changes in each direction."""
    new = dm.label_expr(F.col("temperature"), detector.flagged_ranges())
    old = F.col("is_anomaly")
    zero = F.lit(0).cast("long")
    return current.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.count_if(old == new), zero).cast("long").alias("agree"),
        F.coalesce(F.count_if(~old & new), zero).cast("long").alias("to_anomaly"),
        F.coalesce(F.count_if(old & ~new), zero).cast("long").alias("to_normal"),
    )


def relabel_writes(current: DataFrame, detector: dm.Detector, after_ts, after_seq: int) -> DataFrame:
    """A new write for every current row, later than ``(after_ts, after_seq)``.

    All rewrites share one write time, one microsecond after the latest existing one, and
    take distinct sequence numbers above ``after_seq``.
    """
    labelled = dm.label(current.drop("is_anomaly"), detector)
    ts = F.lit(after_ts).cast("timestamp") + F.expr("INTERVAL 1 MICROSECOND")
    seq = F.lit(after_seq + 1) + F.monotonically_increasing_id()
    return labelled.select(*KEY, "temperature", "is_anomaly", ts.alias("ingest_ts"), seq.alias("ingest_seq"))
