"""The results table: an append-only history of label writes in Parquet, partitioned by reading date.

Batch jobs, labelling streams and relabelling all append here, and dashboards read here. Readers
resolve the history to the latest write per key, which gives the upsert semantics of a keyed store
without rewriting files on every write.

Each write is a folder of its own. It is made aside and moved to its place in one step, so readers see
whole writes only, and writers never wait for each other. Upkeep merges the days that new writes
touched into one row per key and leaves all other days as they are. What it made counts once a new
state is moved to its place: the state names, for every day, the folder that holds it, with the day's
summary, and all writes that are merged. A write that ends meanwhile is not among those and stays
visible. Nothing is deleted here: folders of merged writes can go once no reader started before the
last upkeep is left.

The file system must move folders in one step, as it must for checkpoints of streams.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.functions.time import epoch_to_utc_date, epoch_to_utc_time
from thermograph.operators.resolve import has_valid_key, keep_latest
from thermograph.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, KEY, RESULT_COLUMNS
from thermograph.sources.message_log import unique_records

STORE_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
QUARANTINE_COLUMNS = ["partition", "offset", "value", "reason"]
#: Accepted writes and rejected records side by side, told apart by ``status``. Of two writes to one
#: key, the one of higher ``priority`` wins, whatever their times; none counts as 0.
RECORD_SCHEMA = T.StructType(
    STORE_SCHEMA.fields
    + [
        T.StructField("priority", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
SUMMARY_COLUMNS = ["event_date", "new_writes", "readings", "anomalies", "first_time", "last_time"]
_PART_SCHEMA = """status string, write string, event_date date, new_writes long, readings long, anomalies long,
    first_time timestamp, last_time timestamp"""
# A request for one sensor then skips row groups without it, however its id sorts among the others.
_FILE_OPTIONS = {"parquet.bloom.filter.enabled#sensor_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_MERGED = "merged-"


def with_event_date(writes: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of the reading time (null where there is none)."""
    return writes.withColumn("event_date", epoch_to_utc_date(F.col("timestamp")))


def latest_writes(records: DataFrame) -> DataFrame:
    """The write that counts for each key: highest priority, then latest time, then highest number."""
    order = [F.coalesce("priority", F.lit(0)), F.col("ingest_ts"), F.col("ingest_seq")]
    return keep_latest(records, KEY, [c.desc() for c in order])


@dataclass(frozen=True)
class State:
    """What upkeep has merged: the parts with their summaries, where they lie, and the writes taken over."""

    summaries: DataFrame
    parts: list[Row]
    merged: frozenset[str]


class ResultsStore:
    """A results table rooted at a folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- folders ---------------------------------------------------------------------------------

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _publish(self, folder: str, name: str, make: Callable[[str], None]) -> None:
        """Let ``make`` fill a new folder aside, then move it to its place."""
        attempt = uuid.uuid4().hex
        make(f"{self.root}/attempts/{attempt}")
        fs, made = self._path("attempts", attempt)
        fs.mkdirs(self._path(folder)[1])
        if not fs.rename(made, self._path(folder, name)[1]):
            raise OSError(f"could not move {made} to {folder}/{name}")

    # -- writing ---------------------------------------------------------------------------------

    def exists(self) -> bool:
        fs, path = self._path("writes")
        return fs.exists(path)

    def setup(self) -> ResultsStore:
        """Create the table (an empty first write) if it does not exist yet."""
        if not self.exists():
            self.write(self.spark.createDataFrame([], RECORD_SCHEMA))
        return self

    def has_write(self, name: str) -> bool:
        fs, path = self._path("writes", f"write={name}")
        return fs.exists(path)

    def write(self, records: DataFrame, name: str | None = None) -> None:
        """Add records (``RECORD_SCHEMA``) in one pass; a ``name`` that is already there is left as it is.

        Rows are grouped by date first, so that a write makes few files; a busy date is split. The
        cost does not depend on how many writes there are.
        """
        name = name or uuid.uuid4().hex
        if not self.has_write(name):
            grouped = records.hint("rebalance", F.col("event_date"))
            self._publish("writes", f"write={name}", grouped.write.options(**_FILE_OPTIONS).partitionBy("status", "event_date").parquet)

    def append(self, writes: DataFrame, priority: int = 0) -> None:
        """Append label writes as they are; rows without a valid key are not stored.

        ``writes`` must carry ``ingest_ts`` and ``ingest_seq`` (the write order).
        """
        valid = with_event_date(writes.filter(has_valid_key()).select(*HISTORY_COLUMNS))
        self.write(valid.withColumns({"status": F.lit("accepted"), "priority": F.lit(priority)}))

    # -- reading ---------------------------------------------------------------------------------

    def state(self) -> State:
        names = self._names("states")
        if not names:
            return State(self.spark.createDataFrame([], _PART_SCHEMA), [], frozenset())
        folder = f"{self.root}/states/{names[-1]}"
        summaries = self.spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
        merged = self.spark.read.schema("write string").parquet(f"{folder}/merged").collect()
        # One row per day, and one per write since the last upkeep that was cleaned up after.
        return State(summaries, summaries.select("status", "write", "event_date").collect(), frozenset(r["write"] for r in merged))

    def new_writes(self, state: State) -> list[str]:
        """Writes that upkeep has not merged."""
        if not self.exists():
            raise FileNotFoundError(f"no results table at {self.root}; call setup() first")
        names = [n.removeprefix("write=") for n in self._names("writes")]
        return [n for n in names if n not in state.merged and not n.startswith(_MERGED)]

    def _records(self, status: str, parts: list[Row], writes: list[str]) -> DataFrame:
        """Rows of merged parts and of whole writes; no other folder is opened."""
        paths = [f"write={p['write']}/status={p['status']}/event_date={p['event_date'] or _NO_DATE}" for p in parts if p["status"] == status]
        paths += [f"write={w}" for w in writes]
        if not paths:
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        reader = self.spark.read.schema(RECORD_SCHEMA).option("basePath", f"{self.root}/writes")
        return reader.parquet(*[f"{self.root}/writes/{p}" for p in paths]).filter(F.col("status") == status)

    def accepted(self, since: float | None = None) -> DataFrame:
        """Every accepted write in ``RECORD_SCHEMA``; see ``history``."""
        state = self.state()
        if since is None:
            return self._records("accepted", state.parts, self.new_writes(state))
        day = date(1970, 1, 1) + timedelta(days=since // 86_400)
        parts = [p for p in state.parts if p["event_date"] is None or p["event_date"] >= day]
        rows = self._records("accepted", parts, self.new_writes(state))
        return rows.filter((F.col("event_date") >= F.lit(day)) | F.col("event_date").isNull()).filter(F.col("timestamp") >= F.lit(float(since)))

    def history(self, since: float | None = None) -> DataFrame:
        """Every stored write with its date; with ``since`` (epoch seconds), only of readings from then on.

        The bound applies to the reading time, which is part of the key, so resolving the result is
        safe; dates before it are not opened. Times without a calendar date are kept apart and read too.
        """
        return self.accepted(since).select(*STORE_COLUMNS)

    def current(self, since: float | None = None) -> DataFrame:
        """Current values: one row per key."""
        return latest_writes(self.accepted(since)).select(*RESULT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected records with a reason, each log position once."""
        state = self.state()
        return unique_records(self._records("rejected", state.parts, self.new_writes(state)).select(*QUARANTINE_COLUMNS))

    # -- upkeep ----------------------------------------------------------------------------------

    def _touched(self, state: State, writes: list[str]) -> tuple[DataFrame, dict[date | None, int]]:
        """All accepted rows of the days that some writes touch, and how many rows they add to each."""
        added = self._records("accepted", [], writes)
        # One row per day.
        counts = {r["event_date"]: r["count"] for r in added.groupBy("event_date").count().collect()}
        return self._records("accepted", [p for p in state.parts if p["event_date"] in counts], writes), counts

    def daily_summary(self) -> DataFrame:
        """Current readings, anomalies and time span of each day, as if counted afresh.

        Days without new writes take their stored summary; only the others are read.
        """
        state = self.state()
        rows, counts = self._touched(state, self.new_writes(state))
        stored = self._untouched(state, counts).where("status = 'accepted'")
        return stored.select(*SUMMARY_COLUMNS).unionByName(self._summarise(latest_writes(rows), counts).select(*SUMMARY_COLUMNS))

    def _untouched(self, state: State, counts: dict[date | None, int]) -> DataFrame:
        """Stored parts of days without new writes, and those of rejected records."""
        days = F.broadcast(self.spark.createDataFrame([(d,) for d in counts], "day date"))
        same = F.col("event_date").eqNullSafe(F.col("day")) & (F.col("status") == "accepted")
        return state.summaries.join(days, same, "left_anti").withColumn("new_writes", F.lit(0).cast("long"))

    def _summarise(self, current: DataFrame, counts: dict[date | None, int]) -> DataFrame:
        event_time = epoch_to_utc_time(F.col("timestamp"))
        days = current.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if("is_anomaly").alias("anomalies"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
        added = self.spark.createDataFrame(list(counts.items()), "day date, new_writes long")
        return days.join(F.broadcast(added), F.col("event_date").eqNullSafe(F.col("day"))).drop("day")

    def merge_new_writes(self) -> None:
        """Merge the days that were written to since the last time, and correct their summaries.

        Rows are range-partitioned on (event_date, sensor_id, timestamp) before the write, so a busy day
        or sensor is split over many tasks and files are clustered for key predicates.
        """
        state = self.state()
        writes = self.new_writes(state)
        if not writes:
            return
        rows, counts = self._touched(state, writes)
        rejected = self._records("rejected", [], writes)
        order = ["status", "event_date", "sensor_id", "timestamp"]
        merged = latest_writes(rows).unionByName(rejected).repartitionByRange(*order).sortWithinPartitions(*order)
        name = f"{_MERGED}{uuid.uuid4().hex}"
        self._publish("writes", f"write={name}", merged.write.options(**_FILE_OPTIONS).partitionBy("status", "event_date").parquet)

        made = self._records("accepted", [], [name])
        parts = self._summarise(made, counts).withColumns({"status": F.lit("accepted"), "write": F.lit(name)})
        parts = parts.unionByName(self._untouched(state, counts))
        if "status=rejected" in self._names(f"writes/write={name}"):
            parts = parts.unionByName(self.spark.createDataFrame([("rejected", name)], "status string, write string"), allowMissingColumns=True)
        # Names of folders that were deleted since need not be remembered.
        there = {n.removeprefix("write=") for n in self._names("writes")}
        taken = self.spark.createDataFrame([(w,) for w in sorted({*writes, *state.merged & there})], "write string")

        def make(folder: str) -> None:
            parts.coalesce(1).write.parquet(f"{folder}/parts")
            taken.coalesce(1).write.parquet(f"{folder}/merged")

        self._publish("states", f"{time.time_ns():020d}-{uuid.uuid4().hex}", make)

    def compact(self) -> DataFrame:
        """Keep only the current write of each key; return the history as read afterwards."""
        self.merge_new_writes()
        return self.history()

    # -- what streams have taken in ------------------------------------------------------------------

    def offset_ranges(self, name: str, schema: str) -> DataFrame:
        """The log positions that a stream had taken in up to a write, as ranges; none if it is unknown."""
        fs, path = self._path("offsets", name)
        return self.spark.read.schema(schema).parquet(path.toString()) if fs.exists(path) else self.spark.createDataFrame([], schema)

    def save_offset_ranges(self, name: str, ranges: Callable[[DataFrame], DataFrame]) -> None:
        """Keep ``ranges`` of the positions stored by the write ``name``, unless that was done before."""
        fs, path = self._path("offsets", name)
        if not fs.exists(path):
            stored = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/writes/write={name}")
            self._publish("offsets", name, ranges(stored.select("partition", "offset")).write.parquet)
