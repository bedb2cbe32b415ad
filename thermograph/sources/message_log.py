"""The reading message log: a landed copy read in batch, or a topic or folder read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermograph.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA

RECORD_KEY = ["partition", "offset"]


class SchemaMismatch(ValueError):
    """The log's columns or types differ from the declared message schema."""


def check_message_schema(df: DataFrame) -> DataFrame:
    """Fail unless ``df`` has exactly the message columns with their declared types."""
    want = {f.name: f.dataType for f in MESSAGE_SCHEMA.fields}
    got = {f.name: f.dataType for f in df.schema.fields}
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        wrong = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(f"message log schema differs: missing={missing} extra={extra} wrong_type={wrong}")
    return df.select(*MESSAGE_COLUMNS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of the landed log, checked against the declared schema."""
    return check_message_schema(spark.read.parquet(path))


def read_landed_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed log under the declared schema, with each (partition, offset) once."""
    return unique_records(read_log(spark, path))


def unique_records(df: DataFrame) -> DataFrame:
    """Keep one row per log record position.

    Rows sharing a position are whole copies (the log was landed twice), so a distinct over
    the row is the same as one per position; it plans as a hash aggregate with a partial
    (map-side) step. Equal payloads at other offsets stay separate records.
    """
    return df.distinct()


def _file_source_path(path: str) -> str:
    # A file stream source needs a folder or a glob; a single landed file is read through
    # a glob that matches exactly that file.
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the log from its earliest record.

    ``fmt="kafka"`` subscribes to topic ``source`` (pass ``kafka.bootstrap.servers`` and any
    other consumer settings in ``options``); ``fmt="parquet"`` follows a folder of landed
    log files with the declared schema. The columns are the source's own.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        df = reader.options(**opts).load()
        # The topic source names its record-time kind column in camel case.
        return df.withColumnRenamed("timestampType", "timestamp_type").select(*MESSAGE_COLUMNS)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**opts).load(_file_source_path(source)).select(*MESSAGE_COLUMNS)
