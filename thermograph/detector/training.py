"""Training sets for the detector: the sample tables, or the stored readings themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.detector.forest import valid_rows


def assemble_training_set(baseline: DataFrame, outliers: DataFrame) -> DataFrame:
    """Union by name of both sample tables, every row kept, with its ``origin``."""
    cols = ["sample_id", "temperature"]
    return baseline.select(*cols, F.lit("baseline").alias("origin")).unionByName(
        outliers.select(*cols, F.lit("outlier").alias("origin"))
    )


def keyed_samples(training: DataFrame) -> DataFrame:
    """Valid training rows with a unique ``row_key`` per stored row, repeats included.

    Rows sharing ``(origin, sample_id)`` are copies, so each copy is numbered after a
    partial count per key: ``origin:sample_id:copy``.
    """
    counted = valid_rows(training).groupBy("origin", "sample_id", "temperature").count()
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    key = F.concat_ws(":", F.col("origin"), F.col("sample_id").cast("string"), F.col("copy").cast("string"))
    return copies.select(key.alias("row_key"), "sample_id", "origin", "temperature")


def keyed_readings(latest: DataFrame, *others: str) -> DataFrame:
    """Resolved readings with a finite temperature, keyed by the winning write's ``ingest_seq``; ``others`` are kept."""
    return valid_rows(latest).select(*others, F.col("ingest_seq").cast("string").alias("row_key"), "temperature")
