"""Saved dashboard requests: validation, and answering all of them in one distributed job.

A request asks for readings at or after a cutoff time, within a temperature interval, in
some sensor groups and with some labels. Pairing each request with the readings of its
window would cost requests x readings, so the exact answers come from blocks of temperature
ranks and running counts over time instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import MAX_EPOCH_SECONDS, epoch_to_utc_time, timestamp_to_epoch
from thermograph.operators.filters import ABOVE_LIMIT, ALL_SENSORS, ANOMALY_FILTERS, BELOW_LIMIT, TEMP_FILTERS, TIME_RANGES
from thermograph.operators.ordering import with_position
from thermograph.operators.running import running_total
from thermograph.session import checkpoint_root, shuffle_tasks

BLOCK_BITS = 4  # blocks of 16**level temperature ranks
ROWS_PER_TASK = 1_000_000
# Group keys: one per sensor, plus one for requests over every sensor; the prefixes keep a
# sensor id from ever equalling the all-sensors key.
ALL_GROUP = "all"


def _sensor_group(sensor_id: Column) -> Column:
    return F.concat(F.lit("s:"), sensor_id)


def _member(c: Column, allowed) -> Column:
    values = [v for v in allowed if v is not None]
    test = c.isin(values)
    return (c.isNull() | test) if None in allowed else (c.isNotNull() & test)


def request_problem() -> Column:
    """The first option of a request that is not one of the allowed values; null if none."""
    return (
        F.when(~_member(F.col("time_range"), list(TIME_RANGES)), F.lit("time_range"))
        .when(~_member(F.col("temp_filter"), TEMP_FILTERS), F.lit("temp_filter"))
        .when(~_member(F.col("anomaly_filter"), ANOMALY_FILTERS), F.lit("anomaly_filter"))
    )


def validate_view_requests(requests: DataFrame) -> DataFrame:
    """Per request: whether it is valid, and the first failing option."""
    problem = request_problem()
    return requests.select("request_id", problem.isNull().alias("valid"), problem.alias("problem"))


def _span_seconds() -> Column:
    expr = F.lit(None).cast("double")
    for name, span in TIME_RANGES.items():
        if span is not None:
            expr = F.when(F.col("time_range") == name, F.lit(float(span))).otherwise(expr)
    return expr


def _label_choices() -> Column:
    af = F.col("anomaly_filter")
    return (
        F.when(af == "anomalies_only", F.array(F.lit(True)))
        .when(af == "normal_only", F.array(F.lit(False)))
        .otherwise(F.array(F.lit(True), F.lit(False)))
    )


def _interval(tf: Column, lo: Column, hi: Column) -> list[Column]:
    """Temperature interval of a request: ``whole`` (no filter), or bounds with open ends."""
    no_filter = tf.isNull() | ((tf == "custom_range") & (lo.isNull() | hi.isNull()))
    inf = F.lit(float("inf"))
    low = F.when(tf == "above_30", F.lit(ABOVE_LIMIT)).when(tf == "below_20", -inf).otherwise(lo)
    high = F.when(tf == "above_30", inf).when(tf == "below_20", F.lit(BELOW_LIMIT)).otherwise(hi)
    return [
        no_filter.alias("whole"),
        low.cast("double").alias("lo"),
        (tf == "above_30").alias("lo_open"),
        high.cast("double").alias("hi"),
        (tf == "below_20").alias("hi_open"),
    ]


def _run(level: int, start: Column, stop: Column) -> Column:
    # Blocks start .. stop - 1 of one level, as (level, node) structs; empty when stop <= start.
    one = F.struct(F.lit(level).alias("level"), F.lit(0).cast("long").alias("node"))
    seq = F.sequence(start, stop - F.lit(1))
    return F.when(stop > start, F.transform(seq, lambda k: F.struct(F.lit(level).alias("level"), k.alias("node")))).otherwise(
        F.array_remove(F.array(one), one)
    )


def block_split(a: Column, b: Column, levels: int) -> Column:
    """The aligned blocks covering ranks [a, b): blocks of 16**level ranks that lie inside
    the range while their parent block does not (the top level takes every inside block).

    At most 15 blocks per side and level, so at most 30 * levels in all.
    """
    parts = []
    for level in range(levels):
        size = 1 << (BLOCK_BITS * level)
        k_lo = F.ceil(a / F.lit(size))
        k_hi = F.floor(b / F.lit(size))
        if level == levels - 1:
            parts.append(_run(level, k_lo, k_hi))
            continue
        p_lo = F.ceil(a / F.lit(size << BLOCK_BITS))
        p_hi = F.floor(b / F.lit(size << BLOCK_BITS))
        nested = p_lo < p_hi
        left = _run(level, k_lo, F.least(p_lo * F.lit(1 << BLOCK_BITS), k_hi))
        right = _run(level, F.greatest(p_hi * F.lit(1 << BLOCK_BITS), k_lo), k_hi)
        parts.append(F.when(nested, F.concat(left, right)).otherwise(_run(level, k_lo, k_hi)))
    return F.concat(*parts)


def _answer_by_blocks(checked: DataFrame, current: DataFrame) -> DataFrame:
    """Per-request aggregates without pairing any request with the readings it covers.

    Each request splits into atoms
    (one sensor group and one label value); readings are ranked by temperature inside each
    group, so a temperature filter is a contiguous rank interval, found with a running
    count. The interval splits into aligned blocks of a base-16 hierarchy over ranks, and
    for each block the readings at or after the cutoff (their number, and the earliest and
    latest valid time) follow from running counts over the block's readings in time order.
    Work is ``O(readings * levels + atoms * blocks)``, with ``levels = log16(group size)``.
    """
    now = timestamp_to_epoch(F.col("requested_at"))
    listed = F.array_distinct(F.filter(F.col("sensor_ids"), lambda x: x.isNotNull()))
    every = F.col("sensor_ids").isNull() | (F.size(F.col("sensor_ids")) == 0) | F.array_contains(F.col("sensor_ids"), ALL_SENSORS)
    atoms = (
        checked.filter(F.col("valid"))
        .select(
            "request_id",
            (now - _span_seconds()).alias("cutoff"),
            F.explode(F.when(every, F.array(F.lit(ALL_GROUP))).otherwise(F.transform(listed, _sensor_group))).alias("g"),
            _label_choices().alias("labels"),
            *_interval(F.col("temp_filter"), F.col("temp_min"), F.col("temp_max")),
        )
        .withColumn("a", F.explode("labels"))
        .drop("labels")
    )

    t = F.col("temperature")
    rows = current.select(
        F.explode(F.array(_sensor_group(F.col("sensor_id")), F.lit(ALL_GROUP))).alias("g"),
        F.col("is_anomaly").alias("a"),
        "sensor_id",
        F.col("timestamp").alias("ts"),
        t.alias("t"),
        F.when(t.isNull(), 2).when(F.isnan(t), 1).otherwise(0).alias("tclass"),
    )
    ranked = with_position(
        rows, ["g", "a"], [F.col("tclass").asc(), F.col("t").asc(), F.col("sensor_id").asc(), F.col("ts").asc()],
        ["g", "a", "ts", "t", "tclass"], name="rho",
    )
    sizes = ranked.groupBy("g", "a").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    levels = max(1, math.ceil(math.log(largest + 1, 1 << BLOCK_BITS) + 1e-9))

    # Temperature bounds to ranks: readings with a number sort by value; a probe for
    # "t < x" sorts before readings equal to x, one for "t <= x" after them.
    bound_cols = ["g", "a", "v", "ko", "w", "request_id", "side"]
    numeric = ranked.filter(F.col("tclass") == 0).select(
        "g", "a", F.col("t").alias("v"), F.lit(1).alias("ko"), F.lit(1).alias("w"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("side"),
    )
    bounded = atoms.filter(~F.col("whole"))
    lo_probe = bounded.select("g", "a", F.col("lo").alias("v"), F.when(F.col("lo_open"), 2).otherwise(0).alias("ko"), F.lit(0).alias("w"), "request_id", F.lit("c_lo").alias("side"))
    hi_probe = bounded.select("g", "a", F.col("hi").alias("v"), F.when(F.col("hi_open"), 0).otherwise(2).alias("ko"), F.lit(0).alias("w"), "request_id", F.lit("c_hi").alias("side"))
    counted = running_total(numeric.unionByName(lo_probe).unionByName(hi_probe).select(*bound_cols), ["g", "a"], [F.col("v").asc(), F.col("ko").asc()], "w", "below")
    bounds = counted.filter(F.col("w") == 0).groupBy("request_id", "g", "a").pivot("side", ["c_lo", "c_hi"]).agg(F.first("below"))
    ranges = (
        atoms.join(sizes, ["g", "a"])
        .join(bounds, ["request_id", "g", "a"], "left")
        .select(
            "request_id", "g", "a", "cutoff",
            F.when(F.col("whole"), F.lit(0)).otherwise(F.col("c_lo")).cast("long").alias("r0"),
            F.when(F.col("whole"), F.col("n")).otherwise(F.col("c_hi")).cast("long").alias("r1"),
        )
        .filter(F.col("r0") < F.col("r1"))
    )
    atom_blocks = ranges.select(
        "request_id", "g", "a", "cutoff", F.explode(block_split(F.col("r0"), F.col("r1"), levels)).alias("b")
    ).select("request_id", "g", "a", "cutoff", "b.level", "b.node")
    single = atom_blocks.filter(F.col("level") == 0)
    atom_blocks = atom_blocks.filter(F.col("level") > 0)

    # Readings by block, in time order; probes find how many come before the cutoff and
    # which one is the first with a valid time at or after it.
    node_cols = ["g", "a", "level", "node"]
    entries = ranked.select("g", "a", "ts", F.explode(F.sequence(F.lit(1), F.lit(max(1, levels - 1)))).alias("level"), "rho").filter(F.col("level") < levels).select(
        "g", "a", "level", F.expr(f"shiftright(rho - 1, level * {BLOCK_BITS})").alias("node"), "ts"
    )
    valid_ts = F.when(F.abs(F.col("ts")) <= F.lit(MAX_EPOCH_SECONDS), F.col("ts"))
    stats = entries.groupBy(*node_cols).agg(F.count(F.lit(1)).alias("size"), F.max(valid_ts).alias("vmax"))
    low_x = F.coalesce(F.col("cutoff"), F.lit(float("-inf")))
    probes = atom_blocks.select(*node_cols, "request_id", F.lit("c").alias("tag"), low_x.alias("x")).unionByName(
        atom_blocks.select(*node_cols, "request_id", F.lit("m").alias("tag"), F.greatest(low_x, F.lit(-float(MAX_EPOCH_SECONDS))).alias("x"))
    )
    timeline = entries.select(*node_cols, F.col("ts").alias("x"), F.lit(1).alias("ko"), F.lit(1).alias("w"), F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("tag")).unionByName(
        probes.select(*node_cols, "x", F.lit(0).alias("ko"), F.lit(0).alias("w"), "request_id", "tag")
    )
    placed = running_total(timeline, node_cols, [F.col("x").asc(), F.col("ko").asc()], "w", "before").checkpoint(eager=True)
    positions = placed.filter(F.col("w") == 1).select(*node_cols, F.col("before").alias("pos"), F.col("x").alias("next_ts"))
    cut = placed.filter(F.col("tag") == "c").select(*node_cols, "request_id", F.col("before").alias("n_before"))
    first = placed.filter(F.col("tag") == "m").select(*node_cols, "request_id", (F.col("before") + 1).alias("pos"))
    firsts = first.join(positions, [*node_cols, "pos"], "left").select(*node_cols, "request_id", F.when(F.abs(F.col("next_ts")) <= F.lit(MAX_EPOCH_SECONDS), F.col("next_ts")).alias("min_ts"))
    per_block = (
        atom_blocks.join(cut, [*node_cols, "request_id"])
        .join(firsts, [*node_cols, "request_id"])
        .join(stats, node_cols)
        .select(
            "request_id", "a",
            (F.col("size") - F.col("n_before")).alias("count"),
            "min_ts",
            F.when(F.col("cutoff").isNull() | (F.col("vmax") >= F.col("cutoff")), F.col("vmax")).alias("max_ts"),
        )
    )
    # Single-rank blocks are one reading each: test it directly.
    one = single.join(ranked.select("g", "a", (F.col("rho") - 1).alias("node"), "ts"), ["g", "a", "node"])
    in_window = F.col("cutoff").isNull() | (F.col("ts") >= F.col("cutoff"))
    valid_one = F.when(in_window & (F.abs(F.col("ts")) <= F.lit(MAX_EPOCH_SECONDS)), F.col("ts"))
    per_single = one.select("request_id", "a", in_window.cast("long").alias("count"), valid_one.alias("min_ts"), valid_one.alias("max_ts"))
    per_block = per_block.unionByName(per_single)
    return per_block.groupBy("request_id").agg(
        F.sum("count").alias("rows"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.sum(F.when(F.col("a"), F.col("count")).otherwise(0)).alias("anomalies"),
    )


def answer_saved_views(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Summary per request: rows, first and last event time, anomalies; nulls when invalid."""
    # The resolved readings feed several passes: write them once instead of resolving them each time.
    checkpoint_root(current.sparkSession)
    current = current.select("sensor_id", "timestamp", "temperature", "is_anomaly").checkpoint(eager=True)
    checked = requests.withColumn("valid", request_problem().isNull())
    n, n_requests = current.count(), requests.count()
    levels = math.ceil(math.log(n + 2, 1 << BLOCK_BITS))
    # Each reading is in a block per level, twice; a request asks for at most 30 blocks per level, each with two probes.
    with shuffle_tasks(current.sparkSession, (2 * n + 60 * n_requests) * levels, ROWS_PER_TASK):
        per_request = _answer_by_blocks(checked, current).checkpoint(eager=True)
    out = checked.select("request_id", "valid").join(per_request, "request_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "request_id",
        "valid",
        F.when(F.col("valid"), F.coalesce(F.col("rows"), zero)).cast("long").alias("rows"),
        F.when(F.col("valid"), epoch_to_utc_time(F.col("min_ts"))).alias("first_time"),
        F.when(F.col("valid"), epoch_to_utc_time(F.col("max_ts"))).alias("last_time"),
        F.when(F.col("valid"), F.coalesce(F.col("anomalies"), zero)).cast("long").alias("anomalies"),
    )
