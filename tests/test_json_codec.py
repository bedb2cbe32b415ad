import math

import pytest
from pyspark.sql import functions as F

from thermograph.functions.json_codec import decode_reading, encode_reading
from thermograph.operators import messages
from thermograph.schema import MESSAGE_SCHEMA

# Payloads made up for the test: well-formed, reordered, partial and broken readings.
CASES = [
    ('{"sensor_id":"a","temperature":25.5,"timestamp":1700000000.25}', ("a", 25.5, 1700000000.25)),
    ('{"sensor_id":"a","temperature":25,"timestamp":1700000001}', ("a", 25.0, 1700000001.0)),
    ('{"sensor_id":"a","temperature":25.5,"timestamp":1700000002,"unit":"C"}', ("a", 25.5, 1700000002.0)),
    ('{"sensor_id":"a","timestamp":1700000003}', ("a", None, 1700000003.0)),
    ('{"sensor_id":"a","temperature":"hot","timestamp":1700000004}', ("a", None, 1700000004.0)),
    ('{"sensor_id":"a","temperature":"25.5","timestamp":1700000005}', ("a", None, 1700000005.0)),
    ('{"sensor_id":"a","temperature":NaN,"timestamp":1700000006}', ("a", math.nan, 1700000006.0)),
    ('{"sensor_id":7,"temperature":25.5,"timestamp":1700000007}', ("7", 25.5, 1700000007.0)),
    ('{"temperature":25.5,"timestamp":1700000008}', (None, 25.5, 1700000008.0)),
    ('{"Sensor_ID":"a","temperature":25.5,"timestamp":1700000009}', (None, 25.5, 1700000009.0)),
    ('{"sensor_id":"a","temperature":25.5}', ("a", 25.5, None)),
    ('{"sensor_id":"a","temperature":25.5', (None, None, None)),
    ('[{"sensor_id":"a","temperature":25.5,"timestamp":1700000010}]', (None, None, None)),
    ("not json", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ('{"sensor_id":"a","temperature":"NaN","timestamp":"Infinity"}', ("a", None, None)),
    ('{"sensor_id":"a","temperature":-Infinity,"timestamp":1}', ("a", -math.inf, 1.0)),
    ('{"sensor_id":" s\\u00f6 ","temperature":1,"timestamp":2}', (" sö ", 1.0, 2.0)),
]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_cases(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, value binary").select("i", decode_reading(F.col("value")).alias("r"))
    got = {r["i"]: (r["r"]["sensor_id"], r["r"]["temperature"], r["r"]["timestamp"]) for r in df.collect()}
    for i, (_, want) in enumerate(CASES):
        assert all(same(a, b) for a, b in zip(got[i], want)), (CASES[i][0], got[i], want)


def test_encode_round_trip_is_exact(spark):
    # Odd values made up for the test: quotes, escapes, decomposed umlaut, non-finite numbers.
    values = [
        ("sensor_1", 25.123456789012345, 1738368011.914727),
        (' q"uote\\ ', -0.0, 5e-324),
        ("ö  ", math.nan, math.inf),
        ("x", -math.inf, 1.7e12),
        (None, None, None),
        ("", 1e308, -1e-7),
    ]
    df = spark.createDataFrame(values, "sensor_id string, temperature double, timestamp double")
    enc = df.select("*", encode_reading(F.col("sensor_id"), F.col("temperature"), F.col("timestamp")).alias("value"))
    back = enc.select("sensor_id", "temperature", "timestamp", decode_reading(F.col("value")).alias("r")).collect()
    for r in back:
        for field in ["sensor_id", "temperature", "timestamp"]:
            a, b = r[field], r["r"][field]
            if isinstance(a, float) and b is not None:
                assert math.copysign(1, a) == math.copysign(1, b) or math.isnan(a)
            assert same(a, b), (field, a, b)
    for r in enc.collect():
        text = bytes(r["value"]).decode("utf-8")
        assert text.startswith("{") and '"temperature"' in text


@pytest.mark.parametrize("bad", [b"\x00\x00", b"{}", b"null", b"42"])
def test_decode_never_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "value binary").select(decode_reading(F.col("value")).alias("r"))
    r = df.first()["r"]
    assert r["timestamp"] is None



@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ("{'sensor_id': 'a', 'temperature': 1}", (None, None, None)),
        ('{"sensor_id": "a"} tail', (None, None, None)),
        ('{"sensor_id": "a"}{"sensor_id": "b"}', (None, None, None)),
        ('{"sensor_id": "a"}, {"sensor_id": "b"}', (None, None, None)),
        ('{"sensor_id": true, "temperature": 2}', (None, 2.0, None)),
        ('{"sensor_id": {"a": 1}, "timestamp": 3}', (None, None, 3.0)),
        ('{"sensor_id": 7, "temperature": "NaN", "timestamp": "ERR"}', ("7", None, None)),
        ('{"meta": {"temperature": "NaN"}, "temperature": Infinity}', (None, float("inf"), None)),
        ('{"sensor_id": "a", "temperature": 1}] junk', (None, None, None)),
        ('{"sensor_id": "a"}, {"temperature": "x"}] junk', (None, None, None)),
        ('{"sensor_id": "a", "temperature": +Infinity}', (None, None, None)),
        ('{"sensor_id": "a", "temperature": +1}', (None, None, None)),
        ('{"sensor_id": "a", "temperature": 01}', (None, None, None)),
        ('{"sensor_id": "a", "temperature": 1.}', (None, None, None)),
        ('{"sensor_id": "a", "note": ERR}', (None, None, None)),
        ('{7: 1, "sensor_id": "a"}', (None, None, None)),
        ('{"sensor_id": 1.50, "temperature": 1.50}', ("1.50", 1.5, None)),
        ('{"sensor_id": 1e3, "temperature": -1E-3, "timestamp" : 1e3 }', ("1e3", -0.001, 1000.0)),
        ('{"sensor_id": 123456789012345678901234567890, "timestamp": 0}', ("123456789012345678901234567890", None, 0.0)),
        ('{"note": "\\"sensor_id\\": 5, \\\\", "sensor_id": "7", "list": [1, {"a": [2.0]}, null, true]}', ("7", None, None)),
        ('{"sensor_id": "{\\"a\\": 1}", "temperature": "1.5", "timestamp": [1]}', ('{"a": 1}', None, None)),
        ('{"sensor_id": "true", "temperature": 1}', ("true", 1.0, None)),
        ('{"sensor_id": "[1]", "temperature": 1}', ("[1]", 1.0, None)),
        ('{"sensor_id": [1], "temperature": 1}', (None, 1.0, None)),
        ('{"sensor_id": false, "temperature": true, "timestamp": null}', (None, None, None)),
    ],
)
def test_only_one_whole_object_of_the_right_types_is_read(spark, payload, expected):
    """The payloads are deliberately corrupted."""
    row = spark.createDataFrame([(payload.encode(),)], "value binary").select(decode_reading(F.col("value")).alias("r")).first().r
    assert tuple(row) == expected


def test_long_payloads_and_broken_bytes(spark):
    """The payloads are deliberately corrupted or oversized."""
    note = "x 1, " * 40_000 + '\\" ' * 20_000
    payloads = [f'{{"note": "{note}", "sensor_id": 5, "list": [{"1, " * 50_000}2]}}'.encode(), b'{"sensor_id": "\xff"}', b"[" * 5000]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    found = {r.i: r.sensor_id for r in rows.select("i", decode_reading(F.col("value"))["sensor_id"].alias("sensor_id")).collect()}
    assert found == {0: "5", 1: None, 2: None}


def test_each_record_is_parsed_once_or_twice(spark):
    log = spark.createDataFrame([], MESSAGE_SCHEMA)
    for job in (messages.decode_messages, messages.quarantine_rejected_messages, messages.ingest_quality_summary):
        plan = job(log)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 2
