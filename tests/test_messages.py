"""Decoding and log summaries against a plain-Python reading of the same log."""

import json
import math

import pytest

from thermograph.operators import messages as msg
from thermograph.sources.message_log import SchemaMismatch, check_message_schema, read_log


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def python_decode(value):
    if value is None:
        return (None, None, None)
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    sid = obj.get("sensor_id")
    if isinstance(sid, bool) or isinstance(sid, (dict, list)):
        sid = None
    elif isinstance(sid, (int, float)):
        sid = str(sid)
    return (sid, _num(obj.get("temperature")), _num(obj.get("timestamp")))


def key(t):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    return read_log(spark, f"{data_root}/{request.param}/reading_messages.parquet")


def test_decode_matches_python(log):
    raw = {(r["partition"], r["offset"]): r["value"] for r in log.select("partition", "offset", "value").collect()}
    got = {(r["partition"], r["offset"]): (r["sensor_id"], r["temperature"], r["timestamp"]) for r in msg.decode_messages(log).collect()}
    assert set(got) == set(raw)
    bad = [(k, got[k], python_decode(v)) for k, v in raw.items() if key(got[k]) != key(python_decode(v))]
    assert not bad, bad[:5]


def test_quality_summary_matches_python(log):
    rows = log.select("partition", "offset", "value").collect()
    records = {(r["partition"], r["offset"]): python_decode(r["value"]) for r in rows}

    def ok(d):
        return d[0] is not None and d[2] is not None and math.isfinite(d[2])

    accepted = [d for d in records.values() if ok(d)]
    want = {
        "rows": len(rows),
        "records": len(records),
        "accepted": len(accepted),
        "rejected": len(records) - len(accepted),
        "null_temperature": sum(d[1] is None for d in accepted),
        "nonfinite_temperature": sum(d[1] is not None and not math.isfinite(d[1]) for d in accepted),
    }
    assert msg.ingest_quality_summary(log).first().asDict() == want
    rejects = msg.quarantine_rejected_messages(log).collect()
    assert len(rejects) == want["rejected"]
    for r in rejects:
        d = records[(r["partition"], r["offset"])]
        assert r["reason"] == ("no_sensor_id" if d[0] is None else "bad_timestamp")


def test_schema_mismatch_is_an_error(spark, log):
    with pytest.raises(SchemaMismatch):
        check_message_schema(log.withColumn("offset", log["offset"].cast("int")))
    with pytest.raises(SchemaMismatch):
        check_message_schema(log.drop("key"))
