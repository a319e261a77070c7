"""Parsing, event time and delay rules, checked row by row and against a plain-Python version."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.records import extract_event_time, flag_delayed, parse_records
from sensorflow.plans import delays

NOW = 20000

# Payloads made up for the test: each pairs a payload with (parse_ok, event_ms, delayed) at now = 20000.
CASES = [
    ('{"timestamp":10000}', True, 10000, False),
    ('{"timestamp":9999}', True, 9999, True),
    ('{"timestamp":25000}', True, 25000, False),
    ('{"timestamp":"1000"}', True, 1000, True),
    ('{"timestamp":1000.9}', True, 1000, True),
    ('{"timestamp":1e3}', True, 1000, True),
    ('{"timestamp":"1000.9"}', True, NOW, False),
    ('{"timestamp":" 1000"}', True, NOW, False),
    ('{"timestamp":true}', True, NOW, False),
    ('{"timestamp":null}', True, NOW, False),
    ('{"timestamp":[1,2]}', True, NOW, False),
    ('{"timestamp":"2024-01-01T00:00:00Z"}', True, NOW, False),
    ("{}", True, NOW, False),
    ('{"Timestamp":1000}', True, NOW, False),
    ('{"timestamp":1,"timestamp":2}', True, 2, True),
    ('{"delayed":"x","a":{"y":null,"b":[1,"2"]},"s":"온도<"}', True, NOW, False),
    ('{"timestamp":1000', False, NOW, False),
    ('[{"timestamp":1000}]', False, NOW, False),
    ("42", False, NOW, False),
    ("null", False, NOW, False),
    ("", False, NOW, False),
    (None, False, NOW, False),
    ("{'timestamp':1000}", False, NOW, False),
    ("{timestamp:1000}", False, NOW, False),
    ('{"timestamp":1000} x', True, 1000, True),
    ('{"timestamp":[1000]}', True, NOW, False),
    ('{"timestamp":99999999999999999999}', True, NOW, False),
    ('{"timestamp":"-5"}', True, -5, True),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, payload string")
    out = flag_delayed(extract_event_time(parse_records(df), F.lit(NOW).cast("bigint")))
    got = {r.i: (r.parse_ok, r.event_ms, r.delayed) for r in out.collect()}
    for i, (payload, ok, ms, late) in enumerate(CASES):
        assert got[i] == (ok, ms, late), payload


JSON_WS = " \t\r\n"


def _object(text):
    """Plain-Python reading of the parse rule: one object, trailing text ignored, last key wins."""
    if text is None:
        return None
    stripped = text.lstrip(JSON_WS)
    if not stripped.startswith("{"):
        return None
    try:
        value, _ = json.JSONDecoder(parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))).raw_decode(stripped)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _event_ms(doc):
    if doc is None or "timestamp" not in doc:
        return None
    v = doc["timestamp"]
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        n = int(v)
    elif isinstance(v, str) and v and all(ch.isascii() and ch.isdigit() for ch in v.lstrip("+-")) and len(v.lstrip("+-")) == len(v) - (1 if v[:1] in "+-" else 0) and v.lstrip("+-"):
        n = int(v)
    else:
        return None
    return n if -(2**63) <= n < 2**63 else None


def _expected(path):
    import pyarrow.parquet as pq

    table = pq.read_table(path, columns=["topic", "topic_partition", "record_offset", "broker_ts", "payload"])
    out = {}
    for r in table.to_pylist():
        key = (r["topic"], r["topic_partition"], r["record_offset"])
        ts = r["broker_ts"]
        now = int(ts.timestamp() * 1000) if ts.microsecond % 1000 == 0 else (int(ts.timestamp() * 1_000_000) // 1000)
        doc = _object(r["payload"])
        ms = _event_ms(doc)
        event = ms if ms is not None else now
        device = doc.get("deviceId") if doc is not None and isinstance(doc.get("deviceId"), str) else None
        out[key] = (doc is not None, event, ms is not None, now - event, event < now - 10000, device)
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_flag_delayed_matches_plain_python(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    got = delays.flag_delayed_readings(spark, folder).collect()
    expected = _expected(os.path.join(folder, "topic_log.parquet"))
    assert len(got) == len(expected)
    for r in got:
        key = (r.topic, r.topic_partition, r.record_offset)
        assert (r.parse_ok, r.event_ms, r.event_from_payload, r.delay_ms, r.delayed, r.device_id) == expected[key], key


def test_alerts_and_quarantine_partition_records(spark, small_dir):
    records = delays.flag_delayed_readings(spark, small_dir)
    alerts = delays.delayed_reading_alerts(spark, small_dir)
    quarantine = delays.quarantine_unparseable_payloads(spark, small_dir)
    assert alerts.count() == records.where("delayed").count()
    assert alerts.where("delay_ms <= 10000").count() == 0
    assert quarantine.count() + records.where("parse_ok").count() == records.count()


def test_parse_is_single_and_narrow(spark, small_dir):
    from sensorflow.operators.records import flagged_records
    from sensorflow.sources.tables import read_table

    qe = flagged_records(read_table(spark, small_dir, "topic_log"))._jdf.queryExecution()
    physical = qe.executedPlan().toString()
    assert "Exchange" not in physical
    assert "PythonUDF" not in physical and "ArrowEvalPython" not in physical
    assert qe.optimizedPlan().toString().count("parseJson") == 1
