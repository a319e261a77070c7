"""Alarm rules, lost changes, device names and calibration against plain loops over the same tables."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from sensorflow.operators.records import topic_records
from sensorflow.plans import alarms, devices, models

IMAGE = ("gateway_id", "site_code", "status", "level", "firmware", "note", "updated_at")
TABLES = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


def changes(spark, folder, table):
    """Valid changes of ``table`` in order: position, capture time in microseconds, envelope and record key."""
    rows = spark.read.parquet(f"{folder}/change_log.parquet").withColumn("us", F.unix_micros("captured_at")).collect()
    for r in sorted({r.change_seq: r for r in rows}.values(), key=lambda r: r.change_seq):
        try:
            env, _ = json.JSONDecoder().raw_decode((r.envelope or "").lstrip())
        except ValueError:
            continue
        source = env.get("source") if isinstance(env, dict) else None
        named = isinstance(source, dict) and (source.get("db"), source.get("table")) == ("scada_db", table)
        if named and env.get("op") in ("c", "u", "d", "r", "t"):
            images = [env.get(k) if isinstance(env.get(k), dict) else None for k in ("before", "after")]
            yield r.change_seq, r.us, env["op"], *images, r.record_key


def records(spark, folder, *fields):
    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    return topic_records(log, ["event_ms", "event_from_payload", *fields], fields=fields).collect()


@TABLES
def test_breaches_equal_a_plain_loop(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    held, current = [], {}
    for seq, us, op, before, after, _ in changes(spark, folder, "alarm_rules"):
        gone = list(current) if op == "t" else [(before or {}).get("rule_id")] if op == "d" else [after["rule_id"]] if after else []
        for rule in gone:
            if rule in current:
                held.append((*current.pop(rule), us))
        if op in "cur" and after:
            current[after["rule_id"]] = (seq, after["rule_id"], after["gateway_id"], after["threshold"], us)
    held += [(*version, None) for version in current.values()]
    expected = []
    for r in records(spark, folder, "device_id", "temperature", "gateway_id"):
        for seq, rule, gateway, threshold, start, end in held if r.temperature is not None else ():
            if gateway == r.gateway_id and start <= r.event_ms * 1000 and (end is None or r.event_ms * 1000 < end) and r.temperature > threshold:
                expected.append((r.topic, r.topic_partition, r.record_offset, seq, rule, gateway, r.device_id, r.event_ms, r.temperature, threshold))
    assert expected and rows_of(alarms.alarm_rule_breaches(spark, folder).collect()) == rows_of(expected)


def test_rules_change_removal_and_late_readings(spark, tmp_path):
    """Made-up rules: one is raised, then removed; another falls with a truncate; the limit itself is no breach."""
    start = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    source = {"db": "scada_db", "table": "alarm_rules"}

    def change(hour, op, **images):
        return hour, start + dt.timedelta(hours=hour), "{}", json.dumps({"op": op, "source": source, **images})

    def rule(number, threshold):
        return {"rule_id": number, "gateway_id": 7, "threshold": threshold}

    log = [change(0, "c", after=rule(1, 20)), change(30, "u", after=rule(1, 25.5)), change(60, "d", before=rule(1, 25.5)),
           change(61, "c", after=rule(2, 10)), change(90, "t"), change(91, "c", after=rule(3, 30)), change(92, "u", before=rule(3, 30))]
    spark.createDataFrame(log, "change_seq bigint, captured_at timestamp, record_key string, envelope string").write.parquet(f"{tmp_path}/change_log.parquet")
    at = {h: int((start + dt.timedelta(hours=h)).timestamp() * 1000) for h in (-1, 0, 29, 30, 60, 62, 90, 95, 5000)}
    readings = [("t", 0, i, json.dumps({"timestamp": ms, "temperature": t, "gatewayId": 7}), start)
                for i, (ms, t) in enumerate([(at[-1], 99), (at[0], 21), (at[29], 20), (at[30], 25.5), (at[30], 26), (at[60], 99), (at[62], 11), (at[90], 99), (at[95], 31), (at[5000], 31), (1 << 62, 31)])]
    schema = "topic string, topic_partition int, record_offset bigint, payload string, broker_ts timestamp"
    spark.createDataFrame(readings, schema).write.parquet(f"{tmp_path}/topic_log.parquet")
    found = alarms.alarm_rule_breaches(spark, str(tmp_path)).select("record_offset", "rule_id", "threshold").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 20), (4, 1, 25.5), (6, 2, 10), (8, 3, 30), (9, 3, 30), (10, 3, 30)]


@TABLES
def test_device_names_equal_a_plain_loop(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    log, found = spark.read.parquet(f"{folder}/topic_log.parquet"), {}
    times = {(r.topic, r.topic_partition, r.record_offset): r for r in records(spark, folder)}
    for key, payload in {(r.topic, r.topic_partition, r.record_offset): r.payload for r in log.collect()}.items():
        try:
            doc, _ = json.JSONDecoder().raw_decode((payload or "").lstrip(" \t\r\n"))
        except ValueError:
            continue
        spelling = doc.get("deviceId") if isinstance(doc, dict) else None
        if type(spelling) is int and abs(spelling) < 1 << 63:
            spelling = str(spelling)
        if not isinstance(spelling, str) or not spelling.strip(" "):
            continue
        name = "".join(c.lower() if "A" <= c <= "Z" else c for c in spelling.strip(" "))
        name = f"device{name}" if name.isascii() and name.isdigit() else name
        found.setdefault(name, []).append((spelling, times[key].event_ms if times[key].event_from_payload else None))
    expected = []
    for name, seen in found.items():
        timed = [ms for _, ms in seen if ms is not None]
        expected.append((name, sorted({s for s, _ in seen}), len(seen), min(timed, default=None), max(timed, default=None)))
    assert rows_of(devices.unify_device_names(spark, folder).collect()) == rows_of(expected)


@TABLES
def test_device_groups_equal_a_plain_search(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    near = defaultdict(set)
    for r in records(spark, folder, "device_id", "gateway_id"):
        if r.device_id is not None and r.gateway_id is not None:
            near[r.device_id].add(r.gateway_id)
            near[r.gateway_id].add(r.device_id)
    expected, left = [], set(near)
    while left:
        group, ahead = set(), [left.pop()]
        while ahead:
            group.add(node := ahead.pop())
            ahead += near[node] - group
        left -= group
        gateways = [n for n in group if isinstance(n, int)]
        expected += [(d, min(gateways), len(group) - len(gateways), len(gateways)) for d in group if isinstance(d, str)]
    assert expected and rows_of(models.device_gateway_groups(spark, folder).collect()) == rows_of(expected)
