"""Collector expansion and change capture on small hand-built inputs."""

import datetime as dt
import json

from sensorflow.operators import cdc
from sensorflow.operators.collect import expand_message
from sensorflow.sources.tables import read_table


def test_expand_and_route(spark):
    # Bodies made up for the test.
    bodies = [
        (1, '{"topic":"a","x":1}'),
        (2, '{"message":"{\\"topic\\":\\"a\\",\\"x\\":1}"}'),
        (3, '{"topic":"a","message":"{\\"topic\\":\\"b\\"}"}'),
        (4, '{"topic":"a","message":"oops"}'),
        (5, '{"x":1}'),
        (6, '{"topic":"a/b"}'),
        (7, "[1,2]"),
        (8, None),
        (9, '{"topic":"a","message":{"nested":true},"tags":["t"]}'),
        (10, '{"topic":".."}'),
    ]
    df = spark.createDataFrame(bodies, "post_id long, body string")
    rows = {r.post_id: r for r in expand_message(df).collect()}
    rec = {k: (json.loads(r.record_json) if r.record_json else None) for k, r in rows.items()}
    assert rows[1].topic == "a" and rec[1] == {"topic": "a", "x": 1}
    assert rows[2].topic == "a" and rec[2]["x"] == 1 and "message" in rec[2]
    assert rows[3].topic == "b"
    assert rows[4].topic == "a" and rec[4]["tags"] == ["_jsonparsefailure"] and rows[4].tagged
    assert rows[5].topic == "_unrouted" and rows[6].topic == "_unrouted" and rows[10].topic == "_unrouted"
    assert rows[7].topic == "_unrouted" and rows[7].record_json == "[1,2]"
    assert rows[8].topic == "_unrouted" and rows[8].record_json is None
    assert rec[9]["tags"] == ["t", "_jsonparsefailure"] and not rows[9].expanded


def _ts(h):
    return dt.datetime(2026, 5, 1, h, 0, 0)


def _env(op, before=None, after=None, db="scada_db", table="gateway_metadata"):
    env = {"op": op, "source": {"db": db, "table": table}, "ts_ms": 1}
    if before is not None:
        env["before"] = before
    if after is not None:
        env["after"] = after
    return json.dumps(env)


def _img(gid, status, level=1.0):
    return {"gateway_id": gid, "site_code": "S", "status": status, "level": level, "firmware": None, "note": None,
            "updated_at": 1777593600000}


def _inputs(spark):
    snap = spark.createDataFrame(
        [(1, "S", "ONLINE", 1.0, None, None, _ts(0)), (2, "S", "ONLINE", 2.0, None, None, _ts(0)),
         (3, "S", "OFFLINE", 3.0, None, None, _ts(0))],
        "gateway_id long, site_code string, status string, level double, firmware string, note string, updated_at timestamp",
    )
    # Change log made up for the test: update, delete with tombstone, re-create,
    # another table, an unknown op, a non-object, and a replayed row.
    changes = [
        (10, _ts(1), '{"gateway_id":1}', _env("u", _img(1, "ONLINE"), _img(1, "OFFLINE"))),
        (11, _ts(2), '{"gateway_id":2}', _env("d", _img(2, "ONLINE"))),
        (12, _ts(2), '{"gateway_id":2}', None),
        (13, _ts(3), '{"gateway_id":2}', _env("c", None, _img(2, "MAINTENANCE"))),
        (14, _ts(3), '{"id":9}', _env("u", None, {"id": 9}, table="alarm_rules")),
        (15, _ts(4), '{"gateway_id":1}', _env("x", None, _img(1, "ONLINE"))),
        (16, _ts(4), None, "42"),
        (17, _ts(5), '{"gateway_id":1}', _env("u", 5, _img(1, "ONLINE", 9.0))),
        (17, _ts(5), '{"gateway_id":1}', _env("u", 5, _img(1, "ONLINE", 9.0))),
        (18, _ts(6), '{"gateway_id":3}', _env("d", None)),
    ]
    log = spark.createDataFrame(changes, "change_seq long, captured_at timestamp, record_key string, envelope string")
    return snap, log


def test_events_dead_letters_state_and_history(spark):
    snap, log = _inputs(spark)
    events = {(r.change_seq, r.gateway_id): r for r in cdc.change_events(snap, log).collect()}
    assert set(k[0] for k in events) == {None, 10, 11, 13, 17, 18}
    assert events[(11, 2)].operation == "DELETE" and events[(11, 2)].after_json is None
    assert events[(17, 1)].before_json is None and json.loads(events[(17, 1)].event_json) == {
        "operation": "UPDATE", "after": _img(1, "ONLINE", 9.0)}
    assert json.loads(events[(None, 1)].after_json)["firmware"] is None

    dead = {r.change_seq: r.reason for r in cdc.dead_letters(log).collect()}
    assert dead == {15: "unknown_op", 16: "not_object"}

    state = {r.gateway_id: r for r in cdc.current_state(snap, log).collect()}
    assert set(state) == {1, 2}
    assert state[1].level == 9.0 and state[1].last_change_seq == 17
    assert state[2].status == "MAINTENANCE" and state[2].last_change_seq == 13

    hist = sorted((r.gateway_id, r.version, r.valid_to, r.change_seq) for r in cdc.state_history(snap, log).collect())
    assert hist == [
        (1, 1, _ts(1), None), (1, 2, _ts(5), 10), (1, 3, None, 17),
        (2, 1, _ts(2), None), (2, 2, None, 13),
        (3, 1, _ts(6), None),
    ]


def test_truncate_removes_everything_before_it(spark):
    snap, log = _inputs(spark)
    trunc = spark.createDataFrame(
        [(20, _ts(4), None, _env("t")), (30, _ts(7), '{"gateway_id":5}', _env("c", None, _img(5, "ONLINE")))],
        "change_seq long, captured_at timestamp, record_key string, envelope string",
    )
    log2 = log.unionByName(trunc)
    state = {r.gateway_id for r in cdc.current_state(snap, log2).collect()}
    assert state == {5}
    hist = {(r.gateway_id, r.version): r.valid_to for r in cdc.state_history(snap, log2).collect()}
    assert hist[(2, 2)] == _ts(4)
    assert hist[(5, 1)] is None


def test_an_envelope_is_parsed_once(spark, small_dir):
    log = read_table(spark, small_dir, "change_log")
    for found in (cdc.row_events(log), cdc.compared_images(log), cdc.valid_changes(log).select("operation")):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson(envelope") == 1
