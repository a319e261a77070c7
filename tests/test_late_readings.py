"""Late and repeated records on small made-up topic logs: incidents, restated hours, series, re-sends, once-only delivery."""

import datetime as dt
import json

import pytest

from sensorflow.plans import delays, models, readings
from sensorflow.session import new_run_dir
from sensorflow.streaming.jobs import first_deliveries

SCHEMA = "topic string, topic_partition int, record_offset bigint, broker_ts timestamp, msg_key string, payload string"
START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def record(offset, arrival, event, temperature=None, device="d"):
    payload = {"deviceId": device, "timestamp": START_MS + event * 1000, "temperature": temperature, "humidity": 50.0}
    return ("t", 0, offset, at(arrival), None, json.dumps(payload))


@pytest.fixture
def folder(spark):
    def write(rows):
        path = new_run_dir(spark, "made-up-log")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/topic_log.parquet")
        return path

    return write


def seconds(ts):
    return None if ts is None else (ts.astimezone(dt.timezone.utc) - START).total_seconds()


def test_incidents_join_consecutive_delayed_records(spark, folder):
    day = 86_400
    late = [record(1, 100, 80), record(2, 200, 100), record(4, day + 5, 0), record(5, 2 * day, 0)]
    path = folder([record(0, 50, 50), *late, late[0], record(3, 300, 299), record(6, 10, 10, device="on time")])
    got = sorted(delays.delay_incidents(spark, path).collect(), key=lambda r: r.incident)
    found = [(r.device_id, r.incident, *map(seconds, (r.started_at, r.last_delayed_at, r.recovered_at)), r.readings, r.max_delay_ms) for r in got]
    assert found == [("d", 1, 100, 200, 300, 2, 100_000), ("d", 2, day + 5, 2 * day, None, 2, 2 * day * 1000)]


def test_restated_hours_compare_first_and_final_figures(spark, folder):
    rows = [record(0, 10, 10, 1.0), record(1, 3605, 20, 2.0), record(2, 3606, 30, 6.0), record(3, 4000, 4000, 9.0)]
    (row,) = readings.hours_restated_by_late_readings(spark, folder(rows)).collect()
    assert (row.event_hour, row.first_readings, row.final_readings) == (START_MS // 3_600_000, 2, 3)
    assert (row.first_avg_temperature, row.final_avg_temperature, seconds(row.last_arrival)) == (1.5, 3.0, 3606)


def test_series_carries_the_last_known_value_forward(spark, folder):
    rows = [record(0, 0, -5000, 1.0), record(1, 0, 900, 2.0), record(2, 0, 1801, 3.0), record(3, 0, 2000, None), record(4, 0, 10**8, 7.0)]
    series = readings.device_quarter_hour_series(spark, folder(rows)).orderBy("instant").collect()
    assert len(series) == 1344 and seconds(series[-1].instant) == 1343 * 900
    assert [r.temperature for r in series[:5]] == [1.0, 2.0, 2.0, 3.0, 3.0]
    assert series[3].humidity_ms == START_MS + 2_000_000 and series[-1].temperature == 3.0


def test_only_true_resends_are_dropped(spark):
    def sent(offset, arrival, payload):
        return ("t", 0, offset, at(arrival), None, payload)

    # A device clock in the year 2100 must not push the others out.
    rows = [sent(0, 0, "a"), sent(1, 5, "a"), sent(2, 700, "a"), sent(3, 6, None), sent(4, 7, None), sent(5, 8, '{"timestamp":4102444800000}')]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = first_deliveries(df, None, 600_000)
    assert sorted(r.record_offset for r in kept.collect()) == [0, 2, 3, 4, 5]


def test_every_reading_gets_a_cluster(spark, folder):
    rows = [record(i, i, i, 10.0 + 20 * (i % 2)) for i in range(8)]
    rows.append(("out of range", 0, 0, at(0), None, '{"temperature": 900, "humidity": 50}'))
    got = {(r.topic, r.record_offset): r for r in models.sensor_state_clusters(spark, folder(rows), k=2).collect()}
    assert len(got) == 9 and got["out of range", 0].center_temperature == 900
    assert all(got["t", i].center_temperature == 10.0 + 20 * (i % 2) for i in range(8))


def test_no_function_is_interpreted_for_each_reading_and_centre(spark, small_dir):
    labelled = models.sensor_state_clusters(spark, small_dir, rounds=1)
    assert "lambda" not in labelled._jdf.queryExecution().optimizedPlan().toString()
