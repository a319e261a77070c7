"""Reports on delays and readings, compared with plain loops over a made-up topic log."""

import datetime as dt
import json
import math
import random
import statistics
from collections import Counter, defaultdict, namedtuple

import pytest

from sensorflow.plans import delays, readings
from sensorflow.session import new_run_dir

SCHEMA = "topic string, topic_partition int, record_offset bigint, broker_ts timestamp, msg_key string, payload string"
START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
HOUR = 3_600_000
DELAYS = [-5000, 0, 10_000, 10_001, 60_000, 700_000, 4_000_000, 90_000_000]

Record = namedtuple("Record", "topic part offset now parsed event timed device temperature humidity")


def ms(ts):
    return None if ts is None else round(ts.timestamp() * 1000)


@pytest.fixture(scope="module")
def log(spark):
    """A folder with a made-up log of 600 records, 40 of them twice, and what each record says."""
    rng = random.Random(11)
    rows, records = [], []
    for offset in range(600):
        topic, part = rng.choice("ab"), rng.randrange(2)
        arrival = START + dt.timedelta(milliseconds=rng.randrange(3 * 24 * HOUR))
        now = ms(arrival)
        event = now - rng.choice(DELAYS)
        device = rng.choices(["d1", "d2", "d3", " d1", 7, None], [40, 20, 20, 5, 5, 10])[0]
        temperature = 95.0 if offset == 300 else rng.choice([20.5, 21, 22.25, -10.5, None, "21"])
        humidity = rng.choice([0, 55.5, 100.5, None])
        written = rng.choice([event, event, str(event), "soon", None])
        payload = {"deviceId": device, "temperature": temperature, "humidity": humidity, "timestamp": written}
        text, parsed, timed = json.dumps(payload), True, written not in ("soon", None)
        if offset % 50 == 7:
            text, parsed, timed, device, temperature, humidity = "{broken", False, False, None, None, None
        rows.append((topic, part, offset, arrival, None, text))
        number = [float(v) if isinstance(v, (int, float)) else None for v in (temperature, humidity)]
        records.append(Record(topic, part, offset, now, parsed, event if timed else now, timed, device if isinstance(device, str) else None, *number))
    path = new_run_dir(spark, "made-up-log")
    spark.createDataFrame(rows + rows[:40], SCHEMA).write.parquet(f"{path}/topic_log.parquet")
    return path, records


def groups(records, key):
    found = defaultdict(list)
    for r in records:
        found[key(r)].append(r)
    return found


def late(records):
    return sum(r.now - r.event > 10_000 for r in records)


def day(r):
    return dt.datetime.fromtimestamp(r.now / 1000, dt.timezone.utc).date()


def test_delay_rate_by_topic_and_hour(spark, log):
    path, records = log
    got = {(r.topic, ms(r.hour_start)): (r.records, r.delayed, r.no_time, r.unparsed) for r in delays.delay_rate_by_topic_hour(spark, path).collect()}
    assert got == {
        k: (len(g), late(g), sum(not r.timed for r in g), sum(not r.parsed for r in g))
        for k, g in groups(records, lambda r: (r.topic, r.now - r.now % HOUR)).items()
    }


def test_device_delays_and_clock_skew(spark, log):
    path, records = log
    by_device = groups([r for r in records if r.device], lambda r: r.device)
    skew = {r.device_id: (r.timed, r.median_ms) for r in delays.device_clock_skew(spark, path).collect()}
    summary = {r.device_id: r for r in delays.device_delay_summary(spark, path).collect()}
    assert summary.keys() == skew.keys() == by_device.keys()
    for device, g in by_device.items():
        timed, row = sorted(r.now - r.event for r in g if r.timed), summary[device]
        assert skew[device] == (len(timed), timed[math.ceil(len(timed) / 2) - 1])
        assert (row.records, row.delayed, row.timed, row.max_delay_ms) == (len(g), late(g), len(timed), timed[-1])
        assert row.mean_delay_ms == pytest.approx(statistics.mean(timed))
        assert (ms(row.first_arrival), ms(row.last_arrival)) == (min(r.now for r in g), max(r.now for r in g))


def test_devices_by_day(spark, log):
    path, records = log
    known = [r for r in records if r.device]
    expected, seen, counts = [], set(), []
    for d, g in sorted(groups(known, day).items()):
        devices = groups(g, lambda r: r.device)
        order = sorted((-late(rs), name, len(rs)) for name, rs in devices.items() if late(rs))
        expected += [(d, place, name, -n, total) for place, (n, name, total) in enumerate(order[:2], 1)]
        counts.append((d, len(devices.keys() - seen), len(devices)))
        seen |= devices.keys()
    assert sorted(map(tuple, delays.top_delayed_devices_per_day(spark, path, k=2).collect())) == expected
    assert sorted(map(tuple, delays.new_devices_per_day(spark, path).collect())) == counts


def test_delay_bands_and_clocks_ahead(spark, log):
    path, records = log
    names = ["ahead", "to_10s", "to_10s", "to_1m", "to_1m", "to_1h", "to_1d", "over_1d"]
    band = dict(zip(DELAYS, names))
    expected = Counter((r.topic, band[r.now - r.event] if r.timed else "no_time") for r in records)
    assert {(r.topic, r.band): r.records for r in delays.late_arrival_histogram(spark, path).collect()} == expected
    ahead = {(r.record_offset, r.device_id, r.ahead_ms) for r in delays.future_timestamp_readings(spark, path).collect()}
    assert ahead == {(r.offset, r.device, 5000) for r in records if r.event > r.now}


def test_latest_reading_of_each_device(spark, log):
    path, records = log
    got = {r.device_id: (r.event_ms, r.temperature, r.humidity, r.record_offset) for r in readings.device_latest_reading(spark, path).collect()}
    last = {d: max(g, key=lambda r: (r.event, r.now, r.topic, r.part, r.offset)) for d, g in groups([r for r in records if r.device and r.timed], lambda r: r.device).items()}
    assert got == {d: (r.event, r.temperature, r.humidity, r.offset) for d, r in last.items()}

    # The same table comes from two batches, later records first, also when the second comes again.
    columns = ["device_id", "event_ms", "temperature", "humidity", "broker_ts"]
    rows, table = readings.timed_readings(spark, path, columns), new_run_dir(spark, "latest-readings")
    readings.merge_latest_readings(rows.where("record_offset >= 300"), table)
    for _ in range(2):
        merged = readings.merge_latest_readings(rows.where("record_offset < 300"), table).collect()
        assert {r.device_id: (r.event_ms, r.temperature, r.humidity, r.record_offset) for r in merged} == got


def test_values_out_of_range_and_outliers(spark, log):
    path, records = log
    found = {(r.record_offset, r.field, r.reading) for r in readings.sensor_range_violations(spark, path).collect()}
    hot = {(r.offset, "temperature", r.temperature) for r in records if r.temperature is not None and not -10 <= r.temperature <= 40}
    wet = {(r.offset, "humidity", r.humidity) for r in records if r.humidity is not None and not 0 <= r.humidity <= 100}
    assert hot and wet and found == hot | wet

    expected = {}
    for g in groups([r for r in records if r.device and r.temperature is not None], lambda r: r.device).values():
        mean, spread = statistics.mean(r.temperature for r in g), statistics.pstdev(r.temperature for r in g)
        expected |= {r.offset: (r.temperature - mean) / spread for r in g if abs(r.temperature - mean) > 2 * spread}
    assert {r.record_offset: r.zscore for r in readings.temperature_zscore_outliers(spark, path, limit=2.0).collect()} == pytest.approx(expected)
    assert expected


def test_sliding_averages_and_busiest_devices(spark, log):
    path, records = log
    windows = defaultdict(list)
    for r in records:
        if r.timed:
            newest = r.event - r.event % 300_000
            for start in (newest, newest - 300_000, newest - 600_000):
                windows[r.topic, start].append(r.temperature)
    got = {(r.topic, ms(r.window_start)): r for r in readings.sliding_topic_averages(spark, path).collect()}
    assert got.keys() == windows.keys()
    for key, values in windows.items():
        known = [v for v in values if v is not None]
        assert (got[key].readings, got[key].with_temperature) == (len(values), len(known))
        assert got[key].avg_temperature == (pytest.approx(statistics.mean(known)) if known else None)

    counts = Counter(r.device for r in records if r.device)
    busy = {r.device_id: r.records_est for r in readings.busiest_devices_approx(spark, path, share=0.2).collect()}
    assert busy == {d: n for d, n in counts.items() if n >= 0.2 * counts.total()} and len(busy) < len(counts)
