"""Device clocks at both ends of the 64-bit range, final newlines, and text that CSV could alter."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorflow.functions.json import _DIGIT_STRING, _TOPIC_NAME
from sensorflow.plans import readings, topic_audit


def test_extreme_clocks_stop_no_job(spark, tmp_path):
    times = [-(2**63), -9223372036854775800, 0, 1777593600000, 5 * 10**15, 2**63 - 1]
    rows = [
        ("t.a", 0, i, dt.datetime(2026, 5, 1, 0, i), None, json.dumps({"deviceId": "d", "temperature": 1.5, "timestamp": t, "topic": "t.a"}))
        for i, t in enumerate(times)
    ]
    schema = "topic string, topic_partition int, record_offset long, broker_ts timestamp, msg_key string, payload string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "topic_log.parquet"))
    folder = str(tmp_path)
    assert readings.silent_devices(spark, folder).count() >= 3
    assert topic_audit.readings_behind_watermark(spark, folder).count() == 0
    for job in (readings.hourly_reading_rollup, readings.distinct_devices_per_topic_day, readings.device_activity_sessions):
        assert job(spark, folder).count() > 0


def test_final_newline_is_part_of_the_value(spark):
    row = spark.range(1).select(F.lit("12\n").rlike(_DIGIT_STRING), F.lit("a.b\n").rlike(_TOPIC_NAME), F.lit("12").rlike(_DIGIT_STRING)).first()
    assert tuple(row) == (False, False, True)
