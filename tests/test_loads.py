"""Once-only delivery, loads side by side, and the tables and files they leave."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import open_types
from sensorflow.sources.tables import read_landing_files, read_table
from sensorflow.streaming import jobs


def test_landing_files_are_routed_once_through_a_restart(spark, tmp_path):
    # Bodies made up for the test, one with line breaks.
    bodies = {1: '{"topic":"a",\n "x":1}', 2: "plain\ntext", 3: '{"topic":"b"}', 4: '{"topic":"a"}', 5: '{"topic":"c"}'}
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    landing.mkdir()
    for arrivals in ([1, 2], [3, 4], [5]):
        for i in arrivals:
            (landing / f"{i}.body").write_text(bodies[i])
        posts = read_landing_files(spark, str(landing), str(archive))
        jobs.start_collector(posts, str(tmp_path / "topics"), str(tmp_path / "progress")).awaitTermination()
    got = sorted((r.post_id, r.topic) for r in jobs.read_topics(spark, str(tmp_path / "topics")).collect())
    assert got == [(1, "a"), (2, "_unrouted"), (3, "b"), (4, "a"), (5, "c")]


def test_kinds_of_values(spark):
    texts = {"true": "boolean", "1": "number", "1.5": "number", "1e400": "number", "99999999999999999999": "number", '"1"': "string", "[1]": "array", "{}": "object", "null": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("value", F.try_parse_json("text"))
    got = {r.text: r.kind for r in rows.where("value is not null").select("text", open_types.value_kind(F.col("value")).alias("kind")).collect()}
    assert got == {t: k for t, k in texts.items() if t in got} and len(got) >= 8
    fields = spark.createDataFrame([("t", '{"a":1,"b":null}')], "topic string, text string").select("topic", F.try_parse_json("text").cast("map<string,variant>").alias("fields"))
    found = open_types.field_values(fields, ["topic"])
    assert [tuple(r) for r in found.select("field", "kind").collect()] == [("a", "number")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("THEN number") == 1
