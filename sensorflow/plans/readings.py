"""Reading analytics by device, topic and event time.

Readings are topic records whose event time came from the payload.  Values
are typed by the reading schema: ``temperature`` and ``humidity`` only when
they are JSON numbers, ``device_id`` only when ``deviceId`` is a JSON string
(compared exactly, so case and spaces make different devices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.time import HOUR_MS, day_of_ms, hour_start_of_ms, ms_to_timestamp
from sensorflow.operators.records import DELAY_THRESHOLD_MS, RECORD_KEY, topic_records
from sensorflow.operators.sequences import previous_value, split_by_gap
from sensorflow.session import new_run_dir
from sensorflow.sinks.versions import latest_version, next_version, version_path
from sensorflow.sources.tables import TOPIC_LOG, read_table

# Event-time width of the blocks a device's history is split into.
DEVICE_BLOCK_MS = 86_400_000
SESSION_GAP_MS = 600_000
SILENCE_MS = 1_800_000
QUARTER_MS = 900_000
# An hour is first reported this long after it ends.
REPORT_AFTER_MS = 5_000
# Physical sensor ranges, inclusive.
TEMPERATURE_RANGE = (-10.0, 40.0)
HUMIDITY_RANGE = (0.0, 100.0)
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

_VALUES = ("device_id", "temperature", "humidity")


def timed_readings(spark: SparkSession, folder: str, columns: list[str], fields=_VALUES) -> DataFrame:
    """Distinct records with an event time from the payload and a device."""
    df = topic_records(read_table(spark, folder, TOPIC_LOG), ["event_from_payload", *columns], DELAY_THRESHOLD_MS, fields)
    return df.where(F.col("event_from_payload") & F.col("device_id").isNotNull())


def hourly_reading_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and event hour: readings and min, max, mean of temperature and humidity."""
    df = timed_readings(spark, folder, ["device_id", "event_ms", "temperature", "humidity"])
    return df.groupBy("device_id", hour_start_of_ms(F.col("event_ms")).alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("humidity").alias("avg_humidity"),
    )


def sliding_topic_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, mean temperature in 15-minute event-time windows sliding every 5 minutes."""
    df = topic_records(
        read_table(spark, folder, TOPIC_LOG), ["event_from_payload", "event_ms", "temperature"], DELAY_THRESHOLD_MS, ("temperature",)
    ).where("event_from_payload")
    win = F.window(ms_to_timestamp(F.col("event_ms")), "15 minutes", "5 minutes")
    out = df.groupBy("topic", win.alias("w")).agg(
        F.count("*").alias("readings"),
        F.count("temperature").alias("with_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    )
    return out.select(
        "topic",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "with_temperature",
        "avg_temperature",
    )


def _device_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (device, event time) points with their reading counts."""
    df = timed_readings(spark, folder, ["device_id", "event_ms"], ("device_id",))
    return df.groupBy("device_id", "event_ms").agg(F.count("*").alias("n"))


def device_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's activity sessions: runs of readings with no gap over ten minutes."""
    points = _device_points(spark, folder)
    labelled = split_by_gap(points, ["device_id"], "event_ms", SESSION_GAP_MS, DEVICE_BLOCK_MS, "session_start")
    return labelled.groupBy("device_id", "session_start").agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"), F.sum("n").alias("readings")
    ).select("device_id", "first_ms", "last_ms", "readings")


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than thirty minutes in which a device sent no reading."""
    points = _device_points(spark, folder).select("device_id", "event_ms")
    df = previous_value(points, ["device_id"], "event_ms", "prev_ms", DEVICE_BLOCK_MS)
    # Device clocks may be anywhere in 64 bits, so the difference may not fit in them.
    gaps = df.where(F.col("event_ms").cast("decimal(20,0)") - F.col("prev_ms") > SILENCE_MS)
    return gaps.select(
        "device_id",
        F.col("prev_ms").alias("silent_from"),
        F.col("event_ms").alias("silent_to"),
        F.try_subtract("event_ms", "prev_ms").alias("silent_ms"),
    )


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Each device's latest reading by event time.

    Ties go to the later broker time, then the greater topic, partition and
    offset, so the winner does not depend on arrival order.  The reduction is
    associative, which makes merging a table with new readings idempotent.
    """
    order = F.struct("event_ms", "broker_ts", "topic", "topic_partition", "record_offset")
    latest = readings.groupBy("device_id").agg(
        F.max_by(F.struct("event_ms", "temperature", "humidity", "topic", "topic_partition", "record_offset", "broker_ts"), order).alias("r")
    )
    return latest.select("device_id", "r.*")


def merge_latest_readings(readings: DataFrame, table_dir: str) -> DataFrame:
    """Merge readings into the stored table of each device's latest one, and return the table.

    The result is a new version of the table; one writer at a time.  Merging the same
    readings again changes no row.
    """
    spark = readings.sparkSession
    known = latest_version(spark, table_dir)
    rows = latest_per_device(readings if known is None else known.unionByName(readings.select(*known.columns)))
    path = version_path(table_dir, next_version(spark, table_dir))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def device_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """A stored table of each device's latest reading, maintained as an upsert keyed by device."""
    df = timed_readings(spark, folder, ["device_id", "event_ms", "temperature", "humidity", "broker_ts"])
    return merge_latest_readings(df, new_run_dir(spark, "latest-readings")).select(
        "device_id", "event_ms", "temperature", "humidity", "topic", "topic_partition", "record_offset"
    )


def sensor_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose temperature or humidity lies outside the sensors' physical range."""
    df = topic_records(
        read_table(spark, folder, TOPIC_LOG), ["device_id", "temperature", "humidity"], DELAY_THRESHOLD_MS, _VALUES
    )
    checks = F.array(
        F.struct(F.lit("temperature").alias("field"), F.col("temperature").alias("reading"),
                 (~F.col("temperature").between(*TEMPERATURE_RANGE)).alias("bad")),
        F.struct(F.lit("humidity").alias("field"), F.col("humidity").alias("reading"),
                 (~F.col("humidity").between(*HUMIDITY_RANGE)).alias("bad")),
    )
    exploded = df.select(*RECORD_KEY, "device_id", F.explode(checks).alias("c"))
    return exploded.where(F.col("c.bad")).select(*RECORD_KEY, "c.field", "device_id", "c.reading")


def temperature_zscore_outliers(spark: SparkSession, folder: str, limit: float = 3.0) -> DataFrame:
    """Temperatures more than ``limit`` population standard deviations from their device's mean."""
    df = topic_records(
        read_table(spark, folder, TOPIC_LOG), ["device_id", "temperature"], DELAY_THRESHOLD_MS, ("device_id", "temperature")
    ).where(F.col("device_id").isNotNull() & F.col("temperature").isNotNull())
    stats = df.groupBy("device_id").agg(F.avg("temperature").alias("mu"), F.stddev_pop("temperature").alias("sd"))
    joined = df.join(stats.where(F.col("sd") > 0), "device_id")
    z = (F.col("temperature") - F.col("mu")) / F.col("sd")
    out = joined.withColumn("zscore", z).where(F.abs(F.col("temperature") - F.col("mu")) > limit * F.col("sd"))
    return out.select(*RECORD_KEY, "device_id", "temperature", "zscore")


def distinct_devices_per_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and readings per topic and event day."""
    df = timed_readings(spark, folder, ["device_id", "event_ms"], ("device_id",))
    per_device = df.groupBy("topic", day_of_ms(F.col("event_ms")).alias("day_utc"), "device_id").agg(
        F.count("*").alias("n")
    )
    return per_device.groupBy("topic", "day_utc").agg(F.count("*").alias("devices"), F.sum("n").alias("records"))


def distinct_devices_per_topic_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per topic and event day from a fixed-size HyperLogLog++ sketch per group."""
    df = timed_readings(spark, folder, ["device_id", "event_ms"], ("device_id",))
    return df.groupBy("topic", day_of_ms(F.col("event_ms")).alias("day_utc")).agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).alias("devices_est"), F.count("*").alias("records")
    )


def busiest_devices_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all readings.

    Counts are combined map-side per task before the shuffle, so a device that
    sends a large share of the traffic costs one row per task; the counts are
    exact, which is within any error allowance.
    """
    df = topic_records(read_table(spark, folder, TOPIC_LOG), ["device_id"], DELAY_THRESHOLD_MS, ("device_id",))
    counts = df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count("*").alias("records_est"))
    total = counts.agg(F.sum("records_est")).first()[0] or 0
    return counts.where(F.col("records_est") >= F.lit(share * total))


def typed_readings_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed record cast to the reading schema, listing present fields that could not be cast.

    Records with such fields are also in the table of rejects, ``rejected=true`` below the run's folder.
    """
    from sensorflow.operators.reading_schema import typed_readings

    df = topic_records(
        read_table(spark, folder, TOPIC_LOG),
        ["parse_ok", "doc", "event_ms", "event_from_payload"],
        DELAY_THRESHOLD_MS,
        (),
    ).where("parse_ok")
    typed = typed_readings(df).select(
        F.col("topic").alias("topic_name"),
        "topic_partition",
        "record_offset",
        "deviceId",
        "temperature",
        "humidity",
        "timestamp",
        F.col("typed_topic").alias("topic"),
        "cast_errors",
    )
    path = new_run_dir(spark, "typed-readings")
    typed.withColumn("rejected", F.size("cast_errors") > 0).write.partitionBy("rejected").parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def stratified_reading_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, fractions: dict[str, float] | None = None, seed: int = 7
) -> DataFrame:
    """A reproducible sample with a fixed fraction per topic.

    Each record is kept when a hash of its key and the seed falls under its
    topic's fraction, so the sample does not depend on partitioning or on the
    order rows are read.
    """
    df = topic_records(
        read_table(spark, folder, TOPIC_LOG),
        ["broker_ts", "device_id", "event_ms", "delayed"],
        DELAY_THRESHOLD_MS,
        ("device_id",),
    )
    rate = F.lit(fraction)
    for topic, f in (fractions or {}).items():
        rate = F.when(F.col("topic") == topic, F.lit(f)).otherwise(rate)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORD_KEY]), F.lit(1_000_000)) / 1_000_000.0
    return df.where(u < rate).withColumn("sample_rate", rate)


def hours_restated_by_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Device hours with readings that arrived after the hour's first report: figures as reported and final."""
    df = timed_readings(spark, folder, ["device_id", "event_ms", "temperature", "broker_ts"], ("device_id", "temperature"))
    hour = F.floor(F.col("event_ms").cast("decimal(20,0)") / HOUR_MS).cast("bigint")
    # Decimal, because the hours of extreme device clocks end beyond 64 bits.
    reported_us = ((hour.cast("decimal(20,0)") + 1) * HOUR_MS + REPORT_AFTER_MS) * 1000
    df = df.withColumn("event_hour", hour).withColumn("in_time", F.unix_micros("broker_ts") <= reported_us)
    out = df.groupBy("device_id", "event_hour").agg(
        F.count_if("in_time").alias("first_readings"),
        F.count("*").alias("final_readings"),
        F.avg(F.when(F.col("in_time"), F.col("temperature"))).alias("first_avg_temperature"),
        F.avg("temperature").alias("final_avg_temperature"),
        F.max("broker_ts").alias("last_arrival"),
    )
    return out.where("final_readings > first_readings")


def device_quarter_hour_series(
    spark: SparkSession, folder: str, start: str = "2026-05-01", end: str = "2026-05-15"
) -> DataFrame:
    """Each device's last known temperature and humidity at every quarter hour of the period.

    Readings are first reduced to the last ones per device and quarter hour, so
    the fill-forward handles one row per device and instant at most.
    """
    df = timed_readings(spark, folder, ["device_id", "event_ms", "temperature", "humidity", "broker_ts"])
    period = spark.sql(f"SELECT unix_millis(TIMESTAMP '{start}') AS s, unix_millis(TIMESTAMP '{end}') AS e").first()
    last = -(-(period.e - period.s) // QUARTER_MS) - 1
    # The first instant at or after the reading; readings from before the period count at its start.
    since = F.greatest(F.col("event_ms"), F.lit(period.s))
    slot = F.when(F.col("event_ms") <= period.s + last * QUARTER_MS, F.ceil((since - period.s) / QUARTER_MS)).otherwise(last + 1)
    order = ["event_ms", "broker_ts", *RECORD_KEY]

    def latest(value: str):
        return F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value))).alias(value)

    known = df.groupBy("device_id", slot.cast("int").alias("slot")).agg(latest("temperature"), latest("humidity"))
    grid = known.select("device_id").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(last))))
    so_far = Window.partitionBy("device_id").orderBy("slot")
    series = grid.join(known, ["device_id", "slot"], "left").select(
        "device_id", "slot", *[F.max(c).over(so_far).alias(c) for c in ("temperature", "humidity")]
    )
    return series.select(
        "device_id",
        F.timestamp_millis(F.col("slot").cast("bigint") * QUARTER_MS + period.s).alias("instant"),
        "temperature.temperature",
        F.col("temperature.event_ms").alias("temperature_ms"),
        "humidity.humidity",
        F.col("humidity.event_ms").alias("humidity_ms"),
    )
