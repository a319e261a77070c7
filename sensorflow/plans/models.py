"""Graph and model jobs over the readings: device groups, state clusters, delay risk, forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import HOUR_MS, floor_ms, ms_to_timestamp
from sensorflow.operators.components import connected_components
from sensorflow.operators.records import DELAY_THRESHOLD_MS, RECORD_KEY, topic_records
from sensorflow.plans.readings import HUMIDITY_RANGE, TEMPERATURE_RANGE
from sensorflow.session import new_run_dir, stored
from sensorflow.sources.tables import TOPIC_LOG, read_table

# Width that the features of the delay risk model are hashed to.
RISK_FEATURES = 1 << 16


def device_gateway_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped by the gateways they reported through: connected components of the device-gateway graph.

    A device links the least of its gateways with each of the others, so the
    components are found among gateways alone, which are far fewer than devices.
    """
    recs = topic_records(
        read_table(spark, folder, TOPIC_LOG), ["device_id", "gateway_id"], DELAY_THRESHOLD_MS, ("device_id", "gateway_id")
    )
    edges = stored(recs.where("device_id is not null and gateway_id is not null").select("device_id", "gateway_id").distinct(), "device-gateways")
    least = edges.groupBy("device_id").agg(F.min("gateway_id").alias("least"))
    links = edges.join(least, "device_id").select("gateway_id", "least").distinct()
    groups = connected_components(links).select(F.col("node").alias("least"), F.col("component").alias("group_id"))
    gateways = groups.groupBy("group_id").agg(F.count("*").alias("group_gateways"))
    found = least.join(groups, "least")
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_devices"))
    return found.join(sizes, "group_id").join(gateways, "group_id").select("device_id", "group_id", "group_devices", "group_gateways")


def _in_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    df = topic_records(
        read_table(spark, folder, TOPIC_LOG),
        ["device_id", "temperature", "humidity", "event_ms", "event_from_payload", "broker_ts", "delayed"],
        DELAY_THRESHOLD_MS,
        ("device_id", "temperature", "humidity"),
    )
    return df


def sensor_state_clusters(spark: SparkSession, folder: str, k: int = 4, rounds: int = 10) -> DataFrame:
    """Per topic, k-means clusters of temperature and humidity; each reading gets its nearest cluster.

    All topics are fitted together, each round being one grouped mean.  Only
    readings inside the sensors' physical range move the centres, which start at
    quantiles.  A topic without such readings keeps the quantiles of all it has.
    """
    path = new_run_dir(spark, "sensor-states")
    both = F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    readings = _in_range_readings(spark, folder).where(both).select(*RECORD_KEY, "device_id", "temperature", "humidity")
    readings.write.parquet(path)
    readings = spark.read.parquet(path)
    physical = F.col("temperature").between(*TEMPERATURE_RANGE) & F.col("humidity").between(*HUMIDITY_RANGE)
    shares = [(i + 0.5) / k for i in range(k)]

    def quantiles(value: str) -> Column:
        inside = F.percentile_approx(F.when(physical, F.col(value)), shares)
        return F.coalesce(inside, F.percentile_approx(value, shares)).alias(value)

    centres = readings.groupBy("topic").agg(quantiles("temperature"), quantiles("humidity"))
    pair = F.zip_with("temperature", "humidity", lambda t, h: F.struct(t.alias("t"), h.alias("h")))
    centres = centres.select("topic", pair.alias("centres")).checkpoint()

    def nearest() -> DataFrame:
        def distance(i: int) -> Column:
            c = F.get("centres", F.lit(i))
            apart = F.pow(c["t"] - F.col("temperature"), F.lit(2)) + F.pow(c["h"] - F.col("humidity"), F.lit(2))
            # A topic may have fewer centres than asked for.
            return F.when(c.isNotNull(), F.struct(apart.alias("apart"), F.lit(i).alias("cluster"), c.alias("centre")))

        # One expression per centre is compiled; a function over the array would be interpreted for every reading.
        found = readings.join(centres, "topic").withColumn("near", F.least(*map(distance, range(k))) if k > 1 else distance(0))
        return found.select(*readings.columns, "near.cluster", "near.centre")

    for _ in range(rounds):
        means = nearest().groupBy("topic", "cluster").agg(
            F.coalesce(F.avg(F.when(physical, F.col("temperature"))), F.min("centre.t")).alias("t"),
            F.coalesce(F.avg(F.when(physical, F.col("humidity"))), F.min("centre.h")).alias("h"),
        )
        listed = F.sort_array(F.collect_list(F.struct("cluster", "t", "h")))
        centres = means.groupBy("topic").agg(listed.alias("l")).select(
            "topic", F.transform("l", lambda c: F.struct(c["t"].alias("t"), c["h"].alias("h"))).alias("centres")
        ).checkpoint()
    return nearest().select(
        *readings.columns, "cluster", F.col("centre.t").alias("center_temperature"), F.col("centre.h").alias("center_humidity")
    )


def delay_risk_model(spark: SparkSession, folder: str, seed: int = 5) -> DataFrame:
    """A logistic model of the chance a record arrives delayed, from topic, device and arrival hour; every record scored.

    Records are split by a hash of their key into training (80%) and held-out
    rows; ``held_out`` marks the latter so accuracy can be measured on them.
    Features are hashed to a fixed width, so the model does not grow with the devices.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    df = _in_range_readings(spark, folder)
    df = df.withColumn("device", F.coalesce(F.col("device_id"), F.lit("(none)")))
    df = df.withColumn("arrival_hour", F.hour("broker_ts").cast("double"))
    df = df.withColumn("label", F.col("delayed").cast("double"))
    df = df.withColumn("held_out", F.pmod(F.xxhash64(F.lit(seed), *RECORD_KEY), F.lit(5)) == 0)
    stages = [
        FeatureHasher(inputCols=["topic", "device", "arrival_hour"], categoricalCols=["arrival_hour"], numFeatures=RISK_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(df.where(~F.col("held_out")))
    scored = model.transform(df)
    return scored.select(
        *RECORD_KEY, "device_id", "arrival_hour", "delayed", "held_out",
        vector_to_array("probability")[1].alias("p_delayed"),
    )


def temperature_forecast(spark: SparkSession, folder: str, horizon_hours: int = 24) -> DataFrame:
    """Each device's hourly mean temperature forecast for the day after its last reading.

    The forecast for an hour of day is the device's mean for that hour of day,
    shifted by how far its last day ran above or below its overall mean; hours
    never seen fall back to the overall mean.  Only readings in the physical
    range take part.
    """
    df = _in_range_readings(spark, folder).where(
        F.col("event_from_payload") & F.col("device_id").isNotNull() & F.col("temperature").between(*TEMPERATURE_RANGE)
    )
    hourly = df.groupBy("device_id", floor_ms(F.col("event_ms"), HOUR_MS).alias("hour_ms")).agg(
        F.avg("temperature").alias("t")
    )
    last = hourly.groupBy("device_id").agg(F.max("hour_ms").alias("last_ms"), F.avg("t").alias("overall"))
    h = hourly.join(last, "device_id")
    recent = h.where(F.col("hour_ms") > F.col("last_ms") - 24 * HOUR_MS).groupBy("device_id").agg(
        F.avg("t").alias("recent")
    )
    hod = F.pmod(F.floor(F.col("hour_ms") / HOUR_MS), F.lit(24))
    profile = h.groupBy("device_id", hod.alias("hod")).agg(F.avg("t").alias("hod_mean"))
    steps = last.join(recent, "device_id").select(
        "device_id", "overall", "recent", "last_ms", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step")
    )
    steps = steps.withColumn("hour_ms", F.col("last_ms") + F.col("step") * HOUR_MS).withColumn(
        "hod", F.pmod(F.floor(F.col("hour_ms") / HOUR_MS), F.lit(24))
    )
    out = steps.join(profile, ["device_id", "hod"], "left")
    level = F.col("recent") - F.col("overall")
    return out.select(
        "device_id",
        ms_to_timestamp(F.col("hour_ms")).alias("forecast_hour"),
        (F.coalesce(F.col("hod_mean"), F.col("overall")) + level).alias("forecast_temperature"),
    )
