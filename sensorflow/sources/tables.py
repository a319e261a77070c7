"""Batch and streaming readers for the telemetry tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``:

* ``topic_log``: records on the broker topics (topic, topic_partition,
  record_offset, broker_ts, msg_key, payload);
* ``landing_posts``: bodies posted to the collector;
* ``gateway_snapshot`` and ``change_log``: a gateway table's snapshot and
  its captured changes;
* ``source_registry``: collector source registrations;
* ``load_requests``: requests to start load jobs.

Readers select columns early so the scan reads only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import configure

TOPIC_LOG = "topic_log"
LANDING_POSTS = "landing_posts"
GATEWAY_SNAPSHOT = "gateway_snapshot"
CHANGE_LOG = "change_log"
SOURCE_REGISTRY = "source_registry"
LOAD_REQUESTS = "load_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a batch DataFrame."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str):
    return read_table(spark, folder, name).schema


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table read as a stream of its Parquet files.

    A table that is a single file is read through its directory with a glob
    filter, since a file stream needs a directory.  New files added to the
    table later are picked up by the running stream.
    """
    configure(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(table_schema(spark, folder, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def read_landing_files(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Posted bodies as a stream of text files, one body each, line breaks included.

    A file is named ``<post_id>.<anything>`` and should be moved into ``folder`` whole.
    Columns are those of ``landing_posts`` that a file knows: ``post_id``, ``received_at``
    and ``body``.  With ``archive``, files are moved there once a later micro-batch
    starts, so that the folder stays short; it must not lie in ``folder``.
    """
    configure(spark)
    reader = spark.readStream.format("text").option("wholetext", True)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)\.", 1)
    received = F.col("_metadata.file_modification_time")
    return reader.load(folder).select(number.try_cast("bigint").alias("post_id"), received.alias("received_at"), F.col("value").alias("body"))
