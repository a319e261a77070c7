"""Exact de-duplication as a stateful stream with disk-backed state.

Each document becomes a small row: the SHA-256 digest of its normalised text, its
id and the file its content lies in.  A streaming aggregation keyed by digest
keeps, without expiry, the smallest id seen with its locator and the number of
rows; the state lives in RocksDB, so it outgrows memory, and its checkpoint lies
in the shared folder, so a restarted stream goes on where it stopped.  Rows that
hit a known digest are read again and compared byte for byte; a digest that
covers different texts is split by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import WHITE_SPACE, join_side, read_documents, staged, whole_text
from sensorflow.session import new_run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Close a store when its task has committed: open stores hold memory and disk on every executor.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(column: str) -> Column:
    """Text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(whole_text(column), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_first_seen(spark: SparkSession, arrivals: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the folder ``arrivals`` and return one row per digest.

    ``arrivals`` holds ``digest``, ``doc_id`` and ``locator``.  Every micro-batch
    writes the changed digests to its own folder, which a replay overwrites.
    """
    session = spark.newSession()  # the state store settings stay out of the caller's session
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    out = new_run_dir(spark, "dedup-state")
    reader = session.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Null ids order last, so they stay only where no other copy has an id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))
    state = reader.parquet(arrivals).groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/rows/part={batch_id}")

    query = (
        state.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    kept = "digest string, first struct<no_id boolean, doc_id {0}, locator string>, group_size long, batch long"
    versions = spark.read.schema(kept.format(schema["doc_id"].dataType.simpleString())).parquet(f"{out}/rows/part=*")
    last = F.max_by(F.struct("first", "group_size"), "batch")
    return versions.groupBy("digest").agg(last.alias("s")).select(
        "digest", F.col("s.first.doc_id").alias("keep_id"), F.col("s.first.locator").alias("keep_locator"), "s.group_size"
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """One row per document with the document that stays in its place.

    Returns ``doc_id``, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256``.  Null texts equal empty ones.
    Rows that repeat an id and its text are one document, reported once.  An
    empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    text = normalised("text")
    sha = sha256(F.col("norm"))
    columns = [digest(F.col("norm")).alias("digest"), "doc_id", F.input_file_name().alias("locator")]
    if digest is not sha256:
        columns.append(sha.alias("text_sha256"))
    arrivals_dir = new_run_dir(spark, "dedup-arrivals")
    arrivals = docs.select("doc_id", text.alias("norm")).select(*columns)
    arrivals.write.parquet(arrivals_dir)
    arrivals = spark.read.schema(arrivals.schema).parquet(arrivals_dir)
    if digest is sha256:
        arrivals = arrivals.withColumn("text_sha256", F.col("digest"))
    seen = staged(keep_first_seen(spark, arrivals_dir, arrivals.drop("text_sha256").schema, files_per_batch), "dedup-seen")

    # Compare all bytes of the rows that share a digest.  The aggregation keeps
    # the two extreme texts per digest and task, so a large group stays small.
    hits = staged(arrivals.join(seen.where("group_size > 1"), "digest").select("digest", F.col("doc_id").alias("hit_id")).distinct(), "dedup-hits")
    again = docs.select("doc_id", "text").join(join_side(hits, 120), F.col("doc_id").eqNullSafe(F.col("hit_id")))
    again = again.select("digest", "doc_id", text.alias("norm")).where(digest(F.col("norm")) == F.col("digest"))
    clashes = staged(again.groupBy("digest").agg(F.min("norm").alias("a"), F.max("norm").alias("b")).where("a != b").select("digest"), "dedup-clashes")

    documents = arrivals.select("digest", "doc_id", "text_sha256").distinct()
    counted = documents.groupBy("digest").agg(F.count("*").alias("group_size"))
    sound = documents.join(seen.drop("group_size"), "digest").join(counted, "digest")
    result = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if clashes.isEmpty():
        return sound.withColumn("kept", kept).select(*result)
    # Different texts under one digest: group these rows by the text itself.
    split = again.join(clashes, "digest").distinct()
    groups = split.groupBy("digest", "norm").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    split = split.join(groups, ["digest", "norm"]).withColumn("text_sha256", sha)
    sound = sound.join(clashes, "digest", "left_anti")
    return sound.withColumn("kept", kept).select(*result).unionByName(split.withColumn("kept", kept).select(*result))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose normalised texts are equal, with the one that stays."""
    return exact_duplicates(read_documents(spark, folder))
