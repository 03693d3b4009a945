"""The payment-status stream: decode, parse, stamp and append; plus running counts.

Messages arrive as files of ``message_id, publish_time, value`` (the landing
format of the broker export). Each micro-batch is split into accepted events,
appended to the status table, and rejects, appended to a quarantine table.

Exactly-once: each micro-batch writes its own ``batch_id`` partition with
dynamic overwrite, and its ingestion time is the batch timestamp that Spark
records in the offset log, so a replayed batch rewrites the same rows in the
same place. Progress lives in the checkpoint folder, so a restarted query
neither loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.plans.payment_status import EVENT_COLUMNS, decode_messages, prep_payment_status, status_rows
from martworks.session import new_run_dir
from martworks.sources.store import path_exists

MESSAGE_SCHEMA = "message_id string, publish_time timestamp_ntz, value binary"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream the message files at ``path`` (a folder, or a single Parquet file)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _append_batch(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str]) -> None:
    (df.sortWithinPartitions(*partition_by, *cluster_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def start_status_ingest(messages: DataFrame, status_path: str, rejects_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest query; ``available_now`` drains the input and stops."""
    decoded = decode_messages(messages).withColumn("ingestion_time", F.current_timestamp())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id))
        accepted = status_rows(batch.where(F.col("reject_reason").isNull()), F.col("ingestion_time"))
        accepted = accepted.withColumns({"ingestion_day": F.to_date("ingestion_time"), "batch_id": F.lit(batch_id)})
        rejected = batch.where(F.col("reject_reason").isNotNull()).select(
            "message_id", "publish_time", "raw", F.col("reject_reason").alias("reason"),
            F.to_date("ingestion_time").alias("ingestion_day"), "batch_id")
        _append_batch(accepted, status_path, ["ingestion_day", "batch_id"], ["status", "payment_id"])
        _append_batch(rejected, rejects_path, ["ingestion_day", "batch_id"], [])

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_status_table(spark: SparkSession, status_path: str) -> DataFrame:
    """The status table as stored: six event fields and the ingestion time."""
    if not path_exists(spark, status_path):
        return spark.createDataFrame([], "event_id string, event_time timestamp_ntz, payment_id string, "
                                         "trx_id string, status string, reason string, ingestion_time timestamp")
    return spark.read.parquet(status_path).select(*EVENT_COLUMNS, "ingestion_time")


def start_status_counts(messages: DataFrame, messages_path: str, events_path: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Running counts per event day and status: messages, and distinct events.

    Two queries share the decoded input. Message counts are a plain streaming
    aggregation. Distinct events use streaming deduplication of
    (event_id, event_day, status) before counting, so state holds one entry per
    event rather than a set per group. No watermark is set: late events update
    their own day however old, so dedup state grows with the number of events
    (sessions from :func:`martworks.session.build_session` keep it in RocksDB,
    off the JVM heap). The small result tables (one row
    per day and status) are rewritten in full by each micro-batch.
    """
    accepted = (decode_messages(messages).where(F.col("reject_reason").isNull())
                .select("event_id", F.to_date("event_time").alias("event_date"), "status"))

    def overwrite(path):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        return write

    msgs = accepted.groupBy("event_date", "status").agg(F.count(F.lit(1)).alias("messages"))
    events = (accepted.dropDuplicates(["event_id", "event_date", "status"])
              .groupBy("event_date", "status").agg(F.count(F.lit(1)).alias("events")))
    queries = []
    for df, path, name in ((msgs, messages_path, "messages"), (events, events_path, "events")):
        w = (df.writeStream.outputMode("complete").foreachBatch(overwrite(path))
             .option("checkpointLocation", f"{checkpoint}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def read_status_counts(spark: SparkSession, messages_path: str, events_path: str) -> DataFrame:
    m = spark.read.parquet(messages_path)
    e = spark.read.parquet(events_path)
    return m.join(e, ["event_date", "status"], "full").select(
        "event_date", "status", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


# ---------------------------------------------------------------- jobs over a data folder

def _messages_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/status_messages.parquet"


def run_payment_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed messages through the ingest stream; return the status table."""
    root = new_run_dir(spark, "payment-status")
    query = start_status_ingest(read_message_stream(spark, _messages_path(data_dir)), f"{root}/status",
                                f"{root}/rejects", f"{root}/checkpoint")
    query.awaitTermination()
    return read_status_table(spark, f"{root}/status")


def run_prep_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep_payment_status(run_payment_status_stream(spark, data_dir))


def run_payment_status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed messages through the running-count queries; return the final counts."""
    root = new_run_dir(spark, "payment-status-counts")
    for q in start_status_counts(read_message_stream(spark, _messages_path(data_dir)), f"{root}/messages",
                                 f"{root}/events", f"{root}/checkpoint"):
        q.awaitTermination()
    return read_status_counts(spark, f"{root}/messages", f"{root}/events")
