"""Structured Streaming jobs over landed change, order and partner-file streams.

Every job reads a file stream source with a checkpoint, so a stopped job
resumes from its last committed micro-batch. Sinks are exactly-once: either
Spark's file sink (its commit log lists the committed files) or
``foreachBatch`` writing each batch to a folder named by its batch id, which a
replayed batch overwrites with the same rows. Results therefore do not depend
on how the stream was split into micro-batches or where it was stopped.

Stateful operators keep one entry per key (order, window or change id); a
RocksDB state store keeps that state on local disk instead of the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.dates import instant_to_ntz, ntz_to_instant
from ledgerloom.operators.upsert import apply_latest, fail_on_ties
from ledgerloom.sources.landing import RECORD_COLUMNS, parse_records
from ledgerloom.sources.tables import declared

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (disk-backed), suited to state that grows with keys."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, folder: str, table_name: str, files_per_batch: int) -> DataFrame:
    """A stream over Parquet files landing in ``folder``, under the table's declared schema."""
    return (
        spark.readStream.schema(declared(table_name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything that has landed, then stop (a batch run of a streaming job)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``.

    A batch replayed after a restart overwrites its own folder with the same
    rows, so every batch is stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`batch_folder_sink` (empty if nothing was written)."""
    try:
        return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")


# --- change feed applied to the order snapshot ----------------------------------------------

_CHANGE = "op: STRING, status: STRING, total_amount: DOUBLE"
WINNER_SCHEMA = f"order_id BIGINT, w STRUCT<seq: BIGINT, {_CHANGE}>, lo STRUCT<neg_seq: BIGINT, {_CHANGE}>"


def start_change_upsert(spark: SparkSession, landing: str, checkpoint: str, updates: str,
                        files_per_batch: int = 1) -> None:
    """Maintain the winning change per order from the change stream.

    The running ``max`` of (seq, change) per order is streaming state, so a
    late change with a lower seq never replaces a newer one and a replayed
    change leaves the maximum as it is. A running ``min`` of (-seq, change)
    keeps the smallest change at the same top seq: when the two differ, two
    different changes tie. Each batch writes the orders whose state it touched.
    """
    use_rocksdb_state(spark)
    changes = file_stream(spark, landing, "order_changes", files_per_batch)
    winners = changes.groupBy("order_id").agg(
        F.max(F.struct("seq", "op", "status", "total_amount")).alias("w"),
        F.min(F.struct((-F.col("seq")).alias("neg_seq"), "op", "status", "total_amount")).alias("lo"))
    writer = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_sink(updates))
    )
    run_until_caught_up(writer)


def snapshot_from_updates(spark: SparkSession, snapshot: DataFrame, updates: str) -> DataFrame:
    """The order snapshot with the latest winner of every changed order applied.

    Reading it fails when two different changes share an order's highest seq.
    """
    written = read_batches(spark, updates, WINNER_SCHEMA)
    state = written.groupBy("order_id").agg(F.max("w").alias("w"), F.min("lo").alias("lo"))
    hi = F.struct(F.col("w.op"), F.col("w.status"), F.col("w.total_amount"))
    lo = F.struct(F.col("lo.op"), F.col("lo.status"), F.col("lo.total_amount"))
    latest = state.select(
        "order_id", F.col("w.seq").alias("seq"), F.col("w.op").alias("op"),
        F.col("w.status").alias("status"), F.col("w.total_amount").alias("total_amount"),
        ((F.col("w.seq") == -F.col("lo.neg_seq")) & ~hi.eqNullSafe(lo)).alias("tied"),
    )
    return apply_latest(snapshot, fail_on_ties(latest))


# --- partner lines ingested as they land -------------------------------------------------------

INGEST_SCHEMA = (
    "file_name STRING, line_no INT, format STRING, partner_id BIGINT, account_ref STRING, "
    "full_name STRING, email STRING, country STRING, balance DOUBLE, signup_date DATE, "
    "corrupt_record STRING"
)


def start_landing_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str,
                         files_per_batch: int = 1) -> None:
    """Parse landed partner lines; valid records and quarantined lines go to separate sinks."""
    lines = file_stream(spark, landing, "landing_lines", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch)
        parsed.where(F.col("corrupt_record").isNull()).drop("corrupt_record") \
            .write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        parsed.where(F.col("corrupt_record").isNotNull()) \
            .select("file_name", "line_no", "format", F.col("corrupt_record").alias("payload")) \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def ingested_table(spark: SparkSession, out: str) -> DataFrame:
    """The ingested partner lines: valid records plus quarantined lines, one row per line."""
    rec_schema = ", ".join(f for f in INGEST_SCHEMA.split(", ") if not f.startswith("corrupt_record"))
    valid = read_batches(spark, f"{out}/records", rec_schema).drop("batch_id") \
        .withColumn("corrupt_record", F.lit(None).cast("string"))
    bad = read_batches(spark, f"{out}/quarantine",
                       "file_name STRING, line_no INT, format STRING, payload STRING").select(
        "file_name", "line_no", "format",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            RECORD_COLUMNS, ("bigint", "string", "string", "string", "string", "double", "date"))],
        F.col("payload").alias("corrupt_record"),
    )
    cols = [f.split(" ")[0] for f in INGEST_SCHEMA.split(", ")]
    return valid.select(*cols).unionByName(bad.select(*cols))


# --- hourly store totals ------------------------------------------------------------------------

HOURLY_SCHEMA = "store_id INT, window_start TIMESTAMP_NTZ, n_orders BIGINT, total_amount DOUBLE"


def _hourly(orders: DataFrame, event: str = "order_ts") -> DataFrame:
    return orders.groupBy("store_id", F.window(event, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount"))


def start_hourly_totals(spark: SparkSession, landing: str, checkpoint: str, updates: str,
                        files_per_batch: int = 1) -> None:
    """Hourly order counts and totals per store; late orders update their window.

    No watermark: every hour window stays open, so no order is ever dropped.
    Each batch writes the windows it changed.
    """
    use_rocksdb_state(spark)
    orders = file_stream(spark, landing, "shop_orders", files_per_batch)
    hourly = _hourly(orders).select(
        "store_id", F.col("w.start").alias("window_start"), "n_orders", "total_amount")
    writer = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_sink(updates))
    )
    run_until_caught_up(writer)


def hourly_from_updates(spark: SparkSession, updates: str) -> DataFrame:
    """Latest value of every (store, hour) window: the row of its last batch."""
    written = read_batches(spark, updates, HOURLY_SCHEMA)
    last = written.groupBy("store_id", "window_start").agg(
        F.max(F.struct("batch_id", "n_orders", "total_amount")).alias("_l"))
    return last.select("store_id", "window_start", F.col("_l.n_orders").alias("n_orders"),
                       F.col("_l.total_amount").alias("total_amount"))


ORDER_TS_WATERMARK = "2 hours"


def start_hourly_watermarked(spark: SparkSession, landing: str, checkpoint: str, out: str,
                             delay: str = ORDER_TS_WATERMARK, files_per_batch: int = 1) -> None:
    """Hourly store totals emitted once per window, after the order-time watermark passes it.

    Orders older than the watermark when they arrive are dropped, which bounds
    the state to the windows still open.
    """
    orders = (
        file_stream(spark, landing, "shop_orders", files_per_batch)
        .withColumn("_event", ntz_to_instant("order_ts"))
        .withWatermark("_event", delay)
    )
    hourly = _hourly(orders, "_event").select(
        "store_id", instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"), "n_orders", "total_amount")
    writer = (
        hourly.writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


# --- replayed change records dropped ---------------------------------------------------------------

def start_change_dedup(spark: SparkSession, landing: str, checkpoint: str, out: str, files_per_batch: int = 1) -> None:
    """Drop replayed change records so each change id reaches the sink once.

    Every change id seen stays in the state store, on disk with the checkpoint.
    No watermark drops any: neither landing times nor ``ingested_at`` are sure
    to move forward, and a watermark on either would lose late changes or let
    replays through after a stop.
    """
    use_rocksdb_state(spark)
    unique = file_stream(spark, landing, "order_changes", files_per_batch).dropDuplicates(["change_id"])
    writer = (
        unique.writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
