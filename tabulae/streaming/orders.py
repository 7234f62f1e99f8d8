"""Streaming jobs over order rows: the audit kept current, de-duplication,
daily totals including late rows, hourly revenue under a watermark, and the
ingestion of export files as they land.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted at any micro-batch without counting a row twice or
losing one.  ``start_*`` functions start a query; ``*_result`` functions read
what the sink holds.  Triggers default to ``availableNow`` (process what has
arrived, then stop); pass ``{"processingTime": "1 minute"}`` for a service.

De-duplication without a watermark (no row may be dropped for arriving
late) keeps one key per distinct row in the state store for good.  For large
streams run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps that state on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabulae.operators.quality import metric_rows
from tabulae.sources.exports import CSV_OPTIONS, checked, decimals_as_text
from tabulae.sources.schemas import (
    AUDITED_AMOUNT_COLUMNS,
    AUDITED_ID_COLUMNS,
    AUDITED_MILESTONE_COLUMNS,
    ORDER_FILE_SCHEMA,
)
from tabulae.streaming.sinks import append_batches, latest_rows, rows_so_far

AVAILABLE_NOW = {"availableNow": True}
#: Bytes of export files taken at once.
BATCH_SIZE = 1 << 30

AUDIT_NULL_COLUMNS = [*AUDITED_ID_COLUMNS, *AUDITED_AMOUNT_COLUMNS, *AUDITED_MILESTONE_COLUMNS]
AUDIT_METRICS = [
    "total_rows",
    *[f"null_{c}" for c in AUDIT_NULL_COLUMNS],
    "distinct_order_unique_id",
    "distinct_rows",
    "negative_price_rows",
]
METRIC_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])


def read_order_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Order rows arriving as Parquet files in ``folder``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _start(df: DataFrame, checkpoint: str, sink, trigger: dict | None, mode: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.foreachBatch(sink).start()


def start_order_audit(
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    copy_key: str | None = "index",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the commerce audit metrics current as order rows stream in.

    Per-row metrics (rows, NULLs, negative prices) are running sums.  The two
    distinct counts add one for the first sighting of an order-item key or of
    a row, remembered in the checkpointed de-duplication state; ``copy_key``
    names a column whose equal values are promised to mark exact copies, so
    that state holds one value per row instead of the whole row.  All three
    feed one global sum of wide rows, so no input row is multiplied.
    """
    zero = F.lit(0).cast("long")

    def wide(**values):
        return [values.get(m, zero).cast("long").alias(m) for m in AUDIT_METRICS]

    per_row = orders.select(
        *wide(
            total_rows=F.lit(1),
            negative_price_rows=F.coalesce(F.col("price") < 0, F.lit(False)).cast("long"),
            **{f"null_{c}": F.col(c).isNull().cast("long") for c in AUDIT_NULL_COLUMNS},
        )
    )
    new_keys = (
        orders.where(F.col("order_unique_id").isNotNull())
        .dropDuplicates(["order_unique_id"])
        .select(*wide(distinct_order_unique_id=F.lit(1)))
    )
    first_rows = orders.dropDuplicates([copy_key]) if copy_key else orders.dropDuplicates()
    new_rows = first_rows.select(*wide(distinct_rows=F.lit(1)))
    totals = per_row.unionByName(new_keys).unionByName(new_rows).agg(*[F.sum(m).alias(m) for m in AUDIT_METRICS])
    return _start(totals, checkpoint, _append_metrics(sink), trigger, "update")


def _append_metrics(path: str):
    """``foreachBatch`` function writing the one-row totals as (metric, value) rows."""
    write = append_batches(path)

    def unpivot(batch: DataFrame, batch_id: int) -> None:
        write(metric_rows(batch, AUDIT_METRICS), batch_id)

    return unpivot


def order_audit_result(spark: SparkSession, sink: str) -> DataFrame:
    """The audit metrics as they stand, every metric present (0 if never seen)."""
    names = spark.createDataFrame([(m,) for m in AUDIT_METRICS], "metric string")
    current = latest_rows(spark, sink, ["metric"], METRIC_SCHEMA)
    return names.join(current, "metric", "left").select("metric", F.coalesce("value", F.lit(0)).alias("value"))


def start_order_dedup(
    orders: DataFrame, sink: str, checkpoint: str, copy_key: str | None = "index", trigger: dict | None = None
) -> StreamingQuery:
    """Append each distinct order row to a Parquet table once.

    The first sighting of a row is emitted at once (no watermark, so no row
    is dropped for arriving late); later copies are dropped using the
    checkpointed state.  The file sink records committed files in its own
    log, so a replayed micro-batch never appears twice to readers.
    """
    distinct = orders.dropDuplicates([copy_key]) if copy_key else orders.dropDuplicates()
    return (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("price_total", T.DoubleType()),
    ]
)


def start_daily_totals(orders: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running per-day row counts and price totals.  There is no watermark:
    a late row updates its own day whenever it arrives."""
    daily = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("price_total"))
    )
    return _start(daily, checkpoint, append_batches(sink), trigger, "update")


def daily_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["purchase_date"], DAILY_SCHEMA)


DAILY_TOTALS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS line_count, sum(price) AS price_total
FROM order_lines WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("hour_end", T.TimestampNTZType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def start_hourly_revenue(
    orders: DataFrame, sink: str, checkpoint: str, delay: str = "1 day", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly item revenue by purchase time with a watermark: once the stream
    has seen purchases ``delay`` past an hour, that hour is final and rows for
    it arriving later are discarded (and its state is dropped).  An item counts
    once: on its order's first payment, and repeated rows by ``index``."""
    # Watermarks need zoned timestamps: the zone-less purchase time is read in
    # the session time zone, and the hour bounds are turned back afterwards.
    event = F.col("order_purchase_timestamp").cast("timestamp")
    hourly = (
        orders.where(event.isNotNull() & (F.col("payment_sequential") == 1))
        .withColumn("_event", event)
        .withWatermark("_event", delay)
        .dropDuplicatesWithinWatermark(["index"])
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
            "line_count",
            "revenue",
        )
    )
    return _start(hourly, checkpoint, append_batches(sink), trigger, "update")


def hourly_revenue_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["hour_start"], HOURLY_SCHEMA)


def start_order_file_ingest(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    schema: T.StructType = ORDER_FILE_SCHEMA,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest export files as they land in ``landing``, each file exactly once.

    A micro-batch takes the oldest waiting files up to ``BATCH_SIZE`` bytes in all, at
    least one, so that many small files need few micro-batches; or, where given,
    ``files_per_batch`` files.

    Files are parsed like the lenient batch load (declared schema, header
    skipped, bad values NULL).  The source records which files it has taken
    in the checkpoint and the Parquet sink logs its commits, so a restart
    resumes after the last committed file.
    """
    size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_SIZE}
    rows = (
        spark.readStream.schema(decimals_as_text(schema))
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .options(**size)
        .csv(landing)
        .select(*[checked(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema.fields])
    )
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def appended_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a streaming file sink (read through its commit log)."""
    return rows_so_far(spark, sink, schema, declared=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
