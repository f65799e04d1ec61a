"""Structured Streaming jobs that keep clean tables and running results current.

Every job reads raw rows as they arrive (new Parquet files in a folder),
keeps its progress and state in a checkpoint folder, and can be stopped and
restarted at any point without losing or double-counting a row:

* clean tables are appended through the Parquet file sink, whose commit log
  makes each micro-batch land exactly once; copies that arrive in different
  batches, or on both sides of a restart, are removed by streaming
  deduplication over all cleaned columns;
* running results (totals, rates, hourly volumes) are stateful aggregations
  in complete mode; each micro-batch replaces the result table whole, so a
  batch replayed after a failure rewrites the same table;
* order lines and deliveries are matched by ordinary joins over a table of the
  rows seen so far, because a streaming join looks up and stores every row
  several times, which takes most of the time on a large backlog.

No watermark is set: late rows, however old, must still count, so
deduplication state grows with the distinct rows seen, and the table of rows
seen with all rows. State lives in RocksDB and the checkpoint, not on the heap.
Each ``run_*`` call processes everything available and returns when done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.numeric import rounded_units_half_up
from orderlens.functions.text import dollars
from orderlens.operators import cleaning
from orderlens.operators.pricing import price_of
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.session import DEFAULT_CONF, work_dir
from orderlens.sources.tables import read_raw, read_table, table_path, write_table

# Setting that names where stateful queries keep their state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream table ``name`` of a dataset root.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as one file is streamed from the root, filtered to it.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return root, f"{name}.parquet"


def read_stream(spark: SparkSession, folder: str, name: str, file_filter: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` as a stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over all available input, then stop; re-raise its failure.

    The query keeps its state in RocksDB, off the heap, whatever the session's
    own setting, which is as before once the query has started.
    """
    conf = spark.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_parquet(df: DataFrame, out: str, checkpoint: str) -> None:
    _run(df.sparkSession, df.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def _replace_each_batch(df: DataFrame, out: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)
    _run(df.sparkSession, df.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def run_clean_order_lines(raw_lines: DataFrame, out: str, checkpoint: str) -> None:
    """Append clean, deduplicated order lines from a raw stream to ``out``."""
    lines = cleaning.order_line_columns(raw_lines).dropDuplicates(cleaning.LINE_COLUMNS)
    _append_parquet(lines, out, checkpoint)


def run_clean_deliveries(raw_rows: DataFrame, out: str, checkpoint: str) -> None:
    """Append clean, deduplicated deliveries from a raw stream to ``out``."""
    rows = cleaning.delivery_columns(raw_rows).dropDuplicates(cleaning.DELIVERY_COLUMNS)
    _append_parquet(rows, out, checkpoint)


def run_courier_success(raw_rows: DataFrame, out: str, checkpoint: str) -> None:
    """Keep runner_id, pct (as delivery_success_rate) current in ``out``."""
    rows = cleaning.delivery_columns(raw_rows).dropDuplicates(cleaning.DELIVERY_COLUMNS)
    counts = (rows.where(F.col("runner_id").isNotNull()).groupBy("runner_id")
              .agg(F.count_if(F.col("cancellation").isNull()).alias("ok"),
                   F.count(F.lit(1)).alias("n")))
    pct = rounded_units_half_up(F.col("ok"), F.col("n"), 2).cast("double")
    _replace_each_batch(counts.select("runner_id", pct.alias("pct")), out, checkpoint)


def run_customer_spend(raw_purchases: DataFrame, menu: DataFrame, out: str, checkpoint: str) -> None:
    """Keep customer_id, total_spent current in ``out``; ``menu`` is a static table."""
    purchases = cleaning.load_purchases(raw_purchases)
    totals = (purchases.join(menu, "product_id").groupBy("customer_id")
              .agg(F.sum("price").alias("total_spent")))
    _replace_each_batch(totals, out, checkpoint)


def run_volume_by_hour(raw_lines: DataFrame, out: str, checkpoint: str) -> None:
    """Keep window_start, n_orders, n_items per clock hour current in ``out``.

    Items are deduplicated lines; orders are deduplicated (hour, order)
    pairs. Both feed one aggregation, which streaming allows where a
    distinct count is not.
    """
    lines = cleaning.order_line_columns(raw_lines)
    hour = F.window("order_time", "1 hour").start.alias("window_start")
    items = (lines.dropDuplicates(cleaning.LINE_COLUMNS)
             .select(hour, F.lit(0).alias("o"), F.lit(1).alias("i")))
    orders = (lines.select(hour, "order_id").dropDuplicates(["window_start", "order_id"])
              .select("window_start", F.lit(1).alias("o"), F.lit(0).alias("i")))
    counts = items.unionByName(orders).groupBy("window_start").agg(
        F.sum("o").cast("long").alias("n_orders"), F.sum("i").cast("long").alias("n_items"))
    _replace_each_batch(counts, out, checkpoint)


def run_delivered_lines(raw_lines: DataFrame, raw_rows: DataFrame, out: str, checkpoint: str) -> None:
    """Append each clean line to ``out`` once its order has a delivered row.

    A line waits for its delivery and a delivered order for its lines, whichever
    arrives first. All rows seen are kept as a table under ``checkpoint``, by
    micro-batch. A line is matched in the later of two batches: the first that
    held the line and the first that held a delivery of its order. So copies and
    replayed batches add nothing, and each batch writes its own matches whole,
    to the partition ``batch`` of ``out``.
    """
    spark = raw_lines.sparkSession
    seen = f"{checkpoint}/seen"
    lines = cleaning.order_line_columns(raw_lines).withColumn("delivered", F.lit(False))
    done = (cleaning.delivery_columns(raw_rows).where(F.col("cancellation").isNull())
            .select("order_id", F.lit(True).alias("delivered")))

    def match(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id}"
        if table_exists(spark, f"{target}/_SUCCESS"):
            return  # Written whole before a stop; new files would count again in streams that read ``out``.
        write_table(batch, f"{seen}/batch={batch_id}")
        # Read in the caller's session: that of a stream plans without adaptive execution.
        rows = read_table(spark, seen)
        if batch_id:
            rows = _rows_of_orders_in(rows, batch_id)
        first = F.min("batch")
        arrived = rows.where(~F.col("delivered")).groupBy(cleaning.LINE_COLUMNS).agg(first.alias("line_batch"))
        delivered = rows.where("delivered").groupBy("order_id").agg(first.alias("delivery_batch"))
        matched = arrived.join(delivered, "order_id").where(F.greatest("line_batch", "delivery_batch") == batch_id)
        write_table(matched.select(cleaning.LINE_COLUMNS), target)

    _run(spark, lines.unionByName(done, allowMissingColumns=True).writeStream.foreachBatch(match), checkpoint)


def _rows_of_orders_in(rows: DataFrame, batch_id: int) -> DataFrame:
    """All rows, of any batch, whose order has a row in batch ``batch_id``.

    The range of order ids lets the scan skip files of other orders.
    """
    orders = rows.where(F.col("batch") == batch_id).select("order_id")
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    return rows.where(F.col("order_id").between(low, high)).join(orders, "order_id", "left_semi")


def run_revenue(delivered_lines: DataFrame, products: DataFrame, out: str, checkpoint: str) -> None:
    """Keep amount, revenue of a delivered-lines stream current in ``out``."""
    priced = delivered_lines.join(products, "pizza_id").select(price_of(F.col("pizza_name")).alias("price"))
    total = priced.agg(F.coalesce(F.sum("price"), F.lit(0).cast("long")).alias("amount"))
    _replace_each_batch(total.select("amount", dollars("amount").alias("revenue")), out, checkpoint)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """The revenue table, or amount 0 while no delivered line has arrived."""
    if table_exists(spark, out):
        return read_table(spark, out)
    return spark.range(1).select(F.lit(0).cast("long").alias("amount"), F.lit("$0").alias("revenue"))


# ------------------------------------------------- jobs over a dataset root

def _work(spark: SparkSession, job: str, root: str) -> str:
    return work_dir(spark, job, root)


# Files read per micro-batch by the jobs over a dataset root, so a large
# backlog is worked off in bounded batches.
FILES_PER_TRIGGER = 1000


def _raw_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    folder, file_filter = stream_source(spark, root, name)
    return read_stream(spark, folder, name, file_filter, FILES_PER_TRIGGER)


def stream_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream customer_orders into the clean lines table; return the table."""
    wd = _work(spark, "stream_clean_order_lines", root)
    run_clean_order_lines(_raw_stream(spark, root, "customer_orders"), f"{wd}/lines", f"{wd}/checkpoint")
    return read_table(spark, f"{wd}/lines")


def stream_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream runner_orders into the deliveries table; return the table."""
    wd = _work(spark, "stream_clean_deliveries", root)
    run_clean_deliveries(_raw_stream(spark, root, "runner_orders"), f"{wd}/deliveries", f"{wd}/checkpoint")
    return read_table(spark, f"{wd}/deliveries")


def stream_courier_success(spark: SparkSession, root: str) -> DataFrame:
    """Stream runner_orders into per-courier success percentages; return them."""
    wd = _work(spark, "stream_courier_success", root)
    run_courier_success(_raw_stream(spark, root, "runner_orders"), f"{wd}/result", f"{wd}/checkpoint")
    return read_table(spark, f"{wd}/result")


def stream_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Stream purchases into per-customer spend totals; return them."""
    wd = _work(spark, "stream_customer_spend", root)
    menu = cleaning.load_menu(read_raw(spark, root, "menu"))
    run_customer_spend(_raw_stream(spark, root, "purchases"), menu, f"{wd}/result", f"{wd}/checkpoint")
    return read_table(spark, f"{wd}/result")


def stream_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stream customer_orders into hourly order and item counts; return them."""
    wd = _work(spark, "stream_volume_by_hour", root)
    run_volume_by_hour(_raw_stream(spark, root, "customer_orders"), f"{wd}/result", f"{wd}/checkpoint")
    return read_table(spark, f"{wd}/result")


def stream_delivered_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines and courier rows into delivered revenue; return it."""
    wd = _work(spark, "stream_delivered_revenue", root)
    run_delivered_lines(_raw_stream(spark, root, "customer_orders"), _raw_stream(spark, root, "runner_orders"),
                        f"{wd}/delivered_lines", f"{wd}/checkpoint_join")
    if table_exists(spark, f"{wd}/delivered_lines"):
        lines_schema = read_table(spark, f"{wd}/delivered_lines").schema
        delivered = spark.readStream.schema(lines_schema).parquet(f"{wd}/delivered_lines")
        products = cleaning.clean_products(read_raw(spark, root, "pizza_names"))
        run_revenue(delivered, products, f"{wd}/revenue", f"{wd}/checkpoint_revenue")
    return revenue_table(spark, f"{wd}/revenue")
