"""Streams over raw sales lines, each resumable from its checkpoint.

The raw sales table is read as a stream of Parquet files; the cleaning is
the same row-local projection as the batch silver build, so nothing is
dropped or delayed for its date and no watermark is needed.  Aggregating
streams keep their state in the checkpoint (RocksDB when the session does
not name another store), so a restart resumes without double counting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import quality as q
from strata.plans.checks import SALES_DATE_PAIRS
from strata.plans.silver import silver_sales
from strata.schemas import RAW
from strata.sources.tables import file_system, read_table, replace_table, table_path

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A micro-batch takes files up to this size together.  Each batch has a fixed cost, above all for
# its state, so batches follow the amount of data and not the number of files it comes in.
BATCH_BYTES = 1_000_000_000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a store is named."""
    if not spark.conf.get(_STATE_STORE, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(_STATE_STORE):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def raw_sales_stream(spark: SparkSession, root: str, table: str = "crm_sales_details",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw sales table under ``root`` as a stream of its Parquet files.

    The table may be one file (``<root>/<table>.parquet``) or a folder of
    part files; new files dropped into the folder arrive as new lines.
    Micro-batches hold up to ``BATCH_BYTES`` bytes, or ``max_files_per_trigger`` files.
    """
    path = table_path(root, table)
    if file_system(spark, path).is_dir(path):
        folder, file_glob = path, "*.parquet"
    else:
        folder, file_glob = root, f"{table}.parquet"
    reader = spark.readStream.schema(RAW[table]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_sales_stream(stream: DataFrame, out_path: str, checkpoint: str, as_of: datetime) -> None:
    """Clean every raw line as it arrives into an append-only Parquet table.

    The file sink with its checkpoint is exactly-once: a restart neither
    loses nor repeats rows.  Runs until the input available now is done.
    """
    query = (silver_sales(stream, as_of).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(out_path))
    _finish(query)


def sales_by_order_date_stream(stream: DataFrame, out_root: str, checkpoint: str, as_of: datetime,
                               table: str = "sales_by_order_date") -> None:
    """Maintain line count and repaired amount per cleaned order date.

    State holds one row per order date, so late lines update their own date
    however old.  Each micro-batch replaces the result table with the
    current totals (idempotent when a batch is replayed).
    """
    use_rocksdb_state(stream.sparkSession)
    totals = (silver_sales(stream, as_of)
              .groupBy(F.col("sls_order_dt").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum("sls_sales").cast("long").alias("sales_amount")))
    query = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, _: replace_table(df, out_root, table))
             .trigger(availableNow=True).start())
    _finish(query)


RULES = ("order_date_key", "date_order", "measures", "duplicate_line")


def quality_count_streams(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Running violation counts of the sales rules.

    Row rules are counted by one stateful aggregate.  Repeated lines need to
    know which rows were seen before: a second stream keeps one entry per
    distinct line -- a pair of 64-bit hashes of its nine columns, not the
    line itself -- and counts distinct lines; repeats are the total minus
    that count.
    """
    use_rocksdb_state(stream.sparkSession)
    cols = RAW["crm_sales_details"].fieldNames()
    rules = stream.agg(
        F.count_if(q.bad_int_date("sls_order_dt")).alias("order_date_key"),
        F.count_if(q.out_of_order(SALES_DATE_PAIRS)).alias("date_order"),
        F.count_if(q.bad_measures("sls_sales", "sls_quantity", "sls_price")).alias("measures"),
        F.count(F.lit(1)).alias("lines"))
    # Hashes skip NULLs, so each column's own NULL flag is hashed as well.
    values = [*cols, *[F.isnull(c) for c in cols]]
    ids = stream.select(F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit("line"), *values).alias("h2"))
    distinct = ids.dropDuplicates(["h1", "h2"]).agg(F.count(F.lit(1)).alias("distinct_lines"))
    for name, frame in (("rule_counts", rules), ("distinct_lines", distinct)):
        query = (frame.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{checkpoint}/{name}")
                 .foreachBatch(lambda df, _, n=name: replace_table(df, out_root, n))
                 .trigger(availableNow=True).start())
        _finish(query)


def quality_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The four rule counts from the tables the quality streams maintain."""
    rules = read_table(spark, out_root, "rule_counts")
    distinct = read_table(spark, out_root, "distinct_lines")
    both = rules.unionByName(distinct, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("order_date_key", "date_order", "measures", "lines", "distinct_lines")])
    return both.select(F.expr(
        "stack(4, 'order_date_key', order_date_key, 'date_order', date_order, 'measures', measures, "
        "'duplicate_line', lines - distinct_lines) AS (rule, violations)"))
