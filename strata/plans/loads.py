"""Layer loads: delivery to raw tables, raw to cleaned, cleaned to gold.

A warehouse is a folder per layer, and a new version of a table appears in a
single step (see :mod:`strata.sources.tables`).  Every load raises on the
first failed table -- it never reports success for a partial run -- and
attaches the audit rows written so far to the exception.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import checks, gold, incremental
from strata.schemas import GOLD, RAW, RAW_TABLES
from strata.sources import extract
from strata.sources.tables import WHOLE, read_table, replace_table, replace_table_counted, table_path, version

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

QUARANTINE = "quarantine"
LOAD_COUNTS = "load_counts"
SILVER_ORDER = RAW_TABLES
GOLD_ORDER = ("dim_customers", "dim_products", "fact_sales")


class LoadFailed(RuntimeError):
    """A load stopped at a failed table; ``audit`` holds the rows up to and including it."""

    def __init__(self, message: str, audit: list[tuple]):
        super().__init__(message)
        self.audit = audit


@dataclass
class Audit:
    """Audit rows of one or more layer loads: one per table plus one per layer batch."""

    rows: list[tuple] = field(default_factory=list)

    def run(self, layer: str, tables: Iterable[tuple[str, Callable[[], int]]]) -> dict[str, int]:
        counts: dict[str, int] = {}
        start = time.monotonic()
        for name, write in tables:
            t0 = time.monotonic()
            try:
                n = int(write())
            except Exception as exc:
                self.rows.append((layer, name, None, time.monotonic() - t0, "failed", str(exc)))
                self.rows.append((layer, None, sum(counts.values()), time.monotonic() - start, "failed",
                                  f"{name}: {exc}"))
                raise LoadFailed(f"{layer} load failed at {name}: {exc}", list(self.rows)) from exc
            counts[name] = n
            self.rows.append((layer, name, n, time.monotonic() - t0, "ok", None))
        self.rows.append((layer, None, sum(counts.values()), time.monotonic() - start, "ok", None))
        return counts

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, AUDIT_SCHEMA)


def load_bronze(spark: SparkSession, lines: DataFrame, bronze_root: str,
                audit: Audit | None = None) -> DataFrame:
    """Load one delivery's extract lines into their raw tables and the quarantine.

    Each raw table of which a file was delivered is replaced with the good lines in its
    declared schema; the others stay as they are.  Bad lines go to the ``quarantine`` table with their
    reason, and per-file counts to ``load_counts``.  Every line is parsed once.  Returns the per-file
    counts.  Rerunning with the same lines gives the same tables.
    """
    audit = audit or Audit()
    files = extract.delivered_files(lines)
    delivered = {row["table_name"] for row in files.select("table_name").distinct().collect()}
    with extract.parsed_once(lines) as parsed:
        audit.run("bronze", [(t, lambda t=t: replace_table_counted(extract.typed_rows(parsed, t), bronze_root, t))
                             for t in extract.DELIVERED_TABLES if t in delivered])
        replace_table(extract.rejected_lines(parsed), bronze_root, QUARANTINE)
        replace_table(extract.file_counts(parsed, files), bronze_root, LOAD_COUNTS)
    return read_table(spark, bronze_root, LOAD_COUNTS)


def raw_tables(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables under ``root`` in their declared schemas."""
    return {n: read_table(spark, root, n, RAW[n]) for n in names}


def load_silver(spark: SparkSession, bronze_root: str, silver_root: str, as_of: datetime,
                tables: Iterable[str] = SILVER_ORDER, audit: Audit | None = None,
                skip_done: bool = False) -> DataFrame:
    """Rebuild the cleaned tables from the raw tables, all stamped with ``as_of``.

    Returns ``(table_name, row_count)`` for the tables written.  With ``skip_done`` only
    raw parts that no run with the same load time has cleaned yet are read.  This
    resumes a run that stopped part way, and takes in what a delivery added; a rebuild gives
    the same rows either way.
    """
    audit = audit or Audit()
    load = incremental.follow_raw_table if skip_done else incremental.rebuild_table
    counts = audit.run("silver", [(n, lambda n=n: load(spark, bronze_root, silver_root, n, as_of)) for n in tables])
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def silver_tables(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    from strata.schemas import SILVER
    return {n: read_table(spark, silver_root, n, SILVER[n]) for n in RAW_TABLES}


def build_gold(spark: SparkSession, silver_root: str, gold_root: str,
               audit: Audit | None = None) -> DataFrame:
    """Build, write and publish the two dimensions and then the fact.

    The fact is built from the dimensions as written in this run, so its
    surrogate keys point at the published rows.  Each dataset is exposed to
    SQL by name with its column descriptions once all three are written.  Returns
    ``(dataset_name, row_count)``.
    """
    audit = audit or Audit()
    s = silver_tables(spark, silver_root)

    def write(name, build):
        def run():
            return replace_table_counted(build(), gold_root, name)
        return run

    counts = audit.run("gold", [
        ("dim_customers", write("dim_customers", lambda: gold.dim_customers(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))),
        ("dim_products", write("dim_products", lambda: gold.dim_products(
            s["crm_prd_info"], s["erp_px_cat_g1v2"]))),
        ("fact_sales", write("fact_sales", lambda: gold.fact_sales(
            s["crm_sales_details"], read_table(spark, gold_root, "dim_products"),
            read_table(spark, gold_root, "dim_customers")))),
    ])
    for name in GOLD_ORDER:
        publish(read_table(spark, gold_root, name), name)
    return spark.createDataFrame(list(counts.items()), "dataset_name string, row_count bigint")


def store_gold_tables(spark: SparkSession, gold_root: str, database: str = "default") -> None:
    """Register the written gold datasets as tables of the session catalog, with their column descriptions.

    Unlike published views, tables outlive the session: any later one on the same
    catalog finds them by name.  An earlier table of the same name is replaced.
    """
    for name in GOLD_ORDER:
        table = f"spark_catalog.{database}.{name}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()} COMMENT '{f.metadata['comment']}'"
                            for f in GOLD[name].fields)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = f"{table_path(gold_root, name)}/{version(spark, gold_root, name)['parts'][WHOLE]}"
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")


def column_statistics(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows, non-NULL values and distinct values of each column of the stored gold tables."""
    parts = []
    for name in GOLD_ORDER:
        table = spark.read.table(f"spark_catalog.{database}.{name}")
        places = F.array(*[F.struct(F.lit(i).alias("column_position"), F.lit(c).alias("column_name"),
                                    F.col(c).cast("string").alias("value"))
                           for i, c in enumerate(table.columns, start=1)])
        values = (table.select(F.explode(places).alias("c")).groupBy("c.column_position", "c.column_name", "c.value")
                       .agg(F.count(F.lit(1)).alias("n")))
        parts.append(values.groupBy("column_position", "column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
            .alias("value_count"), F.count("value").alias("distinct_count"))
            .select(F.lit(name).alias("dataset_name"), "*"))
    return parts[0].union(parts[1]).union(parts[2])


def publish(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name`` with the dataset's column descriptions.

    An earlier dataset of the same name is replaced.
    """
    described = gold.publishable(df, name)
    described.createOrReplaceTempView(name)
    return described


def published_columns(spark: SparkSession, names: Iterable[str] = GOLD_ORDER) -> DataFrame:
    """``(dataset_name, column_position, column_name, description)`` of published datasets."""
    rows = []
    for name in names:
        for pos, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, pos, f.name, f.metadata.get("comment")))
    return spark.createDataFrame(
        rows, "dataset_name string, column_position int, column_name string, description string")


def write_quality_report(spark: SparkSession, bronze_root: str, silver_root: str, report_root: str,
                         as_of: datetime) -> DataFrame:
    """Count every rule on both layers and store the report as table ``quality_report``."""
    report = checks.quality_report(raw_tables(spark, bronze_root), silver_tables(spark, silver_root), as_of)
    replace_table(report, report_root, "quality_report")
    return read_table(spark, report_root, "quality_report")


def warehouse_refresh(spark: SparkSession, bronze_root: str, warehouse_root: str,
                      as_of: datetime) -> DataFrame:
    """Rebuild silver, then gold, then the quality report, once, in that order.

    One load time serves the whole run.  The first failed stage raises and
    later stages do not run, so gold is only published over a complete
    silver layer.  Returns ``(stage, name, row_count)``.
    """
    silver_root, gold_root = f"{warehouse_root}/silver", f"{warehouse_root}/gold"
    rows = []
    s = load_silver(spark, bronze_root, silver_root, as_of).collect()
    rows += [("silver", r.table_name, r.row_count) for r in s]
    g = build_gold(spark, silver_root, gold_root).collect()
    rows += [("gold", r.dataset_name, r.row_count) for r in g]
    report = write_quality_report(spark, bronze_root, silver_root, f"{warehouse_root}/quality", as_of)
    rows.append(("quality", "quality_report", report.count()))
    return spark.createDataFrame(rows, "stage string, name string, row_count bigint")


def load_bronze_files(spark: SparkSession, delivery: str, bronze_root: str,
                      audit: Audit | None = None) -> DataFrame:
    """Load a delivery folder of extract files (CSV text) into the raw tables.

    Files are read in parallel splits and numbered per file, then validated
    and loaded as :func:`load_bronze` does.  File names are kept relative to
    ``delivery`` (for example ``source_crm/sales_details_0001.csv``).
    """
    return load_bronze(spark, extract.read_extract_lines(spark, delivery), bronze_root, audit)
