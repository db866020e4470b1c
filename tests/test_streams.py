"""Sales streams over files that arrive in several batches, with a restart in between."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

from pyspark.sql import functions as F

from strata import jobs
from strata.schemas import RAW
from strata.session import run_folder
from strata.sources import extract
from strata.sources.tables import read_table
from strata.streaming import delivery
from strata.streaming import sales as streams
from tests.conftest import data_dir

AS_OF = datetime(2026, 1, 1)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _stage_files(spark, work: str) -> list[str]:
    """The raw sales rows split into several Parquet files (same rows, other layout)."""
    raw = jobs.raw(spark, data_dir("odd"), "crm_sales_details")
    raw.repartition(5).write.parquet(f"{work}/staged")
    folder = _local(f"{work}/staged")
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _deliver(files, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(table_dir, os.path.basename(f)))


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


def test_streams_survive_restart_between_batches(spark):
    work = run_folder(spark, "test-streams")
    files = _stage_files(spark, work)
    root = f"{work}/raw"
    table_dir = os.path.join(_local(root), "crm_sales_details.parquet")
    halves = (files[:2], files[2:])
    for part in halves:
        _deliver(part, table_dir)
        s = streams.raw_sales_stream(spark, root, max_files_per_trigger=1)
        streams.clean_sales_stream(s, f"{work}/silver", f"{work}/ck-silver", AS_OF)
        s = streams.raw_sales_stream(spark, root, max_files_per_trigger=1)
        streams.sales_by_order_date_stream(s, f"{work}/by-date", f"{work}/ck-date", AS_OF)
        s = streams.raw_sales_stream(spark, root, max_files_per_trigger=2)
        streams.quality_count_streams(s, f"{work}/quality", f"{work}/ck-quality")

    batch = jobs.silver_sales(spark, data_dir("odd"))
    streamed = spark.read.schema(batch.schema).parquet(f"{work}/silver")
    assert _rows(streamed) == _rows(batch)

    expected = (batch.groupBy(F.col("sls_order_dt").alias("order_date"))
                     .agg(F.count(F.lit(1)).alias("line_count"),
                          F.sum("sls_sales").cast("long").alias("sales_amount")))
    assert _rows(read_table(spark, f"{work}/by-date", "sales_by_order_date")) == _rows(expected)

    counts = dict(streams.quality_counts(spark, f"{work}/quality").collect())
    raw = jobs.raw(spark, data_dir("odd"), "crm_sales_details")
    assert counts["duplicate_line"] == raw.count() - raw.distinct().count()
    assert counts["date_order"] == jobs.check_sales_date_order(spark, data_dir("odd")).count()


def test_delivery_files_keep_every_line_in_order(spark):
    folder = run_folder(spark, "test-delivery-files")
    rows = [("crm/a 1.csv", i, f"line {i}\r" if i % 3 else "") for i in range(1, 3001)] + [("b.csv", 1, "header"), ("b.csv", 2, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(7)
    assert delivery.write_delivery_files(lines, folder) == ["b.csv", "crm/a 1.csv"]
    for name in ("b.csv", "crm/a 1.csv"):
        with open(_local(f"{folder}/{name}"), encoding="utf-8", newline="") as file:
            assert file.read() == "".join(line + "\n" for of, _, line in rows if of == name)
    assert extract.read_extract_lines(spark, _local(f"{folder}/b.csv")).count() == 2


def test_batches_follow_the_size_of_the_table_not_its_files(spark):
    root = run_folder(spark, "test-many-files")
    row = ("SO1", "BK-1", 1, 20240101, 20240102, 20240103, 10, 1, 10)
    lines = spark.createDataFrame([row] * 24, RAW["crm_sales_details"])
    lines.repartition(12).write.parquet(f"{root}/crm_sales_details.parquet")
    runs = os.path.dirname(_local(root))
    before = set(os.listdir(runs))
    assert jobs.stream_silver_sales(spark, root).count() == 24
    assert [tuple(r) for r in jobs.stream_sales_by_order_date(spark, root).collect()] == [(date(2024, 1, 1), 24, 240)]
    assert dict(jobs.stream_quality_counts(spark, root).collect())["duplicate_line"] == 23
    batches = [names for run in set(os.listdir(runs)) - before for folder, _, names in os.walk(f"{runs}/{run}")
               if folder.endswith("/commits")]
    assert [len([n for n in names if n.isdigit()]) for names in batches] == [1] * 4
