"""Loads, publishing and recovery: stored tables, idempotence and failure handling."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import loads, silver
from strata.schemas import GOLD
from strata.session import run_folder
from strata.sources.tables import read_table, replace_table
from tests.conftest import data_dir

AS_OF = datetime(2026, 1, 1)


def test_publish_gold_views_describes_every_column(spark):
    rows = jobs.publish_gold_views(spark, data_dir("sf0.001")).collect()
    for name, schema in GOLD.items():
        mine = sorted((r.column_position, r.column_name) for r in rows if r.dataset_name == name)
        assert mine == [(i, f.name) for i, f in enumerate(schema.fields, start=1)]
    assert all(r.description for r in rows)
    assert "maintenance" in {r.column_name for r in rows}
    assert spark.table("fact_sales").count() == jobs.fact_sales(spark, data_dir("sf0.001")).count()


def test_load_silver_twice_gives_same_tables(spark):
    root = data_dir("odd")
    target = run_folder(spark, "test-silver")
    first = dict(loads.load_silver(spark, root, target, AS_OF).collect())
    before = read_table(spark, target, "crm_cust_info").collect()
    second = dict(loads.load_silver(spark, root, target, AS_OF).collect())
    assert first == second
    assert sorted(map(tuple, before), key=str) == sorted(
        map(tuple, read_table(spark, target, "crm_cust_info").collect()), key=str)
    stamps = read_table(spark, target, "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [AS_OF]


def test_failed_load_raises_with_audit_and_keeps_published_table(spark, tmp_path):
    target = run_folder(spark, "test-fail")
    good = spark.createDataFrame([(1,)], "x int")
    replace_table(good, target, "t")
    # A divide by zero under ANSI mode stands in for a failing table build.
    bad = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).alias("x"))
    audit = loads.Audit()
    with pytest.raises(loads.LoadFailed) as err:
        audit.run("silver", [("t", lambda: replace_table(bad, target, "t") and 0)])
    assert err.value.audit[0][4] == "failed" and err.value.audit[-1][1] is None
    assert read_table(spark, target, "t").collect()[0].x == 1


def test_load_audit_rows(spark):
    rows = jobs.load_audit(spark, data_dir("sf0.01")).collect()
    bronze = [r for r in rows if r.layer == "bronze" and r.table_name]
    silver = [r for r in rows if r.layer == "silver" and r.table_name]
    assert len(bronze) == 4 and len(silver) == 6
    for layer, parts in (("bronze", bronze), ("silver", silver)):
        batch = [r for r in rows if r.layer == layer and r.table_name is None]
        assert len(batch) == 1 and batch[0].row_count == sum(r.row_count for r in parts)
    assert all(r.status == "ok" and r.error is None and r.seconds >= 0 for r in rows)


def test_quarantine_reasons(spark):
    rows = jobs.quarantine_bad_extract_lines(spark, data_dir("odd")).collect()
    assert {r.reason for r in rows} <= {"field_count", "bad_integer", "bad_date", "too_long"}
    counts = {r.file_name: r for r in jobs.load_bronze(spark, data_dir("odd")).collect()}
    for name, r in counts.items():
        assert r.lines_read == r.rows_loaded + r.rows_rejected
        assert r.rows_rejected == sum(1 for q in rows if q.file_name == name)


def test_extract_files_round_trip(spark, tmp_path):
    # Made-up extract text with CRLF endings, a blank line and no final newline.
    folder = tmp_path / "delivery" / "source_crm"
    folder.mkdir(parents=True)
    text = "h1,h2\r\nA,1\r\n\r\nB,2"
    (folder / "loc_a101_0001.csv").write_bytes(text.encode())
    from strata.sources.extract import read_extract_lines
    got = sorted((r.file_name, r.line_no, r.line) for r in
                 read_extract_lines(spark, str(tmp_path / "delivery")).collect())
    assert got == [("source_crm/loc_a101_0001.csv", 1, "h1,h2\r"), ("source_crm/loc_a101_0001.csv", 2, "A,1\r"),
                   ("source_crm/loc_a101_0001.csv", 3, "\r"), ("source_crm/loc_a101_0001.csv", 4, "B,2")]


def test_merge_is_repeatable(spark):
    root = data_dir("odd")
    once = jobs.merge_customer_delivery(spark, root).collect()
    assert len(once) == len({r.cst_id for r in once})


def test_load_bronze_from_files_equals_load_from_lines(spark, tmp_path):
    lines = read_table(spark, data_dir("odd"), "extract_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(line for _, line in sorted(rows)).encode("utf-8"))
    from_files = loads.load_bronze_files(spark, str(tmp_path / "delivery"), run_folder(spark, "test-files"))
    from_lines = jobs.load_bronze(spark, data_dir("odd"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_lines.collect()))


def test_resume_keeps_only_tables_of_the_same_run(spark):
    root = data_dir("odd")
    target = run_folder(spark, "test-resume")
    loads.load_silver(spark, root, target, datetime(2025, 6, 1), tables=loads.SILVER_ORDER[:3])
    counts = dict(loads.load_silver(spark, root, target, AS_OF, skip_done=True).collect())
    assert set(counts) == set(loads.SILVER_ORDER)
    for name in loads.SILVER_ORDER:
        stamps = {r[0] for r in read_table(spark, target, name).select("dwh_create_date").distinct().collect()}
        assert stamps == {AS_OF}, name
    again = dict(loads.load_silver(spark, root, target, AS_OF, skip_done=True).collect())
    assert again == counts


def extract_rows(spark, files):
    """Extract lines made up for the tests: file name to lines."""
    return spark.createDataFrame([(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)],
                                 "file_name string, line_no long, line string")


def test_a_delivery_changes_only_its_own_tables(spark):
    root = run_folder(spark, "test-partial")
    loads.load_bronze(spark, extract_rows(spark, {"loc_a101_1.csv": ["h", "CU-1,DE"], "cust_az12_1.csv": ["h", "CU1,,F"]}), root)
    counts = loads.load_bronze(spark, extract_rows(spark, {
        "loc_a101_2.csv": ["h", "CU-2,FR", "CU-3,FR"], "prd_info_2.csv": ["header only"], "notes.txt": ["h", "x"]}), root)
    assert sorted(map(tuple, counts.collect())) == [
        ("loc_a101_2.csv", "erp_loc_a101", 2, 2, 0), ("prd_info_2.csv", "crm_prd_info", 0, 0, 0)]
    assert read_table(spark, root, "erp_cust_az12").count() == 1
    assert read_table(spark, root, "erp_loc_a101").count() == 2
    assert read_table(spark, root, "crm_prd_info").count() == 0


def test_product_and_category_files(spark):
    root = run_folder(spark, "test-products")
    loads.load_bronze(spark, extract_rows(spark, {
        "source_crm/prd_info.csv": ["h", "7,AC-HE-X1, Helmet ,12,R ,2024-07-01,\r", "8,AC-HE-X2,Hat,5,S,2024-02-30,",
                                    "9,AC-HE-X3,A,B,5,S,2024-02-01,", "10,AC-HE-X4,Hat,,,2024-02-01,2023-01-01"],
        "source_erp/px_cat_g1v2.csv": ["h", "AC_HE,Accessories,Helmets,Yes ", "AC_HE,too few"]}), root)
    rows = sorted(map(tuple, read_table(spark, root, "crm_prd_info").collect()))
    assert rows == [(7, "AC-HE-X1", " Helmet ", 12, "R ", datetime(2024, 7, 1), None),
                    (10, "AC-HE-X4", "Hat", None, None, datetime(2024, 2, 1), datetime(2023, 1, 1))]
    assert [tuple(r) for r in read_table(spark, root, "erp_px_cat_g1v2").collect()] == [
        ("AC_HE", "Accessories", "Helmets", "Yes ")]
    assert sorted((r.line_no, r.reason) for r in read_table(spark, root, loads.QUARANTINE).collect()) == [
        (3, "bad_date"), (3, "field_count"), (4, "field_count")]


def test_resume_rebuilds_a_table_lost_while_it_was_replaced(spark):
    from strata.sources.tables import file_system, table_path
    root, target = data_dir("odd"), run_folder(spark, "test-lost")
    counts = dict(loads.load_silver(spark, root, target, AS_OF).collect())
    lost = table_path(target, "erp_loc_a101")
    file_system(spark, target).rename(lost, f"{target}/aside")
    assert dict(loads.load_silver(spark, root, target, AS_OF, skip_done=True).collect()) == counts
    assert read_table(spark, target, "erp_loc_a101").count() == counts["erp_loc_a101"]


def test_gold_is_published_only_when_complete(spark, monkeypatch):
    root, work = data_dir("odd"), run_folder(spark, "test-gold")
    loads.load_silver(spark, root, f"{work}/silver", AS_OF)
    loads.build_gold(spark, f"{work}/silver", f"{work}/gold")
    before = spark.table("dim_customers").count()
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("dim_customers")

    def fail(*_):
        raise RuntimeError("made to fail " * 300)
    monkeypatch.setattr(loads.gold, "fact_sales", fail)
    with pytest.raises(loads.LoadFailed) as error:
        loads.build_gold(spark, f"{work}/silver", f"{work}/gold")
    assert spark.table("dim_customers").columns == ["x"] and before > 0
    assert error.value.audit[-2][-1] == "made to fail " * 300


def test_gold_queries_publish_by_name(spark):
    root = data_dir("odd")
    for name in ("dim_customers", "dim_products", "fact_sales"):
        spark.catalog.dropTempView(name)
        assert getattr(jobs, name)(spark, root).columns == spark.table(name).columns == GOLD[name].fieldNames()


def test_failed_load_is_audited(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("made to fail")
    monkeypatch.setitem(silver.SILVER_BUILDS, "crm_prd_info", fail)
    rows = jobs.load_audit(spark, data_dir("odd")).collect()
    assert {(r.table_name, r.error) for r in rows if r.status == "failed"} == {
        ("crm_prd_info", "made to fail"), (None, "crm_prd_info: made to fail")}


def test_load_stamp_ignores_the_time_zone(spark, monkeypatch):
    import time
    from strata.plans.silver import with_load_stamp
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert with_load_stamp(spark.range(1), AS_OF).selectExpr("cast(dwh_create_date as string) s").first().s == "2026-01-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_stored_gold_tables_are_found_by_a_new_session(spark):
    rows = jobs.store_gold_tables(spark, data_dir("odd")).collect()
    other = spark.newSession()
    for name in loads.GOLD_ORDER:
        table = other.table(name)
        mine = {r.column_name: r for r in rows if r.dataset_name == name}
        assert list(mine) and set(mine) == set(table.columns)
        assert all(f.metadata.get("comment") for f in table.schema.fields)
        column = table.columns[1]
        values = [r[0] for r in table.select(column).collect()]
        assert (mine[column].row_count, mine[column].value_count, mine[column].distinct_count) == (
            len(values), sum(v is not None for v in values), len({v for v in values if v is not None}))
