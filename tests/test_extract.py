"""Extract-line validation on hand-made lines, one per rule."""

from __future__ import annotations

from datetime import date

from strata.sources import extract

# Made-up delivery lines for the test; names and ids are invented.
CUST = "source_crm/cust_info_0001.csv"
LINES = [
    (CUST, 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r", None),
    (CUST, 2, "1,CU1, Ann ,\"Lee\",S,F,2025-01-31\r", None),
    (CUST, 3, "2,CU2,Bo,Ng,M,M,2025-02-30\r", "bad_date"),
    (CUST, 4, "3,CU3,Cy,Ro,M,M,01/02/1980\r", "bad_date"),
    (CUST, 5, "x4,CU4,Di,Su,M,M,2025-01-01\r", "bad_integer"),
    (CUST, 6, "5,CU5,Ed,Ka,M,M\r", "field_count"),
    (CUST, 7, "6,CU6,Fa,Li,M,M,2025-01-01,EXTRA\r", "field_count"),
    (CUST, 8, "\r", "field_count"),
    (CUST, 9, "7,CU7," + "é" * 51 + ",Mo,S,F,2025-01-01\r", "too_long"),
    (CUST, 10, "8;CU8,Gu,Pe,S,F,2025-01-01\r", "field_count"),
    (CUST, 11, ",,,,,,", None),
    (CUST, 12, "99999999999999999999,CU9,Ha,Jo,S,F,2025-01-01\r", "bad_integer"),
    (CUST, 13, "-12,CU10,Ia,Ko,S,F,2025-01-01", None),
    (CUST, 14, " 13,CU11,Ja,Lo,S,F,2025-01-01\r", "bad_integer"),
    (CUST, 15, "14,CU12,Ka,Mo,S,F,2024-02-29\r\r", "bad_date"),
]
SALES = "source_crm/sales_details_0001.csv"
SALES_LINES = [
    (SALES, 1, "h\r", None),
    (SALES, 2, "SN1,P-1,5,20250101,20250102,20250103,10,1,10\r", None),
    (SALES, 3, "SN2,P-1,5,20250101,20250102,20250103,12.50,1,10\r", "bad_integer"),
    (SALES, 4, "SN3,P-1,5,20250101,20250102,20250103,10,3000000000,10\r", "bad_integer"),
    (SALES, 5, "SN4,P-1,9223372036854775807,20250101,,,,,\r", None),
]


def test_reasons_and_typed_rows(spark):
    rows = [(f, n, line) for f, n, line, _ in LINES + SALES_LINES]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = extract.parse_lines(lines)
    got = {(r.file_name, r.line_no): r.reason for r in parsed.collect()}
    expected = {(f, n): reason for f, n, _, reason in LINES + SALES_LINES if n > 1}
    assert got == expected
    cust = {r.line_no: r for r in extract.typed_rows(parsed, "crm_cust_info", ("file_name", "line_no")).collect()}
    assert cust[2].cst_firstname == " Ann " and cust[2].cst_lastname == '"Lee"'
    assert cust[2].cst_create_date == date(2025, 1, 31)
    assert cust[11].cst_id is None and cust[11].cst_create_date is None
    assert cust[13].cst_id == -12
    sales = {r.line_no: r for r in extract.typed_rows(parsed, "crm_sales_details", ("file_name", "line_no")).collect()}
    assert sales[5].sls_cust_id == 9223372036854775807 and sales[5].sls_ship_dt is None
    counts = {r.file_name: r for r in extract.file_counts(parsed, extract.delivered_files(lines)).collect()}
    assert counts[CUST].lines_read == 14 and counts[CUST].rows_loaded == 3
    assert counts[SALES].rows_rejected == 2
