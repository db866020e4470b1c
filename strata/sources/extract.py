"""Delivered extract files: lines to typed raw rows, with bad lines set aside.

A delivery holds comma-separated files of up to six kinds, one per raw table, whose fields
bind to the table's columns by position.  Line 1 of each file is a header.
One final carriage return is removed from each line; fields split on every
comma (quotes are data, padding is kept) and an empty field is NULL.

A data line is bad, for the first reason that applies, when

1. ``field_count`` -- its number of fields differs from the table's width
   (a blank line has one empty field);
2. ``bad_integer`` -- an integer field is not an optional minus and digits
   within the column's range;
3. ``bad_date`` -- a date field is not a real ``yyyy-MM-dd`` date;
4. ``too_long`` -- a text field exceeds the warehouse's text limit.

All tests are built-in column expressions over the split line, so parsing is
a row-local projection with no shuffle and no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW, TEXT_LIMIT
from strata.session import run_folder
from strata.sources.tables import file_system

# Name fragment of each delivered file and the raw table it loads.
FILE_TABLES = (
    ("cust_info", "crm_cust_info"),
    ("prd_info", "crm_prd_info"),
    ("sales_details", "crm_sales_details"),
    ("cust_az12", "erp_cust_az12"),
    ("loc_a101", "erp_loc_a101"),
    ("px_cat_g1v2", "erp_px_cat_g1v2"),
)
DELIVERED_TABLES = tuple(t for _, t in FILE_TABLES)
REASONS = ("field_count", "bad_integer", "bad_date", "too_long")

# \\z is the very end; $ would also match before a line end.
_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def table_of(file_name: Column) -> Column:
    """The raw table a delivered file loads, from its name; NULL for other files."""
    expr = None
    for fragment, table in FILE_TABLES:
        cond = file_name.contains(fragment)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def _field(i: int) -> Column:
    return F.nullif(F.get(F.col("fields"), i), F.lit(""))


def _kind(dtype: T.DataType) -> str:
    """How a field of this type is written: ``int``, ``bigint``, ``date`` or ``text``."""
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return "date"
    return dtype.simpleString() if isinstance(dtype, (T.IntegerType, T.LongType)) else "text"


def _reason(text_limit: int) -> Column:
    """The first rule that a line's ``fields`` break, given the ``kinds`` of its table's columns.

    One expression serves all tables, so the generated code stays small.
    """
    def any_field(bad):
        return F.exists(F.arrays_zip("fields", "kinds"),
                        lambda f: (f["fields"] != "") & F.coalesce(bad(f["fields"], f["kinds"]), F.lit(False)))

    def bad_integer(value, kind):
        whole = value.rlike(_INT_PATTERN)
        return (((kind == "int") & ~(whole & value.try_cast("int").isNotNull()))
                | ((kind == "bigint") & ~(whole & value.try_cast("bigint").isNotNull())))

    def bad_date(value, kind):
        return (kind == "date") & ~(value.rlike(_DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull())

    return (F.when(F.size("fields") != F.size("kinds"), F.lit("field_count"))
             .when(any_field(bad_integer), F.lit("bad_integer"))
             .when(any_field(bad_date), F.lit("bad_date"))
             .when(any_field(lambda value, kind: (kind == "text") & (F.length(value) > text_limit)),
                   F.lit("too_long")))


def parse_lines(lines: DataFrame, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Validate the data lines of delivered files.

    Input columns: ``file_name``, ``line_no`` (from 1) and ``line``.  Output
    adds ``table_name``, the split ``fields`` and ``reason`` (NULL for a good
    line).  Header lines and lines of unknown files are dropped.
    """
    body = F.regexp_replace(F.col("line"), "\\r\\z", "")
    out = (lines.filter(F.col("line_no") > 1)
                .withColumn("table_name", table_of(F.col("file_name")))
                .filter(F.col("table_name").isNotNull())
                .withColumn("fields", F.split(body, ",", -1)))
    return _judged(out, text_limit)


def _judged(split: DataFrame, text_limit: int) -> DataFrame:
    """Add the first ``reason`` why the ``fields`` of a line do not fit its table (NULL: they do)."""
    kinds = F.create_map(*[x for table in DELIVERED_TABLES for x in (
        F.lit(table), F.array(*[F.lit(_kind(f.dataType)) for f in RAW[table].fields]))])
    return split.withColumn("kinds", kinds[F.col("table_name")]).withColumn("reason", _reason(text_limit)).drop("kinds")


@contextmanager
def parsed_once(lines: DataFrame, *by: str) -> Iterator[DataFrame]:
    """The result of :func:`parse_lines`, stored by table (and ``by``) while it is in use.

    Several tables can then be loaded from one delivery, each reading its own lines only.
    """
    spark, folder = lines.sparkSession, run_folder(lines.sparkSession, "parsed-lines")
    parsed = parse_lines(lines)
    parsed.write.partitionBy("table_name", *by).parquet(folder)
    try:
        yield spark.read.schema(parsed.schema).parquet(folder)
    finally:
        file_system(spark, folder).delete(folder)


# A field in quotes up to the separator or end that follows, or one that does not begin with a quote.
_QUOTED_FIELD = r'"(?:[^"]|"")*"(?=[,;]|\z)|(?!")[^,;]*'


def read_again(rejected: DataFrame, text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Bad lines read with semicolons as separators too, and with fields in double quotes.

    Separators inside quotes are text, and a doubled quote stands for one.  Adds ``table_name``,
    ``fields`` and ``reason`` as :func:`parse_lines` does; a wrongly quoted line keeps ``bad_quotes``.
    """
    body = F.regexp_replace("line", "\\r\\z", "")
    well_quoted = F.concat(F.lit(","), body).rlike(rf"\A(?:[,;](?:{_QUOTED_FIELD}))*\z")
    found = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(f"[,;]({_QUOTED_FIELD})"), F.lit(1))
    fields = F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
                         .otherwise(f))
    return _judged(rejected.withColumn("table_name", table_of(F.col("file_name"))).withColumn("fields", fields), text_limit).withColumn(
        "reason", F.when(~well_quoted, "bad_quotes").otherwise(F.col("reason")))


def typed_rows(parsed: DataFrame, table: str, position: Sequence[str] = ()) -> DataFrame:
    """Good lines of ``table``'s files as typed rows in the table's declared schema.

    Times are midnight of the delivered date.  ``position`` names columns of
    ``parsed`` to keep in front, such as ``file_name`` and ``line_no``.
    """
    cols = []
    for i, f in enumerate(RAW[table].fields):
        v = _field(i)
        if isinstance(f.dataType, T.DateType):
            v = F.to_date(v, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampNTZType):
            v = F.to_date(v, "yyyy-MM-dd").cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            v = v.cast(f.dataType)
        cols.append(v.alias(f.name))
    good = parsed.filter((F.col("table_name") == table) & F.col("reason").isNull())
    return good.select(*position, *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Bad data lines with the line exactly as delivered and the first failing reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def delivered_files(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``table_name`` of every file that loads a raw table, also of those with only a header."""
    return (lines.select("file_name").distinct().withColumn("table_name", table_of(F.col("file_name")))
                 .filter(F.col("table_name").isNotNull()))


def file_counts(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: data lines read, rows loaded and rows rejected."""
    counts = (parsed.groupBy("file_name")
                    .agg(F.count(F.lit(1)).alias("lines_read"),
                         F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                         F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")))
    return files.join(counts, "file_name", "left").na.fill(0)


def number_lines(scanned: DataFrame, root_uri: str) -> DataFrame:
    """Give text lines their 1-based line number within their file.

    ``root_uri`` is the path part of the folder the files were read from;
    ``file_name`` becomes the path below it.  ``scanned`` has ``file_path``, ``block_start`` (the byte offset of the
    file split the line was read from), ``pos`` (a per-task position taken in
    read order) and ``line``.  A line belongs to the split it starts in, so
    its number is the count of lines in earlier splits of the same file plus
    its place in its own split.  Only one row per split is aggregated and
    windowed, so large files are numbered in parallel.
    """
    blocks = scanned.groupBy("file_path", "block_start").agg(F.min("pos").alias("__first"),
                                                            F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = scanned.join(blocks, ["file_path", "block_start"])
    prefix = root_uri.rstrip("/") + "/"
    path = F.url_decode(F.regexp_replace(F.col("file_path"), "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", ""))
    name = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)
    return numbered.select(name.alias("file_name"),
                           (F.col("pos") - F.col("__first") + F.col("__before") + 1).alias("line_no"),
                           "line")


def scan_text(reader, path: str) -> DataFrame:
    """Scan text files split on newlines only (carriage returns stay in the line).

    Each line carries its file and the byte offset of the file split it was
    read from; add a read position with :func:`with_read_position`.
    """
    df = reader.option("lineSep", "\n").text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("value").alias("line"))


def with_read_position(scanned: DataFrame) -> DataFrame:
    """Tag lines with a position that increases in read order within each task."""
    return scanned.withColumn("pos", F.monotonically_increasing_id())


def qualified(spark: SparkSession, path: str) -> str:
    """The absolute path part of ``path``'s qualified URI (no scheme or authority)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath()


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files under ``path`` as ``(file_name, line_no, line)`` rows.

    ``file_name`` is the path relative to ``path``.  Files are split and read
    in parallel; see :func:`number_lines`.
    """
    scanned = with_read_position(scan_text(spark.read.option("recursiveFileLookup", "true"), path))
    return number_lines(scanned, qualified(spark, path))

