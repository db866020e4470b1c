"""Ingest delivered extract files as they land in a folder.

Each micro-batch takes newly arrived files (the file source remembers them
in its checkpoint, so a file seen again after a restart is not loaded
twice), numbers their lines, validates them like the batch raw load,
appends good rows to the raw tables, writes bad lines to the quarantine and
records per-file counts.  Every output of a batch goes to a folder named by
the batch id and is overwritten when the batch is replayed, so a restart
mid-batch does not double rows.  Tables are partitioned by ``ingest_batch``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strata.sources import extract
from strata.sources.tables import file_system, table_path

QUARANTINE = "quarantine"
LOAD_COUNTS = "load_counts"


def write_delivery_files(lines: DataFrame, folder: str) -> list[str]:
    """Write each file of ``lines`` (``file_name``, ``line_no``, ``line``) as a text file under ``folder``.

    Every line ends in a newline, the last one too.  One task writes each file, line by line
    after a sort, and the file is then moved to its name.  Returns the file names.
    """
    spark = lines.sparkSession
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(names)), "file int, file_name string")
    # A number as partition column keeps the order of lines: for text Spark would sort again, by file alone.
    (lines.join(numbers, "file_name").repartition("file").sortWithinPartitions("file", "line_no").select("file", "line")
     .write.partitionBy("file").option("lineSep", "\n").option("compression", "none").text(f"{folder}/_written"))
    fs = file_system(spark, folder)
    for i, name in enumerate(names):
        written = f"{folder}/_written/file={i}"
        fs.mkdirs(f"{folder}/{name}".rpartition("/")[0])
        fs.rename(f"{written}/{fs.names(written)[0]}", f"{folder}/{name}")
    return names


def _write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path(root, table)}/ingest_batch={batch_id}")


def ingest_landing(spark: SparkSession, landing: str, raw_root: str, checkpoint: str,
                   files_per_trigger: int = 1):
    """Start ingesting files that land under ``landing``; returns the running query."""
    root_uri = extract.qualified(spark, landing)
    reader = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
              .option("recursiveFileLookup", "true"))
    scanned = extract.scan_text(reader, landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = extract.number_lines(extract.with_read_position(batch), root_uri)
        parsed = extract.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table in extract.DELIVERED_TABLES:
                _write_batch(extract.typed_rows(parsed, table), raw_root, table, batch_id)
            _write_batch(extract.rejected_lines(parsed), raw_root, QUARANTINE, batch_id)
            _write_batch(extract.file_counts(parsed, extract.delivered_files(lines)), raw_root, LOAD_COUNTS, batch_id)
        finally:
            parsed.unpersist()

    return (scanned.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process).start())


def ingested_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-file counts of every batch ingested so far."""
    return (spark.read.parquet(table_path(raw_root, LOAD_COUNTS))
            .select("file_name", "table_name", "lines_read", "rows_loaded", "rows_rejected"))
