"""Table IO for a warehouse folder.

A table named ``t`` under a root folder lives at ``<root>/t.parquet``.  Given tables are
plain Parquet files or folders there.  A table that this library stores is a folder of
parts.  Each part is a Parquet folder that never changes once it is written, and every
version of the table is one small file in ``_versions`` that names its parts.  A new
version appears in a single step after all its parts are complete, so a reader finds the
table at any time and never a mix of two versions, and a stop part way leaves the last
version in place.  This needs no atomic renames of folders.

Parts that no version names any more are deleted two versions later if this process
wrote them.  Others stay, since somebody may still read them; their owner may remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The part that makes up a table which is always replaced as a whole.
WHOLE = "all"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               parts: Collection[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, or only some ``parts`` of a stored table.

    With ``schema`` the declared columns are read by name (no schema
    inference pass over file footers) and returned in declared order.
    """
    current = version(spark, root, name)
    folders = [table_path(root, name)] if current is None else [
        f"{table_path(root, name)}/{folder}" for part, folder in current["parts"].items()
        if folder and (parts is None or part in parts)]
    if schema is None:
        return spark.read.parquet(*folders)
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(*folders)
    # Folders by value add a column; keep the declared ones.
    return df.select(*schema.fieldNames()) if df.columns != schema.fieldNames() else df


class _FS:
    """Thin access to the Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self.fs.getFileStatus(self.path(p)).isDirectory())

    def names(self, p: str) -> list[str]:
        return [status.getPath().getName() for status in self.fs.listStatus(self.path(p))]

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def fingerprint(self, p: str) -> str:
        """A digest of the files under ``p``: names, sizes and modification times."""
        import hashlib
        digest = hashlib.sha1()
        if self.exists(p):
            it = self.fs.listFiles(self.path(p), True)
            entries = []
            while it.hasNext():
                st = it.next()
                entries.append(f"{st.getPath().toUri().getPath()}|{st.getLen()}|{st.getModificationTime()}")
            for e in sorted(entries):
                digest.update(e.encode("utf-8"))
        return digest.hexdigest()


def file_system(spark: SparkSession, path: str) -> _FS:
    return _FS(spark, path)


def version(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest version of a stored table: ``number``, ``parts`` (their folders by name) and notes.

    None if the table is a given one or does not exist.
    """
    folder = f"{table_path(root, name)}/_versions"
    fs = file_system(spark, folder)
    numbers = [n for n in fs.names(folder) if n.isdigit()] if fs.exists(folder) else []
    return json.loads(fs.read_text(f"{folder}/{max(numbers)}")) if numbers else None


# What this process wrote: folders of parts, and the last versions of each table with their folders.
_folders: set[str] = set()
_versions: dict[str, list[tuple[str, set[str]]]] = {}


def commit(spark: SparkSession, root: str, name: str, parts: dict[str, str | None], **notes) -> None:
    """Make ``parts`` the content of a stored table, with ``notes`` about them, in a single step.

    A part without a folder has no rows.
    """
    path, current = table_path(root, name), version(spark, root, name)
    fs, number = file_system(spark, path), current["number"] + 1 if current else 1
    target = f"{path}/_versions/{number:012d}"
    draft = f"{path}/_versions/_{uuid.uuid4().hex}"
    fs.write_text(draft, json.dumps({"number": number, "parts": parts} | notes))
    if fs.exists(target):
        fs.delete(draft)
        raise RuntimeError(f"another writer changed {path}")
    fs.rename(draft, target)
    mine = _versions.setdefault(path, [])
    mine.append((target, {f"{path}/{folder}" for folder in parts.values() if folder}))
    if len(mine) > 2:
        old, folders = mine.pop(0)
        fs.delete(old)
        for folder in (folders & _folders) - mine[0][1] - mine[1][1]:
            fs.delete(folder)
            _folders.discard(folder)


def write_parts(df: DataFrame, root: str, name: str, by: str | None = None) -> dict[str, str]:
    """Write ``df`` into a new folder of a stored table; :func:`commit` then makes it part of the table.

    Returns the folder under the name ``WHOLE``, or with ``by`` one folder for each of its
    values, in one job.  A failed write removes its folder and raises.
    """
    path, folder = table_path(root, name), uuid.uuid4().hex[:16]
    fs = file_system(df.sparkSession, path)
    # Stored tables are written once and kept, so the smaller files are worth some more work.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    try:
        (writer.partitionBy(by) if by else writer).parquet(f"{path}/{folder}")
    except Exception:
        if fs.exists(f"{path}/{folder}"):
            fs.delete(f"{path}/{folder}")
        raise
    found = {x.partition("=")[2]: f"{folder}/{x}" for x in fs.names(f"{path}/{folder}") if "=" in x} if by else {WHOLE: folder}
    _folders.update(f"{path}/{part}" for part in found.values())
    return found


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with its rows counted while they are written; read ``rows`` from the observation."""
    rows = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), rows


def store_part(df: DataFrame, root: str, name: str, part: str) -> None:
    """Add ``df`` to a table that grows by parts; a part that is already there stays as it is."""
    current = version(df.sparkSession, root, name) or {"parts": {}}
    if part not in current["parts"]:
        commit(df.sparkSession, root, name, current["parts"] | {part: write_parts(df, root, name)[WHOLE]})


def has_part(spark: SparkSession, root: str, name: str, part: str) -> bool:
    current = version(spark, root, name)
    return current is not None and part in current["parts"]


def replace_table_counted(df: DataFrame, root: str, name: str) -> int:
    """:func:`replace_table`, returning the number of rows written."""
    df, rows = counted(df)
    replace_table(df, root, name)
    return int(rows.get["rows"])


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Write ``df`` as table ``name`` under ``root`` in place of any earlier contents.

    A failed write raises and leaves the table as it was.
    """
    commit(df.sparkSession, root, name, write_parts(df, root, name))
