"""Reading headered delimited files with columns bound by header name.

One Spark CSV scan over many files binds columns by position, so files whose
headers differ in order would silently swap values. Files are therefore
grouped by their exact header (read from the first line of each file, a few
kilobytes per file, probed concurrently like a file listing) and each group is
scanned once with a positional all-string schema. Binding by name happens on
the driver from the probed header; the scan itself stays a plain, splittable
CSV read.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeform.plans.contract import Dialect

SOURCE_FILE = "_source_file"

# An unquoted empty field is NULL and a quoted empty field ("") is the empty
# string. The CSV reader's NULL text defaults to "", which would turn both
# into NULL; a NUL character never occurs in delivered text.
NULL_TEXT = "\u0000"

_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a file name such as ``a[1].csv`` is literal."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def _first_line_reader(spark: SparkSession, encoding: str) -> Callable[[str], str | None]:
    """A function giving the first line of a file; the JVM's classes are looked up once for all files."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    to_path, buffered, decoded = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def first_line(path: str) -> str | None:
        p = to_path(path)
        stream = p.getFileSystem(conf).open(p)
        try:
            line = buffered(decoded(stream, encoding)).readLine()
        finally:
            stream.close()
        return None if line is None else line.lstrip("\ufeff").rstrip("\r")

    return first_line


def parse_header(line: str | None, dialect: Dialect) -> tuple[str, ...]:
    """Split a header line the way the CSV reader does (quotes, backslash escape)."""
    if line is None or line.strip() == "":
        return ()
    row = next(csv.reader([line], delimiter=dialect.delimiter, quotechar='"', escapechar="\\"))
    return tuple(row)


def probe_headers(
    spark: SparkSession, paths: list[str], dialect: Dialect, threads: int = 16
) -> dict[str, tuple[str, ...] | Exception]:
    """Header of every file (empty tuple for a zero-byte file, or the error)."""
    first_line = _first_line_reader(spark, dialect.encoding)

    def one(path: str):
        try:
            return path, parse_header(first_line(path), dialect)
        except Exception as exc:  # a missing or unreadable file fails alone
            return path, exc

    if not paths:
        return {}
    with ThreadPoolExecutor(max_workers=min(threads, len(paths))) as pool:
        return dict(pool.map(one, paths))


def unique_names(header: tuple[str, ...]) -> list[str]:
    """Column names for a header; repeated names (case-insensitive) get their position."""
    seen: dict[str, int] = {}
    for h in header:
        seen[h.lower()] = seen.get(h.lower(), 0) + 1
    names = []
    for i, h in enumerate(header):
        name = h if h != "" else f"_c{i}"
        if seen.get(h.lower(), 0) > 1:
            name = f"{h}{i}"
        names.append(name)
    return names


@dataclass
class FileGroup:
    """Files sharing one header, scanned together."""

    header: tuple[str, ...]
    paths: list[str]
    frame: DataFrame | None  # None for files with no header at all


def source_path_column() -> Column:
    """Decoded path of the file each row came from."""
    path = F.col("_metadata.file_path")
    # Most paths hold nothing to decode, which is cheap to see for each row.
    return F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def read_group(
    spark: SparkSession, paths: list[str], header: tuple[str, ...], dialect: Dialect
) -> DataFrame:
    """Scan files that share ``header``; adds the decoded source path column."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(header))])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", dialect.delimiter)
        .option("encoding", dialect.encoding)
        .option("emptyValue", "")
        .option("nullValue", NULL_TEXT)
        .option("mode", "PERMISSIVE")
        .csv([escape_glob(p) for p in paths])
    )
    names = unique_names(header)
    return df.select(
        *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)],
        source_path_column().alias(SOURCE_FILE),
    )


def read_delimited(
    spark: SparkSession, paths: list[str], dialect: Dialect
) -> tuple[list[FileGroup], dict[str, Exception]]:
    """Group files by header and scan each group once.

    Returns the groups and the files that could not be probed. A file with no
    header line (zero bytes) forms a group without a frame.
    """
    headers = probe_headers(spark, paths, dialect)
    failed = {p: h for p, h in headers.items() if isinstance(h, Exception)}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        h = headers[p]
        if not isinstance(h, Exception):
            by_header.setdefault(h, []).append(p)
    groups = []
    for header, group_paths in by_header.items():
        frame = read_group(spark, group_paths, header, dialect) if header else None
        groups.append(FileGroup(header, group_paths, frame))
    return groups, failed


def is_hidden(path: str) -> bool:
    """File names that Spark's file readers skip, even when named explicitly."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.startswith(("_", "."))


def readable_copy(spark: SparkSession, path: str, folder: str) -> str:
    """Copy a hidden-named file to a visible name under ``folder`` so Spark reads it.

    Only files whose names start with '_' or '.' need this (they are usually
    tiny markers); the copy streams through the driver's file-system client.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(path)
    dst = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.txt")
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, conf)
    return dst.toString()
