"""Small file-system helpers on the Hadoop FileSystem of the session.

They run on the driver and touch only metadata or tiny pointer files, so
they work the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path, jvm) for ``path``."""
    sc = spark.sparkContext
    jvm = sc._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small UTF-8 file, or None if it does not exist."""
    fs, p, jvm = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return "\n".join(lines)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file by writing a sibling and renaming it over ``path``."""
    fs, p, jvm = hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # A rename replaces the file in one step on local and POSIX-like file systems; elsewhere it has to be told to.
    if not fs.rename(tmp, p):
        hadoop = jvm.org.apache.hadoop.fs
        kind = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(kind, 1)
        options[0] = kind.OVERWRITE
        hadoop.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, p, options)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """``path`` itself, or the visible files in it if it is a folder."""
    fs, p, _ = hadoop_fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return [path]
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names) if not n.startswith(("_", "."))]


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder on storage that the driver and all executors share.

    It lies in the session's checkpoint folder or, if that is unset, in the
    warehouse folder; never in a machine-local temporary folder. Used for
    intermediate tables, stream sinks and tables a job keeps between runs.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return f"{base.rstrip('/')}/lakeform-{name}-{uuid.uuid4().hex[:12]}"
