"""Appending files to a folder in two steps, so that a stopped append can be finished.

The files are written in full to a hidden folder inside the target folder and
then moved up one by one. A move that was done leaves nothing to move, so an
interrupted append is completed by moving what is left, and no row is lost or
doubled wherever it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lakeform.sinks.fs import hadoop_fs


def append_staged(spark: SparkSession, write: Callable[[str], None], folder: str,
                  on_staged: Callable[[str], None] | None = None) -> None:
    """Append to ``folder`` what ``write`` puts into the folder it is given.

    ``on_staged`` is called with the hidden folder once it is complete and
    before the first move. A caller that records it there can finish the
    append after a stop with :func:`publish`; without the record, the append
    has not happened.
    """
    staging = f"{folder.rstrip('/')}/_load-{uuid.uuid4().hex}"
    write(staging)
    if on_staged is not None:
        on_staged(staging)
    publish(spark, staging)
    fs, path, _ = hadoop_fs(spark, staging)
    fs.delete(path, True)


def publish(spark: SparkSession, staging: str) -> None:
    """Move the data files left in ``staging`` into the folder that holds it; a folder already gone is done."""
    fs, path, jvm = hadoop_fs(spark, staging)
    if not fs.exists(path):
        return
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if not fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(path.getParent(), name)):
            raise OSError(f"cannot move {name} out of {staging}")
