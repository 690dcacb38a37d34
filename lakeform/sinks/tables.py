"""Table targets: the operational database and the warehouse.

:class:`JdbcTarget` writes through Spark's JDBC data source (any database with
a JDBC driver on the classpath). :class:`PathTarget` keeps each table as a
Parquet folder under a root path, for deployments that use the file system as
the serving layer, and for tests where no database is available.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeform.sinks.fs import read_small_text, write_small_text
from lakeform.sinks.staged import append_staged, publish


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing ``df`` to the cluster's checkpoint folder.

    Used before a replace so that a failing read fails before the target is
    touched. Requires ``spark.checkpoint.dir`` (set by the cluster) so the
    rows survive the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before replacing tables")
    return df.checkpoint(eager=True)


class TableTarget:
    """Where conformed rows are appended or replaced.

    An append is first written where readers don't see it. ``on_staged`` is
    then called with a text that names it, and after a stop ``finish`` takes
    that text to complete the append, once. A replace can note what the table
    ``holds`` from then on (a short text), in the same step. It calls
    ``before_swap`` when the new rows are written and only the switch is left.

    Where ``reads_staged`` is true, ``staged_rows`` reads the rows of a staged
    append at little cost, so other sinks can be written from them.
    """

    reads_staged = False

    def staged_rows(self, spark: SparkSession, staged: str, schema: StructType) -> DataFrame:
        raise NotImplementedError

    def append(self, df: DataFrame, table: str, on_staged: Callable[[str], None] | None = None) -> None:
        raise NotImplementedError

    def finish(self, spark: SparkSession, staged: str) -> None:
        raise NotImplementedError

    def replace(self, df: DataFrame, table: str, holds: str | None = None, before_swap: Callable[[], None] = lambda: None) -> None:
        raise NotImplementedError

    def holds(self, spark: SparkSession, table: str) -> str | None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, spark: SparkSession, table: str) -> bool:
        raise NotImplementedError


def moving_statements(staging: str, table: str, columns: list[str], log_table: str, replaces: bool, holds: str | None) -> list[str]:
    """The transaction that moves the rows of ``staging`` into ``table`` and notes it.

    The log's primary key refuses a move that was made before, and with it the
    whole transaction.
    """
    names = ", ".join(columns)
    noted = "NULL" if holds is None else "'" + holds.replace("'", "''") + "'"
    note = f"INSERT INTO {log_table} VALUES ('{staging}', '{table}', {int(replaces)}, {noted})"
    move = f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"
    if not replaces:
        return [note, move]
    return [f"DELETE FROM {log_table} WHERE target = '{table}' AND replaces = 1", note, f"DELETE FROM {table}", move]


class JdbcTarget(TableTarget):
    """A database reached through JDBC.

    Rows go to a staging table first, over up to ``num_partitions`` connections
    with ``batchsize`` rows per insert. One transaction then moves them into
    the table and notes it in ``log_table`` (created when absent), so an append
    happens once wherever it stops, and readers see a replaced table's old or
    new rows. A staging table is dropped after its transaction; those that a
    stop left behind stay for the operator.
    """

    def __init__(self, url: str, properties: dict | None = None, batchsize: int = 10000,
                 num_partitions: int | None = None, log_table: str = "lakeform_loads"):
        self.url = url
        self.properties = dict(properties or {})
        self.batchsize = batchsize
        self.num_partitions = num_partitions
        self.log_table = log_table

    def _stage(self, df: DataFrame, table: str) -> str:
        staging = f"{table}_load_{uuid.uuid4().hex[:16]}"
        w = df.write.format("jdbc").mode("errorifexists").option("url", self.url).option("batchsize", self.batchsize)
        if self.num_partitions:
            w = w.option("numPartitions", self.num_partitions)
        w.options(**self.properties).option("dbtable", staging).save()
        return staging

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        settings = jvm.java.util.Properties()
        for k, v in self.properties.items():
            settings.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, settings)

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run ``statements`` as one transaction."""
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        finally:
            connection.close()

    def _log(self, spark: SparkSession, where: str) -> list:
        return self.read(spark, self.log_table).where(where).collect() if self.exists(spark, self.log_table) else []

    def _move(self, spark: SparkSession, staging: str, table: str, replaces: bool, holds: str | None = None) -> None:
        if not self.exists(spark, self.log_table):
            self._execute(spark, [f"CREATE TABLE {self.log_table} (staging VARCHAR(200) PRIMARY KEY, target VARCHAR(200), replaces INT, holds VARCHAR(2000))"])
        if not self.exists(spark, table):
            # Made by the writer, so that its column types are those of an ordinary load.
            self._empty_like(spark, staging, table)
        self._execute(spark, moving_statements(staging, table, self._column_names(spark, staging), self.log_table, replaces, holds))

    def _column_names(self, spark: SparkSession, table: str) -> list[str]:
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return [dialect.quoteIdentifier(c) for c in self.read(spark, table).columns]

    def _empty_like(self, spark: SparkSession, staging: str, table: str) -> None:
        empty = self.read(spark, staging).limit(0)
        empty.write.format("jdbc").mode("append").option("url", self.url).options(**self.properties).option("dbtable", table).save()

    def append(self, df: DataFrame, table: str, on_staged: Callable[[str], None] | None = None) -> None:
        spark, staging = df.sparkSession, self._stage(df, table)
        if on_staged is not None:
            on_staged(staging)
        self._move(spark, staging, table, replaces=False)
        self._execute(spark, [f"DROP TABLE {staging}"])

    def finish(self, spark: SparkSession, staged: str) -> None:
        if not self._log(spark, f"staging = '{staged}'"):
            self._move(spark, staged, staged.rsplit("_load_", 1)[0], replaces=False)

    def replace(self, df: DataFrame, table: str, holds: str | None = None, before_swap: Callable[[], None] = lambda: None) -> None:
        spark, staging = df.sparkSession, self._stage(df, table)
        before_swap()
        self._move(spark, staging, table, True, holds)
        self._execute(spark, [f"DROP TABLE {staging}"])

    def holds(self, spark: SparkSession, table: str) -> str | None:
        noted = self._log(spark, f"target = '{table}' AND replaces = 1")
        return noted[0]["holds"] if noted else None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", self.url).options(**self.properties).option("dbtable", table).load()

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
            return True
        except Exception:
            return False


class PathTarget(TableTarget):
    """Tables as Parquet folders under ``root``.

    A replace writes a new version folder and then moves a small pointer file,
    so readers see the old or the new rows, never a mix; old versions are left
    for the operator to expire. The pointer's second line is what it holds.
    """

    reads_staged = True

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def staged_rows(self, spark: SparkSession, staged: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(staged)

    def _table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _pointer(self, spark: SparkSession, table: str) -> list[str]:
        return (read_small_text(spark, f"{self._table_root(table)}/_CURRENT") or "").split("\n", 1)

    def location(self, spark: SparkSession, table: str) -> str:
        return f"{self._table_root(table)}/{self._pointer(spark, table)[0].strip() or 'data'}"

    def append(self, df: DataFrame, table: str, on_staged: Callable[[str], None] | None = None) -> None:
        spark = df.sparkSession
        append_staged(spark, df.write.parquet, self.location(spark, table), on_staged)

    def finish(self, spark: SparkSession, staged: str) -> None:
        publish(spark, staged)

    def replace(self, df: DataFrame, table: str, holds: str | None = None, before_swap: Callable[[], None] = lambda: None) -> None:
        spark = df.sparkSession
        version = f"v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self._table_root(table)}/{version}")
        before_swap()
        write_small_text(spark, f"{self._table_root(table)}/_CURRENT", version if holds is None else f"{version}\n{holds}")

    def holds(self, spark: SparkSession, table: str) -> str | None:
        found = self._pointer(spark, table)
        return found[1] if len(found) > 1 else None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.location(spark, table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
            return True
        except Exception:
            return False
