"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 10
MIN_DOCS = 2


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def _join_without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions (ascending), joined again; linear in the lines."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    return F.array_join(
        F.flatten(F.zip_with(before, after, lambda p, q: F.slice(lines, p + 2, q - p - 1))), "\n"
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``text_col`` rebuilt, and ``n_lines`` and ``n_dropped`` added.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents is dropped, except in the document with the
    smallest id that holds it. Rows that share an id count as one document.
    A NULL or empty text is one empty line and becomes the empty text; a row
    with a NULL id keeps all its lines. Other columns pass through; columns
    already named ``n_lines`` or ``n_dropped`` are replaced.

    Lines travel as 128-bit hashes. They are first grouped by hash and
    document, so a line that a third of all documents hold is summed in
    parts before its parts meet.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    keys = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.posexplode(lines).alias("pos", "line"))
        .select("id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = (
        keys.select("h1", "h2", "id").distinct()
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("owner"))
        .where(F.col("holders") >= min_docs)
        .select("h1", "h2", "owner")
    )
    dropped = (
        keys.join(shared, ["h1", "h2"])
        .where(F.col("id") != F.col("owner"))
        .groupBy("id").agg(F.collect_set(F.struct("pos", "h1", "h2")).alias("_drop"))
        .withColumnRenamed("id", "_drop_id")
    )
    found = docs.join(dropped, F.col(id_col) == F.col("_drop_id"), "left").withColumn("_lines", lines)
    # Rows may share an id with different texts: a position counts only where the row's own line has that hash.
    own = F.filter(
        F.coalesce("_drop", F.array().cast("array<struct<pos:int,h1:bigint,h2:bigint>>")),
        lambda d: F.xxhash64(line_key(F.get(F.col("_lines"), d["pos"]))) == d["h1"],
    )
    positions = F.array_sort(F.transform(own, lambda d: d["pos"]))
    return (
        found.withColumn("_at", positions)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.size("_at").cast("long"))
        .withColumn(text_col, _join_without(F.col("_lines"), F.col("_at")))
        .drop("_drop", "_drop_id", "_lines", "_at")
    )


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the ``documents`` table: lines, dropped lines and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
