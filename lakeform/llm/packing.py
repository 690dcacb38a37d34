"""Pack documents into training sequences of fixed length.

Best fit with conflicts: no sequence holds two documents of one source or of
one group of copies. Open sequences are kept in the order of the room they have
left; from the tightest that is large enough, the search goes on until one has
neither the document's source nor its group in its bitmaps.

Documents are dealt at random to shards of about ``SHARD_DOCS``, and each shard
is packed on its own, so no source or group gathers in one task and the work
grows with the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm import text_arrays as ta
from lakeform.llm.storage import stored

CAPACITY = 2048
SHARD_DOCS = 4096


def best_fit(lengths: list[int], sources: list[int], groups: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the place in it of each piece (0 < length <= capacity), longest first.

    ``sources`` and ``groups`` are small numbers, which become bits.
    """
    open_bins: list[tuple[int, int]] = []  # (room left, bin), in order
    has_source, has_group = [], []
    bins, places = [0] * len(lengths), [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        size, source, group = lengths[k], 1 << sources[k], 1 << groups[k]
        for at in range(bisect_left(open_bins, (size, -1)), len(open_bins)):
            room, b = open_bins[at]
            if not (has_source[b] & source or has_group[b] & group):
                del open_bins[at]
                break
        else:
            room, b = capacity, len(has_source)
            has_source.append(0)
            has_group.append(0)
        has_source[b] |= source
        has_group[b] |= group
        bins[k], places[k] = b, capacity - room
        if room > size:
            insort(open_bins, (room - size, b))
    return bins, places


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, n_words, copies): a document's length in words, and a hash of its words that copies share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for block in ta.text_blocks(batch.column("text")):
                words = ta.words(block, lower=True)
                sizes.append(np.diff(words.first))
                names.append(ta.sequence_hashes(words.hashes, words.first).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(np.concatenate(names) if names else [], pa.int64())],
                ["id", "source", "n_words", "copies"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, source string, n_words long, copies long")


def pack(measured: DataFrame, capacity: int = CAPACITY, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """(id, piece, start, length, sequence, place) from rows of (id, source, n_words, copies).

    A document longer than ``capacity`` is cut into full pieces and a rest. A
    document without words has one row with length 0 and no sequence. Rows
    without a source conflict with each other as if they shared one.
    """
    shards = max(1, -(-measured.count() // shard_docs))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "copies"], ignore_index=True)
        pieces = np.maximum(1, -(-rows["n_words"].to_numpy() // capacity))
        row = np.repeat(np.arange(len(rows)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(rows["n_words"].to_numpy()[row] - piece * capacity, capacity)
        source, group = pd.factorize(rows["source"], use_na_sentinel=False)[0][row], pd.factorize(rows["copies"])[0][row]
        there = length > 0
        bins, places = best_fit(length[there].tolist(), source[there].tolist(), group[there].tolist(), capacity)
        out = pd.DataFrame({"id": rows["id"].to_numpy()[row], "piece": piece, "start": piece * capacity, "length": length})
        sequence, place = np.full(len(row), None, object), np.full(len(row), None, object)
        first = int(rows["shard"].iloc[0]) << 32
        sequence[there], place[there] = [first + b for b in bins], places
        return out.assign(sequence=pd.array(sequence, "Int64"), place=pd.array(place, "Int64"))

    shard = F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(shards)).cast("int")
    kind = dict(measured.dtypes)["id"]
    return measured.withColumn("shard", shard).groupBy("shard").applyInPandas(fill, f"id {kind}, piece long, start long, length long, sequence long, place long")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The sequence of every document (doc_id, text, source), by number of words."""
    return pack(stored(measure(docs), "lengths"), capacity).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the ``documents`` table."""
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"))
