"""Counts of hashed text features per label, gathered over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.llm.text_arrays import Block, text_blocks

#: From a block: the codes of all features in order, and where each document's codes start and the last end.
Features = Callable[[Block], tuple[np.ndarray, np.ndarray]]

#: Counters a task holds before it hands them on.
_HELD = 1 << 23


def feature_counts(labelled: DataFrame, features: Features, size: int) -> DataFrame:
    """(label, code, n) summed over all rows of ``labelled`` (label string, text).

    ``size`` is the number of codes, so the result has at most that many rows
    per label. Each task sums its own rows first.
    """

    def rows(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for label, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])], ["label", "code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            for block in text_blocks(batch.column("text")):
                codes, offsets = features(block)
                own = labels[block.first : block.first + len(block)]
                for label in set(own.tolist()):
                    chosen = codes[np.repeat(own == label, np.diff(offsets))]
                    held[label] = held.get(label, 0) + np.bincount(chosen, minlength=size)
                if len(held) * size > _HELD:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    partial = labelled.select("label", "text").mapInArrow(count, "label string, code int, n long")
    return partial.groupBy("label", "code").agg(F.sum("n").alias("n"))


def as_matrix(counts: DataFrame, size: int) -> tuple[list[str], np.ndarray]:
    """The counts on the driver: sorted labels and one row of ``size`` counters for each."""
    found = counts.toPandas()
    labels = sorted(found["label"].unique())
    matrix = np.zeros((len(labels), size))
    matrix[np.searchsorted(labels, found["label"]) if labels else [], found["code"]] = found["n"]
    return labels, matrix


def labelled_sample(df: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the text, so that the choice is the same in every run."""
    n = df.count()
    share = 1.0 if n <= most else most / n
    return df if share == 1.0 else df.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 20)) < int(share * (1 << 20)))
