"""Connected components of a graph of documents, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); component is the smallest id reachable.

    Each round gives every id the least label among its neighbours and then
    the label of that label, so the number of rounds grows with the logarithm
    of the longest path. Labels are kept as tables between rounds.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        after = lower.join(jump, "to", "left").select("id", F.least("to", "beyond").alias("component"), (F.least("to", "beyond") < F.col("component")).alias("moved"))
        after = stored(after, "labels")
        labels = after.select("id", "component")
        if after.where("moved").isEmpty():
            return labels
