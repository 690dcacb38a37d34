"""Nearest neighbours by cosine, found in lists of similar vectors that are scanned a few dimensions at a time.

An index is fitted on a bounded sample and holds every vector: each one goes to
the list of its nearest centre. A query looks into the lists of the centres
nearest to it, as many as it takes to find ``RECALL`` of the neighbours that
sample vectors have among each other, so clustered vectors need few lists and
shapeless ones most.

Vectors are turned by a random rotation, which spreads their length evenly over
the dimensions, and stored in blocks of columns. A distance over the first
columns then estimates the whole one, and a candidate whose partial distance
lies above what chance allows for one of the nearest is given up before its
other columns are read (ADSampling). Those that reach the end are scored on the
original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeform.llm.storage import stored
from lakeform.llm.vectors import lists, matrix, usable_vectors

#: Vectors that the index is fitted on, at most.
SAMPLE = 4096
#: Lists of the index: one for so many vectors, within these bounds.
LIST_SIZE = 512
MOST_LISTS = 256
RECALL = 0.98
#: Dimensions read at once.
COLUMNS = 16
#: How far a partial distance may exceed its expected share, in standard deviations.
DEVIATIONS = 3.0
#: Vectors that a task gathers before it writes its lists, and queries sent to a list at once.
GATHERED = 16_384
TOGETHER = 1024


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray  # unit vectors, rotated
    sample: np.ndarray  # unit vectors, rotated
    sample_ids: np.ndarray
    probes: int  # lists that a query looks into


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def fit(ids: np.ndarray, vectors: np.ndarray, n_lists: int, nearest: int, recall: float = RECALL) -> Index:
    """An index of ``n_lists`` lists, fitted on sample ``vectors`` that are not zero."""
    width = vectors.shape[1]
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    sample = _units(vectors) @ rotation
    centres = sample[rng.permutation(len(sample))[:n_lists]]
    for _ in range(12):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    own = (sample @ centres.T).argmax(1)
    # How far down its order of lists a sample vector meets its neighbours.
    asked = np.arange(min(len(sample), 512))
    near = sample[asked] @ sample.T
    near[asked, asked] = -np.inf
    k = min(nearest, len(sample) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(asked), 0), int)
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    met = place[np.arange(len(asked))[:, None], own[best]]
    probes = int(np.quantile(met, recall, method="higher")) + 1 if met.size else len(centres)
    return Index(rotation, centres, sample, ids, probes)


def _columns(width: int) -> list[tuple[int, int]]:
    return [(lo, min(lo + COLUMNS, width)) for lo in range(0, width, COLUMNS)]


def _listed(index: Index):
    """Vectors by list: ids, rotated unit vectors in blocks of columns, and the vectors as they came."""

    def rows(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = matrix(table.column("vector").chunk(0))
        turned = (_units(vectors) @ index.rotation).astype(np.float32)
        own = (turned @ index.centres.T.astype(np.float32)).argmax(1)
        order = np.argsort(own, kind="stable")
        most = max(16, (1 << 18) // vectors.shape[1])
        for at in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
            for lo in range(0, len(at), most):
                part = at[lo : lo + most]
                blocks = np.concatenate([turned[part, a:b].reshape(-1) for a, b in _columns(vectors.shape[1])])
                one = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(own[part[0]])], pa.int32()), pa.ListArray.from_arrays(one, table.column("id").chunk(0).take(pa.array(part))),
                     lists(blocks[None], pa.float32()), lists(vectors[part].reshape(1, -1), pa.float64())],
                    ["list", "ids", "turned", "vectors"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + batch.num_rows
            if n >= GATHERED:
                yield from rows(held)
                held, n = [], 0
        if n:
            yield from rows(held)

    return run


def _asked(index: Index, nearest: int):
    """Queries by list: ids, vectors, and the distance within which the neighbours lie for certain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("id").to_numpy(zero_copy_only=False), matrix(batch.column("vector"))
            units = _units(vectors) @ index.rotation
            cosines = units @ index.sample.T
            cosines[ids[:, None] == index.sample_ids[None]] = -np.inf
            # Of all vectors, as many lie at least as near as of the sample.
            bound = np.full(len(ids), np.inf)
            if cosines.shape[1] > nearest:
                bound = 2 - 2 * np.partition(cosines, -nearest, axis=1)[:, -nearest]
            order = np.argsort(-(units @ index.centres.T), axis=1)[:, : index.probes]
            who = np.repeat(np.arange(len(ids)), order.shape[1])
            by_list = np.argsort(order.reshape(-1), kind="stable")
            who, where = who[by_list], order.reshape(-1)[by_list]
            for at in np.split(np.arange(len(who)), np.flatnonzero(np.diff(where)) + 1):
                for lo in range(0, len(at), TOGETHER):
                    part = who[at[lo : lo + TOGETHER]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(where[at[0]])], pa.int32()), lists(ids[part][None], pa.int64()), lists(vectors[part].reshape(1, -1), pa.float64()), lists(bound[part][None], pa.float64())],
                        ["list", "queries", "asked", "bound"],
                    )

    return run


def survivors(queries: np.ndarray, blocks: list[np.ndarray], bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) pairs of unit vectors that no partial distance rules out.

    ``blocks`` holds the candidates' columns in parts, in the order of the
    queries' columns; ``bound`` is each query's greatest squared distance.
    """
    width, done = queries.shape[1], blocks[0].shape[1]
    first = queries[:, :done]
    partial = (first**2).sum(1)[:, None] + (blocks[0] ** 2).sum(1)[None] - 2 * first @ blocks[0].T

    def most(columns: int) -> np.ndarray:
        share = columns / width
        # The last test has seen all columns and needs no allowance but for rounding.
        allowed = (1 + DEVIATIONS * np.sqrt((1 - share) / columns)) ** 2
        return bound * share * allowed + 1e-5

    query, candidate = np.nonzero(partial <= most(done)[:, None])
    partial = partial[query, candidate]
    for block in blocks[1:]:
        partial = partial + ((queries[query, done : done + block.shape[1]] - block[candidate]) ** 2).sum(1)
        done += block.shape[1]
        kept = partial <= most(done)[query]
        query, candidate, partial = query[kept], candidate[kept], partial[kept]
    return query, candidate


def _found(rotation: np.ndarray, nearest: int):
    """For each query of a row the nearest vectors of that row's part of a list."""
    width = len(rotation)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].values.to_numpy() for c in ("ids", "turned", "vectors", "queries", "asked", "bound")}
                ids, vectors, asked = row["ids"], row["vectors"].reshape(-1, width), row["asked"].reshape(-1, width)
                blocks = [b.reshape(len(ids), -1) for b in np.split(row["turned"], [hi * len(ids) for _, hi in _columns(width)][:-1])]
                turned = (_units(asked) @ rotation).astype(np.float32)
                lengths, own_lengths = np.sqrt((vectors**2).sum(1)), np.sqrt((asked**2).sum(1))
                for lo in range(0, len(asked), 64):
                    query, candidate = survivors(turned[lo : lo + 64], blocks, row["bound"][lo : lo + 64])
                    query = query + lo
                    other = row["queries"][query] != ids[candidate]
                    query, candidate = query[other], candidate[other]
                    score = np.empty(len(query))
                    for a in range(0, len(query), 1 << 15):
                        q, c = query[a : a + (1 << 15)], candidate[a : a + (1 << 15)]
                        score[a : a + (1 << 15)] = (asked[q] * vectors[c]).sum(1) / (own_lengths[q] * lengths[c])
                    order = np.lexsort((ids[candidate], -score, query))
                    query, candidate, score = query[order], candidate[order], score[order]
                    begins = np.flatnonzero(np.diff(query, prepend=-1))
                    top = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query)))) < nearest
                    yield pa.RecordBatch.from_arrays([pa.array(row["queries"][query[top]]), pa.array(ids[candidate[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(df: DataFrame, queries: DataFrame, nearest: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``nearest`` rows of ``df`` by cosine.

    Both have whole-numbered ids. A query's own id is no candidate. Ranks
    begin at 1; equal scores are ranked by id. Scores are cosines of the
    original vectors in double precision. Queries and rows whose id is NULL or
    whose vector is zero or unusable (see ``usable_vectors``) take no part. A
    query with fewer candidates than ``nearest`` gets all of them. Repeated
    vectors count once for each row; ids must not repeat.

    Which lists are searched is estimated, so a few neighbours may be missed,
    about 1 - ``RECALL`` of them; others then take their ranks.
    """

    def usable(table: DataFrame) -> DataFrame:
        found = usable_vectors(table, vector_col, id=id_col)
        return found.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))

    vectors = usable(df)
    spark, n = df.sparkSession, vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    if n == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = matrix(sample.column("vector").chunk(0))
    n_lists = min(max(n // LIST_SIZE, 8), MOST_LISTS, len(points))
    index = fit(sample.column("id").to_numpy(), points, n_lists, nearest)
    # Small tables are read by few tasks, so that their lists are not torn to shreds.
    parts = vectors.coalesce(max(1, n // (GATHERED // 4)))
    listed = stored(parts.mapInArrow(_listed(index), "list int, ids array<long>, turned array<float>, vectors array<double>"), "vector-lists")
    asked = stored(usable(queries).where(F.size("vector") == points.shape[1]), "queries")
    found = stored(_searched(listed, asked, index, nearest), "neighbours")
    # Where lists or partial distances left too few, the whole index is read.
    enough = found.groupBy("query_id").count().where(F.col("count") >= nearest)
    short = stored(asked.join(enough, F.col("id") == F.col("query_id"), "left_anti"), "queries")
    if not short.isEmpty():
        again = _searched(listed, short, replace(index, probes=len(index.centres), sample=index.sample[:0], sample_ids=index.sample_ids[:0]), nearest)
        found = found.join(enough, "query_id", "left_semi").union(again)
    return found.select("query_id", "rank", "vec_id", "score")


def _searched(listed: DataFrame, queries: DataFrame, index: Index, nearest: int) -> DataFrame:
    """(query_id, vec_id, score, rank) of the nearest vectors in the lists that ``queries`` look into."""
    dealt = queries.repartition(max(1, queries.count() // TOGETHER))
    asked = stored(dealt.mapInArrow(_asked(index, nearest), "list int, queries array<long>, asked array<double>, bound array<double>"), "vector-queries")
    found = listed.join(asked, "list").drop("list").mapInArrow(_found(index.rotation, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Five neighbours of every fiftieth vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
