"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted with Lloyd's algorithm over all vectors, in whole
numbers, so the result is the same on every cluster. Each round runs on two
trees. Blocks of vectors are kept as a tree for each part, with the bounds and
the sum of every node; the entries of a codebook form the other tree. A pair
of nodes whose least distance exceeds the greatest distance of another pair is
dropped, with all combinations below it. A node of vectors that is left with
one entry is added to that entry by its stored sum. Only vectors in nodes that
stay uncertain to the end are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeform.llm.storage import stored
from lakeform.llm.vectors import lists, matrix, usable_vectors, whole_numbers

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Vectors of a block, and those of a tree's last nodes.
BLOCK = 4096
LEAF = 8

_FAR = np.iinfo(np.int64).max


def tree_levels(n: int, leaf: int) -> list[np.ndarray]:
    """Where the nodes of a balanced tree over ``n`` rows begin and end, from the root down; each level halves the nodes of the one above."""
    levels = [np.array([0, n])]
    while n >> len(levels) >= leaf:
        above = levels[-1]
        levels.append(np.sort(np.concatenate([above, (above[:-1] + above[1:]) // 2])))
    return levels


def tree_order(points: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """An order of the rows in which each node of ``levels`` is split across its widest dimension."""
    order = np.arange(len(points))
    for edges in levels[:-1]:
        at = points[order]
        widest = (np.maximum.reduceat(at, edges[:-1]) - np.minimum.reduceat(at, edges[:-1])).argmax(1)
        node = np.repeat(np.arange(len(widest)), np.diff(edges))
        order = order[np.lexsort((at[np.arange(len(at)), widest[node]], node))]
    return order


@dataclass
class Tree:
    """Rows in tree order, and for each level its nodes' edges and least and greatest coordinates."""

    points: np.ndarray
    levels: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, levels: list[np.ndarray]) -> Tree:
        starts = [e[:-1] for e in levels]
        return cls(points, levels, [np.minimum.reduceat(points, s) for s in starts], [np.maximum.reduceat(points, s) for s in starts])

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``nodes`` its first child and the number of its children, on the level below."""
        below = self.levels[level + 1]
        first = np.searchsorted(below, self.levels[level][nodes])
        return first, np.searchsorted(below, self.levels[level][nodes + 1]) - first


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers first, first + 1, ... (``count`` each), and which position each came from."""
    source = np.repeat(np.arange(len(first)), count)
    return first[source] + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count), source


def entry_tree(entries: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree of a codebook, down to single entries, and the entry at each place of it."""
    levels = tree_levels(len(entries), 1)
    if len(levels[-1]) <= len(entries):
        levels.append(np.arange(len(entries) + 1))
    order = tree_order(entries, levels)
    return Tree.over(entries[order], levels), order


def assign(tree: Tree, book: Tree, order: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``tree``; ties go to the entry with the lowest number.

    Returns (level, nodes, entries) for nodes that belong to one entry as a
    whole, then the rows that were compared one by one and their entries.
    """
    whole, at, to = [], 0, 0
    nodes, others = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        low, high, least, most = tree.low[at][nodes], tree.high[at][nodes], book.low[to][others], book.high[to][others]
        near = (np.maximum(np.maximum(least - high, low - most), 0) ** 2).sum(1)
        far = (np.maximum(high - least, most - low) ** 2).sum(1)
        begins = np.flatnonzero(np.diff(nodes, prepend=-1))
        group = np.cumsum(np.diff(nodes, prepend=-1) != 0) - 1
        kept = near <= np.minimum.reduceat(far, begins)[group]
        single = to == len(book.levels) - 1
        if single:
            # One entry beats another in the whole box if it does so in the corner that favours the other most.
            best = np.lexsort((far, nodes))[begins]
            rival = least - least[best][group]
            gain = np.maximum(low * rival, high * rival).sum(1)
            kept &= (least**2).sum(1) - (least[best][group] ** 2).sum(1) <= 2 * gain
        nodes, others = nodes[kept], others[kept]
        if single:
            lone = np.bincount(nodes, minlength=len(tree.levels[at]))[nodes] == 1
            whole.append((at, nodes[lone], order[others[lone]]))
            nodes, others = nodes[~lone], others[~lone]
            if at == len(tree.levels) - 1 or not len(nodes):
                break
        if at < len(tree.levels) - 1:
            below, source = _spread(*tree.children(at, nodes))
            nodes, others, at = below, others[source], at + 1
        if not single:
            below, source = _spread(*book.children(to, others))
            nodes, others, to = nodes[source], below, to + 1
        by_node = np.argsort(nodes, kind="stable")
        nodes, others = nodes[by_node], others[by_node]
    left = np.unique(nodes)
    edges = tree.levels[at]
    rows, source = _spread(edges[left], np.diff(edges)[left])
    rivals = np.zeros((len(left), len(order)), bool)
    rivals[np.searchsorted(left, nodes), others] = True
    row, place = np.nonzero(rivals[source])
    distance = np.full((len(rows), len(order)), _FAR)
    distance[row, order[place]] = ((tree.points[rows[row]] - book.points[place]) ** 2).sum(1)
    return whole, rows, distance.argmin(1)


def _planted(width: int, parts: int):
    """Blocks of vectors as one tree for each part: rows in tree order, bounds and sums of all nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(lo, BLOCK)
                numbers = whole_numbers(matrix(batch.column("vector")), SCALE)
                n, levels = len(numbers), tree_levels(len(numbers), LEAF)
                numbers = np.pad(numbers, ((0, 0), (0, width * parts - numbers.shape[1]))).reshape(n, parts, width)
                rows = {"place": [], "points": [], "low": [], "high": [], "sums": []}
                for part in range(parts):
                    order = tree_order(numbers[:, part], levels)
                    tree = Tree.over(numbers[order, part], levels)
                    rows["place"].append(order)
                    rows["points"].append(tree.points.reshape(-1))
                    rows["low"].append(np.concatenate(tree.low).reshape(-1))
                    rows["high"].append(np.concatenate(tree.high).reshape(-1))
                    rows["sums"].append(np.concatenate([np.add.reduceat(tree.points, e[:-1]) for e in levels]).reshape(-1))
                one = pa.array([0, n], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch.column(c)) for c in ("id", "label")]
                    + [lists(np.concatenate(v)[None], pa.int64() if k == "sums" else pa.int32()) for k, v in rows.items()],
                    ["ids", "labels", *rows],
                )

    return run


def _trees(row: dict, parts: int, width: int) -> Iterator[tuple[Tree, np.ndarray, list[np.ndarray]]]:
    """For each part of a stored block its tree, the place of each row in the block, and the nodes' sums by level."""
    place = row["place"].reshape(parts, -1)
    levels = tree_levels(place.shape[1], LEAF)
    cuts = np.cumsum([len(e) - 1 for e in levels])[:-1]
    points = row["points"].astype(np.int64).reshape(parts, -1, width)
    low, high, sums = (row[k].astype(np.int64).reshape(parts, -1, width) for k in ("low", "high", "sums"))
    for part in range(parts):
        yield Tree(points[part], levels, np.split(low[part], cuts), np.split(high[part], cuts)), place[part], np.split(sums[part], cuts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, dict]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch, k, {c: batch.column(c)[k].values.to_numpy() for c in ("place", "points", "low", "high", "sums") if c in batch.schema.names}


def _moved(books: np.ndarray):
    """Sum and number of the vectors nearest to each entry, over all blocks of a task."""
    parts, entries, width = books.shape
    codebooks = [entry_tree(b) for b in books]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for _, _, row in _blocks(batches):
            for part, (tree, _, sums) in enumerate(_trees(row, parts, width)):
                whole, rows, nearest = assign(tree, *codebooks[part])
                for level, nodes, entry in whole:
                    np.add.at(total[part, :, :width], entry, sums[level][nodes])
                    np.add.at(total[part, :, width], entry, np.diff(tree.levels[level])[nodes])
                np.add.at(total[part, :, :width], nearest, tree.points[rows])
                np.add.at(total[part, :, width], nearest, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["slot", "total"])

    return run


def _coded(books: np.ndarray):
    """Code and squared error of every vector."""
    parts, _, width = books.shape
    codebooks = [entry_tree(b) for b in books]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, k, row in _blocks(batches):
            n = len(row["place"]) // parts
            codes, error = np.zeros((n, parts), np.int64), np.zeros(n, np.int64)
            for part, (tree, place, _) in enumerate(_trees(row, parts, width)):
                whole, rows, nearest = assign(tree, *codebooks[part])
                chosen = np.zeros(n, np.int64)
                chosen[rows] = nearest
                for level, nodes, entry in whole:
                    edges = tree.levels[level]
                    inside, source = _spread(edges[nodes], np.diff(edges)[nodes])
                    chosen[inside] = entry[source]
                codes[place, part] = chosen
                error[place] += ((tree.points - books[part][chosen]) ** 2).sum(1)
            texts = pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("ids")[k].values, batch.column("labels")[k].values, texts, pa.array(error)], ["id", "label", "code", "error"])

    return run


def vector_codes(
    df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256), one row per usable vector of ``df``.

    A component x counts as floor(4096 * x). Vectors are cut into ``parts``
    equal parts (a length that ``parts`` doesn't divide is filled up with
    zeros). The codebooks start as the parts of the ``entries`` smallest ids
    and take ``rounds`` rounds; there are at most 256 entries. ``error`` is
    the squared distance between a vector and its code, ``label_error`` its sum
    over all rows of the label, NULL being a label of its own.

    Rows without a usable vector (see ``usable_vectors``) are left out, so an
    empty table gives an empty result. Repeated rows each count and get the
    same code. With fewer vectors than ``entries`` the codebooks are as short.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = usable_vectors(df, vector_col, id=id_col, label=label_col)
    kinds = {f.name: f.dataType for f in vectors.schema}
    first = vectors.orderBy("id", "vector").select("vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    width = -(-length // parts)
    seeds = np.pad(whole_numbers(np.array([r.vector for r in first], float).reshape(len(first), length), SCALE), ((0, 0), (0, width * parts - length)))
    books = np.ascontiguousarray(seeds.reshape(len(first), parts, width).transpose(1, 0, 2))

    ints, longs = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
    block = T.StructType([T.StructField("ids", T.ArrayType(kinds["id"])), T.StructField("labels", T.ArrayType(kinds["label"]))]
                         + [T.StructField(c, longs if c == "sums" else ints) for c in ("place", "points", "low", "high", "sums")])
    blocks = stored(vectors.mapInArrow(_planted(width, parts), block), "vector-trees")
    nodes = blocks.select("place", "points", "low", "high", "sums")
    for _ in range(rounds if first else 0):
        # One row per component of an entry, however many vectors there are.
        found = nodes.mapInArrow(_moved(books), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(books.size // width * (width + 1), np.int64)
        total[[r.slot for r in found]] = [r.total for r in found]
        total = total.reshape(*books.shape[:2], width + 1)
        count = total[..., width:]
        books = np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)
    coded = T.StructType([T.StructField("id", kinds["id"]), T.StructField("label", kinds["label"]), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    codes = stored(blocks.mapInArrow(_coded(books), coded), "vector-codes") if first else blocks.sparkSession.createDataFrame([], coded)
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return vector_codes(spark.read.parquet(f"{root}/embeddings.parquet"))
