"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles. Documents with equal
sets form a class, of which one member goes on. The 64-bit hashes of a set are
dealt to ``BINS`` bins of their value range and the smallest in each bin is the
signature; an empty bin borrows from the first filled one in a random order of
its own (optimal densification). Bands of ``ROWS`` signature values name the
buckets in which similar documents meet.

In a bucket, one document, the hub, is compared with all others: a star in
place of all pairs. The hub is the document that meets the most others over
all buckets, which in a group of edited copies is the text they were made
from. Links are confirmed on the full sets. The first round takes a third of
the bands, which joins the large groups. The second one takes all bands, skips
buckets within one component, and gives the others new hubs.

Documents that are still left in a bucket with another component may have a
link that no hub showed. An exact join finds it: two of them that are alike
share one of their rarest shingles, so only such pairs are compared. A family
that shares a long passage at just under the threshold has no such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm import text_arrays as ta
from lakeform.llm.components import connected_components
from lakeform.llm.storage import stored

WIDTH = 5
PERCENT = 75
ROWS = 5
BANDS = 48
BINS = ROWS * BANDS
#: Bands of the first round, which joins large groups; buckets that lie within one group are then skipped.
FIRST_BANDS = 16
FILTER_BITS = 1 << 24
#: Shingles are counted in so many slots (as a power of 2) to tell rare ones from common ones.
SLOT_BITS = 18

#: For each bin, the order in which it looks for a filled one to borrow from.
_ORDER = np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])
_EDGES = (np.arange(BINS + 1, dtype=np.float64) * (2.0**64 / BINS))[:-1].astype(np.uint64)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes; a text with fewer words has one shingle, one without words none."""
    for block in ta.text_blocks(texts):
        words = ta.words(block, lower=True)
        runs = ta.windows(words.hashes, width)
        for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if hi - lo >= width:
                yield np.unique(runs[lo : hi - width + 1])
            elif hi > lo:
                yield ta.windows(words.hashes[lo:hi], hi - lo) + np.uint64(hi - lo)
            else:
                yield np.zeros(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set."""
    at = np.searchsorted(hashes, _EDGES)
    ends = np.append(at[1:], len(hashes))
    filled = at < ends
    values = hashes[np.minimum(at, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _ORDER[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return values


def _bands(hashes: np.ndarray) -> np.ndarray:
    rows = signature(hashes).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = ta.mix(out * np.uint64(31) + rows[:, k])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two, bands = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            n.append(len(s))
            one.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            two.append(int(ta.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            bands.append(_bands(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n", "one", "two", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = [], []
        held = 0
        for k, s in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"))):
            part[0].append(k)
            part[1].append(s.view(np.int64))
            held += len(s)
            if held > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int64()), pa.array(part[1], pa.list_(pa.int64()))], ["id", "shingles"])
                part, held = ([], []), 0
        yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int64()), pa.array(part[1], pa.list_(pa.int64()))], ["id", "shingles"])


def _members(classes: DataFrame, first: int, last: int) -> DataFrame:
    """(bucket, id, n, component, met) of the buckets of bands ``first`` to ``last`` (excluded) that hold several components.

    ``met`` counts the documents that one meets over all these buckets.
    """
    dealt = classes.select(F.col("first").alias("id"), "n", "component", F.explode(F.slice("bands", first + 1, last - first)).alias("bucket"))
    mixed = dealt.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("size"))
    shared = dealt.join(mixed.where("lo <> hi").select("bucket", "size"), "bucket")
    # A document has at most one bucket a band, so these lists are short.
    of_id = shared.groupBy("id", "n", "component").agg(F.sum("size").alias("met"), F.collect_list("bucket").alias("buckets"))
    return of_id.select(F.explode("buckets").alias("bucket"), "id", "n", "component", "met")


def _stars(members: DataFrame) -> DataFrame:
    """The members of mixed buckets, each with its bucket's ``hub``, which itself is left out.

    The hub is the member that meets the most others, then the smallest id.
    """
    rank = F.struct("met", (-F.col("id")).alias("minus"), "id", "n", "component")
    hubs = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.max(rank).alias("hub"))
    return members.join(hubs.where("lo <> hi").select("bucket", "hub"), "bucket").where("id <> hub.id")


def _pairs(stars: DataFrame, percent: int) -> DataFrame:
    """(id, component, hub, hub_component): each member with its hubs of other components, if their sizes allow a link."""
    alike = 100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")
    return stars.where((F.col("component") != F.col("hub.component")) & alike).select(
        "id", "component", F.col("hub.id").alias("hub"), F.col("hub.component").alias("hub_component")
    ).distinct()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (ta.mix(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's documents fall in each slot."""
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for s in shingle_sets(batch.column("text")):
            np.add.at(total, _slots(s), 1)
    taken = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(taken.astype(np.int32)), pa.array(total[taken])], ["slot", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """Each document's ``long`` and ``short`` beginnings of its shingles, rarest first.

    Of two documents that share ``percent`` of their union, the larger one has
    one of the shared shingles in its long beginning and the smaller one has
    the same in its short one. This holds for any order that all documents
    follow; with the rarest first, a passage that thousands share rarely gets there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, short = [], []
            for s in shingle_sets(batch.column("text")):
                n = len(s)
                order = np.lexsort((s, counts[_slots(s)]))
                found.append(s[order[: n + 1 + -n * percent // 100]].view(np.int64) if n else s.view(np.int64))
                short.append(n + 1 + -2 * n * percent // (100 + percent))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64())), pa.array(short, pa.int32())], ["id", "rarest", "short"])

    return run


def _left_pairs(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(id, component, hub, hub_component): the pairs of ``members`` of different components that may be alike.

    They share a rare shingle (see ``_rarest``). Where one component holds most
    documents with a shingle, these are paired with the others only.
    """
    left = stored(members.select("id", "n", "component").distinct(), "left")
    own = stored(_likely(texts, left).join(left, "id", "left_semi").dropDuplicates(["id"]), "left-texts")
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    slots = own.mapInArrow(_slot_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    sizes = left.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    rarest = own.mapInArrow(_rarest(counts, percent), "id long, rarest array<long>, short int")
    keys = stored(rarest.join(left.join(sizes, "component"), "id").select("id", "n", "component", "size", "short", F.posexplode("rarest").alias("at", "shingle")), "rarest")
    mixed = keys.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.max(F.struct("size", "component")).alias("main"))
    shared = stored(keys.join(mixed.where("lo <> hi"), "shingle").withColumn("in_main", F.col("component") == F.col("main.component")).drop("lo", "hi", "main", "size"), "shared-shingles")
    larger = shared.drop("short").withColumnsRenamed({"id": "hub", "n": "hub_n", "component": "hub_component", "at": "hub_at", "in_main": "hub_in_main"})
    smaller = shared.where("at < short").drop("short")
    # What two documents share begins with the first shingle that they share, so what follows it bounds their likeness.
    most = F.least(F.col("n") - F.col("at"), F.col("hub_n") - F.col("hub_at"))
    alike = ((100 + percent) * most >= percent * (F.col("n") + F.col("hub_n"))) & (F.col("n") <= F.col("hub_n")) & (F.col("component") != F.col("hub_component"))
    pairs = [one.join(other, (one["shingle"] == other["shingle"]) & alike).select("id", "component", "hub", "hub_component")
             for one, other in ((smaller.where("not in_main"), larger), (smaller.where("in_main"), larger.where("not hub_in_main")))]
    return pairs[0].union(pairs[1]).distinct()


def _merged(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with the components that ``merges`` (id, component) puts in place of their own."""
    to = merges.select(F.col("id").alias("component"), F.col("component").alias("_to"))
    return rows.join(to, "component", "left").withColumn("component", F.coalesce("_to", "component")).select(*rows.columns)


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id may be among ``ids``, found without a shuffle of the texts.

    The ids are marked in a bitmap of fixed size (``FILTER_BITS``, 2 MB), which
    is small enough to send to every task; an exact join has to follow.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
    return texts.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "part").where(marked).select(*texts.columns)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(a, b): the components of the pairs whose full sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("id", "hub")).alias("id")).distinct(), "ids")
    sets = stored(_likely(texts, ids).join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"), "shingles")
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("others")), "hub")
    shared = F.size(F.array_intersect("shingles", "others"))
    return both.withColumn("shared", shared).where(
        100 * F.col("shared") >= percent * (F.size("shingles") + F.size("others") - F.col("shared"))
    ).select(F.col("component").alias("a"), F.col("hub_component").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked if ``percent`` of the union of their shingles is
    shared; ``component_id`` is the smallest id reachable over links. Texts
    that are NULL or have no words are linked with nothing. Rows that share an
    id must share the text; a row with a NULL id is its own component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe, "id long, n long, one long, two long, bands array<long>"), "signatures")
    classes = stored(
        described.where("n > 0 and id is not null").groupBy("one", "two", "n").agg(F.min(F.struct("id", "bands")).alias("_m"))
        .select("one", "two", "n", F.col("_m.id").alias("first"), "_m.bands", F.col("_m.id").alias("component")),
        "classes",
    )
    members = _members(classes, 0, FIRST_BANDS)
    for first in (True, False):
        stars = stored(_stars(members), "stars")
        links = stored(_confirmed(stored(_pairs(stars, percent), "pairs"), texts, percent), "links")
        # Hubs leave their bucket: they have been compared with every member.
        members = stars.select(*members.columns)
        if not links.isEmpty():
            merges = connected_components(links)
            classes, members = _merged(classes, merges), _merged(members, merges)
        if first:
            members = members.union(_members(classes, FIRST_BANDS, BANDS))
    links = stored(_confirmed(stored(_left_pairs(members, texts, percent), "pairs"), texts, percent), "links")
    if not links.isEmpty():
        classes = _merged(classes, connected_components(links))
    of_class = classes.select("one", "two", "n", "component")
    return described.join(of_class, ["one", "two", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the ``documents`` table into near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
