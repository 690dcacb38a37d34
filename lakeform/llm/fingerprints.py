"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

A text is cut into paragraphs at line feeds; each one that is not blank is
hashed to a wide vector, and the fingerprint is the sum of these vectors, each
lane modulo a power of two. The order of the paragraphs does not matter, and one
is inserted or deleted by adding or subtracting its vector (``combine``).

A fingerprint is an array of longs:

- lanes 1 to 3, sums of 61-bit hashes of the paragraphs modulo 2^61: equal
  multisets have equal lanes, different ones differ but for a chance of about
  2^-180;
- lane 0 and ``SKETCH_LANES`` packed lanes, for likeness. Here paragraphs are cut
  further into phrases, at punctuation and symbols. Lane 0 counts the phrases,
  and each packed lane holds three 21-bit counters of how many have a certain
  hash bit set. From these the angle between two texts is estimated
  (``likeness``), good to about 0.1.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SUM_BITS = 61
COUNTER_BITS = 21
SKETCH_LANES = 42
_SUM_MASK = (1 << SUM_BITS) - 1
_COUNTER_MASK = (1 << COUNTER_BITS) - 1
_LOW_BITS = 1 | 1 << COUNTER_BITS | 1 << 2 * COUNTER_BITS
_PACKED_MASK = (1 << 3 * COUNTER_BITS) - 1
#: What ends a phrase.
PHRASE_END = "[\\n.,;:!?|#*$%&]"
#: Documents in one window of consecutive ids, and the most windows of a table.
WINDOW_DOCS = 64
MAX_WINDOWS = 20_000


def _piece_hashes(piece: Column, is_phrase: Column) -> dict[str, Column]:
    """Three hashes of a paragraph and two of a phrase, NULL if it is blank."""
    return {f"_h{k}": F.when((is_phrase if k >= 3 else ~is_phrase) & (F.btrim(piece) != ""), F.xxhash64(F.lit(k), piece)) for k in range(5)}


def _summed() -> Column:
    """Aggregate over the piece hashes of a group: its fingerprint."""

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x), F.lit(0))

    def wide(h: str) -> Column:
        # Both halves are summed on their own, so that no sum overflows.
        low, high = total(F.col(h).bitwiseAND((1 << 30) - 1)), total(F.shiftrightunsigned(h, 33))
        return (low + F.shiftleft(high.bitwiseAND((1 << 31) - 1), 30)).bitwiseAND(_SUM_MASK)

    def counters(k: int) -> Column:
        bits = F.shiftrightunsigned(f"_h{3 + k // COUNTER_BITS}", k % COUNTER_BITS)
        return total(bits.bitwiseAND(_LOW_BITS)).bitwiseAND(_PACKED_MASK)

    return F.array(F.count("_h3"), *[wide(f"_h{k}") for k in range(3)], *[counters(k) for k in range(SKETCH_LANES)])


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of both multisets together (``sign`` 1), or of ``a`` without ``b`` (-1)."""

    def lane(x: Column, y: Column, i: Column) -> Column:
        packed = F.lit(0)
        for k in range(3):
            part = (F.shiftright(x, k * COUNTER_BITS).bitwiseAND(_COUNTER_MASK) + sign * F.shiftright(y, k * COUNTER_BITS).bitwiseAND(_COUNTER_MASK)).bitwiseAND(_COUNTER_MASK)
            packed = packed + F.shiftleft(part, k * COUNTER_BITS)
        return F.when(i == 0, x + sign * y).when(i < 4, (x + sign * y).bitwiseAND(_SUM_MASK)).otherwise(packed)

    pairs = F.arrays_zip(a.alias("x"), b.alias("y"))
    return F.transform(pairs, lambda p, i: lane(p["x"], p["y"], i))


def centred(fingerprint: Column) -> Column:
    """The sketch as signed values: phrases with the bit less phrases without it."""
    packed = F.slice(fingerprint, 5, SKETCH_LANES)
    return F.flatten(
        F.transform(
            packed,
            lambda x: F.array(*[
                (2 * F.shiftright(x, k * COUNTER_BITS).bitwiseAND(_COUNTER_MASK) - fingerprint[0]).cast("double")
                for k in range(3)
            ]),
        )
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def likeness(equal: Column, a: Column, b: Column) -> Column:
    """0 to 1 from two centred sketches: 1 if ``equal``, 0 if either has no phrases."""
    norm = F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(equal, 1.0).when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / norm))).otherwise(0.0)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")


def fingerprint_texts(df: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per group of ``keys`` with the ``fingerprint`` of its texts; a NULL text has no paragraphs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = df.select(*keys, F.explode(F.array(
        F.struct(F.split(text, "\n", -1).alias("pieces"), F.lit(False).alias("phrases")),
        F.struct(F.split(text, PHRASE_END, -1).alias("pieces"), F.lit(True).alias("phrases")),
    )).alias("_k"))
    pieces = kinds.select(*keys, F.col("_k.phrases").alias("_phrase"), F.explode("_k.pieces").alias("_piece"))
    hashed = pieces.select(*keys, *[h.alias(k) for k, h in _piece_hashes(F.col("_piece"), F.col("_phrase")).items()])
    return hashed.groupBy(*keys).agg(_summed().alias("fingerprint"))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) dealt to windows of consecutive ids, each with its successor's text.

    Windows start at actual ids, and the row that starts a window is also sent
    to the window before it (``guest``), so every row finds its successor
    without a global sort. The first row follows the last one.
    """
    n, least = docs.agg(F.count("doc_id"), F.min("doc_id")).first()
    parts = max(1, min(MAX_WINDOWS, n // WINDOW_DOCS))
    ids = docs.select(F.col("doc_id").cast("double").alias("id")).where(F.col("id").isNotNull())
    starts = ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else []
    splits = [float("-inf"), *sorted({x for x in starts if x > least}), float("inf")]
    if len(splits) == 2:
        splits.insert(1, float(least or 0))
    dealt = docs.withColumn("_id", F.coalesce("doc_id", F.lit(least or 0)).cast("double"))
    dealt = Bucketizer(splitsArray=[splits], inputCols=["_id"], outputCols=["_w"]).transform(dealt).withColumn("_w", F.col("_w").cast("int"))
    # Ids are compared as whole numbers: as doubles, large ones run together. One row a window.
    starts = sorted(tuple(r) for r in dealt.where("doc_id is not null").groupBy("_w").agg(F.min("doc_id")).collect())
    before = [(w, start, starts[k - 1][0]) for k, (w, start) in enumerate(starts)]
    dealt = dealt.join(F.broadcast(docs.sparkSession.createDataFrame(before, "_w int, _start long, _before int")), "_w", "left")
    guest_of = F.when(F.col("doc_id") == F.col("_start"), F.col("_before"))
    home = F.struct(F.col("_w").alias("w"), F.lit(0).alias("guest"))
    return dealt.select(
        "doc_id", "text",
        F.explode(F.when(guest_of.isNull(), F.array(home)).otherwise(F.array(home, F.struct(guest_of.alias("w"), F.lit(1).alias("guest"))))).alias("_p"),
    ).select("doc_id", "text", "_p.w", "_p.guest")


def edit_report(spark: SparkSession, root: str) -> DataFrame:
    """How far fingerprints tell an edited document from an unrelated one, over the whole ``documents`` table.

    The edited text has the last half of its code points replaced by as many
    from the start of the next document.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = W.partitionBy("w").orderBy("guest", F.col("doc_id").asc_nulls_first(), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = (
        _with_next(docs)
        .select("*", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("after"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring(F.coalesce("after", F.col("text")), F.lit(1), half)))
    )
    both = rows.select(
        "w", "guest", "row", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("_t"),
    ).select("*", "_t.is_edited", "_t.text")
    keys = ["w", "guest", "row", "doc_id", "n_chars", "edited_sha256"]
    each = fingerprint_texts(both, [*keys, "is_edited"])
    prints = each.groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("changed"),
    )
    by_row = W.partitionBy("w").orderBy("row")
    near = (
        prints.withColumn("following", F.coalesce(F.lead("own").over(by_row), F.col("own")))
        .where(F.col("guest") == 0)
        .withColumns({"a": centred(F.col("own")), "b": centred(F.col("changed")), "c": centred(F.col("following"))})
    )
    return near.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own") == F.col("changed"), F.col("a"), F.col("b")).alias("near_edited"),
        likeness(F.col("own") == F.col("following"), F.col("a"), F.col("c")).alias("near_next"),
    )
