"""Quality rules: repetition and length first, then the perplexity of a smoothed n-gram model.

The model is an interpolated Kneser-Ney model with three discounts, one per
language, over runs of five symbols; symbols are 64 classes of UTF-8 bytes. Runs
are counted over the whole table, each once per document, so the model grows
with the corpus. Runs of three, two and one, counted by the different runs they
end, stand in where a longer run is unknown.

The counts stay in Spark and are never broadcast. Documents are worked through in
blocks of neighbouring rows: each block asks for the runs that it holds, gets
their weights, keeps them as arrays sorted by code and looks its documents' runs
up there. A document's own runs are taken out of the counts that judge it, so
that odd text does not vouch for itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeform.llm import text_arrays as ta
from lakeform.llm.feature_counts import as_matrix
from lakeform.llm.storage import in_blocks, stored

SYMBOL_CHARS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
#: A band reaches this many quartile distances beyond the quartiles, and so much further for short texts.
BAND_WIDTH = 6.0
SHORT_TEXT_SLACK = 6.0

CLASSES = 64
#: Symbols in a run, and in the longest run that stands in for an unknown one.
RUN = 5
SHORT_RUNS = CLASSES**3
#: Neighbouring rows that are scored together.
BLOCK_ROWS = 16_384
#: Counters that a task holds before it hands them on.
HELD_RUNS = 1 << 22


def _classes() -> np.ndarray:
    """Letters a to z, white space, digits, sentence marks, each symbol, other ASCII, and UTF-8 bytes in a few groups."""
    out = np.full(256, 38, np.uint32)
    out[np.arange(97, 123)] = out[np.arange(65, 91)] = np.arange(26)
    out[ta.SEPARATORS] = 26
    out[48:58] = 27
    out[list(b".,;:!?")] = 28
    out[list(SYMBOL_CHARS)] = 30 + np.arange(len(SYMBOL_CHARS))
    out[128:192] = 40 + np.arange(64) % 16
    out[192:256] = 56 + np.arange(64) % 8
    return out


_CLASS = _classes()
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def runs(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs that lie within a document, and where each document's codes start and the last end."""
    n = max(0, len(symbols) - RUN + 1)
    codes, inside = np.zeros(n, np.int32), np.ones(n, bool)
    for k in range(RUN):
        codes = codes * CLASSES + symbols[k : n + k]
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] &= k == 0
    kept = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], kept[np.minimum(offsets, n)]


def _discounts(n: list[float]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, given how many runs were counted once to four times."""
    n = [max(1.0, float(x)) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 1, 2, 3])


def _smoothed(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities of the last symbol, interpolated with the next shorter model."""
    taken = _discounts([(counts == k).sum() for k in (1, 2, 3, 4)])[np.minimum(counts, 3).astype(int)]
    total = counts.sum(-1, keepdims=True)
    seen = np.maximum(total, 1)
    return np.where(total > 0, (counts - taken) / seen + taken.sum(-1, keepdims=True) / seen * below, below)


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probabilities of the last symbol of all runs of three, from their counts."""
    three = counts.reshape(CLASSES, CLASSES, CLASSES)
    before_two = (three > 0).sum(0).astype(float)
    before_one = (before_two > 0).sum(0).astype(float)
    one = _smoothed(before_one, np.full(CLASSES, 1 / CLASSES))
    two = _smoothed(before_two, one)
    return np.maximum(_smoothed(three, two), 1e-12).ravel()


def short_models(labels: list[str], counts: np.ndarray) -> dict[str, np.ndarray]:
    """Each language's probabilities of runs of three, mixed half and half with those of all languages together.

    So a quotation in another language costs about what it costs there.
    """
    if not labels:
        return {}
    background = kneser_ney(counts.sum(0))
    return {label: ((kneser_ney(c) + background) / 2).astype(np.float32) for label, c in zip(labels, counts)}


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, label, code, n): in how many documents each run occurs. A task may give a run in several parts."""
    held: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (block, label), (codes, n) in held.items():
            size = len(codes)
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(block, pa.int64()), size), pa.repeat(label, size), pa.array(codes), pa.array(n)], ["block", "label", "code", "n"])

    for batch in batches:
        keys = list(zip(batch.column("block").to_pylist(), batch.column("label").to_pylist()))
        for part in ta.text_blocks(batch.column("text")):
            codes, offsets = runs(_CLASS[part.data], part.offsets)
            own = keys[part.first : part.first + len(part)]
            numbers = {key: k for k, key in enumerate(dict.fromkeys(own))}
            doc = np.repeat(np.arange(len(part)), np.diff(offsets))
            once = np.unique(doc << 6 * RUN | codes)
            group = np.array([numbers[key] for key in own])[once >> 6 * RUN]
            codes = (once & (CLASSES**RUN - 1)).astype(np.int32)
            for key, k in numbers.items():
                found, n = np.unique(codes[group == k], return_counts=True)
                if key in held:
                    found, at = np.unique(np.concatenate([held[key][0], found]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([held[key][1], n])).astype(np.int64)
                held[key] = found, n
            if sum(len(codes) for codes, _ in held.values()) > HELD_RUNS:
                yield from rows()
                held.clear()
    yield from rows()


def run_weights(totals: DataFrame) -> DataFrame:
    """(label, code, own, rest) from (label, code, n): a run's probability is ``own + rest * that of its last three symbols``.

    Both hold for a document that has the run: it is taken out of the counts.
    """
    repeats = totals.groupBy("label").agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    # One row per language.
    found = [(r["label"], *_discounts(list(r)[1:])[1:].tolist()) for r in repeats.collect()]
    discounts = totals.sparkSession.createDataFrame(found, "label string, d1 double, d2 double, d3 double")

    def taken(n: Column) -> Column:
        return F.when(n >= 3, F.col("d3")).when(n == 2, F.col("d2")).when(n == 1, F.col("d1")).otherwise(0.0)

    # A context is followed by at most as many runs as there are classes.
    context = W.partitionBy("label", F.shiftright("code", 6))
    n = F.col("n")
    others = F.col("_all") - 1
    return (
        totals.join(F.broadcast(discounts), "label")
        .select("*", F.sum("n").over(context).alias("_all"), F.sum(taken(n)).over(context).alias("_taken"))
        .select(
            "label", "code",
            F.when(others > 0, (n - 1 - taken(n - 1)) / others).otherwise(0.0).cast("float").alias("own"),
            F.when(others > 0, (F.col("_taken") - taken(n) + taken(n - 1)) / others).otherwise(1.0).cast("float").alias("rest"),
        )
    )


def text_figures(block: ta.Block) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and words in repeated passages of each document."""
    data, offsets, n = block.data, block.offsets, len(block)
    words = ta.words(block)
    in_word = ~ta.SEPARATORS[data]
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOL_CHARS)] = True

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    ends = np.append(breaks[1:], len(data)) if len(breaks) else breaks
    starts, ends = breaks[:-1], ends[:-1]
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    filled = np.concatenate([[0], np.cumsum(in_word)])
    has_word = filled[ends] > filled[starts]
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    lettered = letters[words.ends] > letters[words.starts]
    starts, ends = starts[has_word], ends[has_word]
    doc = np.searchsorted(offsets, starts, "right") - 1
    keys = ta.mix(ta.span_hashes(data, starts, ends) + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(keys, return_index=True)
    repeated_lines = np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)

    of_word = np.repeat(np.arange(n), np.diff(words.first))
    runs = ta.windows(words.hashes, REPEAT_WORDS)
    covered = np.zeros(len(of_word) + 1, np.int64)
    if len(runs):
        at = np.flatnonzero(of_word[: len(runs)] == of_word[REPEAT_WORDS - 1 :])
        keys = ta.mix(runs[at] + of_word[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        ordered = np.sort(keys)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            hit = at[np.isin(keys, again)]
            np.add.at(covered, hit, 1)
            np.subtract.at(covered, hit + REPEAT_WORDS, 1)
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": ta.sums_by_document(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ta.sums_by_document(symbols[data], offsets),
        "n_dup_lines": repeated_lines.astype(np.int64),
        "n_repeat_words": ta.sums_by_document(np.cumsum(covered[:-1]) > 0, words.first),
        "n_letter_words": ta.sums_by_document(lettered, words.first),
    }


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's figures and its symbols, which are packed, since they are most of what is shuffled."""
    for batch in batches:
        for block in ta.text_blocks(batch.column("text")):
            figures = text_figures(block)
            symbols = _CLASS[block.data].astype(np.uint8)
            packed = [zlib.compress(symbols[lo:hi], 1) for lo, hi in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
            part = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("block", "id", "label")), *(pa.array(figures[f]) for f in [*FIGURES, "n_letter_words"]), pa.array(packed, pa.binary())],
                ["block", "id", "label", *FIGURES, "n_letter_words", "symbols"],
            )


def scorer(models: dict[str, np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds ``log_perplexity`` to a block's documents, given the weights of its runs."""

    def score(docs: pa.Table, weights: pa.Table) -> pa.Table:
        labels = np.array(weights["label"].to_pylist(), object)
        code, own, rest = (weights[c].to_numpy() for c in ("code", "own", "rest"))
        tables = {}
        for label in set(labels.tolist()):
            at = np.flatnonzero(labels == label)
            at = at[np.argsort(code[at])]
            p = own[at] + rest[at] * models[label][code[at] & (SHORT_RUNS - 1)]
            tables[label] = code[at], -np.log(np.maximum(p, 1e-12))
        costs = []
        for label, packed in zip(docs["label"].to_pylist(), docs["symbols"]):
            symbols = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8)
            codes, _ = runs(symbols, np.array([0, len(symbols)]))
            costs.append(float(tables[label][1][np.searchsorted(tables[label][0], codes)].sum()) if len(codes) else 0.0)
        cost = np.array(costs) / np.maximum(1, docs["n_letter_words"].to_numpy())
        return docs.drop_columns(["block", "symbols"]).append_column("log_perplexity", pa.array(cost, pa.float64()))

    return score


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its figures, ``log_perplexity`` per word with a letter, ``base_failed`` and ``kept``.

    The bands of a language span the quartiles of its documents that pass the
    base rules, widened on both sides. Documents without a language form one of
    their own. A NULL text has no words and fails. Repeated rows are judged one
    by one, and an empty table gives an empty result.
    """
    rows = in_blocks(docs, BLOCK_ROWS, {"id": F.col(id_col), "label": F.coalesce(F.col(lang_col), F.lit("")), "text": F.col(text_col)})
    counts = stored(rows.select("block", "label", "text").mapInArrow(count_runs, "block long, label string, code int, n long"), "runs")
    totals = stored(counts.groupBy("label", "code").agg(F.sum("n").alias("n")), "run_totals")
    short = totals.groupBy("label", F.col("code").bitwiseAND(SHORT_RUNS - 1).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    models = short_models(*as_matrix(short, SHORT_RUNS))

    figures = f"{', '.join(f'{f} long' for f in FIGURES)}, n_letter_words long"
    kind = dict(rows.dtypes)["id"]
    texts = rows.mapInArrow(measure, f"block long, id {kind}, label string, {figures}, symbols binary")
    answers = counts.select("block", "label", "code").join(run_weights(totals), ["label", "code"]).select("block", "label", "code", "own", "rest")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scorer(models), f"id {kind}, label string, {figures}, log_perplexity double")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(scored.withColumn("base_failed", failed), "quality")
    bands = measured.where("not base_failed").groupBy("label").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("_q"))
    spread = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(0.1))
    reach = BAND_WIDTH * spread + SHORT_TEXT_SLACK / F.sqrt(F.greatest("n_letter_words", F.lit(1)))
    within = F.col("log_perplexity").between(F.col("_q")[0] - reach, F.col("_q")[1] + reach)
    # One row per language, as many as there are models on the driver.
    return measured.join(F.broadcast(bands), "label", "left").select(
        F.col("id").alias(id_col), *FIGURES, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"), "log_perplexity"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every text of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
