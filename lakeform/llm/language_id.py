"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit of the code a binary classifier on
hashed character n-grams tells the languages with a 1 from those with a 0; a
text goes to the language whose codeword costs the least loss over all bits.
Texts for which a second language costs about as little are marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm.feature_counts import as_matrix, feature_counts, labelled_sample
from lakeform.llm.text_arrays import LOWER, Block, text_blocks

BUCKETS = 1 << 16
GRAM_BYTES = (3, 4)
#: Labelled documents the classifiers learn from, at most (about).
MAX_LABELLED = 20_000
#: Texts whose best two languages differ by less are ambiguous.
MARGIN = 0.2
UNKNOWN = "und"

#: Letters in lower case; all that is no letter in ASCII counts as a space.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _codes(data: np.ndarray, size: int) -> np.ndarray:
    """A bucket for each run of ``size`` bytes; runs of spaces alone have bucket 0."""
    n = max(0, len(data) - size + 1)
    run = np.zeros(n, np.uint32)
    for k in range(size):
        run = (run << np.uint32(8)) | data[k : n + k]
    blank = np.uint32(int.from_bytes(b" " * size, "big"))
    codes = ((run * np.uint32(2654435761)) >> np.uint32(16)) ^ np.uint32(size)
    codes[run == blank] = 0
    return codes


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte n-grams. Each document has a space on either side, so words at its edges count in full."""
    n = len(block)
    data = np.full(len(block.data) + 2 * n, 0x20, np.uint8)
    data[np.arange(len(block.data)) + np.repeat(2 * np.arange(n) + 1, np.diff(block.offsets))] = _LETTERS[block.data]
    offsets = block.offsets + 2 * np.arange(n + 1)
    codes = np.zeros((len(data), len(GRAM_BYTES)), np.uint32)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(data))
    for k, size in enumerate(GRAM_BYTES):
        found = _codes(data, size)
        codes[: len(found), k] = found
        codes[at + size > ends, k] = 0
    return codes.ravel(), offsets * len(GRAM_BYTES)


def code_book(n: int) -> np.ndarray:
    """Codewords (-1 or 1) of ``n`` languages: all ways to split them in two for up to 6, else a random code with far-off words."""
    if n <= 6:
        return np.array([[1 if k == 0 or not b >> (k - 1) & 1 else -1 for b in range(1, 1 << max(1, n - 1))] for k in range(n)])
    best, distance = None, -1
    for seed in range(200):
        book = np.random.default_rng(seed).choice([-1, 1], (n, int(np.ceil(10 * np.log2(n)))))
        if (abs(book.sum(0)) == n).any():
            continue
        apart = ((book.shape[1] - book @ book.T) // 2 + np.eye(n, dtype=int) * book.shape[1]).min()
        if apart > distance:
            best, distance = book, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    book: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x buckets: log odds of a 1

    def probabilities(self, block: Block) -> np.ndarray:
        """Documents x languages, from the loss of each codeword."""
        codes, offsets = grams(block)
        there = np.maximum(1, np.add.reduceat(np.append(codes != 0, False), offsets[:-1], dtype=np.int64))
        margins = np.empty((len(block), len(self.weights)))
        for b, weights in enumerate(self.weights):
            margins[:, b] = np.add.reduceat(np.append(weights[codes], 0), offsets[:-1], dtype=np.float64) / np.sqrt(there)
        loss = np.logaddexp(0, -margins[:, None, :] * self.book[None]).mean(2)
        odds = np.exp(2 * (loss.min(1, keepdims=True) - loss))
        return odds / odds.sum(1, keepdims=True)


def train(labelled: DataFrame, most: int = MAX_LABELLED) -> LanguageModel:
    """Learn from (label, text); rows with a NULL label or text are left out, and about ``most`` of the rest are used."""
    rows = labelled_sample(labelled.where("label is not null and text is not null"), most)
    languages, counts = as_matrix(feature_counts(rows, grams, BUCKETS), BUCKETS)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, BUCKETS)))
    counts[:, 0] = 0
    shares = (counts + 0.1) / (counts.sum(1, keepdims=True) + 0.1 * BUCKETS)
    book = code_book(len(languages))
    weights = np.array([np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) if (bit < 0).any() else np.zeros(BUCKETS) for bit in book.T])
    weights[:, 0] = 0
    return LanguageModel(languages, book, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; columns of these names are replaced.

    Only the text counts. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model has learned no language.
    """
    names = ["lang_pred", "score", "ambiguous"]
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, found = batch.column(text_col), []
            for block in text_blocks(text):
                p = model.probabilities(block) if model.languages else np.zeros((len(block), 1))
                first = p.argmax(1)
                second = np.partition(p, -2, 1)[:, -2] if p.shape[1] > 1 else np.zeros(len(p))
                found.append((first, p.max(1), p.max(1) - second < MARGIN))
            first, score, close = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0), np.zeros(0, bool))
            languages = pa.array(np.array(model.languages or [UNKNOWN], object)[first], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), languages, pa.array(score), pa.array(close)], [*kept, *names])

    judged = docs.select(*kept).mapInArrow(judge, schema)
    return judged.withColumns({
        "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        "ambiguous": F.when(has_letter, F.col("ambiguous")).otherwise(True),
    })


def held_out(id_col: Column) -> Column:
    """A quarter of all documents, which no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text of the ``documents`` table, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))).select(F.col("lang").alias("label"), "text"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
