"""Mix documents so that the tokens of each domain meet a target share.

A classifier learned from a labelled table gives every document a probability
for each domain. Each document then gets a rate, how many times it is to occur,
such that the expected tokens of the domains match the targets. Rates start at
1 and are found by projected gradient steps on the squared difference, in the
metric that moves documents by their share in a domain and not by their length;
a step needs one sum per domain over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm import text_arrays as ta
from lakeform.llm.feature_counts import as_matrix, feature_counts, labelled_sample
from lakeform.llm.storage import stored

BUCKETS = 1 << 18
#: Labelled documents the classifier learns from, at most (about).
MAX_LABELLED = 20_000
#: Documents added to the found and to the expected number that have a word, when these are compared.
SMOOTHING = 1.0
#: A word tells something about a domain if its documents there are this many standard deviations off the expected number.
LEAST_EVIDENCE = 4.0
#: Power to which probabilities are raised, so that a text without telling words goes to the commonest domain.
SHARPNESS = 4.0
#: Share of each domain in the mixed tokens.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}
#: Share of the tokens by which a domain may miss its target. Clean documents have small shares in unwanted
#: domains, and a closer fit would have to drop them.
TOLERANCE = 2e-2
MAX_STEPS = 12
#: Rates this close to 1 count as 1 when documents are drawn.
NEAR_ONE = 0.02

_LETTERS = ta.LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def word_features(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each run of letters, and one for each kind of symbol after one; each once per document.

    So neither a long document nor one that repeats itself outweighs others.
    """
    words = ta.words(replace(block, data=_LETTERS[block.data]))
    ends = np.append(block.data, np.uint8(0x20))[words.ends]
    after = np.where(words.ends < len(block.data), ends, 0x20).astype(np.int64)
    doc = np.repeat(np.arange(len(block)), np.diff(words.first)) * BUCKETS
    found = np.unique(np.concatenate([doc + (words.hashes % np.uint64(BUCKETS - 256)).astype(np.int64), doc + BUCKETS - 256 + after]))
    return found % BUCKETS, np.searchsorted(found, np.arange(len(block) + 1) * BUCKETS)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # domains x buckets: log of the documents found against those expected
    prior: np.ndarray

    def posteriors(self, block: ta.Block) -> np.ndarray:
        """Documents x domains."""
        if not self.domains:
            return np.zeros((len(block), 0))
        codes, offsets = word_features(block)
        score = np.stack([np.add.reduceat(np.append(w[codes], 0), offsets[:-1], dtype=np.float64) * (np.diff(offsets) > 0) for w in self.weights], 1) + self.prior
        p = np.exp(SHARPNESS * (score - score.max(1, keepdims=True)))
        return p / p.sum(1, keepdims=True)


def train(labelled: DataFrame, most: int = MAX_LABELLED) -> DomainModel:
    """Learn from (label, text); about ``most`` rows are used. Rows with NULLs are left out."""
    rows = labelled_sample(labelled.where("label is not null and text is not null"), most)
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    domains, counts = as_matrix(feature_counts(rows, word_features, BUCKETS), BUCKETS)
    documents = np.array([sizes[d] for d in domains], float).reshape(-1, 1)
    share = documents / max(1.0, documents.sum())
    expected = share * counts.sum(0)
    weights = np.log((counts + SMOOTHING) / (expected + SMOOTHING))
    # Words that the labelled rows lack, or have too seldom, tell nothing.
    weights[np.abs(counts - expected) < LEAST_EVIDENCE * np.sqrt(expected + 1)] = 0
    return DomainModel(domains, weights.astype(np.float32), np.log(share.ravel()))


def domain_shares(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """(id, n_tokens, p): words of each document and its probability for each domain; without words, the prior.

    The columns ``carried`` follow as ``c0``, ``c1`` and so on.
    """
    own = [f"c{k}" for k in range(len(carried))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                p = model.posteriors(block)
                part = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(ta.words(block).first).astype(np.int64)), pa.array(list(p), pa.list_(pa.float64())), *(part.column(c) for c in own)],
                    ["id", "n_tokens", "p", *own],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(k) for c, k in zip(carried, own)])
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(judge, ", ".join([f"id {kinds['id']}", "n_tokens long", "p array<double>", *(f"{k} {kinds[k]}" for k in own)]))


def fit_rates(shares: DataFrame, domains: list[str], targets: dict[str, float]) -> DataFrame:
    """``shares`` with ``rate``, so that the expected tokens of the domains are as the targets.

    The total is such that the domain with the largest target keeps its tokens.
    A target without documents can't be met; the others then share what is left.
    """
    k = len(domains)
    p = [F.col("p")[i] for i in range(k)]

    def state(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they answer to a step of the documents that are not at 0."""
        free = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(rate * F.col("n_tokens") * x) for x in p] + [F.sum(free * p[i] * p[j]) for i in range(k) for j in range(i, k)]
        found = np.array([x or 0.0 for x in shares.agg(*sums).first()], float)
        metric = np.zeros((k, k))
        metric[np.triu_indices(k)] = found[k:]
        return found[:k], metric + np.triu(metric, 1).T

    rate = F.lit(1.0)
    have, metric = state(rate) if k else (np.zeros(0), np.zeros((0, 0)))
    want = np.array([targets.get(d, 0.0) if h > 0 else 0.0 for d, h in zip(domains, have)])
    if not want.sum():
        return shares.withColumn("rate", rate)
    lead = int(want.argmax())
    goal = want * have[lead] / want[lead]
    for _ in range(MAX_STEPS):
        if np.abs(goal - have).max() <= TOLERANCE * goal.sum():
            break
        step = np.linalg.pinv(metric, rcond=1e-9) @ (goal - have)
        moved = rate
        for x, by in zip(p, step):
            moved = moved + x * float(by)
        rate = F.greatest(F.lit(0.0), moved)
        have, metric = state(rate)
    return shares.withColumn("rate", rate)


def copies(rate: Column, *key: Column) -> Column:
    """How many times a document occurs: its rate, rounded up or down by a draw that depends on its key."""
    draw = F.pmod(F.xxhash64(F.lit("draw"), *key), F.lit(1 << 30)) / float(1 << 30)
    return F.when(F.abs(rate - 1) <= NEAR_ONE, 1).otherwise(F.floor(rate + draw)).cast("int")


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, text) from documents and the labels (doc_id, quality, toxic) that some of them have."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return documents.select("doc_id", "text").join(labels.select("doc_id", domain.alias("label")), "doc_id").select("label", "text")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_tokens, p_<domain>..., rate, copies) for every row of ``docs``.

    ``labelled`` (label, text) teaches the domains. With no labelled row, or no
    target that any document can meet, every rate is 1.
    """
    model = train(labelled)
    shares = stored(domain_shares(docs, model), "shares")
    rated = fit_rates(shares, model.domains, targets)
    return rated.select(
        F.col("id").alias("doc_id"), "n_tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(model.domains)], "rate", copies(F.col("rate"), F.col("id")).alias("copies")
    )


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with every row as often as its rate says.

    Rows are carried through the computation and not found again by their id,
    so a row with a NULL id is mixed like any other; its text decides its draw.
    """
    model = train(labelled)
    rated = fit_rates(stored(domain_shares(docs, model, carried=docs.columns), "shares"), model.domains, targets)
    text = F.col(f"c{docs.columns.index('text')}")
    times = copies(F.col("rate"), F.col("id"), F.when(F.col("id").isNull(), text))
    own = [F.col(f"c{k}").alias(c) for k, c in enumerate(docs.columns)]
    return rated.withColumn("_copies", times).where("_copies > 0").select(*own, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_time")).select(*docs.columns)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates of the ``documents`` table, with domains learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix(docs, labelled_domains(docs, spark.read.parquet(f"{root}/labels.parquet")))
