"""Token-id files compressed with a Re-Pair grammar.

Texts are tokenised, put in the order of their ids and cut into shards of
about ``SHARD_TOKENS`` ids. In each shard, frequent pairs of neighbouring ids
are replaced by new ids, again and again; a document's pairs never reach into
the next document, so each one can be decoded on its own. A dataset of shards
is a Parquet folder with a row per shard:

- ``first_id``, ``part``: the first document's id, and the shard's place among those that start alike;
- ``doc_ids``: the documents in order;
- ``grammar``: the shard's bytes, little-endian: header (magic, first new id,
  rules, rounds, documents, symbols; six unsigned 32-bit integers), the first
  rule of each round, the two sides of each rule, the number of ids each rule
  expands to, where each document's symbols start and the last end, then the
  symbols, with 16 bits each if all fit, else 32.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeform.llm import text_arrays as ta
from lakeform.sinks.fs import work_folder

END_ID = 0
SHARD_TOKENS = 1 << 20
ROUNDS = 4
RULES_A_ROUND = 3_500
MIN_COUNT = 16
SLOT_BITS = 18
MAGIC = 0x52504731
_SHARD_SCHEMA = "first_id long, part int, doc_ids array<long>, grammar binary"


# -- grammar ---------------------------------------------------------------


def _frequent_pairs(codes: np.ndarray, inside: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` frequent pair codes, and for each position its pair's index there, else -1.

    Pairs are counted in ``2^SLOT_BITS`` hashed slots. A slot stands for one of its
    pairs only, so two pairs never take each other's place.
    """
    slots = ((codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    counts = np.bincount(slots[inside], minlength=1 << SLOT_BITS)
    often = np.flatnonzero(counts >= MIN_COUNT)
    top = np.sort(often[np.argsort(-counts[often], kind="stable")[:most]])
    index = np.full(1 << SLOT_BITS, -1, np.int32)
    index[top] = np.arange(len(top))
    own = np.where(inside, index[slots], -1)
    at = np.flatnonzero(own >= 0)
    pairs = np.zeros(len(top), np.uint64)
    pairs[own[at]] = codes[at]
    own[at[pairs[own[at]] != codes[at]]] = -1
    return pairs, own


def compress(ids: np.ndarray, starts: np.ndarray) -> bytes:
    """The grammar of a shard from its ids and each document's first position (and the end)."""
    symbols, starts = ids.astype(np.uint32), starts.astype(np.int64)
    base = int(symbols.max()) + 1 if len(symbols) else 1
    rules, rounds, lengths = np.zeros((0, 2), np.uint32), [], np.zeros(0, np.uint32)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        codes = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        inside = np.ones(len(codes), bool)
        inside[starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(symbols))] - 1] = False
        pairs, slot = _frequent_pairs(codes, inside, RULES_A_ROUND)
        if not len(pairs):
            break
        # Of overlapping pairs, every second one is replaced.
        at = np.flatnonzero(slot >= 0)
        fresh = np.append(True, np.diff(at) > 1)
        run_start = np.maximum.accumulate(np.where(fresh, at, 0))
        at = at[(at - run_start) % 2 == 0]
        new = base + len(rules)
        rounds.append(len(rules))
        symbols[at] = new + slot[at]
        gone = np.zeros(len(symbols), bool)
        gone[at + 1] = True
        before = np.append(0, np.cumsum(gone))
        starts = starts - before[starts]
        symbols = symbols[~gone]
        sides = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        size = np.append(lengths, np.uint32(1))
        rules = np.concatenate([rules, sides])
        # A plain id stands for one id: the last entry of ``size``.
        span = [size[np.where(s >= base, s.astype(np.int64) - base, len(size) - 1)] for s in sides.T]
        lengths = np.concatenate([lengths, span[0] + span[1]]).astype(np.uint32)
    wide = np.uint16 if base + len(rules) <= 1 << 16 else np.uint32
    head = struct.pack("<6I", MAGIC, base, len(rules), len(rounds), len(starts) - 1, len(symbols))
    parts = [np.array(rounds, np.uint32), rules, lengths, starts.astype(np.uint32), symbols.astype(wide)]
    return head + b"".join(p.astype(p.dtype.newbyteorder("<")).tobytes() for p in parts)


class Grammar:
    """A shard's grammar, opened for reading."""

    def __init__(self, data: bytes):
        magic, self.base, n_rules, n_rounds, n_docs, n_symbols = struct.unpack_from("<6I", data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = 24

        def take(n: int, kind: str = "<u4") -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.rounds, self.rules = take(n_rounds), take(2 * n_rules).reshape(-1, 2)
        self.lengths, self.starts = take(n_rules), take(n_docs + 1)
        self.symbols = take(n_symbols, "<u2" if self.base + n_rules <= 1 << 16 else "<u4")

    def token_starts(self) -> np.ndarray:
        """Where each document's ids start, and the last end, without decoding."""
        sizes = np.append(self.lengths, 1)[np.where(self.symbols >= self.base, self.symbols.astype(np.int64) - self.base, -1)]
        return np.append(0, np.cumsum(sizes, dtype=np.int64))[self.starts]

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (excluded; all by default)."""
        lo, hi = self.starts[first], self.starts[len(self.starts) - 1 if last is None else last]
        out = self.symbols[lo:hi].astype(np.uint32)
        for start in self.rounds[::-1]:
            rule = out >= self.base + start
            places = np.cumsum(rule) - rule + np.arange(len(out))
            wide = np.repeat(out, 1 + rule.astype(np.int8))
            sides = self.rules[out[rule] - self.base]
            wide[places[rule]], wide[places[rule] + 1] = sides[:, 0], sides[:, 1]
            out = wide
        return out


# -- tokenising ------------------------------------------------------------

#: First bytes of UTF-8 sequences that may be white space outside ASCII.
_MAYBE_SPACE = ta.SEPARATORS.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the ids of chunks it has met.

    Byte-level tokenizers split a text before its last white-space character in
    front of a word, so cutting there changes no id. Chunks are told apart by
    64-bit hashes. The memory is emptied when it holds ``most`` chunks.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 1_500_000):
        self.tokenizer, self.most = tokenizer, most
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        place = len(self.starts) - 1 + np.arange(len(found))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum())))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.place = np.insert(self.known, at, hashes[order]), np.insert(self.place, at, place[order])

    def encode(self, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each document's ids start and the last end."""
        data, offsets = block.data, block.offsets
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = ta.SEPARATORS[data[:-1]] & ~_MAYBE_SPACE[data[1:]] if len(data) > 1 else False
        last = offsets[1:][offsets[1:] > 0] - 1
        cut[last] = False
        cut[offsets] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        which, hashes = pd.factorize(ta.span_hashes(data, starts, ends))
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) + len(hashes) > self.most:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
        chunk = self.place[np.searchsorted(self.known, hashes)][which]
        begin, size = self.starts[chunk], self.starts[chunk + 1] - self.starts[chunk]
        after = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(after[-1]) + np.repeat(begin - after[:-1], size)]
        return ids, after[np.searchsorted(starts, offsets)]


@lru_cache(1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(Tokenizer.from_str(definition))


def _shards(definition: str, shard_tokens: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        docs, parts, sizes, held, part = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            data = compress(ids, np.append(0, np.cumsum(np.concatenate(sizes))))
            return pa.RecordBatch.from_arrays(
                [pa.array([docs[0]], pa.int64()), pa.array([part], pa.int32()), pa.array([docs], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                ["first_id", "part", "doc_ids", "grammar"],
            )

        for batch in batches:
            names = batch.column("id").to_pylist()
            for block in ta.text_blocks(batch.column("text")):
                ids, starts = encoder.encode(block)
                ids = np.insert(ids, starts[1:], end_id)
                docs += names[block.first : block.first + len(block)]
                parts.append(ids)
                sizes.append(np.diff(starts) + 1)
                held += len(ids)
                if held >= shard_tokens:
                    yield shard()
                    docs, parts, sizes, held, part = [], [], [], 0, part + 1
        if docs:
            yield shard()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the texts of ``docs`` as token shards to the new folder ``path``, in ascending order of ids.

    A NULL or empty text is the end id alone; rows that share an id are written
    side by side. ``tokenizer_file`` is a byte-level tokenizer's JSON file,
    read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_shards(definition, shard_tokens, end_id), _SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of token shards.

    ``start`` counts the ids of all documents before it, over all shards.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part, docs, data in zip(*(batch.column(c).to_pylist() for c in ("first_id", "part", "doc_ids", "grammar"))):
                grammar = Grammar(data)
                starts, ids = grammar.token_starts(), grammar.ids().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                n = len(docs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first] * n, pa.int64()), pa.array([part] * n, pa.int32()), pa.array(docs, pa.int64()), pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    ["first_id", "part", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(Grammar(data).token_starts()[-1]) for data in batch.column("grammar").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("first_id"), batch.column("part"), pa.array(sizes, pa.int64())], ["first_id", "part", "size"])

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    documents = shards.mapInArrow(decode, "first_id long, part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # One row per shard, so the running total is over a table a million times smaller than the ids.
    order = W.orderBy(F.col("first_id").asc_nulls_first(), "part")
    sizes = shards.select("first_id", "part", "grammar").mapInArrow(totals, "first_id long, part int, size long")
    before = sizes.select("first_id", "part", (F.sum("size").over(order) - F.col("size")).alias("before"))
    same = documents["first_id"].eqNullSafe(before["first_id"]) & (documents["part"] == before["part"])
    return documents.join(before, same).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and report what they hold.

    By default the tokenizer is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = work_folder(spark, "tokens")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
