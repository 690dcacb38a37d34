"""Small invented texts, with NULLs, empty texts and repeated rows, against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeform.llm import fingerprints, language_id, line_dedup, near_dedup, quality, token_files
from lakeform.llm.text_arrays import text_blocks, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(n, seed=1, vocabulary=400):
    rng = random.Random(seed)
    names = ["".join(rng.choice("abcdefgéñ") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    return [" ".join(rng.choice(names) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_words_match_the_pattern():
    import pyarrow as pa

    texts = ["", None, " a  b\tc\n", "é x\x0by", "one", "\n\n"]
    found = []
    for block in text_blocks(pa.array(texts), limit=4):
        w = words(block)
        raw = block.data.tobytes()
        found += [[raw[a:b].decode() for a, b in zip(w.starts[i:j], w.ends[i:j])] for i, j in zip(w.first[:-1], w.first[1:])]
    assert found == [WORD.findall(t or "") for t in texts]


def test_shared_lines_stay_in_the_first_document(documents):
    rows = [(3, "A shared line!\nown line three"), (1, " a SHARED line! \nshort\nA shared line!"), (2, "short\na shared line!\n"), (4, None), (5, ""), (2, "short\na shared line!\n")]
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for k, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(k)
    gone = lambda k, line: len(key(line)) >= 10 and len(holders[key(line)]) > 1 and k != min(holders[key(line)])
    want = Counter((k, len((t or "").split("\n")), "\n".join(x for x in (t or "").split("\n") if not gone(k, x))) for k, t in rows)
    got = line_dedup.drop_shared_lines(documents(rows)).select("doc_id", "n_lines", "text").collect()
    assert Counter(map(tuple, got)) == want


def test_near_duplicates_match_all_pairs(documents):
    base = invented(60)
    rng = random.Random(2)
    texts = list(base)
    for t in base[:30]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [base[3], base[3].upper(), None, "", " ", "two words", "Two  words"]
    sets = []
    for t in texts:
        w = WORD.findall(lower(t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(documents(list(enumerate(texts)))).collect()}
    assert got == {k: (len(s), label[k], label[k] == k) for k, s in enumerate(sets)}


def test_pairs_in_a_large_family_are_found(documents):
    # All texts share a passage, which is 72 % of two texts; pairs that begin alike share 76 %.
    passage = " ".join(f"shared{k}" for k in range(168))
    tail = lambda k: " ".join(f"own{k // 2 if k < 1000 and i < 5 else k + 10_000}x{i}" for i in range(32))
    rows = [(k, f"{passage} {tail(k)}") for k in range(2000)]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {k: k - k % 2 if k < 1000 else k for k in range(2000)}


def test_near_duplicates_of_an_empty_table(documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [("ab", "one.two\nthree"), ("ba", "three\n\none.two"), ("a", "one.two"), ("b", "three"), ("null", None), ("comma", "one,two\nthree")]
    df = spark.createDataFrame(rows, "name string, text string")
    prints = {r["name"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(df, ["name"]).collect()}
    assert prints["ab"] == prints["ba"] != prints["a"] and prints["ab"] != prints["comma"]
    both = spark.createDataFrame([(prints["a"], prints["b"], prints["ab"])], "a array<long>, b array<long>, ab array<long>")
    added, taken = both.select(fingerprints.combine(F.col("a"), F.col("b")), fingerprints.combine(F.col("ab"), F.col("b"), -1)).first()
    assert added == prints["ab"] and taken == prints["a"]
    assert set(prints["null"]) == {0}


@pytest.mark.parametrize("first, step", [(0, 3), (2**60, 1), (-(2**63), 1), (2**63 - 500, 3), (-200, 2)])
def test_edited_texts_take_half_of_the_next(spark, documents, scratch, first, step):
    texts = [*invented(150), None, "", "é"]
    documents([(first + step * k, t) for k, t in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprints.edit_report(spark, scratch).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(texts):
        t, after = t or "", texts[(k + 1) % len(texts)] or ""
        half = len(t) // 2
        assert got[first + step * k]["edited_sha256"] == hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[first + step * k]["near_edited"] <= 1


def test_language_of_held_out_texts(spark):
    # Three invented languages with letters of their own kind.
    rng = random.Random(3)
    syllables = {"xa": ["ka", "mo", "ti"], "xb": ["schr", "eng", "ul"], "xc": ["ñe", "io", "zza"]}
    say = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))
    train = spark.createDataFrame([(lang, say(lang)) for lang in syllables for _ in range(40)] + [(None, "x"), ("xa", None)], "label string, text string")
    model = language_id.train(train)
    rows = [(lang, say(lang)) for lang in syllables for _ in range(10)]
    judged = language_id.identify(spark.createDataFrame([*rows, ("und", None), ("und", "12 !?"), ("und", "")], "lang string, text string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in judged)


@pytest.mark.parametrize("n", [2, 3, 4, 6, 7, 20])
def test_codewords_differ(n):
    book = language_id.code_book(n)
    assert len({tuple(w) for w in book}) == n and set(np.unique(book)) <= {-1, 1}


def test_quality_figures_and_verdicts(documents):
    texts = [t for t in invented(400) if len(t.split()) >= 20]
    passage = " ".join(f"w{k}" for k in range(9))
    texts += [passage + " x " + passage + " y\nsame line\nother\nsame line\n\n\n", None, "", "a" * 30, " ".join(t + "#$%&*|<>"[k * 5 % 8] * 3 + "#$%&*|<>"[k * k % 8] for k, t in enumerate(texts[0].split()))]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(list(enumerate(texts)))).collect()}
    for k, t in enumerate(texts):
        w = WORD.findall(t or "")
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + d for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for d in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k][f] for f in quality.FIGURES) == want
        assert got[k]["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (got[k]["base_failed"] and got[k]["kept"])
    assert np.mean([got[k]["kept"] for k in range(len(texts) - 5)]) > 0.95
    assert not got[len(texts) - 1]["kept"]


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, scratch):
    import os

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*invented(80), None, "", "  two  spaces\n\n\nand  more   x\t\ty 12,5 it's", "!", "aaaa " * 500]
    token_files.write_token_files(documents(list(enumerate(texts))), f"{scratch}/tokens", file, shard_tokens=700)
    tokenizer, start = Tokenizer.from_file(file), 0
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    for k, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[k]["start"], got[k]["n_tokens"], got[k]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_gives_single_documents():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 9, 5000).astype(np.uint32)
    starts = np.array([0, 0, 10, 2500, 5000])
    grammar = token_files.Grammar(token_files.compress(ids, starts))
    assert len(grammar.rules) and (grammar.ids() == ids).all() and (grammar.token_starts() == starts).all()
    assert (grammar.ids(2, 3) == ids[10:2500]).all()
