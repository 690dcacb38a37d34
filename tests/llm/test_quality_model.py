"""The language model behind the quality rules, on invented prose and against a plain version with dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeform.llm import quality

START = ["the old farmer", "a young teacher", "our quiet neighbour", "the tired doctor", "my little sister"]
DEED = ["walked slowly to", "often talked about", "never went back to", "looked for", "dreamed of"]
PLACE = ["the river bank", "the market square", "the empty school", "a house near the forest", "the harbour wall"]


def prose(n, seed=3):
    rng = random.Random(seed)
    return [" ".join(f"{rng.choice(START)} {rng.choice(DEED)} {rng.choice(PLACE)}." for _ in range(rng.randint(6, 12))) for _ in range(n)]


def shuffled(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_shuffled_words_are_rejected_and_prose_is_kept(documents, monkeypatch):
    monkeypatch.setattr(quality, "MAX_REPEATED_PERCENT", 100)  # invented prose of few phrases repeats itself
    texts = prose(300)
    mixed = [shuffled(t, k) for k, t in enumerate(texts[:15])]
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(documents(list(enumerate(texts + mixed)))).collect()}
    assert np.mean([got[k] for k in range(300)]) > 0.98
    assert not any(got[k] for k in range(300, 315))


def discounts(counts):
    n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(k, max(0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]


def smoothed(counts, below):
    """Probability of a run (a tuple) from counts by run, over ``below`` for the run without its first symbol."""
    off = discounts(counts.values())
    follow = defaultdict(list)
    for run, c in counts.items():
        follow[run[:-1]].append(c)

    def p(run):
        seen = follow.get(run[:-1])
        if not seen:
            return below(run[1:])
        c = counts.get(run, 0)
        return (c - off[min(c, 3)] + sum(off[min(x, 3)] for x in seen) * below(run[1:])) / sum(seen)

    return p


def short_model(three):
    two = Counter(run[1:] for run in three)
    one = Counter(run[1:] for run in two)
    return smoothed(three, smoothed(two, smoothed(one, lambda _: 1 / quality.CLASSES)))


def plain_costs(texts):
    """Minus the log probability of each text's runs of five; the text's own run is taken out of the counts."""
    runs = [[tuple(s[i : i + 5]) for i in range(len(s) - 4)] for s in (quality._CLASS[np.frombuffer(t.encode(), np.uint8)].tolist() for t in texts)]
    counts = Counter(r for own in runs for r in set(own))
    off = discounts(counts.values())
    follow = defaultdict(dict)
    for r, c in counts.items():
        follow[r[:-1]][r] = c
    below = short_model(Counter(r[2:] for r in counts))

    def p(run):
        others = {r: c - (r == run) for r, c in follow[run[:-1]].items()}
        total = sum(others.values())
        if not total:
            return below(run[2:])
        return (others[run] - off[min(others[run], 3)] + sum(off[min(c, 3)] for c in others.values()) * below(run[2:])) / total

    return [-sum(math.log(p(r)) for r in own) for own in runs]


def test_perplexity_matches_a_plain_version(documents, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 7)
    monkeypatch.setattr(quality, "HELD_RUNS", 500)  # runs of a task come in several parts
    texts = [*prose(20), "x", "", "abcd", "abcde", "Ünïcode § 12,5 #*$ wörds", "zq" * 40, "x"]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(list(enumerate(texts)))).collect()}
    for k, (text, cost) in enumerate(zip(texts, plain_costs(texts))):
        words = sum(any(not c.isascii() or c.isalpha() for c in w) for w in text.split())
        assert got[k]["log_perplexity"] == pytest.approx(cost / max(1, words), rel=1e-4, abs=1e-4)


def test_empty_table_and_extra_columns(spark, documents):
    assert quality.judge_quality(documents([])).count() == 0
    odd = documents([(1, "some words"), (1, "some words"), (None, None)]).selectExpr("*", "1 as block", "2 as label", "3 as id", "4 as code")
    assert sorted((r["doc_id"] or 0, r["n_words"], r["kept"]) for r in quality.judge_quality(odd).collect()) == [(0, 0, False), (1, 2, False), (1, 2, False)]
