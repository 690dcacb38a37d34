"""The domain classifier on invented documents that it has not seen."""

import random

import numpy as np
import pyarrow as pa

from lakeform.llm import mixing
from lakeform.llm.text_arrays import text_blocks


def invented(domain, seed):
    """Mostly words that no other document has, some common ones, and a few that mark the bad domain."""
    rng = random.Random(f"{domain} {seed}")
    words = ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(60)] + rng.choices(["the", "of", "and", "to"], k=20)
    words += rng.choices(["vile", "scum", "filth"], k=4) if domain == "bad" else []
    rng.shuffle(words)
    return " ".join(words)


def test_unseen_words_do_not_push_documents_out_of_their_domain(spark):
    sizes = {"fine": 300, "bad": 60}
    rows = [(d, invented(d, k)) for d, n in sizes.items() for k in range(n)]
    rows += [("fine", "the of and to " * 20_000), ("bad", None), (None, "vile")]
    model = mixing.train(spark.createDataFrame(rows, "label string, text string"))
    assert model.domains == ["bad", "fine"]
    for k, domain in enumerate(model.domains):
        (block,) = text_blocks(pa.array([invented(domain, seed) for seed in range(1000, 1100)]))
        assert np.mean(model.posteriors(block)[:, k] > 0.5) > 0.97
    (block,) = text_blocks(pa.array(["", None]))
    assert (model.posteriors(block).argmax(1) == 1).all()
