"""Vector operators on small made-up vectors, against brute force in numpy."""

import hashlib

import numpy as np
import pytest

from lakeform.llm import vector_codes, vector_search, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id string, n int"


def clouds(n, width, seed=3, spread=0.3):
    """Made-up vectors around a few centres, as the floats that the table holds."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, width))
    return (centres[rng.integers(0, 5, n)] + spread * rng.standard_normal((n, width))).astype(np.float32)


def table(spark, vectors, first=0):
    """A table of ``vectors`` with odd rows, and columns whose names the operators use themselves."""
    rows = [(first + k, v.tolist(), k % 3 or None, "x", "y", k) for k, v in enumerate(vectors)]
    odd = [(10_001, None), (10_002, [1.0] * (vectors.shape[1] - 1) + [None]), (10_003, [NAN] * vectors.shape[1]), (10_004, [INF] * vectors.shape[1]), (10_005, []), (10_006, [1.0])]
    return spark.createDataFrame(rows + [(k, v, 1, None, None, None) for k, v in odd], SCHEMA).repartition(3)


def lloyd(vectors, labels, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with every entry, in vec_id order."""
    x = np.floor(4096 * vectors.astype(float)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(-1)
        for p in range(parts if step < rounds else 0):
            for e in range(books.shape[1]):
                own = x[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    error = distance.min(-1).sum(1)
    of_label = {k: int(sum(e for e, other in zip(error, labels) if other == k)) for k in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return {k: ("".join(f"{c:02x}" for c in codes[k]), int(error[k]), of_label[labels[k]], digest) for k in range(len(vectors))}


@pytest.mark.parametrize("n, copies", [(900, 0), (700, 400), (40, 40), (5, 0)])
def test_codes_match_plain_lloyd(spark, n, copies):
    vectors = clouds(n, 24)
    vectors[n - copies :] = vectors[0]
    got = vector_codes.vector_codes(table(spark, vectors)).collect()
    want = lloyd(vectors, [k % 3 or None for k in range(n)])
    assert {r.vec_id: tuple(r)[1:] for r in got} == want and len(got) == n


def test_codes_of_an_empty_table(spark):
    got = vector_codes.vector_codes(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0


def test_too_large_components_are_refused():
    with pytest.raises(ValueError):
        vector_codes.whole_numbers(np.array([1e30]), 4096)


def neighbours(vectors, every=50, nearest=5):
    """Brute force over all vectors that are not zero."""
    x = vectors.astype(float)
    length = np.sqrt((x**2).sum(1))
    out = {}
    for q in range(0, len(x), every):
        if length[q]:
            others = [k for k in range(len(x)) if k != q and length[k]]
            score = {k: (x[q] * x[k]).sum() / (length[q] * length[k]) for k in others}
            out[q] = [(k, score[k]) for k in sorted(others, key=lambda k: (-score[k], k))[:nearest]]
    return out


@pytest.mark.parametrize("n, spread", [(3000, 0.3), (3000, 50.0), (300, 0.3), (4, 0.3)])
def test_neighbours_match_brute_force(spark, n, spread):
    vectors = clouds(n, 40, spread=spread)
    vectors[1] = 0
    vectors[n // 2 : n // 2 + n // 3] = vectors[2]  # a third of all rows are copies
    df = table(spark, vectors)
    got = {}
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = neighbours(vectors)
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    pairs = {(q, k): s for q, near in want.items() for k, s in near}
    found = {(q, k): s for q, near in got.items() for k, s in near}
    assert all(abs(found[p] - pairs[p]) < 1e-12 for p in found.keys() & pairs.keys())
    assert len(found.keys() & pairs.keys()) >= 0.95 * len(pairs)


def test_no_neighbours_in_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest_vectors(empty, empty).count() == 0


def test_partial_distances_give_up_most_candidates():
    """On vectors without shape, few pairs survive, and the nearest do."""
    x = np.random.default_rng(5).standard_normal((4000, 128))
    x = (x / np.sqrt((x**2).sum(1, keepdims=True))).astype(np.float32)
    distance = 2 - 2 * x[:50] @ x.T
    bound = np.partition(distance, 5, axis=1)[:, 5]
    query, candidate = vector_search.survivors(x[:50], np.split(x, 8, axis=1), bound)
    assert (np.bincount(query, minlength=50) == 6).mean() > 0.9 and (np.bincount(query, minlength=50) <= 6).all()


@pytest.mark.parametrize("n, width, copies", [(2000, 60, 0), (2000, 20, 700), (30, 60, 0)])
def test_whitening_matches_an_eigendecomposition(spark, n, width, copies):
    vectors = clouds(n, width, spread=2.0)
    vectors[n - copies :] = vectors[0]
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    sums = x.sum(0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    wanted = min(32, int((values > 1e-9 * values[0]).sum()))
    rows = whitening.whitened(table(spark, vectors)).collect()
    assert len(rows) == n * wanted
    got = np.zeros((n, wanted))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
    deviation = ((n * x - sums) ** 2).sum(1)
    assert all(r.deviation == deviation[r.vec_id] for r in rows)
    want = centred @ basis[:, :wanted] / np.sqrt(values[:wanted])
    assert np.abs(got - want * np.sign((got * want).sum(0))).max() < 1e-6


@pytest.mark.parametrize("n", [0, 1, 7])
def test_nothing_to_whiten(spark, n):
    rows = [(k, [1.0, 2.0], 1, None, None, None) for k in range(n)]
    assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
