"""Blocked similarity against brute-force NumPy on random vectors (made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from loomrec.operators.similarity import _best_per_row
from loomrec.operators import similarity


def _vectors(spark, n=150, d=5, seed=7, zeros=(3, 11)):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, d))
    vecs[1] = vecs[0] * 3.0  # same direction as id 0
    for z in zeros:
        vecs[z] = 0.0
    rows = [(i, [float(x) for x in vecs[i]], i) for i in range(n)]
    return spark.createDataFrame(rows, "item_id int, features array<double>, seq bigint"), vecs


def _brute(vecs):
    norms = np.linalg.norm(vecs, axis=1)
    ok = norms > 0
    unit = np.where(ok[:, None], vecs / np.where(ok, norms, 1)[:, None], 0)
    sim = (unit @ unit.T + 1) / 2
    return sim, ok


def test_all_pairs_matches_brute_force(spark):
    df, vecs = _vectors(spark)
    sim, ok = _brute(vecs)
    rows = similarity.all_pairs_similarity(df, "item_id", 5, block_rows=40).collect()
    assert len(rows) == len(vecs) ** 2
    seen = set()
    for r in rows:
        seen.add((r.a, r.b))
        if ok[r.a] and ok[r.b]:
            assert r.similarity == pytest.approx(sim[r.a, r.b], abs=1e-12)
            assert 0.0 <= r.similarity <= 1.0
        else:
            assert r.similarity is None
    assert len(seen) == len(vecs) ** 2
    by = {(r.a, r.b): r.similarity for r in rows}
    assert by[(0, 1)] == pytest.approx(1.0)
    assert all(by[(i, i)] == 1.0 for i in range(len(vecs)) if ok[i])
    assert all(by[(a, b)] == by[(b, a)] for a, b in [(5, 9), (20, 100), (0, 149)])


def test_top_k_matches_brute_force(spark):
    df, vecs = _vectors(spark)
    sim, ok = _brute(vecs)
    got = similarity.top_k_neighbors(df, "item_id", 5, k=7, block_rows=32).collect()
    by_item = {}
    for r in got:
        by_item.setdefault(r.a, []).append((r.rank, r.b, r.similarity))
    assert set(by_item) == {i for i in range(len(vecs)) if ok[i]}
    for i, rows in by_item.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 8))
        cand = [(-sim[i, j], j) for j in range(len(vecs)) if j != i and ok[j]]
        cand.sort()
        expected = [j for _, j in cand[:7]]
        assert [b for _, b, _ in rows] == expected
        assert all(s == pytest.approx(sim[i, b], abs=1e-12) for _, b, s in rows)


def test_threshold_pairs_match_brute_force(spark):
    df, vecs = _vectors(spark)
    sim, ok = _brute(vecs)
    got = {(r.a, r.b) for r in similarity.pairs_above_threshold(df, "item_id", 5, 0.9, block_rows=50).collect()}
    expected = {(a, b) for a in range(len(vecs)) for b in range(a + 1, len(vecs)) if ok[a] and ok[b] and sim[a, b] >= 0.9}
    assert got == expected and (0, 1) in got


def test_scaling_a_vector_changes_nothing(spark):
    df, vecs = _vectors(spark, n=30)
    scaled = vecs.copy()
    scaled[4] *= 17.0
    rows = [(i, [float(x) for x in scaled[i]], i) for i in range(len(scaled))]
    df2 = spark.createDataFrame(rows, "item_id int, features array<double>, seq bigint")
    a = {(r.a, r.b): r.similarity for r in similarity.all_pairs_similarity(df, "item_id", 5).collect()}
    b = {(r.a, r.b): r.similarity for r in similarity.all_pairs_similarity(df2, "item_id", 5).collect()}
    for key, v in a.items():
        if v is None:
            assert b[key] is None
        else:
            assert b[key] == pytest.approx(v, abs=1e-12)


def test_equal_scores_at_the_cut_keep_the_smallest_ids():
    rng = np.random.default_rng(1)
    ids, scores = rng.permutation(1000), rng.integers(0, 3, (5, 1000)).astype(float)
    found = _best_per_row(np.arange(5), ids, scores, 10)
    for a in range(5):
        assert set(found.b[found.a == a]) == {i for _, i in sorted(zip(-scores[a], ids))[:10]}


def test_vectors_are_not_copied_for_each_pair_of_blocks(spark, capsys):
    """However many blocks there are, no join brings them together pair by pair and no window merges what each pair found."""
    df, _ = _vectors(spark)
    similarity.top_k_neighbors(df, "item_id", 5, k=3, block_rows=8).explain()
    similarity.pairs_above_threshold(df, "item_id", 5, 0.9, block_rows=8).explain()
    plans = capsys.readouterr().out
    assert plans.count("MapInArrow") == 2 and "Join" not in plans and "Window" not in plans
