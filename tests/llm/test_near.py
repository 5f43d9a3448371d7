import numpy as np

from loomrec.llm import near
from tests.llm.corpus import by_id, shingles, table, texts


def expected(rows, percent=85):
    sets = [shingles(t) for t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {3 * i + 5: (len(s), 3 * label[i] + 5) for i, s in enumerate(sets)}


def test_components_of_confirmed_links(spark, monkeypatch):
    for block in (1500, 5):
        monkeypatch.setattr(near, "BLOCK", block)
        rows = texts(block)
        found = by_id(near.near_duplicates(table(spark, rows)))
        assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == expected(rows)
        assert all(r["kept"] == (k == r["component_id"]) for k, r in found.items())


def test_bands_find_pairs_at_the_limit():
    assert near.banding(85) == (36, 7)
    for percent in (5, 30, 50, 80, 85, 95, 100):
        bands, rows = near.banding(percent)
        assert (1 - min(percent / 100, 0.99) ** rows) ** bands <= 1.001e-6


def test_estimate_is_unbiased():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    sets = [np.concatenate([values[:500], values[500 + k : 1000 + k]]) for k in range(0, 500, 10)]
    bits = near.signatures(near.minima(np.concatenate(sets), np.arange(0, 1000 * len(sets) + 1, 1000)))
    true = [len(np.intersect1d(sets[0], s)) / len(np.union1d(sets[0], s)) for s in sets]
    assert abs(np.mean(near.estimate(bits[0], bits) - true)) < 0.03


def test_empty_table(spark):
    assert near.near_duplicates(table(spark, ["a"]).limit(0)).collect() == []
