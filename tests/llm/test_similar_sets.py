"""Similar documents against a comparison of all pairs, on made-up texts around the limit."""

from __future__ import annotations

import random

import pytest

from loglake.llm import similar_sets


def made_up_texts():
    draw = random.Random(11)
    shared = [f"notice{i}" for i in range(30)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three", "É é", "é É", "x " * 9, "x " * 90]
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 12, 60, 300]))]
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randrange(1 + len(base) // 12)):
                words[draw.randrange(len(words))] = f"v{draw.randrange(9999)}"
            texts.append(" ".join(words + shared * draw.randrange(2)))
    return texts


def plain_components(texts):
    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("common, block", [(32, 4096), (2, 4)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, common, block):
    monkeypatch.setattr(similar_sets, "COMMON", common)
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    texts = made_up_texts()
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[-1]], "doc_id long, text string, key string").repartition(4)
    found = similar_sets.similar_documents(docs).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(texts)


def test_pairs_are_compared_in_batches_of_bounded_size(spark, monkeypatch):
    """Made-up texts of 4,000 words: each pair brings 64 KB of hashes, whatever the number of pairs."""
    compare = similar_sets.similar_pairs

    def measured(a, b, percent):
        assert a.nbytes + b.nbytes < 1 << 20, "too much at once"
        return compare(a, b, percent)

    monkeypatch.setattr(similar_sets, "BYTES_AT_ONCE", 1 << 19)
    monkeypatch.setattr(similar_sets, "similar_pairs", measured)
    words = [f"w{i}" for i in range(4000)]
    docs = spark.createDataFrame([(i, " ".join([*words[:-1], f"v{i}"])) for i in range(80)], "doc_id long, text string").coalesce(1)
    assert {r.component_id for r in similar_sets.similar_documents(docs).collect()} == {0}


def test_distinct_hashes_are_sorted():
    import numpy as np

    for values in ([], [7], [0, 0], [2**64 - 1, 0, 5, 5, 2**64 - 1, 2**63]):
        assert similar_sets.distinct(np.array(values, np.uint64)).tolist() == sorted(set(values))


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "A b c"), (None, "alone")], "doc_id long, text string")
    found = sorted(map(tuple, similar_sets.similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 1, 4), (None, 0, None), (4, 1, 4), (None, 1, None)], key=str)
    assert similar_sets.similar_documents(docs.where("false")).count() == 0


def test_a_tree_finds_what_a_comparison_of_all_bitmaps_finds():
    import numpy as np

    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 62, (20, 60)).astype(np.uint64)
    sets = [np.unique(np.r_[base[draw.integers(20)][draw.integers(0, 8) :], draw.integers(0, 1 << 62, 4).astype(np.uint64)]) for _ in range(600)]
    size, group = np.array([len(s) for s in sets]), draw.integers(0, 3, 600)
    bits = np.stack([similar_sets.bitmap(s) for s in sets]).view(np.uint64)
    tree = similar_sets.Tree(size, group, bits)
    found = {pair for i, j in similar_sets.dual_traversal(tree, tree, 80) for pair in zip(i.tolist(), j.tolist())}
    wanted = {
        (i, j) for i in range(600) for j in range(i + 1, 600)
        if group[i] != group[j] and 180 * len(np.intersect1d(sets[i], sets[j])) >= 80 * (size[i] + size[j])
    }
    assert wanted and wanted <= found and len(found) < 2 * len(wanted)
