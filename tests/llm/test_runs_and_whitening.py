"""Runs of repeated words and whitening against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm.periodic_runs import collapsed, run_digests, with_runs
from loglake.llm.whitening import whitened_components


def plain_runs(words, least=24, times=3):
    """Every maximal stretch by trying all periods; the smallest period of a stretch is met first."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def texts_with_runs():
    """Made-up texts over few words or many, with stretches that repeat, some inside others."""
    draw = random.Random(7)
    texts = [None, "", " \n\t ", "a", "a " * 23, "a " * 24, "a b " * 12 + "a", "x y z\x0b" * 9, "\x85 \xa0 " * 20]
    for size in (30, 90, 400, 3000):
        for variety in (2, 3, 60):
            words = [str(draw.randrange(variety)) for _ in range(size)]
            for _ in range(3):
                start = draw.randrange(size)
                period, end = 1 + draw.randrange(max(1, (size - start) // 3)), draw.randrange(start, size)
                for i in range(start, end):
                    words[i] = words[start + (i - start) % period]
            texts.append(" ".join(words))
    return texts


def test_runs_equal_a_search_over_all_periods(spark):
    texts = texts_with_runs()
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], rows[-1], (None, texts[5], None)], "doc_id long, text string, key string").repartition(4)
    found = with_runs(docs, into="runs").withColumn("left", collapsed(F.col("text"), F.col("runs"))).collect()
    assert len(found) == len(texts) + 3 and sum(r.doc_id == len(texts) - 1 for r in found) == 3
    for row in found:
        words = (row.text or "").encode().split()
        expected = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == expected
        again = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert row.left == b" ".join(w for i, w in enumerate(words) if i not in again).decode()
    assert with_runs(docs.where("false")).count() == 0


def test_the_most_repetitive_run_is_told_and_texts_without_runs_have_none(spark):
    text = "to be or not " + "one two three " * 10 + "and then " + "a b " * 20 + "end"
    docs = spark.createDataFrame([(1, text), (2, "no run here"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in run_digests(docs).collect()}
    assert found[1][1:6] == (2, 36, 40, 2, 20000)
    assert found[2][1:6] == found[3][1:6] == (0, None, None, None, None)


def test_runs_in_a_text_of_several_megabytes(spark):
    draw = random.Random(3)
    block = " ".join(str(draw.randrange(10**9)) for _ in range(70_000))
    docs = spark.createDataFrame([(1, f"start {block} {block} {block} {block} end")], "doc_id long, text string")
    assert [tuple(r) for r in with_runs(docs).first().runs] == [(1, 280_000, 70_000)]


VECTORS = "vec_id long, embedding array<float>, x string"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.1, 0]) + 4
    rows = [(i, [float(c) for c in row], "clash") for i, row in enumerate(table)]
    odd = [(900, None, None), (901, [], None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (903, [1.0, float("nan"), 1.0, 1.0, 1.0, 1.0], None),
           (904, [float("-inf")] * 6, None), (905, [1.0, 2.0], None)]
    return spark.createDataFrame([*rows, *rows[:90], rows[0], *odd, (None, rows[3][1], None)], VECTORS).repartition(5)


def test_components_equal_those_of_the_covariance(vectors):
    found = whitened_components(vectors).collect()
    given = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 6 and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(256 * np.array([r.embedding for r in given], float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (x - total / n) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    assert len(found) == 4 * len(given) and {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12 for r in found)
    for component in range(1, 5):
        own = sorted((r.vec_id or 0, r.deviation, abs(r.whitened)) for r in found if r.component == component)
        plain = sorted((g.vec_id or 0, int(d), abs(w)) for g, d, w in zip(given, ((n * x - total) ** 2).sum(axis=1), white[:, component - 1]))
        assert [o[:2] for o in own] == [p[:2] for p in plain]
        assert np.allclose([o[2] for o in own], [p[2] for p in plain], atol=1e-9)


def test_vectors_of_fewer_directions_have_fewer_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitened_components(line).collect()} == {1}
    assert whitened_components(line.where("vec_id = 3").union(line.where("vec_id = 3"))).count() == 0
    assert whitened_components(line.where("false")).count() == 0


def test_deviations_that_outgrow_a_long_are_null(spark):
    huge = spark.createDataFrame([(0, [0.0, 0.0]), (1, [1e15, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.deviation is None for r in whitened_components(huge).collect()} == {True}
