"""Quality scores on invented texts, with held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from tickforge.llm import quality

WORDS = "the river ran past a small town where people sold bread and told stories about old ships in winter".split()


def text_of(draw, good):
    """Made up for the test: plain sentences, or the same words with rows of signs and repeats."""
    words = [draw.choice(WORDS) for _ in range(draw.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(draw.choice([w.upper() + "!!!", f"{w} |", f"{w} {w} {w}", w + "&%$"]) for w in words)


def test_scores_hold_on_unseen_texts(spark):
    draw = random.Random(4)
    rows = [(i, text_of(draw, i % 3 > 0), None) for i in range(900)]
    found = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, 1), (2, None), (None, 1), (3, 7)], "doc_id long, quality int")
    model = quality.fit_quality(quality.with_labels(found, labels))
    scored = quality.score_quality(found.withColumn("score", found["text"]), model).toPandas()
    assert scored.columns.tolist() == ["doc_id", "text", "label", "statistics", "score", "predicted"]
    unseen = scored[scored.doc_id >= 600]
    assert (unseen.predicted == (unseen.doc_id % 3 > 0)).mean() > 0.97
    assert scored.score.between(0, 1).all()


def test_odd_texts_and_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "word " * 200_000), (4, "word " * 200_000), (None, "é😀 �")]
    found = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(np.isfinite(r.statistics).all() and len(r.statistics) == len(quality.STATISTICS) for r in found.collect())
    none = quality.with_labels(found, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(found, quality.fit_quality(none)).collect()} == {0.5}
    one = quality.with_labels(found, spark.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int"))
    assert all(abs(r.score - 1) < 1e-3 and r.predicted == 1 for r in quality.score_quality(found, quality.fit_quality(one)).collect())
    both = quality.with_labels(found, spark.createDataFrame([(4, 1), (4, 0)], "doc_id long, quality int"))
    assert [r.label for r in both.collect()] == [0.5, 0.5]
    assert quality.score_quality(found.limit(0), quality.fit_quality(one)).count() == 0


def test_sums_of_partitions_are_the_whole_sum(spark):
    draw = np.random.default_rng(3)
    statistics = draw.normal(size=(300, len(quality.STATISTICS)))
    rows = [(i % 2, float(i % 3 == 0), s.tolist()) for i, s in enumerate(statistics)]
    table = spark.createDataFrame(rows, "half int, label double, statistics array<double>").repartition(7)
    middle, spread = np.zeros(statistics.shape[1]), np.ones(statistics.shape[1])
    sums = quality._normal_equations(table, middle, spread)
    for half in (0, 1):
        x = np.column_stack([quality.fourier(statistics[half::2], middle, spread), [r[1] for r in rows[half::2]]])
        assert np.allclose(sums[half], x.T @ x)


def test_features_approximate_the_kernel():
    draw = np.random.default_rng(8)
    x = draw.normal(size=(40, 5))
    f = quality.fourier(x, np.zeros(5), np.ones(5), 20_000)[:, :-1]
    distance = ((x[:, None] - x[None]) ** 2).sum(-1)
    assert np.abs(f @ f.T - np.exp(-distance / (2 * quality.WIDTH**2))).max() < 0.05


def test_rising_steps():
    assert quality.rising_steps(np.array([1.0, 3, 2, 2, 5]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 2.25, 2.25, 2.25, 5]
    assert quality.rising_steps(np.zeros(0), np.zeros(0)).tolist() == []
