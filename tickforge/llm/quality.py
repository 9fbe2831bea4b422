"""Quality scores from statistics of a text's form.

Random Fourier features stand in for a Gaussian kernel over the statistics. Each
partition adds up its share of the normal equations of a ridge regression, so
any number of labelled texts can be learned from in one pass. The raw scores are
then made probabilities by a rising step function (isotonic regression), fitted
on texts that the regression had not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import prepare_session, run_dir
from tickforge.llm import text as texts
from tickforge.sources.sinks import materialize

FEATURES = 256
# Width of the kernel in standard deviations, and weight of the ridge penalty for each labelled text.
WIDTH = 4.0
PENALTY = 1e-5
THRESHOLD = 0.3
SEED = 12
# Scores are counted in steps of this size when they are calibrated.
STEP = 1 / 1024
# Tasks that add up the sums of all partitions; each sends one row to the driver.
ADDERS = 8

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_next", "words_without_letters", "commonest_word",
    "lines", "distinct_lines", "capitals", "digits", "sentence_marks", "other_signs", "beyond_ascii",
)

_SPACE, _SMALL, _CAPITAL, _DIGIT, _MARK, _SIGN, _FIRST, _REST = range(8)
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[:33] = _SPACE
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = _DIGIT, _CAPITAL, _SMALL
_KINDS[np.frombuffer(b".,;:?'\"-()", np.uint8)] = _MARK
_KINDS[128:192], _KINDS[192:] = _REST, _FIRST


def statistics_of(text: str) -> list[float]:
    """The values named by ``STATISTICS``; all are finite, also for an empty text."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    kinds = np.bincount(_KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=8)
    n, letters = max(len(words), 1), max(int(kinds[_SMALL] + kinds[_CAPITAL] + kinds[_FIRST]), 1)
    signs = max(int(kinds[1:_REST].sum()), 1)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    return [
        math.log1p(len(words)),
        math.log1p(signs / n),
        math.log1p(len(counts)) / math.log1p(n),
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(k for word, k in counts.items() if not any(map(str.isalnum, word))) / n,
        max(counts.values(), default=0) / n,
        math.log1p(n / max(len(lines), 1)),
        len(set(lines)) / max(len(lines), 1),
        float(kinds[_CAPITAL]) / letters,
        float(kinds[_DIGIT]) / signs,
        float(kinds[_MARK]) / signs,
        float(kinds[_SIGN]) / signs,
        float(kinds[_FIRST]) / letters,
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics`` of every whole text (null counts as empty); a column of that name is replaced."""
    rows = docs.drop("statistics")
    names = rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            found = pa.array([statistics_of(t or "") for t in batch.column(text).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*names, "statistics"])

    return rows.mapInArrow(add, _columns(rows) + ", statistics array<double>")


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


@dataclass
class QualityModel:
    """Everything needed to score statistics; a few thousand numbers."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(fourier(statistics, self.middle, self.spread) @ self.weights, self.raw, self.chance)


def fourier(statistics: np.ndarray, middle: np.ndarray, spread: np.ndarray, features: int = FEATURES) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(SEED)
    directions = draw.normal(0, 1 / WIDTH, (statistics.shape[1], features))
    shifts = draw.uniform(0, 2 * np.pi, features)
    # Far outliers all look alike to the kernel; six deviations keep their direction.
    scaled = np.clip((statistics - middle) / spread, -6, 6)
    return np.column_stack([np.cos(scaled @ directions + shifts) * math.sqrt(2 / features), np.ones(len(scaled))])


def _matrix(batch: pa.RecordBatch, column: str = "statistics") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_equations(rows: DataFrame, middle: np.ndarray, spread: np.ndarray) -> dict[int, np.ndarray]:
    """For each half of the rows, features times features with the labels as last column."""
    width = FEATURES + 2
    schema = "half int, sums binary"

    def rows_of(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["half", "sums"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {half: np.zeros((width, width)) for half in (0, 1)}
        for batch in batches:
            if batch.num_rows:
                found = np.column_stack([fourier(_matrix(batch), middle, spread), batch.column("label").to_numpy()])
                half = batch.column("half").to_numpy()
                for h, total in totals.items():
                    total += found[half == h].T @ found[half == h]
        yield rows_of(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {half: np.zeros((width, width)) for half in (0, 1)}
        for batch in batches:
            for half, sums in zip(batch.column("half").to_pylist(), batch.column("sums").to_pylist()):
                totals[half] += np.frombuffer(sums).reshape(width, width)
        yield rows_of(totals)

    totals = {half: np.zeros((width, width)) for half in (0, 1)}
    for half, sums in rows.select("half", "label", "statistics").mapInArrow(multiply, schema).repartition(ADDERS).mapInArrow(add, schema).collect():
        totals[half] += np.frombuffer(sums).reshape(width, width)
    return totals


def _ridge(sums: np.ndarray) -> np.ndarray:
    """Weights from the normal equations; the last feature is the constant and carries no penalty."""
    n = max(sums[-2, -2], 1.0)
    penalty = np.full(len(sums) - 1, PENALTY * n + 1e-9)
    penalty[-1] = 1e-9
    return np.linalg.solve(sums[:-1, :-1] + np.diag(penalty), sums[:-1, -1])


def rising_steps(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence that never falls (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            before = pools[-1]
            before[0] = (before[0] * before[1] + value * weight) / (before[1] + weight)
            before[1] += weight
            before[2] += size
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools]) if pools else np.zeros(0)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Learn from all rows of ``statistics`` and ``label`` (0 to 1); rows with a null are not used.

    The rows are read three times, so give a stored table. Without any row every text scores 0.5.
    """
    rows = rows.where("label IS NOT NULL AND statistics IS NOT NULL").select(
        F.col("label").cast("double").alias("label"), "statistics", F.pmod(F.xxhash64("statistics"), F.lit(2)).cast("int").alias("half")
    )
    size = len(STATISTICS)
    moments = rows.agg(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if moments[0] is None:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    middle, spread = np.array(moments[:size]), np.maximum(np.array(moments[size:]), 1e-6)
    halves = _normal_equations(rows, middle, spread)
    unseen = {half: _ridge(halves[1 - half]) for half in halves}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, half = fourier(_matrix(batch), middle, spread), batch.column("half").to_numpy()
                raw = np.where(half == 0, found @ unseen[0], found @ unseen[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.round(raw / STEP).astype(np.int64)), batch.column("label")], names=["step", "label"])

    # Scores lie close to the labels' range, so there are a few thousand steps at most.
    steps = np.array(rows.mapInArrow(judge, "step long, label double").groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step").collect(), float)
    chance = rising_steps(steps[:, 1], steps[:, 2])
    # The middle of each level stands for it; between them the probability rises evenly.
    level = np.unique(chance, return_inverse=True)[1]
    weight = np.bincount(level, steps[:, 2])
    raw = np.bincount(level, steps[:, 0] * steps[:, 2]) / weight * STEP
    return QualityModel(middle, spread, _ridge(halves[0] + halves[1]), raw, np.clip(np.unique(chance), 0, 1))


def score_quality(rows: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) to rows that have ``statistics``.

    Existing columns of these names are replaced.
    """
    rows = rows.drop("score", "predicted")
    names = rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], [*names, "score", "predicted"])

    return rows.mapInArrow(add, _columns(rows) + ", score double, predicted int")


def with_labels(rows: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Rows that have a label of 0 or 1, as ``label``; an id labelled both ways gets the mean."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.avg(label).alias("label"))
    return rows.drop("label").join(known, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels. Each text is read once."""
    prepare_session(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    folder = run_dir(spark, "quality")
    found = materialize(spark, with_statistics(docs).select("doc_id", held_out, "statistics"), f"{folder}/statistics")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(materialize(spark, with_labels(found.where("NOT held_out"), labels), f"{folder}/labelled"))
    return score_quality(found, model).select("doc_id", "held_out", "score", "predicted")
