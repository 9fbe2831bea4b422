"""Toxicity scores that see through disguised spelling.

A disguised word is read as a word sent through a noisy channel: letters became
digits or signs, were repeated, or were set apart. All readings form a lattice
of letters, and a Viterbi search under a character language model picks the
likeliest one. The restored words are then scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import run_dir, settings
from tickforge.llm import text as texts
from tickforge.sources.sinks import materialize

THRESHOLD = 0.3

# Letters that a digit or sign can stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou",
}
_ROOTS = range(5, 10)
_MEMO = 300_000
_MEMO_LETTERS = 64
# What is counted for each word or root.
_COUNTS = ["clean", "toxic", "docs"]
# Counts that a task holds before it passes them on.
_HELD = 200_000
# Costs of a digit in a plain number and of a sign that stands for itself.
_PLAIN_DIGIT, _PLAIN_SIGN = math.log(10), math.log(32)
# A weight that only words of toxic texts reach, with next to no use elsewhere.
_TELLING = 6.0
# Single letters, or what can stand for them, set apart; punctuation can surround them.
_ONE = r"(?:[^\W_]|[@$!|+€£#])"
_APART = re.compile(rf"(?<![\w'’]){_ONE}(?:[\s._*-]{{1,2}}{_ONE}){{2,}}(?!\w)")
_BETWEEN = re.compile(r"[\s._*-]+")
_REPEAT = re.compile(r"([^\W\d_])\1\1")


class LetterModel:
    """Log probability of a letter after the three before it, backing off to fewer."""

    def __init__(self, grams: Iterable[tuple[str, float]]):
        """``grams`` are runs of four letters, as ``letter_runs`` finds them, with their counts."""
        counts: list[Counter] = [Counter() for _ in range(4)]
        totals: list[Counter] = [Counter() for _ in range(4)]
        for gram, n in grams:
            for k in range(4):
                counts[k][gram[3 - k :]] += n
                totals[k][gram[3 - k : 3]] += n
        self.counts, self.totals, self.memo = counts, totals, {}

    def cost(self, before: str, letter: str) -> float:
        found = self.memo.get(before + letter)
        if found is None:
            p = 1e-4
            for k in range(4):
                history = before[3 - k :]
                p = (self.counts[k][history + letter] + 4 * p) / (self.totals[k][history] + 4)
            found = self.memo[before + letter] = -math.log(p)
        return found


def letter_runs(words: Iterable[tuple[str, int]]) -> Counter:
    """Each letter of counted words with the three before it; ``^`` and ``$`` stand around a word."""
    found: Counter = Counter()
    for word, n in words:
        padded = f"^^^{word}$"
        for i in range(len(padded) - 3):
            found[padded[i : i + 4]] += n
    return found


def restore(token: str, letters: LetterModel, apart: bool = False) -> str:
    """The likeliest plain word behind a lower-case token; empty if a token without letters is likelier a number or signs.

    With ``apart``, the token's letters were set apart: a word can end after each, and several words can come back.
    """
    runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", token, re.S)]
    # Each state has its cost and the options taken, the last one first.
    states: dict[str, tuple[float, tuple]] = {"^^^": (0.0, ())}
    for c, n in runs:
        if c.isalpha():
            options = [(c * k, 0.7 * abs(n - k)) if n < 3 else (c * k, 0.5 * k) for k in ((1, 2) if n > 1 else (1,))]
        elif c in READINGS:
            options = [(r * min(n, 2), 1.0) for r in READINGS[c]] + ([("", 4.0)] if c in "*|!+#" else [])
        else:
            options = [("", 0.0)]
        if apart:
            if n > 1:
                # Words can also end between equal letters.
                options += [(f"{o[0]} {o[0]}", price) for o, price in options if len(o) == 2]
            options += [(f"{o} ", price) for o, price in options if o]
        reached: dict[str, tuple[float, tuple]] = {}
        for before, (cost, taken) in states.items():
            for option, price in options:
                now, total = before, cost + price
                for x in option:
                    total += letters.cost(now, "$" if x == " " else x)
                    now = "^^^" if x == " " else now[1:] + x
                if now not in reached or total < reached[now][0]:
                    reached[now] = total, (taken, option)
        states = reached
    cost, _, taken = min((cost + letters.cost(before, "$"), before, taken) for before, (cost, taken) in states.items())
    if not any(c.isalpha() for c, _ in runs) and cost > sum(_PLAIN_DIGIT if c.isdigit() else _PLAIN_SIGN for c in token):
        return ""
    word = []
    while taken:
        taken, option = taken
        word.append(option)
    return "".join(reversed(word))


class ToxicityModel:
    """Word and word-root weights learned from labelled texts, over restored words."""

    def __init__(self, rows: list[tuple[str, int]] = ()):
        """Learn from a few texts held in memory; ``fit_toxicity`` learns from a table."""
        # Words are weighed on one half of the rows and the scale is fitted on the other, both ways.
        halves = [with_roots(count_words(rows[side::2])) for side in (0, 1)]
        both = {f: [sum(n) for n in zip(*(h.get(f, (0, 0, 0)) for h in halves))] for f in halves[0] | halves[1]}
        self.letters = LetterModel(letter_runs((f[:-1], n[0] + n[1]) for f, n in both.items() if f[-1] == "$").items())
        self.weights: dict[str, float] = {}
        self.memo: dict[str, float] = {}
        labels = np.array([y for _, y in rows])
        self.line = one_label(len(labels), int(labels.sum()))
        if self.line is None:
            features = np.ones((len(rows), 4))
            for side in (0, 1):
                self.learn(telling(halves[1 - side].items(), word_totals(halves[1 - side])))
                features[side::2, 1:] = [self.features(text) for text, _ in rows[side::2]]
            self.line = fit_line(lambda line: slopes(features, labels, line))
            self.learn(telling(both.items(), word_totals(both)))

    def learn(self, weights: Iterable[tuple[str, float]]) -> None:
        self.weights, self.memo = dict(weights), {}

    def weight(self, token: str) -> float:
        found = self.memo.get(token)
        if found is None:
            word = token.strip(".,;:!?\"'()&%#*") if token[-1:] not in "$" else token.strip(".,;:!?\"'()&%#*").rstrip("$") or token
            if not word.isalpha() or _REPEAT.search(word):
                word = restore(word, self.letters) if any(c.isalpha() or c in READINGS for c in word) else ""
            found = max((self.weights.get(f, 0.0) for f in _features(word)), default=0.0)
            if len(self.memo) >= _MEMO:
                self.memo.clear()
            if len(token) <= _MEMO_LETTERS:
                self.memo[token] = found
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """Summed weight of a text's words, whether one alone is telling, and thousands of distinct words."""
        text = text.lower()
        tokens = set(text.split())
        for m in _APART.finditer(text):
            tokens.update(restore(_BETWEEN.sub("", m[0]), self.letters, apart=True).split())
        weights = [w for w in map(self.weight, tokens) if w]
        return sum(weights), float(max(weights, default=0.0) >= _TELLING), len(tokens) / 1000

    def score(self, text: str) -> float:
        z = float(self.line[0] + self.line[1:] @ self.features(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _features(word: str) -> list[str]:
    return [f"{word}$", *(word[:k] for k in _ROOTS if k <= len(word))] if word else []


def count_words(rows: Iterable[tuple[str, int]]) -> dict[str, list[int]]:
    """For each word of labelled texts: how many clean texts have it, how many toxic ones, and the latter again.

    Roots have the number of toxic texts alone; ``with_roots`` adds the rest.
    """
    found: dict[str, list[int]] = {}
    for text, label in rows:
        words = {w for t in text.lower().split() if (w := t.strip(".,;:!?\"'()*&%$#")).isalpha()}
        for word in words:
            found.setdefault(f"{word}$", [0, 0, 0])[label] += 1
        if label:
            for f in {f for w in words for f in _features(w)}:
                found.setdefault(f, [0, 0, 0])[2] += 1
    return found


def with_roots(counts: dict[str, list[int]]) -> dict[str, list[int]]:
    """Counts in which each root has the sum over its words."""
    found = {f: list(n) for f, n in counts.items()}
    for f, (clean, toxic, _) in counts.items():
        if f[-1] == "$":
            for root in _features(f[:-1])[1:]:
                sums = found.setdefault(root, [0, 0, 0])
                sums[0] += clean
                sums[1] += toxic
    return found


def _with_roots(parts: DataFrame) -> DataFrame:
    """``with_roots`` for a table of counts in parts, one row for each word or root with the sums of both halves side by side."""
    roots = [
        F.when(F.endswith("feature", F.lit("$")) & (F.char_length("feature") > k), F.struct(F.left("feature", F.lit(k)).alias("feature"), "clean", "toxic", F.lit(0).cast("long").alias("docs")))
        for k in _ROOTS
    ]
    rows = parts.select("half", F.inline(F.array_compact(F.array(F.struct("feature", *_COUNTS), *roots))))
    return rows.groupBy("feature").agg(*(F.sum(F.when(F.col("half") == half, F.col(c)).otherwise(0)).alias(f"{c}{half}") for half in (0, 1) for c in _COUNTS))


def word_totals(counts: dict[str, list[int]]) -> tuple[int, int]:
    """Words of clean and of toxic texts."""
    words = [n for f, n in counts.items() if f[-1] == "$"]
    return sum(n[0] for n in words), sum(n[1] for n in words)


def telling(counts: Iterable[tuple[str, Iterable[int]]], totals: tuple[int, int]) -> Iterator[tuple[str, float]]:
    """Words and roots that are much commoner in toxic texts, with their weight."""
    for f, (clean, toxic, docs) in counts:
        if docs >= 5:
            weight = math.log((toxic + 0.5) / (totals[1] + 1)) - math.log((clean + 0.5) / (totals[0] + 1))
            if weight > 1.5:
                yield f, min(weight, 8.0)


def one_label(rows: int, toxic: int) -> np.ndarray | None:
    """The scale where there is one kind of label, or none: every text gets that label's share. Else None."""
    return None if 0 < toxic < rows else np.array([4.0 if toxic else -4.0, 0.0, 0.0, 0.0])


def slopes(x: np.ndarray, labels: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Curvature of the logistic likelihood, with its gradient as last column."""
    p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
    return np.column_stack([(x * (p * (1 - p))[:, None]).T @ x, x.T @ (labels - p)])


def fit_line(slopes_at: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Logistic regression by Newton's method with a light penalty."""
    line = np.zeros(4)
    for _ in range(30):
        found = slopes_at(line)
        step = np.linalg.solve(found[:, :-1] + 0.01 * np.eye(len(line)), found[:, -1] - 0.01 * line)
        line += step
        if np.abs(step).max() < 1e-6:
            break
    return line


def _count_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``count_words`` for each half of the rows, in parts that are still to be added up."""
    found: tuple[dict, dict] = {}, {}

    def parts() -> Iterator[pa.RecordBatch]:
        for half, counts in enumerate(found):
            columns = zip(*counts.values()) if counts else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array([half] * len(counts), pa.int32()), pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], names=["half", "feature", "clean", "toxic", "docs"])
            counts.clear()

    for batch in texts.slices(batches):
        half = batch.column("half").to_numpy()
        for side, counts in enumerate(found):
            rows = batch.filter(pa.array(half == side))
            for f, new in count_words(zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())).items():
                counts[f] = [a + b for a, b in zip(counts.get(f, (0, 0, 0)), new)]
        if len(found[0]) + len(found[1]) > _HELD:
            yield from parts()
    yield from parts()


def _letters_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = letter_runs(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(list(runs), pa.string()), pa.array(list(runs.values()), pa.int64())], names=["gram", "n"])


def _telling(counts: DataFrame, halves: tuple[int, ...]) -> list[tuple[str, float]]:
    """``telling`` words and roots in the given halves of a table of counts; only these come to the driver."""
    counts = counts.select("feature", *(sum((F.col(f"{c}{half}") for half in halves), F.lit(0)).alias(c) for c in _COUNTS))
    words = counts.where("endswith(feature, '$')").agg(F.sum("clean"), F.sum("toxic")).first()
    totals = words[0] or 0, words[1] or 0

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, *numbers = (c.to_pylist() for c in batch.columns)
            found = list(telling(zip(names, zip(*numbers)), totals))
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.string()), pa.array([w for _, w in found], pa.float64())], names=["feature", "weight"])

    return [tuple(r) for r in counts.where("docs >= 5").mapInArrow(weigh, "feature string, weight double").collect()]


def label_filter(labels: int) -> dict[str, str]:
    """Settings with which ``labelled_texts`` tests documents against a Bloom filter of so many labels before it shuffles them."""
    name, items = "spark.sql.optimizer.runtime.bloomFilter.", max(labels, 1000)
    sizes = {"expectedNumItems": items, "maxNumItems": items, "numBits": 10 * items, "maxNumBits": 10 * items}
    always = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t"}
    # Spark adds no filter to a join that it could do by a broadcast.
    return {f"{name}{k}": str(v) for k, v in (sizes | always).items()} | {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``text, toxic, half`` of the documents that stored labels, one for each identifier, are known for.

    Labels grow with the documents, so they are not copied to every machine.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half")
    # Spark filters by a table only where that table has a condition of its own.
    known = known.where("toxic IN (0, 1)").hint("merge")
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(known, "doc_id").select("text", "toxic", half)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every labelled text.

    Tasks count the words, judge the texts and add up the slopes of the regression; the driver holds
    the model alone. Rows with a null id, label or text are not used.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    known = materialize(spark, known, f"{folder}/labels")
    with settings(spark, label_filter(known.count())):
        found = materialize(spark, labelled_texts(docs, known), f"{folder}/labelled")
    parts = found.mapInArrow(_count_in_tasks, "half int, feature string, clean long, toxic long, docs long")
    counts = materialize(spark, _with_roots(parts), f"{folder}/counts")

    model = ToxicityModel()
    words = counts.where("endswith(feature, '$')").selectExpr("substring(feature, 1, char_length(feature) - 1) AS word", "clean0 + toxic0 + clean1 + toxic1 AS n")
    model.letters = LetterModel(words.mapInArrow(_letters_in_tasks, "gram string, n long").groupBy("gram").agg(F.sum("n")).collect())
    rows, toxic = found.agg(F.count("*"), F.sum("toxic")).first()
    model.line = one_label(rows, toxic or 0)
    if model.line is not None:
        return model

    # Words are weighed on one half of the rows and the scale is fitted on the other, both ways.
    unseen = spark.sparkContext.broadcast((model.letters, [_telling(counts, (1 - side,)) for side in (0, 1)]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, weights = unseen.value
        judges = [ToxicityModel(), ToxicityModel()]
        for one, learned in zip(judges, weights):
            one.letters = letters
            one.learn(learned)
        for batch in texts.slices(batches):
            judged = [judges[h].features(t) for t, h in zip(batch.column("text").to_pylist(), batch.column("half").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.float64()) for c in zip(*judged)), batch.column("toxic")], names=["total", "told", "words", "toxic"])

    judged = materialize(spark, found.mapInArrow(judge, "total double, told double, words double, toxic int"), f"{folder}/judged")

    def slopes_at(line: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((4, 5))
            for batch in batches:
                total, told, words, toxic = (c.to_numpy() for c in batch.columns)
                sums += slopes(np.column_stack([np.ones(len(total)), total, told, words]), toxic, line)
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()])], names=["sums"])

        return np.sum([r.sums for r in judged.mapInArrow(add, "sums array<double>").collect()], axis=0).reshape(4, 5)

    model.line = fit_line(slopes_at)
    model.learn(_telling(counts, (0, 1)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) to every row.

    A null text counts as empty and gets the score of a text without words.
    Existing columns of these names are replaced.
    """
    rows = docs.drop("score", "predicted")
    names = rows.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in texts.slices(batches, text):
            scores = np.array([scorer.score(t or "") for t in batch.column(text).to_pylist()])
            flags = (scores >= threshold).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(flags)], [*names, "score", "predicted"])

    return rows.mapInArrow(add, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", score double, predicted int")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")
