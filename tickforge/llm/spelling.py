"""Words that are one letter away from a far commoner word, grouped under it.

Two words one edit apart share their first or their second half, and their
letter counts differ by a squared distance of two at most. So words are
dealt into blocks by length and half. Inside blocks of equal or adjacent length,
products of letter-count matrices give all squared distances at once, and only
the few pairs that stay are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import run_dir
from tickforge.sources.sinks import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times commoner a word must be to count as another's proper form.
RATIO = 10

LETTERS = "A-Za-zÀ-ÿ"
# Larger blocks are split, and every two parts meet in a task of their own.
BLOCK_WORDS = 2048
# Words whose letter counts are multiplied in one go; small blocks go together.
_TOGETHER = 1024
_CLASSES = 90
# Both sides of the joins grow with the vocabulary. Words and keys compress so well that Spark takes
# one for small enough to copy to every machine, by way of the driver.
_JOIN = "merge"


def words_in(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """One row for each run of at least ``least_letters`` letters, as ``word``, with the other columns of its document.

    Only A to Z are lower-cased. Null and empty texts give no rows. An existing column ``word`` is replaced.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text, "word")]
    found = docs.select(*kept, F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _in_blocks(words: DataFrame) -> DataFrame:
    """Each word under the four keys by which a word one edit away can meet it.

    A key holds the length of the shorter word and one half of it. A word joins as
    the shorter one and as the longer one (``longer``), by its beginning and by its end (``side``).
    """
    kinds = []
    for longer in (0, 1):
        size = F.char_length("word") - longer
        half = (size / 2).cast("int")
        for side, part in enumerate((F.left("word", half), F.right("word", size - half))):
            kinds.append(F.struct(F.xxhash64(size, F.lit(side), part).alias("block"), F.lit(longer).alias("longer"), F.lit(side).alias("side")))
    keyed = words.select("word", "n", F.inline(F.array(*kinds)))
    # Blocks need two words, and one of the shorter length.
    sizes = keyed.groupBy("block").agg(F.count("*").alias("size"), F.min("longer").alias("shortest")).where("size > 1 AND shortest = 0")
    parts = F.ceil(F.col("size") / BLOCK_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    met = keyed.join(sizes.hint(_JOIN), "block").withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.select("block", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "longer", "side", "word", "n")


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, one row for a word; rare letters can share a column."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    column = np.where(points < 128, points - 97, points - 192 + 26) % _CLASSES
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * _CLASSES + column, minlength=len(words) * _CLASSES)
    # Products stay exact in single precision while they are below 2**24.
    return counts.reshape(-1, _CLASSES).astype(np.float32 if lengths.max() < 2048 else np.float64)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _near_pairs(group: np.ndarray, part: np.ndarray, mixed: np.ndarray, longer: np.ndarray, side: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of rows of one group whose words are one edit apart. Rows of a group stand together."""
    counts = letter_counts(words)
    squares = np.einsum("ij,ij->i", counts, counts)
    for start in range(0, len(words), _TOGETHER):
        stop = min(start + _TOGETHER, len(words))
        last = int(np.searchsorted(group, group[stop - 1], "right"))
        distance = squares[start:stop, None] + squares[None, start:last] - 2 * (counts[start:stop] @ counts[start:last].T)
        i, j = np.nonzero(distance <= 2)
        i, j = i + start, j + start
        # Two longer words meet in a block of their own length; two different parts of a block, only for pairs across them.
        keep = (i < j) & (group[i] == group[j]) & (longer[i] + longer[j] < 2) & ((part[i] != part[j]) | ~mixed[i])
        for x, y in zip(i[keep].tolist(), j[keep].tolist()):
            a, b = sorted((words[x], words[y]), key=len)
            half = len(a) // 2
            # A pair that shares its first half counts there, and not again under its second.
            if (a[:half] == b[:half]) == (side[x] == 0) and one_edit(a, b):
                yield x, y


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted blocks: each word with how many near words it met, and the commonest of them."""
    held: list[pa.RecordBatch] = []
    last, rows = None, 0

    def meet(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = [table[c].to_numpy() for c in ("block", "a", "b")]
        group = np.cumsum(np.concatenate([[False], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        pairs = np.array(list(_near_pairs(group, table["part"].to_numpy(), keys[1] != keys[2], table["longer"].to_numpy(), table["side"].to_numpy(), words)), np.int64).reshape(-1, 2)
        if len(pairs):
            one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
            held = np.array(words, object)
            found = pd.DataFrame({"word": held[one], "form": held[other], "form_n": n[other]})
            found["n_near"] = found.groupby("word")["form"].transform("size")
            found = found.sort_values(["form_n", "form"], ascending=[False, True]).drop_duplicates("word")
            yield pa.RecordBatch.from_pandas(found[["word", "n_near", "form", "form_n"]], preserve_index=False)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("block", "a", "b")])
        begins = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        if last is not None and (keys[0] != last).any():
            begins = np.concatenate([[0], begins])
        if rows + batch.num_rows >= _TOGETHER and len(begins):
            # Everything before the last group that begins here is complete.
            cut = int(begins[-1])
            held.append(batch.slice(0, cut))
            yield from meet(pa.Table.from_batches(held))
            batch, held, rows = batch.slice(cut), [], 0
        held.append(batch)
        last, rows = keys[-1], rows + batch.num_rows
    if held:
        yield from meet(pa.Table.from_batches(held))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """All distinct words with their count, near words and proper form: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row for each occurrence, in column ``word``; nulls, words below
    ``least_letters`` and words that occur less than ``least_count`` times are left out.
    Near words differ by one inserted, deleted or replaced code point. The ``form`` is the
    commonest near word (ties: the first in code-point order) if it is at least ``ratio``
    (2 or more) times as common, else null. The ``root`` is where following forms ends.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = materialize(spark, counted, f"{folder}/words")
    dealt = _in_blocks(counted).repartition("block", "a", "b").sortWithinPartitions("block", "a", "b")
    met = dealt.mapInArrow(_meet, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best")
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    common = -F.col("best.n") >= ratio * F.col("n")
    variants = counted.join(near.hint(_JOIN), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
    )
    variants = materialize(spark, variants, f"{folder}/variants")
    # Counts rise by the ratio with each form, which bounds the way to the root; each round doubles the steps taken.
    most = variants.agg(F.max("n")).first()[0] or 1
    roots, steps = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while ratio**steps < most:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(on.hint(_JOIN), "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{steps}")
        steps *= 2
    return variants.join(roots.hint(_JOIN), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
