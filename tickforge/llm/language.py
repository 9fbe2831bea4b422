"""Language identification by cross-parsing.

A text in an unknown language is cut into the longest phrases that occur in a
sample of a known language. Text needs few, long phrases under its own
language and many short ones under any other, so the language with the fewest
phrases for the text's length wins. A suffix automaton of the sample finds each
longest phrase in one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm import text as texts

SAMPLE_CHARS = 20_000
MAX_LANGUAGES = 64
UNDETERMINED = "und"
_WINDOW = 256


def sample_by_language(docs: DataFrame, text: str = "text", lang: str = "lang", chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``chars`` characters of text for each language label.

    Rows without a label or a letter are no samples. The pick depends only on
    the texts: those with the smallest hashes come first, and each gives one
    passage from its middle, so that no long text fills a sample alone.
    """
    passage = chars // 20
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - passage) / 2).cast("int") + 1)
    pick = F.struct(F.xxhash64(text).alias("order"), F.substring(F.col(text), middle, F.lit(passage)).alias("passage"))
    # Salted minima keep every step bounded: one passage for each of 40 slots of a language.
    slots = rows.groupBy(F.col(lang).alias("lang"), F.pmod(F.xxhash64(text, F.lit(1)), F.lit(40)).alias("slot")).agg(F.min(pick).alias("pick"))
    found: dict[str, list] = {}
    for row in slots.limit(MAX_LANGUAGES * 40 + 1).collect():
        found.setdefault(row["lang"], []).append(row["pick"])
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} language labels")
    return {k: "\n".join(p["passage"] for p in sorted(v))[:chars] for k, v in sorted(found.items())}


def suffix_automaton(sample: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return moves


class CrossParser:
    """Phrase counts of texts under every language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.langs = list(samples)
        samples = {k: v.lower() for k, v in samples.items()}
        alphabet = sorted(set("".join(samples.values())))
        self.classes = np.zeros(0x110000, np.uint16)  # 0: in no sample
        self.classes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 2  # the last class pads and counts nothing
        self.tables = [self._table(suffix_automaton(s), alphabet) for s in samples.values()]

    def _table(self, moves: list[dict[str, int]], alphabet: list[str]) -> np.ndarray:
        """Twice the next state for each state and class, plus 1 where a phrase starts."""
        number = {c: i + 1 for i, c in enumerate(alphabet)}
        table = np.full((len(moves), self.width), -1, np.int32)
        for state, row in enumerate(moves):
            for c, to in row.items():
                table[state, number[c]] = to * 2
        start = np.maximum(table[0], 0) + 1
        table = np.where(table < 0, start, table)
        table[0] = start
        table[:, -1] = np.arange(len(moves)) * 2
        return table.ravel()

    def phrases(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases needed per text and language, and whether a text has a letter.

        Texts are parsed in windows of 256 characters side by side; a window's
        first phrase starts anew under every language alike.
        """
        strings = [t.lower() if t else "" for t in column.to_pylist()]
        letters = np.array([any(map(str.isalpha, t)) for t in strings], bool)
        sizes = np.array([len(t) for t in strings], np.int64)
        codes = self.classes[np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)]
        windows = -(-sizes // _WINDOW)
        owner = np.repeat(np.arange(len(strings)), windows)
        grid = np.full(int(windows.sum()) * _WINDOW, self.width - 1, np.int64)
        begin = (np.cumsum(windows) - windows) * _WINDOW - (np.cumsum(sizes) - sizes)
        grid[np.arange(len(codes)) + np.repeat(begin, sizes)] = codes
        steps = np.ascontiguousarray(grid.reshape(-1, _WINDOW).T)
        counts = np.zeros((len(strings), len(self.langs)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), np.int64)
            begun = np.zeros(len(owner), np.int64)
            for step in steps:
                to = table[state * self.width + step]
                begun += to & 1
                state = to >> 1
            counts[:, k] = np.bincount(owner, begun, len(strings))
        return counts, letters


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``phrases_per_char`` to every row.

    The score compares the phrase counts of all languages as a probability, from
    0 to 1. A text that is null or has no letter is ``und`` with score 0; so is
    every text if there are no samples. On a tie the first label in order wins.
    Columns of these names in the input are replaced.
    """
    rows = docs.drop("lang_pred", "score", "phrases_per_char")
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples)) if samples else None
    names = rows.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            n = batch.num_rows
            if parser is None:
                found, score, rate = [UNDETERMINED] * n, np.zeros(n), np.zeros(n)
            else:
                model = parser.value
                counts, letters = model.phrases(batch.column(text))
                best = counts.argmin(1)
                least = counts.min(1)
                score = np.where(letters, 1 / np.exp(np.maximum(least[:, None] - counts, -700)).sum(1), 0.0)
                found = [model.langs[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
                chars = np.array([len(t or "") for t in batch.column(text).to_pylist()])
                rate = np.where(letters, least / np.maximum(chars, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(score), pa.array(rate)], [*names, "lang_pred", "score", "phrases_per_char"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double, phrases_per_char double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    samples = sample_by_language(docs.where(part != 1))
    return identify_language(docs.select("doc_id", "text", (part == 1).alias("held_out")), samples).select(
        "doc_id", "held_out", "lang_pred", "score", "phrases_per_char"
    )
