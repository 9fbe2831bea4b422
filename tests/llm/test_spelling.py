"""Spelling variants against a plain comparison of all words. All words are invented for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tickforge.llm import spelling

LONG = "a" * 5000


def brute_force(words, least_letters=7, least_count=2, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= least_letters).items() if n >= least_count}

    def edited(word):
        letters = set("".join(counts))
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}

    near = {w: (edited(w) & counts.keys()) - {w} for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def invented(seed):
    """Words of three letters only, so that many are near each other, some far commoner than others."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(150)]
    words += [w[:i] + w[i + 1 :] for w in words for i in (0, 4)]
    return [w for i, w in enumerate(words) for _ in range(draw.choice([1, 2, 3, 30, 900]) if i % 3 else 2)]


@pytest.mark.parametrize("block_words", [2048, 5])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    words = [*invented(1), None, "", "short", "x" * 9, LONG, LONG, LONG[1:], LONG[1:]]
    rows = spelling.spelling_variants(spark.createDataFrame([(w, "n") for w in words], "word string, n string")).collect()
    assert {tuple(r) for r in rows} == brute_force(words)
    assert len(rows) == len({r.word for r in rows})
    assert any(r.form and r.form != r.root for r in rows)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße-ÉCOLES word's tooshort Ünderneath3", None), (2, None, None), (3, "", None), (None, "Everyone everyone", None)], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling.words_in(docs, least_letters=6).collect()]
    assert sorted(found, key=str) == sorted([(1, "straße"), (1, "Écoles"), (1, "tooshort"), (1, "Ünderneath"), (None, "everyone"), (None, "everyone")], key=str)


def test_one_edit():
    assert all(spelling.one_edit(a, b) for a, b in [("abc", "abcd"), ("abc", "xabc"), ("abc", "axc"), ("", "a"), ("aab", "ab")])
    assert not any(spelling.one_edit(a, b) for a, b in [("abc", "abc"), ("abc", "acb"), ("abc", "abcde"), ("abc", "xbcd")])


def test_no_side_of_a_join_is_copied_by_way_of_the_driver(spark, capsys):
    words = spark.range(400).selectExpr("repeat(char(97 + id % 20), 8) AS word", "id AS n")
    spelling._in_blocks(words).explain()
    spelling.spelling_variants(words).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
