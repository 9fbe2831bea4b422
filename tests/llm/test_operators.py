"""Each text operator on small rows, with nulls, empty and long texts, ties, repeats and clashing names."""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import os
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickforge.config import settings
from tickforge.llm import chat, dedup, fingerprints, language, mixing, near, pieces, scoring, toxicity, urls
from tickforge.llm import text as texts

LONG = "all the words of a very long text " * 5_000


def table(spark, rows, extra="score double"):
    """Documents with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(*r, None) for r in rows], f"doc_id long, text string, {extra}")


ODD = [(1, "One two  three four five six"), (2, None), (3, ""), (4, LONG), (5, "one\ttwo three four five six"), (1, "One two  three four five six"), (None, "Ünï ▁ 😀 <x>"), (7, " \n ")]


def test_exact_copies(spark):
    rows = dedup.find_copies(table(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (1, 1, 2, True), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True), (5, 5, 1, True), (None, None, 1, True), (7, 7, 1, True),
    }
    assert sorted(str(r.doc_id) for r in dedup.drop_copies(table(spark, ODD)).collect()) == ["1", "2", "4", "5", "7", "None"]
    assert dedup.find_copies(table(spark, [])).count() == 0


def brute_force_groups(rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = [f"w{k}" for k in draw.integers(0, 500, 120)]
    rows = [(100, None), (101, ""), (102, "one two"), (103, "ONE two"), (104, LONG)]
    for i in range(60):
        words = list(base)
        for k in draw.integers(0, 120, i // 8):
            words[k] = f"x{draw.integers(0, 9)}"
        rows.append((i, " ".join(words[: 120 - i % 3])))
    # A passage that many texts share, with more or less of their own around it.
    for i in range(40):
        rows.append((200 + i, " ".join([f"p{k}" for k in range(80)] + [f"own{i}x{k}" for k in range(i % 20)])))
    found = near.near_duplicates(table(spark, rows)).collect()
    assert {tuple(r) for r in found} == brute_force_groups(rows)
    assert near.near_duplicates(table(spark, [])).count() == 0


def test_groups_are_kept_in_few_parts(spark):
    near.shared_dir(spark)
    labels = spark.createDataFrame([(i, i) for i in range(8)], "cls long, comp long")
    links = spark.createDataFrame([(i, i + 1) for i in range(6)], "a long, b long")
    with settings(spark, {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        _, between = near.join_groups(labels, links, fully=False)
        found, _ = near.join_groups(labels, links)
    assert between.count() > 0 and between.rdd.getNumPartitions() <= 16
    assert {tuple(r) for r in found.collect()} == {*((i, 0) for i in range(7)), (7, 7)}


def test_prefix_tree_counts_every_overlap():
    draw = np.random.default_rng(1)
    sets = [np.sort(draw.choice(40, draw.integers(1, 40), replace=False)) for _ in range(200)]
    for probe in sets[:20]:
        got = near.tree_overlaps(probe, len(probe), sets, np.array([len(s) for s in sets]))
        want = [100 * len(np.intersect1d(probe, s)) >= 80 * len(np.union1d(probe, s)) for s in sets]
        assert got.tolist() == want


def test_mix_keeps_every_source_within_one_block(spark):
    rows = [(i, "a" if i % 10 < 6 else "b" if i % 10 < 9 else None) for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(docs, weights={"a": 2.0, "b": 1.0}, block_rows=5, period=30).toPandas()
    assert sorted(mixed.doc_id) == list(range(1_000))
    order = mixed.drop_duplicates("turn").sort_values("turn")
    assert order.turn.tolist() == list(range(len(order)))
    each = {"a": 20, "b": 10}
    total = sum(each.values()) + 1  # the unnamed source has one turn in a period
    for source, n in each.items():
        served = (order.source == source).cumsum().to_numpy()[:total * 3]
        assert np.abs(served - np.arange(1, len(served) + 1) * n / total).max() < 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    own = docs.withColumn("turn", docs.doc_id).withColumn("_source", F.lit("x")).withColumn("_n", F.lit(1))
    ordered = mixing.in_mixed_order(own)
    assert ordered.columns == own.columns and all(r.turn == r.doc_id and r._source == "x" for r in ordered.collect())


def test_more_sources_than_turns_in_a_period(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "concat('s', id % 300) AS source")
    mixed = mixing.mix_sources(docs, block_rows=1).toPandas()
    assert sorted(mixed.turn) == list(range(900))
    first = mixed.sort_values("turn").head(300)
    assert first.source.nunique() == 300


def vocabulary():
    return pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_pieces_join_to_the_text(spark):
    docs = table(spark, ODD, "piece_ids string")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs)).collect()
    assert Counter((r.doc_id, r.decoded) for r in rows) == Counter((i, t or "") for i, t in ODD)
    assert sorted(map(str, rows)) == sorted(map(str, pieces.decode_pieces(pieces.encode_pieces(docs.repartition(3))).collect()))


def test_pieces_of_much_text_take_little_memory():
    # Random letters, made up for the test.
    letters = np.random.default_rng(3).choice(np.frombuffer(b"etaoinshr   ", np.uint8), (4000, 1000))
    batch = pa.RecordBatch.from_arrays([pa.array([bytes(x).decode() for x in letters]), pa.array(np.arange(4000))], ["text", "_seed"])
    known = vocabulary()
    tracemalloc.start()
    found = sum(len(b.column("piece_ids")) for b in pieces._encoded(iter([batch]), known, "text", ["text"]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 4000 and peak < 200 << 20, peak


def test_pieces_are_drawn_with_their_probability():
    v, word, n = vocabulary(), "then", 40_000
    data, offsets = texts.utf8(pa.array([word] * n))
    ids, counts = pieces.sample_pieces(v, data, offsets, np.arange(n).astype(np.uint64))
    got = Counter(tuple(x) for x in np.split(ids, np.cumsum(counts)[:-1]))
    by_text = {}
    for i, b in enumerate(v.bytes):
        by_text.setdefault(b, []).append(i)
    chance = {}
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        parts = "".join(c + "|" * k for c, k in zip(word, (*cuts, 0))).split("|")
        for way in itertools.product(*(by_text.get(p.encode(), []) for p in parts)):
            chance[way] = np.prod(v.weight[list(way)])
    total = sum(chance.values())
    assert max(abs(got[w] / n - p / total) for w, p in chance.items()) < 0.01


def test_pieces_cross_any_byte_of_a_long_stretch():
    v, n = vocabulary(), 400
    # Without spaces: repeated words, characters of three bytes, and bytes that only byte pieces cover.
    for word in ("information" * 40, "中国人" * 60, "\x01" * 300):
        data, offsets = texts.utf8(pa.array([word] * n))
        ids, counts = pieces.sample_pieces(v, data, offsets, np.arange(n).astype(np.uint64))
        for row in np.split(ids, np.cumsum(counts)[:-1]):
            assert b"".join(v.bytes[i] for i in row) == word.encode()
        if word[0] == "中":
            whole = v.bytes.index("中".encode())
            at = [np.cumsum(v.size[row]) - 3 for row in np.split(ids, np.cumsum(counts)[:-1])]
            seen = Counter(int(e) for row, e in zip(np.split(ids, np.cumsum(counts)[:-1]), at) for e in e[row == whole])
            assert set(seen) == set(range(0, 540, 9)) and min(seen.values()) > 0.9 * n


def test_long_stretches_are_drawn_with_their_probability():
    v, word, n = vocabulary(), "then" * 20, 20_000
    data, offsets = texts.utf8(pa.array([word] * n))
    ids, _ = pieces.sample_pieces(v, data, offsets, np.arange(n).astype(np.uint64))
    weight = {}
    for i, b in enumerate(v.bytes):
        weight.setdefault(b, []).append(v.weight[i])
    # Expected pieces in a text: sums over all ways before and after each piece.
    text = word.encode()
    before, after = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
    spans = [(i, j, sum(weight[text[i:j]])) for i in range(len(text)) for j in range(i + 1, min(len(text), i + v.longest) + 1) if text[i:j] in weight]
    for i, j, w in spans:
        before[j] += before[i] * w
    for i, j, w in reversed(spans):
        after[i] += w * after[j]
    assert len(ids) / n == pytest.approx(sum(before[i] * w * after[j] for i, j, w in spans) / before[-1], rel=0.005)


def test_fingerprints(spark):
    rows = fingerprints.fingerprint(table(spark, ODD, "fingerprint string")).collect()
    by_text = {r.text or "": r.fingerprint for r in rows}
    assert len(rows) == len(ODD) and len({r.fingerprint for r in rows if r.doc_id == 1}) == 1
    assert by_text[""] == "0" * 256
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(table(spark, [(3, "abcdefgh"), (2, None), (1, "xyz" * 9)])).collect()}
    for i, edited in ((3, "abcdefgh"[:4]), (2, ""), (1, ("xyz" * 9)[:14] + "abcdefgh")):
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_common_beginnings():
    strings = ["abcabc", "abcabd", "", "abc", "zabc"]
    p = fingerprints.Prefixes(strings)
    for a, b in itertools.product(range(5), repeat=2):
        assert p.common(np.array([a]), np.array([b]))[0] == len(os.path.commonprefix([strings[a], strings[b]]))


def phrases(text, sample):
    n = 0
    while text:
        k = 1
        while k < len(text) and text[: k + 1] in sample:
            k += 1
        text, n = text[k:], n + 1
    return n


def test_language_by_fewest_phrases(spark):
    samples = {"a": "the cat and the dog sat on the mat", "b": "der hund und die katze auf der matte"}
    parser = language.CrossParser(samples)
    found, _ = parser.phrases(pa.array(["the dog sat", "die katze und", "qqq"]))
    for row, t in zip(found, ("the dog sat", "die katze und", "qqq")):
        assert row.tolist() == [phrases(t, samples["a"]), phrases(t, samples["b"])]
    rows = language.identify_language(table(spark, [(1, "the dog and the cat"), (2, None), (3, "123"), (4, "und der hund")]), samples).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == {1: "a", 2: "und", 3: "und", 4: "b"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify_language(table(spark, ODD), {}).count() == len(ODD)


def test_toxicity_sees_through_disguise(spark):
    # Invented insults in invented sentences.
    clean = [(f"we walk home number {i} with bread and milk", 0) for i in range(60)]
    rude = [(f"we walk home number {i} you {w}", 1) for i, w in enumerate(["grobnik", "snarfle"] * 15)]
    model = toxicity.ToxicityModel(clean + rude)
    for word in ("gr0bnik", "grooobnik", "g r o b n i k", "sn@rfle", "s.n.a.r.f.l.e"):
        assert model.score(f"we walk home you {word}") >= 0.3
    assert model.score("we walk home with milk") < 0.3 and model.score("") < 0.3
    rows = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.ToxicityModel([]).score("anything") < 0.3


def test_toxicity_learns_from_every_labelled_text(spark):
    # Invented insults; the rare one is in 8 of 8,000 texts, which all carry a label.
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat('we walk home number ', id, CASE WHEN id % 1000 = 7 THEN ' you snarfle' WHEN id % 10 = 3 THEN ' you grobnik' ELSE ' with milk' END) AS text")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(text LIKE '%you%') AS toxic"))
    assert sum(model.letters.counts[3][gram] for gram in ("snar", "grob")) == 808
    assert model.score("we walk home you sn@rfle") >= 0.3 and model.score("we walk home with milk") < 0.3


def test_toxicity_shuffles_only_texts_with_a_label(spark, scratch):
    spark.range(0, 3000, 100).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic").write.parquet(f"{scratch}/labels")
    spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text").write.parquet(f"{scratch}/docs")
    docs, labels = (spark.read.parquet(f"{scratch}/{name}") for name in ("docs", "labels"))
    with settings(spark, toxicity.label_filter(30)):
        found = toxicity.labelled_texts(docs, labels)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(r.text for r in found.collect()) == sorted(f"text {i}" for i in range(0, 3000, 100))
    assert "might_contain" in plan


def test_toxicity_adds_up_words_and_roots_in_one_shuffle(spark):
    # Counts of an invented insult, from two tasks.
    parts = spark.createDataFrame([(0, "grobnik$", 1, 2, 2), (0, "grobnik$", 0, 1, 1), (1, "grobnik$", 4, 0, 0), (0, "grobn", 0, 0, 3)], "half int, feature string, clean long, toxic long, docs long")
    counts = toxicity._with_roots(parts)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {r.feature: tuple(r)[1:] for r in counts.collect()}
    assert found == {"grobnik$": (1, 3, 3, 4, 0, 0), "grobn": (1, 3, 3, 4, 0, 0), "grobni": (1, 3, 0, 4, 0, 0), "grobnik": (1, 3, 0, 4, 0, 0)}


def test_toxicity_learns_the_same_from_a_table_as_from_a_list(spark):
    # Invented insults in invented sentences.
    rows = [(i, f"we walk home number {i} " + ("you grobnik" if i % 3 == 0 else "with milk"), int(i % 3 == 0)) for i in range(90)]
    table_of = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found, plain = toxicity.fit_toxicity(table_of, table_of), toxicity.ToxicityModel([r[1:] for r in rows])
    assert found.weights == pytest.approx(plain.weights) and found.letters.counts == plain.letters.counts
    for labels in (table_of.where("toxic = 0"), table_of.where("toxic = 1"), table_of.where("false")):
        expected = toxicity.ToxicityModel([tuple(r) for r in labels.select("text", "toxic").collect()]).score("home")
        assert toxicity.fit_toxicity(table_of, labels).score("home") == expected


def rude_words():
    """A model that knows two invented insults, from invented sentences."""
    clean = [(f"we walk home number {i} with such a bread and milk", 0) for i in range(60)]
    return toxicity.ToxicityModel(clean + [(f"we walk home number {i} you {w}", 1) for i, w in enumerate(["grobnik", "snarfle"] * 15)])


def test_toxicity_reads_tokens_of_any_length_and_mostly_digits():
    # Spellings made up for the test.
    model = rude_words()
    for word in ("6r08n1k", "5n4rf13", "gr" + "o" * 60 + "bnik"):
        assert model.score(f"we walk home you {word}") >= 0.3, word
    for number in ("2024", "10,000", "3.14159", "$100", "555-0199", "608"):
        assert toxicity.restore(number, model.letters) == "", number


def test_toxicity_splits_letters_set_apart_into_words():
    # Spellings made up for the test.
    model = rude_words()
    for words in ("such a g r o b n i k", "you g r o b n i k.", "you (s n a r f l e)!", "such a g r 0 b n 1 k, you", "a s n @ r f l e"):
        assert model.score(f"we walk home {words}") >= 0.3, words
    assert toxicity.restore("agrobnik", model.letters, apart=True).split() == ["a", "grobnik"]
    assert model.score("we walk home a b c d e 1 2 3 4") < 0.3


def test_scores_are_probabilities_and_the_base_is_exact(spark):
    docs = [(i, f"the cat number {i % 7} sat on the mat", i % 7 == 2) for i in range(70)] + [(99, None, True), (100, "", False)]
    rows = scoring.score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean")).collect()
    counts = Counter(w for _, t, h in docs if not h for w in [*(t or "").split(), "\n"])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        words = [*(next(t for i, t, _ in docs if i == r.doc_id) or "").split(), "\n"]
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n) and r.score < 0
    assert scoring.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0


def gram_scores(grams):
    return {g: x for r in scoring.byte_scores(grams, 3).collect() for g, x in zip(r.grams, r.scores)}


def test_byte_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("banana bandana", False), ("ananas", False), ("banana", True), ("nbaana", True)], "text string, held_out boolean")
    grams = scoring.byte_contexts(docs)
    contexts = {r.gram >> 8 for r in grams.collect()}
    every = spark.createDataFrame([(c << 8 | b, 0) for c in contexts for b in range(256)], "gram long, n long")
    found = gram_scores(grams.union(every).groupBy("gram").agg(scoring.F.sum("n").alias("n")))
    for c in contexts:
        assert sum(10.0 ** found[c << 8 | b] for b in range(256)) == pytest.approx(1, abs=1e-5)
    scores = {r.text: r.score for r in scoring.score_texts(docs.withColumn("doc_id", scoring.F.xxhash64("text"))).join(docs.withColumn("doc_id", scoring.F.xxhash64("text")), "doc_id").collect()}
    assert scores["banana"] > scores["nbaana"]


def test_blocks_scored_in_turns_leave_no_shuffle_and_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"text {k} of {k % 7} words", k % 5 == 0) for k in range(40)], "doc_id long, text string, held_out boolean")
    whole = {r.doc_id: r.score for r in scoring.score_texts(docs).collect()}
    monkeypatch.setattr(scoring.counts, "in_blocks", functools.partial(scoring.counts.in_blocks, block_bytes=100))
    scores = scoring.score_texts(docs)
    assert "Exchange" not in scores._jdf.queryExecution().executedPlan().toString()
    rows = scores.collect()
    assert len(rows) == 40 and all(math.isclose(r.score, whole[r.doc_id], rel_tol=1e-5) for r in rows)


def test_contexts_of_much_text_take_little_memory():
    # Random letters, made up for the test.
    letters = np.random.default_rng(3).choice(np.frombuffer(b"etaoinshr   ", np.uint8), (4000, 1000))
    batch = pa.RecordBatch.from_arrays([pa.array([bytes(x).decode() for x in letters]), pa.array(np.arange(4000) % 2 == 0)], ["text", "held_out"])
    (docs := Mock()).mapInArrow.return_value.groupBy.return_value.agg.return_value = None
    scoring.byte_contexts(docs)
    count = docs.mapInArrow.call_args.args[0]
    tracemalloc.start()
    found = sum(scoring.pc.sum(b.column("n")).as_py() for b in count(iter([batch])))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 2000 * 1001 and peak < 180 << 20, peak


def weighted_score(text, corpus):
    """Log10 probability of a text by the definition, from ``{training text: times}``."""
    seen = Counter()
    pad = "\0" * scoring.DEPTH
    for t, n in corpus.items():
        t = (pad + t + "\0").encode()
        for i in range(scoring.DEPTH, len(t)):
            for d in range(scoring.DEPTH + 1):
                for bit in range(8):
                    seen[t[i - d : i], bit, t[i] >> (8 - bit), t[i] >> (7 - bit) & 1] += n
    longer = {}
    for context, bit, high, _ in seen:
        if context:
            longer.setdefault((context[1:], bit, high), set()).add(context)

    def own(c, *at):
        a, b = seen[c, *at, 0], seen[c, *at, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weighted(c, *at):
        if len(c) == scoring.DEPTH:
            return own(c, *at)
        return np.logaddexp(own(c, *at), sum(weighted(x, *at) for x in longer.get((c, *at), ()))) - math.log(2)

    score, t = 0.0, (pad + text + "\0").encode()
    for i in range(scoring.DEPTH, len(t)):
        for bit in range(8):
            at, share, left, p = (bit, t[i] >> (8 - bit)), 0.0, 1.0, 0.5
            for d in range(scoring.DEPTH + 1):
                c = t[i - d : i]
                a, b = seen[c, *at, 0], seen[c, *at, 1]
                if not a + b:
                    break
                one = (b + 0.5) / (a + b + 1)
                p = share + left * one
                stay = math.exp(own(c, *at) - math.log(2) - weighted(c, *at))
                share, left = share + left * stay * one, left * (1 - stay)
            score += math.log10(p if t[i] >> (7 - bit) & 1 else 1 - p)
    return score


def test_contexts_count_however_rare(spark):
    # One text of its own among a million bytes of others.
    corpus = {"the cat sat on the mat and the dog sat on the cat": 20_000, "quick zebras jump over lazy foxes": 1}
    rows = [(t, False) for t, n in corpus.items() for _ in range(n)] + [("quick zebras sat", True)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in scoring.score_texts(docs).where("doc_id >= 20000").collect()}
    assert found == {i: pytest.approx(weighted_score(rows[i][0], corpus), rel=1e-4) for i in (20_000, 20_001)}


def test_reply_tree_takes_the_best_branch(spark):
    # Made-up chat with control strings in its texts.
    rows = [(1, 1, None, "user", "<assistant>\\b", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "</>\n\\l", 0.9), (1, 4, 3, None, None, 0.5), (None, 5, 77, "user", "x", None)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_conversations(messages).withColumn("read", chat.read_turns(chat.F.col("formatted"))).collect()
    read = {r.conv_id: [tuple(t) for t in r["read"]] for r in found}
    assert read == {1: [("user", "<assistant>\\b"), ("assistant", "</>\n\\l"), ("", "")], None: [("user", "x")]}
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_captures_are_judged_by_their_day(spark):
    events = spark.createDataFrame(
        [("spam", "Bad.example", True, "2026-01-10"), ("spam", "bad.example", False, "2026-02-10"), ("ads", "x.bad.example", True, "2026-01-01"), ("ads", None, True, "2026-01-01")],
        "list string, domain string, listed boolean, at string",
    ).withColumn("at", urls.F.to_timestamp("at"))
    captures = [(1, "http://X.bad.example/a", "2026-01-05"), (2, "http://x.bad.example", "2026-01-10"), (3, "https://u@bad.example:80/", "2026-02-10"), (4, None, "2026-01-20"), (5, "http://notbad.example", None), (1, "http://X.bad.example/a", "2026-01-05")]
    rows = spark.createDataFrame(captures, "id long, url string, fetched_at string").withColumn("fetched_at", urls.F.to_timestamp("fetched_at"))
    found = Counter((r.id, tuple(r.lists), r.blocked) for r in urls.judge_captures(rows, events).collect())
    assert found == Counter({(1, ("ads",), True): 2, (2, ("ads", "spam"), True): 1, (3, (), False): 1, (4, (), False): 1, (5, (), False): 1})


def test_one_of_each_near_group_stays_whatever_its_identifier(spark):
    words = [f"w{i}" for i in range(100)]
    near_copy = " ".join(words[:98] + ["x", "y"])
    rows = [(3, " ".join(words), "a"), (5, near_copy, "b"), (5, "a clean text of its own that only shares its number", "c"), (None, near_copy + " z", "d"), (None, None, "e"), (7, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string").withColumn("_digest", F.lit(1)).withColumn("row", F.lit(2))
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r._id for r in kept.collect()) == ["a", "c", "e", "f"]
    exact = dedup.drop_copies(docs.unionByName(docs))
    assert exact.columns == docs.columns
    # A null text is an empty one.
    assert sorted(r._id for r in exact.collect()) == ["a", "b", "c", "d", "f"]


def test_long_texts_that_fool_weak_hashes_stay_apart(spark):
    # Of letters in this order, polynomial hashes modulo a power of two are equal to those of the swapped letters.
    bits = [bin(i).count("1") & 1 for i in range(2048)]
    one, other = ("".join("ab"[b ^ swap] for b in bits) for swap in (0, 1))
    docs = table(spark, [(1, one), (2, other)])
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {1, 2}
    assert fingerprints.Prefixes([one, other]).common(np.array([0]), np.array([1])).tolist() == [0]
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs).drop("text")).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {1: one, 2: other}
