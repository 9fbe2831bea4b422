"""The whole corpus preparation on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import pytest

pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

KINDS = "doc_id long, text string, lang string, source string, n_chars long, _id string, _source string, _digest string"


def write(spark, folder, rows):
    spark.createDataFrame([(*row, "x", "y", "z") for row in rows], KINDS).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], int("idiot" in (row[1] or ""))) for row in rows if row[0] is not None and row[0] < 160]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def plain(i):
    return " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))


def test_odd_documents(spark, scratch):
    rows = [(i, plain(i) + (" you idiot idiot" if i % 7 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(1, 160)]
    rows += [(200, plain(1), "en", "s0", 1), (201, plain(1) + " more", None, None, None), (None, plain(170), "en", "s1", 1), (None, None, "en", "s1", 1), (202, "", "en", "s1", 1), (1, plain(180), "en", "s2", 1)]
    write(spark, scratch, rows)
    found = pipeline.run(spark, scratch).collect()
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in found)
    # Clean documents stay: one of each text, and one of each near group; an identifier can come twice.
    clean = [i for i in range(1, 160) if i % 7]
    assert [i for none, i in ids if not none] == sorted([*clean, 1, 202]) and sum(none for none, _ in ids) == 1
    order = sorted((r.turn, r.place) for r in found)
    assert len(set(order)) == len(found) and {r["_id"] for r in found} == {"x"}


def test_no_documents(spark, scratch):
    write(spark, scratch, [])
    assert pipeline.run(spark, scratch).count() == 0
