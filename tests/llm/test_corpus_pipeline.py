"""Stages of the corpus pipeline on small tables, and all of them together."""

from __future__ import annotations

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars bigint")


def test_copies_with_blank_lines_leave_nothing(spark):
    text = "The first paragraph.\n\nThe second one.\n \n\t\nThe third one.\n"
    docs = documents(spark, [(1, text), (2, text), (3, text + "\nAnd more."), (4, "\n\n"), (5, None), (6, "")])
    kept = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert sorted(kept) == [1, 3, 4, 5, 6]
    assert kept[1] == text and kept[3].strip() == "And more."


def test_one_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = documents(spark, [(3, text), (4, text + " more"), (5, "something else entirely, with six words"), (6, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [3, 5, 6]


def test_all_stages(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001)
    ids = [r.doc_id for r in tokens.select("doc_id").collect()]
    every = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) < every and len(ids) > len(every) / 2
