"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_reject_and_keep_the_columns(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    rnd = random.Random(5)
    # A small vocabulary of real common words keeps clean texts near their language's shares.
    common = ["the", "of", "and", "to", "in", "is", "that", "for", "was", "on"]
    rare = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(3000)]

    def prose(n=150):
        return " ".join(rnd.choice(common) if rnd.random() < 0.4 else rnd.choice(rare) for _ in range(n)) + "."

    rows = [(i, prose() if i % 5 else prose().replace(" ", "$$$ "), "en", "x", 1.0) for i in range(400)]
    # A short text, a repetitive one, two copies of document 1, a null text, a repeated and a null id.
    extra = [(1000, "too short.", "en"), (1001, "tick tock " * 100, "en"), (1002, rows[1][1], "en"), (1003, rows[1][1], None)]
    extra += [(1004, None, None), (1005, prose(), "en"), (1005, prose(), "en"), (None, prose(), "en")]
    docs = spark.createDataFrame(rows + [(*r, "x", 1.0) for r in extra], "doc_id long, text string, lang string, kept string, quality_score double")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        if name != "packing":
            assert result.schema == docs.schema
            kept[name] = [r.doc_id for r in result.select("doc_id").collect()]
            docs = result
    clean = {i for i in range(400) if i % 5}
    assert set(kept["quality classifier"]) & set(range(400)) == clean
    assert clean <= set(kept["quality rules"]) and not {1000, 1001, 1004} & set(kept["quality rules"])
    assert {1002, 1003} <= set(kept["quality rules"])
    last = kept["near-duplicates"]
    assert clean <= set(last) and not {1002, 1003} & set(last) and last.count(1005) == 2 and None in last
    pieces = result.groupBy("doc_id").agg(F.sum("length")).collect()
    assert {r.doc_id for r in pieces} == set(last)
