"""The corpus pipeline on a small folder of planted cases."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose


def test_stages_take_out_what_they_should(spark, scratch, tokenizers):
    passage = prose(50, 30)
    near = prose(20, 300).split()
    texts = {
        1: prose(10, 200), 2: prose(10, 200), 3: prose(20, 300), 4: " ".join([*near[:150], "other", *near[151:]]), 5: prose(30, 100) + "\n" + passage,
        6: "too short.", 7: " | ".join(prose(40, 100).split()), 8: None, 9: prose(60, 5000),
    }
    folder = f"{scratch}/planted"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y", 1) for i, t in texts.items()], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        found.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == {1, 2, 3, 4, 5, 9}
    assert set(left["line dedup"]) == {1, 2, 3, 4, 5, 9}  # copies are left to the next stage
    assert set(left["near duplicates"]) == {1, 3, 5, 9}
    last = left["benchmark decontamination"]
    assert set(last) == {1, 3, 5, 9} and passage[:40] not in last[5] and prose(30, 100) in last[5]
    assert all(last[i] == texts[i] for i in (1, 3, 9))

    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {1, 3, 5, 9}


def test_one_of_each_group_of_similar_documents_stays(spark):
    texts = [(3, prose(1, 100)), (2, prose(1, 100)), (5, prose(1, 100) + " more"), (None, prose(2, 100)), (7, prose(3, 100)), (8, None), (9, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {2, None, 7, 8}


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    texts = [(1, prose(1, 100)), (1, prose(1, 100)), (None, prose(1, 100)), (None, prose(2, 100)), (None, prose(2, 100)), (None, prose(2, 100) + " more"), (None, prose(3, 100)), (4, prose(4, 100)), (4, prose(5, 100))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    left = [(r.doc_id, r.text[:40]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, prose(1, 100)[:40]), (None, prose(2, 100)[:40]), (None, prose(3, 100)[:40]), (4, prose(4, 100)[:40]), (4, prose(5, 100)[:40])], key=str)


def test_own_words_among_shared_passages_stay(spark):
    shared, own = prose(1, 1000), prose(2, 100)
    docs = spark.createDataFrame([(1, shared, 0), (2, f"{shared}\n{own}", 0), (3, f"{shared}\nA few words of its own.", 0)], "doc_id bigint, text string, n_chars bigint")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in left.collect() if r.doc_id < 3} == {1: shared, 2: own}
    assert {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each(spark, left, "").collect()} == {1: shared, 2: own}


def test_short_benchmark_items_are_not_cut_out(spark, scratch):
    passage = "Été comes once a year, and it's warm then in June."  # twelve words
    text = f"They said yes to it.\n{passage}\nThe answer was yes again."
    spark.createDataFrame([(1, "yes"), (2, passage), (3, None)], "item_id int, text string").write.parquet(f"{scratch}/short/benchmark.parquet")
    docs = spark.createDataFrame([(1, text, 0), (2, "Yes", 0)], "doc_id bigint, text string, n_chars bigint")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_benchmark(spark, docs, f"{scratch}/short").collect()}
    assert set(left) == {1, 2} and left[1].count("yes") == 2 and "June" not in left[1] and left[2] == "Yes"
