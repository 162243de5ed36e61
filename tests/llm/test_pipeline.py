"""The corpus pipeline on a small corpus that holds a case for every stage."""

import corpus_pipeline
from tests.llm.corpus import odd_rows, sentence, table


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    shared = sentence(5050, 60)
    # Made up for the test: "grumph" stands for abuse.
    rows = [(100 + i, sentence(i, 60) + (" grumph " if i % 5 == 0 else " ") + sentence(9000 + i, 20), "en", "ab"[i % 2], 1) for i in range(200)]
    rows += [(1001, sentence(5007, 90) + " " + shared, "en", "a", 1), (1002, shared + " " + sentence(5009, 90), "en", "a", 1)]
    rows += [(2000 + i, sentence(5011, 200), "en", "a", 1) for i in range(3)]
    table(spark, rows + odd_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == columns
    ids = {name: [r["doc_id"] for r in found] for name, found in seen.items()}
    toxic = {100 + i for i in range(0, 200, 5)}
    assert not toxic & set(ids["toxicity"]) and {100 + i for i in range(200)} - toxic <= set(ids["toxicity"])
    assert ids["near_duplicates"].count(2000) == 1 and 2001 not in ids["near_duplicates"]
    texts = {r["doc_id"]: r["text"] for r in seen["repeated_strings"]}
    assert shared[50:250] not in texts[1001] and shared[50:250] not in texts[1002] and sentence(5007, 80) in texts[1001]
    assert all(r["kept"] == "own" for r in seen["source_mix"])
    assert all(r["decodes"] for r in seen["tokens"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["tokens"])


def test_nothing_left_is_a_result_too(spark, tmp_path):
    # Made up for the test: "grumph" stands for abuse.
    rows = [(i, sentence(i, 60) + " grumph" * (i % 2), "en", "a", 1) for i in range(80)]
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, rows).where("doc_id % 2 = 1 and doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
