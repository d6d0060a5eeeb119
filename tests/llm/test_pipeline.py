"""All stages in a row over a small folder of tables, and each over odd rows."""

import os

import pytest

import corpus_pipeline
from panelwise.session import checkpoint_root


def test_stages_pass_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert after.columns == docs.columns
        docs = after
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, data_dir, name, stage):
    # Made-up texts; the extra columns have names that stages use themselves.
    good = [f"The {w} committee met on Monday and agreed that the old bridge needs new {w} lamps." for w in ("town", "village", "school")]
    texts = [None, "", " \n", *good, good[0], good[1], "A calm sentence about the weather in spring. " * 20_000]
    rows = [(i, t, None if i % 4 == 0 else "s", 7.0, "kept", "row", 1) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, spans string, row string, shard int")
    out = stage(spark, docs, f"{data_dir}/sf0.001")
    if name == "packing":
        sizes = out.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toPandas().set_index("doc_id")
        assert len(sizes) == len(texts)
        assert sizes.loc[4, "sum(length)"] == 3 * sizes.loc[4, "max(doc_tokens)"]
    else:
        assert out.columns == docs.columns
        found = out.toPandas()
        assert set(found["score"]) == {7.0} and set(found["spans"]) == {"kept"} and set(found["shard"]) == {1}
        ids = found["doc_id"].tolist()
        if name == "quality":
            assert ids.count(4) == 3 and not {0, 1, 2} & set(ids)
        elif name == "near duplicates":
            assert sorted(ids) == [0, 1, 2, 3, 4, 5, 8]
        elif name == "secrets":
            assert len(ids) == len(rows)
        else:
            assert len(ids) <= 4 * len(rows)
    assert stage(spark, docs.where("false"), f"{data_dir}/sf0.001").count() == 0


def test_near_duplicates_are_dropped_without_shuffling_texts(spark):
    # Made-up texts: every fourth document repeats the one before it, and the documents have too many ids for a small table.
    text = "concat_ws(' ', transform(sequence(1, 12), k -> concat('word', k * 1000 + id - int(id % 4 = 3))))"
    docs = spark.range(400).selectExpr("id AS doc_id", f"{text} AS text", "'s' AS source")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [i for i in range(400) if i % 4 < 3]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_near_duplicates_leave_no_signatures_behind(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('a made-up text of document ', id % 30) AS text", "'s' AS source")
    root = checkpoint_root(spark).removeprefix("file:") + "/panelwise"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 30
    stored = [f"{root}/{name}" for name in set(os.listdir(root)) - before if not name.startswith("pyfiles")]
    tables = [at for at in stored if any(f.endswith(".parquet") for f in os.listdir(at))]
    assert tables and not any("signature" in spark.read.parquet(at).columns for at in tables)
    assert len(tables) == len(stored)
