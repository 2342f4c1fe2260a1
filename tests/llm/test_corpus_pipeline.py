"""End-to-end tests for the corpus pipeline. The toxic word in the test data is made up."""

import random
from collections import Counter

import corpus_pipeline
from lossbook.llm.memory import use_small_batches
from lossbook.sources.scratch import materialize
from lossbook.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_extra_columns
from tests.support import create_df, collect_rows, settings, collect_values

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean = {i: " ".join(random_words(rng, 60)) for i in range(200)}
    toxic = {i: " ".join([*random_words(rng, 60), "grobnik"]) for i in range(200, 260)}
    near_duplicates = {i + 300: clean[i] + " again" for i in range(20)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS[:-1], 400))
    texts = clean | toxic | near_duplicates | edge_cases
    rows = [(i, text, ["a", "b", None][i % 3]) for i, text in texts.items()]
    labels = [(i, 1, int(i in toxic)) for i in range(0, 260, 2)]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    docs_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:5]),
        "size",
        "length",
        "is_toxic",
    )

    id_counts, columns_preserved = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        per_doc_df = docs_df.filter("piece = 0") if name == "packing" else docs_df
        id_counts[name], columns_preserved[name] = (
            Counter(collect_values(per_doc_df, "doc_id")),
            docs_df.columns == input_columns,
        )

    assert list(columns_preserved.values()) == [True, True, True, False]
    assert id_counts["toxicity"].keys() == texts.keys() - toxic.keys()
    assert id_counts["near_duplicates"] == Counter([*clean, *edge_cases])
    assert id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, schema, []).write.parquet(table_path(str(tmp_path), name))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}):
        use_small_batches(spark)
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "32m"
