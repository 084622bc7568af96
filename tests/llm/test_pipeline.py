"""Stages of the corpus pipeline on tables with further columns, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

EXTRA = ["Toxicity", "_id", "_digest", "_spans", "copy_id", "found_id", "found_spans", "a.b", "bucket", "row"]


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_of_any_name(spark, docs, labelled_folder, stage):
    wide = docs.select("*", *[F.coalesce("doc_id", F.lit(-1)).alias(c) for c in EXTRA])
    found = stage(spark, wide, labelled_folder)
    assert found.columns == wide.columns
    rows = found.collect()
    assert rows and all(r[c] == (-1 if r.doc_id is None else r.doc_id) for r in rows for c in EXTRA)


def test_whole_run_keeps_one_document_of_each_group(spark, tokenizers, tmp_path):
    # Made-up texts: 0 to 3 differ, 4 copies 0, 5 is 1 with one word changed; there is nothing to learn toxicity from.
    texts = [prose(200 + i, 150) for i in range(4)]
    texts += [texts[0], texts[1].replace(texts[1].split()[70], "changed", 1)]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4] and len({r.sequence_id for r in found}) == 1
