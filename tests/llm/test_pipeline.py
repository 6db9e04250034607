"""All stages of the corpus pipeline over a small folder of made-up documents."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from affinity.session import new_work_dir
from tests.llm.samples import odd_documents, prose
from tests.llm.test_decontaminate import QUESTIONS


def test_every_stage_takes_effect(spark):
    folder = new_work_dir(spark, "corpus")
    clean = [(k, prose(150, 200 + k)) for k in range(10)]
    texts = [
        *clean,
        (20, clean[3][1]),
        (21, f"{prose(120, 1)} {QUESTIONS[1][1]}"),
        (22, f"{prose(120, 2)} write to joe@example.com {prose(9, 3)}"),
        (23, "short"),
        (24, None),
    ]
    odd_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(QUESTIONS, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {*range(10), 22}
    assert "joe@example.com" not in got[22].text and "<EMAIL>" in got[22].text
    assert all(got[k].text == text and 4 * got[k].n_tokens == len(got[k].ids) for k, text in clean)


def test_no_documents(spark):
    folder = new_work_dir(spark, "corpus")
    odd_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(QUESTIONS, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
