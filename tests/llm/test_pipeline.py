"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from moodwire.llm.frames import save
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = generate_text(100, 20)
FOOTER = "all of\nthese lines\nare repeated"
TEXTS = {
    1: f"{generate_text(1, 200)}\n{FOOTER}",
    2: "too short",
    3: f"{generate_text(3, 60)}\n{FOOTER}",
    4: f"{generate_text(1, 200)} nearly",
    5: f"{generate_text(5, 60)} {QUESTION}",
    6: f"{generate_text(6, 50_000)} {QUESTION}",
    None: generate_text(7, 60),
}


def write_tables(data_dir, docs):
    create_df(docs, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df([(1, QUESTION)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    labels_df = create_df(
        [(1, 1, None), (3, None, 0)], "doc_id BIGINT, quality INT, toxic INT"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path, library_ids):
    docs = [
        (*row, None, None, None)
        for row in [*TEXTS.items(), (1, TEXTS[1]), *EDGE_CASE_ROWS]
    ]
    write_tables(tmp_path, docs)
    df = with_conflicting_columns(
        create_df(docs, DOCUMENTS_SCHEMA), "kept", "n_words", "leader", "queue"
    )
    columns, row_counts = df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        row_counts.append(df.count())
        df = save(stage(spark, df, str(tmp_path)), name)
    assert row_counts == [18, 7, 7, 5, 4]

    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in rows(df, "doc_id", "start", "ids"):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    expected_texts = {
        1: TEXTS[1],
        3: generate_text(3, 60),
        6: f"{generate_text(6, 50_000)} ",
        None: TEXTS[None],
    }
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected_texts.items()
    }


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(tmp_path, [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
