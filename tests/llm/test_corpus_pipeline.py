"""Pipeline tests on synthetic documents, each designed to exercise one stage."""

import pytest
from pyspark.sql.functions import col, when

from corpus_pipeline import STAGES, main
from downrange.llm.frames import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

CORPUS_ROWS = [
    (1, make_text(1, 200)),
    (2, "12345 !!!"),
    (3, make_text(3, 200)),
    (4, make_text(3, 200)),
    (5, make_text(3, 195)),
    (6, f"{make_text(6, 100)} {make_text(99, 10)}"),
    (7, f"{make_text(7, 3000)} {make_text(99, 9)}"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items = make_df(
        spark, [(1, make_text(99, 30)), (None, None)], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_labelled_documents(spark, rows):
    return documents(spark, rows).withColumn("lang", when(col("doc_id") != 1, "en"))


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, ids_by_stage = (
        with_clashing_columns(make_labelled_documents(spark, CORPUS_ROWS)),
        [],
    )
    for _, stage in STAGES[:-1]:
        filtered = stored(stage(spark, docs, folder))
        assert filtered.dtypes == docs.dtypes and filtered.exceptAll(docs).isEmpty()
        docs = filtered
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 6, 7],
        [1, 4, 7],
    ]
    token_totals = (
        STAGES[-1][1](spark, docs, folder).groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [(row[0], row[1] - row[2]) for row in collect_sorted_rows(token_totals)] == [
        (1, 0),
        (4, 0),
        (7, 0),
    ]


@pytest.mark.parametrize(
    "rows, packed",
    [(EDGE_CASE_ROWS, {None, -(2**62), 5, 7, 8, 10, 11, 14}), ([], set())],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, folder, rows, packed):
    make_labelled_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    main([folder, f"{folder}/pieces"])
    pieces = spark.read.parquet(f"{folder}/pieces")
    assert {doc_id for (doc_id,) in collect_sorted_rows(pieces, "doc_id")} == packed
