from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from downrange.llm import language_id
from downrange.llm.language_id import (
    Encoder,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from downrange.llm.queries import document_languages, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows

# Synthetic training sentences.
EXAMPLES = [
    ("The weather there was thought to be rather warm within the other one.", "en"),
    ("Die Geschichte ist wirklich nicht schlecht, aber ziemlich schwierig.", "de"),
    ("Погода сегодня очень хорошая и тёплая.", "ru"),
    ("Unlabelled words teach nothing.", None),
    (None, "fr"),
    ("12345", "es"),
]


def make_labelled_documents(spark, rows):
    return make_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(make_labelled_documents(spark, EXAMPLES))
    )


def encode_ngram(encoder: Encoder, ngram: str) -> np.ndarray:
    return 1 - 2 * np.unpackbits(encoder.bind(np.array([[*map(ord, ngram)]]))).astype(
        int
    )


def test_profile_is_weighted_sum_of_ngram_vectors(monkeypatch):
    monkeypatch.setattr(language_id, "_GRAMS_BOUND_AT_ONCE", 5)
    monkeypatch.setattr(language_id, "_GRAMS_ADDED_AT_ONCE", 2)
    encoder = Encoder(dimensions=256)
    normalized = " abab é "
    ngram_counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    expected = sum(
        np.sqrt(count / ngram_counts.total())
        * np.prod(
            [
                np.roll(encode_ngram(encoder, char), 8 * i)
                for i, char in enumerate(ngram)
            ],
            0,
        )
        for ngram, count in ngram_counts.items()
    )
    profiles = encoder.bundle(
        *encoder.weigh(pa.array(["other", "7 ABab, -- É!", None]))
    )
    assert profiles[1] == pytest.approx(expected, abs=1e-5) and not profiles[2].any()


def test_ngram_encoding_is_order_sensitive():
    assert (
        abs(encode_ngram(Encoder(), "abc") @ encode_ngram(Encoder(), "cba"))
        < 0.1 * 2048
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_profile_is_nonzero_only_for_text_with_letters(n):
    encoder = Encoder(n=n)
    for text, has_profile in (("a", True), ("?", False), (None, False)):
        assert (
            encoder.bundle(*encoder.weigh(pa.array([text], pa.string()))).any()
            == has_profile
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = (
        document_languages(spark, sample_dir).where("held_out").join(docs, "doc_id")
    )
    count, accuracy = predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 150 and accuracy > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = spark.range(50).selectExpr("id as doc_id", "'some words' as text")
    label = when(crc32(col("doc_id").cast("string")) % 5 == 0, "a leak").otherwise(
        "fair"
    )
    docs.withColumn("lang", label).write.parquet(str(tmp_path / "documents.parquet"))
    actual = set(
        collect_sorted_rows(
            document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
        )
    )
    assert actual == {(False, "fair"), (True, "fair")}


def test_every_edge_case_row_gets_a_prediction(spark, model):
    assert model.languages == ("de", "en", "ru")
    predictions = identify_languages(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    rows = collect_sorted_rows(predictions, "text", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS) and "Score" not in predictions.columns
    for text, language, score in rows:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_long_text_is_not_truncated(spark, model):
    docs = documents(spark, [(1, EXAMPLES[0][0] * 3000 + EXAMPLES[1][0] * 9000)])
    assert collect_sorted_rows(identify_languages(docs, model), "lang_pred") == [
        ("de",)
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_documents(spark, [("same words", "b"), ("same words", "a")])
    )
    predictions = identify_languages(documents(spark, [(1, "same")]), tied_model)
    assert collect_sorted_rows(predictions, "lang_pred") == [("a",)]


def test_filter_drops_unknown_scripts_and_excluded_languages(spark, model):
    texts = ["the other weather", "nicht schlecht", "漢字だけの文章です", "?", None]
    docs = with_clashing_columns(documents(spark, list(enumerate(texts, 1))))
    filtered = filter_by_language(docs, model)
    assert (
        filtered.columns == docs.columns
        and get_physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(filtered, "doc_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["de"]), "doc_id"
    ) == [(2,)]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(make_labelled_documents(spark, []))
    docs = documents(spark, [(1, "a"), (2, "?")])
    assert set(
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert collect_sorted_rows(filter_by_language(docs, empty_model), "doc_id") == [
        (1,)
    ]


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(Exception, match="more than 2 different labels"):
        train_language_model(make_labelled_documents(spark, EXAMPLES))
