import random
import zlib
from statistics import fmean

import pytest

from rosterline.llm.corpus import read_documents
from rosterline.llm.jobs import languages
from rosterline.llm.language import identify_languages, filter_by_language_score, train
from tests.llm.corpora import make_documents_df, random_text, with_conflicting_columns

# Synthetic languages. Alphabets within a family differ by a single letter.
ALPHABETS = {
    "da": "abcdeø",
    "sv": "abcdeö",
    "nn": "abcdeæ",
    "es": "mnopqñ",
    "pt": "mnopqã",
    "xx": "uvwxyz",
}


def make_language_samples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, random_text(rng, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "fi"), (1, "123", "fi"), (2, "no label", None)]
    return train(
        with_conflicting_columns(
            make_documents_df(spark, make_language_samples(1, 40) * 2 + invalid_rows)
        ),
        examples_per_side=30,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [["da", "nn", "sv"], ["es", "pt"], ["xx"]]
    assert [
        len(classifier.weights)
        for classifier in (model.among_families, *model.within_family)
    ] == [3, 3, 1, 0]
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(
            make_documents_df(spark, make_language_samples(2, 20)), model
        ).collect()
    )


def test_classifies_and_filters_edge_case_texts(spark, model):
    rng = random.Random(3)
    mostly_pt_text = f"{random_text(rng, 5000, ALPHABETS['xx'])} {random_text(rng, 200_000, ALPHABETS['pt'])}"
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(None, None), (1, ""), (2, "12 ² …"), (3, "漢字"), (4, mostly_pt_text)],
        )
    )
    predictions = identify_languages(df, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert predictions[3].lang_pred in ALPHABETS and predictions[3].score < 0.2
    assert predictions[4].lang_pred == "pt"
    assert [
        (row.doc_id, row.score) for row in filter_by_language_score(df, model).collect()
    ] == [(4, "mine")]


def test_single_language_and_empty_models(spark):
    empty_df = make_documents_df(spark, [])
    df = make_documents_df(spark, [(1, "word", "en"), (2, "?", "en")])
    assert [row.lang_pred for row in identify_languages(df, train(df)).collect()] == [
        "en",
        "und",
    ]
    assert [
        row.lang_pred for row in identify_languages(df, train(empty_df)).collect()
    ] == ["und", "und"]
    assert filter_by_language_score(df, train(empty_df)).count() == 1
    assert identify_languages(empty_df, train(df)).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .drop("text")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert fmean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.97
