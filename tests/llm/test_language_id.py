import zlib

import pytest

from stampwatch.llm import queries
from stampwatch.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    column,
    documents,
    generate_text,
)
from tests.support import index_by_key, create_df, collect_sorted_tuples

TRAINED_LANGUAGES = ["north", "south", "east"]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang, "web", 0)
        for n, lang in enumerate(TRAINED_LANGUAGES * 80)
    ]
    return fit_language_identifier(create_df(spark, DOCUMENT_SCHEMA, rows))


def test_predicts_language_of_held_out_documents(sample):
    expected = index_by_key(sample.sql("SELECT doc_id, lang FROM documents"), "doc_id")
    actual = index_by_key(sample.run(queries.languages), "doc_id")
    assert actual.keys() == expected.keys()
    held_out = [key for key, row in actual.items() if row["held_out"]]
    assert set(held_out) == {
        key for key in expected if zlib.crc32(b"%d" % key) % 4 == 2
    }
    is_correct = [actual[key]["lang_pred"] == expected[key]["lang"] for key in held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(row["rejected"] for row in actual.values()) <= 0.01 * len(actual)
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_rejects_unknown_language(spark, identifier):
    texts = [
        generate_text("new", 40, language) for language in [*TRAINED_LANGUAGES, "west"]
    ]
    predictions = identify_languages(
        documents(spark, [*texts, texts[1].upper()]), identifier
    )
    assert column(predictions, "rejected") == [False, False, False, True, False]
    assert column(predictions.where("score > 0.9"), "lang_pred") == [
        *TRAINED_LANGUAGES,
        "south",
    ]


def test_mix_of_known_languages_is_accepted_with_low_confidence(spark, identifier):
    texts = [
        f"{generate_text(1, 200)} {generate_text(2, 150, lang)}"
        for lang in ("east", "west")
    ]
    predictions = identify_languages(documents(spark, texts).coalesce(1), identifier)
    assert column(predictions, "rejected") == [False, True]
    assert max(column(predictions, "score")) < 0.1


def test_prediction_uses_full_text(spark, identifier):
    text = generate_text(1, 2000, "south") + " " + generate_text(2, 30_000, "east")
    assert column(
        identify_languages(documents(spark, [text]), identifier), "lang_pred"
    ) == ["east"]


def test_training_ignores_boilerplate_shared_by_all_languages(spark):
    boilerplate = "\nAnhe inth." * 100
    examples = [
        (generate_text(n, 60, lang) + boilerplate, lang)
        for n, lang in enumerate(TRAINED_LANGUAGES * 40)
    ]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, *example, "web", 0) for n, example in enumerate(examples)],
    )
    predictions = identify_languages(
        documents(spark, [boilerplate]), fit_language_identifier(docs)
    )
    assert column(predictions, "lang_pred") == ["north"]


def test_handles_edge_case_rows(odd_docs):
    identifier = fit_language_identifier(odd_docs)
    predictions = identify_languages(odd_docs, identifier)
    assert predictions.count() == len(EDGE_CASE_ROWS)
    undetermined = collect_sorted_tuples(
        predictions.where("lang_pred = 'und'"), "doc_id", "score", "rejected"
    )
    assert undetermined == [(doc_id, 0, True) for doc_id in (1, 2, 3, 4)]
    filtered_df = filter_known_languages(odd_docs, identifier)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        predictions.where("NOT rejected"), "doc_id"
    )


def test_breaks_ties_alphabetically(spark):
    identical_docs = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "same", "b", "", 0), (2, "same", "a", "", 0)]
    )
    predictions = identify_languages(
        identical_docs, fit_language_identifier(identical_docs)
    )
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_empty_training_set(spark, no_docs):
    untrained = fit_language_identifier(no_docs)
    assert identify_languages(no_docs, untrained).collect() == []
    predictions = identify_languages(documents(spark, ["word", "1"]), untrained)
    assert collect_sorted_tuples(predictions, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]
