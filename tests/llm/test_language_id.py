"""Test cross-parsing against a naive substring search, and its accuracy on held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import SYLLABLES, collect_by_id, make_text, make_text_df
from tillhouse.llm import language_id, queries
from tillhouse.sources.lookups import create_lookup_table

LABELLED_SCHEMA = "text string, lang string"


def count_phrases_brute_force(text, sample):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=60), st.text("abcd", max_size=60))
def test_automaton_finds_longest_matches(sample, text):
    padded_bytes = np.frombuffer(text.encode().ljust(64, b"\0"), np.uint8)[None, :]
    phrase_counts, unseen_counts = language_id.count_phrases(
        padded_bytes, *language_id.build_transition_table(sample.encode())
    )
    assert phrase_counts[0] == count_phrases_brute_force(text, sample)
    assert unseen_counts[0] == sum(char not in sample for char in text)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_text(150, seed, lang), lang) for lang in SYLLABLES for seed in range(8)
    ]
    rows += [(None, "dd"), ("123", "ee"), (make_text(50, 99), None), *[rows[0]] * 300]
    return language_id.fit_languages(
        create_lookup_table(spark, rows, LABELLED_SCHEMA), language_bytes=4000
    )


def test_samples_are_capped_and_require_labelled_alphabetic_text(model):
    assert {lang: len(text) for lang, text in model.samples.items()} == dict.fromkeys(
        SYLLABLES, 4000
    )


def test_fit_learns_all_labels_or_raises_above_max_languages(spark):
    texts = {f"l{i}": chr(0x4E00 + i) * 30 for i in range(300)}
    docs = create_lookup_table(spark, zip(texts.values(), texts), LABELLED_SCHEMA)
    model = language_id.fit_languages(docs)
    assert len(model.samples) == 300
    assert (
        language_id.identify_languages(docs, model).filter("lang_pred = lang").count()
        == 300
    )
    with pytest.raises(ValueError, match="300 labels"):
        language_id.fit_languages(docs, max_languages=299)


@pytest.mark.parametrize("body_words", [400, 4000])
def test_shared_header_does_not_dominate_sample(spark, body_words):
    rows = [("xxx " * 50 + make_text(body_words, seed), "aa") for seed in range(40)]
    model = language_id.fit_languages(
        create_lookup_table(spark, rows, LABELLED_SCHEMA), language_bytes=4000
    )
    assert len(model.samples["aa"]) == 4000
    assert model.samples["aa"].count(b"x") < 600


def test_edge_case_texts_have_well_defined_predictions(spark, model):
    bilingual_text = make_text(2000, 20, "aa") + " " + make_text(200_000, 21, "bb")
    texts = [
        None,
        "",
        "12 + 3!",
        "日本語のテキスト",
        make_text(9, 22, "cc").upper(),
        bilingual_text,
    ]
    docs = make_text_df(spark, texts).withColumns(
        {"Score": F.lit("old"), "row": F.lit(7)}
    )
    predictions_df = language_id.identify_languages(docs.union(docs), model).drop(
        "text"
    )
    assert predictions_df.columns == [
        "doc_id",
        "row",
        "lang_pred",
        "score",
        "cross_entropy",
    ]
    rows = sorted(predictions_df.collect())
    assert rows[::2] == rows[1::2]
    rows = rows[::2]
    assert [tuple(row)[2:] for row in rows[:3]] == [("und", 0, None)] * 3
    assert rows[3].lang_pred == "aa" and rows[3].score < 0.1
    assert (rows[4].lang_pred, round(rows[4].score, 2)) == ("cc", 1)
    known_bytes = set(language_id.normalize(make_text(2000, 21, "bb")))
    normalized = language_id.normalize(bilingual_text)
    known_fraction = sum(byte in known_bytes for byte in normalized) / len(normalized)
    assert (rows[5].lang_pred, rows[5].score) == (
        "bb",
        pytest.approx(known_fraction, abs=1e-5),
    )


def test_filtering_keeps_known_languages_unchanged(spark, model):
    docs = make_text_df(spark, [None, "?!", "日本語", make_text(30, 40, "bb")])
    docs = docs.withColumn("score", F.lit(-1))
    assert (
        language_id.filter_known_languages(docs, model).collect() == docs.collect()[3:]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language_id.fit_languages(
        create_lookup_table(spark, [], LABELLED_SCHEMA)
    )
    docs = make_text_df(spark, ["some words", "42"])
    assert {
        row.lang_pred
        for row in language_id.identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert list(
        collect_by_id(language_id.filter_known_languages(docs, empty_model))
    ) == [0]
    assert (
        language_id.identify_languages(make_text_df(spark, []), model).collect() == []
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth = collect_by_id(queries.read_corpus(spark, medium_dir))
    predictions = queries.document_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id].lang
        for row in predictions
        if row.held_out
    ]
    assert (
        len(predictions) == len(ground_truth)
        and len(is_correct) > len(ground_truth) / 4
    )
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)
