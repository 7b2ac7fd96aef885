"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    get_column_values,
    documents,
    generate_text,
    table,
)
from wattloom.llm.language_id import drop_rejected, fit, identify_language


@pytest.fixture(scope="module")
def training(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 30
    return table(
        spark,
        [
            (i, generate_text(i, 30, lang), lang, "web")
            for i, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit(training, max_examples=90)


def test_short_unseen_texts_are_identified_and_accepted(spark, model):
    languages = list(SYLLABLES) * 20
    texts = [
        generate_text(1000 + i, 5, lang).title() for i, lang in enumerate(languages)
    ]
    predictions = identify_language(documents(spark, texts), model)
    assert get_column_values(predictions, "lang_pred") == languages
    assert not any(get_column_values(predictions, "rejected"))


def test_unknown_script_is_rejected(spark, model):
    texts = [
        "これは作り話の文です 誰も書いていません",
        "αυτό είναι επινοημένο κείμενο",
        generate_text(5000, 20),
    ]
    assert (
        get_column_values(drop_rejected(documents(spark, texts), model), "text")
        == texts[2:]
    )


def test_accepts_mixed_known_languages_and_rejects_long_unknown_text(spark, model):
    mixed_texts = [
        f"{generate_text(size, size)} {generate_text(size, 100, 'bb')}"
        for size in range(20, 400, 5)
    ]
    predictions = identify_language(
        documents(spark, [*mixed_texts, "αυτό είναι επινοημένο κείμενο " * 90]), model
    )
    assert min(get_column_values(predictions, "score")[:-1]) < model.threshold
    assert get_column_values(predictions, "rejected") == [False] * len(mixed_texts) + [
        True
    ]


def test_indistinguishable_languages_get_low_scores(spark):
    rows = [(i, generate_text(i, 30), "xy"[i % 2], "web") for i in range(400)]
    ambiguous_model = fit(table(spark, rows))
    predictions = identify_language(
        documents(spark, [generate_text(i, 200) for i in range(500, 540)]),
        ambiguous_model,
    )
    assert sum(get_column_values(predictions, "rejected")) >= 36


def test_clean_texts_are_accepted_despite_label_noise(spark):
    languages = ["aa", "bb"] * 400
    labels = [languages[i - (i % 23 == 0)] for i in range(800)]
    rows = [
        (i, generate_text(i, 30, languages[i]), labels[i], "web") for i in range(800)
    ]
    noisy_model = fit(table(spark, rows))
    held_out = documents(
        spark, [generate_text(i + 1000, 100, languages[i]) for i in range(40)]
    )
    assert drop_rejected(held_out, noisy_model).count() == 40


def test_model_and_scores_are_independent_of_partitioning(spark, training, model):
    assert (
        fit(training.repartition(3), max_examples=90).embeddings == model.embeddings
    ).all()
    docs = documents(spark, ["ka", "sch", "ka", "жи", "ka"]).coalesce(1)
    assert (
        len(set(get_column_values(identify_language(docs, model), "score")[::2])) == 1
    )


def test_scores_match_mean_ngram_embedding_reference(spark, model):
    texts = [
        "Ka",
        "kalo, 7 sch!",
        generate_text(1, 3) + " " + generate_text(1, 3, "bb"),
        "жи " + generate_text(2, 1),
    ]
    expected = []
    for text in texts:
        letters = (
            "".join(c if c.isalpha() else "\0" for c in f" {text}").encode().lower()
        )
        ngrams = (
            letters[start : start + size]
            for start in range(len(letters))
            for size in (2, 3, 4)
        )
        buckets = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15
            for ngram in ngrams
        ]
        exp_logits = np.exp(
            model.embeddings[[*filter(None, buckets)]].mean(axis=0) @ model.output
        )
        expected.append(
            (model.languages[exp_logits.argmax()], exp_logits.max() / exp_logits.sum())
        )
    predictions = identify_language(documents(spark, texts), model)
    assert get_column_values(predictions, "lang_pred") == [lang for lang, _ in expected]
    assert get_column_values(predictions, "score") == pytest.approx(
        [p for _, p in expected], rel=1e-5
    )


def test_learns_rare_word_at_any_position_in_long_training_text(spark):
    rare_words = ["αυτό", "これは", "שלום"]
    long_text = " ".join(
        f"{generate_text(i, 4_000)} {word}" for i, word in enumerate(rare_words)
    )
    rows = [
        (0, long_text, "aa", "web"),
        (1, generate_text(1, 4_000, "bb"), "bb", "web"),
    ]
    predictions = identify_language(
        documents(spark, rare_words), fit(table(spark, rows))
    )
    assert get_column_values(predictions, "lang_pred") == ["aa"] * 3
    assert min(get_column_values(predictions, "score")) > 0.5


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(model, embeddings=0 * model.embeddings)
    row = identify_language(documents(spark, ["sch"]), uniform_model).first()
    assert (row.lang_pred, row.score, row.rejected) == (
        "aa",
        pytest.approx(1 / 3),
        True,
    )


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    model = fit(docs)
    predictions = identify_language(docs, model)
    corpus.assert_rows_preserved(docs, predictions, "score")
    for row in predictions.collect():
        has_letters = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (("aa", "bb") if has_letters else ("und",))
        assert (
            0 < row.score <= 1
            if has_letters
            else (row.score, row.rejected) == (0, True)
        )
    assert drop_rejected(docs, model).columns == docs.columns


def test_empty_training_set_predicts_undetermined_language(spark):
    untrained_model = fit(documents(spark, []))
    assert identify_language(documents(spark, []), untrained_model).collect() == []
    assert get_column_values(
        identify_language(documents(spark, ["kalo"]), untrained_model), "lang_pred"
    ) == ["und"]
