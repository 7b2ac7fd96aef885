"""Test toxic passage detection on synthetic texts that use invented words as insults."""

import math
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text, table
from wattloom.llm import toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} Grobble{'sxyz'[seed % 4]}, zzork! {generate_text(-seed - 10**6, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(i) if i % 6 == 0 else generate_text(i, 80)
        for i in range(240)
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(240)]
    # Harmless words in a heavily duplicated toxic text must not be learned as toxic.
    texts += [f"zzork {generate_text(7, 60, 'bb')}"] * 100
    labels += [(i, 1) for i in range(240, 340)] + [
        (None, 1),
        (999, 1),
        (1, None),
        (0, 1),
    ]
    return toxicity.fit(documents(spark, texts), table(spark, labels, LABELS_SCHEMA))


def reference_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int, int]]:
    """Find the shortest maximum-sum segment by brute force, then recurse to its left and right."""
    spans = combinations(range(start, stop + 1), 2)
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1, total),
        *reference_maximal_segments(scores, b, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert toxicity.find_maximal_segments(positive_steps) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_classifies_unseen_texts(spark, model):
    toxic = [
        generate_toxic_text(1000),
        f"{generate_text(1, 50)} grobbleish GROBBLED {generate_text(2, 50)}",
    ]
    clean = [
        generate_text(1001, 80),
        generate_text(1002, 5_000),
        generate_text(8, 60, "bb"),
    ]
    scores = get_column_values(
        toxicity.score(documents(spark, toxic + clean), model), "score"
    )
    assert min(scores[:2]) > 0.5 > 0.1 > max(scores[2:])


def test_log_odds_and_scores_match_manual_calculation(spark):
    texts = [
        f"{generate_text(i, 20)} {'zzork' * (i % 4 == 0 or i == 1)}" for i in range(120)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(120)]
    fitted = toxicity.fit(documents(spark, texts), table(spark, labels, LABELS_SCHEMA))
    n_clean, n_toxic = (
        1 + sum(len({*texts[i].split()}) for i, y in labels if y == k) for k in (0, 1)
    )
    smoothing = 4 / (n_clean + n_toxic)
    log_odds = math.log((30 / n_toxic + smoothing) / (1 / n_clean + smoothing))
    other_log_odds = math.log((1 - 30 / n_toxic) / (1 - 1 / n_clean))

    (row,) = toxicity.score(
        documents(spark, ["ka zzork lo zzork mi"]), fitted
    ).collect()
    passage_score = 2 * log_odds + other_log_odds
    assert [tuple(passage) for passage in row.passages] == [
        pytest.approx((3, 17, passage_score), abs=1e-5)
    ]
    evidence = math.log1p(fitted.decay * passage_score - math.log(fitted.rate * 5))
    logit = fitted.intercept + fitted.slope * evidence
    assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_model_fitted_on_empty_corpus_flags_nothing(spark):
    untrained = toxicity.fit(
        documents(spark, []), table(spark, [(0, 1)], LABELS_SCHEMA)
    )
    assert (
        toxicity.score(documents(spark, [generate_toxic_text(0)]), untrained)
        .first()
        .score
        < 0.5
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "zzork grobbles zzork"
    last = "Grobblex… zzork zzork"
    text = f"é {first} {generate_text(3, 20_000)} {last}"
    (row,) = toxicity.score(documents(spark, [text]), model).collect()
    excerpts = [
        text.encode()[passage.start : passage.stop].decode() for passage in row.passages
    ]
    assert excerpts == [first, last]
    assert row.score > 0.5


def test_handles_edge_case_rows(spark, model):
    docs = corpus.make_edge_case_documents(spark)
    scored = toxicity.score(docs, model)
    corpus.assert_rows_preserved(docs, scored, "score")
    assert all(0 <= row.score < 0.1 and row.passages == [] for row in scored.collect())
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(doc_id, 0) for doc_id in range(24)]])
def test_model_fitted_without_toxic_examples_flags_nothing(spark, labels):
    docs = corpus.make_edge_case_documents(spark)
    model = toxicity.fit(docs, table(spark, labels, LABELS_SCHEMA))
    assert all(0 <= row.score < 0.5 for row in toxicity.score(docs, model).collect())
