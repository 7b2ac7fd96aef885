"""Tests for sampled subword segmentation, using exhaustive enumeration and round-trip decoding."""

import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text
from wattloom.llm.pieces import DEFAULT_MODEL, PieceModel, decode, encode

TOY_VOCABULARY = {
    " ": 0.1,
    "a": 0.2,
    "b": 0.1,
    "é": 0.1,
    " a": 0.15,
    "ab": 0.2,
    "bé": 0.05,
    "abé": 0.1,
}


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def enumerate_segmentations(text: str) -> list[tuple[str, ...]]:
    prefixes = (piece for piece in TOY_VOCABULARY if text.startswith(piece))
    return (
        [
            (p, *rest)
            for p in prefixes
            for rest in enumerate_segmentations(text[len(p) :])
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize("alpha", [0.0, 0.7])
def test_segmentations_are_sampled_in_proportion_to_weight(spark, alpha):
    pieces = dict(enumerate(TOY_VOCABULARY, 256))
    toy_model = PieceModel(
        {i: (piece, math.log(TOY_VOCABULARY[piece])) for i, piece in pieces.items()},
        range(256),
    )
    docs = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'abéab' AS text"
    )
    counts = encode(docs, toy_model, alpha).groupBy("piece_ids").count().collect()
    frequencies = Counter(
        {tuple(map(pieces.get, ids)): count / 20_000 for ids, count in counts}
    )

    weights = {
        path: math.prod(map(TOY_VOCABULARY.get, path)) ** alpha
        for path in enumerate_segmentations(" abéab")
    }
    assert set(frequencies) == set(weights)
    for path, weight in weights.items():
        assert frequencies[path] == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_round_trip_is_lossless_on_edge_case_rows(spark, model):
    docs = corpus.make_edge_case_documents(spark)
    decoded = decode(encode(docs, model), model)
    for row in decoded.collect():
        assert row.decoded == row.text and row.lossless
        assert row.n_pieces == len(row.piece_ids or ())
    corpus.assert_rows_preserved(docs, decoded)
    assert decoded.where("doc_id = 23").select("piece_ids").distinct().count() == 1


def test_sentencepiece_decodes_sampled_ids(spark, model):
    texts = [
        generate_text(1, 50, "bb"),
        "  Two  spaces\nand 😀 漢字 12.5 ",
        generate_text(2, 50, "cc"),
    ]
    processor = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    sampled_ids = get_column_values(encode(documents(spark, texts), model), "piece_ids")
    assert processor.decode(sampled_ids) == texts
    assert not any(map(processor.is_byte, sampled_ids[0] + sampled_ids[2]))


def test_sampling_depends_only_on_seed_and_doc_id(spark, model):
    docs = documents(spark, [generate_text(1, 60)] * 6)
    baseline_ids = get_column_values(encode(docs, model), "piece_ids")
    assert len(set(map(tuple, baseline_ids))) == 6
    subset = docs.where(col("doc_id") > 3).coalesce(1)
    assert get_column_values(encode(subset, model), "piece_ids") == baseline_ids[4:]
    assert (
        get_column_values(encode(subset, model, seed=1), "piece_ids")
        != baseline_ids[4:]
    )


def test_decode_skips_special_null_and_out_of_range_ids(spark, model):
    byte_id = int(model.byte_ids[ord("x")])
    ids = [1, None, byte_id, -4, 99_999, 2]
    df = corpus.table(spark, [(0, ids)], "doc_id int, ids array<int>")
    assert get_column_values(decode(df, model, "ids"), "decoded") == ["x"]


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_round_trip_handles_empty_and_null_input(spark, model, texts):
    assert (
        get_column_values(
            decode(encode(documents(spark, texts), model), model), "decoded"
        )
        == texts
    )
