"""Test corpus queries on sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd

from tests.comparison import assert_matches_sql
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_repeats import reference_deduplicated_bytes
from tests.llm.test_simhash import fingerprint, brute_force_hamming_clusters
from wattloom.llm import queries, queries_sql


def stored(data_dir: str, table_name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def in_fold(ids: pd.Series, num_folds: int, fold: int) -> pd.Series:
    return ids.map(lambda key: zlib.crc32(str(key).encode()) % num_folds == fold)


def held_out(
    result_df, data_dir: str, labels_table: str, num_folds: int, fold: int
) -> pd.DataFrame:
    scored = result_df.toPandas()
    assert sorted(scored.doc_id) == list(stored(data_dir, "documents").doc_id)
    assert scored.held_out.equals(in_fold(scored.doc_id, num_folds, fold))
    assert scored.score.between(0, 1).all()
    return scored[scored.held_out].merge(stored(data_dir, labels_table))


def test_sampled_pieces(spark, tiny_dir):
    assert queries.sampled_pieces(spark, tiny_dir).where("lossless").count() == 200


def test_language_model_scores(spark, tiny_dir, tmp_path):
    docs = stored(tiny_dir, "documents")
    docs.to_parquet(tmp_path / "documents.parquet")
    folds = docs[["doc_id"]].assign(held_out=in_fold(docs.doc_id, 7, 2))
    folds.to_parquet(tmp_path / "folds.parquet")
    result = queries.language_model_scores(spark, tiny_dir).drop("score", "n_subwords")
    assert_matches_sql(result, queries_sql.UNIGRAM_BASELINE_SQL, str(tmp_path))


def test_source_mixture(spark, tiny_dir):
    result = queries.source_mixture(spark, tiny_dir)
    targets = result.drop("taken", "repetitions")
    assert_matches_sql(targets, queries_sql.SOURCE_TARGETS_SQL, tiny_dir)
    by_source = result.toPandas().merge(stored(tiny_dir, "documents")).groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert by_source.repetitions.max().max() <= 3


def test_simhash_groups(spark, tiny_dir):
    docs = stored(tiny_dir, "documents")
    result = queries.simhash_groups(spark, tiny_dir).orderBy("doc_id").toPandas()
    expected = [fingerprint(text) for text in docs.text]
    assert list(result.fingerprint) == [f"{value:016x}" for value in expected]
    assert list(result.component_id) == list(
        docs.doc_id[brute_force_hamming_clusters(expected, 2)]
    )


def test_repeated_passages(spark, tiny_dir):
    expected = reference_deduplicated_bytes(
        list(stored(tiny_dir, "documents").text), 200
    )
    result = queries.repeated_passages(spark, tiny_dir).orderBy("doc_id").toPandas()
    assert list(result.kept_sha256) == [
        hashlib.sha256(text).hexdigest() for text in expected
    ]
    assert list(result.n_bytes - result.n_removed) == list(map(len, expected))
    assert (result.n_spans > 0).equals(result.n_removed > 0)


def test_benchmark_overlap(spark, sample_dir):
    items = stored(sample_dir, "benchmark").itertuples(index=False)
    expected = reference_overlap(stored(sample_dir, "documents").text, items)
    result = queries.benchmark_overlap(spark, sample_dir).orderBy("doc_id").collect()
    assert any(row.contaminated for row in result)
    for row, (size, matches, keys) in zip(result, expected, strict=True):
        keys_digest = hashlib.sha256(",".join(keys).encode()).hexdigest()
        assert row[1:6] == (size, len(matches), len(keys), keys_digest, bool(matches))


def test_document_languages(spark, sample_dir):
    holdout = held_out(
        queries.document_languages(spark, sample_dir), sample_dir, "documents", 5, 0
    )
    assert (
        (holdout.lang_pred == holdout.lang).mean()
        > 0.98
        > 0.02
        > holdout.rejected.mean()
    )


def test_toxicity_scores(spark, sample_dir):
    holdout = held_out(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels", 5, 0
    )
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.03


def test_quality_scores(spark, sample_dir):
    holdout = held_out(
        queries.quality_scores(spark, sample_dir), sample_dir, "labels", 4, 2
    )
    assert (holdout.predicted == holdout.quality).mean() > 0.95


def test_nearest_neighbours(spark, sample_dir):
    vectors = stored(sample_dir, "embeddings").set_index("vec_id").embedding
    matrix = np.stack(vectors).astype(float)
    result = (
        queries.nearest_neighbours(spark, sample_dir).toPandas().sort_values("rank")
    )
    assert set(result.query_id) == {
        vec_id for vec_id in vectors.index if vec_id % 20 == 0
    }
    recalls = []
    for query_id, neighbours in result.groupby("query_id"):
        dot_products = pd.Series(matrix @ vectors[query_id], vectors.index).drop(
            query_id
        )
        assert (
            list(neighbours["rank"]) == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        assert np.allclose(
            neighbours.score, dot_products[neighbours.vec_id], rtol=1e-12
        )
        recalls.append(neighbours.vec_id.isin(dot_products.nlargest(20).index).mean())
    assert np.mean(recalls) >= 0.9
