"""Queries that apply each operator to the full stored corpus with its production settings.

Classifiers hold out a fold of the documents, chosen by the CRC-32 of the id, so that every result
can be evaluated against labels that the model has not seen.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, lower, lpad, sha2

from wattloom.llm import (
    decontamination,
    edit_classes,
    language_id,
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    repeats,
    simhash,
    toxicity,
)
from wattloom.llm.frames import text_bytes
from wattloom.sources.tables import read_table

#: Mixture weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of every document and check that it round-trips."""
    encoded = pieces.encode(_read_documents(spark, data_dir), pieces.PieceModel.load())
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(7, 2)
    model = language_model.fit(docs.where(~held_out), language_model.SubwordTokenizer())
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(0.5), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(0.7), "log_odds"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every twentieth embedding, except itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest(index, vectors.where(col("vec_id") % 20 == 0), k=20)


def edit_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a normalised character edit distance of at most 5%."""
    return edit_classes.cluster_near_duplicates(_read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture capped at three epochs per source."""
    docs = _read_documents(spark, data_dir)
    mixture = mixing.with_repetitions(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("repetitions")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repetitions"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 200-byte substrings that occur more than once."""
    deduplicated = repeats.with_kept_bytes(_read_documents(spark, data_dir))
    size = length(text_bytes("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(5, 0))
    model = language_id.fit(docs.where(~col("held_out")))
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram with the benchmark, with matched spans and items."""
    benchmark = decontamination.Benchmark(read_table(spark, data_dir, "benchmark"))
    return decontamination.with_overlap(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
