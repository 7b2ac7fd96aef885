"""From raw documents to token ids that are ready for training.

Each stage processes the full output of the previous stage. Its result is written to shared storage
and read back, so losing an executor only recomputes tasks of the current stage. Null and empty
texts are dropped in the first stage; empty input produces empty output; columns outside the
``documents`` schema pass through until encoding. No stage truncates long texts.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattloom.jobs.study import fingerprint, run_stage
from wattloom.llm import language_id, mixing, pieces, repeats, simhash
from wattloom.llm.queries import SOURCE_WEIGHTS
from wattloom.session import build_session
from wattloom.sources.exports import list_files
from wattloom.sources.files import make_unique_path
from wattloom.sources.tables import (
    read_table,
    save_table,
    create_small_dataframe,
    table_path,
)
from wattloom.sources.workspace import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped, as are all texts if no row has a language
    label. All n-grams are used, even for very long texts. Duplicate rows are kept or dropped together.
    """
    return language_id.drop_rejected(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping a single copy of the row with the smallest id.

    All shingles are used, even for very long texts. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, dropping documents that become empty.

    ``n_chars`` is set to the remaining length. Texts that were already null or empty are kept,
    very long texts are searched in full, and a duplicate row counts as a repeat of its entire text.
    """
    deduplicated = repeats.remove_repeats(docs, min_bytes=200)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, for at most three epochs.

    Long texts are never split. Null is treated as its own source, and a null text has zero words.
    """
    return mixing.mix_corpus(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled piece ids and flag whether they decode losslessly.

    Very long texts are encoded in full, and duplicate rows get the same ids.
    """
    encoded = pieces.encode(docs, pieces.PieceModel.load())
    return encoded.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``, and return the encoded corpus."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output table in ``output_dir``.

    A rerun resumes at the first incomplete stage, or restarts if the ``documents`` files have
    changed. Existing tables are never overwritten. Returns one row per ``stage`` with its
    ``row_count``, whether it was ``resumed``, and the ``path`` of its table.
    """

    def write_stage_output(stage: Callable, docs: DataFrame, stage_dir: str) -> dict:
        path = make_unique_path(stage_dir, "rows")
        return {
            "path": path,
            "rows": save_table(stage(spark, docs, sf_dir), path).count(),
        }

    path, report = table_path(sf_dir, "documents"), []
    input_version = fingerprint(list_files(spark, path))
    for name, stage in STAGES:
        stage_fn = partial(write_stage_output, stage, spark.read.parquet(path))
        result = run_stage(spark, output_dir, name, input_version, stage_fn)
        path, input_version = result.outcome["path"], result.run_id
        report.append((name, result.outcome["rows"], result.resumed, path))
    return create_small_dataframe(
        spark, report, "stage string, row_count long, resumed boolean, path string"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the stages' tables are kept")
    args = parser.parse_args()
    run_resumable(build_session(), args.data_dir, args.output_dir).show(truncate=False)


if __name__ == "__main__":
    main()
