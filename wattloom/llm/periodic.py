"""Detect and collapse periodic runs of words, such as generation loops or scraped boilerplate.

Runs never span texts, so detection is map-side and needs no shuffle. Arrow dictionary-encodes the
words in a block of texts, :mod:`wattloom.llm.squares` finds the runs in the word ids, and the
repetitions are removed from all texts in the block at once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds
from wattloom.llm.frames import text_bytes, with_computed_columns
from wattloom.llm.squares import find_runs
from wattloom.llm.words import Words
from wattloom.operators.joins import make_unique_column_name

_SCHEMA = (
    "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed binary"
)


def with_runs(docs: DataFrame, min_words: int = 12, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs``, the ``collapsed`` text and the removed word count ``n_dropped``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words that
    repeats with a minimal ``period`` and covers at least two periods and ``min_words`` words. Runs
    may overlap or nest, and are sorted by ``start`` (a zero-based word index), then by period.
    Collapsing drops every word that falls after the first period of any run containing it, and
    joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to an empty string. There is no limit on text or
    period length. Identical texts give identical results, and empty input gives an empty result.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    runs_df = with_computed_columns(
        docs, partial(_find_and_collapse, min_words), [text_bytes(text)], _SCHEMA
    )
    return runs_df.withColumn("collapsed", col("collapsed").cast("string"))


def collapse_runs(
    docs: DataFrame, min_words: int = 12, text: str = "text"
) -> DataFrame:
    """Replace each text that has a run with its collapsed form, leaving other values unchanged."""
    packed_df = docs.select(struct("*").alias("row"), column(text).alias("text"))
    output_text = when(col("n_dropped") > 0, col("collapsed")).otherwise(col("text"))
    temp_col = make_unique_column_name(docs, "_collapsed")
    collapsed_df = with_runs(packed_df, min_words).select(
        "row.*", output_text.alias(temp_col)
    )
    return collapsed_df.withColumn(text, col(temp_col)).drop(temp_col)


def _find_and_collapse(min_words: int, texts: pa.Array) -> tuple:
    word_ids, dictionary = Words.as_written(RaggedArray.of_bytes(texts)).numbered()
    keep_mask = np.ones(len(word_ids.values), bool)
    runs = []
    for text_start, text_end in zip(word_ids.bounds, word_ids.bounds[1:]):
        text_runs = find_runs(word_ids.values[text_start:text_end], min_words)
        runs.append(sorted(text_runs, key=lambda run: (run.start, run.period)))
        for start, length, period in runs[-1]:
            keep_mask[text_start + start + period : text_start + start + length] = False

    remaining = RaggedArray(
        dictionary.take(word_ids.values[keep_mask]),
        sizes_to_bounds(keep_mask)[word_ids.bounds],
    )
    collapsed = pc.binary_join(remaining.to_lists(), pa.scalar(b" ", dictionary.type))
    return word_ids.sizes, word_ids.sizes - remaining.sizes, runs, collapsed
