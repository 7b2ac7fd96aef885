"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from wattloom.sources.tables import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "ro", "vi", "pa", "li"),
    "bb": ("sch", "ung", "ber", "keit", "tz", "ä", "pf", "lich", "st", "ein"),
    "cc": ("жи", "до", "ра", "не", "ку", "ло", "сы", "ме", "ть", "по"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\x0b",
    "a",
    "12 34",
    "▁a ▁",
    "É é x",
    "😀 漢字",
    "\x00\x00",
)

#: Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "data",
    "key",
    "row",
    "node",
    "score",
    "size",
    "count",
    "label",
    "pool",
    "spans",
    "kept",
    "_computed",
    "_match",
    "_key",
    "_pool",
    "_row",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, lowercasing ASCII letters only."""
    return [
        word.encode().lower().decode() for word in re.findall("[^ \t-\r]+", text or "")
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return table(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = SCHEMA
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case and very long texts, nulls, a duplicate row and conflicting column names."""
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, generate_text(20, 15_000), "aa", "web"),
        (21, "x" * 3_000, "aa", "web"),
    ]
    rows += [
        (None, generate_text(1, 40), "aa", "web"),
        (22, generate_text(2, 40), None, None),
    ]
    rows += [(23, generate_text(3, 80, "bb"), "bb", "books")] * 2
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return table(spark, rows).withColumns(
        {**extra_columns, "tags": create_map(lit(1), lit(2))}
    )


def get_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def assert_rows_preserved(
    input_df: DataFrame, output_df: DataFrame, *ignored_columns: str
) -> None:
    """Assert that the rows are unchanged in all input columns except ``ignored_columns``."""
    columns = [f"`{name}`" for name in input_df.columns if name not in ignored_columns]
    actual, expected = (
        sorted(map(repr, df.select(*columns).collect())) for df in (output_df, input_df)
    )
    assert actual == expected


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return [find(node) for node in range(num_nodes)]
