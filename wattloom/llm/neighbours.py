"""Approximate nearest neighbour search by inner product over a sharded, pruned graph.

Distinct vectors are hash-partitioned into shards of bounded size, so clusters and duplicates cause
no skew. Each task builds one shard's graph (:mod:`wattloom.llm.graph`). Queries run against every
shard in bounded blocks, and the candidates are rescored in double precision.

Rows are ignored if their id or vector is null, or the vector is empty, zero, or has a null or
non-finite component. Shorter vectors are zero-padded, and rows are deduplicated. Only the id and
vector columns are read, and empty input gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from wattloom.llm.frames import ddl_to_arrow_schema, digest
from wattloom.llm.graph import GraphSettings, build_graph, search, tune_beam_width
from wattloom.sources.workspace import materialise_to_scratch

# Number of vector components and candidate nodes per query block. The index is replicated for each
# block, so blocks should be as large as a task can hold.
_BLOCK_VALUES = 2**22
_CANDIDATE_SCHEMA = "query_id long, point binary, score double"

#: Takes a shard's vectors and edges, the queries and ``n``; returns ``n`` nodes for each query.
_SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """``nodes`` has one row per distinct vector (a *point*); ``members`` maps ids to points."""

    nodes: DataFrame
    members: DataFrame
    shards: int
    settings: GraphSettings


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 8_192,
    key: str = "vec_id",
    vector: str = "embedding",
) -> GraphIndex:
    """Index all valid rows in shards of up to roughly ``shard_rows`` distinct vectors."""

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("point")
        edges = build_graph(_to_padded_matrix(shard["vector"], 0.0), settings)
        adjacency = RaggedArray(
            edges[edges >= 0], sizes_to_bounds((edges >= 0).sum(axis=1))
        ).to_lists()
        return shard.append_column("edges", adjacency)

    valid_df = _filter_valid_vectors(vectors, key, vector).withColumn(
        "point", digest(col("vector").cast("string"))
    )
    members = materialise_to_scratch(valid_df.select("point", "id").distinct())
    n_shards = members.select("point").distinct().count() // shard_rows + 1
    points = valid_df.select("point", "vector").distinct()
    sharded_df = points.withColumn(
        "shard", pmod(xxhash64("point"), lit(n_shards)).cast("int")
    )
    schema = "point binary, vector array<double>, shard int, edges array<int>"
    nodes = materialise_to_scratch(
        sharded_df.groupBy("shard").applyInArrow(build_shard, schema)
    )
    return GraphIndex(nodes, members, n_shards, settings)


def nearest(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The row with the query's own id is excluded. Ties are broken by ascending id. Query rows that
    share an id form one query, which takes the maximum score over its vectors. Beam width is tuned
    per shard on measured recall, so harder data increases runtime instead of reducing recall.
    """
    settings = index.settings

    def beam_search(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray, n: int
    ) -> np.ndarray:
        return search(
            vectors, edges, query_vectors, tune_beam_width(vectors, edges, n, settings)
        )

    return _search_shards_top_k(
        index, _filter_valid_vectors(queries, key, vector), k, beam_search
    )


def exact_nearest(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run a brute-force version of :func:`nearest` to get the ground truth for :func:`recall`."""

    def scan(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray, n: int
    ) -> np.ndarray:
        return np.vstack(
            [np.argsort(-(vectors @ query))[: 2 * n] for query in query_vectors]
        )

    return _search_shards_top_k(
        index, _filter_valid_vectors(queries, key, vector), k, scan
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are no true neighbours."""
    hits_df = approx_df.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return typed_df.where(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _search_shards_top_k(
    index: GraphIndex, queries: DataFrame, k: int, search_fn: _SearchFn
) -> DataFrame:
    empty_result = ddl_to_arrow_schema(_CANDIDATE_SCHEMA).empty_table()

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return empty_result
        shard = shard.sort_by("point")
        vectors = _to_padded_matrix(shard["vector"], 0.0)
        query_vectors = _to_padded_matrix(block["vector"], 0.0, vectors.shape[1])[
            :, : vectors.shape[1]
        ]
        # Fetch k + 1 nodes, since one may contain only the query's own row.
        nodes = search_fn(
            vectors, _to_padded_matrix(shard["edges"], -1), query_vectors, k + 1
        )
        scores = np.column_stack(
            [(vectors[ids] * query_vectors).sum(axis=1) for ids in nodes.T]
        )
        scores[nodes < 0] = -np.inf
        threshold = np.sort(scores, axis=1)[:, -min(k + 1, nodes.shape[1]), None]
        rows, cols = np.nonzero((nodes >= 0) & (scores >= threshold))
        matches = block["id"].take(rows), shard["point"].take(nodes[rows, cols])
        return pa.table([*matches, scores[rows, cols]], empty_result.schema)

    queries = materialise_to_scratch(queries.distinct())
    total_values = F.sum(size("vector") + max(index.settings.search_beam, 2 * (k + 1)))
    n_blocks = (queries.agg(total_values).first()[0] or 0) // _BLOCK_VALUES + 1
    block_id = pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")
    all_shard_ids, all_block_ids = (
        explode(sequence(lit(0), lit(n - 1))) for n in (index.shards, n_blocks)
    )
    shards = index.nodes.withColumn("block", all_block_ids).groupBy("shard", "block")
    shard_queries = queries.withColumn("block", block_id).withColumn(
        "shard", all_shard_ids
    )
    candidates_df = shards.cogroup(
        shard_queries.groupBy("shard", "block")
    ).applyInArrow(search_shard, _CANDIDATE_SCHEMA)

    # Spark applies these window limits in each task before the shuffle, so duplicate vectors do
    # not cause skew.
    member_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    top_members = index.members.withColumn("copy", member_rank).where(
        col("copy") <= k + 1
    )
    by_score = Window.partitionBy("query_id").orderBy(desc("score"))
    top_points = candidates_df.withColumn("place", F.rank().over(by_score)).where(
        col("place") <= k + 1
    )
    neighbours_df = top_points.join(top_members, "point").where(
        col("id") != col("query_id")
    )
    pairs_df = neighbours_df.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(by_score.orderBy(desc("score"), "id"))
    ranked_df = pairs_df.select(
        "query_id", rank.alias("rank"), col("id").alias("vec_id"), "score"
    )
    return ranked_df.where(col("rank") <= k)


def _to_padded_matrix(
    lists: pa.ChunkedArray, fill_value: float, min_width: int = 1
) -> np.ndarray:
    rows = RaggedArray.of_lists(lists.combine_chunks())
    matrix = np.full(
        (len(rows), max(rows.sizes.max(), min_width)), fill_value, rows.values.dtype
    )
    matrix[rows.owners(), concat_ranges(0, rows.sizes)] = rows.values
    return matrix
