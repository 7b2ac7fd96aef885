"""Cluster near-duplicate texts by edit distance, using LSH banding of their edit embeddings.

On long texts, edits make two walks diverge permanently. The walks of
:mod:`wattloom.llm.edit_embedding` therefore restart on short, content-defined *segments*.
Near-duplicates share most of their segments, and one matching band of one segment is enough to put
them in the same *bucket*.

Texts that only share a passage also collide. Three optimisations limit that cost:

- Each text is first compared with the most similar of its buckets' representatives (their lowest
  node IDs), which connects a large group of near-duplicates in one pass. Only members outside a
  bucket's largest cluster are then compared with the others.
- In an oversized bucket, that second pass is limited to members that resemble the representative
  or consist mostly of common segments. They are compared in blocks
  (:mod:`wattloom.llm.edit_crowds`). Other texts are matched through their distinctive segments.
- Length and substring sketch filters reject most false positives before any text is fetched.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import is_run_start
from wattloom.llm.components import connected_components
from wattloom.llm.edit_crowds import crowd_links, group_oversized_buckets
from wattloom.llm.edit_distance import BatchEditComparator
from wattloom.llm.edit_embedding import EmbeddingSettings, decoded, samples
from wattloom.llm.edit_sketch import (
    EditTolerance,
    sketch_similarity,
    sketches_to_matrix,
    substring_hashes,
)
from wattloom.llm.frames import digest, text_bytes, with_computed_columns
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialise_to_scratch

_ANCHOR_CHARS = 4
# Segment walks and pair verification are vectorised, so a block should hold many rows.
_BLOCK_BYTES = 2**22
_CROWDED_ABOVE = 16
_MOSTLY_COMMON = 2 / 3
# Sample one in N nodes to detect skew. A bucket of 50,000 is almost certain to be flagged as hot.
_NODES_PER_SCOUT, _HOT_SCOUTS = 1_024, 8
_DESCRIPTION = "length int, sketch binary, segments int, buckets array<long>"


@dataclass(frozen=True)
class BandingSettings:
    """LSH settings: segment length (``segment_chars``) and minimum walks per text (``least_walks``)."""

    embedding: EmbeddingSettings = EmbeddingSettings(samples=2, band=2, run=16)
    segment_chars: int = 96
    least_walks: int = 64

    def segments(self, text: str) -> list[str]:
        """Return distinct segments covering the text: one at each end, and one starting at each
        position with the minimum hash in a segment-length sliding window (winnowing).
        """
        size = self.segment_chars
        hashes = substring_hashes(text, _ANCHOR_CHARS)
        minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while window_size < size:
            step = min(window_size, size - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        anchors = minima[is_run_start(minima)].astype(np.uint32).tolist()
        last_start = max(len(text) - size, 0)
        return sorted(
            {
                text[start : start + size]
                for start in (0, *anchors, last_start)
                if start <= last_start
            }
        )

    def buckets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's band keys, one row per segment. Extra walks only append keys."""
        segments, keys, num_walks = [*map(self.segments, texts)], [[] for _ in texts], 0
        while rows := [
            i
            for i, text_segments in enumerate(segments)
            if num_walks * len(text_segments) < self.least_walks
        ]:
            settings = replace(
                self.embedding,
                walks=max(num_walks, 1),
                seed=self.embedding.seed + num_walks,
            )
            sample_hashes = samples(
                [segment for row in rows for segment in segments[row]], settings
            )
            bands = (
                sample_hashes.reshape(len(sample_hashes), -1, settings.band)
                .sum(axis=2)
                .view(np.int64)
            )
            ends = np.cumsum([len(segments[row]) for row in rows])
            for row, text_bands in zip(rows, np.split(bands, ends)):
                keys[row].append(text_bands)
            num_walks += settings.walks
        return [*map(np.hstack, keys)]


def cluster_near_duplicates(
    docs: DataFrame,
    max_edit_ratio: float = 0.05,
    banding: BandingSettings = BandingSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key as ``doc_id`` and the smallest key in its cluster as ``class_id``.

    Clusters are the connected components of the candidate pairs that pass
    :func:`is_within_edit_distance`. Candidate generation is randomised; recall is higher for
    longer texts and fewer edits.

    Null texts are treated as empty, exact duplicates share a cluster, and duplicate rows are kept.
    Long texts are not truncated; verifying a pair is quadratic in its edit distance. Empty input
    produces empty output.
    """
    tolerance = EditTolerance(max_edit_ratio)

    def compute_features(data: pa.Array) -> tuple:
        texts = decoded(data)
        keys = banding.buckets(texts)
        sketches = [*map(tolerance.sketch, texts)]
        return [*map(len, texts)], sketches, [*map(len, keys)], [*map(np.ravel, keys)]

    rows = docs.select(column(key).alias("doc_id"), text_bytes(text).alias("data"))
    rows = rows.withColumn("digest", digest("data"))
    features = with_computed_columns(
        rows, compute_features, [col("data")], _DESCRIPTION, _BLOCK_BYTES
    )
    features = materialise_to_scratch(
        features.drop("data").withColumn("node", monotonically_increasing_id())
    )
    min_ids = F.min("node").alias("node"), F.min("doc_id").alias("doc_id")
    by_digest = features.groupBy("digest", "length", "sketch")
    nodes = materialise_to_scratch(
        by_digest.agg(*min_ids, (count("*") > 1).alias("copied"))
    )
    members = materialise_to_scratch(
        _find_candidate_buckets(features.join(nodes, "node", "semi"))
    )

    roots = connected_components(_find_duplicate_edges(members, nodes, rows, tolerance))
    clustered = materialise_to_scratch(_with_root(nodes.drop("sketch"), roots))
    cluster_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    assignments = lookup(clustered, cluster_ids, ["root"], large=True).select(
        "digest", "class_id"
    )
    return lookup(features.select("digest", "doc_id"), assignments, ["digest"]).drop(
        "digest"
    )


def _find_duplicate_edges(
    members: DataFrame, nodes: DataFrame, rows: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Find edges to each text's most similar bucket representative, then between the clusters."""
    representative_pairs = materialise_to_scratch(_plausible(members, nodes, tolerance))
    most_similar = max_by("other", struct("likeness", "other")).alias("other")
    best_pairs = representative_pairs.where("fits").groupBy("node").agg(most_similar)
    edges = materialise_to_scratch(
        _verify_pairs(
            best_pairs,
            _get_node_texts(_explode_endpoints(best_pairs), nodes, rows),
            tolerance,
        )
    )

    roots = connected_components(edges)
    eligible_members = _filter_oversized_bucket_members(
        members.where(_is_oversized_bucket()), representative_pairs
    )
    bucket_groups = materialise_to_scratch(
        group_oversized_buckets(
            materialise_to_scratch(_with_root(eligible_members, roots))
        )
    )
    pairs = _find_cross_cluster_pairs(members.where(~_is_oversized_bucket()), roots)
    unchecked_pairs = pairs.join(best_pairs, ["node", "other"], "anti")
    pairs = materialise_to_scratch(
        _plausible(unchecked_pairs, nodes, tolerance).where("fits")
    )
    texts = _get_node_texts(
        _explode_endpoints(pairs).union(bucket_groups.select("node")), nodes, rows
    )
    cross_cluster_edges = _verify_pairs(pairs, texts, tolerance).union(
        crowd_links(bucket_groups, texts, tolerance)
    )
    return edges.union(cross_cluster_edges)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` per multi-entry ``bucket``, with its ``size`` and lowest node, ``other``.

    Most entries are shuffled once for a window function. Entries of hot buckets skip that shuffle
    and get their statistics from an aggregate. Sampling only decides which path a bucket takes.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "node",
            "segments",
            "size(buckets) div segments AS width",
            "posexplode(buckets)",
        ).selectExpr("node", "segments", "pos div width AS segment", "col AS bucket")

    sampled_entries = explode_buckets(
        nodes.where(pmod(xxhash64("node"), lit(_NODES_PER_SCOUT)) == 0)
    )
    hot_buckets = (
        sampled_entries.groupBy("bucket").count().where(col("count") >= _HOT_SCOUTS)
    )
    entries = lookup(explode_buckets(nodes), hot_buckets, ["bucket"], "left")
    hot_entries, regular_entries = (
        entries.where(predicate("count")).drop("count")
        for predicate in (isnotnull, isnull)
    )

    agg_exprs = {"other": F.min("node"), "size": count("*")}
    hot_stats = hot_entries.groupBy("bucket").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    bucket_window = Window.partitionBy("bucket")
    regular_entries = regular_entries.withColumns(
        {name: expr.over(bucket_window) for name, expr in agg_exprs.items()}
    )
    return regular_entries.where("size > 1").unionByName(
        lookup(hot_entries, hot_stats, ["bucket"])
    )


def _is_oversized_bucket() -> Column:
    return col("size") > _CROWDED_ABOVE


def _filter_oversized_bucket_members(
    members: DataFrame, representative_pairs: DataFrame
) -> DataFrame:
    """Keep representatives, members similar to them, and members with mostly common segments."""
    common_ratios = members.groupBy("node").agg(
        (count_distinct("segment") / F.max("segments")).alias("common")
    )
    mostly_common = members.join(
        common_ratios.where(col("common") > _MOSTLY_COMMON), "node", "semi"
    )
    similar_members = members.join(representative_pairs, ["node", "other"], "semi")
    eligible_members = (
        members.where("node = other")
        .unionByName(mostly_common)
        .unionByName(similar_members)
    )
    return eligible_members.select("node", "bucket").distinct()


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_cross_cluster_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket but not a cluster. Buckets must not be oversized.

    A shared passage produces many buckets with the same members, so these are deduplicated first.
    """
    buckets = members.groupBy("bucket").agg(
        sort_array(collect_set("node")).alias("nodes")
    )
    exploded = buckets.select("nodes").distinct().withColumn("node", explode("nodes"))
    pairs = _with_root(exploded, roots).selectExpr(
        "node AS other", "root AS other_root", "explode(nodes) AS node"
    )
    return _with_root(pairs.where("node > other").distinct(), roots).where(
        "root != other_root"
    )


def _join_pair_endpoints(
    pairs: DataFrame, node_attrs: DataFrame, large: bool = False
) -> DataFrame:
    """Join ``node_attrs`` to both endpoints of each pair, as ``of_node`` and ``of_other``."""
    value_cols = [name for name in node_attrs.columns if name != "node"]
    for endpoint in ("node", "other"):
        joined = lookup(
            pairs,
            node_attrs.withColumnRenamed("node", endpoint),
            [endpoint],
            "left",
            large=large,
        )
        pairs = joined.withColumn(f"of_{endpoint}", struct(*value_cols)).drop(
            *value_cols
        )
    return pairs


def _plausible(
    pairs: DataFrame, nodes: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the distinct (node, other) pairs whose sketch similarity (``likeness``) is high enough.

    ``fits`` marks pairs that also pass the length filter. The rest still indicate similar texts.
    """

    def compare_sketches(left: pa.Array, right: pa.Array) -> tuple:
        return (sketch_similarity(sketches_to_matrix(left), sketches_to_matrix(right)),)

    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    distinct_pairs = materialise_to_scratch(
        pairs.where("node != other").select(*endpoints).distinct()
    )
    pair_features = _join_pair_endpoints(
        distinct_pairs, nodes.select("node", "length", "sketch")
    )
    lengths = col("of_node.length"), col("of_other.length")
    passes_length_filter = (
        F.abs(lengths[0] - lengths[1]) <= greatest(*lengths) * tolerance.share
    )
    sketches = [col("of_node.sketch"), col("of_other.sketch")]
    return (
        with_computed_columns(
            pair_features, compare_sketches, sketches, "likeness double"
        )
        .where(col("likeness") >= tolerance.least_likeness)
        .select("node", "other", "likeness", passes_length_filter.alias("fits"))
    )


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "other")).alias("node"))


def _get_node_texts(
    node_ids: DataFrame, nodes: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the given nodes with their ``data``. Only duplicates are shuffled, to deduplicate."""
    selected_nodes = nodes.join(node_ids, "node", "semi").drop("doc_id")
    texts = materialise_to_scratch(
        lookup(rows.drop("doc_id"), selected_nodes, ["digest"]).drop("digest")
    )
    return (
        texts.where("NOT copied")
        .union(materialise_to_scratch(texts.where("copied").distinct()))
        .drop("copied")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the pairs whose texts are within the edit distance tolerance."""

    def verify(left: pa.Array, right: pa.Array) -> tuple:
        comparator = BatchEditComparator(
            decoded(left) + decoded(right), tolerance.share
        )
        return (comparator.near(*np.arange(2 * len(left)).reshape(2, -1)),)

    pair_texts = _join_pair_endpoints(pairs, texts.select("node", "data"), large=True)
    inputs = [col("of_node.data"), col("of_other.data")]
    checked = with_computed_columns(
        pair_texts, verify, inputs, "near boolean", _BLOCK_BYTES
    )
    return checked.where("near").select("node", "other")
