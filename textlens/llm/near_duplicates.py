"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

1. Identical texts are deduplicated into one *node*.
2. Nodes that share an LSH bucket are candidates. Each bucket is merged into the *candidate group*
   of its most central node, the *leader*, so a text that collides with the same neighbours in many
   bands is shuffled to them only once.
3. Each candidate group is split into *tiles* of bounded size that all include the leader. A task
   compares a tile's sketches, verifies likely matches and emits a spanning forest, not all pairs.
4. If a candidate group has several tiles, nodes outside the leader's component are then compared
   with all other nodes in the group, again in tiles. A dense cluster of any size therefore takes
   linear work, and every candidate pair is resolved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from textlens.llm.components import connected_components
from textlens.llm.corpus import (
    join_findings,
    document_key,
    select_keyed_texts,
    lookup_join,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.odd_sketches import MinHasher
from textlens.llm.tasks import map_groups, make_row_udf

TILE_DOCUMENTS = 1024
# Long documents occupy several slots in a tile, which bounds the tile's memory use.
_SHINGLES_PER_SLOT = 2000


def group_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. The similarity threshold is inclusive.
    ``kept`` is true when a row's id equals its ``component_id``.

    A null or blank text has no shingles and matches nothing. Null ids sort last, so
    ``component_id`` is null only if all ids in the group are null. Duplicate rows get identical
    results. Long texts are not truncated, empty input gives empty output, and existing columns with
    the output names are overwritten. ``tile_documents`` bounds per-task memory and does not affect
    the result.
    """
    groups = _group_texts(docs, hasher, id_col, text_col, tile_documents)
    findings = groups.select(
        "digest", "n_shingles", col("keeper.doc_id").alias("component_id")
    )
    doc_id = col(id_col)
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(doc_id)
    return join_findings(docs, findings, {"digest": _digest(text_col)}).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving the input schema.

    The row with the smallest id is kept, with ties broken by the smallest text digest. Each
    document without words forms its own group.
    """
    groups = _group_texts(docs, hasher, id_col, text_col, tile_documents)
    has_words = col("n_shingles") > 0
    representatives = groups.filter("digest = keeper.digest").select(
        when(has_words, col("doc_id")).alias("doc_id"), "digest"
    )
    join_key = {
        "doc_id": when(text_or_empty(text_col).rlike(r"\S"), col(id_col)),
        "digest": _digest(text_col),
    }
    return join_findings(
        deduplicate_by_key(docs, document_key(id_col, text_col)),
        representatives,
        join_key,
        "semi",
    )


def _digest(text_col: str) -> Column:
    return unhex(md5(text_or_empty(text_col)))


def _group_texts(
    docs: DataFrame, hasher: MinHasher, id_col: str, text_col: str, tile_documents: int
) -> DataFrame:
    """Cluster near duplicates and return one row per distinct text.

    Rows hold ``digest``, the minimum ``doc_id``, ``n_shingles`` and the group's representative
    (``keeper``).
    """
    texts = select_keyed_texts(
        docs, {"doc_id": col(id_col), "digest": _digest(text_col)}, text_col
    )
    texts = texts.withColumn("text", col("text").cast("binary"))
    nodes = checkpoint_and_release_shuffles(_build_nodes(texts, hasher))
    candidate_groups = checkpoint_and_release_shuffles(_build_candidate_groups(nodes))
    candidates = checkpoint_and_release_shuffles(
        _compute_sketches(
            texts, lookup_join(nodes, candidate_groups, ["node"], "semi"), hasher
        )
    )

    n_blocks = ceil(F.sum("places") / tile_documents).alias("n_blocks")
    block_counts = checkpoint_and_release_shuffles(
        candidate_groups.groupBy("leader").agg(n_blocks)
    )
    roots = connected_components(
        _find_similarity_edges(
            _build_leader_tiles(candidate_groups, block_counts), candidates, hasher
        )
    )
    multi_block_groups = block_counts.filter("n_blocks > 1")
    if multi_block_groups.count():
        tiles = _build_unmatched_tiles(
            lookup_join(candidate_groups, multi_block_groups, ["leader"], "semi"),
            roots,
            tile_documents,
        )
        roots = connected_components(
            roots.union(_find_similarity_edges(tiles, candidates, hasher))
        )

    members = _with_root(nodes.drop("buckets"), roots)
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "digest")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    return checkpoint_and_release_shuffles(
        lookup_join(members, representatives, ["root"]).drop("node", "root")
    )


def _build_nodes(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def compute_fingerprint(text: bytes) -> tuple:
        shingles = hasher.shingles(text)
        return len(shingles), hasher.bands(shingles)

    fingerprint = make_row_udf(
        compute_fingerprint, "n_shingles long, buckets array<long>"
    )("text")
    return (
        texts.select("doc_id", "digest", inline(array(fingerprint)))
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in the buckets it leads, including itself."""
    n_slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    entries = nodes.select("node", n_slots, explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    # In a group of edited copies, the original appears in more of the large buckets than any copy.
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = checkpoint_and_release_shuffles(
        lookup_join(entries, shared_buckets, ["bucket"]).withColumn(
            "centrality", centrality
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    return (
        lookup_join(members, leaders, ["bucket"])
        .select("leader", "node", "places")
        .distinct()
    )


def _compute_sketches(
    texts: DataFrame, nodes: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the ``text`` and ``sketch`` of each node in ``nodes``."""
    sketch_udf = make_row_udf(
        lambda text: hasher.sketch(hasher.shingles(text)), "binary"
    )
    node_texts = lookup_join(
        texts, nodes.select("doc_id", "digest", "node"), ["doc_id", "digest"]
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", "text", sketch_udf("text").alias("sketch")
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(nodes, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _build_leader_tiles(
    candidate_groups: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Hash-partition each candidate group into tiles and replicate its leader to every tile."""
    n_blocks = col("n_blocks")
    is_leader = col("node") == col("leader")
    all_blocks = sequence(lit(0), n_blocks - 1)
    blocks = when(is_leader, all_blocks).otherwise(array(_assign_block(n_blocks)))
    assignments = lookup_join(candidate_groups, block_counts, ["leader"]).withColumn(
        "block", explode(blocks)
    )
    return assignments.selectExpr(
        "leader", "block AS low", "block AS high", "block", "node", "node root"
    )


def _build_unmatched_tiles(
    candidate_groups: DataFrame, roots: DataFrame, tile_documents: int
) -> DataFrame:
    """Pair each block of unmatched nodes with every block in its candidate group.

    Unmatched nodes (``stray``) are outside the leader's component. Their blocks are numbered first.
    """
    members = _with_root(candidate_groups, roots)
    leader_roots = members.filter("node = leader").select(
        "leader", col("root").alias("home")
    )
    members = checkpoint_and_release_shuffles(
        lookup_join(members, leader_roots, ["leader"]).withColumn(
            "stray", expr("root != home")
        )
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("places"))) / tile_documents)

    is_unmatched = col("stray")
    n_unmatched = col("n_stray")
    n_matched = col("n_home")
    block_counts = members.groupBy("leader").agg(
        count_blocks(is_unmatched).alias("n_stray"),
        count_blocks(~is_unmatched).alias("n_home"),
    )
    block = when(is_unmatched, _assign_block(n_unmatched)).otherwise(
        n_unmatched + _assign_block(n_matched)
    )
    paired_blocks = sequence(
        lit(0), when(is_unmatched, n_unmatched + n_matched).otherwise(n_unmatched) - 1
    )
    return (
        lookup_join(members, block_counts.filter(n_unmatched > 0), ["leader"])
        .select(
            "leader",
            "node",
            "root",
            block.alias("block"),
            explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    # Diagonal tiles compare nodes within one block; off-diagonal tiles compare across two blocks.
    flagged_tiles = tiles.withColumns(
        {"asks": expr("block = low"), "answers": expr("block = high")}
    )
    return map_groups(
        lookup_join(flagged_tiles, candidates, ["node"]),
        ["leader", "low", "high"],
        ["root", "asks", "answers", "sketch", "text"],
        partial(_spanning_edges, hasher=hasher),
        "node long, root long",
    )


def _spanning_edges(
    tiles: Iterator[list[tuple]], hasher: MinHasher
) -> Iterator[tuple[int, int]]:
    for tile in tiles:
        roots, is_left, is_right, sketches, texts = zip(*tile)
        merged_roots = _merge_similar(roots, is_left, is_right, sketches, texts, hasher)
        yield from {(old, new) for old, new in zip(roots, merged_roots) if old != new}


def _merge_similar(
    roots: tuple,
    is_left: tuple,
    is_right: tuple,
    sketches: tuple,
    texts: tuple,
    hasher: MinHasher,
) -> list[int]:
    """Merge a tile's similar nodes and return their roots, skipping already connected pairs."""
    labels = np.array(roots)
    pending = np.array(is_right)
    bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(roots), -1)
    get_shingles = cache(lambda index: hasher.shingles(texts[index]))
    for i in np.flatnonzero(is_left).tolist():
        pending[i] = False
        candidates = np.flatnonzero(pending & (labels != labels[i]))
        if not len(candidates):
            continue
        estimates = hasher.estimates(bitmaps[i], bitmaps[candidates])
        passes_filter = estimates >= hasher.least_estimate
        for j in candidates[passes_filter][
            np.argsort(-estimates[passes_filter])
        ].tolist():
            if labels[i] != labels[j] and hasher.are_similar(
                get_shingles(i), get_shingles(j)
            ):
                min_root, max_root = sorted((labels[i], labels[j]))
                labels[labels == max_root] = min_root
    return labels.tolist()
