"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Count repeated shingles to sort every shingle set by ascending frequency.
2. Index an adaptive prefix of each document's set. Identical sets are indexed only once.
3. Assign each document with enough shared prefix shingles to candidate groups (`circle`), keyed by
   the smallest node containing each shingle. Every similar pair shares at least one group, and a
   cluster of near duplicates produces only a few groups.
4. Split candidate groups into bounded-size blocks. Compare each block internally and against the
   group's pivot (its most representative member), which resolves most near duplicates in linear
   time. Only unresolved members are then compared across blocks.
5. Apply a prefix filter before each comparison, so only the texts that pass are shuffled and
   verified. Tasks emit spanning trees rather than pairs; these are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    sort_array,
    struct,
)

from entrymill.llm.batches import (
    to_list_array,
    map_arrow_batches,
    sizes_to_offsets,
    split_batches,
    iter_partial_counts,
)
from entrymill.llm.components import connected_components
from entrymill.llm.corpus import ROW_KEY, filter_documents, select_texts
from entrymill.llm.prefixes import (
    LEVEL_SHIFT,
    Prefix,
    ShingleSet,
    count_similar_sets,
    frequency_levels,
    have_candidates,
    link_sets,
    shingle_sets,
)
from entrymill.llm.staging import (
    StageFn,
    StagedTable,
    join_staged,
    most_frequent,
    staging_area,
)
from entrymill.llm.tiles import (
    ASSIGNMENT_COLUMNS,
    map_tiles,
    seats_across_blocks,
    assign_all_pairs_tiles,
    assign_pivot_tiles,
)
from entrymill.llm.words import split_by_offsets, tokenize_whitespace
from entrymill.operators.skew import skew_aware_join
from entrymill.storage import checkpoint_dataframe

# Maximum number of shingles ranked by frequency. The ordering affects join cost, not the result.
MAX_RANKED_SHINGLES = 2**20

# When sizing blocks, a document takes one extra slot per this many shingles.
_SHINGLES_PER_PLACE = 1000

Shingler = Callable[[pa.Array], list[ShingleSet]]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into components connected by a Jaccard similarity of at least `threshold`.

    Each document is represented by the hashes of its distinct `shingle_words`-word shingles, after
    whitespace tokenization and ASCII lowercasing; a shorter text forms a single shingle. Returns
    `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `component_size`, `kept`
    (true for exactly one row per component, which has that id) and `row_key`.

    `count_links` adds `n_links`, the exact number of other rows similar to each row. Pairs are not
    materialized and identical sets are compared once, but every other link is verified, so runtime
    is quadratic in the number of distinct texts in a component.

    Null, empty and blank texts have no shingles and match nothing; long texts are not truncated.
    Duplicate rows are linked like any other duplicates, and null ids sort last. Other columns are
    ignored, and empty input gives empty output. `block_size` limits the number of documents a task
    holds in memory and does not affect the result.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    if not 0 < threshold_ratio <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_texts(docs)
    with staging_area(docs.sparkSession) as stage:
        shingler = _build_shingler(texts, shingle_words, threshold_ratio, stage)
        nodes = _index_documents(texts, shingler, stage)
        duplicates = _find_identical_sets(nodes, stage)
        candidate_nodes = stage(
            _find_candidate_nodes(
                join_staged(nodes, duplicates, ["node"], "anti"), stage
            )
        ).rows
        members = _build_candidate_groups(candidate_nodes, block_size, stage)

        def load_candidates(assignments: DataFrame) -> DataFrame:
            filtered = stage(
                _apply_prefix_filter(assignments, candidate_nodes, threshold_ratio)
            ).rows
            return filtered.join(
                _fetch_node_texts(filtered, candidate_nodes, texts, stage), "node"
            )

        def find_links(assignments: DataFrame) -> DataFrame:
            return stage(
                _verify_candidates(
                    load_candidates(assignments), shingler, threshold_ratio
                )
            ).rows

        links = find_links(assign_pivot_tiles(members))
        multi_block_members = members.where("n_blocks > 1")
        if not multi_block_members.isEmpty():
            links = links.unionAll(
                find_links(
                    seats_across_blocks(multi_block_members, links, block_size, stage)
                )
            )
        roots = connected_components(
            links.drop("circle").unionAll(duplicates.rows), stage
        )
        report = _build_component_report(nodes, roots, stage)
        if count_links:
            duplicate_counts = stage(
                duplicates.rows.groupBy("root").agg(count("*").alias("n_twins"))
            )
            assignments = load_candidates(assign_all_pairs_tiles(members))
            link_counts = _count_links(
                assignments,
                candidate_nodes,
                duplicate_counts,
                shingler,
                threshold_ratio,
            )
            report = _with_link_counts(report, duplicates, stage(link_counts))
        return checkpoint_dataframe(report.drop("node"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, threshold), col("kept")
    )


def _build_shingler(
    texts: DataFrame, n_words: int, threshold: Fraction, stage: StageFn
) -> Shingler:
    """Build a shingler with a global frequency order. Tasks emit only locally repeated shingles, a tiny fraction."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngrams = (
            tokenize_whitespace(batch["text"]).ngrams(n_words)[0]
            for batch in split_batches(batches)
        )
        for shingles, counts in iter_partial_counts(ngrams):
            repeated = {
                "shingle": shingles[counts > 1].view(np.int64),
                "count": counts[counts > 1],
            }
            yield pa.record_batch(repeated)

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle BIGINT, count BIGINT"
    )
    counts = stage(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    ).rows
    ranked = most_frequent(counts, MAX_RANKED_SHINGLES).toArrow()
    broadcast_order = texts.sparkSession.sparkContext.broadcast(
        (
            pd.Index(ranked["shingle"].to_numpy()),
            frequency_levels(ranked["count"].to_numpy()),
        )
    )
    return lambda column: shingle_sets(
        column, n_words, threshold, *broadcast_order.value
    )


def _index_documents(texts: DataFrame, shingler: Shingler, stage: StageFn) -> DataFrame:
    """Compute each document's prefix, shingle set digest and unique `node` id.

    The id's high bits encode the fraction of shingles not seen elsewhere, so the smallest id in a
    near-duplicate cluster belongs to the document with the fewest unique edits.
    """

    def index_batch(batch: pa.RecordBatch) -> list:
        sets = shingler(batch["text"])
        prefixes = [s.keys[: s.prefix_size] for s in sets]
        sizes = np.array([len(s.keys) for s in sets])
        novel_counts = np.array(
            [s.keys.searchsorted(np.uint64(1 << LEVEL_SHIFT)) for s in sets]
        )
        return [
            sizes,
            255 * novel_counts // np.maximum(sizes, 1),
            [xxhash.xxh3_128_digest(s.keys) for s in sets],
            [s.matches for s in sets],
            [s.assured for s in sets],
            to_list_array(
                np.concatenate(prefixes).view(np.int64),
                sizes_to_offsets(map(len, prefixes)),
            ),
        ]

    schema = """n_shingles BIGINT, novelty BIGINT, digest BINARY,
        matches INT, assured INT, prefix ARRAY<BIGINT>"""
    node_id = shiftleft("novelty", 55) + monotonically_increasing_id()
    derived_columns = {
        "node": node_id,
        "length": size("prefix"),
        "last": array_max("prefix"),
    }
    return stage(
        map_arrow_batches(texts, index_batch, schema).withColumns(derived_columns)
    ).rows


def _find_identical_sets(nodes: DataFrame, stage: StageFn) -> StagedTable:
    """Map each duplicate `node` to its `root`, the smallest node with an identical shingle set."""
    non_empty = nodes.where("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    duplicate_groups = stage(groups.where("n > 1"))
    duplicates = join_staged(
        non_empty, duplicate_groups, ["digest"], spread_by="node", row_bytes=64
    )
    return stage(duplicates.where("node > root").select("node", "root"))


def _find_candidate_nodes(nodes: DataFrame, stage: StageFn) -> DataFrame:
    """Return nodes that may have a match, with their candidate groups (`circles`) and shared prefix `keys`."""
    postings = nodes.select("node", "matches", explode("prefix").alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("n"),
        F.min("node").alias("circle"),
        F.min("matches").alias("fewest"),
    )
    shared_keys = stage(key_stats.where("n > 1")).rows
    keys_by_node = (
        skew_aware_join(postings.drop("matches"), shared_keys, ["key"], "node", "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("n", "circle", "key"))).alias("found"),
            F.min("fewest").alias("fewest"),
        )
    )
    # A similar pair shares at least `min_matches` keys, so its rarest is not among the last `min_matches - 1`.
    min_matches = greatest("fewest", "assured")
    rarest_keys = F.slice("found", 1, size("found") - min_matches + 1)
    return (
        keys_by_node.join(
            nodes.select("node", ROW_KEY, "n_shingles", "length", "last", "assured"),
            "node",
        )
        .where(size("found") >= min_matches)
        .withColumns(
            {"circles": array_distinct(rarest_keys["circle"]), "keys": col("found.key")}
        )
        .drop("found", "fewest", "assured")
    )


def _build_candidate_groups(
    candidate_nodes: DataFrame, block_size: int, stage: StageFn
) -> DataFrame:
    """Return a row per group (`circle`) and `node`, with its slots (`places`) and group's `pivot` and `n_blocks`."""
    slots = 1 + floor(col("n_shingles") / _SHINGLES_PER_PLACE)
    members = candidate_nodes.select(
        "node", slots.alias("places"), explode("circles").alias("circle")
    )
    groups = members.groupBy("circle").agg(
        F.min("node").alias("pivot"),
        ceil(F.sum("places") / block_size).alias("n_blocks"),
        count("*").alias("n"),
    )
    multi_member_groups = stage(groups.where("n > 1").drop("n"))
    return stage(
        join_staged(members, multi_member_groups, ["circle"], spread_by="node")
    ).rows


def _fetch_node_texts(
    assignments: DataFrame, candidate_nodes: DataFrame, texts: DataFrame, stage: StageFn
) -> DataFrame:
    lookup_keys = stage(
        candidate_nodes.join(assignments.select("node").distinct(), "node").select(
            ROW_KEY, "node"
        )
    )
    source_texts = texts if lookup_keys.count else texts.limit(0)
    node_texts = stage(
        join_staged(source_texts, lookup_keys, [ROW_KEY], row_bytes=64).select(
            "node", "text"
        )
    )
    return (
        node_texts.rows.dropDuplicates(["node"])
        if node_texts.count > lookup_keys.count
        else node_texts.rows
    )


def _apply_prefix_filter(
    assignments: DataFrame, candidate_nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep assignments whose prefix sufficiently overlaps a prefix on another side of the same tile."""

    def read_prefixes(batch: pa.RecordBatch) -> Iterator[Prefix]:
        scalar_fields = (
            batch.select(["n_shingles", "length", "last"]).to_pydict().values()
        )
        keys = split_by_offsets(
            batch["keys"].values.to_numpy(), batch["keys"].offsets.to_numpy()
        )
        return map(Prefix, *scalar_fields, keys)

    def filter_tile(
        tile_assignments: np.ndarray, prefixes: Sequence[Prefix]
    ) -> np.ndarray:
        return tile_assignments[
            have_candidates(prefixes, tile_assignments[:, -1], threshold)
        ]

    with_prefixes = assignments.join(
        candidate_nodes.select("node", "n_shingles", "length", "last", "keys"), "node"
    )
    return map_tiles(
        with_prefixes, "keys", read_prefixes, filter_tile, ASSIGNMENT_COLUMNS
    )


def _verify_candidates(
    assignments: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Verify similarity per tile and link each `node` to its `root`, the smallest node reachable in that tile."""

    def link_tile(
        tile_assignments: np.ndarray, sets: Sequence[ShingleSet]
    ) -> np.ndarray:
        group_ids, _, _, nodes, sides = tile_assignments.T
        roots = nodes[link_sets(sets, sides, threshold)]
        return np.stack([group_ids, nodes, roots], axis=1)[nodes != roots]

    columns = "circle", "node", "root"
    return map_tiles(
        assignments, "text", lambda batch: shingler(batch["text"]), link_tile, columns
    )


def _count_links(
    assignments: DataFrame,
    candidate_nodes: DataFrame,
    duplicate_counts: StagedTable,
    shingler: Shingler,
    threshold: Fraction,
) -> DataFrame:
    """Compute `n_links` per `root` of identical sets, counting each pair only in its first shared candidate group."""

    def read_members(batch: pa.RecordBatch) -> Iterator[tuple]:
        group_ids = split_by_offsets(
            batch["circles"].values.to_numpy(), batch["circles"].offsets.to_numpy()
        )
        return zip(
            shingler(batch["text"]),
            batch["n_twins"].fill_null(0).to_pylist(),
            group_ids,
        )

    def count_tile_links(
        tile_assignments: np.ndarray, members: Sequence[tuple]
    ) -> np.ndarray:
        (group_id, *_), _, _, nodes, sides = tile_assignments.T
        sets, n_duplicates, group_ids = zip(*members)
        visited_groups = [ids[ids <= group_id] for ids in group_ids]
        counts = count_similar_sets(
            sets, sides, np.array(n_duplicates) + 1, visited_groups, threshold
        )
        return np.stack([nodes, counts], axis=1)[counts > 0]

    roots = candidate_nodes.select("node", col("node").alias("root"), "circles")
    enriched = assignments.join(
        join_staged(roots, duplicate_counts, ["root"], "left").drop("root"), "node"
    )
    partial_counts = map_tiles(
        enriched, "text", read_members, count_tile_links, ("root", "n_links")
    )
    duplicate_links = duplicate_counts.rows.withColumnRenamed("n_twins", "n_links")
    return (
        partial_counts.unionByName(duplicate_links)
        .groupBy("root")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _with_link_counts(
    report: DataFrame, duplicates: StagedTable, counts: StagedTable
) -> DataFrame:
    with_roots = join_staged(report, duplicates, ["node"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    with_counts = join_staged(with_roots, counts, ["root"], "left", spread_by="node")
    return with_counts.select(
        *report.columns, coalesce("n_links", lit(0)).alias("n_links")
    )


def _build_component_report(
    nodes: DataFrame, roots: StagedTable, stage: StageFn
) -> DataFrame:
    with_roots = join_staged(nodes, roots, ["node"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "node")
    components = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    duplicate_components = stage(components.where("n > 1"))
    representative = coalesce("first", sort_key)
    return join_staged(
        with_roots,
        duplicate_components,
        ["root"],
        "left",
        spread_by="node",
        row_bytes=96,
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("n", lit(1)).alias("component_size"),
        (representative["node"] == col("node")).alias("kept"),
        ROW_KEY,
        "node",
    )
