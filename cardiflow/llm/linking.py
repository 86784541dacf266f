"""Exact Jaccard verification of candidate buckets, without enumerating the pairs in a bucket.

Each bucket's most central member is its leader, and buckets with the same leader form a group. A
text is therefore shuffled once per group, regardless of how many buckets it shares. Large groups
are split into blocks, with the leader replicated to each. Members connected to the leader need no
comparison with each other, so the cost per near-duplicate stays constant as a group grows. Only
the remaining members are compared across blocks, one tile (block pair) at a time, which keeps the
result exact.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.shingles import Shingles, to_shingle_sets
from cardiflow.llm.texts import run_starts, slice_batches
from cardiflow.operators.joins import materialize_lookup, broadcast_if_small
from cardiflow.session import Limit, materialize, materialize_and_count

BLOCK_BYTES = Limit("spark.cardiflow.llm.blockBytes", 2**20)

_MIN_TEXT_BYTES = 2**11
_SLICE_BYTES = 2**18
_SHINGLES_PER_CHUNK = 2**12
_LINKS_PER_BATCH = 10_000
_MAX_CENTRALITY = 2**15 - 1


def find_verified_links(
    candidates: DataFrame,
    shingle_fn: Callable[[pa.Array], Shingles],
    threshold_pct: int,
) -> DataFrame:
    """Return (item, root) links connecting all similar candidates that share a bucket.

    Items are connected only through pairs with a Jaccard similarity of at least `threshold_pct`.

    Args:
        candidates: materialised rows of (item bigint, text, buckets array<bigint>, centrality).
            Centrality is a small count that is highest for the likely original in a group of
            duplicates; a good estimate reduces the number of comparisons.
        shingle_fn: computes the shingles for an array of texts.
        threshold_pct: minimum similarity, in percent, required to link two texts.
    """
    block_bytes = BLOCK_BYTES.of(candidates.sparkSession)

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates.select("item", "text"), "item")
        return (
            tiles.repartition("leader", "tile")
            .sortWithinPartitions(
                "leader", "tile", F.col("item") != F.col("leader"), "item"
            )
            .mapInArrow(
                lambda batches: _link_tiles(batches, shingle_fn, threshold_pct),
                "leader bigint, item bigint, root bigint",
            )
        )

    members, n_members = materialize_and_count(_group_by_leader(candidates))
    non_leaders = members.filter(F.col("item") != F.col("leader"))
    block_counts = non_leaders.groupBy("leader").agg(
        _n_blocks(F.col("load"), block_bytes).alias("n_blocks")
    )
    large_groups, n_large = materialize_and_count(
        block_counts.filter(F.col("n_blocks") > 1)
    )
    members = members.join(broadcast_if_small(large_groups, n_large), "leader", "left")
    n_assignments = n_members + (
        large_groups.agg(F.sum("n_blocks")).first()[0] if n_large else 0
    )
    links = verify_tiles(
        broadcast_if_small(_assign_leader_tiles(members.fillna(1)), n_assignments)
    )
    if n_large:
        links = materialize(links)
        assignments = materialize_lookup(
            _assign_cross_block_tiles(members.dropna(), links, block_bytes)
        )
        links = links.union(verify_tiles(assignments))
    return links.select("item", "root")


def sum_similar_weights(
    members: DataFrame, shingle_fn: Callable[[pa.Array], Shingles], threshold_pct: int
) -> DataFrame:
    """Return (item, weight), summing the weights of the item and similar members of its group.

    `members` holds materialised rows of (leader, item, weight, text), grouped by `leader`. Each
    pair in a group is counted in exactly one tile (block pair), and tiles emit only partial sums.
    """

    def sum_tile_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _iter_tiles(batches, shingle_fn, "item", "block", "partner", "weight")
        for _, items, blocks, partners, weights, shingle_sets in tiles:
            is_counted = _similarity_matrix(
                shingle_sets, threshold_pct
            ) & np.equal.outer(partners, blocks)
            yield pa.record_batch(
                {"item": list(items), "weight": is_counted @ np.array(weights)}
            )

    n_blocks = _n_blocks(
        _estimated_bytes(), BLOCK_BYTES.of(members.sparkSession)
    ).alias("n_blocks")
    tile = F.least("block", "partner") * F.col("n_blocks") + F.greatest(
        "block", "partner"
    )
    return (
        members.join(
            materialize_lookup(members.groupBy("leader").agg(n_blocks)), "leader"
        )
        .withColumn("block", _block_id("n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("tile", tile)
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile")
        .mapInArrow(sum_tile_weights, "item bigint, weight bigint")
        .groupBy("item")
        .agg(F.sum("weight").alias("weight"))
    )


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Return (leader, item, load) for each group member, including the leader."""
    centrality = F.least(F.col("centrality").cast("bigint"), F.lit(_MAX_CENTRALITY))
    priority = F.shiftleft(centrality, 48) + F.shiftrightunsigned(
        F.xxhash64("text"), 16
    )
    entries = candidates.select(
        "item", "buckets", priority.alias("standing"), _estimated_bytes()
    )
    entries = entries.withColumn("bucket", F.explode("buckets"))
    leaders = (
        entries.groupBy("bucket")
        .agg(
            F.max_by("item", "standing").alias("leader"),
            F.count("*").alias("n_members"),
        )
        .filter(F.col("n_members") > 1)
        .drop("n_members")
    )
    return (
        entries.join(materialize_lookup(leaders), "bucket")
        .select("leader", "item", "load")
        .distinct()
    )


def _estimated_bytes() -> Column:
    return F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)).alias("load")


def _n_blocks(row_bytes: Column, block_bytes: int) -> Column:
    return F.least(F.ceil(F.sum(row_bytes) / block_bytes), F.count(row_bytes))


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "item"), F.col(n_blocks_col))


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    is_leader = F.col("item") == F.col("leader")
    blocks = F.when(is_leader, all_blocks).otherwise(F.array(_block_id("n_blocks")))
    return members.select("leader", "item", F.explode(blocks).alias("tile"))


def _assign_cross_block_tiles(
    members: DataFrame, links: DataFrame, block_bytes: int
) -> DataFrame:
    """Pair each block of members not yet linked to the leader with every block in its group."""
    leader_links = links.filter(F.col("root") == F.col("leader"))
    non_leaders = members.filter(F.col("item") != F.col("leader"))
    non_leaders = materialize(
        non_leaders.join(leader_links, ["leader", "item"], "left")
    )
    is_unlinked = F.col("root").isNull()
    block_counts = non_leaders.groupBy("leader").agg(
        _n_blocks(F.when(is_unlinked, F.col("load")), block_bytes).alias("n_loose"),
        _n_blocks(F.when(~is_unlinked, F.col("load")), block_bytes).alias("n_attached"),
    )
    n_unlinked_blocks = F.col("n_loose")
    n_blocks = F.col("n_loose") + F.col("n_attached")
    block = F.when(is_unlinked, _block_id("n_loose")).otherwise(
        n_unlinked_blocks + _block_id("n_attached")
    )
    partners = F.sequence(
        F.lit(0), F.when(is_unlinked, n_blocks).otherwise(n_unlinked_blocks) - 1
    )
    tile = F.least(block, "partner") * n_blocks + F.greatest(block, "partner")
    return (
        non_leaders.join(
            materialize_lookup(block_counts.filter(n_unlinked_blocks > 0)), "leader"
        )
        .withColumn("partner", F.explode(partners))
        .select("leader", "item", tile.alias("tile"))
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
    shingle_fn: Callable[[pa.Array], Shingles],
    *columns: str,
) -> Iterator[tuple]:
    """Yield (leader, *column values, shingle sets) per tile from rows sorted by leader and tile."""

    def iter_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            column_values = (
                batch[name].to_numpy().tolist() for name in ("leader", "tile", *columns)
            )
            yield from zip(
                *column_values, to_shingle_sets(shingle_fn(batch["text"])), strict=True
            )

    for (leader, _), tile_rows in groupby(iter_rows(), key=lambda row: row[:2]):
        _, _, *values = zip(*tile_rows, strict=True)
        yield leader, *values


def _link_tiles(
    batches: Iterator[pa.RecordBatch],
    shingle_fn: Callable[[pa.Array], Shingles],
    threshold_pct: int,
) -> Iterator[pa.RecordBatch]:
    """Link each item to the first member of its connected component within the tile."""

    def iter_links() -> Iterator[tuple[int, int, int]]:
        for leader, items, shingle_sets in _iter_tiles(batches, shingle_fn, "item"):
            for item, root in zip(
                items, _find_component_roots(shingle_sets, threshold_pct), strict=True
            ):
                if item != items[root]:
                    yield leader, item, items[root]

    for link_batch in batched(iter_links(), _LINKS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(link_batch, np.int64).T), ["leader", "item", "root"]
        )


def _find_component_roots(
    shingle_sets: Sequence[np.ndarray], threshold_pct: int
) -> Sequence[int]:
    """Return the lowest index in each set's connected component of the similarity graph."""
    if len(shingle_sets) == 2:
        merged = np.sort(np.concatenate(shingle_sets))
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 0, int(100 * n_shared < threshold_pct * (len(merged) - n_shared))
    is_similar = _similarity_matrix(shingle_sets, threshold_pct)
    roots = np.full(len(shingle_sets), -1)
    for start in range(len(shingle_sets)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = (is_similar[frontier].any(axis=0) & (roots < 0)).nonzero()[0]
    return roots.tolist()


def _similarity_matrix(
    shingle_sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of pairs that meet the Jaccard threshold, including self-pairs."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_shared = _intersection_sizes(shingle_sets, sizes)
    np.fill_diagonal(n_shared, sizes)
    return 100 * n_shared >= threshold_pct * (sizes[:, None] + sizes - n_shared)


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count shared shingles for each pair of different sets by multiplying incidence matrices."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    frequencies = np.diff(run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    n_shared = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, len(frequencies), _SHINGLES_PER_CHUNK):
        span = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_CHUNK, len(frequencies) - start)),
            np.float32,
        )
        incidence[rows[span], columns[span] - start] = 1
        n_shared += incidence @ incidence.T
    return n_shared
