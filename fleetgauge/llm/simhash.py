"""Near-duplicate detection using SimHash fingerprints and a grid range join.

A fingerprint is embedded as a point whose coordinates are the popcounts of its segments. The
Manhattan distance of two points never exceeds the Hamming distance of their fingerprints, so a
range join on the points finds every matching pair, and an exact comparison removes false positives.

The join indexes the points in several grids. The axes are assigned round-robin to blocks, and each
grid has unit cells along all but ``max_distance`` of the blocks. Points within that distance differ
in at most that many blocks, so they share a cell in at least one grid.

Segments are two bits wide because the popcounts of wider ones concentrate around their mean: with
eight bits, about 1% of unrelated text pairs would pass the distance bound.

Large near-duplicate clusters cause skew. Skewed cells are hash-partitioned into strips, and a first
pass self-joins each strip, which connects most of a cluster. A second pass compares pairs across
strips only if at least one point is outside the cell's largest component, since no other edge could
change the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, deduplicate_by_id, set_aside
from fleetgauge.llm.words import split_on_spaces
from fleetgauge.primitives.graphs import component_roots
from fleetgauge.primitives.joins import join_lookup, join_salted
from fleetgauge.sources.workspace import materialize

SHINGLE_SEED = 42
SEGMENTS = 32
# Cells with more points are split into strips of about this size. A tile holds one or two strips.
STRIP_POINTS = 1024

_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same popcount.
_CHANCE_AGREEMENT = 3 / 8


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each text.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of over half the shingles, so ties give 0. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return annotate(
        docs, "fingerprint bigint", partial(_compute_fingerprints, n=shingle_words)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    See ``find_duplicate_groups``. Null, empty and blank texts all have fingerprint 0, so they
    belong to the same group.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return find_duplicate_groups(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and all rows with a null id."""
    docs, restore = set_aside(docs)
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduped = deduplicate_by_id(docs).join(canonical_ids.distinct(), "doc_id", "semi")
    return restore(deduped.unionByName(docs.filter(F.col("doc_id").isNull())))


def find_duplicate_groups(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add ``component_id``, the lowest id in each row's connected component.

    Expects materialized ``(doc_id, fingerprint)`` rows. Two fingerprints share an edge if they
    differ in at most ``max_distance`` bits. Fingerprints are deduplicated before the join, so exact
    duplicates add no work to it. A row with a null id creates no edges: it gets the
    ``component_id`` of an identical fingerprint, or null if there is none.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8 bits")
    points = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("node"))
    )
    grid_masks = _build_grid_masks(points.count(), max_distance)
    cell_points = _assign_grid_cells(points, grid_masks)
    strip_counts = cell_points.groupBy("cell").agg(
        _count_strips(F.count("*")).alias("strips")
    )
    skewed_cells = materialize(strip_counts.filter(F.col("strips") > 1))
    roots = component_roots(
        _find_edges(_build_single_strip_tiles(cell_points, skewed_cells), max_distance)
    )
    if not skewed_cells.isEmpty():
        cell_points = _assign_grid_cells(_with_components(points, roots), grid_masks)
        tiles = _build_paired_strip_tiles(
            materialize(join_lookup(cell_points, skewed_cells, ["cell"], "semi"))
        )
        known_edges = roots.withColumnRenamed("root", "other")
        roots = component_roots(
            known_edges.unionByName(_find_edges(tiles, max_distance))
        )
    grouped = join_salted(
        fingerprints, _with_components(points, roots), ["fingerprint"], "left"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprints(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = split_on_spaces(pc.ascii_lower(texts))
    remaining = words.remaining()
    starts = np.flatnonzero((remaining >= n) | (words.positions() == 0))
    shingles = words.phrases(starts, starts + np.minimum(remaining[starts], n))
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    hash_bytes = (
        np.fromiter(digests, np.uint64, len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    majority_bits = [
        2 * np.unpackbits(hash_bytes[start:stop], axis=1).sum(0, dtype=np.uint32)
        > stop - start
        for start, stop in pairwise(np.searchsorted(starts, words.firsts).tolist())
    ]
    return [np.packbits(majority_bits, axis=1).view(np.int64).ravel()]


def _embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each segment with its popcount in unary: 00, 01 or 11.

    The Manhattan distance between two points equals the Hamming distance of their encodings.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(n_points: int, radius: int) -> list[int]:
    """Return each grid's axes as a bit mask, with enough axes to keep random collisions low.

    More points require more and finer grids. The choice of grids doesn't affect which pairs match.
    """
    for n_blocks in range(radius + 2, SEGMENTS // 2 + 1):
        n_axes = SEGMENTS * (n_blocks - radius) / n_blocks
        if n_points * _CHANCE_AGREEMENT**n_axes <= STRIP_POINTS / 4:
            break
    block_masks = [
        sum(0b11 << 2 * axis for axis in range(block, SEGMENTS, n_blocks))
        for block in range(n_blocks)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - radius)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _with_components(points: DataFrame, roots: DataFrame) -> DataFrame:
    component_id = F.coalesce("root", "node").alias("component_id")
    return points.join(roots, "node", "left").select("fingerprint", component_id)


def _assign_grid_cells(points: DataFrame, grid_masks: list[int]) -> DataFrame:
    """Explode each point into one row per grid and add its ``cell`` in that grid."""
    cell = F.xxhash64(
        "grid", _embed_fingerprint(F.col("fingerprint")).bitwiseAND(F.col("grid"))
    )
    exploded = points.withColumn(
        "grid", F.explode(F.lit(grid_masks).cast("array<bigint>"))
    )
    return exploded.select(*points.columns, cell.alias("cell"))


def _count_strips(n_points: Column) -> Column:
    return F.ceil(n_points / STRIP_POINTS)


def _assign_strip(n_strips: Column) -> Column:
    """Hash a point to a strip. Including the cell gives it different neighbours in each grid."""
    return F.pmod(F.xxhash64("fingerprint", "cell"), n_strips)


def _build_single_strip_tiles(
    cell_points: DataFrame, skewed_cells: DataFrame
) -> DataFrame:
    """Build one tile per non-skewed cell and one per strip of each skewed cell."""
    tile = F.xxhash64("cell", _assign_strip(F.coalesce("strips", F.lit(1))))
    with_strip_counts = join_lookup(cell_points, skewed_cells, ["cell"], "left")
    return with_strip_counts.select("node", "fingerprint", tile.alias("tile"))


def _build_paired_strip_tiles(cell_points: DataFrame) -> DataFrame:
    """Build tiles covering all point pairs in a cell, except pairs within its largest component.

    Points outside that component go in the ``loose`` strips, which are numbered first. Every tile
    includes at least one of these strips.
    """
    size = F.col("count")
    n_loose = F.col("loose")
    n_settled = F.col("settled")
    cell_stats = (
        cell_points.groupBy("cell", "component_id")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("component_id", F.struct(size, "component_id")).alias("largest"),
            _count_strips(F.max(size)).alias("settled"),
            _count_strips(F.sum(size) - F.max(size)).alias("loose"),
        )
    )
    outside_largest = F.col("component_id") != F.col("largest")
    partner_strip = F.col("partner")
    strip = F.when(outside_largest, _assign_strip(n_loose)).otherwise(
        n_loose + _assign_strip(n_settled)
    )
    n_partners = F.when(outside_largest, n_loose + n_settled).otherwise(n_loose)
    tile = F.xxhash64(
        "cell", F.least(strip, partner_strip), F.greatest(strip, partner_strip)
    )
    return (
        join_lookup(cell_points, materialize(cell_stats.filter(n_loose > 0)), ["cell"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter(strip != partner_strip)
        .select(F.col("component_id").alias("node"), "fingerprint", tile.alias("tile"))
    )


def _find_edges(tiles: DataFrame, radius: int) -> DataFrame:
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", _embed_fingerprint(F.col("fingerprint")))
        .mapInArrow(
            partial(_iter_spanning_edges, radius=radius), "node bigint, other bigint"
        )
    )


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile and emit at most one edge per point, to its lowest connected node."""
    for rows in _rebatch_by_tile(batches):
        tile, point, fingerprint = (
            rows[name].to_numpy().view(np.uint64)
            for name in ("tile", "point", "fingerprint")
        )
        nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        has_successor = np.append(tile[1:] == tile[:-1], False)
        left = np.flatnonzero(has_successor)
        for offset in count(1):
            if not len(left):
                break
            hits = left[np.bitwise_count(point[left] ^ point[left + offset]) <= radius]
            hits = hits[
                np.bitwise_count(fingerprint[hits] ^ fingerprint[hits + offset])
                <= radius
            ]
            roots = _union_sets(roots, node_indices[hits], node_indices[hits + offset])
            left = left[has_successor[left + offset]]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs and return each element's root, the lowest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[disjoint]], roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
