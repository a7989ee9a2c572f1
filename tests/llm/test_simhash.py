"""Tests for SimHash fingerprints and duplicate groups against a brute-force, all-pairs reference."""

import random
import string
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetgauge.llm import simhash
from tests.llm.corpus import (
    collect_by_id,
    make_dataframe,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def components(fingerprints, radius):
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for doc_id in fingerprints.keys() - component_ids.keys():
                if ((current ^ fingerprints[doc_id]) % 2**64).bit_count() <= radius:
                    component_ids[doc_id] = root_id
                    stack.append(doc_id)
    return component_ids


def generate_clustered_fingerprints(rng):
    """Generate a long chain of fingerprints, a dense cluster and pairs at Hamming distances 0-7."""

    def flip_bits(bits, n, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, n))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 4))
    centre = rng.getrandbits(64)
    fingerprints += [
        flip_bits(centre, rng.randrange(9), range(0, 64, 3)) for _ in range(250)
    ]
    for distance in list(range(8)) * 25:
        fingerprints += [bits := rng.getrandbits(64), flip_bits(bits, distance)]
    rng.shuffle(fingerprints)
    return dict(enumerate(map(signed, fingerprints), start=-5))


def test_fingerprints_and_groups_match_reference(spark):
    rng = random.Random(1)
    originals = [generate_words(rng, n) for n in (2, 4, 5, 40, 900, 2000)]
    copies = [text.upper().replace(" ", "\n ") for text in originals]
    docs = [
        *enumerate([*originals, *copies, *(f"{t} more" for t in originals)]),
        *make_edge_case_documents(),
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}

    groups_df = simhash.near_duplicate_groups(make_dataframe(spark, docs))
    assert collect_by_id(groups_df, "fingerprint") == fingerprints
    assert collect_by_id(groups_df, "component_id") == components(fingerprints, 4)
    assert components(fingerprints, 4)[17] == 5


@pytest.mark.parametrize(
    ("radius", "strip_points"), [(4, 1024), (4, 3), (0, 1024), (6, 20)]
)
def test_range_join_components_match_brute_force(
    spark, monkeypatch, radius, strip_points
):
    monkeypatch.setattr(simhash, "STRIP_POINTS", strip_points)
    monkeypatch.setattr("fleetgauge.primitives.joins.ROWS_PER_SALT", strip_points)
    fingerprints = generate_clustered_fingerprints(random.Random(radius))
    groups_df = simhash.find_duplicate_groups(
        make_dataframe(spark, fingerprints.items(), FINGERPRINTS_SCHEMA), radius
    )
    assert collect_by_id(groups_df, "component_id") == components(fingerprints, radius)


def test_skewed_cell_skips_pairs_within_largest_component(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRIP_POINTS", 10)
    largest_component = range(1000)
    singletons = range(1000, 1025)
    points = (
        [(n, 0, 1) for n in largest_component]
        + [(n, n, 1) for n in singletons]
        + [(-1, 7, 2), (-2, 7, 2)]
    )
    points_df = make_dataframe(
        spark, points, "fingerprint bigint, component_id bigint, cell bigint"
    )
    members = F.sort_array(F.collect_list("fingerprint"))
    tiles = (
        simhash._build_paired_strip_tiles(points_df)
        .groupBy("tile")
        .agg(members)
        .collect()
    )

    candidate_pairs = {pair for _, tile in tiles for pair in combinations(tile, 2)}
    assert candidate_pairs >= {
        (other, point) for point in singletons for other in range(point)
    }
    assert (-2, -1) not in candidate_pairs
    assert len(tiles) <= 3 * 100 + 3
    assert max(len(tile) for _, tile in tiles) <= 40


@pytest.mark.parametrize("n_points", [10, 10**8, 10**11])
def test_any_four_axes_are_excluded_by_some_grid_mask(n_points):
    rng = random.Random(0)
    masks = simhash._build_grid_masks(n_points, 4)
    for _ in range(500):
        changed_bits = sum(0b11 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(not mask & changed_bits for mask in masks)


def test_deduplication_keeps_one_row_per_group_and_null_id_rows(spark):
    text = generate_words(random.Random(2), 500)
    other_text = generate_words(random.Random(3), 500)
    docs = [
        (7, text),
        (3, text),
        (3, text),
        (9, other_text),
        (9, other_text),
        (None, text),
        (None, "alone"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_dataframe(spark, docs))
    assert set(collect_sorted_rows(deduplicated_df)) == {
        (3, text),
        (9, other_text),
        (None, text),
        (None, "alone"),
    }
    assert deduplicated_df.count() == 4
