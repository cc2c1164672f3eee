"""Test MinHash, connected components and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    make_shingles,
    split_words,
)
from triplake.expected_sql import expected_sql
from triplake.llm import similar_sets
from triplake.llm.components import connected_components
from triplake.llm.minhash import UNIVERSE_BITS, SimilarityConfig, compute_signatures
from triplake.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates_query,
)
from triplake.llm.similar_sets import find_group_representatives
from triplake.llm.words import HASH_MULTIPLIER, rolling_hashes
from triplake.schemas import LONG, local_frame, schema_of
from triplake.scratch import stored_copy


def random_hashes(count):
    return np.random.default_rng(0).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("width", [1, 2, 5, 8, 50])
@pytest.mark.parametrize("count", [0, 1, 4, 49, 50, 60])
def test_rolling_hashes_match_polynomial_definition(width, count):
    values = random_hashes(count).tolist()
    windows = [values[start : start + width] for start in range(count - width + 1)]
    expected = [
        sum(value * HASH_MULTIPLIER**power for power, value in enumerate(window[::-1]))
        % 2**64
        for window in windows
    ]
    assert rolling_hashes(random_hashes(count), width).tolist() == expected


def test_signature_matches_circulant_minhash_definition():
    rng = np.random.RandomState(1)
    hashes = random_hashes(700)
    initial_perm = rng.permutation(2**UNIVERSE_BITS)
    circulant_perm = rng.permutation(2**UNIVERSE_BITS)
    indices = initial_perm[hashes >> np.uint64(64 - UNIVERSE_BITS)]
    assert compute_signatures([hashes], 12)[0].tolist() == [
        np.roll(circulant_perm, -shift)[indices].min() for shift in range(12)
    ]


@pytest.mark.parametrize("shared", [200, 500, 800])
def test_signature_agreement_estimates_jaccard_similarity(shared):
    hashes = random_hashes(1000)
    n_unique = (1000 - shared) // 2
    left_signature, right_signature = compute_signatures(
        [hashes[n_unique:], hashes[:-n_unique]], 4000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        shared / 1000, abs=0.03
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(percent=50),
        SimilarityConfig(miss_chance=1e-4, max_bands=18),
    ],
)
def test_lsh_uses_most_rows_per_band_that_meet_recall_target(similarity):
    (n_bands, rows_per_band), threshold = similarity.banding, similarity.percent / 100
    assert (
        n_bands <= similarity.max_bands
        and (1 - threshold**rows_per_band) ** n_bands <= similarity.miss_chance
    )
    assert (
        1 - threshold ** (rows_per_band + 1)
    ) ** similarity.max_bands > similarity.miss_chance


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = random.Random(1).sample(range(100), 100)
    star = range(100, 400)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 250) for leaf in star),
        (501, 502),
        (502, 500),
        (500, 501),
        (501, 500),
    ]
    roots_df = connected_components(
        local_frame(spark, edges, schema_of(node=LONG, other=LONG)), stored_copy
    )
    components = [range(100), star, range(500, 503)]
    assert_same_rows(
        roots_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_groups_match_brute_force_when_all_sets_share_one_bucket(spark):
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(start, start + 13), rng.randint(8, 11)))
        for start in [0, 5, 40] * 25
    ]
    rows = [
        (i, len(shingles), str(sorted(shingles)), [0], sorted(shingles))
        for i, shingles in enumerate(sets)
    ]
    schema = "place long, size long, digest string, buckets array<long>, shingles array<long>"
    sketches_df = stored_copy(spark.createDataFrame(rows, schema))
    groups_df = find_group_representatives(
        sketches_df, lambda keys_df: keys_df.join(sketches_df, "place"), 80, stored_copy
    )
    expected_labels = brute_force_components(sets)
    assert 10 < len(set(expected_labels)) < 60
    assert_same_rows(
        groups_df, {(row[2], label) for row, label in zip(rows, expected_labels)}
    )


def test_groups_match_brute_force_for_chains_large_clusters_thresholds_and_edge_cases(
    spark,
):
    rng = random.Random(3)
    chain_text = generate_text(200)
    cluster_text = generate_text(90, 1)
    short_text = generate_text(14, 2)
    long_text = generate_text(350_000, 3)
    texts = [
        *(replace_words(chain_text, range(0, 30 * step, 10)) for step in range(6)),
        *(
            replace_words(
                cluster_text,
                rng.sample(range(90), rng.randint(0, 4)),
                rng.choice("xyz"),
            )
            for _ in range(300)
        ),
        *(" ".join(short_text.split()[:n_words]) for n_words in (14, 12, 10)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É a",
        "é a",
        "é\n\tA ",
    ]
    rng.shuffle(texts)
    sets = [make_shingles(split_words(text, lower=True), 5) for text in texts]
    expected = [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in enumerate(brute_force_components(sets))
    ]
    n_long_shingles = len(make_shingles(long_text.split(), 5))
    expected += [
        (len(texts), n_long_shingles, len(texts)),
        (len(texts) + 1, n_long_shingles + 1, len(texts)),
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, [*texts, long_text, "new " + long_text])),
        expected,
    )


def test_large_bucket_near_threshold_needs_few_comparisons_per_set(spark, monkeypatch):
    """Each set has 100 shared and 5 to 40 unique shingles, so two match if their unique counts sum to at most 25."""
    pair_counts = []
    original_confirmed = similar_sets._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(similar_sets, "_confirmed", count_and_confirm)
    sketches_df = spark.range(1, 3601).selectExpr("id AS place", "5 + id % 36 AS own")
    # The second bucket forces a pivot that matches only part of the group.
    sketches_df = sketches_df.selectExpr(
        "place",
        "100 + own AS size",
        "string(place) AS digest",
        "if(own = 10, array(0L, 1L), array(0L)) AS buckets",
        "sequence(-99L, 0L) || sequence(100 * place + 1, 100 * place + own) AS shingles",
    )
    groups_df = find_group_representatives(
        sketches_df, lambda keys_df: keys_df.join(sketches_df, "place"), 80, stored_copy
    )
    assert_same_rows(
        groups_df,
        [
            (str(set_id), 1 if set_id % 36 <= 15 else set_id)
            for set_id in range(1, 3601)
        ],
    )
    assert sum(pair_counts) < 3 * 3600


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_column_name_collisions(
    spark,
):
    text_a, text_b, text_c = (generate_text(100, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, replace_words(text_a, [50])),
        (9, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(1, None), (2, None), (3, "")]
    colliding_columns = dict.fromkeys(
        ["doc", "row", "repeat", "first", "kept", "sketch", "a.b"], ["mine"] * len(rows)
    )
    docs = documents(
        spark,
        [text for _, text in rows],
        doc_id=[doc_id for doc_id, _ in rows],
        **colliding_columns,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [collect_rows(docs)[i] for i in (0, 4, 5, 7, 8, 9)]
    )


def test_corpus_groups_match_all_pairs_sql(spark, sample_data):
    assert_matches_sql(
        near_duplicates_query(spark, sample_data),
        expected_sql("near_duplicate_groups"),
        sample_data,
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []
