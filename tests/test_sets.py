"""Tests comparing the set operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from drawhouse.analysis.combinations import frequent_sets
from drawhouse.operators import basket_similarity, components, kernels, lattice, pairs
from drawhouse.operators.ball_similarity import count_neighbours, similar_pairs
from drawhouse.operators.itemsets import count_itemsets
from tests.building import FIRST_FIFTEEN, create_df, pack
from tests.comparing import assert_rows


def make_weighted_draws_df(spark, draws):
    return create_df(
        spark,
        [(pack(balls), weight) for balls, weight in draws],
        "ball_set int, weight bigint",
    )


def test_subset_counts_cover_all_subsets_and_support_negative_weights(spark):
    rng = random.Random(0)
    draws = [
        (rng.sample(range(3, 26), rng.randrange(16)), weight)
        for weight in [1, 7, -2] * 10
    ]
    expected = [
        (
            pack(triple),
            sum(weight for balls, weight in draws if set(triple) <= set(balls)),
        )
        for triple in combinations(range(1, 26), 3)
    ]
    assert_rows(
        lattice.count_subsets(make_weighted_draws_df(spark, draws), 3), expected
    )


def test_explode_near_subsets_emits_each_subset_once(spark):
    balls = [1, 2, 9, 24, 25]
    subsets_df = lattice.explode_near_subsets(
        make_weighted_draws_df(spark, [(balls, 1)]), "ball_set", 3
    )
    expected = [
        (pack(subset),) for size in range(2, 6) for subset in combinations(balls, size)
    ]
    assert_rows(subsets_df.select("subset"), expected)


def test_pair_sums_are_exact_beyond_64_bits():
    counts = [60_000_000_001, 2**33, 5]
    assert kernels.sum_pair_counts(np.array(counts)) == sum(
        comb(count, 2) for count in counts
    )


def test_finds_frequent_sets_of_every_size(spark):
    rng = random.Random(0)
    draws = [sorted(rng.sample(range(1, 26), 15)) for _ in range(9)]
    counts = Counter(
        s for d in draws for size in range(1, 16) for s in combinations(d, size)
    )
    frequent = {
        subset: count
        for subset, count in counts.items()
        if 100 * count >= 34 * len(draws)
    }
    non_maximal = {
        subset
        for itemset in frequent
        for subset in combinations(itemset, len(itemset) - 1)
    }
    assert_rows(
        frequent_sets(
            make_weighted_draws_df(spark, [(draw, 1) for draw in draws]), min_percent=34
        ),
        [
            (
                "-".join(f"{ball:02d}" for ball in subset),
                len(subset),
                count,
                subset not in non_maximal,
            )
            for subset, count in frequent.items()
        ],
    )


def test_frequent_sets_require_minimum_support_of_two(spark):
    assert frequent_sets(make_weighted_draws_df(spark, [(FIRST_FIFTEEN, 1)])).isEmpty()
    frequent_df = frequent_sets(make_weighted_draws_df(spark, [(FIRST_FIFTEEN, 1)] * 2))
    assert_rows(
        frequent_df.selectExpr("count(*)", "count_if(maximal_flg)"), [(2**15 - 1, 1)]
    )


@pytest.mark.parametrize("min_shared", [12, 15])
def test_similar_pairs_with_duplicate_draws_spanning_tiles(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)
    rng = random.Random(0)
    ball_sets = [pack(FIRST_FIFTEEN)] * 15
    ball_sets += [
        pack(rng.sample(range(1, 20), rng.randrange(11, 16))) for _ in range(30)
    ]
    rng.shuffle(ball_sets)
    draws_df = create_df(spark, enumerate(ball_sets), "id bigint, ball_set int")
    pairs_df = similar_pairs(
        draws_df.selectExpr("ball_set", "struct(id) AS member"), min_shared
    )
    assert_rows(
        pairs_df.select("a.id", "b.id", "shared"),
        [
            (i, j, a & b)
            for (i, a), (j, b) in combinations(enumerate(ball_sets), 2)
            if (a & b).bit_count() >= min_shared
        ],
    )


def test_counts_neighbours_with_at_least_twelve_shared_balls(spark):
    rng = random.Random(0)
    ball_sets = [
        pack(rng.sample([*range(1, 10), *range(16, 26)], 15)) for _ in range(60)
    ]
    ball_sets += [*ball_sets[:3], ball_sets[0], pack([*range(6, 17), 1, 20, 21, 25])]
    rng.shuffle(ball_sets)
    expected = []
    for contest, ball_set in enumerate(ball_sets):
        overlaps = {
            n: (ball_set & other).bit_count()
            for n, other in enumerate(ball_sets)
            if n != contest
        }
        counts, nearest_contest = Counter(overlaps.values()), max(
            overlaps, key=overlaps.get
        )
        neighbour_counts = [counts[size] for size in range(12, 16)]
        expected.append(
            (
                contest,
                *neighbour_counts,
                nearest_contest if any(neighbour_counts) else None,
            )
        )
    draws_df = create_df(
        spark, enumerate(ball_sets), "contest_nbr bigint, ball_set int"
    )
    assert_rows(count_neighbours(draws_df, 12), expected)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_similar_baskets_with_skewed_item_and_large_baskets(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)
    monkeypatch.setattr(basket_similarity, "MAX_SUBSETS", 10)
    rng = random.Random(0)
    baskets = [
        [0, *rng.choices(range(25), k=rng.choice([1, 3, 4, 18]))] for _ in range(30)
    ]
    baskets += [[0, 1, 2]] * 10
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    assert_rows(
        basket_similarity.find_similar_baskets(
            create_df(spark, rows, "basket int, item int"), min_shared
        ),
        [
            (i, j, sorted(set(a) & set(b)))
            for (i, a), (j, b) in combinations(enumerate(baskets), 2)
            if len(set(a) & set(b)) >= min_shared
        ],
    )


@pytest.mark.parametrize("size", [1, 4])
def test_counts_itemsets_of_given_size(spark, size):
    baskets = ["abcde", "abcd", "b", "acdef"]
    counts_df = count_itemsets(
        create_df(
            spark, [(list(basket),) for basket in baskets], "items array<string>"
        ),
        create_df(spark, "abcdefg", "item string"),
        size,
    )
    support_counts = {
        c: sum(set(c) <= set(b) for b in baskets) for c in combinations("abcdefg", size)
    }
    assert_rows(
        counts_df,
        [(*items, count, 25.0 * count) for items, count in support_counts.items()],
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(n, 500) for n in range(100, 500)]
        + [(601, 600)] * 2
    )
    labels_df = components.connected_components(create_df(spark, edges, "a int, b int"))
    expected_components = [range(100), range(100, 501), (600, 601)]
    assert_rows(
        labels_df,
        [
            (node, min(component))
            for component in expected_components
            for node in component
        ],
    )


def test_connected_components_of_empty_graph(spark):
    assert_rows(
        components.connected_components(create_df(spark, [], "a int, b int")), []
    )
