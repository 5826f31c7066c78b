"""Tests comparing the generic operators with brute-force references on data with nulls, ties and key skew."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, ceil, greatest, lit

from estate_analytics.operators import graph, ordering, similarity, temporal
from estate_analytics.operators.instalments import split_by_range
from estate_analytics.operators.joins import lookup_join, tiled_join
from estate_analytics.operators.numbering import number_rows
from estate_analytics.operators.sampling import stratified_sample_exact
from tests.brute_force import connected_components, edit_distance, group_by_key
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import NOON, make_df

AMOUNTS = st.sampled_from(
    [None, Decimal(0), Decimal("0.0001"), Decimal(9)]
) | st.decimals(-(10**14), 10**14, places=4)
GROUPED_AMOUNTS = st.lists(
    st.tuples(st.sampled_from([None, 1, 1, 2]), AMOUNTS), min_size=30, max_size=80
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


@few_examples
@given(rows=GROUPED_AMOUNTS)
@example(rows=[(1, Decimal(9)), (1, Decimal(9)), (1, Decimal(4)), (1, None), (1, None)])
def test_rank_is_one_plus_count_of_greater_values(spark, rows):
    ranked_df = ordering.rank_descending(
        make_df(spark, "g int, v decimal(19,4)", rows), "v", "rank", within=["g"]
    )
    non_null_values = group_by_key((g, v) for g, v in rows if v is not None)
    assert_same_rows(
        collect_sorted_rows(ranked_df),
        [
            (g, v, 1 + sum(v is None or other > v for other in non_null_values[g]))
            for g, v in rows
        ],
    )


@few_examples
@given(values=st.lists(AMOUNTS, min_size=30, max_size=80))
def test_global_rank_and_running_total(spark, values):
    df = make_df(spark, "v decimal(19,4)", [(v,) for v in values])
    non_null_values = [v for v in values if v is not None]
    at_or_above = {
        v: [other for other in non_null_values if v is None or other >= v]
        for v in values
    }
    expected = [
        (
            v,
            1 + len(at_or_above[v]) - non_null_values.count(v),
            sum(at_or_above[v]) if non_null_values else None,
        )
        for v in values
    ]
    assert_same_rows(
        collect_sorted_rows(
            ordering.rank_descending(df, "v", "rank", total_name="total")
        ),
        expected,
    )


@few_examples
@given(probes=GROUPED_AMOUNTS, candidates=GROUPED_AMOUNTS)
@example(
    probes=[(1, Decimal(20)), (2, Decimal(1))],
    candidates=[(1, Decimal(10)), (1, Decimal(30))],
)
def test_nearest_values_breaks_ties_by_lower_value(spark, probes, candidates):
    dfs = [
        make_df(spark, "g int, v decimal(19,4)", rows) for rows in (probes, candidates)
    ]
    candidates_by_group = group_by_key(row for row in candidates if None not in row)
    expected = [
        (
            g,
            v,
            min(
                candidates_by_group[g],
                key=lambda candidate: (abs(candidate - v), candidate),
                default=None,
            ),
        )
        for g, v in set(probes)
        if None not in (g, v)
    ]
    assert_same_rows(
        collect_sorted_rows(ordering.nearest_values(*dfs, "v", within=["g"])), expected
    )


def test_exact_quantiles_match_nearest_rank_method(spark, chance):
    rows = [
        (g, chance.randint(-3, 3) * chance.choice([1, 1000]))
        for g in range(1, 13)
        for _ in range(g)
    ]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(99, 100)}
    histogram_df = make_df(spark, "g int, v int", rows).groupBy("g", "v").count()
    expected = [
        (
            g,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for g, values in group_by_key(rows).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            ordering.exact_quantiles(
                histogram_df, "v", "count", quantiles, within=["g"]
            )
        ),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_contiguous_across_partitions(
    spark, chance, configured, partitions
):
    rows = [
        (chance.choice([None, 0, 0, 0, 5]), n)
        for n in chance.sample(range(10_000), 2000)
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = make_df(spark, "day int, id int", rows).repartition(partitions)
        numbered_df = number_rows(
            partitioned_df, "no", [asc_nulls_last("day"), "id"], start=11
        )
        assert len(numbered_df.inputFiles()) == min(partitions, 8)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert_same_rows(
        collect_sorted_rows(numbered_df),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 11)],
    )


@pytest.mark.parametrize(("left", "right"), [("int", "bigint"), ("bigint", "int")])
def test_lookup_join_matches_int_and_bigint_keys(spark, left, right):
    df = make_df(spark, f"k {left}", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, f"k {right}, v int", [(1, 5), (None, 6)])
    assert collect_sorted_rows(lookup_join(df, lookup_df, "k", "left")) == [
        (None, None),
        (1, 5),
        (2, None),
    ]


def test_tiled_join_matches_inner_join(spark, chance):
    left, right = (
        [(chance.choice([None, 1, 1, 1, 2, n]), n % 40) for n in range(90)]
        for _ in range(2)
    )
    joined_df = tiled_join(
        make_df(spark, "k int, a int", left),
        make_df(spark, "k int, b int", right),
        ["k"],
        tile_rows=4,
    )
    expected = [
        (k, a, b) for (k, a), (j, b) in product(left, right) if k == j and k is not None
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def generate_hourly_events(rng: random.Random) -> list[tuple]:
    return [
        (rng.choice([1, 1, 2]), NOON + timedelta(hours=rng.randint(0, 99)))
        for _ in range(150)
    ]


def test_trailing_counts_include_window_end_and_exclude_start(spark, chance):
    events = generate_hourly_events(chance)
    window_duration = timedelta(hours=30)
    counts_df = temporal.trailing_counts(
        make_df(spark, "k int, t timestamp_ntz", events),
        "k",
        "t",
        window_duration,
        busy=50,
    )
    times_by_key = group_by_key(events)
    expected = [
        (
            k,
            t,
            times_by_key[k].count(t),
            sum(t - window_duration < ts <= t for ts in times_by_key[k]),
        )
        for k, t in set(events)
    ]
    assert_same_rows(collect_sorted_rows(counts_df), expected)


def test_count_nearby_uses_inclusive_bounds(spark, chance):
    probes = [*generate_hourly_events(chance), (3, NOON)]
    events = generate_hourly_events(chance)
    tolerance = timedelta(hours=2)
    dfs = [make_df(spark, "k int, t timestamp_ntz", rows) for rows in (probes, events)]
    times_by_key = group_by_key(events)
    expected = [
        (k, t, sum(abs(ts - t) <= tolerance for ts in times_by_key[k]))
        for k, t in probes
    ]
    assert_same_rows(
        collect_sorted_rows(temporal.count_nearby(*dfs, "k", "t", tolerance)), expected
    )


def test_merge_spans_handles_gap_boundary_and_nested_spans(spark):
    def make_span(key: int, start: float, end: float, size: int) -> tuple:
        return key, NOON + timedelta(minutes=start), NOON + timedelta(minutes=end), size

    spans = [
        make_span(1, 60.001, 300, 5),
        make_span(2, 0, 0, 1),
        *(make_span(1, minute, minute, 1) for minute in (0, 30, 100, 320)),
    ]
    df = make_df(spark, "k int, a timestamp_ntz, z timestamp_ntz, n bigint", spans)
    merged_df = temporal.merge_spans(df, "k", "a", "z", "n", timedelta(minutes=30))
    assert collect_sorted_rows(merged_df) == [
        make_span(1, 0, 30, 2),
        make_span(1, 60.001, 320, 7),
        make_span(2, 0, 0, 1),
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, chance):
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1000, 1200)),
        *((chance.randint(-300, -1), chance.randint(-300, -1)) for _ in range(130)),
    ]
    labels_df = graph.connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = group_by_key(
        (label, node) for node, label in collect_sorted_rows(labels_df)
    )
    assert set(map(frozenset, components.values())) == connected_components(edges)


def test_find_roots_resolves_parent_chains(spark):
    parent_links = [(node, None if node < 3 else node - 3) for node in range(70)] + [
        (99, None)
    ]
    roots_df = graph.find_roots(
        make_df(spark, "node bigint, parent bigint", parent_links)
    )
    assert collect_sorted_rows(roots_df) == [(node, node % 3) for node in range(70)] + [
        (99, 99)
    ]


def test_page_rank_matches_power_iteration(spark, chance):
    nodes = range(-2, 28)
    weights = Counter(
        (chance.randint(0, 19), chance.choice([0, 0, 1, 2, 25])) for _ in range(60)
    )
    out_degree = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        base_score = (
            0.2 + 0.8 * sum(scores[node] for node in nodes if not out_degree[node])
        ) / len(nodes)
        contributions = group_by_key(
            (target, scores[source] * n / out_degree[source])
            for (source, target), n in weights.items()
        )
        scores = {node: base_score + 0.8 * sum(contributions[node]) for node in nodes}
    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    ranked_df = graph.page_rank(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        edges_df,
        damping=0.8,
        iterations=7,
    )
    assert_same_rows(collect_sorted_rows(ranked_df), scores.items())


@pytest.mark.parametrize(
    ("max_edits", "small_group"), [(1, 90), (2, 0), (2, 1000), (3, 90)]
)
def test_find_similar_texts_matches_brute_force(spark, chance, max_edits, small_group):
    def apply_random_edits(text: str) -> str:
        for _ in range(chance.randint(0, 3)):
            pos = chance.randint(0, len(text))
            text = (
                text[:pos]
                + chance.choice(["", "a", "é", "😀"])
                + text[pos + chance.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(chance.choices("abé😀", k=length))
        for length in (1, 2, 3, 4, 5, 7, 9, 14, 41)
    ]
    rows = {
        (chance.choice([1, 1, 2]), apply_random_edits(text))
        for text in originals
        for _ in range(30)
    }
    texts_df = make_df(spark, "g int, text string", list(rows))
    actual = collect_sorted_rows(
        similarity.find_similar_texts(texts_df, "g", "text", max_edits, small_group)
    )
    pairs = [
        (g, a, b, edit_distance(a, b))
        for (g, a), (other_group, b) in combinations(sorted(rows), 2)
        if g == other_group
    ]
    expected = [pair for pair in pairs if pair[3] <= max_edits]
    assert_same_rows(
        [(g, *sorted((a, b)), distance) for g, a, b, distance in actual], expected
    )


@pytest.mark.parametrize("small_set", [2, 6, 64])
@pytest.mark.parametrize("part", [0, 0.6])
def test_find_overlapping_sets_is_exact_across_size_thresholds(
    spark, chance, small_set, part
):
    sizes = [0, 2, 4, 6, 9, 15]
    sets = {
        owner: {0, *chance.sample(range(16), chance.choice(sizes)), 100 + owner}
        for owner in range(50)
    }
    members_df = make_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in sets.items() for item in items],
    )
    actual_df = similarity.find_overlapping_sets(
        members_df, lambda size: greatest(lit(3), ceil(size * part)), small_set
    )
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [pair for pair in pairs if pair[4] >= max(3, part * pair[2], part * pair[3])],
    )


def test_stratified_sample_has_exact_size_regardless_of_partitioning(spark):
    strata = ((1, 1, 1), (2, 70, 70), (3, 9000, 400))
    population = [
        (g, g * 10_000 + n, size, quota)
        for g, size, quota in strata
        for n in range(size)
    ]
    population_df = make_df(spark, "g int, id int, size int, quota int", population)

    def draw_sample(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            stratified_sample_exact(
                df, "id", ["g"], size="size", quota="quota", seed=seed
            )
        )

    sample = draw_sample(population_df, seed=5)
    assert Counter(row[0] for row in set(sample)) == {1: 1, 2: 70, 3: 400}
    quartile_counts = Counter(
        (row[1] - 30_000) // 2250 for row in sample if row[0] == 3
    )
    assert all(60 <= count <= 140 for count in quartile_counts.values())
    assert (
        draw_sample(population_df.repartition(7), seed=5)
        == sample
        != draw_sample(population_df, seed=6)
    )


@pytest.mark.parametrize("ids", [[5], [-(2**63), 0, 2**63 - 1], list(range(-4, 20))])
def test_split_by_range_covers_each_row_exactly_once(spark, ids):
    df = make_df(spark, "id bigint", [(n,) for n in ids])
    batches = [
        collect_sorted_rows(df.filter(predicate))
        for predicate in split_by_range(df, "id", 3).values()
    ]
    assert [n for batch in batches for (n,) in batch] == ids
    assert len(batches) == min(3, len(ids))
