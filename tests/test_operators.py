"""Test the generic operators against brute-force results, including large-input code paths."""

import logging
import math
import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyboard.operators.concurrency import once, run_concurrently
from tallyboard.operators.graphs import connected_components, trace_to_roots
from tallyboard.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    join_dimension,
    prefilter_by_batch_keys,
)
from tallyboard.operators.medians import exact_median
from tallyboard.operators.ranking import build_top_list
from tallyboard.operators.validation import (
    InvalidResult,
    log_report,
    require_exact_keys,
)
from tallyboard.operators.windows import (
    R30_CURRENT,
    R30_PRIOR,
    YTD,
    Calendar,
    sum_by_window,
)
from tallyboard.reporting import Period
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed_facts(spark):
    """A third of the rows have key 7, about a tenth have a null key, and the rest are unique."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id END AS key"
    )
    return spark.range(60_000).selectExpr("id AS fact", key_expr)


def test_hot_keys_include_null(skewed_facts):
    assert find_hot_keys(skewed_facts, "key") == [7, None]
    assert find_hot_keys(skewed_facts, "fact") == []
    assert find_hot_keys(skewed_facts.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_above_broadcast_threshold_matches_plain_join(
    spark, no_broadcasts, skewed_facts, how
):
    dimension_df = spark.range(40_000).selectExpr("id AS key", "id * 2 AS value")
    assert not fits_broadcast(dimension_df)
    assert collect_sorted_rows(
        join_dimension(skewed_facts, dimension_df, "key", how)
    ) == collect_sorted_rows(skewed_facts.join(dimension_df, "key", how))


def test_join_dimension_spreads_hot_key_across_partitions(
    spark, no_broadcasts, skewed_facts
):
    joined_df = join_dimension(skewed_facts, spark.range(40_000).toDF("key"), "key")
    by_partition = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
    )
    assert max(count for _, count in by_partition.count().collect()) <= 20_000 / 2


def test_only_small_batch_is_broadcast_to_prefilter_large_table(spark):
    large_df = spark.range(5_000_000)
    small_df = spark.range(10, 99, 7)
    large_batch_df = spark.range(9, 4_000_000, 2)
    assert collect_sorted_rows(
        prefilter_by_batch_keys(large_df, small_df, "id")
    ) == collect_sorted_rows(small_df)
    assert prefilter_by_batch_keys(large_df, small_df.limit(0), "id").isEmpty()
    assert (
        prefilter_by_batch_keys(large_df, large_batch_df, "id").count() == 4_000_000 - 9
    )
    assert prefilter_by_batch_keys(small_df, large_df, "id") is small_df


@pytest.mark.parametrize("max_distinct", [3, 1_000_000])
def test_exact_median_matches_brute_force(spark, max_distinct):
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(20_000)],
        "odd": [rng.gauss(0, 1) for _ in range(5_001)],
        "tight": [1 + rng.random() * 1e-12 for _ in range(3_000)],
        "two_values": [1.0] * 2_000 + [9.0] * 2_000,
        "mostly_one": [5.0] * 3_000 + [rng.random() * 10 for _ in range(2_000)],
        "infinite": [1.0, math.inf, math.inf],
        "pair": [1.0, 4.0],
        None: [2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name STRING, x DOUBLE")
    medians = dict(exact_median(df, "x", ["name"], max_distinct).collect())
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def walk_to_root(parents: dict, node: int) -> tuple:
    for depth in range(len(parents) + 1):
        if node not in parents:
            return "broken", None, None
        if parents[node] is None:
            return "rooted", node, depth
        node = parents[node]
    return "loop", None, None


def test_trace_to_roots_handles_chains_of_any_length(spark):
    rng = random.Random(5)
    parents = {0: None, **{node: node - 1 for node in range(1, 700)}}
    parents |= {node: node + 1 for node in range(1000, 1300)}
    parents |= {node: 2000 + (node + 1) % 50 for node in range(2000, 2100)}
    parents |= {
        node: rng.choice([None, node, rng.randrange(3300)])
        for node in range(3000, 3300)
    }
    edges_df = spark.createDataFrame(parents.items(), "node BIGINT, parent BIGINT")
    expected = {node: walk_to_root(parents, node) for node in parents}
    tree_sizes = Counter(root for _, root, _ in expected.values() if root is not None)
    assert collect_sorted_rows(trace_to_roots(edges_df)) == [
        (node, state, root, depth, tree_sizes.get(root))
        for node, (state, root, depth) in expected.items()
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    path = rng.sample(range(1000, 1400), 400)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [
        *zip(path, path[1:]),
        (5000, 5000),
        *[(2999, leaf) for leaf in range(2000, 2200)],
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "scores, shown",
    [
        ([9, 8, 7, 6], 3),
        ([9, 8], 2),
        ([9, 8, 7, 7, 7, 7, 6], 6),
        ([5, 5, 5, 4], 3),
        ([1] * 9, 8),
    ],
)
def test_top_list_keeps_ties_up_to_row_limit(spark, scores, shown):
    scores_df = spark.createDataFrame(
        [(0, *pair) for pair in enumerate(scores)], "g INT, n INT, x INT"
    )
    top_df = build_top_list(scores_df, "x", ["g"], ["n"], lines=8)
    assert collect_sorted_rows(top_df, "n", "list_position") == [
        (n, n + 1) for n in range(shown)
    ]


def test_boundary_date_counts_in_both_windows(spark):
    days = [
        date(2026, 3, 21),
        date(2026, 3, 22),
        date(2026, 4, 21),
        date(2026, 5, 22),
        None,
    ]
    facts_df = spark.createDataFrame(
        [(day, 10**n) for n, day in enumerate(days)], "day DATE, x LONG"
    )
    calendar = Calendar.on(date(2026, 5, 21))
    totals_df = sum_by_window(facts_df, calendar, [R30_CURRENT, R30_PRIOR, YTD], ["x"])
    assert collect_sorted_rows(totals_df, "window_name", "x") == [
        ("r30_current", 100),
        ("r30_prior", 110),
        ("ytd", 111),
    ]


def test_period_resets_each_half_year_unless_specified(spark):
    rows = [(date(2026, 6, 30), 1), (date(2026, 7, 1), 2)]
    facts_df = spark.createDataFrame(rows, "day DATE, x INT")

    def collect_ytd_totals(period):
        calendar = Calendar.every(date(2026, 6, 29), date(2026, 7, 1), period=period)
        return [
            x
            for _, x in collect_sorted_rows(
                sum_by_window(facts_df, calendar, [YTD], ["x"]), "as_of", "x"
            )
        ]

    assert collect_ytd_totals(None) == [0, 1, 2]
    assert collect_ytd_totals(Period(date(2026, 1, 1), date(2026, 6, 30))) == [0, 1, 3]
    assert collect_ytd_totals(Period(date(2026, 7, 1), date(2026, 12, 31))) == [0, 0, 2]


@pytest.mark.parametrize("keys", [[0, 1], [0, 1, 2, 2], [0, 1, 2, 3]])
def test_rejects_missing_duplicate_and_unexpected_keys(spark, keys):
    with pytest.raises(InvalidResult):
        require_exact_keys(
            spark.createDataFrame([(key,) for key in keys], "id LONG"), spark.range(3)
        )


def test_failed_action_does_not_cancel_other_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_shared_action_runs_once(spark):
    calls = []
    action = once(lambda: calls.append(spark.range(3).count()) or len(calls))
    assert run_concurrently(spark, action, action, action) == [1, 1, 1]


def test_long_report_logs_row_count_and_path(spark, caplog):
    log_report(
        logging.getLogger("tallyboard"), spark.range(1200), "out/report", "row %(id)s"
    )
    assert caplog.messages[0].startswith("The table out/report lists 1200 ")
    assert caplog.messages[1] == "row 0"
