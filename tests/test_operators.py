"""Test the skew-handling operators against brute-force references on synthetic data."""

import string
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from doortally.functions.clock import DAY, HOUR, MINUTE, SECOND, floor_to
from doortally.operators.graph import connected_components, build_overlap_graph
from doortally.operators.joins import join_dimension, salted_join
from doortally.operators.passages import partition_by_time_slice
from doortally.operators.sequences import sessionize, with_previous
from doortally.operators.spelling import find_closest_names
from doortally.reports.callers import unknown_door_suggestions
from doortally.reports.flow import HOT_SLICE_WIDTH, count_groups, find_peak_flow
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    run_query,
    collect_sorted_rows,
)

PARAMETRIZE_SKEW_THRESHOLD = pytest.mark.parametrize("busy_rows", [1, 10**6])


def make_duplicated_passages(spark, instants):
    """Create passages for one door at the given epoch microseconds, with every row duplicated."""
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=instant) for instant in instants
    ]
    return create_df(
        spark,
        "passages",
        [(passage_id, "north", ts, ts) for passage_id, ts in enumerate(timestamps)] * 2,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    dimension = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        salted_join(facts, dimension, ["key"], how)
    ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    facts = session.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined = salted_join(facts, session.range(30_000).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 30_000 / 10


def test_only_small_dimensions_are_broadcast(spark):
    facts = spark.range(10**7)
    assert "BroadcastHashJoin" in get_executed_plan(
        join_dimension(facts, spark.range(10), ["id"], "left")
    )
    assert "Broadcast" not in get_executed_plan(
        join_dimension(facts.limit(10), spark.range(10**9), ["id"], "left")
    )


@pytest.mark.parametrize("slice_width", [2, 7, 50, 10_000])
def test_sessionize_is_independent_of_slice_width(spark, slice_width):
    rng = Random(slice_width)
    instants_by_key = {
        "dense": range(-300, 300, 3),
        "mixed": rng.sample(range(-300, 300), 200),
        None: [0, 3, 7],
    }
    expected = []
    for key, instants in instants_by_key.items():
        for instant in sorted(instants):
            if expected and expected[-1][0] == key and instant - expected[-1][2] <= 3:
                expected[-1] = (key, expected[-1][1], instant, expected[-1][3] + 1)
            else:
                expected.append((key, instant, instant, 1))
    rows = [
        (key, instant, 1)
        for key, instants in instants_by_key.items()
        for instant in instants
    ]
    instants = spark.createDataFrame(rows, "key STRING, instant BIGINT, n BIGINT")
    assert_same_rows(
        collect_sorted_rows(
            sessionize(instants, ["key"], 3, {"n": F.sum("n")}, slice_width)
        ),
        expected,
    )


@PARAMETRIZE_SKEW_THRESHOLD
def test_continuous_passages_form_one_group_across_hour_and_day_boundaries(
    spark, busy_rows
):
    continuous = range(21 * HOUR, 26 * HOUR, 3 * SECOND)
    double_trigger = 24 * HOUR - SECOND // 10
    isolated = 27 * HOUR
    groups = count_groups(
        make_duplicated_passages(
            spark, [*continuous, *continuous, double_trigger, isolated]
        ),
        busy_rows,
    )
    assert [row[2:] for row in collect_sorted_rows(groups)] == [
        (1, len(continuous), len(continuous) + 1, len(continuous)),
        (1, 1, 0, 1),
    ]


def test_time_slicing_spreads_hot_hour_and_collapses_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    passages = make_duplicated_passages(
        session, [*range(0, HOUR, SECOND), *[HOUR] * 3000]
    )
    sliced = partition_by_time_slice(
        passages, floor_to("instant", HOT_SLICE_WIDTH), busy_rows=1000
    )
    partition_sizes = [
        size for _, size in sliced.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3601 and max(partition_sizes) < 1400


@PARAMETRIZE_SKEW_THRESHOLD
@pytest.mark.parametrize("minutes", [1, 15, 100])
def test_peak_flow_matches_brute_force(spark, minutes, busy_rows):
    rng, width = Random(minutes), minutes * MINUTE
    counts = Counter(
        rng.randrange(20 * HOUR, 28 * HOUR, 20 * SECOND) for _ in range(900)
    )
    expected = []
    for day in (0, 1):
        day_instants = sorted(
            instant for instant in counts.elements() if instant // DAY == day
        )
        window_counts = [
            sum(start <= instant < start + width for instant in day_instants)
            for start in day_instants
        ]
        start = datetime(1970, 1, 1) + timedelta(
            microseconds=day_instants[window_counts.index(max(window_counts))]
        )
        expected.append(
            ("north", start.date(), len(day_instants), start, max(window_counts))
        )
    assert (
        collect_sorted_rows(
            find_peak_flow(
                make_duplicated_passages(spark, counts.elements()), width, busy_rows
            )
        )
        == expected
    )


def test_with_previous_crosses_slice_boundaries(spark):
    rng = Random(0)
    rows = sorted({(rng.choice("aab"), rng.randrange(1000)) for _ in range(400)})
    lagged = [
        None,
        *(a[1] if a[0] == b[0] else None for a, b in zip(rows, rows[1:], strict=False)),
    ]
    slice_levels = [[floor(col("t") / 8)], [floor(col("t") / 100)]]
    result = with_previous(
        spark.createDataFrame(rows, "key STRING, t BIGINT"),
        ["key"],
        ["t"],
        col("t"),
        slice_levels,
    )
    assert collect_sorted_rows(result) == [
        (*row, previous) for row, previous in zip(rows, lagged, strict=True)
    ]


def reference_connected_components(edges):
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert dict(actual.collect()) == {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_overlap_graph_is_independent_of_block_size(spark, block_size):
    rng = Random(1)
    days = [rng.sample(range(9), rng.randint(3, 6)) for _ in range(60)]
    fingerprints = {
        node: {(day, rng.randint(-2, 2) if node % 3 else 0) for day in days[node]}
        for node in range(60)
    }
    fingerprints |= {
        near_duplicate: {(day, 0) for day in rng.sample(range(9), 8)}
        for near_duplicate in range(60, 100)
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if len(fingerprints[a] & fingerprints[b]) >= 3
    ]
    roots = reference_connected_components(edges)
    expected = [
        (node, sum(b + 1 for a, b in edges if a == node), roots[node])
        for node in fingerprints
    ]
    schema = "node BIGINT, weight BIGINT, marks ARRAY<STRUCT<day: INT, mark: BIGINT>>"
    nodes = spark.createDataFrame(
        [(node, node + 1, sorted(values)) for node, values in fingerprints.items()],
        schema,
    )
    assert len(set(roots.values())) > 1
    assert collect_sorted_rows(build_overlap_graph(nodes, 3, block_size)) == expected


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        previous, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(row[-1] + 1, previous[j] + 1, previous[j - 1] + (char_a != char_b))
            )
    return row[-1]


def reference_closest_name(name, catalog):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    query, *normalized_catalog = (
        text.strip(" \t").translate(ascii_lower) for text in (name, *catalog)
    )
    pairs = zip(normalized_catalog, catalog, strict=True)
    candidates = [
        (edit_distance(query, text), original)
        for text, original in pairs
        if abs(len(text) - len(query)) <= 2
    ]
    distance, suggestion = min(candidates, default=(3, None))
    return (suggestion, distance) if distance <= 2 else (None, None)


def test_closest_names_match_brute_force_with_many_near_ties(spark):
    rng = Random(0)
    names = sorted(
        {"".join(rng.choices("abB é🚪\t", k=rng.randint(0, 9))) for _ in range(700)}
    )
    rng.shuffle(names)
    catalog = [*names[:150], "ab" * 40]
    queries = [*names[150:], "ba" * 40, "É", "z" * 5000]
    dfs = [
        spark.createDataFrame([(name,) for name in side], "name STRING")
        for side in (queries, catalog)
    ]
    assert_same_rows(
        collect_sorted_rows(find_closest_names(*dfs, "name")),
        [(name, *reference_closest_name(name, catalog)) for name in queries],
    )


def test_closest_names_handle_long_names_and_shared_prefixes(spark):
    long_name = "".join(Random(0).choices("abcé🚪", k=4000))
    prefixed_names = [f"door {number:04}" for number in range(2000)]
    expected = [
        (f"{long_name[:7]}X{long_name[7:3000]}{long_name[3001:]}", long_name, 2),
        (f"XY{long_name}Z", None, None),
    ]
    expected += [
        (f"DOR {number:04}", f"door {number:04}", 1) for number in range(0, 2000, 2)
    ]
    expected += [
        (f"dooor {number:04}", f"door {number:04}", 1) for number in range(1, 2000, 2)
    ]
    join_sides = [
        [row[0] for row in expected],
        [long_name, long_name[::-1], *prefixed_names],
    ]
    dfs = [
        spark.createDataFrame([(name,) for name in side], "name STRING")
        for side in join_sides
    ]
    assert_same_rows(collect_sorted_rows(find_closest_names(*dfs, "name")), expected)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_unknown_door_suggestions_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    catalog = [row[0] for row in run_query(folder, "SELECT door_name FROM doors")]
    unknown = run_query(
        folder,
        "SELECT door_name, count(*) FROM requests ANTI JOIN doors USING (door_name) GROUP BY 1",
    )
    expected = [
        (name, count, *reference_closest_name(name, catalog))
        for name, count in unknown
        if name is not None
    ]
    assert_same_rows(
        collect_sorted_rows(unknown_door_suggestions(spark, folder)), expected
    )
