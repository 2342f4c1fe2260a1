"""Compare the skew-resistant operators with simple reference implementations."""

import statistics
from collections import defaultdict
from collections.abc import Iterator
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
)

from lossbook.functions.draws import hash_uniform
from lossbook.operators import ordered
from lossbook.operators.dedupe import first_per_key, distinct_anti_join
from lossbook.operators.graph import connected_components, follow_links
from lossbook.operators.lookup import join_lookup
from lossbook.operators.medians import (
    approximate_medians,
    exact_medians,
    fill_with_medians,
)
from lossbook.operators.outliers import flag_outliers, find_outliers_iteratively
from lossbook.plans.losses.queries import iterative_outlier_flags
from lossbook.schemas import IMPACT
from lossbook.sql_definitions import sql_for
from lossbook.operators.sampling import sample_by_hash
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)


def test_first_per_key_treats_null_as_a_key(spark):
    df = create_df(
        spark, "key string, seq int", [("a", 2), ("a", 1), (None, 4), (None, 3)]
    )
    assert set(collect_values(first_per_key(df, ["key"], ["seq"]), "seq")) == {1, 3}


def test_distinct_anti_join_deduplicates_unmatched_rows(spark):
    left_df = create_df(spark, "key int", [(1,), (1,), (2,), (2,)])
    right_df = create_df(spark, "key int", [(2,), (2,), (3,)])
    assert collect_rows(distinct_anti_join(left_df, right_df, "key")) == [{"key": 1}]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("inner", True), ("anti", False)]
)
def test_join_lookup_matches_standard_join(spark, how, match_nulls):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    join_condition = expr("key <=> other" if match_nulls else "key = other")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), join_condition, how
    ).drop("other")
    joined_df = join_lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_in_order_matches_window_functions(spark, keys):
    rng = Random(3)
    values = [None] * 60 + [1, 2]
    df = create_df(
        spark,
        "key string, seq int, value int",
        [
            (
                rng.choice(["hot", None, str(rng.randrange(300))]),
                seq,
                rng.choice(values),
            )
            for seq in rng.sample(range(9000), 3000)
        ],
    )
    value = col("value")
    amount = coalesce("value", lit(0))
    window = Window.partitionBy(*keys).orderBy(desc("seq"))
    expected_df = df.withColumns(
        {
            "place": row_number().over(window),
            "total": F.sum(amount).over(window),
            "latest": last(value, ignorenulls=True).over(window),
            "before": lag(value).over(window),
            "after": lead(value).over(window),
        }
    )
    actual_df = ordered.scan_in_order(
        df,
        keys,
        [-col("seq")],
        place=ordered.row_number(),
        total=ordered.running_total(amount),
        latest=ordered.latest_value(value),
        before=ordered.previous_value(value),
        after=ordered.next_value(value),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_exact_medians_match_reference_across_distributions(spark):
    rng = Random(5)
    groups = {
        "single": [4.0],
        "far apart": [-1e300, 1e-300, 5.0, 1e300],
        "around zero": [-0.0, 0.0, -1e-9, 1e-9, 3.0],
        "one hot value": [7.0] * 500 + [rng.random() for _ in range(500)],
        "one band": [1000 + rng.random() for _ in range(1001)],
        None: [rng.lognormvariate(5, 3) * rng.choice([1, 1, -1]) for _ in range(2000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, amount double", [*rows, ("no values", None)])
    medians_df = exact_medians(df, "amount", ["key"])
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(collect_values(medians_df, "key", "median")) == expected


@pytest.mark.parametrize(
    ("medians_of", "match_nulls", "fills"),
    [(exact_medians, True, [2.5, 2.5]), (approximate_medians, False, [2.0, None])],
)
def test_imputes_with_exact_or_approximate_medians(
    spark, medians_of, match_nulls, fills
):
    amounts = [1.0, 2.0, 3.0, 10.0, None]
    df = create_df(
        spark,
        "key string, amount double, was_missing boolean",
        [(key, amount, amount is None) for key in ("a", None) for amount in amounts],
    )
    medians_df = medians_of(df, "amount", ["key"])
    imputed_df = fill_with_medians(df, "amount", medians_df, match_nulls=match_nulls)
    assert (
        collect_values(imputed_df.filter("was_missing").orderBy(desc("key")), "amount")
        == fills
    )


def test_constant_and_single_value_groups_have_no_outliers(spark):
    rows = [("constant", 0.1)] * 3 + [("single", 5.0), (None, 1.0), (None, 9.0)]
    rows += [("spread", 0.0)] * 9 + [("spread", -50.0)]
    flagged_df = flag_outliers(
        create_df(spark, "key string, amount double", rows), "amount", ["key"]
    )
    flags = dict(collect_values(flagged_df, "amount", "is_outlier"))
    assert flags == {
        0.1: False,
        5.0: None,
        1.0: None,
        9.0: None,
        0.0: False,
        -50.0: True,
    }


def compute_expected_outliers(
    amounts: list[float],
) -> Iterator[tuple[float, int, float, float]]:
    """Yield each outlier with its pass number and that pass's mean and standard deviation."""
    for pass_no in range(1, 6):
        if len(amounts) < 2:
            return
        mean, std = statistics.mean(amounts), statistics.stdev(amounts)
        outliers = [amount for amount in amounts if abs(amount - mean) > 2 * std]
        yield from ((amount, pass_no, mean, std) for amount in outliers)
        amounts = [amount for amount in amounts if amount not in outliers]


@pytest.mark.usefixtures("either_join")
def test_iterative_outliers_match_reference_implementation(spark):
    rng = Random(8)
    groups = {
        "long tail": [rng.lognormvariate(3, 2) for _ in range(400)],
        "both sides": [rng.gauss(0, 1) for _ in range(200)],
        "constant after one pass": [0.1] * 30 + [99.0],
        "single": [1.0],
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    df = create_df(spark, "key string, amount double", [*rows, (None, 1e9)])
    outliers_df = find_outliers_iteratively(df, "amount", ["key"])
    expected = [
        (key, *outlier)
        for key, amounts in groups.items()
        for outlier in compute_expected_outliers(amounts)
    ]
    assert_same_rows(
        collect_rows(outliers_df),
        [dict(zip(outliers_df.columns, row)) for row in expected],
    )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_iterative_outlier_flags_use_first_record_per_incident(request, spark, data):
    data_dir = request.getfixturevalue(data)
    losses = defaultdict(list)
    for incident in run_sql(data_dir, sql_for("booked_incidents")):
        if None not in (incident["risk_category"], incident[IMPACT]):
            losses[incident["risk_category"]].append(incident[IMPACT])
    outliers_df = iterative_outlier_flags(spark, data_dir).drop("incident_id")
    expected = [
        (key, *outlier)
        for key, amounts in losses.items()
        for outlier in compute_expected_outliers(amounts)
    ]
    assert_same_rows(
        collect_rows(outliers_df),
        [dict(zip(outliers_df.columns, row)) for row in expected],
    )


@pytest.mark.usefixtures("either_join")
def test_follow_links_resolves_terminal_nodes_and_detects_cycles(spark):
    chain = {i: i + 1 for i in range(300)}
    cycles = {1000: 1000, 1001: 1002, 1002: 1003, 1003: 1001, 1004: 1001}
    paths_df = follow_links(
        create_df(spark, "node int, target int", {**chain, **cycles}.items())
    )
    assert set(collect_values(paths_df, "node", "end", "hops")) == {
        *[(node, 300, 300 - node) for node in chain],
        *[(node, None, None) for node in cycles],
    }


@pytest.mark.usefixtures("either_join")
def test_finds_connected_components_across_topologies(spark):
    ids = Random(2).sample(range(10_000), 700)
    path = ids[:400]
    star = ids[400:690]
    ring = ids[690:698]
    pair = ids[698:]
    edges = [
        *zip(path, path[1:]),
        *[(leaf, star[0]) for leaf in star],
        tuple(pair),
        tuple(pair),
    ]
    edges += [*zip(ring, [*ring[1:], ring[0]]), (-1, -1), (-2, None)]
    components = defaultdict(set)
    for row in collect_rows(
        connected_components(create_df(spark, "node int, target int", edges))
    ):
        components[row["component"]].add(row["node"])
    assert sorted(components.values(), key=len) == [
        set(pair),
        set(ring),
        set(star),
        set(path),
    ]


@pytest.mark.parametrize("size", [1, 40, 9_000])
def test_sample_by_hash_returns_rows_with_lowest_hash_values(spark, size):
    df = spark.range(5_000)
    expected_ids = collect_values(df.orderBy(hash_uniform("id")), "id")[:size]
    assert (
        collect_values(sample_by_hash(df.repartition(3), "id", size), "id")
        == expected_ids
    )
