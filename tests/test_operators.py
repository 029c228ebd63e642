"""Test shared operators against brute-force results, with size limits lowered so small inputs are partitioned."""

import random
import statistics
import subprocess
import sys
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barlake.analytics import intraday
from barlake.audits.dimension import build_change_log
from barlake.audits.plausibility import count_ticks_outside_range
from barlake.dashboard.risk import watchlist_correlations
from barlake.operators import rolling, skew
from barlake.operators.components import find_connected_components
from barlake.operators.day_sets import day_count, build_day_bitmaps, with_exists_flag
from barlake.operators.ranking import compute_medians, with_rank
from barlake.operators.slices import (
    RunningAggregate,
    with_running_aggregates,
    with_slice_ids,
)
from barlake.operators.versions import deduplicate_bars, upsert_rows
from barlake.schemas import OHLCV_COLUMNS, DOUBLE, LONG, TEXT, struct_of
from barlake.sources.dataset import Dataset
from barlake.sources.frames import create_dataframe
from tests.builders import (
    NAN,
    make_bar,
    values_by_date,
    make_daily_bars,
    day,
    frame,
    values,
)
from tests.comparing import assert_same_rows


def test_deduplicates_across_partitions_and_many_tickers(spark):
    bars = [
        make_bar(f"T{ticker}", day_number, high=None)
        for ticker in range(400)
        for day_number in range(3)
    ]
    deduplicated_df = deduplicate_bars(
        frame(spark, bars * 4).repartition(3), *OHLCV_COLUMNS
    )
    assert_same_rows(
        deduplicated_df, frame(spark, bars).select(*deduplicated_df.columns)
    )


def test_rolling_statistics_match_brute_force_across_window_lengths(spark):
    rng = random.Random(0)
    prices = [round(rng.uniform(900_000, 900_001), 2) for _ in range(250)]
    prices[20] *= 100
    lengths = (2, 7, 30, 45, 101, 180)
    means_df = rolling.with_moving_averages(
        frame(spark, make_daily_bars("A", prices)), {f"mean{n}": n for n in lengths}
    )
    pdf = (
        rolling.with_moving_stddevs(means_df, {f"deviation{n}": n for n in lengths})
        .orderBy("date")
        .toPandas()
    )

    for length in lengths:
        windows = [
            prices[max(end - length, 0) : end] for end in range(1, len(prices) + 1)
        ]
        np.testing.assert_allclose(
            pdf[f"mean{length}"], list(map(statistics.fmean, windows)), rtol=1e-13
        )
        np.testing.assert_allclose(
            pdf[f"deviation{length}"],
            [NAN, *map(statistics.stdev, windows[1:])],
            atol=1e-8,
        )


def test_null_volumes_count_toward_window_but_not_mean(spark):
    volumes = [None, None, 100, 300, 600, None, None, None, 100, 301]
    bars = frame(
        spark,
        [
            make_bar("A", day_number, volume=volume)
            for day_number, volume in enumerate(volumes)
        ],
    )
    signals = rolling.with_volume_signal(bars, length=3)
    assert values_by_date(signals, "avg_volume_3d") == [
        None,
        None,
        100,
        200,
        333,
        450,
        600,
        None,
        100,
        201,
    ]
    assert values(signals.where("volume_signal = 'high_volume'"), "volume") == [
        301,
        600,
    ]


def test_large_volumes_do_not_overflow_or_lose_precision(spark):
    volumes = [2**63 - 1, 2**63 - 2, 1, 3 * 2**61 + 1, 2**61, 3 * 2**61, 7, 8]
    bars = frame(
        spark,
        [
            make_bar("A", day_number, volume=volume)
            for day_number, volume in enumerate(volumes)
        ],
    )
    signals = rolling.with_volume_signal(bars, length=2)
    assert values_by_date(signals, "avg_volume_2d")[1:] == [
        (prev + curr + 1) // 2 for prev, curr in pairwise(volumes)
    ]
    assert values(signals.where("volume_signal = 'high_volume'"), "volume") == [
        3 * 2**61 + 1
    ]


def test_day_bitmaps_handle_word_boundaries_and_pre_epoch_dates(spark):
    day_numbers = [*range(-20_160, -20_020), *range(130)]
    bitmaps_df = build_day_bitmaps(
        frame(spark, [make_bar("A", day_number) for day_number in day_numbers[::3] * 2])
    )
    probe_df = frame(
        spark,
        [make_bar(ticker, day_number) for ticker in "AB" for day_number in day_numbers],
    )
    matched_df = with_exists_flag(probe_df, bitmaps_df, "found").where("found")
    assert values(matched_df, "ticker", "date") == [
        ("A", day(day_number)) for day_number in day_numbers[::3]
    ]
    assert bitmaps_df.agg(F.sum(day_count())).first()[0] == len(day_numbers[::3])


def test_upsert_matches_null_keys(spark):
    schema = struct_of(key=TEXT, value=LONG)
    target_df = create_dataframe(spark, [(None, 1), ("a", 1)], schema)
    updates_df = create_dataframe(spark, [(None, 2), ("b", 2)], schema)
    assert values(upsert_rows(target_df, updates_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
    ]


def make_random_values(count):
    rng = random.Random(count)
    edge_cases = (0.0, -0.0, 1.0, 1.0 + 2**-52, 5e-324, -5e-324, 1e300, -1e300)
    return [
        rng.choice((rng.gauss(0, 1), rng.uniform(7, 7.01), rng.choice(edge_cases)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("nulls_first", [True, False])
def test_ranks_match_full_sort(spark, nulls_first):
    rows = [
        (i % 3, value) for i, value in enumerate(make_random_values(900) + [None] * 20)
    ]
    df = create_dataframe(spark, rows, struct_of(group=LONG, value=DOUBLE))
    ranked = with_rank(
        df, "value", "rank", by=["group"], nulls_first=nulls_first
    ).toPandas()
    expected = ranked.groupby("group")["value"].rank(
        "min", False, "top" if nulls_first else "bottom"
    )
    assert len(ranked) == len(rows)
    assert ranked["rank"].tolist() == expected.tolist()


def test_medians_are_exact_for_odd_and_even_counts(spark):
    groups = {count: make_random_values(count) for count in (1, 2, 3, 4, 501, 800)}
    rows = [
        (count, value)
        for count, group_values in groups.items()
        for value in group_values
    ]
    result = compute_medians(
        create_dataframe(spark, rows, struct_of(group=LONG, value=DOUBLE)),
        "value",
        "median",
        by="group",
    )
    assert dict(values(result)) == {
        count: statistics.median(group_values) for count, group_values in groups.items()
    }


@pytest.mark.parametrize("in_one_partition", [True, False])
def test_connected_components_handle_long_chains_cycles_and_hubs(
    spark, in_one_partition
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", in_one_partition)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 299)),
        *combinations(range(300, 305), 2),
        (400, 400),
    ]
    roots = find_connected_components(
        create_dataframe(session, edges, struct_of(a=LONG, b=LONG))
    )
    non_root_nodes = [*range(1, 100), *range(201, 300), *range(301, 305)]
    assert values(roots) == [(node, node // 100 * 100) for node in non_root_nodes]


def test_salting_hubs_preserves_connected_components(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    # Hub 1 has the second-smallest node ID in its component, and hub 199 has the largest in its own.
    edges = [(1, node) for node in range(100)] + [
        (199, node) for node in range(100, 199)
    ]
    roots = find_connected_components(
        create_dataframe(session, edges, struct_of(a=LONG, b=LONG)), max_rows=2
    )
    assert values(roots) == [
        (node, node // 100 * 100) for node in range(200) if node % 100
    ]


RETURNS = st.sampled_from([NAN, NAN, 0.0, 0.1, 99.0]) | st.integers(-500, 500).map(
    lambda bps: bps / 10_000
)


@pytest.mark.parametrize(
    ("time", "number"),
    [
        ("0", "if(id = 7, 1000000000000000000, id)"),
        ("if(id < 9990, 5, id)", "hash(id)"),
    ],
)
def test_slices_stay_balanced_with_outlier_id_or_skewed_timestamps(spark, time, number):
    df = spark.range(10_050).selectExpr(
        "id < 10000 AS key", f"{time} AS time", f"{number} AS number", "1L AS one"
    )
    order_cols = ["time", "number"]

    sliced_df = with_slice_ids(
        df, skew.find_hot_keys(df, ["key"], 100), ["key"], order_cols, 100
    )
    assert max(values(sliced_df.groupBy("key", "_slice").count(), "count")) <= 200

    actual_df = with_running_aggregates(
        df,
        {"place": RunningAggregate(F.sum, "one")},
        key=["key"],
        order=order_cols,
        slice_rows=100,
    )
    expected_running_count = F.count("*").over(
        Window.partitionBy("key").orderBy(*order_cols)
    )
    assert_same_rows(actual_df, df.withColumn("place", expected_running_count))


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")

    joined_df = skew.join_salted(skewed_df, lookup_df, ["key"], "left", max_rows=20)

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            values(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 600
    )


def test_falls_back_to_shuffle_join_when_hot_keys_exceed_broadcast_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    ticks = Dataset(spark, odd_tables).ticks()
    assert_same_rows(
        intraday.running_vwap(ticks, slice_rows=1), intraday.running_vwap(ticks)
    )
