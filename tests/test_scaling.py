"""Tests that the skew-safe primitives match naive implementations and distribute hot keys."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from swipelake.scaling.components import connected_components
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.hot_keys import compute_block_boundaries
from swipelake.scaling.lookup import SALT, KeySalter, lookup_join
from swipelake.scaling.ordered import (
    LastBefore,
    MaxBefore,
    MomentsBefore,
    OrderedRows,
    SumBefore,
    Total,
)
from swipelake.scaling.ranks import flag_top_percent, medians
from swipelake.scaling.staging import (
    MAX_BROADCAST_BYTES,
    discards_intermediates,
    scratch_folder,
    stage,
)
from tests.builders import session_options, make_df, values
from tests.comparison import physical_plan

COLUMNS = {"id": "bigint", "key": "string", "at": "int", "value": "double"}


@pytest.fixture
def series():
    """Return rows with two hot keys (one null), tied timestamps and long runs of null values."""
    rng = random.Random(1)
    rows = []
    for row_id in range(600):
        at = rng.choice((5, rng.randrange(40)))
        value = None if at < 3 or 20 < at < 30 else 1e9 + rng.randrange(100) / 8
        rows.append(
            (row_id, rng.choice(("hot", "hot", None, f"cold {row_id % 50}")), at, value)
        )
    return rows


@pytest.fixture
def skewed(spark):
    """Return a million rows with the same timestamp, a third of which share one hot key."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 50_000)
    return spark.range(1_000_000).select("id", key.alias("key"), lit(0).alias("at"))


def test_blockwise_windows_match_sequential_scan_per_key(spark, as_if_huge, series):
    ordered = OrderedRows.of(make_df(spark, series, **COLUMNS), ["key"], ["at", "id"])
    assert len(ordered.hot_keys) >= 2
    result = ordered.accumulate(
        before=SumBefore("value"),
        total=Total("value"),
        last=LastBefore("value"),
        history=MomentsBefore("value"),
    )
    values_by_key = defaultdict(list)
    actual = result.rows.orderBy("at", "id").collect()
    assert len(actual) == len(series)
    for row in actual:
        preceding = values_by_key[row.key]
        assert (row.before, row.history.size) == (sum(preceding), len(preceding))
        assert row.last == (preceding[-1] if preceding else None)
        if preceding:
            sum_squared_deviations = statistics.pvariance(preceding) * len(preceding)
            assert row.history.scatter == pytest.approx(
                sum_squared_deviations, rel=1e-6
            )
            assert (row.history.low, row.history.high) == (
                min(preceding),
                max(preceding),
            )
        if row.value is not None:
            preceding.append(row.value)
    assert all(row.total == (sum(values_by_key[row.key]) or None) for row in actual)


def test_blockwise_windows_order_rows_with_null_ids(spark, as_if_huge):
    rows = [(None if i % 2 else i, "hot", i // 2, 1.0) for i in range(200)]
    ordered = OrderedRows.of(make_df(spark, rows, **COLUMNS), ["key"], ["at", "id"])
    result_df = ordered.accumulate(
        before=SumBefore("value"), latest=MaxBefore("at")
    ).rows
    expected = [(i, (i - 1) // 2 if i else None) for i in range(200)]
    assert (
        ordered.hot_keys
        and values(result_df, "before", "latest", by="before") == expected
    )


def test_blockwise_windows_scale_to_thousands_of_blocks(spark, as_if_huge):
    df = spark.range(60_000).select(
        "id", (col("id") % 3).alias("key"), lit(0).alias("at")
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": "4096"}):
        ordered = OrderedRows.of(df, ["key"], ["at", "id"])
    assert ordered.blocked.select("_block").distinct().count() > 10_000
    numbered_df = ordered.accumulate(before=SumBefore(lit(1))).rows
    assert values(numbered_df, "before", by="id") == [i // 3 for i in range(60_000)]


def test_window_blocks_split_hot_key(skewed):
    sizes_df = (
        OrderedRows.of(skewed, ["key"], ["at", "id"])
        .blocked.groupBy("key", "_block")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 60_000


def test_salting_splits_hot_key(skewed):
    salter = KeySalter(skewed, ["key"], "id")
    sizes_df = salter.spread(skewed).groupBy("key", SALT).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 60_000
    assert salter.replicate(skewed.select("key").distinct()).count() < 50_050


def test_block_boundaries_are_independent_of_partitioning(skewed):
    assert compute_block_boundaries(
        skewed, ["key"], ["id"]
    ) == compute_block_boundaries(skewed.repartition(5), ["key"], ["id"])


def test_medians_are_exact(spark, as_if_huge, series):
    non_null_rows = [row for row in series if row[3] is not None]
    df = make_df(spark, non_null_rows, **COLUMNS)
    result_df = medians(df, ["key"], ["value", "id"], col("at"), "median")
    weighted = defaultdict(list)
    for _, key, weight, value in non_null_rows:
        weighted[key] += [value] * weight
    assert dict(result_df.collect()) == {
        key: statistics.median(group) for key, group in weighted.items()
    }


@pytest.mark.parametrize(("size", "flagged"), [(200, 2), (201, 3)])
def test_top_percent_rounds_row_count_up(spark, as_if_huge, size, flagged):
    df = spark.range(size).select(
        col("id").alias("trans_id"), (col("id") % 2).alias("score")
    )
    top_df = flag_top_percent(df, "score", 1, "is_top").filter("is_top")
    assert values(top_df, "trans_id") == [1, 3, 5][:flagged]


def test_top_percent_ranks_only_candidate_rows(spark):
    size = 100_000
    score = (col("id") * 7919 % size).alias("score")
    df = spark.range(size, numPartitions=7).select(col("id").alias("trans_id"), score)
    with mock.patch.object(OrderedRows, "of", wraps=OrderedRows.of) as ranking_spy:
        flagged_df = flag_top_percent(df, "score", 1, "is_top")
    stats_df = flagged_df.groupBy("is_top").agg(
        count("*").alias("rows"), F.min("score").alias("low")
    )
    assert values(stats_df, "rows", "low", by="is_top") == [(99_000, 0), (1000, 99_000)]
    assert ranking_spy.call_args.args[0].count() < 1050


@pytest.mark.parametrize("percent", [0, 1, 20, 50, 80, 95, 100])
def test_top_percent_cutoff_handles_tied_null_and_non_finite_scores(
    spark, as_if_huge, percent
):
    ranked_scores = [None, math.inf, 0.5, 0.0, -1.0, -math.inf, math.nan]
    rows = [(i, ranked_scores[i % 7]) for i in range(70)]
    df = make_df(spark, rows, trans_id="bigint", score="double")
    top_ids = sorted(range(70), key=lambda i: i % 7)[: math.ceil(70 * percent / 100)]
    actual = values(flag_top_percent(df, "score", percent, "is_top"), "is_top")
    assert actual == [i in top_ids for i in range(70)]


@pytest.mark.parametrize("limit", [10**6, 1000])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, as_if_huge, series, limit
):
    names = {"hot": "x" * 2000, None: "nameless", "cold 3": "three"}
    lookup = stage(make_df(spark, names.items(), key="string", name="string"))
    with session_options(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        joined_df = lookup_join(
            make_df(spark, series, **COLUMNS), lookup, ["key"], "left", "id"
        )
    assert ("Broadcast" in physical_plan(joined_df)) == (limit > 2000)
    assert values(joined_df, "name", by="id") == [
        names.get(key) for _, key, *_ in series
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    chain, star = range(1000), range(-500, -1)
    edges = [
        *zip(chain, chain[1:]),
        *((-7, leaf) for leaf in star),
        (2**62, 5000),
        (9000, 9000),
    ]
    members = defaultdict(set)
    labels = connected_components(make_df(spark, edges, a="bigint", b="bigint"))
    for node, component in labels.frame.collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [set(star), set(chain), {5000, 2**62}]
    assert all(component in nodes for component, nodes in members.items())


def test_stage_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with stage(spark.range(5), highest=F.max("id")) as staged:
        staging_dir = Path(staged.folder.uri)
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert (staged.rows, staged.totals, staged.frame.count()) == (
            5,
            {"highest": 4},
            5,
        )
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_discards_intermediates_preserves_result_and_input(spark):
    intermediates = []

    @discards_intermediates
    def transform(source):
        intermediates.append(stage(source.frame.filter("id > 0")))
        return stage(intermediates[0].frame), source

    result, source = transform(stage(spark.range(3)))
    assert (
        result.frame.count(),
        source.frame.count(),
        intermediates[0].folder.exists(),
    ) == (2, 3, False)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "staged")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
