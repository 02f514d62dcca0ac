"""Test that skew-aware operators match a plain join or window and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tapedeck.operators.joins import broadcast_limit, lookup_join
from tapedeck.operators.records import BLOCK_LINES, add_group_row_numbers
from tapedeck.operators.running import (
    add_running_aggregates,
    max_preceding,
    min_following,
    add_global_row_numbers,
    sum_following,
    sum_preceding,
)
from tapedeck.session import using_setting
from tapedeck.storage.scratch import store
from tests.builders import collect_sorted
from tests.costs import count_shuffled_rows

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where 50% of keys are 0 and 10% are null. AQE coalescing is disabled to mimic large partitions."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 499 END AS key"
    with using_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield spark.range(NUM_ROWS).selectExpr(
            "id", key_expr, "nullif(hash(id) % 9, 0) AS value"
        )


def largest_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_lookup_join_matches_plain_join(spark, skewed, how, limit):
    lookup_df = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id AS found")
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        joined_df = lookup_join(skewed, lookup_df, "key", how)
        assert joined_df.columns[:3] == skewed.columns
        assert collect_sorted(joined_df) == collect_sorted(
            skewed.join(lookup_df, "key", how), *joined_df.columns
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcasts):
    lookup_df = spark.range(499).selectExpr("id AS key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_fraction(
            lookup_join(skewed, lookup_df, "key", spread_by="id")
        )
        < 0.25
    )


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, skewed, capsys
):
    lookup_df = spark.range(499).selectExpr(
        "id AS key", "repeat('x', 10000) AS padding"
    )
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        assert broadcast_limit(spark) == 2**20
        lookup_join(skewed, lookup_df, "key", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_running_aggregates_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = [
        *(zeroifnull(F.sum("value").over(frame)) for frame in (preceding, following)),
        F.max("value").over(preceding),
    ]
    expected_df = skewed.withColumns(
        dict(zip("abcd", [*window_exprs, lead("id").over(window)], strict=True))
    )
    actual_df = add_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        a=sum_preceding("value"),
        b=sum_following("value"),
        c=max_preceding("value"),
        d=min_following("id"),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert largest_partition_fraction(actual_df) < 0.25


def test_global_row_numbers_avoid_single_partition(skewed):
    numbered_df = add_global_row_numbers(skewed, ["id"], "number")
    assert collect_sorted(numbered_df, "id", "number") == [
        (i, i + 1) for i in range(NUM_ROWS)
    ]
    assert largest_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_group_row_numbers_continue_across_blocks_and_gaps(spark, skewed, limit):
    df = skewed.dropna(subset="key").withColumn(
        "position", col("id") * (BLOCK_LINES // 50)
    )
    expected_df = df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        numbered_df = add_group_row_numbers(
            df, spark.range(499).selectExpr("id AS key"), ["key"], "position", "number"
        )
        assert collect_sorted(numbered_df, "id", "number") == collect_sorted(
            expected_df, "id", "number"
        )
        assert largest_partition_fraction(numbered_df.filter("number >= 0")) < 0.25


def test_contiguous_rows_are_numbered_without_shuffle(spark, capsys):
    df = spark.range(5, 3 * BLOCK_LINES).selectExpr(
        "IF(id < 20000, 0L, 1L) AS key", "id AS position"
    )
    numbered_df = add_group_row_numbers(
        df, spark.range(2).selectExpr("id AS key"), ["key"], "position", "number"
    )
    numbered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (
        numbered_df.filter("number = position - IF(key = 0, 5, 20000)").count()
        == df.count()
    )


def test_contiguous_rows_are_not_sorted_when_groups_cannot_be_broadcast(
    spark, no_broadcasts, capsys
):
    df = spark.range(5, 3 * BLOCK_LINES).selectExpr(
        "IF(id < 20000, 0L, 1L) AS key", "id AS position"
    )
    numbered_df = add_group_row_numbers(
        df, spark.range(2).selectExpr("id AS key"), ["key"], "position", "number"
    )
    numbered_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "Broadcast" not in plan
    assert (
        numbered_df.filter("number = position - IF(key = 0, 5, 20000)").count()
        == df.count()
    )


def test_blocks_with_and_without_gaps_are_numbered_as_one_group(spark, no_broadcasts):
    gap, end = BLOCK_LINES + 7, 3 * BLOCK_LINES
    df = (
        spark.range(end)
        .filter(f"id <> {gap}")
        .selectExpr("0L AS key", "id AS position")
    )
    numbered_df = add_group_row_numbers(
        df, spark.range(1).selectExpr("id AS key"), ["key"], "position", "number"
    )
    correct_count = count_if(expr(f"number = position - IF(position > {gap}, 1, 0)"))
    assert tuple(numbered_df.agg(count("*"), correct_count).first()) == (
        end - 1,
        end - 1,
    )


def test_blocks_with_and_without_gaps_share_one_shuffle(spark, no_broadcasts):
    df = store(
        spark.range(NUM_ROWS).selectExpr(
            "id % 2 AS key", "IF(id % 2 = 0, id, id DIV 2) AS position"
        )
    ).rows
    numbered_df = add_group_row_numbers(
        df, spark.range(2).selectExpr("id AS key"), ["key"], "position", "number"
    )

    def check_row_numbers():
        expected = [
            (key, number) for key in range(2) for number in range(1, NUM_ROWS // 2)
        ]
        assert (
            collect_sorted(numbered_df.filter("number > 0"), "key", "number")
            == expected
        )

    assert count_shuffled_rows(spark, check_row_numbers) < 1.1 * NUM_ROWS


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_group_row_numbers_keep_duplicates_and_drop_null_keys_and_positions(
    spark, limit
):
    df = spark.sql(
        "VALUES (0, 1), (0, 5), (0, 5), (1, NULL), (1, 1), (1, 2), (NULL, 1) AS t(key, position)"
    )
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        numbered_df = add_group_row_numbers(
            df, df.select("key").distinct(), ["key"], "position", "number"
        )
        assert collect_sorted(numbered_df, "key", "position", "number") == [
            (0, 1, 0),
            (0, 5, 1),
            (0, 5, 2),
            (1, 1, 1),
            (1, 2, 2),
        ]
