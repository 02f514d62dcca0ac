"""Build SCD Type 2 history from late, duplicate and out-of-order updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from tapedeck.functions.values import read_instant
from tapedeck.operators.ranking import TIE_BREAKERS, latest_per_key
from tapedeck.operators.running import (
    add_running_aggregates_by_range,
    assign_range_partitions,
    max_preceding,
    min_following,
    sum_preceding,
)
from tapedeck.spec import RECORD_KEY, FeedSpec


def version_history(
    df: DataFrame, spec: FeedSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and validity period in which ``tracked_cols`` did not change.

    Versions are numbered from 1. Each is valid from its first update until the next version starts; the last is
    open-ended. Updates without a parseable timestamp are dropped, and those with the same key and timestamp are
    deduplicated using ``TIE_BREAKERS``.
    """
    key, order = [spec.key], ["valid_from"]
    parsed = df.select(
        *key,
        read_instant(spec.updated_at).alias("valid_from"),
        *tracked_cols,
        RECORD_KEY,
        *TIE_BREAKERS
    )
    updates = latest_per_key(parsed.dropna(subset=order), [*key, *order], TIE_BREAKERS)
    packed = updates.select(
        *key, *order, struct(*tracked_cols).alias("tracked"), RECORD_KEY
    )

    previous = max_preceding(struct("valid_from", "tracked"))
    lagged = add_running_aggregates_by_range(
        assign_range_partitions(packed, key, order), key, order, previous=previous
    )
    changes = lagged.filter("NOT tracked <=> previous.tracked").drop("previous")
    versions = add_running_aggregates_by_range(
        changes,
        key,
        order,
        earlier=sum_preceding(lit(1)),
        valid_to=min_following("valid_from"),
    )
    return versions.selectExpr(
        *key,
        "earlier + 1 AS version_number",
        "valid_from",
        "valid_to",
        "tracked.*",
        RECORD_KEY
    )
