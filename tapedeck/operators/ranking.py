"""Rank record versions and deduplicate to the latest one per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from tapedeck.functions.values import read_instant
from tapedeck.spec import FeedSpec

Ranking = Sequence[Column | str]

# Lineage columns break ties between versions with the same update time; greater values rank higher.
TIE_BREAKERS = ("file_name", "file_row_number", "loaded_at")


def by_text(spec: FeedSpec) -> Ranking:
    """Rank versions lexicographically by source update time, without applying UTC offsets. Nulls rank highest."""
    return [isnull(spec.updated_at), spec.updated_at, *TIE_BREAKERS]


def rank_by_timestamp(spec: FeedSpec) -> Ranking:
    """Rank versions by parsed update timestamp. Null or unparseable values rank lowest."""
    return [read_instant(spec.updated_at), *TIE_BREAKERS]


def build_ranking_struct(
    ranking: Ranking, payload_columns: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts by ``ranking`` and includes ``payload_columns`` under their original names."""
    ranking_names = [term for term in ranking if isinstance(term, str)]
    sort_fields = [
        term if isinstance(term, str) else term.alias(f"_rank{i}")
        for i, term in enumerate(ranking)
    ]
    return struct(
        *sort_fields, *(name for name in payload_columns if name not in ranking_names)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ranking: Ranking, **aggregates: Column
) -> DataFrame:
    """Keep the highest-ranking row for each key, and add ``aggregates`` computed over all of the key's rows.

    Uses an aggregate instead of a window to avoid skew on hot keys: each task shuffles only one candidate per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(build_ranking_struct(ranking, value_columns)).alias("_best"), *agg_exprs
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in df.columns), *aggregates
    )
