"""Data quality reports for the loan records in bronze.

Exact distinct counts use multi-stage aggregation, starting at the finest grain, so a skewed loan, key or servicer
stays distributed across tasks until the final totals are computed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    min_by,
    regexp_replace,
    translate,
    trim,
    when,
)

from tapedeck.functions.lineage import content_digest
from tapedeck.functions.rules import violates_any_rule
from tapedeck.functions.states import normalize_state
from tapedeck.functions.times import month_number
from tapedeck.functions.values import read_instant, read_month
from tapedeck.loans import LOAN_FEED, LOAN_READERS
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.running import add_running_aggregates, max_preceding
from tapedeck.session import get_shuffle_partitions, cap_size_conf, using_setting
from tapedeck.spec import LOAD_KEY, RECORD_KEY
from tapedeck.storage.scratch import store

# Each column profiling task holds every distinct value it reads, so cap the input per task.
_PROFILE_TASK_BYTES = 8 * 1024**2
_PROFILE_TASK_CELLS = 2_000_000


def find_duplicate_business_keys(bronze: DataFrame) -> DataFrame:
    """Return the business keys that appear in more than one row.

    ``kind`` is ``REPEATED`` if all rows are equal, ``CONFLICT`` if the latest rows differ, and ``REVISED`` otherwise.
    """
    keyed = bronze.filter("business_key IS NOT NULL")
    key_counts = keyed.groupBy("business_key").agg(
        count("*").alias("row_count"), count_distinct(LOAD_KEY).alias("load_count")
    )
    versions = keyed.groupBy("business_key", "updated_at").agg(
        count_distinct(content_digest(LOAN_FEED.payload)).alias("payloads")
    )
    payload_counts = versions.groupBy("business_key").agg(
        expr("sum(payloads) AS payload_count"),
        expr(
            "max_by(payloads, struct(updated_at IS NULL, updated_at)) AS latest_payloads"
        ),
    )
    kind = "CASE WHEN payload_count = 1 THEN 'REPEATED' WHEN latest_payloads > 1 THEN 'CONFLICT' ELSE 'REVISED' END"
    return (
        key_counts.filter("row_count > 1")
        .join(payload_counts, "business_key")
        .selectExpr("*", f"{kind} AS kind")
    )


def find_business_key_mismatches(bronze: DataFrame) -> DataFrame:
    """Return the rows whose business key is not the concatenation of their loan ID and reporting month.

    ``kind`` is ``PADDING`` if only the month's format differs, ``OTHER_MONTH`` if the key contains a different month,
    and ``GARBLED`` otherwise.
    """
    columns = [RECORD_KEY, "file_name", "loan_id", "reporting_month", "business_key"]
    with_expected_key = bronze.selectExpr(
        *columns, "loan_id || reporting_month AS expected_key"
    )
    mismatches = with_expected_key.filter("business_key <> expected_key")
    key_suffix = "IF(startswith(business_key, loan_id), substr(business_key, length(loan_id) + 1), NULL)"
    key_month = read_month(expr(key_suffix))
    kind = when(isnull(key_month), "GARBLED").when(
        key_month == read_month("reporting_month"), "PADDING"
    )
    return mismatches.withColumn("kind", kind.otherwise("OTHER_MONTH"))


def compute_column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each payload column by file month: null, empty, distinct and unparseable counts, and maximum length.

    The result is materialized eagerly. The partition count scales with the table to keep task size bounded.
    """
    spark = bronze.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark),
        bronze.count() * len(LOAN_FEED.payload) // _PROFILE_TASK_CELLS + 1,
    )
    with (
        cap_size_conf(spark, "spark.sql.files.maxPartitionBytes", _PROFILE_TASK_BYTES),
        cap_size_conf(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _PROFILE_TASK_BYTES,
        ),
        using_setting(spark, "spark.sql.shuffle.partitions", num_tasks),
    ):
        return store(_profile_columns(bronze)).rows


def _profile_columns(bronze: DataFrame) -> DataFrame:
    unpivoted = bronze.unpivot(
        "file_month", list(LOAN_FEED.payload), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("file_month", "column_name", "value").agg(
        count("*").alias("n")
    )
    checks = [
        when(col("column_name") == name, isnull(parse("value")))
        for name, parse in LOAN_READERS.items()
    ]
    return (
        value_counts.withColumn("unreadable", coalesce(*checks))
        .groupBy("file_month", "column_name")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(IF(value IS NULL, n, 0)) AS null_count"),
            expr("sum(IF(value = '', n, 0)) AS empty_count"),
            expr("count(value) AS distinct_count"),
            expr("bigint(max(length(value))) AS max_length"),
            expr("sum(IF(unreadable AND value IS NOT NULL, n, 0)) AS unreadable_count"),
        )
    )


def build_servicer_scorecard(bronze: DataFrame) -> DataFrame:
    """Count each servicer's invalid and duplicate rows, loads it invalidated, and valid rows lost in invalid loads."""
    load_stats = store(
        bronze.groupBy("servicer_name", LOAD_KEY).agg(
            count("*").alias("n"),
            count_if(violates_any_rule(LOAN_FEED.rules)).alias("bad"),
        )
    )
    invalid_loads = (
        load_stats.rows.filter("bad > 0")
        .selectExpr(LOAD_KEY, "true AS spoiled")
        .distinct()
    )
    flagged = lookup_join(
        load_stats.rows,
        invalid_loads,
        LOAD_KEY,
        "left",
        size_bound=load_stats.byte_count,
    )
    error_counts = flagged.groupBy("servicer_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(bad) AS bad_rows"),
        expr("count_if(bad > 0) AS loads_spoiled"),
        expr("sum(IF(spoiled, n - bad, 0)) AS good_rows_lost"),
    )
    payloads = bronze.select(
        "servicer_name", "loan_id", content_digest(LOAN_FEED.payload).alias("digest")
    ).distinct()
    distinct_counts = payloads.groupBy(col("servicer_name").alias("name")).agg(
        count("*").alias("payloads"), count_distinct("loan_id").alias("loan_count")
    )
    return error_counts.join(
        distinct_counts, expr("servicer_name <=> name")
    ).selectExpr(
        "servicer_name",
        "row_count",
        "loan_count",
        "bad_rows",
        "loads_spoiled",
        "good_rows_lost",
        "row_count - payloads AS repeated_rows",
    )


def profile_late_records(bronze: DataFrame) -> DataFrame:
    """Count total and out-of-order rows by servicer and months of delay.

    A row is out of order if an earlier load already contained a newer version of the loan.
    """
    months_late = month_number(read_month("file_month")) - month_number(
        read_month("reporting_month")
    )
    arrivals = bronze.select(
        "loan_id",
        "loaded_at",
        read_instant("updated_at").alias("instant"),
        "servicer_name",
        months_late.alias("months_late"),
    )
    counts = arrivals.groupBy(arrivals.columns).count()
    # Rows with the same load time sort by ascending update time, so a preceding newer version is from an earlier load.
    with_latest = add_running_aggregates(
        counts, ["loan_id"], arrivals.columns[1:], newest=max_preceding("instant")
    )
    return with_latest.groupBy("servicer_name", "months_late").agg(
        expr("sum(count) AS row_count"),
        expr(
            "sum(IF(loan_id IS NOT NULL AND newest > instant, count, 0)) AS out_of_order_rows"
        ),
    )


def audit_state_normalization(bronze: DataFrame, state_names: DataFrame) -> DataFrame:
    """Compare the clean view's normalization of each raw state value against the full lookup table."""
    spellings = state_names.selectExpr(
        "*", "posexplode(array(state_name, state_code)) AS (preference, spelling)"
    )
    lookup = spellings.groupBy("spelling").agg(
        min_by("state_code", "preference").alias("looked_up")
    )
    # Avoid upper(): it maps some non-ASCII letters to ASCII, which could falsely match a state name.
    join_key = translate(
        regexp_replace(trim("state"), " +", " "), ascii_lowercase, ascii_uppercase
    )
    state_counts = (
        bronze.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(count("*").alias("row_count"))
    )
    normalized = state_counts.withColumns(
        {"tidied": normalize_state("state"), "spelling": join_key}
    )
    joined = normalized.join(lookup, "spelling", "left")
    return joined.selectExpr(
        "state",
        "row_count",
        "tidied",
        "looked_up",
        """CASE WHEN looked_up IS NULL THEN 'UNKNOWN'
                WHEN looked_up = tidied THEN 'AGREES'
                WHEN tidied = state THEN 'MISSED'
                ELSE 'WRONG' END AS finding""",
    )
