"""Tests for approximate queries against exact results, and for models on held-out data."""

import itertools
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tapedeck import LOAN_FEED
from tapedeck.models.anomalies import rank_anomalous_records
from tapedeck.models.balance import score_balances
from tapedeck.models.column_names import suggest_column_names
from tapedeck.models.load_size import flag_anomalous_loads
from tapedeck.models.metrics import metrics_table
from tapedeck.queries import estimates
from tapedeck.queries.dates import ARRIVAL_HISTORY_END, LOAD_HISTORY_END
from tapedeck.queries.shared_sql import PAYLOAD, is_number
from tapedeck.reports import similar_loads as similarity
from tapedeck.session import create_small_df
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.dataset import Dataset
from tapedeck.sources.stage import LINES_SCHEMA, LISTING_SCHEMA
from tests.builders import (
    HEADER,
    make_timestamp,
    make_bronze_df,
    line,
    load,
    make_loan,
    make_loans,
    collect_sorted,
)
from tests.compare import connect
from tests.odd_data import write_edge_case_export


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def export(request, data_root, tmp_path_factory):
    if request.param == "ordinary":
        return str(data_root / "sf0.1")
    export_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_export(export_dir)
    return str(export_dir)


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


def query_export(export, sql):
    with connect(export) as connection:
        return connection.sql(sql).fetchall()


def metrics(warehouse):
    return dict(collect_sorted(metrics_table(warehouse).read(), "metric", "value"))


def test_approx_distinct_loans_are_within_five_percent(spark, export):
    ids_by_group = defaultdict(list)
    for servicer, month, loan_id in query_export(
        export, "SELECT servicer_name, file_month, loan_id FROM bronze_loans"
    ):
        for group in [
            ("MONTH", servicer, month),
            ("SERVICER", servicer, None),
            ("TOTAL", None, None),
        ]:
            if loan_id is not None:
                ids_by_group[group].append(loan_id)
    estimated = collect_sorted(estimates.approx_distinct_loans(spark, export))
    assert Counter(row[:3] for row in estimated) == Counter(ids_by_group.keys())
    for *group, row_count, approx_loans in estimated:
        ids = ids_by_group[tuple(group)]
        assert row_count == len(ids)
        assert approx_loans >= 1 and abs(approx_loans - len(set(ids))) <= max(
            3, 0.05 * len(set(ids))
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, export):
    exact = {}
    for measure, expr in {
        "balance": "balance",
        "interest_rate": "replace(interest_rate, '%', '')",
    }.items():
        sql = f"SELECT file_month, list({expr}) FROM bronze_loans WHERE {is_number(expr)} GROUP BY ALL"
        exact |= {
            (month, measure): sorted(map(float, raw_values))
            for month, raw_values in query_export(export, sql)
        }
    estimated = collect_sorted(estimates.approx_amount_quantiles(spark, export))
    assert len(estimated) == 5 * len(exact)
    for month, measure, percentile, count, estimate in estimated:
        values = exact[month, measure]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_frequent_values_finds_all_heavy_hitters_within_count_tolerance(
    spark, export
):
    estimated = collect_sorted(estimates.approx_frequent_values(spark, export))
    for column in ("loan_id", "business_key", "servicer_name", "state"):
        sql = f"SELECT {column}, count(*) FROM bronze_loans WHERE {column} IS NOT NULL GROUP BY ALL"
        exact = dict(query_export(export, sql))
        total, approx_counts = sum(exact.values()), {
            row[1]: row[2:] for row in estimated if row[0] == column
        }
        assert {
            value for value, count in exact.items() if count >= 0.01 * total
        } <= set(approx_counts)
        for value, (count, value_total) in approx_counts.items():
            assert value_total == total and exact[value] >= 0.005 * total
            assert abs(count - exact[value]) <= math.ceil(0.002 * total)


def compute_exact_similarities(payloads_by_load):
    pairs = itertools.combinations(sorted(payloads_by_load.items()), 2)
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in pairs
        if not x.isdisjoint(y)
    }


def assert_finds_similar(actual_pairs, exact):
    expected_pairs = {pair for pair, score in exact.items() if score >= 0.8}
    missed = expected_pairs - {(a, b) for a, b, _ in actual_pairs}
    assert expected_pairs and len(actual_pairs) == len(expected_pairs) - len(missed)
    assert len(missed) <= math.ceil(0.05 * len(expected_pairs)) and all(
        exact[pair] < 1 for pair in missed
    )
    assert all(score == pytest.approx(exact[a, b]) for a, b, score in actual_pairs)


def test_near_duplicate_loads_match_exact_jaccard_similarity(spark, export):
    sql = f"SELECT file_unique_key, list(hash([{PAYLOAD}])) FROM bronze_loans GROUP BY ALL"
    exact = compute_exact_similarities(
        {key: set(payloads) for key, payloads in query_export(export, sql)}
    )
    assert_finds_similar(
        collect_sorted(estimates.near_duplicate_loads(spark, export)), exact
    )


def test_finds_near_duplicate_loads_across_tiles_and_shards(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(similarity, "_TILE_SIZE", 3)
    monkeypatch.setattr(similarity, "_SHARD_SIZE", 10)
    loads = [load(f"f{i}", make_loans(38 + i % 4, first=i % 12)) for i in range(36)]
    exact = compute_exact_similarities(
        {rows[0][3]: {row[6:] for row in rows} for rows in loads}
    )
    assert_finds_similar(
        collect_sorted(
            similarity.find_similar_loads(make_bronze_df(spark, *loads), LOAN_FEED)
        ),
        exact,
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.expected_row_count_model,
        estimates.expected_balance_model,
        estimates.renamed_column_suggestions,
        estimates.record_anomaly_scores,
    ],
)
def test_model_outputs_on_edge_cases_are_finite_and_independent_of_partitioning(
    spark, tmp_path, query
):
    write_edge_case_export(tmp_path)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.enabled", False)
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = collect_sorted(query(spark, str(tmp_path)))
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert rows == collect_sorted(query(other_session, str(tmp_path)))


def test_per_pool_load_size_model_outperforms_global_baseline(data):
    warehouse = data.working_copy("bronze")
    scores = flag_anomalous_loads(warehouse, LOAD_HISTORY_END).collect()
    model_metrics = metrics(warehouse)
    assert model_metrics["median_error"] == statistics.median(
        abs(s.record_count - s.expected_rows) for s in scores
    )
    assert model_metrics["median_error"] <= 0.8 * model_metrics["baseline_median_error"]
    assert 0 < sum(s.flagged for s in scores) <= 0.25 * len(scores)
    assert all(
        s.expected_rows / 2 <= s.lower_limit < s.expected_rows < s.upper_limit
        for s in scores
    )


def test_load_size_is_predicted_per_pool_with_global_fallback_for_unseen_pools(
    spark, warehouse
):
    sizes = {"a": 10, "b": 40}
    train_loads = [
        load(f"{pool}/f", make_loans(size), make_timestamp(month))
        for pool, size in sizes.items()
        for month in (1, 2, 3)
    ]
    holdout_loads = [
        load(f"{pool}/f", make_loans(10), make_timestamp(9)) for pool in "abc"
    ]
    warehouse.bronze.append(make_bronze_df(spark, *train_loads, *holdout_loads))
    scores_df = flag_anomalous_loads(warehouse, make_timestamp(6))
    assert collect_sorted(scores_df, "pool", "expected_rows", "flagged") == [
        ("a", 10, False),
        ("b", 40, True),
        ("c", 25, False),
    ]
    assert flag_anomalous_loads(warehouse, make_timestamp(1)).count() == 0


def test_balance_model_outperforms_previous_balance_baseline(data):
    warehouse = data.working_copy("bronze")
    scores = score_balances(warehouse, LOAD_HISTORY_END.date()).collect()
    baseline = [
        abs(s.balance - s.previous_balance) / max(s.balance, s.previous_balance)
        for s in scores
    ]
    assert len(scores) >= 500 and all(0 < s.expected_balance < math.inf for s in scores)
    assert statistics.median(s.anomaly_score for s in scores) < 0.5 * float(
        statistics.median(baseline)
    )
    assert sum(s.anomaly_score > 0.5 for s in scores) <= 0.05 * len(scores)
    assert metrics(warehouse)["baseline_median_error"] == pytest.approx(
        float(statistics.median(baseline)), rel=0.01
    )


def test_misplaced_decimal_point_scores_high_without_target_leakage(spark, warehouse):
    def make_monthly_record(loan_id, month):
        multiplier = 10 if (loan_id, month) == ("typo", 6) else 1
        balance = (
            None
            if (loan_id, month) == ("gap", 5)
            else f"{multiplier * 1000 * 0.99**month:.2f}"
        )
        return make_loan(loan_id, month, balance=balance)

    loan_ids = ("sound", "typo", "gap")
    loads = [
        load(f"f{month}", [make_monthly_record(loan_id, month) for loan_id in loan_ids])
        for month in range(1, 7)
    ]
    warehouse.bronze.append(make_bronze_df(spark, *loads))
    valid_row, typo_row = collect_sorted(
        score_balances(warehouse, make_timestamp(6).date()),
        "loan_id",
        "expected_balance",
        "anomaly_score",
    )
    assert (
        valid_row[1] == typo_row[1]
        and valid_row[2] < 0.001
        and typo_row[2] == pytest.approx(0.9, abs=0.001)
    )
    assert score_balances(warehouse, make_timestamp(2).date()).count() == 0


def test_column_name_suggestions_are_accurate_on_held_out_files(data):
    warehouse = data.working_copy("expected_columns")
    suggestions = suggest_column_names(
        data.stage(), warehouse, ARRIVAL_HISTORY_END
    ).collect()
    is_correct = [
        s.suggested_name == s.column_name
        for s in suggestions
        if s.column_name in data.contract.names
    ]
    assert len(is_correct) >= 100 and statistics.mean(is_correct) >= 0.9
    assert metrics(warehouse)["accuracy"] == pytest.approx(statistics.mean(is_correct))
    assert all(
        s.suggested_name in data.contract.names and 0 <= s.confidence <= 1
        for s in suggestions
    )


def test_column_name_suggestions_ignore_header_name_and_position(spark, warehouse):
    records = [line(payload) for payload in make_loans(5)]
    reversed_records = ["|".join(record.split("|")[::-1]) for record in records]
    contents = {
        "old": [HEADER, *records],
        "same": [HEADER, *records],
        "mirrored": ["|".join("abcdefghi"), *reversed_records],
    }
    stage = ArchivedStage(
        create_small_df(
            spark,
            [(path, 0, make_timestamp(1 if path == "old" else 9)) for path in contents],
            LISTING_SCHEMA,
        ),
        create_small_df(
            spark,
            [(path, *row) for path in contents for row in enumerate(contents[path], 1)],
            LINES_SCHEMA,
        ),
    )
    suggestions = collect_sorted(
        suggest_column_names(stage, warehouse, make_timestamp(6)).drop("column_name")
    )
    assert [row[2:] for row in suggestions[:9]] == [row[2:] for row in suggestions[9:]][
        ::-1
    ]
    assert [row[2] for row in suggestions[9:]] == HEADER.split("|")
    assert suggest_column_names(stage, warehouse, make_timestamp(1)).count() == 0


def test_injected_anomalies_rank_first_with_correct_reason(spark, warehouse):
    anomalies = {
        "balance": "9" * 11,
        "interest_rate": "24%",
        "state": None,
        "servicer_name": "",
        "updated_at": "never",
    }
    anomalous_loans = [
        make_loan(column, **{column: value}) for column, value in anomalies.items()
    ]
    warehouse.bronze.append(
        make_bronze_df(spark, load("a", [*make_loans(100), *anomalous_loans]))
    )
    ranked = collect_sorted(
        rank_anomalous_records(warehouse),
        "review_rank",
        "loan_id",
        "main_reason",
        "anomaly_score",
    )
    assert [row[0] for row in ranked] == list(range(1, 106))
    assert {row[1:3] for row in ranked[:5]} == {
        (column, column) for column in anomalies
    }
    assert [row[3] for row in ranked] == pytest.approx([math.log(104)] * 5 + [0] * 100)
