"""Test sketches against exact counts and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lit,
    timestamp_seconds,
    when,
)

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    connect_duckdb,
    data_dir,
    make_df,
    collect_rows,
)
from tickloom.models import market, visa
from tickloom.operators import hiring
from tickloom.plans import models
from tickloom.plans.hiring import approx_frequent_titles
from tickloom.plans.statements import prepend_shared_relations
from tickloom.plans.trading import approx_trade_size_quantiles
from tickloom.plans.visa_feed import approx_distinct_cases
from tickloom.schemas import BAR_SCHEMA, TICK_SCHEMA, VISA_APPLICATION_SCHEMA

CUTOFF_DATE = date(2021, 1, 1)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture
def learnable(folder, odd_dir) -> bool:
    """Return True for the sample data only; the edge-case ("odd") rows are random and have no signal to learn."""
    return folder != odd_dir


def query_relation(folder: str, relation: str, query: str) -> list[tuple]:
    return collect_rows(
        connect_duckdb(folder)
        .sql(prepend_shared_relations(f"-- uses: {relation}\n{query}"))
        .to_arrow_table()
    )


def test_trade_size_quantiles(spark, folder):
    volumes = dict(
        query_relation(
            folder,
            "real_trades",
            "SELECT symbol, list_sort(list(volume)) FROM real_trades GROUP BY 1",
        )
    )
    estimates = collect_rows(approx_trade_size_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        symbol: len(sizes) for symbol, sizes in volumes.items()
    }
    for symbol, count, *quantiles in estimates:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert size in volumes[symbol]
            assert (
                bisect_left(volumes[symbol], size) <= (probability + 0.002) * count + 1
            )
            assert (
                bisect_right(volumes[symbol], size) >= (probability - 0.002) * count - 1
            )


def test_distinct_cases(spark, folder):
    daily_cases = query_relation(
        folder,
        "applications",
        """SELECT company, arrived_at::DATE, list(case_number) FROM applications
           WHERE company IS NOT NULL AND case_number IS NOT NULL GROUP BY ALL""",
    )
    seen_cases = defaultdict(set)
    estimates = collect_rows(approx_distinct_cases(spark, folder))
    for (company, day, cases), row in zip(
        sorted(daily_cases), sorted(estimates), strict=True
    ):
        seen_cases[company].update(cases)
        assert row[:3] == (company, day, len(cases))
        assert row[3:] == pytest.approx(
            (len(set(cases)), len(seen_cases[company])), rel=0.05
        )


def test_case_sketches_stay_small_and_accurate(spark):
    applications = spark.range(300_000).select(
        lit("ACME").alias("company"),
        timestamp_seconds(col("id") % 2 * 86_400).alias("arrived_at"),
        (col("id") % 200_001).cast("string").alias("case_number"),
    )
    sketches = hiring.build_daily_case_sketches(applications)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    last_day = max(collect_rows(hiring.estimate_distinct_cases(sketches)))
    assert last_day[3:] == pytest.approx((150_000, 200_001), rel=0.03)


def test_frequent_titles(spark, folder):
    counts = Counter(
        title
        for (title,) in query_relation(
            folder, "applications", "SELECT title FROM applications"
        )
        if title
    )
    total = counts.total()
    frequent_titles = collect_rows(approx_frequent_titles(spark, folder))
    assert {title for title, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in frequent_titles
    }
    for title, estimate, record_count in frequent_titles:
        assert counts[title] >= 0.005 * total
        assert (estimate, record_count) == (
            pytest.approx(counts[title], abs=0.002 * total),
            total,
        )


def test_frequent_titles_with_long_tail_exceeding_sketch_capacity(spark):
    row_id = col("id")
    title = (
        when(row_id % 100 == 0, "common")
        .when(row_id % 250 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    frequent_titles = collect_rows(
        hiring.find_frequent_titles(
            spark.range(500_000).select(title.alias("job_title"))
        )
    )
    assert frequent_titles == [("common", pytest.approx(5000, abs=1000), 500_000)]


def test_wage_model(spark, folder, learnable):
    result = models.wage_model(spark, folder)
    positive_wage_sql = "FROM cases WHERE annual_wage > 0 AND received_date"
    holdout_rows = query_relation(
        folder,
        "cases",
        f"SELECT case_number, annual_wage {positive_wage_sql} >= '2021-01-01'",
    )
    assert_rows_equal(result.drop("predicted_wage"), holdout_rows)
    wages, predicted = np.array([row[1:] for row in collect_rows(result)]).T
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    if learnable:
        [(median_wage,)] = query_relation(
            folder,
            "cases",
            f"SELECT median(annual_wage) {positive_wage_sql} < '2021-01-01'",
        )
        assert np.median(np.abs(np.log(predicted / wages))) <= 0.6 * np.median(
            np.abs(np.log(median_wage / wages))
        )


def test_denial_model(spark, folder, learnable):
    result = models.case_denial_model(spark, folder)
    decided_cases_sql = """SELECT case_number, status = 'denied' FROM cases
                 WHERE status IN ('denied', 'certified', 'certified - withdrawn') AND received_date >= '2021-01-01'"""
    assert_rows_equal(
        result.drop("denial_probability"),
        query_relation(folder, "cases", decided_cases_sql),
    )
    denied, probabilities = np.array([row[1:] for row in collect_rows(result)]).T
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if learnable:
        roc_auc = (
            np.sign(
                np.subtract.outer(
                    probabilities[denied == 1], probabilities[denied == 0]
                )
            ).mean()
            + 1
        ) / 2
        assert roc_auc >= 0.7


def test_occupation_model(spark, folder, learnable):
    cases_sql = """SELECT case_number, nullif(soc_code[:7], ''), lower(job_title), received_date
               FROM cases WHERE job_title IS NOT NULL"""
    cases = query_relation(folder, "cases", cases_sql)
    training_labels = {
        case: code
        for case, code, _, received in cases
        if code and received and received < CUTOFF_DATE
    }
    rows = collect_rows(models.soc_code_model(spark, folder))
    assert_rows_equal(
        [row[:2] for row in rows],
        [case[:2] for case in cases if case[0] not in training_labels],
    )
    assert {row[2] for row in rows} <= set(training_labels.values())
    titles = {case[0]: case[2] for case in cases}
    assert len({(titles[case], code) for case, _, code in rows}) == len(
        {titles[row[0]] for row in rows}
    )
    if learnable:
        assert (
            np.mean([actual == predicted for _, actual, predicted in rows if actual])
            >= 0.8
        )


def test_visa_models_handle_high_cardinality_soc_codes(spark):
    code = col("id") % 3000
    applications = spark.range(12_000).select(
        col("id").alias("record_id"),
        col("id").cast("string").alias("case_number"),
        lit(utc_timestamp("10:00")).alias("arrived_at"),
        when(col("id") < 9000, date(2020, 1, 1))
        .otherwise(CUTOFF_DATE)
        .alias("received_date"),
        format_string("trade%d specialist%d", code, code % 100).alias("job_title"),
        format_string("71-%04d", code).alias("soc_code"),
        (30_000.0 + code * 50).alias("wage_range_from"),
        *(
            lit("Year").alias(name)
            for name in ("wage_unit_of_pay", "wage_level", "worksite_state", "company")
        ),
    )
    assert (
        visa.predict_occupations(applications, CUTOFF_DATE)
        .filter("known_code = predicted_code")
        .count()
        == 3000
    )
    errors = visa.predict_wages(applications, CUTOFF_DATE).selectExpr(
        "abs(ln(predicted_wage / annual_wage)) AS error"
    )
    assert errors.filter("error < 0.15").count() > 2900


def test_range_forecast(spark, folder, learnable):
    result = models.bar_range_forecast(spark, folder)
    expected = [
        (symbol, bar[0], math.log(bar[2] / bar[3]), math.log(prev_bar[2] / prev_bar[3]))
        for symbol, series in brute_force.get_valid_range_series(
            brute_force.read_served_bars(folder)
        ).items()
        for prev_bar, bar in zip(series, series[1:], strict=False)
        if bar[0] >= datetime(2024, 2, 27)
    ]
    assert_rows_equal(result.drop("predicted_range"), expected)
    actual, previous, predicted = np.array([row[2:] for row in collect_rows(result)]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if learnable:
        assert (
            np.abs(predicted - actual).mean() <= 0.85 * np.abs(previous - actual).mean()
        )


def test_range_forecast_has_no_lookahead_bias(spark):
    def predict_holdout_ranges(final_high: float) -> list[tuple]:
        bars = [
            (
                utc_timestamp(f"10:{minute:02}", 26),
                "A",
                1.0,
                10.0,
                10.1 + minute % 7 / 10,
                10.0,
                10.0,
            )
            for minute in range(60)
        ]
        bars += [
            (utc_timestamp("10:00"), "A", 1.0, 10.0, 10.3, 10.0, 10.0),
            (utc_timestamp("10:01"), "A", 1.0, 10.0, final_high, 10.0, 10.0),
        ]
        forecast = market.forecast_ranges(
            make_df(spark, BAR_SCHEMA, bars), date(2024, 2, 27)
        )
        return collect_rows(forecast.select("ts", "predicted_range"))

    assert_rows_equal(predict_holdout_ranges(10.1), predict_holdout_ranges(50.0))


def test_segments(spark, folder):
    result = models.symbol_segments(spark, folder)
    features_sql = """SELECT symbol, ln(count(*)), avg(ln(last_px * volume)),
                         ln(count(*) / count(DISTINCT date_trunc('minute', trade_time)))
                  FROM real_trades GROUP BY symbol"""
    assert_rows_equal(
        result.drop("segment"), query_relation(folder, "real_trades", features_sql)
    )
    rows = np.array([row[1:] for row in collect_rows(result)])
    points = rows[:, :3] / rows[:, :3].std(axis=0)
    segments = rows[:, 3].astype(int)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def compute_kmeans_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points - centroids[:, None]) ** 2).sum(axis=2).argmin(axis=0)
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=0)
        return compute_squared_distances(labels).min(axis=0).sum()

    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=0) == segments
    ).mean() >= 0.95
    assert compute_squared_distances(segments).min(axis=0).sum() <= 2 * min(
        map(compute_kmeans_cost, range(200))
    )


@pytest.mark.parametrize("earlier_cases", [0, 1])
def test_visa_models_with_zero_or_one_training_row(spark, earlier_cases):
    case = {
        "arrived_at": utc_timestamp("10:00"),
        "case_status": "Denied",
        "job_title": "",
        "soc_code": "71-2011",
    }
    case |= {"record_id": 1, "wage_range_from": 50.0, "wage_unit_of_pay": "Hour"}
    training_rows = [
        {**case, "case_number": "old", "received_date": date(2020, 1, 1)}
    ] * earlier_cases
    applications = make_df(
        spark,
        VISA_APPLICATION_SCHEMA,
        [*training_rows, {**case, "case_number": "new", "received_date": CUTOFF_DATE}],
    )
    assert (
        0
        < visa.predict_wages(applications, CUTOFF_DATE).first()["predicted_wage"]
        < math.inf
    )
    assert (
        0
        < visa.predict_denials(applications, CUTOFF_DATE).first()["denial_probability"]
        < 1
    )
    assert_rows_equal(
        visa.predict_occupations(applications, CUTOFF_DATE),
        [("new", "71-2011", "71-2011" if training_rows else None)],
    )


def test_fewer_symbols_than_segments(spark):
    ticks = [
        {
            "symbol": f"S{px}",
            "last_px": px,
            "volume": 1.0,
            "trade_time": utc_timestamp("10:00"),
        }
        for px in (1.0, 9.0)
    ]
    assert sorted(
        row["segment"]
        for row in market.segment_symbols(make_df(spark, TICK_SCHEMA, ticks)).collect()
    ) == [0, 1]
