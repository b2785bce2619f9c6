"""Approximate queries meet their stated error bounds; exact checks by brute force."""

import pytest
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.plans import features, profiling, summaries, trip_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_routes_within_five_percent(spark, data):
    got = {r.pu_borough: r.distinct_routes
           for r in profiling.approx_distinct_routes(spark, data).collect()}
    joined = trip_rows.join_zones_job(spark, data).filter(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    exact = {None: joined.select("pu_location_id", "do_location_id").distinct().count()}
    for r in (joined.filter(F.col("pu_borough").isNotNull()).groupBy("pu_borough")
              .agg(F.count_distinct("pu_location_id", "do_location_id").alias("n")).collect()):
        exact[r.pu_borough] = r.n
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_duration_quantiles_rank_bounds(spark, data):
    hours = sorted(r.duration_h for r in trip_rows.trip_durations(spark, data)
                   .filter(F.col("duration_h").isNotNull()).collect())
    n = len(hours)
    got = profiling.approx_duration_quantiles(spark, data).orderBy("q").collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99]
    assert [r.value_h for r in got] == sorted(r.value_h for r in got)
    for r in got:
        ranks = [i for i, h in enumerate(hours, 1) if h == r.value_h]
        assert ranks, "value is not an input value"
        assert min(abs(i - r.q * n) for i in ranks) <= 0.01 * n + 1


def test_zone_medians_rank_bounds(spark, data):
    full = features.trip_features_full(spark, data).select("pu_location_id", "duration_h").toPandas()
    got = summaries.approx_zone_duration_median(spark, data).toPandas()
    assert len(got) == full.pu_location_id.nunique()
    for row in got.itertuples():
        values = sorted(full[full.pu_location_id == row.pu_location_id].duration_h)
        assert row.trips == len(values)
        ranks = [i for i, v in enumerate(values, 1) if v == row.median_h]
        tolerance = max(1.0, 0.01 * row.trips)
        assert ranks and min(abs(i - 0.5 * row.trips) for i in ranks) <= tolerance + 0.5


def test_shuffle_positions_are_a_permutation(spark, data):
    shuffled = summaries.shuffle_trips(spark, data)
    n = features.trips_enriched(spark, data).count()
    stats = shuffled.agg(F.min("position"), F.max("position"), F.count_distinct("position"),
                         F.count(F.lit(1))).first()
    assert tuple(stats) == (0, n - 1, n, n)


def test_heavy_routes_bounds(spark, data):
    raw = sources.raw_trips(spark, data).filter(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    n = raw.count()
    exact = {(r.PULocationID, r.DOLocationID): r["count"]
             for r in raw.groupBy("PULocationID", "DOLocationID").count().collect()}
    got = {(r.pu_location_id, r.do_location_id): r.est_count
           for r in profiling.approx_heavy_routes(spark, data).collect()}
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n
