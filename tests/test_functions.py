"""Column expressions and small operators on hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabflow.functions.geo import haversine_m, utm_projection
from cabflow.functions.numeric import average_speed, round_half_even, steady_mean
from cabflow.functions.text import normalize_name
from cabflow.functions.time import calendar_parts, round_to_hour
from cabflow.operators.clean import drop_negative, sigma_filter
from cabflow.operators.profile import predicate_counts, top_k, value_counts


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_round_to_hour_ties_go_to_even_hour(spark):
    df = spark.createDataFrame(
        [(ts("2026-01-01 00:30:00"),), (ts("2026-01-01 01:30:00"),), (ts("2026-01-01 02:30:00"),),
         (ts("2026-01-01 02:30:01"),), (ts("2026-01-31 23:30:00"),), (ts("2026-01-01 02:29:59"),),
         (None,)],
        "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_hour(F.col("t"))).collect()]
    assert got == [ts("2026-01-01 00:00"), ts("2026-01-01 02:00"), ts("2026-01-01 02:00"),
                   ts("2026-01-01 03:00"), ts("2026-02-01 00:00"), ts("2026-01-01 02:00"), None]


def test_round_half_even_uses_the_scaled_double(spark):
    df = spark.createDataFrame([(1.015,), (8.345,), (0.125,), (0.005,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [1.01, 8.35, 0.12, 0.0, -2.68]  # -2.675 * 100 is exactly -267.5


def test_average_speed_turns_zero_and_infinite_into_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.004, 1.0), (1.0, -0.5),
                                (None, 1.0), (1e308, 1e-10)], "d double, h double")
    got = [r[0] for r in df.select(average_speed(F.col("d"), F.col("h"))).collect()]
    assert got == [None, None, None, None, -2.0, None, None]


def test_calendar_parts_ignore_seconds(spark):
    df = spark.createDataFrame([(ts("2026-01-31 23:45:59"),)], "t timestamp_ntz")
    parts = calendar_parts(F.col("t"), "p_")
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first().asDict()
    assert row == {"p_hour": 23.0, "p_minute": 45.0, "p_month": 1.0, "p_day": 31.0,
                   "p_minutes_after_midnight": 1425.0}


def test_drop_negative_keeps_zero_and_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,), (2.0,)], "x double")
    assert sorted(drop_negative(df, "x").collect(), key=str) == sorted(
        [(0.0,), (None,), (2.0,)], key=str)


def test_sigma_filter_keeps_everything_without_spread(spark):
    one = spark.createDataFrame([(5.0,)], "x double")
    assert sigma_filter(one, "x").count() == 1
    const = spark.createDataFrame([(0.1,)] * 7, "x double")
    assert sigma_filter(const, "x").count() == 7


def test_sigma_filter_bounds_are_inclusive(spark):
    # mean 0, sample deviation 1 for (-1, 0, 1) repeated; a bound of 1 sigma
    vals = [(-1.0,), (0.0,), (1.0,)]
    df = spark.createDataFrame(vals, "x double")
    assert sigma_filter(df, "x", k=1.0).count() == 3


def test_predicate_counts_treat_null_as_false(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (None,)], "x double")
    row = predicate_counts(df, {"neg": F.col("x") < 0}).first()
    assert (row.true_count, row.false_count) == (1, 2)


def test_value_counts_merge_signed_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (2.5,), (float("nan"),), (None,)], "x double")
    got = {r.x: (r.n, r.position) for r in value_counts(df, "x", "n").collect()}
    assert got == {0.0: (2, 1), 2.5: (1, 2)}


def test_top_k_keeps_signed_order(spark):
    df = spark.createDataFrame([(-5.0, 1), (1.0, 2), (2.0, 3)], "r double, id int")
    got = [(row.rank, row.r) for row in top_k(df, 2, [F.col("r").desc(), F.col("id")]).collect()]
    assert got == [(1, 2.0), (2, 1.0)]


def test_normalize_name(spark):
    df = spark.createDataFrame([("  Oak  Street,\tDistrict 1 ",), ("CAFÉ Row",)], "s string")
    got = [r[0] for r in df.select(normalize_name(F.col("s"))).collect()]
    assert got == ["oak street, district 1", "café row"]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(math.radians(1.0) * 6_371_009.0, rel=1e-12)


def _meridian_arc(lat_deg):
    """Meridian arc length on WGS84 by numerical integration (independent of
    the projection series)."""
    import numpy as np
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(lat_deg), 400001)
    m = a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5
    return float(np.trapezoid(m, phi))


def test_utm_northing_on_central_meridian_is_scaled_arc(spark):
    rows = [(0.0, 3.0, 31), (44.7, -87.0, 16), (-33.9, 153.0, 56)]
    df = spark.createDataFrame(rows, "lat double, lon double, zone int")
    e, n = utm_projection(F.col("lat"), F.col("lon"), F.col("zone"), F.col("lat") >= 0)
    got = df.select(e.alias("e"), n.alias("n")).collect()
    for (lat, _, _), r in zip(rows, got):
        assert r.e == pytest.approx(500000.0, abs=1e-6)
        expected = 0.9996 * _meridian_arc(abs(lat))
        expected = expected if lat >= 0 else 10_000_000.0 - expected
        assert r.n == pytest.approx(expected, abs=1e-3)


def test_utm_is_conformal_off_the_central_meridian(spark):
    """Cauchy-Riemann in isometric latitude: dE/dlambda = dN/dpsi and
    dN/dlambda = -dE/dpsi, checked with central differences."""
    f = 1 / 298.257223563
    e2 = f * (2 - f)
    h = 1e-5
    pts = [(44.7, -87.0 + d) for d in (1.0, 3.0, 5.0)] + [(-20.0, 150.0)]
    rows = []
    for lat, lon in pts:
        for dlat, dlon in ((h, 0), (-h, 0), (0, h), (0, -h)):
            rows.append((lat, lon, lat + dlat, lon + dlon))
    df = spark.createDataFrame(rows, "lat0 double, lon0 double, lat double, lon double")
    zone = (F.floor((F.col("lon0") + 180.0) / 6.0) + 1).cast("int")
    e, n = utm_projection(F.col("lat"), F.col("lon"), zone, F.col("lat0") >= 0)
    got = df.select(e.alias("e"), n.alias("n")).collect()
    for i, (lat, lon) in enumerate(pts):
        ep, em, eq, er = (got[4 * i + j].e for j in range(4))
        np_, nm, nq, nr = (got[4 * i + j].n for j in range(4))
        dphi = math.radians(2 * h)
        phi = math.radians(lat)
        dpsi_dphi = (1 - e2) / (math.cos(phi) * (1 - e2 * math.sin(phi) ** 2))
        dN_dpsi = (np_ - nm) / dphi / dpsi_dphi
        dE_dpsi = (ep - em) / dphi / dpsi_dphi
        dE_dlam = (eq - er) / dphi
        dN_dlam = (nq - nr) / dphi
        assert dE_dlam == pytest.approx(dN_dpsi, rel=1e-6)
        assert dN_dlam == pytest.approx(-dE_dpsi, rel=1e-5, abs=1e-3)


def test_trip_interval_and_label(spark):
    from cabflow.functions.text import route_label
    from cabflow.functions.time import trip_interval
    df = spark.createDataFrame([(ts("2026-01-01 10:00:00"), ts("2026-01-01 09:55:00"), 7, 21)],
                               "a timestamp_ntz, b timestamp_ntz, p int, d int")
    row = df.select(trip_interval(F.col("a"), F.col("b")).alias("i"),
                    route_label(F.col("p"), F.col("d")).alias("r")).first()
    assert row.i == dt.timedelta(minutes=-5) and row.r == "7 - 21"


def test_drop_columns_rejects_unknown_names(spark):
    from cabflow.operators.clean import drop_columns
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, "a").columns == ["b"]
    with pytest.raises(ValueError, match="PUL"):
        drop_columns(df, "a", "PUL")


def test_lookup_csv_round_trip(spark, sf001):
    import tempfile
    from cabflow import sources
    from cabflow.operators.enrich import zone_dimension
    from cabflow.sources.csv import read_aliases_csv, read_zones_csv
    folder = tempfile.mkdtemp(prefix="cabflow-csv-")
    zones = sources.zones(spark, sf001)
    aliases = sources.zone_aliases(spark, sf001)
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    zones.write.options(header=True, quoteAll=True, **keep_spaces).csv(f"{folder}/zones")
    aliases.write.options(header=True, sep=";", quote="\u0000", **keep_spaces) \
           .csv(f"{folder}/aliases")
    z, a = read_zones_csv(spark, f"{folder}/zones"), read_aliases_csv(spark, f"{folder}/aliases")
    assert a.exceptAll(aliases).count() == 0 and aliases.exceptAll(a).count() == 0
    # The CSV reader already maps 'N/A' to NULL; the dimension is unchanged by it.
    assert zone_dimension(z).exceptAll(zone_dimension(zones)).count() == 0
    assert z.filter(F.col("Borough").isNull()).count() == zones.filter(F.col("Borough") == "N/A").count()


def test_lookup_files_keep_text_as_it_is(spark, tmp_path):
    from cabflow.plans.lookups import load_lookup_files
    (tmp_path / "zones.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1,"N/A"," A ""b"", c\n;d ",N/A\n2,n/a,,"é"\n3,"",x\\,y\n', "utf-8")
    (tmp_path / "aliases.csv").write_text(
        'NTA;OpenStreetMap\n" A ""b"", c\n;d ";z, "\n" A ""b"", c\n;d ";"y; 1"\nX;no\n', "utf-8")
    found = load_lookup_files(spark, str(tmp_path / "zones.csv"), str(tmp_path / "aliases.csv"))
    assert sorted(map(tuple, found.collect())) == [
        (1, None, ' A "b", c\n;d ', None, "y; 1"), (2, "n/a", None, "é", None), (3, None, "x\\", "y", None)]


def test_mean_does_not_depend_on_the_order_of_rows(spark):
    values = [round(0.37 * n * n % 75, 2) for n in range(64)] + [1e6 / 3]
    means = {spark.createDataFrame([(v,) for v in rows], "x double").coalesce(1).agg(steady_mean(F.col("x"))).first()[0]
             for rows in (values, values[::-1], sorted(values), sorted(values, key=str))}
    assert means == {math.fsum(values) / len(values)}
    assert spark.range(0).select(F.lit(1.0).alias("x")).agg(steady_mean(F.col("x"))).first()[0] is None
