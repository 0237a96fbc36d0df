"""Forecasting checks on a published 20-month revenue series and on keyed runs.

The series is monthly revenue of a public marketplace dataset; the last three
months are the holdout. Published holdout errors: naive MAE 120,348.78,
moving average MAE 118,991.49, AR(1) on log1p values MAE 24,573.67 with MAPE
2.43%, Holt MAE 350,987.54.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import models as MO
from marketlens.operators import series as S
from marketlens.plans import forecasting as pf

GOLDEN = [127482.37, 271239.32, 414330.95, 390812.40, 566851.40, 490050.37, 566299.08,
          645832.36, 701077.49, 751117.01, 1153364.20, 843078.29, 1077887.46, 966168.41,
          1120598.24, 1132878.93, 1128774.52, 1011978.29, 1027807.28, 985491.64]


def months(n, start=dt.date(2017, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1, 1)
            for k in range(n)]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("all", m, v) for m, v in zip(months(len(GOLDEN)), GOLDEN)]
    rows += [("scaled", m, v * 2.0) for m, v in zip(months(len(GOLDEN)), GOLDEN)]
    return spark.createDataFrame(rows, "key string, period date, value double")


def _mae(comp):
    return {r["key"]: r["MAE"] for r in comp.collect()}


def test_baselines_match_published(spark, golden):
    split = S.train_test_split(golden, ["key"], 3)
    for forecast, published in ((S.naive_forecast, 120348.78),
                                (S.moving_average_forecast, 118991.49)):
        comp = S.forecast_comparison(split, forecast(split, ["key"]), ["key"])
        acc = S.forecast_accuracy(comp.withColumn("model", F.lit("m")), ["key"])
        assert _mae(acc)["all"] == pytest.approx(published, abs=0.01)


def test_native_ar1_matches_published(spark, golden):
    split = S.train_test_split(golden.filter("key = 'all'"), ["key"], 3)
    train = S.log_transform(split.filter("split = 'train'").drop("split"))
    fit = S.ar1_fit(train, ["key"]).first()
    assert fit["ar"][0] == pytest.approx(0.95054, abs=2e-5)
    assert fit["mean"] == pytest.approx(13.0038, abs=1e-3)
    assert fit["aic"] == pytest.approx(14.21, abs=0.01)
    fc = S.ar1_forecast(S.ar1_fit(train, ["key"]), ["key"], 3)
    comp = S.forecast_comparison(split, fc, ["key"]).withColumn("model", F.lit("arima"))
    acc = S.forecast_accuracy(comp, ["key"]).first()
    assert acc["MAE"] == pytest.approx(24573.67, rel=1e-3)
    assert round(acc["MAPE_percent"], 2) == 2.43


def test_leaderboard_order_and_ljung_box(spark, golden):
    keys = ["key"]
    split = S.train_test_split(golden, keys, 3)
    train = S.log_transform(split.filter("split = 'train'").drop("split"))
    fit = S.ar1_fit(train, keys)
    forecasts = {"naive": S.naive_forecast(split, keys),
                 "moving_average": S.moving_average_forecast(split, keys),
                 "holt": MO.holt_forecast(split, keys, 3),
                 "arima": S.ar1_forecast(fit, keys, 3)}
    comps = None
    for name, f in forecasts.items():
        c = S.forecast_comparison(split, f, keys).withColumn("model", F.lit(name))
        comps = c if comps is None else comps.unionByName(c)
    acc = S.forecast_accuracy(comps, keys).filter("key = 'all'").orderBy("MAPE_percent").collect()
    assert [r["model"] for r in acc][0] == "arima" and acc[-1]["model"] == "holt"
    assert acc[-1]["MAE"] == pytest.approx(350987.54, rel=0.03)
    lb = S.ljung_box(S.ar1_residuals(train, fit, keys), keys).filter("key = 'all'").collect()
    assert len(lb) == 3 and all(r["lb_pvalue"] > 0.05 for r in lb)


def test_keyed_run_equals_single_runs(spark, golden):
    both = S.ar1_fit(S.log_transform(golden), ["key"]).collect()
    alone = S.ar1_fit(S.log_transform(golden.filter("key = 'all'")), ["key"]).first()
    got = {r["key"]: r for r in both}
    assert got["all"]["loglik"] == pytest.approx(alone["loglik"], abs=1e-9)
    assert got["scaled"]["ar"][0] == pytest.approx(got["all"]["ar"][0], abs=1e-3)


def test_acf_pacf_against_numpy(spark, golden):
    x = np.log1p(np.array(GOLDEN))
    d = x - x.mean()
    r = [float(np.sum(d[k:] * d[:len(d) - k]) / np.sum(d * d)) for k in range(9)]
    got = {row["lag"]: row["acf"] for row in S.acf(golden.filter("key = 'all'"), ["key"]).collect()}
    assert sorted(got) == list(range(9))
    for k in got:
        assert got[k] == pytest.approx(r[k], abs=1e-12)
    phi1 = {row["lag"]: row["pacf"] for row in S.pacf(golden.filter("key = 'all'"), ["key"]).collect()}
    assert phi1[1] == pytest.approx(r[1], abs=1e-12)
    assert phi1[2] == pytest.approx((r[2] - r[1] ** 2) / (1 - r[1] ** 2), abs=1e-12)


def test_histogram_counts_every_residual(spark):
    data = [("k", float(v)) for v in [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]] + [("c", 2.0), ("c", 2.0)]
    df = spark.createDataFrame(data, "key string, residual double")
    h = S.residual_histogram(df, ["key"]).collect()
    counts = {}
    for r in h:
        counts.setdefault(r["key"], {})[r["bin"]] = r["count"]
    # Width 0.125: 0.0 and 0.1 share bin 1, boundary values open the next bin, the maximum is in bin 8.
    assert counts["k"] == {1: 2, 2: 0, 3: 1, 4: 0, 5: 1, 6: 0, 7: 1, 8: 1}
    assert counts["c"] == {1: 2, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0}


def test_stl_parts_add_up(spark):
    vals = [100 + 10 * np.sin(2 * np.pi * k / 12) + k for k in range(36)]
    s = spark.createDataFrame([("k", m, float(v)) for m, v in zip(months(36), vals)],
                              "key string, period date, value double")
    out = MO.stl_decompose(s, ["key"]).collect()
    assert len(out) == 36
    for r in out:
        assert r["trend"] + r["seasonal"] + r["resid"] == pytest.approx(r["value"], abs=1e-9)
    assert max(abs(r["resid"]) for r in out) < 5


def test_shared_leaderboard_ranks_every_series(spark, golden):
    from marketlens.plans.forecasting import leaderboard

    acc = leaderboard(S.train_test_split(golden, ["key"], 3), ["key"]).collect()
    by_key = {}
    for r in acc:
        by_key.setdefault(r["key"], []).append(r["model"])
    assert set(by_key) == {"all", "scaled"}
    assert all(sorted(m) == ["arima", "holt", "moving_average", "naive"] for m in by_key.values())
    assert by_key["all"][0] == "arima"


def test_keyed_forecast_flags_short_and_constant_series(spark, golden):
    from marketlens.plans.forecasting import keyed_forecast

    extra = [("short", m, 5.0 + i) for i, m in enumerate(months(2))]
    extra += [("flat", m, 7.0) for m in months(6)]
    s = golden.unionByName(spark.createDataFrame(extra, "key string, period date, value double"))
    rows = keyed_forecast(s, ["key"]).collect()
    status = {}
    for r in rows:
        status.setdefault(r["key"], []).append(r["status"])
    assert status["all"] == ["ok"] * 3 and status["scaled"] == ["ok"] * 3
    assert status["short"] == ["failed"] and status["flat"] == ["failed"]
    assert all(r["forecast_revenue"] is None for r in rows if r["status"] == "failed")


def test_spread_series_keeps_fits_on_every_core(spark, golden):
    # Many small keyed series: without the spread at the source, the
    # train/test window's shuffle is merged into one partition and every
    # grouped fit runs in a single task.
    rows = [(f"k{i}", m, v * (1 + i / 10)) for i in range(40)
            for m, v in zip(months(len(GOLDEN)), GOLDEN)]
    s = spark.createDataFrame(rows, "key string, period date, value double")
    split = S.train_test_split(MO.spread_series(s, ["key"]), ["key"], 3)
    holt = MO.holt_forecast(split, ["key"], 3)
    used = holt.select(F.spark_partition_id().alias("pid")).distinct().count()
    assert used > 1 or spark.sparkContext.defaultParallelism == 1
    assert holt.count() == 40 * 3


def test_many_short_series_share_tasks(spark):
    few, many = (spark.range(n).select(F.col("id").alias("key")) for n in (40, 10_000))
    assert MO.spread(few, ["key"]).rdd.getNumPartitions() == 3
    assert MO.spread(many, ["key"]).rdd.getNumPartitions() == MO.MANY_TASKS


# ---------------------------------------------------------------------------
# Chosen models of any order


def _covariances(ar, ma, n):
    """Autocovariances of an ARMA process with unit shocks, from its moving-average form."""
    psi = [1.0]
    for k in range(1, 4000):
        psi.append((ma[k - 1] if k <= len(ma) else 0.0) + sum(a * psi[k - 1 - i] for i, a in enumerate(ar) if k > i))
    psi = np.array(psi)
    return np.array([psi[:len(psi) - k] @ psi[k:] for k in range(n)])


def _months(values, key="a"):
    return [(key, dt.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]


def test_backtest_ranks_models_by_past_errors(spark):
    rising = [100.0 + 10 * i for i in range(17)]
    rows = _months(rising) + _months([5.0] * 17, "constant") + _months([0.0] * 17, "zero") + _months(rising[:13], "short")
    series = spark.createDataFrame(rows, "k string, period date, value double")
    got = {(r.k, r.model, r.forecast_month): r for r in pf.backtest(series, ["k"]).collect()}
    assert len(got) == 4 * 4 * 3
    # Last known months 12, 13 and 14, each followed by three more.
    ape = [100 * 10 * step / rising[n + step - 1] for n in (12, 13, 14) for step in (1, 2, 3)]
    naive = got["a", "naive", dt.date(2021, 6, 1)]
    assert naive.MAPE_percent == pytest.approx(np.mean(ape), abs=0.006) and naive.forecast_revenue == 260.0
    holt = got["a", "holt", dt.date(2021, 7, 1)]
    assert holt.chosen and holt.forecast_revenue == pytest.approx(280.0) and holt.MAPE_percent == 0.0
    constant = [r for (k, _, _), r in got.items() if k == "constant"]
    assert {r.forecast_revenue for r in constant} == {5.0} and {r.MAPE_percent for r in constant} == {0.0}
    assert {r.model for r in constant if r.chosen} == {"arima"}
    for k in ("zero", "short"):
        assert {r.MAPE_percent for (key, _, _), r in got.items() if key == k} == {None}
        assert {m for (key, m, _), r in got.items() if key == k and r.chosen} == {"arima"}
