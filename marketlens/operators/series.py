"""Keyed monthly series and the statistics that run on them as plain Spark
expressions: preparation, summaries, log scale, train/test split,
autocorrelation, partial autocorrelation, Ljung-Box, residual histograms,
baseline forecasts, a native AR(1) fit and accuracy scores.

A series frame is long: ``(*keys, period date, value double)``. Every
function takes ``keys`` and works on any number of series at once, or with no
keys on a single one, such as the total of all sales; nothing
is collected to the driver. Per-series windows hold one series each, and a
monthly series is short, so no window task grows with the number of series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import erfc

MAX_LAG = 8


def join_series(left: DataFrame, right: DataFrame, keys: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join on the series keys; without keys ``right`` is the single series' one row."""
    return left.join(right, list(keys), how) if keys else left.crossJoin(right)


def month_range(spark, start: str, end: str) -> DataFrame:
    """Every first-of-month date from ``start`` to ``end`` inclusive, one row each."""
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH"))).alias("period"))


def prepare_series(rows: DataFrame, keys: Sequence[str], period: str, value: str,
                   start: str, end: str) -> DataFrame:
    """Monthly sums per key over a fixed month range, with empty months as 0.

    ``rows`` holds one row per event with its keys, a first-of-month
    ``period`` and a numeric ``value``. Every key that has any row gets every
    month from ``start`` to ``end``.

    The events are aggregated once to (key, month) sums; each key then
    gathers its months into a map, which holds at most one entry per
    calendar month, and the fixed month range is generated from it. No join
    and no second pass over the events is needed.
    """
    keys = list(keys)
    sums = (rows.groupBy(*keys, F.col(period).alias("period"))
            .agg(F.sum(value).alias("_v")))
    months = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                        F.expr("INTERVAL 1 MONTH"))
    per_key = (sums.groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct(
                   F.coalesce(F.col("period"), F.lit("0001-01-01").cast("date")),
                   F.col("_v").cast("double")))).alias("_m")))
    return (per_key.select(*keys, "_m", F.explode(months).alias("period"))
            .select(*keys, "period",
                    F.coalesce(F.element_at("_m", F.col("period")), F.lit(0.0)).alias("value")))


def series_summary(s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last month, length, mean, min and max of each series."""
    return s.groupBy(*keys).agg(
        F.min("period").alias("start_month"), F.max("period").alias("end_month"),
        F.count(F.lit(1)).alias("total_months"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def log_transform(s: DataFrame, inverse: bool = False, col: str = "value") -> DataFrame:
    """``ln(1 + x)`` (NULL at or below −1), or ``exp(x) − 1`` with ``inverse``."""
    v = F.col(col)
    out = F.expm1(v) if inverse else F.when(v > -1, F.log1p(v))
    return s.withColumn(col, out)


def train_test_split(s: DataFrame, keys: Sequence[str], h: int = 3) -> DataFrame:
    """Mark the ``h`` latest periods of each series ``test`` and the rest ``train``."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("period")))
    return s.withColumn("split", F.when(pos <= h, "test").otherwise("train"))


# ---------------------------------------------------------------------------
# Autocorrelation family


def autocorrelations(s: DataFrame, keys: Sequence[str], col: str = "value",
                     order: str = "period", max_lag: int = MAX_LAG) -> DataFrame:
    """Per series: ``n`` and ``r`` = [r_0 .. r_max_lag] around the whole-series mean.

    ``r_k = Σ_(t>k) d_t d_(t−k) / Σ d_t²``; all NULL for a constant series.
    """
    w = Window.partitionBy(*keys)
    wo = w.orderBy(order)
    d = s.select(*keys, order, F.col(col).alias("_v"), (F.col(col) - F.avg(col).over(w)).alias("_d"))
    d = d.select(*keys, "_v", "_d", *[F.lag("_d", k).over(wo).alias(f"_l{k}")
                                for k in range(1, max_lag + 1)])
    agg = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        (F.min("_v") < F.max("_v")).alias("_varies"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)])
    den = F.when(F.col("_varies") & (F.col("_den") > 0), F.col("_den"))
    r = F.array(F.when(den.isNotNull(), F.lit(1.0)),
                *[F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) / den for k in range(1, max_lag + 1)])
    return agg.select(*keys, "n", r.alias("r"))


def default_lags(n: Column) -> Column:
    """``max(1, min(8, n div 2 − 1))``."""
    return F.greatest(F.lit(1), F.least(F.lit(MAX_LAG), F.floor(n / 2) - 1)).cast("int")


def acf(s: DataFrame, keys: Sequence[str], log: bool = True) -> DataFrame:
    """Autocorrelation with Bartlett's band for lags 0..L of each series."""
    return _correlogram(autocorrelations(log_transform(s) if log else s, keys), keys,
                        default_lags(F.col("n")))


def residual_acf(resid: DataFrame, keys: Sequence[str], col: str = "residual") -> DataFrame:
    """Autocorrelation of model residuals for lags 0..min(8, n div 2), with its band.

    A well-fitted model leaves nearly all of it inside the band. Residuals
    that are all equal have no autocorrelation: both columns are NULL.
    """
    lags = F.least(F.lit(MAX_LAG), F.floor(F.col("n") / 2)).cast("int")
    out = _correlogram(autocorrelations(resid, keys, col=col), keys, lags)
    return out.withColumn("band", F.when(F.col("acf").isNotNull(), F.col("band")))


def _correlogram(ac: DataFrame, keys: Sequence[str], lags: Column) -> DataFrame:
    """One row per lag from 0 to ``lags`` with Bartlett's band from lag 1 on."""
    ac = ac.withColumn("L", lags)
    band = F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.aggregate(
        F.slice("r", 2, F.greatest(F.col("lag") - 1, F.lit(0))), F.lit(0.0),
        lambda a, x: a + x * x)) / F.col("n"))
    return (ac.select(*keys, "n", "r", "L", F.posexplode("r").alias("lag", "acf"))
            .filter(F.col("lag") <= F.col("L"))
            .select(*keys, F.col("lag").cast("int"), "acf",
                    F.when(F.col("lag") >= 1, band).alias("band")))


_DURBIN_LEVINSON = """
aggregate(sequence(1, L),
  named_struct('phi', cast(array() as array<double>), 'out', cast(array() as array<double>)),
  (acc, k) -> named_struct(
    'phi', concat(transform(acc.phi, (p, i) -> p - ({a}) * acc.phi[k - 2 - i]), array({a})),
    'out', concat(acc.out, array({a}))),
  acc -> acc.out)
"""
_DL_STEP = ("(r[k] - aggregate(transform(acc.phi, (p, i) -> p * r[k - 1 - i]), 0D, (s, x) -> s + x))"
            " / (1D - aggregate(transform(acc.phi, (p, i) -> p * r[i + 1]), 0D, (s, x) -> s + x))")


def pacf(s: DataFrame, keys: Sequence[str], log: bool = True) -> DataFrame:
    """Partial autocorrelation by the Durbin-Levinson recursion, lags 1..L, band 1.96/√n.

    The recursion runs as a higher-order SQL function over each series'
    autocorrelation array, inside the JVM.
    """
    base = log_transform(s) if log else s
    ac = autocorrelations(base, keys).withColumn("L", default_lags(F.col("n")))
    out = ac.withColumn("p", F.expr(_DURBIN_LEVINSON.format(a=_DL_STEP)))
    return (out.select(*keys, "n", F.posexplode("p").alias("i", "pacf"))
            .select(*keys, (F.col("i") + 1).cast("int").alias("lag"), "pacf",
                    (F.lit(1.96) / F.sqrt("n")).alias("band")))


def chi2_upper_tail(q: Column, df: int) -> Column:
    """Upper tail of the chi-squared distribution with 1, 2 or 3 degrees of freedom."""
    if df == 1:
        return erfc(F.sqrt(q / 2))
    if df == 2:
        return F.exp(-q / 2)
    if df == 3:
        return erfc(F.sqrt(q / 2)) + F.sqrt(F.lit(2.0) * q / F.lit(math.pi)) * F.exp(-q / 2)
    raise ValueError("closed form only for 1 to 3 degrees of freedom")


def ljung_box(resid: DataFrame, keys: Sequence[str], col: str = "residual",
              lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Ljung-Box Q and p-value for each lag h, no deduction for fitted terms."""
    ac = autocorrelations(resid, keys, col=col)
    n = F.col("n")
    rows = []
    for h in lags:
        q = n * (n + 2) * sum((F.try_divide(F.col("r")[k] * F.col("r")[k], n - k) for k in range(1, h + 1)),
                              F.lit(0.0))
        rows.append(F.struct(F.lit(h).alias("lag"), q.alias("lb_stat"),
                             chi2_upper_tail(q, h).alias("lb_pvalue")))
    return (ac.select(*keys, F.explode(F.array(*rows)).alias("t"))
            .select(*keys, "t.lag", "t.lb_stat", "t.lb_pvalue"))


def residual_histogram(resid: DataFrame, keys: Sequence[str], col: str = "residual",
                       bins: int = 8) -> DataFrame:
    """Equal-width bins between each series' least and greatest residual.

    Bin b covers ``lower <= r < upper``; the greatest value falls in the last
    bin; with a single distinct value everything is in bin 1. Empty bins are
    listed with count 0.
    """
    keys = list(keys)
    rng = resid.groupBy(*keys).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins

    def lower(b: Column) -> Column:
        return F.col("lo") + (b - 1) * width

    def upper(b: Column) -> Column:
        return F.col("lo") + b * width

    v = F.col(col)
    guess = F.least(F.greatest(F.floor((v - F.col("lo")) / width) + 1, F.lit(1)), F.lit(bins))
    # Move across a boundary when rounding put the value on the wrong side of it.
    fixed = (F.when(F.col("hi") <= F.col("lo"), F.col("_g"))
             .when(v < lower(F.col("_g")), F.col("_g") - 1)
             .when((v >= upper(F.col("_g"))) & (F.col("_g") < bins), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    assigned = (join_series(resid, rng, keys)
                .withColumn("_g", F.when(F.col("hi") > F.col("lo"), guess).otherwise(F.lit(1)))
                .withColumn("bin", fixed.cast("int"))
                .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (rng.crossJoin(F.broadcast(grid))
            .join(assigned, [*keys, "bin"], "left")
            .select(*keys, "bin", lower(F.col("bin")).alias("lower"),
                    upper(F.col("bin")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


# ---------------------------------------------------------------------------
# Baselines and accuracy


def _test_periods(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    return split.filter(F.col("split") == "test").select(*keys, "period")


def naive_forecast(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each series' last training value over its test months."""
    last = (split.filter(F.col("split") == "train").groupBy(*keys)
            .agg(F.max_by("value", "period").alias("forecast_revenue")))
    return join_series(_test_periods(split, keys), last, keys).select(
        *keys, "period", "forecast_revenue")


def moving_average_forecast(split: DataFrame, keys: Sequence[str], window: int = 3) -> DataFrame:
    """Repeat the mean of each series' last ``window`` training values (flat)."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("period")))
    mean = (split.filter(F.col("split") == "train").withColumn("_p", pos)
            .filter(F.col("_p") <= window).groupBy(*keys)
            .agg(F.avg("value").alias("forecast_revenue")))
    return join_series(_test_periods(split, keys), mean, keys).select(
        *keys, "period", "forecast_revenue")


def forecast_comparison(split: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test-month actuals beside forecasts, with error = actual − forecast.

    A ``model`` column on ``forecast`` is kept, so the forecasts of several
    models can be lined up with the actuals in one join.
    """
    actual = split.filter(F.col("split") == "test").select(
        *keys, "period", F.col("value").alias("actual_revenue"))
    model = ["model"] if "model" in forecast.columns else []
    err = F.col("actual_revenue") - F.col("forecast_revenue")
    return (actual.join(forecast.select(*keys, "period", *model, "forecast_revenue"),
                        [*keys, "period"], "inner")
            .select(*keys, "period", *model, "actual_revenue", "forecast_revenue",
                    err.alias("forecast_error"), F.abs(err).alias("absolute_error")))


def forecast_accuracy(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAE, RMSE and MAPE (over non-zero actuals; NULL if none) per series and model."""
    e = F.col("forecast_error")
    ape = F.when(F.col("actual_revenue") != 0, F.abs(e / F.col("actual_revenue")))
    return comparison.groupBy(*keys, "model").agg(
        F.avg(F.abs(e)).alias("MAE"), F.sqrt(F.avg(e * e)).alias("RMSE"),
        (F.avg(ape) * 100).alias("MAPE_percent"))


# ---------------------------------------------------------------------------
# Native AR(1)


def _ar1_stats(s: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Centred sufficient statistics of each series for the AR(1) likelihood."""
    w = Window.partitionBy(*keys)
    wo = w.orderBy("period")
    x = s.select(*keys, "period", F.col(col).alias("x"), F.avg(col).over(w).alias("m"),
                 F.lag(col).over(wo).alias("_prev"))
    c = x.select(*keys, "period", "m", (F.col("x") - F.col("m")).alias("x"),
                 (F.col("_prev") - F.col("m")).alias("xp"))
    has = F.col("xp").isNotNull()
    return c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("m").alias("m"),
        F.min_by("x", "period").alias("x1"), F.max_by("x", "period").alias("xn"),
        F.max("period").alias("last_period"),
        F.sum(F.when(has, F.col("x"))).alias("A"), F.sum("xp").alias("B"),
        F.sum(F.when(has, F.col("x") * F.col("x"))).alias("C"),
        F.sum(F.col("xp") * F.col("xp")).alias("D"),
        F.sum(F.col("x") * F.col("xp")).alias("E"),
        F.stddev_pop("x").alias("sd"))


_AR1_SUMS = ("n", "x1", "A", "B", "C", "D", "E")


def _ar1_terms(phi, sums, log=F.log):
    """Centred mean, residual sum of squares and log-likelihood at ``phi``, for columns or arrays."""
    n, x1, a, b, c, d, e = sums
    mu = ((1 + phi) * x1 + a - phi * b) / ((1 + phi) + (n - 1) * (1 - phi))
    k = mu * (1 - phi)
    syy = c - 2 * phi * e + phi * phi * d
    sy = a - phi * b
    s = (1 - phi * phi) * (x1 - mu) * (x1 - mu) + syy - 2 * k * sy + (n - 1) * k * k
    ll = -(n / 2) * (log(2 * math.pi * s / n) + 1) + 0.5 * log(1 - phi * phi)
    return mu, s, ll


@F.pandas_udf(T.DoubleType())
def _likeliest_phi(n: pd.Series, x1: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series,
                   e: pd.Series) -> pd.Series:
    """The φ with the greatest likelihood per series, the larger one of equals, by ever finer steps."""
    out, bound = np.zeros(len(n)), 1 - 1e-7
    sums = np.stack([v.to_numpy(dtype=float) for v in (n, x1, a, b, c, d, e)])
    with np.errstate(all="ignore"):
        for start in range(0, len(out), 256):
            part = slice(start, start + 256)
            for step, half in ((1e-3, 999), (1e-5, 100), (1e-7, 100)):
                phi = np.clip(out[part, None] + np.arange(half, -half - 1, -1) * step, -bound, bound)
                _, s, ll = _ar1_terms(phi, sums[:, part, None], np.log)
                best = np.where((s > 0) & ~np.isnan(ll), ll, -np.inf).argmax(axis=1)
                out[part] = phi[np.arange(len(phi)), best]
    return pd.Series(out)


def ar1_fit(s: DataFrame, keys: Sequence[str], col: str = "value") -> DataFrame:
    """Exact Gaussian maximum-likelihood AR(1) with mean, per series.

    The likelihood needs only per-series sums, so φ is found by a
    coarse-to-fine grid (steps 1e-3, 1e-5, 1e-7) searched for many series at
    once: a series stays a single row throughout. A series
    shorter than 3 points or constant gets status 'failed'.
    """
    keys = list(keys)
    stats = _ar1_stats(s, keys, col)
    ok = (F.col("n") >= 3) & (F.col("sd") > 1e-12)
    good = stats.filter(ok)
    best = good.withColumn("phi", _likeliest_phi(*_AR1_SUMS))
    mu, ss, ll = _ar1_terms(F.col("phi"), [F.col(c) for c in _AR1_SUMS])
    n = F.col("n")
    fitted = best.select(
        *keys, F.lit(1).alias("p"), F.lit(0).alias("d"), F.lit(0).alias("q"),
        (mu + F.col("m")).alias("mean"), F.array("phi").alias("ar"),
        F.expr("cast(array() as array<double>)").alias("ma"),
        (ss / n).alias("sigma2"), ll.alias("loglik"),
        (F.lit(6.0) - 2 * ll).alias("aic"), (F.lit(3) * F.log(n) - 2 * ll).alias("bic"),
        n.cast("int").alias("n"), F.lit("ok").alias("status"),
        (F.col("xn") + F.col("m")).alias("last_value"), "last_period")
    failed = stats.filter(~ok).select(
        *keys, F.lit(1).alias("p"), F.lit(0).alias("d"), F.lit(0).alias("q"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("array<double>").alias("ar"), F.lit(None).cast("array<double>").alias("ma"),
        *[F.lit(None).cast("double").alias(c) for c in ("sigma2", "loglik", "aic", "bic")],
        F.col("n").cast("int").alias("n"), F.lit("failed").alias("status"),
        F.lit(None).cast("double").alias("last_value"), "last_period")
    return fitted.unionByName(failed)


def ar1_residuals(s: DataFrame, model: DataFrame, keys: Sequence[str],
                  col: str = "value") -> DataFrame:
    """One-step errors: ``x_1 − μ`` first, then ``x_t − μ − φ(x_(t−1) − μ)``."""
    keys = list(keys)
    wo = Window.partitionBy(*keys).orderBy("period")
    m = model.filter(F.col("status") == "ok").select(*keys, "mean", F.col("ar")[0].alias("phi"))
    x = F.col(col)
    prev = F.lag(col).over(wo)
    e = F.when(prev.isNull(), x - F.col("mean")).otherwise(
        x - F.col("mean") - F.col("phi") * (prev - F.col("mean")))
    return join_series(s, m, keys).select(*keys, "period", e.alias("residual"))


def ar1_forecast(model: DataFrame, keys: Sequence[str], h: int = 3) -> DataFrame:
    """``μ + φ^k (x_n − μ)`` for k = 1..h months after each series' last period."""
    k = F.col("_k")
    flog = F.col("mean") + F.pow(F.col("ar")[0], k) * (F.col("last_value") - F.col("mean"))
    return (model.filter(F.col("status") == "ok")
            .select(*keys, "mean", "ar", "last_value", "last_period",
                    F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_k"))
            .select(*keys, F.add_months("last_period", k).alias("period"),
                    flog.alias("forecast_log_revenue"),
                    F.expm1(flog).alias("forecast_revenue")))
