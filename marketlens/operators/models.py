"""Model fits distributed over many series.

Each series is one group of a ``groupBy(*keys).applyInPandas`` call, so the
NumPy routines of :mod:`marketlens.operators.numerics` run in parallel on
executors, with Arrow moving the (short) series in batches. A series that
cannot be fitted yields a status row or no row, never a failed job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import numerics as N
from marketlens.operators.series import join_series


#: Tasks that keep a large cluster busy.
MANY_TASKS = 256


def spread(df: DataFrame, keys: Sequence[str], per_task: int = 16) -> DataFrame:
    """Hash-partition on the group keys, ``per_task`` groups to a partition or, past ``MANY_TASKS``, up to 64 times as many.

    A series is a few hundred bytes but its fit takes milliseconds to
    seconds of CPU, so size-based coalescing would pack every group into a
    single task. The partition count follows the number of groups, not the
    cores at hand when the plan is made: a cluster may add executors later.
    An explicit partition count is kept as is, and the grouping that follows
    reuses this partitioning without another shuffle.

    Spark drops this repartition when the frame is already hash-partitioned
    on the same keys by a shuffle of its own (a window over the keys, say),
    and adaptive execution may then merge that shuffle into one partition.
    Spreading the series where they are first read (``spread_series``)
    avoids it: the windows and fits downstream reuse that partitioning.
    """
    if not keys:
        return df
    groups = df.select(*keys).distinct().count()
    # Starting a task costs as much as some dozen short fits, so many groups get larger tasks before more tasks.
    tasks = max(min(-(-groups // per_task), MANY_TASKS), -(-groups // (64 * per_task)))
    return df.repartition(max(1, tasks), *keys)


def spread_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint a keyed series frame and spread it by key.

    The checkpoint cuts the lineage back to the raw tables, so a lost
    executor recomputes only series, and the spread partitioning carries
    through the per-series windows into the grouped fits.
    """
    return spread(series.checkpoint(), keys)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _schema(df: DataFrame, keys: Sequence[str], fields: list[T.StructField]) -> T.StructType:
    return T.StructType(_key_fields(df, keys) + fields)


MODEL_FIELDS = ("p int, d int, q int, mean double, ar array<double>, ma array<double>, sigma2 double, "
                "loglik double, aic double, bic double, n int, status string, state array<double>, last_period date")


def _arma_or_none(x: np.ndarray, p: int, q: int, start: tuple | None = None) -> dict | None:
    """The fitted model, or None for a constant, broken or too short series."""
    if len(x) >= max(3, 2 * (p + q) + 1) and np.all(np.isfinite(x)) and np.ptp(x) > 0:
        return N.arma_fit(x, p, q, start)
    return None


def _model_frame(pdf: pd.DataFrame, keys: Sequence[str], out: T.StructType, p: int, q: int,
                 model: dict | None) -> pd.DataFrame:
    """One row with the keys of ``pdf`` and a fitted model."""
    row = {k: pdf[k].iloc[0] for k in keys}
    row.update(p=p, d=0, q=q, n=len(pdf), status="failed")
    for name in ("mean", "ar", "ma", "sigma2", "loglik", "aic", "bic", "state"):
        row[name] = model[name] if model else None
    row["last_period"] = pdf["period"].iloc[-1] if model else None
    if model:
        row["status"] = "ok" if model["converged"] else "not converged"
    return pd.DataFrame([row])[[f.name for f in out.fields]]


def arma_fits(train: DataFrame, keys: Sequence[str], orders: Sequence[tuple[int, int]],
              col: str = "value") -> DataFrame:
    """Fit ARMA(p, 0, q) with mean for every given (p, q), one row per series and order.

    ``train`` holds the (log-scale) training values. The orders are a short
    list joined to every series; each (series, order) pair is fitted by its
    own group. ``status`` is 'ok', 'not converged' when the search for the
    best likelihood ran out of steps, or 'failed' (constant or too short),
    which leaves everything but the order and ``n`` NULL. ``state`` is what the
    model's filter expects after ``last_period``; ``arma_forecast`` goes on from it.
    """
    keys = list(keys)
    grid = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p, q in orders])
    rows = (train.select(*keys, "period", F.col(col).alias("x"), F.explode(grid).alias("_o"))
            .select(*keys, "period", "x", "_o.p", "_o.q"))
    out = _schema(train, keys, T.StructType.fromDDL(MODEL_FIELDS).fields)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        p, q = int(pdf["p"].iloc[0]), int(pdf["q"].iloc[0])
        x = pdf["x"].to_numpy(dtype=float)
        return _model_frame(pdf, keys, out, p, q, _arma_or_none(x, p, q))

    return spread(rows, [*keys, "p", "q"], per_task=4).groupBy(*keys, "p", "q").applyInPandas(fit, out)


def arma_orders(max_p: int = 3, max_q: int = 3) -> list[tuple[int, int]]:
    """Every (p, q) up to the maxima except (0, 0)."""
    return [(p, q) for p in range(max_p + 1) for q in range(max_q + 1) if p or q]


def arma_grid(train: DataFrame, keys: Sequence[str], max_p: int = 3, max_q: int = 3,
              col: str = "value") -> DataFrame:
    """AIC and BIC of every ARMA order up to the maxima; failed fits keep a row."""
    order = F.concat(F.lit("("), "p", F.lit(",0,"), "q", F.lit(")"))
    return arma_fits(train, keys, arma_orders(max_p, max_q), col).select(
        *keys, "p", "d", "q", order.alias("order"), F.col("aic").alias("AIC"),
        F.col("bic").alias("BIC"), "status")


def best_arma(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The whole model with the lowest AIC per series (ties to the smaller p, then q).

    A series without any fit keeps a row with status 'failed' and its length.
    """
    names = [c for c in fits.columns if c not in (*keys, "n", "status")]
    usable = F.col("status") == "ok"
    best = F.min_by(F.when(usable, F.struct(*names)), F.when(usable, F.struct("aic", "p", "q")))
    return (fits.groupBy(*keys).agg(best.alias("b"), F.max("n").alias("n"))
            .select(*keys, *[f"b.{c}" for c in names], "n",
                    F.when(F.col("b").isNull(), "failed").otherwise("ok").alias("status")))


def arma_select(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The order with the lowest AIC per series (ties to the smaller p, then q)."""
    best = F.min_by(F.struct("p", "d", "q", "order", "AIC", "BIC"),
                    F.struct("AIC", "p", "q"))
    return (grid.filter((F.col("status") == "ok") & F.col("AIC").isNotNull())
            .groupBy(*keys).agg(best.alias("b"))
            .select(*keys, "b.p", "b.d", "b.q", "b.order", "b.AIC", "b.BIC"))


def arma_refit(s: DataFrame, models: DataFrame, keys: Sequence[str], col: str = "value") -> DataFrame:
    """Fit each series' known order anew on the values in ``s``.

    The search starts from the known coefficients, so the result is at least as
    likely as they are. Series whose model failed have no rows.
    """
    keys = list(keys)
    known = models.filter(F.col("status") == "ok").select(
        *keys, "p", "q", F.struct("mean", "ar", "ma").alias("_start"))
    rows = join_series(s.select(*keys, "period", F.col(col).alias("x")), known, keys)
    out = _schema(s, keys, T.StructType.fromDDL(MODEL_FIELDS).fields)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        p, q, start = int(pdf["p"].iloc[0]), int(pdf["q"].iloc[0]), pdf["_start"].iloc[0]
        found = _arma_or_none(pdf["x"].to_numpy(dtype=float), p, q, (start["mean"], start["ar"], start["ma"]))
        return _model_frame(pdf, keys, out, p, q, found)

    return spread(rows, keys, per_task=4).groupBy(*keys).applyInPandas(fit, out)


def arma_forecast(models: DataFrame, keys: Sequence[str], h: int = 3) -> DataFrame:
    """Expected values of the ``h`` months after each model's last one, for any order.

    The stored filter state is moved on month by month: its first entry is the
    expected distance from the mean, and the next state is ``ar`` times that entry plus
    the other entries, one place up.
    """
    def first(state):  # nothing is left of a moving average's state after its last lag
        return F.coalesce(F.get(state, F.lit(0)), F.lit(0.0))

    def move(state):
        lagged = F.transform("ar", lambda c: c * first(state))
        shifted = F.slice(state, 2, F.size(state))
        return F.zip_with(lagged, shifted, lambda a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))

    month = F.col("_k")
    state = F.aggregate(F.sequence(F.lit(1), month), F.col("state"),
                        lambda s, k: F.when(k == 1, s).otherwise(move(s)))
    log = F.col("mean") + first(state)
    return (models.filter((F.col("status") != "failed") & F.col("state").isNotNull())
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_k"))
            .select(*models.columns, F.add_months("last_period", month).alias("period"), log.alias("forecast_log_revenue"))
            .withColumn("forecast_revenue", F.expm1("forecast_log_revenue")))


def arma_residuals(s: DataFrame, models: DataFrame, keys: Sequence[str], col: str = "value") -> DataFrame:
    """One-step errors of each series' model, the first month's being its distance from the mean.

    Series whose model failed have no rows.
    """
    keys = list(keys)
    known = models.filter(F.col("status") == "ok").select(*keys, "p", "q", "mean", "ar", "ma")
    rows = join_series(s.select(*keys, "period", F.col(col).alias("x")), known, keys)
    out = _schema(s, keys, T.StructType.fromDDL("period date, p int, q int, residual double").fields)

    def errors(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        model = pdf.iloc[0]
        found, _, _ = N.arma_filter(pdf["x"].to_numpy(dtype=float), np.array([model["mean"]]),
                                    np.array([model["ar"]], dtype=float).reshape(1, -1),
                                    np.array([model["ma"]], dtype=float).reshape(1, -1))
        return pdf.assign(residual=found[0])[[f.name for f in out.fields]]

    return spread(rows, keys).groupBy(*keys).applyInPandas(errors, out)


@F.pandas_udf(T.StructType([T.StructField("level", T.DoubleType()), T.StructField("trend", T.DoubleType())]))
def _holt_models(values: pd.Series) -> pd.DataFrame:
    """Holt's level and trend after the last of each series' values; series of one length are fitted together."""
    out = np.empty((len(values), 2))
    lengths = values.map(len).to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        for part in np.array_split(rows, -(-len(rows) // 256)):
            fits = N.holt_fits(np.stack(values.iloc[part].to_list()).astype(float))
            out[part] = [(fit["level"], fit["trend"]) for fit in fits]
    return pd.DataFrame(out, columns=["level", "trend"])


def holt_forecast(split: DataFrame, keys: Sequence[str], h: int = 3) -> DataFrame:
    """Holt's additive trend fitted on raw training values, forecast over the test months."""
    months = F.array_sort(F.collect_list(F.struct("period", "value", "split")))
    series = (spread(split, keys).groupBy(*keys).agg(months.alias("_m"))
              .select(*keys, F.filter("_m", lambda m: m["split"] == "train")["value"].alias("_train"),
                      F.filter("_m", lambda m: m["split"] == "test")["period"].alias("_test"))
              .where((F.size("_train") >= 3) & (F.size("_test") > 0)))
    return (series.select(*keys, "_test", _holt_models("_train").alias("_fit"))
            .select(*keys, "_fit", F.posexplode("_test").alias("_k", "period"))
            .select(*keys, "period", (F.col("_fit.level") + (F.col("_k") + 1) * F.col("_fit.trend"))
                    .alias("forecast_revenue")))


def adf_test(s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ADF test of each series on the raw and on the ``log(1 + x)`` scale."""
    keys = list(keys)
    both = s.select(*keys, "period", F.explode(F.array(
        F.struct(F.lit("raw").alias("series"), F.col("value").alias("x")),
        F.struct(F.lit("log").alias("series"),
                 F.when(F.col("value") > -1, F.log1p("value")).alias("x")))).alias("v")
    ).select(*keys, "period", "v.series", "v.x")
    out = _schema(s, keys, [
        T.StructField("series", T.StringType()), T.StructField("adf_statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()), T.StructField("lags", T.IntegerType()),
        T.StructField("stationary_at_5_percent", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        vals = pdf["x"].dropna().to_numpy(dtype=float)
        res = N.adf_test(vals)
        row = {k: pdf[k].iloc[0] for k in keys}
        row["series"] = pdf["series"].iloc[0]
        if res is None:
            row.update(adf_statistic=None, p_value=None, lags=None, stationary_at_5_percent=None)
        else:
            row.update(adf_statistic=res["adf_statistic"], p_value=res["p_value"],
                       lags=res["lags"], stationary_at_5_percent=bool(res["stationary"]))
        return pd.DataFrame([row])

    return spread(both, [*keys, "series"]).groupBy(*keys, "series").applyInPandas(run, out)


def stl_decompose(s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Robust STL per series: cycle 12 from 24 months on, else 6."""
    keys = list(keys)
    out = _schema(s, keys, [
        T.StructField("period", T.DateType()), T.StructField("value", T.DoubleType()),
        T.StructField("trend", T.DoubleType()), T.StructField("seasonal", T.DoubleType()),
        T.StructField("resid", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period").reset_index(drop=True)
        y = pdf["value"].to_numpy(dtype=float)
        period = 12 if len(y) >= 24 else 6
        if len(y) < 2 * period:
            tr, se = np.full(len(y), np.nan), np.full(len(y), np.nan)
        else:
            tr, se, _ = N.stl(y, period)
        res = pdf[keys + ["period", "value"]].copy()
        res["trend"], res["seasonal"] = tr, se
        res["resid"] = y - tr - se
        return res

    return spread(s, keys).groupBy(*keys).applyInPandas(run, out)
