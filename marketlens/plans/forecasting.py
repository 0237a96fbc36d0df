"""Runnable series and forecasting jobs.

The standard series is monthly delivered revenue per customer state from
2019-11 to 2021-09; the same operators run on any keyed series, for example
revenue per seller. The prepared series is small (keys × months) but costs a
pass over the order tables, so jobs that reuse it several times cut its
lineage with a reliable checkpoint in the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import DELIVERED, month_start
from marketlens.functions.joins import broadcast_if_small
from marketlens.operators import models as MO
from marketlens.operators import series as S
from marketlens.operators.facts import item_totals, order_revenue
from marketlens.operators.reports import category_label
from marketlens.sources.tables import MarketTables

KEYS = ["customer_state"]
START, END = "2019-11-01", "2021-09-01"
HORIZON = 3
MODEL_COLUMNS = ["customer_state", "p", "d", "q", "mean", "ar", "ma", "sigma2", "loglik", "aic",
                 "bic", "n", "status"]


def state_revenue_rows(t: MarketTables) -> DataFrame:
    """Delivered order revenue with its customer state and purchase month."""
    orders = t.table("market_orders", ["order_id", "customer_id", "order_status",
                                       "order_purchase_timestamp"],
                     where=F.col("order_status") == DELIVERED)
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    customers = t.table("customers", ["customer_id", "customer_state"])
    return (orders.join(item_totals(items).select("order_id", "order_value"), "order_id", "inner")
            .join(customers, "customer_id", "inner")
            .select("customer_state", month_start("order_purchase_timestamp").alias("order_month"),
                    "order_value"))


def state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = state_revenue_rows(MarketTables(spark, data_dir))
    return S.prepare_series(rows, KEYS, "order_month", "order_value", START, END)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.spread_series(state_series(spark, data_dir), KEYS)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.train_test_split(_series(spark, data_dir), KEYS, HORIZON)


def _train_log(split: DataFrame) -> DataFrame:
    return S.log_transform(split.filter(F.col("split") == "train").drop("split"))


def _fit(split: DataFrame) -> DataFrame:
    return S.ar1_fit(_train_log(split), KEYS)


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_series(spark, data_dir)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_summary(state_series(spark, data_dir), KEYS)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.log_transform(state_series(spark, data_dir))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.stl_decompose(state_series(spark, data_dir), KEYS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.adf_test(state_series(spark, data_dir), KEYS)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.acf(state_series(spark, data_dir), KEYS)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pacf(state_series(spark, data_dir), KEYS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.train_test_split(state_series(spark, data_dir), KEYS, HORIZON)


def arima_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.arma_grid(_train_log(_split(spark, data_dir)), KEYS)


def arima_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.arma_select(arima_grid(spark, data_dir), KEYS)


def arima_fit(spark: SparkSession, data_dir: str,
              order: tuple[int, int, int] = (1, 0, 0)) -> DataFrame:
    """Coefficients and fit statistics of one ARMA order (p, 0, q) per state."""
    p, d, q = order
    if d or not (p or q):
        raise ValueError("order must be (p, 0, q) with p or q above 0")
    split = _split(spark, data_dir)
    if order == (1, 0, 0):
        return _fit(split).select(MODEL_COLUMNS)
    return MO.arma_fits(_train_log(split), KEYS, [(p, q)]).select(MODEL_COLUMNS)


def selected_models(train: DataFrame, keys: list[str]) -> DataFrame:
    """The best ARMA model of each log-scale series, found once and kept.

    The search is the costly part of everything that uses its models, so they are checkpointed.
    """
    return MO.best_arma(MO.arma_fits(train, keys, MO.arma_orders()), keys).checkpoint()


def arima_selected_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and fit statistics of the order that the model search picks per state."""
    return selected_models(_train_log(_split(spark, data_dir)), KEYS).select(MODEL_COLUMNS)


def arima_selected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-month forecast of each state by the model that its own search picked."""
    models = selected_models(_train_log(_split(spark, data_dir)), KEYS)
    return MO.arma_forecast(models, KEYS, HORIZON).select(
        *KEYS, "period", "p", "q", "forecast_log_revenue", "forecast_revenue")


def arima_selected_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each state's chosen model leaves unexplained in its training months."""
    train = _train_log(_split(spark, data_dir))
    return MO.arma_residuals(train, selected_models(train, KEYS), KEYS)


def arima_selected_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-three-month forecast of each state: the order chosen on training months, refitted on all."""
    series = _series(spark, data_dir)
    models = selected_models(_train_log(S.train_test_split(series, KEYS, HORIZON)), KEYS)
    refitted = MO.arma_refit(S.log_transform(series), models, KEYS)
    return MO.arma_forecast(refitted, KEYS, HORIZON).select(
        *KEYS, F.col("period").alias("forecast_month"), "forecast_log_revenue",
        F.round("forecast_revenue", 2).alias("forecast_revenue"), "p", "q", "mean", "ar", "ma", "sigma2", "loglik")


def backtest(series: DataFrame, keys: list[str], shortest: int = 12) -> DataFrame:
    """Compare the four forecasting models over many past months and forecast with each.

    Every month from the ``shortest``-th on is taken once as the last known one: the
    series up to it, with the next months to forecast, is a series of its own under the extra key
    ``_known``, so all of them go through the same grouped fits at once. The last of
    them has all months and gives the forecast that is still to come true.
    """
    months = (series.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("period", "value"))).alias("m"))
              .withColumn("_n", F.size("m")))
    # A series has one value per month, so its list is short.
    origins = months.select("*", F.explode(F.array_distinct(F.concat(
        F.when(F.col("_n") >= shortest + HORIZON, F.sequence(F.lit(shortest), F.col("_n") - HORIZON))
        .otherwise(F.array().cast("array<int>")), F.array("_n")))).alias("_known"))
    wanted = F.sequence(F.lit(1), F.col("_known") + HORIZON)
    split = (origins.select(*keys, "_n", "_known", "m", F.explode(wanted).alias("_i"))
             .select(*keys, "_n", "_known",
                     F.add_months(F.col("m")[0]["period"], F.col("_i") - 1).alias("period"),
                     F.get("m", F.col("_i") - 1)["value"].alias("value"),
                     F.when(F.col("_i") <= F.col("_known"), "train").otherwise("test").alias("split")))
    runs = [*keys, "_n", "_known"]
    split = MO.spread_series(split, runs)
    forecasts = holdout_forecasts(split, runs)
    # After constant months the autoregressive model has nothing to fit and goes on with the constant.
    forecasts["arima"] = (forecasts["naive"].withColumnRenamed("forecast_revenue", "_last")
                          .join(forecasts["arima"], [*runs, "period"], "left")
                          .select(*runs, "period", F.coalesce("forecast_revenue", "_last").alias("forecast_revenue")))
    compared = S.forecast_comparison(split, _stacked(forecasts, runs), runs).checkpoint()
    errors = S.forecast_accuracy(compared.filter("_known < _n"), keys).select(
        *keys, "model", F.round("MAPE_percent", 2).alias("MAPE_percent"))
    best = errors.groupBy(*keys).agg(F.min_by("model", F.struct(
        F.col("MAPE_percent").isNull(), "MAPE_percent", "model")).alias("_best"))
    future = compared.filter("_known = _n").select(
        *keys, "model", F.col("period").alias("forecast_month"), F.round("forecast_revenue", 2).alias("forecast_revenue"))
    return (future.join(errors, [*keys, "model"], "left").join(best, keys, "left")
            .select(*keys, "model", "forecast_month", "forecast_revenue", "MAPE_percent",
                    (F.col("model") == F.coalesce("_best", F.lit("arima"))).alias("chosen")))


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which forecasting model has served each state best, and its next three months by every model."""
    return backtest(state_series(spark, data_dir), KEYS)


def arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    train = _train_log(split)
    return S.ar1_residuals(train, S.ar1_fit(train, KEYS), KEYS)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ar1_forecast(_fit(_split(spark, data_dir)), KEYS, HORIZON)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.residual_histogram(arima_residuals(spark, data_dir), KEYS)


def ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ljung_box(arima_residuals(spark, data_dir), KEYS)


def residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.residual_acf(arima_residuals(spark, data_dir), KEYS)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    return S.forecast_comparison(split, S.ar1_forecast(_fit(split), KEYS, HORIZON), KEYS)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = forecast_comparison(spark, data_dir).withColumn("model", F.lit("arima"))
    return S.forecast_accuracy(comp, KEYS)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.naive_forecast(_split(spark, data_dir), KEYS)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.moving_average_forecast(_split(spark, data_dir), KEYS)


def holt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.holt_forecast(_split(spark, data_dir), KEYS, HORIZON)


def holdout_forecasts(split: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """Naive, moving-average, Holt and AR(1) forecasts of the test months."""
    return {
        "naive": S.naive_forecast(split, keys),
        "moving_average": S.moving_average_forecast(split, keys),
        "holt": MO.holt_forecast(split, keys, HORIZON),
        "arima": S.ar1_forecast(S.ar1_fit(_train_log(split), keys), keys, HORIZON),
    }


def leaderboard(split: DataFrame, keys: list[str]) -> DataFrame:
    """The four forecasts ranked by test MAPE per series."""
    return rank_forecasts(split, holdout_forecasts(split, keys), keys)


def _stacked(forecasts: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        f.select(*keys, "period", F.lit(name).alias("model"), "forecast_revenue")
        for name, f in forecasts.items()])


def rank_forecasts(split: DataFrame, forecasts: dict[str, DataFrame],
                   keys: list[str]) -> DataFrame:
    """Accuracy of each named forecast per series, best test MAPE first."""
    # All forecasts meet the actuals in one join instead of one join per model.
    return (S.forecast_accuracy(S.forecast_comparison(split, _stacked(forecasts, keys), keys), keys)
            .orderBy(*keys, F.asc_nulls_last("MAPE_percent"), "model"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, moving-average, Holt and AR(1) forecasts ranked by test MAPE per state."""
    return leaderboard(_split(spark, data_dir), KEYS)


def total_forecast(series: DataFrame) -> DataFrame:
    """Test and future forecasts of one series without keys.

    Stage 'test' holds the last months out and compares four models there;
    stage 'future' refits AR(1) on every month and looks ahead.
    """
    split = S.train_test_split(series, [], HORIZON)
    compared = S.forecast_comparison(split, _stacked(holdout_forecasts(split, []), []), [])
    mape = S.forecast_accuracy(compared, []).select("model", "MAPE_percent")
    test = compared.join(mape, "model").select(
        F.lit("test").alias("stage"), "model", "period", "actual_revenue", "forecast_revenue",
        "MAPE_percent")
    future = S.ar1_forecast(S.ar1_fit(S.log_transform(series), []), [], HORIZON).select(
        F.lit("future").alias("stage"), F.lit("arima").alias("model"), "period",
        F.lit(None).cast("double").alias("actual_revenue"), "forecast_revenue",
        F.lit(None).cast("double").alias("MAPE_percent"))
    return test.unionByName(future)


def total_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the marketplace's total monthly revenue, tested on the last known months."""
    t = MarketTables(spark, data_dir)
    orders = t.table("market_orders", ["order_id", "customer_id", "order_status",
                                       "order_purchase_timestamp"],
                     where=F.col("order_status") == DELIVERED)
    items = t.table("order_items", ["order_id", "order_item_id", "price", "freight_value"])
    series = S.prepare_series(order_revenue(orders, items), [], "order_month", "order_value",
                              START, END)
    return total_forecast(series.checkpoint())


def future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = S.ar1_fit(S.log_transform(_series(spark, data_dir)), KEYS)
    return (S.ar1_forecast(fit, KEYS, HORIZON)
            .select(*KEYS, F.col("period").alias("forecast_month"), "forecast_log_revenue",
                    F.round("forecast_revenue", 2).alias("forecast_revenue")))


def seller_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivered revenue per seller over the standard month range."""
    t = MarketTables(spark, data_dir)
    orders = t.table("market_orders", ["order_id", "order_status", "order_purchase_timestamp"],
                     where=F.col("order_status") == DELIVERED)
    items = t.table("order_items", ["order_id", "order_item_id", "seller_id", "price",
                                    "freight_value"])
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    rows = (items.join(orders, "order_id", "inner")
            .select("seller_id", month_start("order_purchase_timestamp").alias("order_month"),
                    F.when(both, F.col("price") + F.col("freight_value")).alias("v")))
    return S.prepare_series(rows, ["seller_id"], "order_month", "v", START, END)


def keyed_forecast(s: DataFrame, keys: list[str]) -> DataFrame:
    """Next-three-month AR(1) revenue forecast per series; failed series kept and flagged."""
    fit = S.ar1_fit(S.log_transform(s), keys)
    ok = (S.ar1_forecast(fit, keys, HORIZON)
          .select(*keys, F.col("period").alias("forecast_month"),
                  F.round("forecast_revenue", 2).alias("forecast_revenue"),
                  F.lit("ok").alias("status")))
    failed = fit.filter(F.col("status") == "failed").select(
        *keys, F.lit(None).cast("date").alias("forecast_month"),
        F.lit(None).cast("double").alias("forecast_revenue"), F.lit("failed").alias("status"))
    return ok.unionByName(failed)


def seller_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-three-month AR(1) revenue forecast for every seller; failed series flagged."""
    return keyed_forecast(MO.spread_series(seller_series(spark, data_dir), ["seller_id"]),
                          ["seller_id"])


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four forecasts of every seller ranked by test-month MAPE.

    Choosing a model per seller rather than one for all: sellers with a short
    or intermittent history often do better with a naive or moving-average
    forecast than with a fitted model.
    """
    s = MO.spread_series(seller_series(spark, data_dir), ["seller_id"])
    return leaderboard(S.train_test_split(s, ["seller_id"], HORIZON), ["seller_id"])


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivered revenue (price + freight) per product category.

    Items are labelled with the English category name, else the original
    name, else ``Unknown``; the months span the standard range.
    """
    t = MarketTables(spark, data_dir)
    orders = t.table("market_orders", ["order_id", "order_status", "order_purchase_timestamp"],
                     where=F.col("order_status") == DELIVERED)
    items = t.table("order_items", ["order_id", "order_item_id", "product_id", "price",
                                    "freight_value"])
    products = t.table("products", ["product_id", "product_category_name"])
    translation = t.table("category_translation")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    rows = (items.join(orders, "order_id", "inner")
            .join(products, "product_id", "left")
            .join(broadcast_if_small(translation), "product_category_name", "left")
            .select(category_label().alias("category"),
                    month_start("order_purchase_timestamp").alias("order_month"),
                    F.when(both, F.col("price") + F.col("freight_value")).alias("v")))
    return S.prepare_series(rows, ["category"], "order_month", "v", START, END)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-three-month AR(1) revenue forecast per product category; failed series flagged."""
    return keyed_forecast(MO.spread_series(category_series(spark, data_dir), ["category"]),
                          ["category"])
