"""Daily series, forecasts and catalog-matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import backtest
from basketlens.operators import catalog_match as C
from basketlens.operators import curate
from basketlens.operators import forecast as T
from basketlens.operators import sales as D
from basketlens.operators import visits as V
from basketlens.operators.ingest import clean_lines, with_reason
from basketlens.plans.common import catalog, lines, timed_lines
from basketlens.sources.runs import publish, table_dir
from basketlens.sources.tables import shops_of


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_sales(timed_lines(spark, tables_dir))


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_stats(timed_lines(spark, tables_dir))


def daily_sales_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.fill_dates(D.daily_sales(timed_lines(spark, tables_dir)))


def shop_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_sales(timed_lines(spark, tables_dir), ("shop_id",))


def item_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.item_daily_lines(timed_lines(spark, tables_dir))


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_daily_lines(timed_lines(spark, tables_dir), catalog(spark, tables_dir))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per weekday, the weekly shape of trade."""
    return D.weekday_lines(timed_lines(spark, tables_dir))


def late_lines_after_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_lines_after_report(timed_lines(spark, tables_dir))


def arima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(1,1,1) of the daily sales series."""
    models = T.fit_models(D.daily_sales(timed_lines(spark, tables_dir)), [])
    return models.select("phi", "theta", "sigma2", "n_obs", "last_date", "last_sales")


def sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 30, out_dir: str | None = None) -> DataFrame:
    """Thirty days of forecast daily sales, stored as a table."""
    models = T.fit_models(D.daily_sales(timed_lines(spark, tables_dir)), [])
    return publish(T.forecast(models, [], horizon), out_dir or table_dir(spark, "forecast", tables_dir))


def shop_sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """One model and thirty forecast days per shop."""
    series = D.daily_sales(timed_lines(spark, tables_dir), ("shop_id",))
    return T.forecast(T.fit_models(series, ["shop_id"]), ["shop_id"], horizon)


def item_sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """One model and thirty forecast days per item text."""
    series = D.item_daily_lines(timed_lines(spark, tables_dir)).withColumnRenamed("lines", "sales")
    return T.forecast(T.fit_models(series, ["item"]), ["item"], horizon)


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.item_name_variants(lines(spark, tables_dir), catalog(spark, tables_dir))


def uncatalogued_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.uncatalogued_items(lines(spark, tables_dir), catalog(spark, tables_dir))


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_lines(with_reason(lines(spark, tables_dir)))
    return curate.curated_sales(clean, catalog(spark, tables_dir), shops_of(spark, tables_dir))


def curated_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales table that other reports share: valid lines, each unit once, under catalog names."""
    return publish(_curated(spark, tables_dir), out_dir or table_dir(spark, "curated_sales", tables_dir))


def sales_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines, receipts and takings by region, category and month, with all subtotals."""
    return publish(curate.sales_rollup(_curated(spark, tables_dir)), out_dir or table_dir(spark, "sales_rollup", tables_dir))


def weekly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shop's receipts and sales per week over all history, for the Monday report."""
    report = D.weekly_sales(timed_lines(spark, tables_dir), shops_of(spark, tables_dir))
    return publish(report, out_dir or table_dir(spark, "weekly_report", tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """How far each shop's forecast of the last thirty days was off, beside a naive one."""
    return backtest.forecast_backtest(D.daily_sales(timed_lines(spark, tables_dir), ("shop_id",)), "shop_id", horizon)


def card_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cards of each starting month buy again in later months."""
    return V.card_retention(timed_lines(spark, tables_dir))
