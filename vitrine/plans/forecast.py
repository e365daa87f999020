"""Forecast of each store's monthly revenue, with a backtest on the latest months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.dashboard import MONTHLY_REVENUE_BY_STORE_SQL, monthly_revenue_by_store

MONTHS_AHEAD = 3

#: Months with a month a year before them that a trend needs.
LEAST_CHANGES = 3


def yearly_trend(known: Column, known_to: Column) -> Column:
    """Mean change of a month against the same month a year before, over the months up to ``known_to``.

    It is reduced by the share that chance explains (squared standard error over squared mean), down to 0.  Fewer than
    ``LEAST_CHANGES`` such months show no trend.  ``known`` maps months to amounts.
    """
    before = lambda month: F.try_element_at(known, F.last_day(F.add_months(month, F.lit(-12))))
    months = F.filter(F.map_keys(known), lambda month: (month <= known_to) & before(month).isNotNull())
    changes = F.transform(months, lambda month: F.try_element_at(known, month) - before(month))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)
    n = F.size(months)
    mean = F.try_divide(total(changes), n)
    squared_error = F.try_divide(total(F.transform(changes, lambda x: (x - mean) * (x - mean))), n * (n - 1))
    trend = mean * F.greatest(1 - F.try_divide(squared_error, mean * mean), F.lit(0.0))
    return F.when((n >= LEAST_CHANGES) & (mean != 0), trend).otherwise(0.0)


def forecast_months(history: DataFrame, ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Forecasts for the last ``ahead`` months of the history and as many after it.

    ``history`` has every month of every store (``loja``, ``mes`` as the month's last day, ``faturamento``).  A month
    is forecast as the same store's month a year before, which keeps the season, plus the store's trend; where the
    history does not reach back that far, as the mean of the store's months known at that time (0 if there are none).
    Months of the backtest use only what precedes all of them.  A forecast is never below 0.  ``ahead`` is at most 12.
    """
    store = (history.groupBy("loja").agg(F.map_from_entries(F.collect_list(F.struct("mes", "faturamento"))).alias("known"))
             .withColumn("last", F.array_max(F.map_keys("known"))))
    steps = store.select("*", F.explode(F.sequence(F.lit(1 - ahead), F.lit(ahead))).alias("step"))
    months = steps.withColumn("mes", F.last_day(F.add_months("last", F.col("step"))))
    # The last month that the forecast may know.
    known_to = F.when(F.col("step") > 0, F.col("last")).otherwise(F.last_day(F.add_months("last", F.lit(-ahead))))
    earlier = F.map_values(F.map_filter("known", lambda month, _: month <= known_to))
    mean = F.try_divide(F.aggregate(earlier, F.lit(0.0), lambda total, x: total + x), F.size(earlier))
    year_before = F.try_element_at("known", F.last_day(F.add_months("mes", F.lit(-12))))
    expected = F.coalesce(year_before + yearly_trend(F.col("known"), known_to), mean, F.lit(0.0))
    return months.select("loja", "mes", F.try_element_at("known", F.col("mes")).alias("realizado"),
                         F.greatest(expected, F.lit(0.0)).alias("previsao"))


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the latest three months with what would have been forecast, and the next three months."""
    return forecast_months(monthly_revenue_by_store(spark, data_dir))


# Reference SQL (DuckDB dialect), for histories of 15 months or more.
REVENUE_FORECAST_JOB_SQL = f"""
WITH history AS ({MONTHLY_REVENUE_BY_STORE_SQL}),
months AS (
    SELECT loja, last_day(CAST(date_trunc('month', max(mes)) + to_months(CAST(s AS INTEGER)) AS DATE)) AS mes,
           CASE WHEN s > 0 THEN max(mes) ELSE last_day(CAST(date_trunc('month', max(mes)) - INTERVAL 3 MONTH AS DATE)) END AS known_to
    FROM history, range(-2, 4) r(s) GROUP BY loja, s
),
changes AS (
    SELECT h.loja, h.mes, h.faturamento - y.faturamento AS change
    FROM history h JOIN history y ON y.loja = h.loja AND y.mes = last_day(CAST(date_trunc('month', h.mes) - INTERVAL 1 YEAR AS DATE))
),
trends AS (
    SELECT m.loja, m.mes, avg(change) * greatest(1 - var_samp(change) / count(*) / pow(avg(change), 2), 0) AS trend
    FROM months m JOIN changes c ON c.loja = m.loja AND c.mes <= m.known_to
    GROUP BY m.loja, m.mes HAVING count(*) >= 3 AND avg(change) <> 0
)
SELECT m.loja, m.mes, h.faturamento AS realizado, greatest(y.faturamento + coalesce(t.trend, 0), 0) AS previsao
FROM months m LEFT JOIN history h USING (loja, mes) LEFT JOIN trends t USING (loja, mes)
LEFT JOIN history y ON y.loja = m.loja AND y.mes = last_day(CAST(date_trunc('month', m.mes) - INTERVAL 1 YEAR AS DATE))"""
