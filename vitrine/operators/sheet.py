"""The monthly sales sheet per store: totals, shares, choosers and chart bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.formatting import money_us, percent_text
from vitrine.functions.money import safe_ratio
from vitrine.functions.text import fold_text, strip_space

# Store choice that shows every row of the sheet.
ALL_STORES = "Todos"


def _sum_or_zero(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def sheet_store_rows(sheet: DataFrame, loja: str | None) -> DataFrame:
    """Rows of one store (exact text), in entry order; 'Todos' or None keeps all."""
    rows = sheet if loja is None or loja == ALL_STORES else sheet.where(F.col("lojas") == F.lit(loja))
    return rows.select("registro", "meses", "vendas", "lojas").orderBy("registro")


def revenue_by_store_sheet(sheet: DataFrame) -> DataFrame:
    """Sum of sales per non-null store label."""
    return (sheet.where(F.col("lojas").isNotNull())
            .groupBy("lojas").agg(_sum_or_zero("vendas").alias("faturamento_total"))
            .orderBy("lojas"))


def store_total_having(sheet: DataFrame, loja: str) -> DataFrame:
    """The total row of one store, filtered after the aggregation."""
    return revenue_by_store_sheet(sheet).where(F.col("lojas") == F.lit(loja))


def store_share(sheet: DataFrame) -> DataFrame:
    """Each store's percentage of all sheet sales (rows without a store count in the total)."""
    per_store = sheet.groupBy("lojas").agg(_sum_or_zero("vendas").alias("v"))
    everything = Window.partitionBy()
    return (per_store.withColumn("total", F.sum("v").over(everything))
            .where(F.col("lojas").isNotNull())
            .select("lojas", (safe_ratio(F.col("v"), F.col("total")) * F.lit(100.0))
                    .alias("participacao_pct"))
            .orderBy("lojas"))


def distinct_first_seen(sheet: DataFrame) -> DataFrame:
    """Distinct store labels (NULL included) in order of first appearance."""
    firsts = sheet.groupBy("lojas").agg(F.min("registro").alias("primeiro_registro"))
    w = Window.orderBy("primeiro_registro")
    return (firsts.withColumn("posicao", F.row_number().over(w).cast("int"))
            .select("posicao", "lojas", "primeiro_registro").orderBy("posicao"))


def sheet_sales_max(sheet: DataFrame, margin: int = 500) -> DataFrame:
    """Largest single entry and the chart's upper limit (largest + margin)."""
    return (sheet.agg(F.max("vendas").alias("vendas_max"))
            .withColumn("limite", F.col("vendas_max") + F.lit(margin)))


def store_sheet_summary(sheet: DataFrame, loja: str) -> DataFrame:
    """One store's sales, the overall total, its share and the formatted total, in one pass."""
    return (
        sheet.agg(_sum_or_zero(F.when(F.col("lojas") == F.lit(loja), F.col("vendas")))
                  .alias("vendas_loja"),
                  _sum_or_zero("vendas").alias("vendas_total"))
        .select(F.lit(loja).alias("loja"), "vendas_loja", "vendas_total",
                percent_text(safe_ratio(F.col("vendas_loja"), F.col("vendas_total")) * F.lit(100.0), 1)
                .alias("participacao"),
                money_us(F.col("vendas_total").cast("double"), 2).alias("total_fmt"))
    )


# Portuguese month names without accents, in calendar order.
MONTHS = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro",
          "novembro", "dezembro"]


def sheet_month_matrix(sheet: DataFrame) -> DataFrame:
    """One row per non-null store label with its sales per month, NULL where a month has none.

    A month is recognised whatever its case, accents and surrounding white space; ``sem_mes`` sums the entries
    without a month name.
    """
    month = fold_text(strip_space("meses"))
    unnamed = ~F.coalesce(month.isin(MONTHS), F.lit(False))
    return (sheet.where(F.col("lojas").isNotNull()).groupBy("lojas")
            .agg(*[F.sum(F.when(month == m, F.col("vendas"))).alias(m) for m in MONTHS],
                 F.sum(F.when(unnamed, F.col("vendas"))).alias("sem_mes")))
