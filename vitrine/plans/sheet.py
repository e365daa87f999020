"""Jobs over the monthly sales sheet per store (``vendas_loja_mes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sheet
from vitrine.session import fresh_folder
from vitrine.sources.tables import read_sheet, write_page

# Store chosen in the sheet page's selector, and the store whose total is shown.
CHOSEN_STORE = "Loja C"
TOTAL_STORE = "Loja A"


def revenue_by_store_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sheet sales per non-null store label."""
    return sheet.revenue_by_store_sheet(read_sheet(spark, data_dir))


def store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store label's percentage of all sheet sales."""
    return sheet.store_share(read_sheet(spark, data_dir))


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store labels in order of first appearance."""
    return sheet.distinct_first_seen(read_sheet(spark, data_dir))


def sheet_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen store's sheet rows in entry order."""
    return sheet.sheet_store_rows(read_sheet(spark, data_dir), CHOSEN_STORE)


def store_total_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total row of one store, filtered after the aggregation."""
    return sheet.store_total_having(read_sheet(spark, data_dir), TOTAL_STORE)


def sheet_sales_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single entry and the chart limit (+500)."""
    return sheet.sheet_sales_max(read_sheet(spark, data_dir))


def sheet_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store label, one column per month."""
    return sheet.sheet_month_matrix(read_sheet(spark, data_dir))


def store_sheet_page(spark: SparkSession, data_dir: str, loja: str = CHOSEN_STORE) -> dict[str, DataFrame]:
    """The sheet page: the store's summary, its rows and the totals per store."""
    rows = read_sheet(spark, data_dir)
    return {
        "summary": sheet.store_sheet_summary(rows, loja),
        "rows": sheet.sheet_store_rows(rows, loja),
        "totals": sheet.revenue_by_store_sheet(rows),
    }


def store_sheet_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One store's share of the sheet's sales and the formatted overall total.

    The page's tables are written to ``folder``, by default a new one under the checkpoint directory.
    """
    folder = folder or fresh_folder(spark, "store-sheet")
    write_page(store_sheet_page(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/summary")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

REVENUE_BY_STORE_SHEET_SQL = """
SELECT lojas, CAST(coalesce(sum(vendas), 0) AS BIGINT) AS faturamento_total
FROM vendas_loja_mes WHERE lojas IS NOT NULL GROUP BY lojas"""

STORE_SHARE_SQL = """
WITH per_store AS (SELECT lojas, coalesce(sum(vendas), 0) AS v FROM vendas_loja_mes GROUP BY lojas)
SELECT lojas, v / nullif(sum(v) OVER (), 0) * 100 AS participacao_pct
FROM per_store QUALIFY lojas IS NOT NULL"""

DISTINCT_FIRST_SEEN_SQL = """
WITH firsts AS (SELECT lojas, min(registro) AS primeiro_registro FROM vendas_loja_mes GROUP BY lojas)
SELECT CAST(row_number() OVER (ORDER BY primeiro_registro) AS INTEGER) AS posicao, lojas, primeiro_registro
FROM firsts"""

SHEET_STORE_ROWS_SQL = """
SELECT registro, meses, vendas, lojas FROM vendas_loja_mes WHERE lojas = 'Loja C'"""

STORE_TOTAL_HAVING_SQL = """
SELECT lojas, CAST(coalesce(sum(vendas), 0) AS BIGINT) AS faturamento_total
FROM vendas_loja_mes WHERE lojas IS NOT NULL GROUP BY lojas HAVING lojas = 'Loja A'"""

SHEET_SALES_MAX_SQL = """
SELECT max(vendas) AS vendas_max, max(vendas) + 500 AS limite FROM vendas_loja_mes"""

STORE_SHEET_JOB_SQL = """
WITH totals AS (
    SELECT CAST(coalesce(sum(vendas) FILTER (WHERE lojas = 'Loja C'), 0) AS BIGINT) AS vendas_loja,
           CAST(coalesce(sum(vendas), 0) AS BIGINT) AS vendas_total
    FROM vendas_loja_mes
)
SELECT 'Loja C' AS loja, vendas_loja, vendas_total,
       format('{:.1f}', vendas_loja / nullif(vendas_total, 0) * 100) || '%' AS participacao,
       'R$ ' || format('{:,.2f}', CAST(vendas_total AS DOUBLE)) AS total_fmt
FROM totals"""

SHEET_MONTH_MATRIX_SQL = """
WITH named AS (
    SELECT lojas, vendas, strip_accents(lower(regexp_replace(meses, '^\\s+|\\s+$', '', 'g'))) AS mes
    FROM vendas_loja_mes WHERE lojas IS NOT NULL
)
SELECT lojas, """ + ", ".join(f"CAST(sum(vendas) FILTER (WHERE mes = '{m}') AS BIGINT) AS {m}" for m in sheet.MONTHS) + f""",
       CAST(sum(vendas) FILTER (WHERE mes IS NULL OR mes NOT IN {tuple(sheet.MONTHS)}) AS BIGINT) AS sem_mes
FROM named GROUP BY lojas"""
