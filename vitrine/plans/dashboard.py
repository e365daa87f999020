"""Dashboard and notebook report jobs over the treated sales table.

"Dashboard rows" are treated rows whose five dimensions are trimmed, with a
missing value shown as 'nan'; the notebook reports read the treated rows as
they are.  Only jobs that output ``row_id`` pay for numbering the rows.

The default choices of each page are module constants; the ``*_for``
functions take any choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import filters, metrics, reports
from vitrine.operators.reports import brl_column
from vitrine.plans.sales import (
    DASHBOARD_SQL, NUMBERED_SQL, dashboard_rows, selected_dashboard_rows, treated_sales,
)
from vitrine.session import fresh_folder
from vitrine.sources.tables import write_page

# Overview page: product table from this date, in this category.
OVERVIEW_START = "2024-07-01"
OVERVIEW_CATEGORY = "Eletrônicos"

# Filters page: category, store, region and period.
SELECTION = {"categoria": "Móveis", "loja": "Loja Sul", "regiao": "Sudeste",
             "start": "2023-11-01", "end": "2024-02-29"}

# Example choices of the single filters.
EQUALS_CATEGORY = "Eletrônicos"
RANGE_START, RANGE_END = "2024-03-01", "2024-06-30"

# Years compared by the profit cards.
BASE_YEAR, CURRENT_YEAR = 2023, 2024


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: sales count, gross, cost, profit and margin, ranked by profit."""
    return metrics.store_scorecard(dashboard_rows(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit, total gross and number of dashboard rows."""
    return metrics.kpi_totals(dashboard_rows(spark, data_dir))


def kpi_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit over total gross, in percent."""
    return metrics.kpi_margin(dashboard_rows(spark, data_dir))


def kpi_yoy_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of the base and current years and the percentage change."""
    return metrics.kpi_yoy_profit(dashboard_rows(spark, data_dir), BASE_YEAR, CURRENT_YEAR)


def yoy_profit_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: profit of the base and current years and the percentage change."""
    return metrics.yoy_profit_by_store(dashboard_rows(spark, data_dir), BASE_YEAR, CURRENT_YEAR)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross per calendar month over the whole span, empty months as zero."""
    return metrics.monthly_revenue(dashboard_rows(spark, data_dir))


def monthly_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross per store and calendar month over the whole span, empty months as zero."""
    return metrics.monthly_revenue_by_store(dashboard_rows(spark, data_dir))


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series with 'Jan/2023' and 'Jan/23' labels and whole-real money text."""
    return reports.monthly_revenue_report(monthly_revenue(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross of every product, ranked."""
    return metrics.revenue_by_product(dashboard_rows(spark, data_dir))


def top_products_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight products with the highest gross."""
    return metrics.top_products_gross(dashboard_rows(spark, data_dir))


def top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight products with the highest revenue net of tax (untrimmed names)."""
    return metrics.top_products_net(treated_sales(spark, data_dir))


def top_products_net_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top eight by net revenue with Brazilian currency text."""
    return brl_column(top_products_net(spark, data_dir), "faturamento", "faturamento_fmt",
                      ["posicao", "produto"])


def profit_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per untrimmed store text, ranked."""
    return metrics.profit_by_store(treated_sales(spark, data_dir))


def profit_by_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per store with Brazilian currency text."""
    return brl_column(profit_by_store(spark, data_dir), "lucro", "lucro_fmt", ["posicao", "loja"])


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per untrimmed payment text, most frequent first."""
    return metrics.payment_counts(treated_sales(spark, data_dir))


def payment_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's percentage of all transactions."""
    return metrics.payment_count_share(treated_sales(spark, data_dir))


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross per trimmed payment method and its percentage of all gross."""
    return metrics.payment_revenue_share(dashboard_rows(spark, data_dir))


def category_cost_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: gross, cost, profit and margin, ranked by gross."""
    return metrics.category_cost_profit(dashboard_rows(spark, data_dir))


def region_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by profit within each region."""
    return metrics.region_store_ranking(dashboard_rows(spark, data_dir))


def category_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, cost, profit and margin per category and month, empty months as zero."""
    return metrics.category_monthly_margin(dashboard_rows(spark, data_dir))


def payment_method_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and rows per trimmed payment method and month, empty months as zero."""
    return metrics.payment_method_monthly(dashboard_rows(spark, data_dir))


def store_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: walk-in against named-customer sales, counts and gross, with the walk-in share."""
    return metrics.store_customer_mix(dashboard_rows(spark, data_dir))


def fees_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fees per store and method, with their share of gross."""
    return metrics.fees_by_store(dashboard_rows(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store by how many days after the sale they reached the landing table."""
    return metrics.late_arrivals(dashboard_rows(spark, data_dir))


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest sale dates and the largest gross, as filter bounds."""
    return metrics.column_bounds(treated_sales(spark, data_dir))


def distinct_sorted_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, stores and regions in code-point order, as filter options."""
    return metrics.distinct_sorted_dimensions(dashboard_rows(spark, data_dir))


def product_summary_for(rows: DataFrame, start=OVERVIEW_START, categoria=OVERVIEW_CATEGORY) -> DataFrame:
    """Units, gross and profit per product of the rows from ``start`` in ``categoria``."""
    return metrics.product_summary(filters.filter_start_category(rows, start, categoria))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, gross and profit per product from the overview's start date and category."""
    return product_summary_for(dashboard_rows(spark, data_dir))


def product_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview's product summary with whole-real money text."""
    return reports.product_summary_report(product_summary(spark, data_dir))


def _every_row_or(predicate):
    return F.lit(True) if predicate is None else predicate


def filter_optional_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and category of the rows in the chosen category."""
    chosen = _every_row_or(filters.equals_choice("categoria", EQUALS_CATEGORY))
    return selected_dashboard_rows(spark, data_dir, chosen).select("row_id", "categoria")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and date of the rows between two inclusive midnights."""
    chosen = _every_row_or(filters.between_midnights("data_venda", RANGE_START, RANGE_END))
    return selected_dashboard_rows(spark, data_dir, chosen).select("row_id", "data_venda")


def filter_start_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from the start date to the latest sale date in the chosen category."""
    chosen = filters.start_category_predicate(dashboard_rows(spark, data_dir), OVERVIEW_START,
                                              OVERVIEW_CATEGORY)
    return selected_dashboard_rows(spark, data_dir, chosen).select("row_id", "data_venda", "categoria")


def selected_rows(rows: DataFrame, selection: dict = SELECTION) -> DataFrame:
    """The filters-page selection of ``rows``."""
    return filters.filter_multi(rows, **selection)


def filter_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, date, store, category and region of the filters-page selection."""
    chosen = filters.selection_predicate(**SELECTION)
    return (selected_dashboard_rows(spark, data_dir, chosen)
            .select("row_id", "data_venda", "loja", "categoria", "regiao"))


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, gross, profit and average ticket of the filters-page selection."""
    return metrics.selection_metrics(selected_rows(dashboard_rows(spark, data_dir)))


def selection_vs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected rows against all dashboard rows, in one pass."""
    return metrics.selection_vs_total(dashboard_rows(spark, data_dir),
                                      filters.selection_predicate(**SELECTION))


def report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters-page detail table: fourteen display columns plus row_id."""
    chosen = filters.selection_predicate(**SELECTION)
    return reports.detail_table(selected_dashboard_rows(spark, data_dir, chosen))


def overview_page(rows: DataFrame, start=OVERVIEW_START, categoria=OVERVIEW_CATEGORY) -> dict[str, DataFrame]:
    """Every table of the overview page, as lazy DataFrames over the same rows."""
    return {
        "cards": reports.overview_cards(rows, BASE_YEAR, CURRENT_YEAR),
        "monthly": metrics.monthly_revenue(rows),
        "top_products": metrics.top_products_gross(rows),
        "by_product": metrics.revenue_by_product(rows),
        "payments": metrics.payment_revenue_share(rows),
        "products": reports.product_summary_report(product_summary_for(rows, start, categoria)),
        "stores": reports.store_table(metrics.store_scorecard(rows)),
    }


def dashboard_overview_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The overview KPI cards; every table of the page is written to ``folder``.

    The dashboard rows are stored there first, so that the raw records are treated once for all tables.  By default
    the folder is a new one under the checkpoint directory.
    """
    folder = folder or fresh_folder(spark, "overview")
    dashboard_rows(spark, data_dir).write.parquet(f"{folder}/rows")
    write_page(overview_page(spark.read.parquet(f"{folder}/rows")), folder)
    return spark.read.parquet(f"{folder}/cards")


def dashboard_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formatted profit-per-store table."""
    return reports.store_table(store_scorecard(spark, data_dir))


def filters_page(selected: DataFrame, total: Column) -> dict[str, DataFrame]:
    """Headline cards and detail table of the selected rows (with ``row_id``); ``total`` counts all rows."""
    return {"cards": reports.selection_cards(selected, F.lit(True), total), "detail": reports.detail_table(selected)}


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named as the tables.  Money sums are exact sums of cents, as in the jobs.


def money_sum_sql(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST(round_even(({expr}) * 100, 0) AS HUGEINT)), 0) AS DOUBLE) / 100"


_D = DASHBOARD_SQL

STORE_SCORECARD_SQL = _D + f""",
per_store AS (
    SELECT loja, count(total_venda) AS vendas, {money_sum_sql('total_venda')} AS faturamento,
           {money_sum_sql('custo_venda')} AS custo, {money_sum_sql('lucro_venda')} AS lucro
    FROM dashboard GROUP BY loja
)
SELECT CAST(row_number() OVER (ORDER BY lucro DESC NULLS LAST, loja) AS INTEGER) AS posicao,
       loja, vendas, faturamento, custo, lucro, lucro / nullif(faturamento, 0) * 100 AS margem_pct
FROM per_store"""

KPI_TOTALS_SQL = _D + f"""
SELECT {money_sum_sql('lucro_venda')} AS lucro_total, {money_sum_sql('total_venda')} AS faturamento_total,
       count(*) AS vendas
FROM dashboard"""

KPI_MARGIN_SQL = _D + f"""
SELECT {money_sum_sql('lucro_venda')} / nullif({money_sum_sql('total_venda')}, 0) * 100 AS margem_pct
FROM dashboard"""

_YEARS_SQL = f"""{money_sum_sql('CASE WHEN year(data_venda) = 2023 THEN lucro_venda END')} AS lucro_base,
       {money_sum_sql('CASE WHEN year(data_venda) = 2024 THEN lucro_venda END')} AS lucro_atual"""
_CHANGE_SQL = ("CASE WHEN lucro_base = 0 THEN 0e0 "
               "ELSE (lucro_atual - lucro_base) / lucro_base * 100 END AS variacao_pct")

KPI_YOY_PROFIT_SQL = _D + f""",
years AS (SELECT {_YEARS_SQL} FROM dashboard)
SELECT lucro_base, lucro_atual, {_CHANGE_SQL} FROM years"""

YOY_PROFIT_BY_STORE_SQL = _D + f""",
years AS (SELECT loja, {_YEARS_SQL} FROM dashboard GROUP BY loja)
SELECT loja, lucro_base, lucro_atual, {_CHANGE_SQL} FROM years"""

MONTHLY_REVENUE_SQL = _D + f""",
per_month AS (
    SELECT last_day(data_venda) AS mes, {money_sum_sql('total_venda')} AS faturamento
    FROM dashboard WHERE data_venda IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT last_day(CAST(m AS DATE)) AS mes
    FROM (SELECT min(mes) AS lo, max(mes) AS hi FROM per_month) b,
         generate_series(date_trunc('month', b.lo), date_trunc('month', b.hi), INTERVAL 1 MONTH) g(m)
    WHERE b.lo IS NOT NULL
)
SELECT c.mes, coalesce(p.faturamento, 0e0) AS faturamento
FROM calendar c LEFT JOIN per_month p USING (mes)"""

MONTHLY_REVENUE_BY_STORE_SQL = _D + f""",
per_cell AS (
    SELECT loja, last_day(data_venda) AS mes, {money_sum_sql('total_venda')} AS faturamento
    FROM dashboard WHERE data_venda IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT min(data_venda) AS lo, max(data_venda) AS hi FROM dashboard),
calendar AS (
    SELECT s.loja, last_day(CAST(m AS DATE)) AS mes
    FROM (SELECT DISTINCT loja FROM dashboard) s, span b,
         generate_series(date_trunc('month', b.lo), date_trunc('month', b.hi), INTERVAL 1 MONTH) g(m)
    WHERE b.lo IS NOT NULL
)
SELECT c.loja, c.mes, coalesce(p.faturamento, 0e0) AS faturamento
FROM calendar c LEFT JOIN per_cell p USING (loja, mes)"""

REVENUE_BY_PRODUCT_SQL = _D + f""",
per_product AS (SELECT produto, {money_sum_sql('total_venda')} AS faturamento FROM dashboard GROUP BY produto)
SELECT CAST(row_number() OVER (ORDER BY faturamento DESC NULLS LAST, produto) AS INTEGER) AS posicao,
       produto, faturamento
FROM per_product"""

TOP_PRODUCTS_GROSS_SQL = "SELECT * FROM (" + REVENUE_BY_PRODUCT_SQL + ") WHERE posicao <= 8"

TOP_PRODUCTS_NET_SQL = NUMBERED_SQL + f""",
per_product AS (
    SELECT produto, {money_sum_sql('faturamento')} AS faturamento
    FROM numbered WHERE produto IS NOT NULL GROUP BY produto
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY faturamento DESC NULLS LAST, produto) AS INTEGER) AS posicao,
           produto, faturamento
    FROM per_product
)
SELECT * FROM ranked WHERE posicao <= 8"""

PROFIT_BY_STORE_SQL = NUMBERED_SQL + f""",
per_store AS (
    SELECT loja, {money_sum_sql('lucro_venda')} AS lucro FROM numbered WHERE loja IS NOT NULL GROUP BY loja
)
SELECT CAST(row_number() OVER (ORDER BY lucro DESC NULLS LAST, loja) AS INTEGER) AS posicao, loja, lucro
FROM per_store"""

PAYMENT_COUNTS_SQL = NUMBERED_SQL + """,
per_method AS (
    SELECT forma_pagamento, count(*) AS quantidade
    FROM numbered WHERE forma_pagamento IS NOT NULL GROUP BY forma_pagamento
)
SELECT CAST(row_number() OVER (ORDER BY quantidade DESC, forma_pagamento) AS INTEGER) AS posicao,
       forma_pagamento, quantidade
FROM per_method"""

PAYMENT_COUNT_SHARE_SQL = "SELECT *, quantidade / sum(quantidade) OVER () * 100 AS percentual FROM (" \
    + PAYMENT_COUNTS_SQL + ")"

PAYMENT_REVENUE_SHARE_SQL = _D + f""",
per_method AS (
    SELECT forma_pagamento, {money_sum_sql('total_venda')} AS faturamento FROM dashboard GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY faturamento DESC NULLS LAST, forma_pagamento) AS INTEGER) AS posicao,
       forma_pagamento, faturamento, faturamento / nullif(sum(faturamento) OVER (), 0) * 100 AS percentual
FROM per_method"""

CATEGORY_COST_PROFIT_SQL = _D + f""",
per_category AS (
    SELECT categoria, {money_sum_sql('total_venda')} AS faturamento,
           {money_sum_sql('custo_venda')} AS custo, {money_sum_sql('lucro_venda')} AS lucro
    FROM dashboard GROUP BY categoria
)
SELECT CAST(row_number() OVER (ORDER BY faturamento DESC NULLS LAST, categoria) AS INTEGER) AS posicao,
       categoria, faturamento, custo, lucro, lucro / nullif(faturamento, 0) * 100 AS margem_pct
FROM per_category"""

REGION_STORE_RANKING_SQL = _D + f""",
cells AS (
    SELECT regiao, loja, {money_sum_sql('total_venda')} AS faturamento, {money_sum_sql('lucro_venda')} AS lucro
    FROM dashboard GROUP BY regiao, loja
)
SELECT regiao, loja, faturamento, lucro,
       CAST(row_number() OVER (PARTITION BY regiao ORDER BY lucro DESC NULLS LAST, loja) AS INTEGER) AS posicao
FROM cells"""

COLUMN_BOUNDS_SQL = NUMBERED_SQL + """
SELECT CAST(min(data_venda) AS DATE) AS data_min, CAST(max(data_venda) AS DATE) AS data_max,
       max(total_venda) AS total_max
FROM numbered"""

DISTINCT_SORTED_DIMENSIONS_SQL = _D + """,
pairs AS (
    SELECT DISTINCT 'categoria' AS dimensao, categoria AS valor FROM dashboard
    UNION SELECT DISTINCT 'loja', loja FROM dashboard
    UNION SELECT DISTINCT 'regiao', regiao FROM dashboard
)
SELECT dimensao, valor,
       CAST(row_number() OVER (PARTITION BY dimensao ORDER BY valor COLLATE "binary") AS INTEGER) AS posicao
FROM pairs"""

_START_CATEGORY_WHERE = """data_venda >= TIMESTAMP '2024-07-01 00:00:00'
      AND data_venda <= (SELECT CAST(CAST(max(data_venda) AS DATE) AS TIMESTAMP) FROM dashboard)
      AND categoria = 'Eletrônicos'"""

PRODUCT_SUMMARY_SQL = _D + f""",
per_product AS (
    SELECT produto, CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS quantidade,
           {money_sum_sql('total_venda')} AS faturamento, {money_sum_sql('lucro_venda')} AS lucro
    FROM dashboard WHERE {_START_CATEGORY_WHERE} GROUP BY produto
)
SELECT CAST(row_number() OVER (ORDER BY faturamento DESC NULLS LAST, produto) AS INTEGER) AS posicao,
       produto, quantidade, faturamento, lucro
FROM per_product"""

FILTER_OPTIONAL_EQUALS_SQL = _D + "\nSELECT row_id, categoria FROM dashboard WHERE categoria = 'Eletrônicos'"

FILTER_DATE_RANGE_SQL = _D + """
SELECT row_id, data_venda FROM dashboard
WHERE data_venda BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'"""

FILTER_START_CATEGORY_SQL = _D + f"""
SELECT row_id, data_venda, categoria FROM dashboard WHERE {_START_CATEGORY_WHERE}"""

SELECTION_WHERE_SQL = """categoria = 'Móveis' AND loja = 'Loja Sul' AND regiao = 'Sudeste'
      AND data_venda BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-02-29 00:00:00'"""

FILTER_MULTI_SQL = _D + f"""
SELECT row_id, data_venda, loja, categoria, regiao FROM dashboard WHERE {SELECTION_WHERE_SQL}"""

SELECTION_METRICS_SQL = _D + f"""
SELECT count(*) AS registros, {money_sum_sql('total_venda')} AS faturamento,
       {money_sum_sql('lucro_venda')} AS lucro,
       {money_sum_sql('total_venda')} / nullif(count(total_venda), 0) AS ticket_medio
FROM dashboard WHERE {SELECTION_WHERE_SQL}"""

SELECTION_VS_TOTAL_SQL = _D + f"""
SELECT count(*) FILTER (WHERE {SELECTION_WHERE_SQL}) AS selecionadas, count(*) AS total FROM dashboard"""

PROFIT_BY_STORE_REPORT_SQL = """
SELECT posicao, loja,
       'R$ ' || translate(format('{:,.2f}', lucro), ',.', '.,') AS lucro_fmt
FROM (""" + PROFIT_BY_STORE_SQL + ")"

TOP_PRODUCTS_NET_REPORT_SQL = """
SELECT posicao, produto,
       'R$ ' || translate(format('{:,.2f}', faturamento), ',.', '.,') AS faturamento_fmt
FROM (""" + TOP_PRODUCTS_NET_SQL + ")"

PRODUCT_SUMMARY_REPORT_SQL = """
SELECT posicao, produto, quantidade, 'R$ ' || format('{:,.0f}', faturamento) AS faturamento,
       'R$ ' || format('{:,.0f}', lucro) AS lucro
FROM (""" + PRODUCT_SUMMARY_SQL + ")"

MONTHLY_REVENUE_REPORT_SQL = """
SELECT mes, faturamento, strftime(mes, '%b/%Y') AS rotulo, strftime(mes, '%b/%y') AS rotulo_curto,
       'R$ ' || format('{:,.0f}', faturamento) AS faturamento_fmt
FROM (""" + MONTHLY_REVENUE_SQL + ")"

REPORT_DETAIL_SQL = _D + f"""
SELECT row_id, strftime(data_venda, '%d/%m/%Y') AS data_venda, cliente, loja, produto, categoria,
       quantidade, 'R$ ' || format('{{:,.2f}}', preco_unitario) AS preco_unitario,
       'R$ ' || format('{{:,.2f}}', total_venda) AS total_venda,
       'R$ ' || format('{{:,.2f}}', custo_venda) AS custo_venda,
       'R$ ' || format('{{:,.2f}}', lucro_venda) AS lucro_venda,
       forma_pagamento, cidade, estado, regiao
FROM dashboard WHERE {SELECTION_WHERE_SQL}"""

DASHBOARD_STORES_JOB_SQL = """
SELECT posicao, loja, vendas, 'R$ ' || format('{:,.0f}', faturamento) AS faturamento,
       'R$ ' || format('{:,.0f}', custo) AS custo, 'R$ ' || format('{:,.0f}', lucro) AS lucro,
       format('{:.1f}', margem_pct) || '%' AS margem
FROM (""" + STORE_SCORECARD_SQL + ")"

# Gross of the rows that a fee was charged on.
_CHARGED_SQL = "CASE WHEN taxa_pagamento_pago IS NOT NULL THEN total_venda END"

FEES_BY_STORE_SQL = _D + f"""
SELECT loja, forma_pagamento, {money_sum_sql('taxa_pagamento_pago')} AS taxa_total,
       {money_sum_sql(_CHARGED_SQL)} AS faturamento,
       {money_sum_sql('taxa_pagamento_pago')} / nullif({money_sum_sql(_CHARGED_SQL)}, 0) * 100 AS percentual,
       count(*) FILTER (WHERE taxa_pagamento_pago IS NULL) AS sem_taxa
FROM dashboard GROUP BY loja, forma_pagamento"""

LATE_ARRIVALS_SQL = _D + """,
delays AS (
    SELECT loja, date_diff('day', CAST(data_venda AS DATE), CAST(carregado_em AS DATE)) AS d
    FROM dashboard WHERE data_venda IS NOT NULL
)
SELECT loja,
       CASE WHEN d <= -1 THEN 'antes da venda' WHEN d = 0 THEN 'mesmo dia' WHEN d <= 7 THEN '1 a 7 dias'
            WHEN d <= 30 THEN '8 a 30 dias' WHEN d <= 120 THEN '31 a 120 dias' ELSE 'mais de 120 dias' END
           AS faixa_atraso,
       CAST(CASE WHEN d <= -1 THEN 0 WHEN d = 0 THEN 1 WHEN d <= 7 THEN 2 WHEN d <= 30 THEN 3
                 WHEN d <= 120 THEN 4 ELSE 5 END AS INTEGER) AS ordem_faixa,
       count(*) AS linhas, CAST(max(d) AS INTEGER) AS atraso_max_dias
FROM delays GROUP BY ALL"""

CATEGORY_MONTHLY_MARGIN_SQL = _D + f""",
per_cell AS (
    SELECT categoria, last_day(data_venda) AS mes, {money_sum_sql('total_venda')} AS faturamento,
           {money_sum_sql('custo_venda')} AS custo, {money_sum_sql('lucro_venda')} AS lucro
    FROM dashboard WHERE data_venda IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT min(data_venda) AS lo, max(data_venda) AS hi FROM dashboard),
calendar AS (
    SELECT s.categoria, last_day(CAST(m AS DATE)) AS mes
    FROM (SELECT DISTINCT categoria FROM dashboard) s, span b,
         generate_series(date_trunc('month', b.lo), date_trunc('month', b.hi), INTERVAL 1 MONTH) g(m)
    WHERE b.lo IS NOT NULL
)
SELECT c.categoria, c.mes, coalesce(p.faturamento, 0e0) AS faturamento, coalesce(p.custo, 0e0) AS custo,
       coalesce(p.lucro, 0e0) AS lucro,
       coalesce(p.lucro, 0e0) / nullif(coalesce(p.faturamento, 0e0), 0) * 100 AS margem_pct
FROM calendar c LEFT JOIN per_cell p USING (categoria, mes)"""

DASHBOARD_OVERVIEW_JOB_SQL = _D + f""",
kpis AS (
    SELECT {money_sum_sql('lucro_venda')} AS lucro_total, {money_sum_sql('total_venda')} AS faturamento_total,
           count(*) AS vendas, {_YEARS_SQL}
    FROM dashboard
),
cards AS (
    SELECT *, {_CHANGE_SQL}, lucro_total / nullif(faturamento_total, 0) * 100 AS margem FROM kpis
)
SELECT 'R$ ' || format('{{:.0f}}', lucro_total / 1000) || 'K' AS lucro_card,
       CASE WHEN variacao_pct >= 0 THEN '▲ ' ELSE '▼ ' END || format('{{:.0f}}', abs(variacao_pct))
           || '% vs 2023' AS variacao_card,
       '▲ ' || format('{{:.0f}}', margem) || '%' AS margem_card,
       format('{{:,}}', vendas) AS vendas_card
FROM cards"""

DASHBOARD_FILTERS_JOB_SQL = _D + f""",
stats AS (
    SELECT count(*) FILTER (WHERE {SELECTION_WHERE_SQL}) AS registros,
           {money_sum_sql(f'CASE WHEN {SELECTION_WHERE_SQL} THEN total_venda END')} AS faturamento,
           {money_sum_sql(f'CASE WHEN {SELECTION_WHERE_SQL} THEN lucro_venda END')} AS lucro,
           {money_sum_sql(f'CASE WHEN {SELECTION_WHERE_SQL} THEN total_venda END')}
               / nullif(count(CASE WHEN {SELECTION_WHERE_SQL} THEN total_venda END), 0) AS ticket_medio,
           count(*) AS total
    FROM dashboard
)
SELECT format('{{:,}}', registros) AS registros, 'R$ ' || format('{{:,.0f}}', faturamento) AS faturamento,
       'R$ ' || format('{{:,.0f}}', lucro) AS lucro, 'R$ ' || format('{{:,.2f}}', ticket_medio) AS ticket_medio,
       'Exibindo ' || format('{{:,}}', registros) || ' de ' || format('{{:,}}', total) || ' registros.' AS legenda
FROM stats"""

STORE_CUSTOMER_MIX_SQL = _D + f"""
SELECT loja,
       count(*) FILTER (WHERE cliente = 'Consumidor Final') AS vendas_anonimas,
       count(*) FILTER (WHERE cliente IS NOT NULL AND cliente <> 'Consumidor Final') AS vendas_identificadas,
       count(*) FILTER (WHERE cliente IS NULL) AS sem_cliente,
       {money_sum_sql("CASE WHEN cliente = 'Consumidor Final' THEN total_venda END")} AS faturamento_anonimo,
       {money_sum_sql('total_venda')} AS faturamento_total,
       {money_sum_sql("CASE WHEN cliente = 'Consumidor Final' THEN total_venda END")}
           / nullif({money_sum_sql('total_venda')}, 0) * 100 AS percentual_anonimo
FROM dashboard GROUP BY loja"""

PAYMENT_METHOD_MONTHLY_SQL = _D + f""",
per_cell AS (
    SELECT forma_pagamento, last_day(data_venda) AS mes, {money_sum_sql('total_venda')} AS faturamento,
           count(*) AS vendas
    FROM dashboard WHERE data_venda IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT min(data_venda) AS lo, max(data_venda) AS hi FROM dashboard),
calendar AS (
    SELECT s.forma_pagamento, last_day(CAST(m AS DATE)) AS mes
    FROM (SELECT DISTINCT forma_pagamento FROM dashboard) s, span b,
         generate_series(date_trunc('month', b.lo), date_trunc('month', b.hi), INTERVAL 1 MONTH) g(m)
    WHERE b.lo IS NOT NULL
)
SELECT c.forma_pagamento, c.mes, coalesce(p.faturamento, 0e0) AS faturamento,
       CAST(coalesce(p.vendas, 0) AS BIGINT) AS vendas
FROM calendar c LEFT JOIN per_cell p USING (forma_pagamento, mes)"""
