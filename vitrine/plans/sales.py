"""Sales ETL jobs: the treated table and its per-row building blocks.

Each job is a function of ``(spark, data_dir)`` that reads the raw sales
records of ``data_dir`` and returns a DataFrame.  Per-row jobs keep every
input row, copies included, and read NaN money values as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_sale_date, parse_sale_date_strict
from vitrine.functions.text import title_case_words
from vitrine.operators import enrich
from vitrine.operators.cleaning import nan_as_null, strip_dimensions
from vitrine.operators.enrich import numbered_selection, treat_sales
from vitrine.schema import DASHBOARD_DIMENSIONS
from vitrine.session import fresh_folder
from vitrine.sources.tables import SALE_MONTH, read_raw_sales, read_treated, write_treated


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with NaN read as missing (per-row jobs start here)."""
    return nan_as_null(read_raw_sales(spark, data_dir))


def treated_sales(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    """The treated table; numbered only when a job needs ``row_id``."""
    return treat_sales(read_raw_sales(spark, data_dir), with_row_id=with_row_id)


def dashboard_rows(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    """Treated rows as the dashboard reads them: dimensions trimmed, missing shown as 'nan'."""
    return strip_dimensions(treated_sales(spark, data_dir, with_row_id))


def selected_dashboard_rows(spark: SparkSession, data_dir: str, predicate) -> DataFrame:
    """Dashboard rows meeting ``predicate``, with the row_id of the whole treated table.

    Only the selected rows are carried at full width; the numbering itself
    runs on (venda_id, row hash) pairs.
    """
    return numbered_selection(read_raw_sales(spark, data_dir), strip_dimensions, predicate)


def sales_etl_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw sales to the treated table with row_id 0..n-1 in venda_id order.

    The table is stored in ``folder`` by sale month (default: a new folder under the checkpoint directory) and
    returned as stored.
    """
    folder = folder or fresh_folder(spark, "treated")
    write_treated(treated_sales(spark, data_dir, with_row_id=True), folder, in_order=True)
    return read_treated(spark, folder).drop(SALE_MONTH)


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross value of each sale: unit price x quantity, unrounded."""
    return (raw_sales(spark, data_dir).transform(enrich.add_line_total)
            .select("venda_id", "quantidade", "preco_unitario", "total_venda"))


def tax_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax rate by exact category text and the tax rounded to cents."""
    return (raw_sales(spark, data_dir).transform(enrich.add_line_total).transform(enrich.add_tax)
            .select("venda_id", "categoria", "total_venda", "imposto_porcentagem", "imposto_pago"))


def fee_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee rate by exact payment text (unknown methods: none) and the fee rounded to cents."""
    return (raw_sales(spark, data_dir).transform(enrich.add_line_total).transform(enrich.add_fee)
            .select("venda_id", "forma_pagamento", "total_venda", "taxa_pagamento_porcentagem",
                    "taxa_pagamento_pago"))


def fee_with_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written fee rule (unknown methods pay 0%) and the profit it implies."""
    return (enrich.derive_measures(raw_sales(spark, data_dir), default_fee_rate=0.0)
            .select("venda_id", "forma_pagamento", "taxa_pagamento_porcentagem",
                    "taxa_pagamento_pago", "lucro_venda"))


def goods_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity x unit cost, unrounded."""
    return raw_sales(spark, data_dir).transform(enrich.add_goods_cost).select("venda_id", "custo_produtos")


def sale_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods cost + rounded tax + rounded fee; NULL when any part is NULL."""
    return enrich.derive_measures(raw_sales(spark, data_dir)).select("venda_id", "custo_venda")


def sale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross - total cost, unrounded, negative for a loss."""
    return (enrich.derive_measures(raw_sales(spark, data_dir))
            .select("venda_id", "total_venda", "custo_venda", "lucro_venda"))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross - tax rounded to cents; the fee is not deducted."""
    return enrich.derive_measures(raw_sales(spark, data_dir)).select("venda_id", "faturamento")


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date text and its timestamp; anything but a valid ISO date or date-time is NULL."""
    return read_raw_sales(spark, data_dir).select(
        "venda_id", F.col("data_venda").alias("data_venda_texto"),
        parse_sale_date("data_venda").alias("data_venda"))


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale dates; the job fails on the first non-null text that is not a valid date."""
    return read_raw_sales(spark, data_dir).select(
        "venda_id", parse_sale_date_strict("data_venda").alias("data_venda"))


def title_case_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw region and the region with every letter run title-cased."""
    return read_raw_sales(spark, data_dir).select(
        "venda_id", F.col("regiao").alias("regiao_bruta"), title_case_words("regiao").alias("regiao"))


def strip_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard dimensions of each treated row, trimmed, missing as 'nan'."""
    return dashboard_rows(spark, data_dir, with_row_id=True).select("row_id", *DASHBOARD_DIMENSIONS)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named as the tables.  Tests compare each job with its statement.

# Characters with the Unicode White_Space property, as a regular-expression class.
_WHITE_SPACE_SQL = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}]"
)

# Raw rows with NaN read as NULL and the derived measures.
DERIVED_ROWS_SQL = """
raw_rows AS (
    SELECT venda_id, data_venda AS data_texto, cliente, loja, produto, categoria, quantidade,
           CASE WHEN isnan(preco_unitario) THEN NULL ELSE preco_unitario END AS preco_unitario,
           CASE WHEN isnan(custo_unitario) THEN NULL ELSE custo_unitario END AS custo_unitario,
           forma_pagamento, cidade, estado, regiao AS regiao_bruta, carregado_em
    FROM vendas_brutas
),
rated AS (
    SELECT *,
           preco_unitario * quantidade AS total_venda,
           CASE WHEN categoria = 'Acessórios' THEN 10e-2
                WHEN categoria = 'Eletrônicos' THEN 75e-3 ELSE 5e-2 END AS imposto_porcentagem,
           CASE WHEN forma_pagamento IN ('Crédito', 'Débito') THEN 5e-2
                WHEN forma_pagamento = 'Boleto' THEN 25e-3
                WHEN forma_pagamento = 'Pix' THEN 0e0 END AS taxa_pagamento_porcentagem,
           quantidade * custo_unitario AS custo_produtos
    FROM raw_rows
),
paid AS (
    SELECT *,
           round_even(total_venda * imposto_porcentagem * 100, 0) / 100 AS imposto_pago,
           round_even(total_venda * taxa_pagamento_porcentagem * 100, 0) / 100 AS taxa_pagamento_pago
    FROM rated
),
derived AS (
    SELECT *,
           custo_produtos + imposto_pago + taxa_pagamento_pago AS custo_venda,
           total_venda - (custo_produtos + imposto_pago + taxa_pagamento_pago) AS lucro_venda,
           round_even((total_venda - imposto_pago) * 100, 0) / 100 AS faturamento
    FROM paid
)"""

PARSED_DATE_SQL = """CASE
        WHEN regexp_full_match(data_texto, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(data_texto, '%Y-%m-%d')
        WHEN regexp_full_match(data_texto, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(data_texto, '%Y-%m-%d %H:%M:%S')
    END"""

TITLE_CASE_SQL = ("array_to_string(list_transform(regexp_extract_all(regiao_bruta, '\\p{L}+|\\P{L}+'), "
                  "lambda t: upper(t[1]) || lower(t[2:])), '')")

# The treated table (without row_id), as a common table expression named treated.
TREATED_SQL = "WITH" + DERIVED_ROWS_SQL + f""",
treated AS (
    SELECT venda_id, {PARSED_DATE_SQL} AS data_venda, cliente, loja, produto, categoria,
           quantidade, preco_unitario, custo_unitario, forma_pagamento, cidade, estado,
           {TITLE_CASE_SQL} AS regiao, carregado_em, total_venda, imposto_porcentagem,
           imposto_pago, taxa_pagamento_porcentagem, taxa_pagamento_pago, custo_produtos,
           custo_venda, lucro_venda, faturamento
    FROM derived
)"""


def strip_sql(column: str) -> str:
    """DuckDB expression trimming Unicode white space off ``column``, NULL as 'nan'."""
    return f"coalesce(regexp_replace({column}, '^{_WHITE_SPACE_SQL}+|{_WHITE_SPACE_SQL}+$', '', 'g'), 'nan')"


# Treated rows numbered by venda_id, and dashboard rows (trimmed dimensions).
NUMBERED_SQL = TREATED_SQL + """,
numbered AS (
    SELECT row_number() OVER (ORDER BY venda_id, cliente, produto, carregado_em) - 1 AS row_id, *
    FROM treated
)"""

DASHBOARD_SQL = NUMBERED_SQL + f""",
dashboard AS (
    SELECT * REPLACE ({strip_sql('loja')} AS loja, {strip_sql('categoria')} AS categoria,
                      {strip_sql('forma_pagamento')} AS forma_pagamento,
                      {strip_sql('regiao')} AS regiao, {strip_sql('produto')} AS produto)
    FROM numbered
)"""

SALES_ETL_JOB_SQL = NUMBERED_SQL + "\nSELECT * FROM numbered"

LINE_TOTAL_SQL = "WITH" + DERIVED_ROWS_SQL + \
    "\nSELECT venda_id, quantidade, preco_unitario, total_venda FROM derived"

TAX_BY_CATEGORY_SQL = "WITH" + DERIVED_ROWS_SQL + """
SELECT venda_id, categoria, total_venda, imposto_porcentagem, imposto_pago FROM derived"""

FEE_BY_PAYMENT_SQL = "WITH" + DERIVED_ROWS_SQL + """
SELECT venda_id, forma_pagamento, total_venda, taxa_pagamento_porcentagem, taxa_pagamento_pago
FROM derived"""

FEE_WITH_DEFAULT_RATE_SQL = "WITH" + DERIVED_ROWS_SQL + """,
defaulted AS (
    SELECT venda_id, forma_pagamento, total_venda, custo_produtos, imposto_pago,
           coalesce(taxa_pagamento_porcentagem, 0e0) AS taxa_pagamento_porcentagem
    FROM derived
)
SELECT venda_id, forma_pagamento, taxa_pagamento_porcentagem,
       round_even(total_venda * taxa_pagamento_porcentagem * 100, 0) / 100 AS taxa_pagamento_pago,
       total_venda - (custo_produtos + imposto_pago
                      + round_even(total_venda * taxa_pagamento_porcentagem * 100, 0) / 100) AS lucro_venda
FROM defaulted"""

GOODS_COST_SQL = "WITH" + DERIVED_ROWS_SQL + "\nSELECT venda_id, custo_produtos FROM derived"

SALE_COST_SQL = "WITH" + DERIVED_ROWS_SQL + "\nSELECT venda_id, custo_venda FROM derived"

SALE_PROFIT_SQL = "WITH" + DERIVED_ROWS_SQL + \
    "\nSELECT venda_id, total_venda, custo_venda, lucro_venda FROM derived"

NET_REVENUE_SQL = "WITH" + DERIVED_ROWS_SQL + "\nSELECT venda_id, faturamento FROM derived"

PARSE_DATES_LENIENT_SQL = f"""
SELECT venda_id, data_venda AS data_venda_texto,
       {PARSED_DATE_SQL.replace('data_texto', 'data_venda')} AS data_venda
FROM vendas_brutas"""

TITLE_CASE_REGION_SQL = f"""
SELECT venda_id, regiao AS regiao_bruta, {TITLE_CASE_SQL.replace('regiao_bruta', 'regiao')} AS regiao
FROM vendas_brutas"""

STRIP_DIMENSIONS_SQL = DASHBOARD_SQL + """
SELECT row_id, loja, categoria, forma_pagamento, regiao, produto FROM dashboard"""
