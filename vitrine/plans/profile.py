"""Diagnostics of a raw sales load and statistics of the treated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import profile
from vitrine.plans.sales import PARSED_DATE_SQL, TITLE_CASE_SQL, TREATED_SQL, treated_sales
from vitrine.schema import DESCRIBED_MEASURES
from vitrine.session import fresh_folder
from vitrine.sources.tables import read_raw_sales, write_page


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten raw records in venda_id order, numbered 1..10."""
    return profile.preview_head(read_raw_sales(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, and all rows."""
    return profile.duplicate_row_count(read_raw_sales(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the treated money columns."""
    return profile.describe_exact(treated_sales(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from a mergeable sketch."""
    return profile.describe_approx(treated_sales(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column and problem: rows the ETL has to repair or cannot use, and their share."""
    return profile.load_issues(read_raw_sales(spark, data_dir))


def sales_profile_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per column of the raw table: type and non-null count, with the row count.

    The duplicate count, the statistics and the preview are written to ``folder`` too, by default a new one under the
    checkpoint directory.
    """
    folder = folder or fresh_folder(spark, "sales-profile")
    raw = read_raw_sales(spark, data_dir)
    # The statistics take several passes, so the treated amounts are stored for them.
    write_page({"amounts": treated_sales(spark, data_dir).select(*DESCRIBED_MEASURES)}, folder)
    write_page({"columns": profile.column_profile(raw), "duplicates": profile.duplicate_row_count(raw),
                "statistics": profile.describe_exact(spark.read.parquet(f"{folder}/amounts")),
                "preview": profile.preview_head(raw)}, folder)
    return spark.read.parquet(f"{folder}/columns")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

PREVIEW_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY venda_id) AS INTEGER) AS posicao, *
FROM vendas_brutas ORDER BY venda_id LIMIT 10"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendas_brutas)) AS BIGINT) AS duplicadas,
       count(*) AS linhas
FROM vendas_brutas"""

_PROFILE_COLUMNS = [("venda_id", "bigint"), ("data_venda", "string"), ("cliente", "string"),
                    ("loja", "string"), ("produto", "string"), ("categoria", "string"),
                    ("quantidade", "bigint"), ("preco_unitario", "double"), ("custo_unitario", "double"),
                    ("forma_pagamento", "string"), ("cidade", "string"), ("estado", "string"),
                    ("regiao", "string"), ("carregado_em", "timestamp_ntz")]

SALES_PROFILE_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS coluna, CAST({i + 1} AS INTEGER) AS posicao, '{kind}' AS tipo, "
    f"count({name}) AS nao_nulos, count(*) AS linhas FROM vendas_brutas"
    for i, (name, kind) in enumerate(_PROFILE_COLUMNS))

DESCRIBE_NUMERIC_SQL = TREATED_SQL + ",\nvals AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{m}' AS medida, {m} AS v FROM treated" for m in DESCRIBED_MEASURES) + """
)
SELECT medida, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM vals GROUP BY medida"""


_EDGE_SPACE_SQL = "'^WS+|WS+$'".replace("WS", "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _edges_sql(c: str) -> str:
    return f"{c} <> regexp_replace({c}, {_EDGE_SPACE_SQL}, '', 'g')"


# The checks of data_quality_report, in its row order, as DuckDB conditions.
_QUALITY_CHECKS_SQL = (
    [("data_venda", "nulo", "data_venda IS NULL"),
     ("data_venda", "data_invalida", "data_venda IS NOT NULL AND (" + PARSED_DATE_SQL.replace("data_texto", "data_venda") + ") IS NULL")]
    + [item for c in ("cliente", "loja", "produto", "categoria", "forma_pagamento", "cidade", "estado")
       for item in ((c, "nulo", f"{c} IS NULL"), (c, "espacos_nas_bordas", _edges_sql(c)))]
    + [("regiao", "nulo", "regiao IS NULL"), ("regiao", "espacos_nas_bordas", _edges_sql("regiao")),
       ("regiao", "caixa_variante", "regiao <> " + TITLE_CASE_SQL.replace("regiao_bruta", "regiao")),
       ("categoria", "sem_aliquota_propria", "coalesce(categoria NOT IN ('Acessórios', 'Eletrônicos'), true)"),
       ("forma_pagamento", "sem_taxa_pagamento",
        "coalesce(forma_pagamento NOT IN ('Crédito', 'Débito', 'Boleto', 'Pix'), true)")]
    + [item for c in ("preco_unitario", "custo_unitario")
       for item in ((c, "nulo", f"{c} IS NULL"), (c, "nan", f"isnan({c})"))]
    + [("quantidade", "nulo", "quantidade IS NULL"), ("quantidade", "quantidade_nao_positiva", "quantidade < 1")]
)

DATA_QUALITY_REPORT_SQL = """
WITH checks AS (
    SELECT count(*) AS total,
""" + ",\n".join(
    f"           count(*) FILTER (WHERE {cond}) AS k{i}"
    for i, (_, _, cond) in enumerate(_QUALITY_CHECKS_SQL)) + """
    FROM vendas_brutas
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS coluna, '{problem}' AS problema, k{i} AS linhas, "
    f"k{i} / nullif(total, 0) * 100 AS percentual FROM checks"
    for i, (col, problem, _) in enumerate(_QUALITY_CHECKS_SQL))
