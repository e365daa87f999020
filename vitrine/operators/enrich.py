"""Derived sale measures and the raw-to-treated ETL.

Business rules:

* gross (``total_venda``) = unit price x quantity, unrounded;
* tax rate by exact category text, tax rounded to cents;
* payment fee rate by exact payment text, fee rounded to cents; an unknown
  method has no rate, so its fee, cost and profit are NULL (pass
  ``default_fee_rate=0.0`` for the written rule "everything else pays 0%");
* goods cost = quantity x unit cost; total cost = goods + tax + fee;
* profit = gross - total cost; net revenue = gross - tax, rounded to cents.

Every step is a projection, so the whole ETL runs in one stage with no
shuffle (numbering the rows is the only exception, and it is optional).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import round_cents
from vitrine.operators.cleaning import (
    cast_text_columns, nan_as_null, parse_dates_lenient, title_case_region,
)
from vitrine.operators.ordering import number_rows, row_hashes
from vitrine.schema import DERIVED_COLUMNS, RAW_SALES_COLUMNS

# Tax rate per product category (exact text); every other category pays the default.
TAX_RATES = {"Acessórios": 0.10, "Eletrônicos": 0.075}
DEFAULT_TAX_RATE = 0.05

# Fee rate per payment method (exact text); other methods have no rate.
FEE_RATES = {"Crédito": 0.05, "Débito": 0.05, "Boleto": 0.025, "Pix": 0.0}


def rate_by_text(column: str, rates: dict, default: float | None) -> Column:
    """CASE WHEN over exact text matches; NULL text takes the default."""
    text = F.col(column)
    expr = None
    for value, rate in rates.items():
        cond = text == F.lit(value)
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr.otherwise(F.lit(default).cast("double"))


def add_line_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total_venda", F.col("preco_unitario") * F.col("quantidade"))


def add_tax(df: DataFrame, rates: dict = TAX_RATES,
            default_rate: float = DEFAULT_TAX_RATE) -> DataFrame:
    return (
        df.withColumn("imposto_porcentagem", rate_by_text("categoria", rates, default_rate))
        .withColumn("imposto_pago", round_cents(F.col("total_venda") * F.col("imposto_porcentagem")))
    )


def add_fee(df: DataFrame, rates: dict = FEE_RATES,
            default_fee_rate: float | None = None) -> DataFrame:
    return (
        df.withColumn("taxa_pagamento_porcentagem",
                      rate_by_text("forma_pagamento", rates, default_fee_rate))
        .withColumn("taxa_pagamento_pago",
                    round_cents(F.col("total_venda") * F.col("taxa_pagamento_porcentagem")))
    )


def add_goods_cost(df: DataFrame) -> DataFrame:
    return df.withColumn("custo_produtos", F.col("quantidade") * F.col("custo_unitario"))


def add_sale_cost(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "custo_venda", F.col("custo_produtos") + F.col("imposto_pago") + F.col("taxa_pagamento_pago"))


def add_profit(df: DataFrame) -> DataFrame:
    return df.withColumn("lucro_venda", F.col("total_venda") - F.col("custo_venda"))


def add_net_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("faturamento", round_cents(F.col("total_venda") - F.col("imposto_pago")))


def derive_measures(df: DataFrame, default_fee_rate: float | None = None) -> DataFrame:
    """Add the nine derived columns, in their documented order."""
    return (
        df.transform(add_line_total)
        .transform(add_tax)
        .transform(add_fee, default_fee_rate=default_fee_rate)
        .transform(add_goods_cost)
        .transform(add_sale_cost)
        .transform(add_profit)
        .transform(add_net_revenue)
    )


def clean_raw(raw: DataFrame) -> DataFrame:
    """Types, NaN as NULL, lenient dates and title-cased regions; no other text changes."""
    return (
        raw.transform(cast_text_columns)
        .transform(nan_as_null)
        .transform(parse_dates_lenient)
        .transform(title_case_region)
    )


def treat_sales(raw: DataFrame, with_row_id: bool = True,
                default_fee_rate: float | None = None) -> DataFrame:
    """Raw sales records to the treated table: one row per input row, copies kept.

    With ``with_row_id`` the rows are numbered 0..n-1 in ascending
    ``venda_id`` (copies take adjacent numbers) by the distributed
    numbering in :mod:`vitrine.operators.ordering`; reports that only
    aggregate pass ``False`` and skip that work.  Numbering runs on the raw
    columns, before the derived ones widen the rows.
    """
    base = raw.select(*RAW_SALES_COLUMNS)
    if with_row_id:
        base = number_rows(row_hashes(base, "venda_id"), "venda_id", "row_id").drop("_h1", "_h2")
    cleaned = derive_measures(clean_raw(base), default_fee_rate=default_fee_rate)
    lead = ["row_id"] if with_row_id else []
    return cleaned.select(*lead, *RAW_SALES_COLUMNS, *DERIVED_COLUMNS)


def numbered_selection(raw: DataFrame, view, predicate,
                       default_fee_rate: float | None = None) -> DataFrame:
    """Treated rows meeting ``predicate``, numbered as in the whole treated table.

    ``view`` turns treated rows into the rows the predicate reads (for
    instance the dashboard's trimmed dimensions).  Positions are computed on
    a narrow (venda_id, row hash) table, so only the selected rows travel at
    full width; their ``row_id`` equals the one :func:`treat_sales` gives.
    """
    base = row_hashes(raw.select(*RAW_SALES_COLUMNS), "venda_id")
    cleaned = derive_measures(clean_raw(base), default_fee_rate=default_fee_rate)
    rows = view(cleaned.select(*RAW_SALES_COLUMNS, *DERIVED_COLUMNS, "_h1", "_h2"))
    numbered = number_rows(rows, "venda_id", "row_id", where=predicate)
    return numbered.select("row_id", *RAW_SALES_COLUMNS, *DERIVED_COLUMNS)
