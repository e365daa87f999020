"""Laws: results do not depend on partitioning; shares total 100; months total the dated gross."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import metrics, sheet
from vitrine.operators.cleaning import strip_dimensions
from vitrine.operators.enrich import treat_sales
from vitrine.sources.tables import read_raw_sales, read_sheet


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_sales(spark, data_dir(data_root, "sf0.01"))


def test_store_scorecard_ignores_partitioning(raw):
    a = metrics.store_scorecard(strip_dimensions(treat_sales(raw, with_row_id=False))).collect()
    b = metrics.store_scorecard(strip_dimensions(treat_sales(raw.repartition(13), with_row_id=False))).collect()
    assert a == b


def test_shares_total_one_hundred(raw):
    rows = strip_dimensions(treat_sales(raw, with_row_id=False))
    assert sum(r["percentual"] for r in metrics.payment_revenue_share(rows).collect()) == pytest.approx(100)
    treated = treat_sales(raw, with_row_id=False)
    assert sum(r["percentual"] for r in metrics.payment_count_share(treated).collect()) == pytest.approx(100)


def test_months_total_the_gross_of_dated_rows(raw):
    rows = strip_dimensions(treat_sales(raw, with_row_id=False))
    months = sum(r["faturamento"] for r in metrics.monthly_revenue(rows).collect())
    dated = rows.where(F.col("data_venda").isNotNull()).agg(F.sum("total_venda")).first()[0]
    assert months == pytest.approx(dated, rel=1e-12)
    by_store = sum(r["faturamento"] for r in metrics.monthly_revenue_by_store(rows).collect())
    assert by_store == pytest.approx(months, rel=1e-12)


def test_etl_keeps_every_row_and_is_repeatable(raw):
    first = treat_sales(raw)
    assert first.count() == raw.count()
    assert first.exceptAll(treat_sales(raw)).count() == 0


def test_sheet_shares_leave_out_only_rows_without_a_store(spark, data_root):
    rows = read_sheet(spark, data_dir(data_root, "sf0.01"))
    total = rows.agg(F.sum("vendas")).first()[0]
    unnamed = rows.where(F.col("lojas").isNull()).agg(F.sum("vendas")).first()[0] or 0
    shares = sum(r["participacao_pct"] for r in sheet.store_share(rows).collect())
    assert shares == pytest.approx(100 - 100 * unnamed / total)
