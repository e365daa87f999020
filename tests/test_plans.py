"""Plan shape: no Python evaluation, pushed-down scans, no shuffle in the per-row ETL."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.plans import dashboard, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_row_etl_has_no_shuffle_and_no_python(spark, data_root):
    plan = _plan(sales.treated_sales(spark, data_dir(data_root, "sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scorecard_prunes_columns_and_aggregates_partially(spark, data_root):
    plan = _plan(dashboard.store_scorecard(spark, data_dir(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "partial_" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "cliente" not in scan and "cidade" not in scan


def test_top_products_is_a_top_k_not_a_sort(spark, data_root):
    plan = _plan(dashboard.top_products_gross(spark, data_dir(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_numbered_etl_has_no_single_partition_window_over_rows(spark, data_root):
    plan = _plan(sales.treated_sales(spark, data_dir(data_root, "sf0.001"), with_row_id=True))
    assert "Python" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_b" in line for line in windows if "sum(_w)" in line)


def test_stored_treated_table_prunes_months_and_pushes_filters(spark, data_root, tmp_path):
    from vitrine.operators import filters, metrics
    from vitrine.operators.cleaning import strip_dimensions
    from vitrine.sources.tables import month_range, read_treated, write_treated
    treated = sales.treated_sales(spark, data_dir(data_root, "sf0.001"))
    path = str(tmp_path / "treated")
    write_treated(strip_dimensions(treated), path)
    stored = read_treated(spark, path)
    selection = dict(categoria="Móveis", loja="Loja Sul", regiao="Sudeste",
                     start="2023-11-01", end="2024-02-29")
    chosen = filters.filter_multi(stored, **selection).where(month_range("2023-11-01", "2024-02-29"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(chosen)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(mes_venda" in scan
    assert "EqualTo(categoria" in scan and "EqualTo(loja" in scan
    from_raw = metrics.selection_metrics(dashboard.selected_rows(strip_dimensions(treated), selection)).collect()
    from_stored = metrics.selection_metrics(chosen).collect()
    assert from_raw == from_stored
