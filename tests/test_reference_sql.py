"""Each job equals its reference SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duckdb_result
from vitrine.plans import dashboard as d
from vitrine.plans import files as f
from vitrine.plans import sales as s
from vitrine.plans import beach as b
from vitrine.plans import profile as p
from vitrine.plans import sheet as sh

CASES = [
    (s.sales_etl_job, s.SALES_ETL_JOB_SQL),
    (s.line_total, s.LINE_TOTAL_SQL),
    (s.tax_by_category, s.TAX_BY_CATEGORY_SQL),
    (s.fee_by_payment, s.FEE_BY_PAYMENT_SQL),
    (s.fee_with_default_rate, s.FEE_WITH_DEFAULT_RATE_SQL),
    (s.goods_cost, s.GOODS_COST_SQL),
    (s.sale_cost, s.SALE_COST_SQL),
    (s.sale_profit, s.SALE_PROFIT_SQL),
    (s.net_revenue, s.NET_REVENUE_SQL),
    (s.parse_dates_lenient, s.PARSE_DATES_LENIENT_SQL),
    (s.title_case_region, s.TITLE_CASE_REGION_SQL),
    (s.strip_dimensions_job, s.STRIP_DIMENSIONS_SQL),
    (d.store_scorecard, d.STORE_SCORECARD_SQL),
    (d.kpi_totals, d.KPI_TOTALS_SQL),
    (d.kpi_margin, d.KPI_MARGIN_SQL),
    (d.kpi_yoy_profit, d.KPI_YOY_PROFIT_SQL),
    (d.yoy_profit_by_store, d.YOY_PROFIT_BY_STORE_SQL),
    (d.monthly_revenue, d.MONTHLY_REVENUE_SQL),
    (d.monthly_revenue_by_store, d.MONTHLY_REVENUE_BY_STORE_SQL),
    (d.revenue_by_product, d.REVENUE_BY_PRODUCT_SQL),
    (d.top_products_gross, d.TOP_PRODUCTS_GROSS_SQL),
    (d.top_products_net, d.TOP_PRODUCTS_NET_SQL),
    (d.profit_by_store, d.PROFIT_BY_STORE_SQL),
    (d.payment_counts, d.PAYMENT_COUNTS_SQL),
    (d.payment_count_share, d.PAYMENT_COUNT_SHARE_SQL),
    (d.payment_revenue_share, d.PAYMENT_REVENUE_SHARE_SQL),
    (d.category_cost_profit, d.CATEGORY_COST_PROFIT_SQL),
    (d.region_store_ranking, d.REGION_STORE_RANKING_SQL),
    (d.column_bounds, d.COLUMN_BOUNDS_SQL),
    (d.distinct_sorted_dimensions, d.DISTINCT_SORTED_DIMENSIONS_SQL),
    (d.product_summary, d.PRODUCT_SUMMARY_SQL),
    (d.filter_optional_equals, d.FILTER_OPTIONAL_EQUALS_SQL),
    (d.filter_date_range, d.FILTER_DATE_RANGE_SQL),
    (d.filter_start_category, d.FILTER_START_CATEGORY_SQL),
    (d.filter_multi, d.FILTER_MULTI_SQL),
    (d.selection_metrics, d.SELECTION_METRICS_SQL),
    (d.selection_vs_total, d.SELECTION_VS_TOTAL_SQL),
    (d.profit_by_store_report, d.PROFIT_BY_STORE_REPORT_SQL),
    (d.top_products_net_report, d.TOP_PRODUCTS_NET_REPORT_SQL),
    (d.product_summary_report, d.PRODUCT_SUMMARY_REPORT_SQL),
    (d.monthly_revenue_report, d.MONTHLY_REVENUE_REPORT_SQL),
    (d.report_detail, d.REPORT_DETAIL_SQL),
    (d.dashboard_stores_job, d.DASHBOARD_STORES_JOB_SQL),
    (d.fees_by_store, d.FEES_BY_STORE_SQL),
    (d.late_arrivals, d.LATE_ARRIVALS_SQL),
    (d.category_monthly_margin, d.CATEGORY_MONTHLY_MARGIN_SQL),
    (d.store_customer_mix, d.STORE_CUSTOMER_MIX_SQL),
    (d.payment_method_monthly, d.PAYMENT_METHOD_MONTHLY_SQL),
    (d.dashboard_overview_job, d.DASHBOARD_OVERVIEW_JOB_SQL),
    (f.dashboard_filters_job, d.DASHBOARD_FILTERS_JOB_SQL),
    (f.treated_csv_roundtrip, f.TREATED_CSV_ROUNDTRIP_SQL),
    (f.filtered_csv_export, f.FILTERED_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, job, sql):
    path = data_dir(data_root, folder)
    got = job(spark, path).toPandas()
    expected = duckdb_result(path, sql)
    assert_same_rows(got, expected)


MORE_CASES = [
    (sh.revenue_by_store_sheet, sh.REVENUE_BY_STORE_SHEET_SQL),
    (sh.store_share, sh.STORE_SHARE_SQL),
    (sh.distinct_first_seen, sh.DISTINCT_FIRST_SEEN_SQL),
    (sh.sheet_store_rows, sh.SHEET_STORE_ROWS_SQL),
    (sh.store_total_having, sh.STORE_TOTAL_HAVING_SQL),
    (sh.sheet_sales_max, sh.SHEET_SALES_MAX_SQL),
    (sh.store_sheet_job, sh.STORE_SHEET_JOB_SQL),
    (b.train_test_split, b.TRAIN_TEST_SPLIT_SQL),
    (b.feature_label_table, b.FEATURE_LABEL_TABLE_SQL),
    (b.knn_neighbors, b.KNN_NEIGHBORS_SQL),
    (b.knn_predict, b.KNN_PREDICT_SQL),
    (b.knn_accuracy, b.KNN_ACCURACY_SQL),
    (b.beach_knn_job, b.BEACH_KNN_JOB_SQL),
    (b.knn_score_new, b.KNN_SCORE_NEW_SQL),
    (p.preview_head, p.PREVIEW_HEAD_SQL),
    (p.duplicate_row_count, p.DUPLICATE_ROW_COUNT_SQL),
    (p.sales_profile_job, p.SALES_PROFILE_JOB_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.data_quality_report, p.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), MORE_CASES, ids=[job.__name__ for job, _ in MORE_CASES])
def test_more_jobs_equal_reference_sql(spark, data_root, folder, job, sql):
    path = data_dir(data_root, folder)
    got = job(spark, path).toPandas()
    expected = duckdb_result(path, sql)
    assert_same_rows(got, expected)
