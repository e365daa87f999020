"""Jobs that write CSV files and read them back.

Each job writes into a new folder under the session's checkpoint directory
(``spark.checkpoint.dir``, shared by the cluster) and returns the files read
back, so the result shows what a downstream reader of the export sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.filters import selection_predicate
from vitrine.plans.dashboard import SELECTION, SELECTION_WHERE_SQL, filters_page, selected_rows
from vitrine.plans.sales import DASHBOARD_SQL, dashboard_rows, selected_dashboard_rows, treated_sales
from vitrine.session import fresh_folder
from vitrine.sources import csv
from vitrine.sources.tables import read_raw_sales, write_page


def treated_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the treated table as indexed CSV and load it back for the dashboard."""
    path = fresh_folder(spark, "treated-csv")
    csv.write_treated_csv(treated_sales(spark, data_dir, with_row_id=True), path)
    return csv.read_treated_csv(spark, path)


def filtered_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filters-page selection (all columns, no index) and read it back."""
    path = fresh_folder(spark, "selection-csv")
    csv.write_selection_csv(selected_rows(dashboard_rows(spark, data_dir), SELECTION), path)
    return csv.read_selection_csv(spark, path)


def dashboard_filters_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The filters page: headline cards (returned), with the detail table and CSV export in ``folder``.

    By default the folder is a new one under the checkpoint directory.
    """
    folder = folder or fresh_folder(spark, "filters")
    # The selected rows are found and numbered once, for the cards, the table and the export.
    chosen = selected_dashboard_rows(spark, data_dir, selection_predicate(**SELECTION))
    write_page({"selected": chosen}, folder)
    selected = spark.read.parquet(f"{folder}/selected")
    csv.write_selection_csv(selected, f"{folder}/export")
    write_page(filters_page(selected, read_raw_sales(spark, data_dir).select(F.count(F.lit(1))).scalar()), folder)
    return spark.read.parquet(f"{folder}/cards")


# Reference SQL (DuckDB dialect) stating what the jobs above read back.

TREATED_CSV_ROUNDTRIP_SQL = DASHBOARD_SQL + "\nSELECT * FROM dashboard"

FILTERED_CSV_EXPORT_SQL = DASHBOARD_SQL + f"""
SELECT * EXCLUDE (row_id) FROM dashboard WHERE {SELECTION_WHERE_SQL}"""
