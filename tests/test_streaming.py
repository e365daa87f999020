"""The streaming ETL: late rows, a stop between batches, and no row lost or written twice."""

from __future__ import annotations

import datetime as dt

from vitrine.operators.enrich import treat_sales
from vitrine.schema import RAW_SALES_SCHEMA
from vitrine.streaming import start_sales_etl_stream


def _rows(first_id: int, count: int, sale_day: dt.date, loaded: dt.datetime):
    # Made-up raw sales; the last one of each batch is a copy of the one before.
    rows = [(first_id + i, sale_day.isoformat(), f"Cliente {i}", "Loja Sul", "Mesa", "Móveis", 1 + i % 3,
             100.0 + i, 60.0, "Pix", "Cidade", "UF", "SUL", loaded) for i in range(count)]
    return rows + [rows[-1]]


def test_stream_treats_every_row_once_across_a_restart(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    early = _rows(1, 20, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 10))
    late = _rows(100, 10, dt.date(2023, 12, 20), dt.datetime(2024, 4, 15, 9))  # months late
    spark.createDataFrame(early, RAW_SALES_SCHEMA).write.parquet(landing)
    start_sales_etl_stream(spark, landing, sink, checkpoint).awaitTermination()
    assert spark.read.parquet(sink).count() == 21
    spark.createDataFrame(late, RAW_SALES_SCHEMA).write.mode("append").parquet(landing)
    start_sales_etl_stream(spark, landing, sink, checkpoint).awaitTermination()
    streamed = spark.read.parquet(sink)
    batch = treat_sales(spark.createDataFrame(early + late, RAW_SALES_SCHEMA), with_row_id=False)
    assert streamed.count() == 32
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
