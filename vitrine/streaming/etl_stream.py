"""Continuous sales ETL: raw Parquet files in, treated Parquet files out.

The treatment is the batch ETL without the row index (numbering needs the
whole input), so every micro-batch is a pure projection: no state, no
watermark, and a sale that arrives months after its date is treated like
any other.  The file source remembers which files it has read and the file
sink commits each batch in its own log, both in the checkpoint folder, so a
query stopped at any point and started again with the same checkpoint
writes every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.enrich import treat_sales
from vitrine.schema import RAW_SALES_SCHEMA


def treat_stream(raw: DataFrame) -> DataFrame:
    """Treated rows of a raw sales stream (all treated columns but ``row_id``)."""
    return treat_sales(raw, with_row_id=False)


def start_sales_etl_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the ETL over the raw files landing in ``source_dir``.

    Files are taken oldest first; ``files_per_batch`` bounds a micro-batch.
    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(RAW_SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    treated = treat_stream(reader.parquet(source_dir))
    writer = (treated.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(sink_dir)
