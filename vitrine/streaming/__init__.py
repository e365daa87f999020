"""The sales ETL as a Structured Streaming query."""

from vitrine.streaming.etl_stream import start_sales_etl_stream, treat_stream

__all__ = ["start_sales_etl_stream", "treat_stream"]
