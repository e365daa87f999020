"""Reading and writing the tables."""

from vitrine.sources.tables import (
    read_raw_sales, read_sheet, read_table, read_weather, read_weather_queries,
)

__all__ = ["read_raw_sales", "read_sheet", "read_table", "read_weather", "read_weather_queries"]
