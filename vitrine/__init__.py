"""vitrine: retail sales analytics as Spark DataFrame jobs.

The package turns raw sales records into a treated sales table (parsed dates,
merged regions, tax, payment fee, cost and profit), reports on it (KPIs,
monthly series, rankings, shares, formatted extracts), summarises a monthly
store sheet, and classifies beach-weather points with an exact distributed
k-nearest-neighbour search.

Layout:

* ``sources``   - reading and writing the tables (Parquet, CSV).
* ``functions`` - column expressions: money rounding and sums, text
  normalisation, date parsing, number and date formatting.
* ``operators`` - DataFrame -> DataFrame transformations (cleaning,
  enrichment, filters, aggregates, rankings, profiling, reports, KNN).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - the sales ETL as a Structured Streaming query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
