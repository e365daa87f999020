"""The named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``sales`` (the ETL and its per-row steps), ``dashboard`` (reports over the
treated table), ``files`` (CSV exports read back), ``profile`` (load
diagnosis), ``sheet`` (the monthly store sheet) and ``beach`` (the weather
classifier).  Reference SQL for DuckDB sits beside the jobs as ``*_SQL``
constants.
"""
