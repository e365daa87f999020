"""DataFrame -> DataFrame transformations behind the jobs.

``cleaning`` and ``enrich`` (the ETL), ``filters``, ``metrics`` (aggregates
and rankings), ``reports`` (formatted columns), ``profile`` (diagnosis and
statistics), ``sheet``, ``knn`` and ``ordering`` (distributed row numbering
and bucketed positions).
"""
