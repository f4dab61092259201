"""Customer-churn analytics on Apache Spark.

Raw user, order and app-event feeds land as JSON and CSV files. This package ingests them
incrementally into append-only bronze tables, cleans them into typed silver tables, builds the
per-customer gold churn feature table, runs data-quality checks that gate scoring, and scores
customers with a registered logistic churn model from DataFrames or SQL.

Layout:

- ``functions``: Column expressions (date parsing, hashing, title case, truncation, ...).
- ``operators``: DataFrame transforms (silver cleaning, per-user statistics, gold features,
  labels, data checks, scoring, training).
- ``sources``: feed tables, landing folders and the table catalog.
- ``streaming``: incremental file ingestion and incremental gold maintenance.
- ``plans``: whole jobs that compose the above and take ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
