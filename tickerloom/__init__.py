"""Market-data loading and analytics on Apache Spark.

Saved provider feeds (daily bars, dividends, insider filings, news) are validated and loaded into a six-table
Parquet store, from which reports, chart data, audits and models are computed.
"""

__version__ = "0.1.0"
