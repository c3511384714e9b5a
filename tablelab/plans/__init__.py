"""End-to-end jobs.  Each ``*_query(spark, root)`` reads the tables it needs
from ``root`` (``<root>/<table>.parquet``) and returns its result DataFrame;
the ``*_SQL`` constants state the same result in plain SQL over the tables
registered as views, for testing."""
