"""The reports, one module per feed.

Each report has a DataFrame function (taking the feed as a DataFrame) and an
entry point taking ``(spark, base_dir)``, where ``base_dir`` holds the feeds
as ``<table>.parquet``.  Each module also states its reports in plain SQL.
"""
