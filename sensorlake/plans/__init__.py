"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

``ingest_jobs`` works from the logger CSV tables, ``message_jobs`` from the
message log, ``window_jobs`` builds window tables, the unified table and the
reports, ``store_jobs`` maintains stored tables and ``stream_jobs`` runs the
Structured Streaming forms.
"""
