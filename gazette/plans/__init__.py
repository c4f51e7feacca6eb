"""Jobs: each takes a session and an archive root and returns a DataFrame.

The root holds the archive tables as ``<root>/<name>.parquet``. Jobs that
write (conversion, landing, ingest, curation) write under a fresh run
folder inside the session's shared ``spark.checkpoint.dir``.
"""
