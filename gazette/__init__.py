"""gazette: Spark jobs for a dated, desk-categorised news-article archive.

The package turns monthly JSON payloads into a flat article table, keeps an
append-only ledger of ingest attempts, profiles and cleans the table, and
computes the desk reports (top words, word-cloud terms, volume heatmap,
length trend). Every operator takes and returns DataFrames built from native
Spark expressions, so Catalyst can prune, push down and pipeline them.
"""

from gazette.session import build_session, run_folder

__all__ = ["build_session", "run_folder"]
