"""Readers for the archive tables and payload files."""

from gazette.sources.files import month_files, read_month_files, read_payload_files
from gazette.sources.tables import (
    read_articles,
    read_deliveries,
    read_ledger,
    read_manifest_versions,
    read_table,
)

__all__ = ["month_files", "read_month_files", "read_payload_files", "read_articles", "read_deliveries", "read_ledger", "read_manifest_versions", "read_table"]
