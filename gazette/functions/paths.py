"""Archive month from a payload path such as ``raw/<feed>/2023/07.json``.

Storage follows the file, not ``pub_date``: the last two path segments name
the archive month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH = r"(\d{4})/(\d{2})\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_year(path: Column | str) -> Column:
    """INT year from the path's second-to-last segment; NULL if absent."""
    return F.regexp_extract(_col(path), _YEAR_MONTH, 1).try_cast("int")


def archive_month(path: Column | str) -> Column:
    """INT month from the path's last segment; NULL if absent."""
    return F.regexp_extract(_col(path), _YEAR_MONTH, 2).try_cast("int")


def month_key(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` text of a year and month."""
    return F.format_string("%04d-%02d", _col(year), _col(month))
