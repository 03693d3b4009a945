"""Case-number keys of ruling files.

A ruling is stored as ``yyyy-MM/<case number with '/' as '_'>.pdf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_file_name(case_number) -> Column:
    """Case number to its file stem: every ``/`` becomes ``_``."""
    return F.translate(_col(case_number), "/", "_")


def case_number_from_path(path) -> Column:
    """File path to case number: the file name without folder and ``.pdf``, ``_`` to ``/``."""
    stem = F.regexp_extract(_col(path), r"([^/]*?)(\.pdf)?$", 1)
    return F.translate(stem, "_", "/")


def period_from_path(path) -> Column:
    """First day of the ``yyyy-MM`` folder the file sits in."""
    ym = F.regexp_extract(_col(path), r"(\d{4}-\d{2})/[^/]*$", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))
