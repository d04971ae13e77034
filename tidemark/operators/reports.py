"""Looking at reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(report: DataFrame, by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of ``by``, nulls first.

    Ties are settled by the other columns from left to right, so the same rows come back each
    time. Every task keeps its own first ``n`` rows; the report is never sorted as a whole.
    """
    order = [*by, *(name for name in report.columns if name not in by)]
    return report.orderBy(*[F.col(name).asc_nulls_first() for name in order]).limit(n)
