"""Text expressions and join helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"

#: Most rows of a stored table that a join may broadcast: some tens of megabytes at the row
#: widths used here. Larger tables are joined by shuffling.
BROADCAST_ROWS = 1_000_000
#: Places in a document (lines or bytes) that have an order of their own.
LINE_SLOTS = 10_000_000_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; an empty text has none."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone, so that the result does not depend on a locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sized_broadcast(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has been counted to be small, else leave it."""
    return F.broadcast(stored) if stored.count() <= rows else stored


def document_order() -> Column:
    """Documents by id; those without one come last, by the hash of their text."""
    late = F.lit("10000000000000000000").cast("decimal(20,0)") + F.pmod(F.xxhash64(text_or_empty()), F.lit(10**18)).cast("decimal(20,0)")
    return F.coalesce(F.col("doc_id").cast("decimal(20,0)"), late.cast("decimal(20,0)"))
