"""Text cleaning: blanks to NULL and landed column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: space, tab, line and page breaks.
_SPACE = " \t\n\x0b\f\r"


def trimmed(col: Column) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(col, F.lit(_SPACE))


def is_blank(col: Column) -> Column:
    """True for NULL or white-space-only text."""
    return col.isNull() | (trimmed(col) == F.lit(""))


def blank_to_null(col: Column) -> Column:
    """NULL for blank or white-space-only text, else the text unchanged."""
    return F.when(~is_blank(col), col)


def landed_name(name: str) -> str:
    """Column name as landed: each non-word character becomes '_'.

    Word characters are Unicode letters, digits and '_'; case and length
    are kept, so 'A B' lands as 'A_B'.
    """
    return re.sub(r"\W", "_", name)
