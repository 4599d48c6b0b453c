"""Money text to exact cents.

Raw claims exports hold money as text: '1234.50', ' 12.5 ', '' or junk such
as '12abc', 'N/A' and '$1,250.00'.  Money is parsed to decimal(18,2) so sums
are exact and do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.text import trimmed

MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_plain_decimal(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trimmed(col).rlike(PLAIN_DECIMAL)


def parse_money(col: Column) -> Column:
    """Money text to decimal(18,2); blank, NULL or junk gives NULL.

    The text is trimmed, and a plain decimal number is rounded half away
    from zero to cents (the string-to-decimal cast rounds HALF_UP).
    """
    text = trimmed(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def has_subcent(col: Column) -> Column:
    """True for plain decimal text with more than two digits after the point."""
    return trimmed(col).rlike(r"^[+-]?[0-9]+\.[0-9]{3,}$")
