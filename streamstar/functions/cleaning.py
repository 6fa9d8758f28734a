"""Cleaning of broadcaster attributes.

The delivered files spell "unknown" as '-1' in text columns. A language of
'-1' becomes NULL and anything else is lower-cased, untrimmed. The partner
flag is false only for the exact text '-1'; every other value, NULL and
'False' included, reads as a partner.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "-1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_language(c="broadcaster_language") -> Column:
    c = _col(c)
    return F.when(c != F.lit(SENTINEL), F.lower(c))


def partner_flag(c="partner_status") -> Column:
    return ~_col(c).eqNullSafe(F.lit(SENTINEL))
