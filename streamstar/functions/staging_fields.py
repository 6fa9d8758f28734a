"""Splitting and typing of delivered lines into the staging layout.

A line is good when it is not blank, splits on the delimiter (a tab unless
another is given) into exactly sixteen fields, and every non-empty field of an integer column is, after trimming
spaces, a decimal integer that fits its type (BIGINT or INT). An empty field
is NULL; quotes and backslashes are ordinary text, and text fields are kept
verbatim, including a trailing carriage return.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstar.schemas import STAGING_FIELDS

DELIMITER = "\t"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, delimiter: str = DELIMITER) -> Column:
    """Array of the fields of a line, trailing empties kept."""
    return F.split(line, re.escape(delimiter), -1)


def _is_integer_type(t) -> bool:
    return isinstance(t, (T.LongType, T.IntegerType))


def _typed(raw: Column, t) -> Column:
    if _is_integer_type(t):
        return F.when(F.trim(raw).rlike(INTEGER_TEXT), F.trim(raw).try_cast(t.simpleString()))
    return raw


def _field_is_bad(raw: Column, t) -> Column:
    return (raw != F.lit("")) & _typed(raw, t).isNull()


def reject_reason(line: Column, delimiter: str = DELIMITER) -> Column:
    """First reason a line does not fit the staging layout, or NULL."""
    fields = split_fields(line, delimiter)
    reason = (F.when(line == F.lit(""), F.lit("blank"))
              .when(F.size(fields) != len(STAGING_FIELDS), F.lit("field_count")))
    for i, (name, t) in enumerate(STAGING_FIELDS):
        if _is_integer_type(t):
            reason = reason.when(_field_is_bad(F.get(fields, i), t), F.lit(f"bad_{name}"))
    return reason


def typed_fields(line: Column, delimiter: str = DELIMITER) -> list[Column]:
    """The sixteen staging columns of a good line, typed."""
    fields = split_fields(line, delimiter)
    out = []
    for i, (name, t) in enumerate(STAGING_FIELDS):
        raw = F.get(fields, i)
        raw = F.when(raw != F.lit(""), raw)
        out.append(_typed(raw, t).alias(name))
    return out
