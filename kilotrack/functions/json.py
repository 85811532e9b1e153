"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object; false for null, and for an object with anything but white space around it.

    Spark's JSON functions stop reading behind the first value. So the text is
    read as the first of two array elements, and the second, which holds a
    checksum of the text, must be found right behind it.
    """
    check = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":'), check.cast("string"), F.lit("}]"))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(wrapped, "array<struct<_end:bigint>>", options)
    found = (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & (F.get(elements, F.lit(1))["_end"] == check)
    return F.coalesce(found, F.lit(False))
