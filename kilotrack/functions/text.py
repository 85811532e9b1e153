"""Display text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_text(x: Column, decimals: int, unit: str) -> Column:
    """``+0.70 kg``, ``-0.88 kg``; zero prints without a sign (``0.00 kg``)."""
    body = F.format_string(f"%.{decimals}f", F.abs(x).cast("double")) if decimals else F.abs(x).cast("long").cast("string")
    sign = F.when(x > 0, F.lit("+")).when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, body, F.lit(unit))


def fixed_text(x: Column, decimals: int, unit: str) -> Column:
    """Unsigned fixed-point text with a unit (``72.68 kg``)."""
    return F.concat(F.format_string(f"%.{decimals}f", x.cast("double")), F.lit(unit))
