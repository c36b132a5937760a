"""Money conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_dollars(cents: str | Column, precision: int = 2) -> Column:
    """Minor units to major units, exact, rounded half away from zero.

    The value is cast to a decimal before dividing, so no binary floating
    point is involved; the result is ``decimal(24, precision)``.
    """
    col = F.col(cents) if isinstance(cents, str) else cents
    exact = col.cast("decimal(24,4)") / F.lit(100).cast("decimal(3,0)")
    return F.round(exact, precision).cast(f"decimal(24,{precision})")
