"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL key part, so NULL and a missing part hash alike
# across tools that share this key convention.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: str | Column) -> Column:
    """32-character lower-case hex MD5 of the parts joined with ``-``.

    Each part is written as text and a NULL part as :data:`NULL_KEY_PART`, so
    the key is never NULL and ``(company, id)`` pairs from different databases
    never collide.  ``concat_ws`` alone would skip NULLs, hence the coalesce.
    """
    texts = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_PART))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *texts))
