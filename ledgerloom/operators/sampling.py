"""Reproducible sampling of ledger lines for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def audit_sample_lines(ledger: DataFrame, rate: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each line independently with probability ``rate``, decided by ``seed`` and its key.

    The decision is a hash of the seed and ``gl_line_key`` mapped to [0, 1),
    so reruns, other partitionings and other clusters draw the same sample.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("gl_line_key")), F.lit(_SCALE)).cast("double") / float(_SCALE)
    return ledger.where(draw < F.lit(rate)).select(
        "gl_line_key",
        "source_company",
        "posting_date",
        "account_code",
        "debit",
        "credit",
        *[c for c in ledger.columns if c not in {"gl_line_key", "source_company", "posting_date", "account_code", "debit", "credit"}],
    )
