"""Scoring rules of the RFM model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five RFM segment labels, in the order their rules are tried.
SEGMENTS = ["loyal", "new_high_value", "recent", "at_risk_high_value", "lapsed"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frequency_score(frequency: Column | str) -> Column:
    """3 for three or more orders, 2 for two, else 1 (fixed bands)."""
    f = _col(frequency)
    return (
        F.when(f >= 3, F.lit(3)).when(f == 2, F.lit(2)).otherwise(F.lit(1)).cast("long")
    )


def rfm_segment(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """First matching rule wins; see SEGMENTS for the labels."""
    r, f, m = _col(r), _col(f), _col(m)
    return (
        F.when((r >= 3) & (f >= 2), F.lit("loyal"))
        .when((r >= 3) & (m >= 3), F.lit("new_high_value"))
        .when(r >= 3, F.lit("recent"))
        .when(m >= 3, F.lit("at_risk_high_value"))
        .otherwise(F.lit("lapsed"))
    )
