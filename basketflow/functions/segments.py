"""RFM score labels: the three-digit code and the six segment rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, in the order their rules are tested; the first match wins.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
RECENT = "Recent"
AT_RISK = "At Risk"
LOST = "Lost"
OTHERS = "Others"
SEGMENTS = (CHAMPIONS, LOYAL, RECENT, AT_RISK, LOST, OTHERS)


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """Three-digit string in R, F, M order; NULL if any score is NULL."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching segment rule; NULL when any score is NULL.

    Champions: R, F, M >= 4.  Loyal: R >= 4, F >= 3.  Recent: R >= 4.
    At Risk: F, M >= 4.  Lost: R, F <= 2.  Others: anything else.
    """
    return (
        F.when(r.isNull() | f.isNull() | m.isNull(), F.lit(None).cast("string"))
        .when((r >= 4) & (f >= 4) & (m >= 4), F.lit(CHAMPIONS))
        .when((r >= 4) & (f >= 3), F.lit(LOYAL))
        .when(r >= 4, F.lit(RECENT))
        .when((f >= 4) & (m >= 4), F.lit(AT_RISK))
        .when((r <= 2) & (f <= 2), F.lit(LOST))
        .otherwise(F.lit(OTHERS))
    )
