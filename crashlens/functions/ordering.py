"""Deterministic orderings.

Rankings break ties on the label, smallest first, with NULL after every
value, so that a top-k answer is a function of the data alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def by_measure_then_label(measure: str, *labels: str) -> list[Column]:
    """Measure descending, then each label ascending with NULLs last."""
    return [F.col(measure).desc()] + [F.col(label).asc_nulls_last() for label in labels]
