"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DRAWS = 2**31


def labelled_sample(rows: DataFrame, per_label: int) -> pd.DataFrame:
    """About ``per_label`` rows of each label of ``rows`` (``key``, ``label``, ``text``), and never over twice as many.

    Rows are drawn by a hash of their key, so the same rows come back on every run. Labels are expected
    to be few; null labels and texts are left out.
    """
    rows = rows.filter("label IS NOT NULL AND text IS NOT NULL")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"key": [], "label": [], "text": []})
    draw = F.pmod(F.xxhash64("key"), F.lit(_DRAWS))
    chosen = F.lit(False)
    for label, count in counts.items():
        chosen = chosen | ((F.col("label") == F.lit(label)) & (draw < int(_DRAWS * min(1.0, per_label / count))))
    found = rows.filter(chosen).limit(2 * per_label * len(counts)).toPandas()
    return found.sort_values("key", ignore_index=True)
