"""Set-overlap precision and recall as column expressions.

With P and G the lower-cased sets of predicted and gold entities,
precision = |P n G| / |P| and recall = |P n G| / |G|, each 0 when its
denominator is 0.  The macro average over rows is a plain ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanscore.functions.common import as_col, safe_ratio


def shared_count(pred_set, gold_set) -> Column:
    """Size of the intersection of two sets (as BIGINT)."""
    return F.size(F.array_intersect(as_col(pred_set), as_col(gold_set))).cast("bigint")


def precision(n_shared, pred_set) -> Column:
    return safe_ratio(n_shared, F.size(as_col(pred_set)), zero=0.0)


def recall(n_shared, gold_set) -> Column:
    return safe_ratio(n_shared, F.size(as_col(gold_set)), zero=0.0)


def score_columns(pred_set="pred_set", gold_set="gold_set") -> dict[str, Column]:
    """Columns ``n_shared``, ``n_pred``, ``n_gold``, ``precision`` and ``recall``.

    ``n_pred`` and ``n_gold`` are kept so that sums of scores can be compared
    as exact fractions.
    """
    shared = shared_count(pred_set, gold_set)
    return {
        "n_shared": shared,
        "n_pred": F.size(as_col(pred_set)).cast("bigint"),
        "n_gold": F.size(as_col(gold_set)).cast("bigint"),
        "precision": precision(shared, pred_set),
        "recall": recall(shared, gold_set),
    }
