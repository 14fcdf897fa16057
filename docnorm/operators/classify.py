"""A decision-table classifier trained and applied with Spark aggregations.

The model is the majority label of each feature combination, learned by one
``groupBy`` over the training rows.  A row whose exact combination was never seen
backs off to coarser combinations (dropping features from the right), and finally
to the overall majority.  Training and prediction are joins and aggregations on
small per-combination tables, so they scale with the data like any report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _majority(train: DataFrame, features: list[str], label: str, name: str) -> DataFrame:
    counts = train.groupBy(*features, label).agg(F.count("*").alias("__n"))
    best = F.max_by(F.col(label), F.struct(F.col("__n"), F.col(label)))
    return counts.groupBy(*features).agg(best.alias(name))


def fit_decision_table(train: DataFrame, features: list[str], label: str) -> list[tuple[list[str], DataFrame]]:
    """Majority label per feature prefix, from the full feature list down to one feature."""
    levels = []
    for k in range(len(features), 0, -1):
        levels.append((features[:k], _majority(train, features[:k], label, f"__p{k}")))
    return levels


def predict_decision_table(
    df: DataFrame,
    model: list[tuple[list[str], DataFrame]],
    train: DataFrame,
    label: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the most specific majority label available for each row."""
    joined = reduce(lambda acc, lv: acc.join(lv[1], lv[0], "left"), model, df)
    overall = train.groupBy(label).agg(F.count("*").alias("__n")).agg(
        F.max_by(F.col(label), F.struct(F.col("__n"), F.col(label)))
    ).scalar()
    preds = [F.col(f"__p{len(feats)}") for feats, _ in model]
    cols = [c for c in joined.columns if not c.startswith("__p")]
    return joined.select(*cols, F.coalesce(*preds, overall).alias(out))
