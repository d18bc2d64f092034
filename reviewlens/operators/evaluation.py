"""Classification quality from labelled predictions: confusion counts, per-class report, headline scores.

Everything is computed from the confusion counts, one row per observed
(truth, prediction) pair and grouping key, so only a table the size of the
label set per group is ever joined; metrics are exact and zero denominators
give 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, truth, pred).agg(F.count(F.lit(1)).alias("rows"))


def _safe_ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Per label (seen as truth or prediction) and group: precision, recall, f1, support, true positives.

    Each confusion cell contributes its count to its truth label (support and
    true positives) and to its predicted label (predicted rows); one group-by
    over those contributions gives every label's totals, without a join.
    """
    conf = confusion_counts(df, truth, pred, by)
    hit = F.when(F.col(truth) == F.col(pred), F.col("rows")).otherwise(F.lit(0))
    zero = F.lit(0).cast("bigint")
    contributions = conf.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col(truth).alias("label"), F.col("rows").alias("s"), hit.alias("t"), zero.alias("p")),
                F.struct(F.col(pred).alias("label"), zero.alias("s"), zero.alias("t"), F.col("rows").alias("p")),
            )
        ),
    )
    totals = contributions.groupBy(*by, "label").agg(
        F.sum("s").alias("support"), F.sum("t").alias("tp"), F.sum("p").alias("predicted_rows")
    )
    support = F.col("support").cast("bigint")
    tp = F.col("tp").cast("double")
    precision = _safe_ratio(tp, F.col("predicted_rows").cast("double"))
    recall = _safe_ratio(tp, support.cast("double"))
    return totals.select(
        *by,
        "label",
        precision.alias("precision"),
        recall.alias("recall"),
        support.alias("support"),
        tp.alias("tp"),
    ).withColumn(
        "f1",
        _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


def report_rows(report: DataFrame) -> DataFrame:
    return report.select("label", "precision", "recall", "f1", "support")


def headline_scores(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labelled rows, accuracy, macro-F1 and support-weighted F1 per group of a report."""
    return report.groupBy(*by).agg(
        F.sum("support").alias("labelled"),
        F.try_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def overall_scores(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: labelled, accuracy, macro_f1, weighted_f1; with no rows, 0 and nulls."""
    report = classification_report(df, truth, pred)
    labelled = df.agg(F.count(F.lit(1)).alias("labelled"))
    scores = report.agg(
        F.sum("tp").alias("_tp"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
        F.sum("support").alias("_support"),
    )
    return labelled.crossJoin(scores).select(
        "labelled",
        F.try_divide(F.col("_tp"), F.col("labelled").cast("double")).alias("accuracy"),
        "macro_f1",
        F.try_divide(F.col("_wf"), F.col("_support").cast("double")).alias("weighted_f1"),
    )
