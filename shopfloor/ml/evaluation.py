"""Model evaluation metrics. All metrics are computed exactly and are null when their denominator is zero."""

import json
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.operators.ordering import running_totals
from shopfloor.sources.folders import Folder

log = logging.getLogger(__name__)


class MetricTarget(NamedTuple):
    """The acceptable range for one metric in a report."""

    metric: str
    at_least: float = 0.0
    at_most: float = 1.0


def classification_report(
    predictions: DataFrame, score_col: str, label_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with the confusion matrix at ``score >= threshold``, precision, recall, ROC AUC, PR AUC and RMSE.

    ROC AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. PR AUC is the average precision at each positive's score. Both are derived from cumulative counts over
    the distinct scores, which avoids a cross join and score binning.
    """
    score = F.col(score_col)
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = predictions.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    curve = running_totals(
        counts_by_score,
        [F.desc(score_col)],
        {"positives_so_far": positives, "rows_so_far": positives + negatives},
    )

    is_flagged = score >= threshold
    true_positives = sum_or_zero(F.when(is_flagged, positives))
    false_positives = sum_or_zero(F.when(is_flagged, negatives))
    concordant_pairs = F.sum(negatives * (F.col("positives_so_far") - positives / 2))
    squared_errors = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return curve.agg(
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        sum_or_zero(F.when(~is_flagged, negatives)).alias("true_negatives"),
        sum_or_zero(F.when(~is_flagged, positives)).alias("false_negatives"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision_score"
        ),
        safe_divide(true_positives, F.sum(positives)).alias("recall_score"),
        safe_divide(
            safe_divide(concordant_pairs, F.sum(positives)), F.sum(negatives)
        ).alias("roc_area"),
        safe_divide(
            F.sum(positives * safe_divide("positives_so_far", "rows_so_far")),
            F.sum(positives),
        ).alias("pr_area"),
        F.sqrt(safe_divide(squared_errors, F.sum(positives + negatives))).alias("rmse"),
    )


def regression_report(
    predictions: DataFrame,
    prediction_col: str,
    label_col: str,
    lower_col: str,
    upper_col: str,
) -> DataFrame:
    """Return one row with the RMSE and the fraction of actual values within their prediction interval."""
    return predictions.agg(
        F.sqrt(F.avg((F.col(prediction_col) - F.col(label_col)) ** 2)).alias("rmse"),
        F.avg(
            F.col(label_col).between(F.col(lower_col), F.col(upper_col)).cast("int")
        ).alias("coverage"),
    )


def record_metrics(
    folder: Folder,
    report: DataFrame,
    target: MetricTarget,
    importances: Mapping[str, float] | None = None,
) -> None:
    """Save a one-row metrics report alongside the model and log it, as a warning if the target is missed."""
    metrics = report.first().asDict()
    metric_value = metrics[target.metric]
    is_met = (
        metric_value is not None and target.at_least <= metric_value <= target.at_most
    )
    report_json = json.dumps(
        {
            **metrics,
            "goal": {**target._asdict(), "is_met": is_met},
            "importances": importances,
        }
    )
    (folder / "report.json").write_text(report_json)
    log.log(
        logging.INFO if is_met else logging.WARNING,
        "Quality of %s: %s",
        folder.path,
        report_json,
    )
