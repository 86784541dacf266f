"""Classification metrics, with class 1 (disease) as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiflow.functions.structs import record

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = ("balanced_accuracy", "precision", "recall", "f1_score")


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    cells = zip(CONFUSION_COLUMNS, [(0, 0), (0, 1), (1, 0), (1, 1)])
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells
    ]


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class; each is 0 if its denominator is 0."""
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
        for name, parts in fractions.items()
    }


def balanced_accuracy(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """Compute mean recall over the classes present in the true labels; null if there are none."""
    specificity = F.try_divide(tn, tn + fp)
    sensitivity = F.try_divide(tp, tp + fn)
    return F.coalesce((specificity + sensitivity) / 2, specificity, sensitivity)


def array_balanced_accuracy(labels: Column, predictions: Column) -> Column:
    """Compute mean per-class recall from two aligned, non-empty integer arrays.

    Items are sorted by label and aggregated in one pass, so the cost does not depend on the number
    of distinct labels. The accumulator tracks the current label's correct (`hits`) and total
    (`seen`) counts, and the sum of the previous labels' recalls (`recalls`).
    """

    def compare_prediction(label: Column, prediction: Column) -> Column:
        return record(truth=label, hit=(label == prediction).cast("int"))

    def sum_recalls(acc: Column) -> Column:
        return acc.recalls + acc.hits / acc.seen

    def merge(acc: Column, item: Column) -> Column:
        same_label = acc.withField("hits", acc.hits + item.hit).withField(
            "seen", acc.seen + 1
        )
        next_label = record(
            truth=item.truth,
            hits=item.hit,
            seen=1,
            recalls=sum_recalls(acc),
            labels=acc.labels + 1,
        )
        return F.when(item.truth == acc.truth, same_label).otherwise(next_label)

    items = F.sort_array(F.zip_with(labels, predictions, compare_prediction))
    initial_value = record(
        truth=F.lit(None).cast("int"), hits=0, seen=1, recalls=0.0, labels=0
    )
    return F.aggregate(
        items, initial_value, merge, lambda acc: sum_recalls(acc) / acc.labels
    )
