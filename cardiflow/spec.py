"""Column specification for exam tables, and constants shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SEED = 42
N_FOLDS = 5
DEPLOYED_VERSION = "1.0"

# Names of class 0 and class 1.
CLASS_NAMES = ("No Disease", "Disease")

# Scoring contexts: live inference, the holdout set, and the holdout set with shifted values.
LIVE_CONTEXT = "inference"
BASELINE_CONTEXT = "baseline_validation"
SHIFTED_CONTEXT = "drift_validation"


@dataclass(frozen=True)
class TableSpec:
    """Column roles of a labelled table of numeric measurements.

    Attributes:
        fields: all columns of a raw record, including the target, in file order.
        continuous: features that are median-imputed and standardised.
        categorical: features that are mode-imputed and ordinal-encoded.
        ranges: the inclusive (min, max) valid range per feature.
        target: the raw diagnosis column; any grade above zero means disease.
    """

    fields: tuple[str, ...]
    continuous: tuple[str, ...]
    categorical: tuple[str, ...]
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    target: str = "target"

    def __post_init__(self) -> None:
        invalid_names = [
            name for name in self.fields if not (name.isascii() and name.isidentifier())
        ]
        if invalid_names:
            raise ValueError(f"Field names must be plain identifiers: {invalid_names}")
        unknown_fields = {*self.features, *self.ranges, self.target} - set(self.fields)
        if unknown_fields:
            raise ValueError(f"Not among the fields: {sorted(unknown_fields)}")

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns in order: continuous, then categorical."""
        return self.continuous + self.categorical


# The clinics' record layout and the clinically valid range of each feature.
HEART_EXAMS = TableSpec(
    fields=(
        "age",
        "sex",
        "cp",
        "trestbps",
        "chol",
        "fbs",
        "restecg",
        "thalach",
        "exang",
        "oldpeak",
        "slope",
        "ca",
        "thal",
        "target",
    ),
    continuous=("age", "trestbps", "chol", "thalach", "oldpeak"),
    categorical=("sex", "cp", "fbs", "restecg", "exang"),
    ranges={
        "age": (1, 120),
        "trestbps": (50, 250),
        "chol": (0, 600),
        "thalach": (50, 250),
        "oldpeak": (0, 10),
        "sex": (0, 1),
        "cp": (1, 4),
        "fbs": (0, 1),
        "restecg": (0, 2),
        "exang": (0, 1),
    },
)
