"""Save and load models as plain Parquet, so that loading a model never executes stored code.

A model table has one row per version, holding its feature encodings and classifier parameters.
`save_model` writes a directory containing such a table, `model`. Artifacts that grow with the
training data are stored under `parts`, in a new subdirectory for each save. The row references
that subdirectory and is written last, as a new table version. An interrupted save therefore leaves
the previous model intact, and jobs that loaded an earlier model are unaffected.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardiflow.models.forest import CompactForest, PartitionedForest
from cardiflow.models.logistic import LinearClassifier
from cardiflow.models.mllib import MllibClassifier
from cardiflow.models.preprocessing import FeatureEncoding, PreprocessorModel
from cardiflow.models.screening import ScreeningModel
from cardiflow.models.svc import KernelClassifier
from cardiflow.operators.encoding import Codebook
from cardiflow.session import create_local_dataframe
from cardiflow.sources.files import is_parquet_path, require_path
from cardiflow.sources.sinks import latest_version_path, write_version
from cardiflow.spec import DEPLOYED_VERSION

logger = logging.getLogger(__name__)

MAX_MODELS = 64
MAX_INLINE_PARAMETERS = 1_000_000

_FAMILIES = {
    classifier_cls.family: classifier_cls
    for classifier_cls in (
        LinearClassifier,
        KernelClassifier,
        CompactForest,
        PartitionedForest,
        MllibClassifier,
    )
}

# Model table schema: column name -> (data type, default value when unused).
_COLUMNS = {
    "model_version": ("string", None),
    "family": ("string", None),
    "inputs": (
        """array<struct<feature string, fill double, center double, spread double,
            categories array<double>, weight double>>""",
        [],
    ),
    "intercept": ("double", 0.0),
    "gamma": ("double", 0.0),
    "sigmoid_a": ("double", 0.0),
    "sigmoid_b": ("double", 0.0),
    "vectors": ("array<struct<coef double, point array<double>>>", []),
    "nodes": (
        """array<struct<tree int, node int, input_no int, threshold double,
            left_node int, right_node int, probability double>>""",
        [],
    ),
    "parts": ("string", None),
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, (dtype, _) in _COLUMNS.items())


def save_model(spark: SparkSession, model: ScreeningModel, path: str) -> None:
    """Save a model and its preprocessor, replacing any model previously saved at `path`."""
    parts_path = _new_parts_path()
    fields = model.classifier.to_record(spark, f"{path}/{parts_path}")
    inputs = _store_inputs(
        model.preprocessor, f"{path}/{parts_path}", fields.pop("weights", None)
    )
    metadata = {"model_version": model.version, "family": model.classifier.family}
    _write_record(
        spark, path, {**metadata, **fields, "inputs": inputs, "parts": parts_path}
    )
    logger.info("Saved %s model %s to %s", model.classifier.family, model.version, path)


def load_models(
    spark: SparkSession,
    path: str,
    version: str | None = None,
    family: str | None = None,
) -> list[ScreeningModel]:
    """Load models from a model table or directory, optionally filtered by version or family.

    Raises `FileNotFoundError` if no model matches.
    """
    models = []
    for record in _read_records(spark, path, model_version=version, family=family):
        if record["family"] not in _FAMILIES:
            raise ValueError(f"Unknown model family {record['family']!r} in {path}")
        parts_dir = f"{path}/{record['parts']}"
        record["weights"] = [entry["weight"] for entry in record["inputs"]]
        classifier = _FAMILIES[record["family"]].from_record(spark, record, parts_dir)
        preprocessor = _restore_inputs(spark, record, path)
        models.append(ScreeningModel(preprocessor, classifier, record["model_version"]))
    return sorted(models, key=lambda model: model.version)


def load_model(
    spark: SparkSession, path: str, version: str = DEPLOYED_VERSION
) -> ScreeningModel:
    """Load one model version, by default the deployed one; see `load_models`."""
    return load_models(spark, path, version)[0]


def save_preprocessor(
    spark: SparkSession, preprocessor: PreprocessorModel, path: str
) -> None:
    """Save a standalone fitted preprocessor, replacing any previously saved at `path`."""
    parts_path = _new_parts_path()
    inputs = _store_inputs(preprocessor, f"{path}/{parts_path}")
    _write_record(spark, path, {"inputs": inputs, "parts": parts_path})


def load_preprocessor(spark: SparkSession, path: str) -> PreprocessorModel:
    """Load a preprocessor written by `save_preprocessor`."""
    return _restore_inputs(spark, _read_records(spark, path)[0], path)


def _new_parts_path() -> str:
    return f"parts/{uuid.uuid4().hex}"


def _store_inputs(
    preprocessor: PreprocessorModel,
    parts_dir: str,
    weights: Sequence[float] | None = None,
) -> list[dict[str, Any]]:
    """Build a record's `inputs`. Codebooks are written to `parts_dir`, with `categories` null."""
    entries = []
    for index, encoding in enumerate(preprocessor.inputs):
        if encoding.codebook is not None:
            encoding.codebook.codes.write.parquet(
                f"{parts_dir}/codes/{encoding.feature}"
            )
        entries.append(
            {
                "feature": encoding.feature,
                "fill": encoding.fill,
                "center": encoding.center,
                "spread": encoding.spread,
                "categories": (
                    list(encoding.categories) if encoding.codebook is None else None
                ),
                "weight": weights[index] if weights else 0.0,
            }
        )
    return entries


def _restore_inputs(
    spark: SparkSession, record: Mapping[str, Any], path: str
) -> PreprocessorModel:
    encodings = []
    for entry in record["inputs"]:
        feature = entry["feature"]
        fill = entry["fill"]
        codebook = None
        if not feature.isidentifier():
            raise ValueError(f"{feature!r} in {path} is not a feature name")
        if entry["categories"] is None and record["parts"] is not None:
            codes_df = spark.read.parquet(f"{path}/{record['parts']}/codes/{feature}")
            codebook = Codebook(codes_df, fill)
        scaling = (entry["center"], entry["spread"])
        categories = tuple(entry["categories"] or ())
        encodings.append(FeatureEncoding(feature, fill, *scaling, categories, codebook))
    return PreprocessorModel(encodings)


def _write_record(spark: SparkSession, path: str, fields: Mapping[str, Any]) -> None:
    row = [fields.get(name, default) for name, (_, default) in _COLUMNS.items()]
    write_version(create_local_dataframe(spark, [row], _SCHEMA), f"{path}/model")


def _read_records(
    spark: SparkSession, path: str, **filters: str | None
) -> list[dict[str, Any]]:
    """Collect the matching rows of a model table, enforcing limits on model count and size."""
    model_dir = f"{path}/model"
    table_path = (
        str(path)
        if is_parquet_path(path)
        else latest_version_path(spark, model_dir) or model_dir
    )
    require_path(spark, table_path, "saved model")
    conditions = {name: value for name, value in filters.items() if value is not None}
    df = spark.read.schema(_SCHEMA).parquet(table_path)
    for name, value in conditions.items():
        df = df.filter(F.col(name) == value)
    can_inline = F.size("vectors") + F.size("nodes") <= MAX_INLINE_PARAMETERS
    limited_df = df.select(F.when(can_inline, F.struct("*")).alias("record")).limit(
        MAX_MODELS + 1
    )
    records = limited_df.toArrow()["record"].to_pylist()
    if not records:
        raise FileNotFoundError(
            f"There is no saved model at {table_path} that matches {conditions}"
        )
    if len(records) > MAX_MODELS:
        raise ValueError(
            f"{table_path} holds more than {MAX_MODELS} models; load them by version"
        )
    if None in records:
        raise ValueError(
            f"A model in {table_path} is too large to broadcast; store it partitioned"
        )
    return records
