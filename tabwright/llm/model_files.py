"""Save fitted classifiers and language models as JSON on any file system Spark can access.

Unlike a pickle, a model file can only reference this package's own record types.
"""

import base64
import dataclasses
import io
import json
import pkgutil
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tabwright.sources import files


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a model to a new file."""
    files.write_text(spark, path, json.dumps(_serialize(model)))


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by ``save_model``."""
    return json.loads(files.read_text(spark, path), object_hook=_deserialize)


def _field_names(record_type: type) -> tuple[str, ...]:
    if dataclasses.is_dataclass(record_type):
        return tuple(field.name for field in dataclasses.fields(record_type))
    return getattr(record_type, "_fields", ())


def _serialize(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        return {"array": base64.b64encode(buffer.getvalue()).decode()}
    if names := _field_names(type(value)):
        type_name = f"{type(value).__module__}:{type(value).__name__}".removeprefix(
            f"{__package__}."
        )
        return {
            "kind": type_name,
            "fields": [_serialize(getattr(value, name)) for name in names],
        }
    if isinstance(value, dict):
        return {"dict": [[key, _serialize(item)] for key, item in value.items()]}
    return (
        {"tuple": list(map(_serialize, value))} if isinstance(value, tuple) else value
    )


def _deserialize(saved: dict) -> Any:
    match saved:
        case {"array": encoded}:
            return np.load(io.BytesIO(base64.b64decode(encoded)))
        case {"dict": items}:
            return dict(items)
        case {"tuple": items}:
            return tuple(items)
    record_type = pkgutil.resolve_name(f"{__package__}.{saved['kind']}")
    if not _field_names(record_type) or not record_type.__module__.startswith(
        __package__
    ):
        raise TypeError(f"{saved['kind']} is no part of a model")
    return record_type(*saved["fields"])
