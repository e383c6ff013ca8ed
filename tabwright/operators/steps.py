"""Base classes for all fitted transformers and the library's own models."""

import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Sequence
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.param import Param
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from tabwright.sources import files

# MLlib reads a saved stage's class from this path, so ``PipelineModel.load`` can restore a step.
_METADATA_PATH = "metadata/part-00000"
_STATE_KEY = "fittedState"


@dataclasses.dataclass
class Step(Transformer, MLReadable, MLWritable):
    """An MLlib transformer that stores its fitted state in dataclass fields.

    The state is passed to Spark as literals, so a step needs no join or shuffle and supports
    streaming. Steps can be mixed with MLlib stages in a ``Pipeline`` and are saved as plain JSON.
    """

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    @classmethod
    def estimator(cls, **options: Any) -> "StepEstimator":
        """Create an estimator for a ``Pipeline`` or cross-validation; see ``fit`` for options."""
        return StepEstimator(cls, **options)

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _StepReader(cls)


class StepEstimator(Estimator):
    """An MLlib estimator that calls a step's ``fit``, with a ``Param`` for each argument."""

    def __init__(self, step_type: type[Step], **options: Any) -> None:
        super().__init__()
        self.step_type = step_type
        _, *param_names = inspect.signature(step_type.fit).parameters
        for name in param_names:
            setattr(self, name, Param(self, name, f"see {step_type.__name__}.fit"))
        self._set(**options)

    def options(self) -> dict[str, Any]:
        """Return the keyword arguments to pass to the step's ``fit``."""
        return {param.name: value for param, value in self.extractParamMap().items()}

    def _fit(self, dataset: DataFrame) -> Step:
        return self.step_type.fit(dataset, **self.options())


@dataclasses.dataclass
class Chain(Step):
    """Applies steps in order. Unlike ``PipelineModel``, it saves and loads without a Spark job."""

    steps: list[Step]

    @classmethod
    def fit(cls, df: DataFrame, stages: Sequence[Step | StepEstimator]) -> Self:
        """Fit each stage on the output of the preceding stages."""
        return cls(Pipeline(stages=list(stages)).fit(df).stages)

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df


class _StepWriter(MLWriter):
    def __init__(self, step: Step) -> None:
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        step_json = json.dumps(self.step, default=_to_json, ensure_ascii=False)
        files.write_text(self.sparkSession, f"{path}/{_METADATA_PATH}", step_json)


class _StepReader(MLReader):
    def __init__(self, step_type: type[Step]) -> None:
        super().__init__()
        self.step_type = step_type

    def load(self, path: str) -> Step:
        step_json = files.read_text(self.sparkSession, f"{path}/{_METADATA_PATH}")
        step = json.loads(step_json, object_hook=_from_json)
        if not isinstance(step, self.step_type):
            raise TypeError(f"{path} holds no {self.step_type.__name__}")
        return step


def _to_json(step: Step) -> dict:
    state = {
        field.name: getattr(step, field.name) for field in dataclasses.fields(step)
    }
    return {
        "class": f"{type(step).__module__}.{type(step).__name__}",
        _STATE_KEY: state,
    }


def _from_json(saved: dict) -> Step | dict:
    if _STATE_KEY not in saved:
        return saved
    step_type = pkgutil.resolve_name(saved["class"])
    if not issubclass(step_type, Step):
        raise TypeError(f"{saved['class']} is not a step")
    return step_type(**saved[_STATE_KEY])
