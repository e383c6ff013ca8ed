"""Test model serialization and deserialization."""

import numpy as np
import pytest

from tabwright.llm.calibration import IsotonicCurve
from tabwright.llm.kneser_ney import CharacterModel, HashArray
from tabwright.llm.language import LanguageIdentifier, LanguageSettings
from tabwright.llm.main_text import MainTextExtractor
from tabwright.llm.model_files import load_model, save_model
from tabwright.llm.quality import FourierFeatures, KernelSettings, QualityClassifier

CURVE = IsotonicCurve(np.array([0.1, 0.7]), np.array([0.0, 1.0]))
HASHES = HashArray(np.array([3, 2**64 - 1], np.uint64), np.array([0.25, 0.5]))

MODELS = [
    MainTextExtractor(("words", 2.5, False, ("link_density", 0.3, True, False))),
    QualityClassifier(
        FourierFeatures.draw(np.ones(2), KernelSettings(4)), np.ones(4), CURVE
    ),
    LanguageIdentifier(
        {"array": CharacterModel(HASHES, HASHES)}, CURVE, {}, LanguageSettings()
    ),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_save_and_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model.json")
    loaded = load_model(spark, f"{tmp_path}/model.json")
    assert repr(loaded) == repr(model)
    np.testing.assert_equal(loaded, model)


def test_load_rejects_function_references(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"kind": "jobs:os.getcwd", "fields": []}')
    with pytest.raises(TypeError, match="no part of a model"):
        load_model(spark, f"{tmp_path}/model.json")
