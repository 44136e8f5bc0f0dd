"""Save and load fitted models as JSON, for later reuse or for inference on unlabelled corpora.

Model files contain only numbers and strings, so loading one executes no code. They can be stored
on any file system that Spark can access.
"""

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from wardflow.llm.language import LanguageModel
from wardflow.llm.pii import PiiModel
from wardflow.llm.quality import QualityModel
from wardflow.sources import files

Model = TypeVar("Model", LanguageModel, PiiModel, QualityModel)

# Models reference features by index, so bump this version whenever a feature list changes.
FORMAT_VERSION = 1


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write `model` to a new file."""
    payload = {
        "kind": type(model).__name__,
        "version": FORMAT_VERSION,
        "fields": asdict(model),
    }
    json_text = json.dumps(payload, default=np.ndarray.tolist)
    files.write_text_atomically(spark, files.qualify_path(spark, path), json_text)


def load(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Load a model, raising `ValueError` if the model type or format version does not match."""
    payload = json.loads(files.read_text(spark, path))
    if (payload.get("kind"), payload.get("version")) != (kind.__name__, FORMAT_VERSION):
        raise ValueError(
            f"{path} holds no {kind.__name__} of version {FORMAT_VERSION}."
        )
    return kind.from_fields(**payload["fields"])


def load_or_fit(
    spark: SparkSession, kind: type[Model], path: str | None, fit: Callable[[], Model]
) -> Model:
    """Load the model at `path` if it exists; otherwise fit one, and save it if `path` is set."""
    if path and files.exists(spark, path):
        return load(spark, kind, path)
    model = fit()
    if path:
        save(spark, model, path)
    return model
