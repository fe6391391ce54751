"""Save and load trained classifiers, so that later batches are scored by the same model.

A model is stored as a single Parquet row, so it works on any file system Spark can write to. Its
size depends on the number of features and classes, not on the corpus. Nothing is pickled, so
loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from io import BytesIO
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from stowage.llm.language import LanguageModel
from stowage.llm.quality import QualityModel

Model = TypeVar("Model", LanguageModel, QualityModel)

_MODEL_SCHEMA = "kind STRING, settings STRING, arrays BINARY"


def save_model(spark: SparkSession, model: Model, directory: str) -> None:
    """Write a model to a new directory."""
    fields, buffer = asdict(model), BytesIO()
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    settings = {name: value for name, value in fields.items() if name not in arrays}
    np.savez_compressed(buffer, **arrays)
    row = (type(model).__name__, json.dumps(settings), buffer.getvalue())
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(directory)


def load_model(spark: SparkSession, model_class: type[Model], directory: str) -> Model:
    """Load a saved model. Raises `ValueError` if `directory` has no model of type `model_class`."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(directory).first()
    if row is None or row.kind != model_class.__name__:
        raise ValueError(f"{directory} holds no {model_class.__name__}.")
    with np.load(BytesIO(row.arrays), allow_pickle=False) as arrays:
        return model_class(**json.loads(row.settings), **arrays)
