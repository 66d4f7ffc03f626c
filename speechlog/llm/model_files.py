"""Keeping a fitted classifier, so that later deliveries are judged by the very same model."""

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from speechlog.llm.language_id import LanguageModel
from speechlog.llm.toxicity import ToxicityModel

Model = TypeVar("Model", LanguageModel, ToxicityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a folder that does not exist yet: a row per field, in NumPy's own format."""

    def packed(value: object) -> bytes:
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        return buffer.getvalue()

    rows = [
        {"field": name, "value": packed(value)} for name, value in vars(model).items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Read what `save_model` wrote. Nothing is unpickled, so a file cannot run code."""
    stored = dict(
        spark.read.schema("field string, value binary").parquet(path).collect()
    )
    types = {field.name: field.type for field in fields(kind)}
    if stored.keys() != types.keys():
        raise ValueError(f"{path} does not hold a {kind.__name__}")

    def unpacked(name: str) -> object:
        value = np.load(io.BytesIO(stored[name]), allow_pickle=False)
        return value if types[name] is np.ndarray else types[name](value.tolist())

    return kind(**{name: unpacked(name) for name in types})
