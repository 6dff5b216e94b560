"""Save and load a small trained model as a single JSON file, so later corpora are scored with the same model."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from aerostrata.sources import files


def write_model(spark: SparkSession, path: str, kind: str, **fields: object) -> None:
    """Write plain values and arrays to a new JSON file on any file system. Raise if the file already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.create_text(
        spark, path, json.dumps({"kind": kind, **fields}, default=np.ndarray.tolist)
    )


def read_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Read a model of the given ``kind`` and return its fields, with arrays as lists."""
    fields = json.loads(files.read_text(spark, path))
    if fields.pop("kind", None) != kind:
        raise ValueError(f"{path} holds no {kind} model")
    return fields
