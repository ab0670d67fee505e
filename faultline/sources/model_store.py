"""Saving and loading a trained text classifier as three small Parquet tables.

A model folder holds ``weights`` (class_id, weights, bias), ``labels``
(label_id, label) and ``vocab`` (token_id, token): everything needed to
encode new text exactly as in training and to decode predicted ids. Each
table is model-sized, so loading collects it to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from faultline.operators.linear_model import model_frame, read_model_frame


@dataclass
class SavedModel:
    w: np.ndarray
    b: np.ndarray
    labels: list[tuple[int, str]]
    vocab: dict[str, int]

    @property
    def n_classes(self) -> int:
        return self.w.shape[0]


def save_model(spark: SparkSession, path: str, model: SavedModel) -> None:
    model_frame(spark, model.w, model.b).coalesce(1).write.parquet(f"{path}/weights")
    spark.createDataFrame([(int(i), lab) for i, lab in model.labels], "label_id int, label string").coalesce(1).write.parquet(
        f"{path}/labels"
    )
    spark.createDataFrame(
        sorted(((int(i), t) for t, i in model.vocab.items())), "token_id int, token string"
    ).coalesce(1).write.parquet(f"{path}/vocab")


def load_model(spark: SparkSession, path: str) -> SavedModel:
    w, b = read_model_frame(spark.read.parquet(f"{path}/weights"))
    labels = sorted((int(r.label_id), r.label) for r in spark.read.parquet(f"{path}/labels").collect())
    vocab = {r.token: int(r.token_id) for r in spark.read.parquet(f"{path}/vocab").collect()}
    return SavedModel(w, b, labels, vocab)
