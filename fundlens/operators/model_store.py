"""A folder that keeps every published version of a model; the latest one counts."""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fundlens.operators.modeling import load_model, save_model
from fundlens.session import list_names, read_text_file, write_text_file


def publish(spark: SparkSession, folder: str, model: PipelineModel, train_rows: int) -> None:
    """Make ``model`` the current one of ``folder``.

    The model is written in full before a small file names it, so a stop midway leaves the
    former one in place.  Of two jobs that publish at once, one fails.
    """
    name = uuid.uuid4().hex
    save_model(model, f"{folder}/models/{name}")
    version = len(_versions(spark, folder)) + 1
    write_text_file(spark, f"{folder}/versions/{version:06d}.json", json.dumps({"model": name, "train_rows": train_rows}))


def current(spark: SparkSession, folder: str) -> tuple[PipelineModel, int]:
    """The current model and the number of rows that it learned from."""
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no model is published in {folder}")
    record = json.loads(read_text_file(spark, f"{folder}/versions/{versions[-1]}"))
    return load_model(f"{folder}/models/{record['model']}"), record["train_rows"]


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, f"{folder}/versions") if n.endswith(".json")]
