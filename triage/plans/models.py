"""Where the priority model lives, and getting it trained when it is absent.

The training job saves the model under the shared folder
(``spark.checkpoint.dir``), in a location derived from the labelled data
folder and the model settings. Scoring jobs load it from there. When no
model has been trained for a data folder yet, the first job that needs one
trains and saves it, so every job can also run on its own.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.operators import classifier as clf
from triage.operators.evaluation import accuracy_summary
from triage.session import path_exists, shared_dir, use_utc
from triage.sources.tables import read_table

log = logging.getLogger(__name__)

_LOADED: dict[str, PipelineModel] = {}

TRAINING_REPORT_SCHEMA = "rows_loaded bigint, train_rows bigint, test_rows bigint, accuracy double"


def default_model_dir(spark: SparkSession, data_dir: str,
                      settings: clf.ForestSettings = clf.DEFAULT_SETTINGS) -> str:
    return clf.model_location(shared_dir(spark), data_dir, settings)


def output_location(spark: SparkSession, data_dir: str, what: str) -> str:
    """Stable location under the shared folder for a job's output over ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/outputs/{what}-{digest}"


def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_messages")


def fit_and_report(labelled: DataFrame, model_dir: str | None,
                   settings: clf.ForestSettings = clf.DEFAULT_SETTINGS,
                   partitions: int | None = None) -> tuple[PipelineModel, dict]:
    """The training job's steps over a loaded labelled table.

    Count loaded rows, clean, split by key, fit featuriser, label index and
    forest as one model, evaluate on the held-out side and, when
    ``model_dir`` is given, save the model there, replacing an earlier one.
    """
    rows_loaded = labelled.count()
    cleaned = clf.with_split_side(clf.clean_labelled(labelled)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sides = {r["side"]: r["n"] for r in cleaned.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        model = clf.fit_classifier(cleaned.where(F.col("side") == "train"), settings, partitions)
        held_out = clf.score(model, cleaned.where(F.col("side") == "test"))
        accuracy = accuracy_summary(held_out).first()["accuracy"]
    finally:
        cleaned.unpersist()
    if model_dir is not None:
        clf.save_model(model, model_dir)
        _LOADED[model_dir] = model
    report = {"rows_loaded": rows_loaded, "train_rows": sides.get("train", 0),
              "test_rows": sides.get("test", 0), "accuracy": accuracy}
    log.info("trained priority model: %s", report)
    return model, report


def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                settings: clf.ForestSettings = clf.DEFAULT_SETTINGS,
                partitions: int | None = None) -> tuple[PipelineModel, dict]:
    use_utc(spark)
    path = model_dir or default_model_dir(spark, data_dir, settings)
    return fit_and_report(labelled_table(spark, data_dir), path, settings, partitions)


def priority_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   settings: clf.ForestSettings = clf.DEFAULT_SETTINGS) -> PipelineModel:
    """The saved model for ``data_dir``.

    An explicit ``model_dir`` must hold a model, or the job fails. Without
    one, the default location is used and a missing model is trained first;
    a model that is there but can't be read fails the job and stays as it is.
    """
    use_utc(spark)
    path = model_dir or default_model_dir(spark, data_dir, settings)
    if path in _LOADED:
        return _LOADED[path]
    if model_dir is None and not path_exists(spark, path):
        log.info("no priority model at %s yet; training one", path)
        model, _ = train_model(spark, data_dir, path, settings)
    else:
        model = clf.load_model(path)
    _LOADED[path] = model
    return model


def load_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """Load the model from disk, never from memory; fails when it cannot be read."""
    return clf.load_model(model_dir or default_model_dir(spark, data_dir))


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned held-out rows: message_id, message_text, label."""
    _, test = clf.train_test_split(clf.clean_labelled(labelled_table(spark, data_dir)))
    return test


def scored_held_out(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Held-out rows with prediction and predicted_priority."""
    model = model or priority_model(spark, data_dir)
    return clf.score(model, held_out_rows(spark, data_dir))
