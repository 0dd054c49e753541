"""Fitted feature stages and models, saved once per application and data folder.

Jobs that score with "the saved forest" or "the saved vocabulary" load what
the training job saved under the application's work folder; if nothing is
saved yet, they run that training job first. Loaded models are kept in
memory for the rest of the session.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from shelfwise.plans.common import output_dir
from shelfwise.sources.models import load_model, save_model

_LOADED: dict[str, PipelineModel] = {}
_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(path: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.RLock())


def saved_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_dir(spark, data_dir, f"models/{name}")


def put(spark: SparkSession, data_dir: str, name: str, model: PipelineModel) -> PipelineModel:
    """Save ``model`` (overwriting) and return the copy loaded back from disk."""
    path = saved_path(spark, data_dir, name)
    with _lock(path):
        save_model(model, path)
        loaded = load_model(path)
        _LOADED[path] = loaded
    return loaded


def find(spark: SparkSession, data_dir: str, name: str) -> PipelineModel | None:
    """The saved model ``name``, or None when it is not there yet."""
    path = saved_path(spark, data_dir, name)
    with _lock(path):
        if path not in _LOADED:
            try:
                _LOADED[path] = load_model(path)
            except Exception as error:
                if not any(sign in str(error) for sign in ("PATH_NOT_FOUND", "does not exist")):
                    raise
                return None
        return _LOADED[path]


def get(spark: SparkSession, data_dir: str, name: str, build: Callable[[], PipelineModel]) -> PipelineModel:
    """The saved model ``name``; ``build`` fits and saves it when it is not there yet.

    Jobs asking for the same model at once wait for one fit instead of each
    fitting and overwriting it.
    """
    path = saved_path(spark, data_dir, name)
    with _lock(path):
        model = find(spark, data_dir, name)
        if model is None:
            build()
            model = _LOADED[path] = load_model(path)
        return model
