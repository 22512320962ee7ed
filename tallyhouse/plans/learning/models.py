"""Persist fitted models in a dataset so that readers always load the latest committed version."""

import uuid

from pyspark.ml.util import MLWritable

from tallyhouse.sinks.dataset import Dataset, Update


def save_model(update: Update, model: MLWritable) -> None:
    """Save ``model`` to a new directory. It becomes the current model when ``update`` commits."""
    model_dir = f"_models/{uuid.uuid4().hex}"
    model.save(f"{update.path}/{model_dir}")
    update.note_progress("model", model_dir)


def model_path(dataset: Dataset) -> str:
    """Return the path of the dataset's current model, to pass to the model class's ``load`` method."""
    if not (model_dir := dataset.progress("model")):
        raise FileNotFoundError(f"{dataset.path} holds no model")
    return f"{dataset.path}/{model_dir}"
