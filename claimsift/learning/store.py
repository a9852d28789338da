"""Versioned model storage. Saving never overwrites a model that scored earlier claims."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from claimsift.sources.commits import CommitLog


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model as the next version under ``path``."""
    with CommitLog(spark, path).new_folder() as folder:
        model.save(folder)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under ``path``."""
    versions = CommitLog(spark, path).folders()
    if not versions:
        raise FileNotFoundError(f"no model has been stored at {path}")
    return PipelineModel.load(versions[max(versions)])
