"""Persistence for linear models, stored as one row per model."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.operators.logistic import LinearModel
from trendloom.sources.tables import AppendTable


def model_from_row(row: Row) -> LinearModel:
    """Build a model from a row of saved or newly fitted parameters."""
    return LinearModel(
        row.intercept, np.array(row.weights), np.array(row.idf), np.array(row.means)
    )


def get_latest_model(models_df: DataFrame) -> LinearModel:
    """Return the model with the highest ``model_id``."""
    row = models_df.orderBy(F.desc("model_id")).first()
    if row is None:
        raise LookupError("no model has been saved")
    return model_from_row(row)


class ModelStore:
    """A table of models with an auto-incrementing ``model_id``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, schemas.MODEL_SCHEMA)

    def save(self, model: LinearModel) -> int:
        """Save a model and return its ID."""
        model_id = max(map(int, self.table.loads()), default=0) + 1
        metadata = {"model_id": F.lit(model_id), "saved_ts": F.current_timestamp()}
        model_df = self.table.spark.range(1, numPartitions=1).withColumns(
            {**metadata, **model.columns()}
        )
        self.table.append(model_df, model_id)
        return model_id

    def load(self) -> LinearModel:
        """Load the latest model."""
        return get_latest_model(self.table.read())
