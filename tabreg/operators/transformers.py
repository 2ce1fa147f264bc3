"""Pipeline stages built from user functions over columns.

``ColumnTransformer`` appends ``func(input column)`` as a new column; ``FittedTransformer``
first reduces its input column to a stored state with an aggregate expression, then
appends ``func(input column, state)``. Both take Spark column functions, so the work stays
in generated JVM code; a function over pandas Series can be wrapped with ``pandas_udf``
when no built-in expression fits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnTransformer(Transformer, HasInputCol, HasOutputCol):
    """Appends ``outputCol = func(inputCol)``."""

    def __init__(self, inputCol: str, outputCol: str, func: Callable[[Column], Column]):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)
        self.func = func

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.func(F.col(self.getInputCol())))


class FittedTransformerModel(Model, HasInputCol, HasOutputCol):
    def __init__(self, inputCol: str, outputCol: str, state,
                 func: Callable[[Column, Column], Column]):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)
        self.state = state
        self.func = func

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(),
                                  self.func(F.col(self.getInputCol()), F.lit(self.state)))


class FittedTransformer(Estimator, HasInputCol, HasOutputCol):
    """Fits state with ``reducer(inputCol)`` (one aggregate), then applies ``func``."""

    def __init__(self, inputCol: str, outputCol: str, reducer: Callable[[Column], Column],
                 func: Callable[[Column, Column], Column]):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)
        self.reducer = reducer
        self.func = func

    def _fit(self, dataset: DataFrame) -> FittedTransformerModel:
        state = dataset.agg(self.reducer(F.col(self.getInputCol())).alias("state")).first()[0]
        return FittedTransformerModel(self.getInputCol(), self.getOutputCol(), state, self.func)


def chain_stages(df: DataFrame, stages: list) -> tuple[DataFrame, PipelineModel]:
    """Fit estimators in order, apply every stage; returns the result and the fitted chain."""
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df), model
