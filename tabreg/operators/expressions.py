"""Pipeline stages written as SQL expressions, which can be saved and loaded like any other.

``ExpressionTransformer`` applies an expression to each of its input columns, which it knows
as ``x``. ``ExpressionEstimator`` first reduces each input column to a ``state`` with an
aggregate over ``x``; its model's expression may use that state too. Named constants are
parameters, so a saved chain can be read, changed and applied elsewhere without its author's code.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(value) -> str:
    """A constant as SQL text; a float keeps every bit."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value).lower()
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _bound(expression: str, names: dict[str, str]) -> str:
    """The expression with names that stand for other SQL expressions, whatever columns exist."""
    for name, value in names.items():
        expression = f"element_at(transform(array({value}), {name} -> {expression}), 1)"
    return expression


def _column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _ExpressionParams(HasInputCols, HasOutputCols):
    expression = Param(Params._dummy(), "expression", "SQL expression of x, state and the constants",
                       typeConverter=TypeConverters.toString)
    constants = Param(Params._dummy(), "constants", "values of the names that the expression uses",
                      typeConverter=TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(constants={})

    def _apply(self, dataset: DataFrame, states: list | None = None) -> DataFrame:
        constants = {k: _literal(v) for k, v in self.getOrDefault(self.constants).items()}
        columns = {}
        for i, (source, target) in enumerate(zip(self.getInputCols(), self.getOutputCols(), strict=True)):
            names = {"x": _column(source)} | ({} if states is None else {"state": _literal(states[i])}) | constants
            columns[target] = F.expr(_bound(self.getOrDefault(self.expression), names))
        return dataset.withColumns(columns)


class ExpressionTransformer(Transformer, _ExpressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """``output = expression(x)`` for every input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, expression=None, constants=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset)


class ExpressionEstimator(Estimator, _ExpressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns ``state = reducer(x)`` of every input column in one aggregate."""

    reducer = Param(Params._dummy(), "reducer", "SQL aggregate over x", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, reducer=None, expression=None, constants=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ExpressionModel:
        inputs = self.getInputCols()
        values = dataset.select(*[F.col(_column(c)).alias(str(i)) for i, c in enumerate(inputs)])
        long = values.unpivot([], [_column(c) for c in values.columns], "place", "x")
        # One row for each input column.
        found = {r["place"]: r["state"] for r in
                 long.groupBy("place").agg(F.expr(self.getOrDefault(self.reducer)).alias("state")).collect()}
        if not found:  # no rows: the state of nothing
            nothing = long.agg(F.expr(self.getOrDefault(self.reducer)).alias("state")).first()["state"]
            found = dict.fromkeys(values.columns, nothing)
        return self._copyValues(ExpressionModel(states=[found[c] for c in values.columns]))


class ExpressionModel(Model, _ExpressionParams, DefaultParamsReadable, DefaultParamsWritable):
    """``output = expression(x, state)`` for every input column."""

    states = Param(Params._dummy(), "states", "what was learnt of each input column",
                   typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, states=None, inputCols=None, outputCols=None, expression=None, constants=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset, self.getOrDefault(self.states))
