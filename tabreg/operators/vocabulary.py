"""Category vocabularies and the encoders built on them.

A vocabulary numbers each categorical column's distinct training values from 0, either in
plain string (binary code-point) order or by descending frequency with ties by value. A
null category is read as the empty string. A value missing from a column's vocabulary
encodes to 0, the code of that column's first value.

Vocabularies are learnt with one aggregate over the long form of the table (partial on the
map side, then a shuffle of distinct ``(feature, value)`` pairs only). Encoding is one
projection, so claim rows never leave their partition: literal lookup maps for columns
with few values, and for wide columns inside ``CategoryEncoderModel`` a hash-table lookup
(``StringIndexerModel`` built from the same labels). The labels are bounded by
``max_entries`` and checked before anything is built; ``encoding.encode_categories`` joins
columns that are too wide for that.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.operators.claims import distinct_claims, long_categories
from tabreg.session import checkpoint_dir
from tabreg.spec import CLAIMS, TableSpec

ALPHABETICAL = "alphabetical"
FREQUENCY = "frequency"

# Largest number of (feature, value) entries turned into literal lookup maps.
DEFAULT_MAX_ENTRIES = 2_000_000
# From this many values on, a column is looked up in a hash table (StringIndexerModel)
# rather than by scanning a literal map, whose lookup cost grows with the arity.
HASHED_LOOKUP_MIN_ARITY = 64
# Columns whose values are listed in one pass. Spark compiles a pass over up to
# ``spark.sql.codegen.maxFields`` (100) columns and interprets wider ones.
COLUMNS_PER_PASS = 60


def distinct_values(df: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """Exact distinct (feature, value) pairs of all categorical columns.

    Each pass lists a group of columns and reads no others, so it is compiled however many there are.
    """
    groups = [spec.categorical[i:i + COLUMNS_PER_PASS]
              for i in range(0, len(spec.categorical), COLUMNS_PER_PASS)] or [()]
    return reduce(DataFrame.union, [long_categories(df, replace(spec, categorical=tuple(g)), keep_id=False).distinct()
                                    for g in groups])


def value_counts(df: DataFrame, spec: TableSpec = CLAIMS) -> DataFrame:
    """(feature, value, n): number of distinct claims holding each value.

    One scan: claims are cut to one row per id over the needed columns, then counted in long
    form with partial aggregates.
    """
    claims = distinct_claims(df.select(spec.id, *spec.categorical), spec)
    return long_categories(claims, spec, keep_id=False).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))


def number_values(values: DataFrame, order: str = ALPHABETICAL) -> DataFrame:
    """Add ``code``: 0.. per feature, by value or by (n descending, value).

    The window is partitioned by feature and holds one row per distinct value, so a task
    sorts at most one column's vocabulary.
    """
    if order == ALPHABETICAL:
        w = Window.partitionBy("feature").orderBy("value")
    elif order == FREQUENCY:
        w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value"))
    else:
        raise ValueError(f"unknown vocabulary order {order!r}")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def number_sorted_values(values: DataFrame, order: tuple[str | Column, ...] = ("value",)) -> DataFrame:
    """Values of each feature numbered from 0 by ``order``, for columns of any number of values.

    The values are sorted across the cluster and kept; a code is the position within the
    sorted piece plus the feature's values in the pieces before it.
    """
    checkpoint_dir(values.sparkSession)
    pieces = (values.repartitionByRange("feature", *order)
              .withColumn("piece", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("feature").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("feature", "piece").count().select(
        "feature", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("feature", "piece").orderBy(*order))
    return pieces.withColumn("place", place).join(starts, ["feature", "piece"]).select(
        *values.columns, (F.col("start") + F.col("place") - 1).cast("int").alias("code"))


def vocabulary(df: DataFrame, spec: TableSpec = CLAIMS, order: str = ALPHABETICAL,
               with_counts: bool = True) -> DataFrame:
    """(feature, value, [n,] code) learnt from a claim table.

    Alphabetical codes need no counts, and repeated rows do not change them, so without
    ``with_counts`` the claims are not de-duplicated first.
    """
    if order == FREQUENCY or with_counts:
        values = value_counts(df, spec)
    else:
        values = distinct_values(df, spec)
    return number_values(values, order)


def collect_labels(vocab: DataFrame, features: list[str],
                   max_entries: int = DEFAULT_MAX_ENTRIES) -> list[list[str]]:
    """Values of each feature in code order, as driver-side lists (size checked)."""
    rows = (vocab.select("feature", "value", "code")
            .orderBy("feature", "code").limit(max_entries + 1).collect())
    if len(rows) > max_entries:
        raise ValueError(
            f"vocabulary has more than {max_entries} entries; encode with encode_categories")
    by_feature: dict[str, list[str]] = {f: [] for f in features}
    for r in rows:
        if r["feature"] in by_feature:
            by_feature[r["feature"]].append(r["value"])
    return [by_feature[f] for f in features]


def _lookup_map(labels: list[str]) -> Column:
    return F.map_from_arrays(
        F.array(*[F.lit(v) for v in labels]) if labels else F.array().cast("array<string>"),
        F.array(*[F.lit(i) for i in range(len(labels))]) if labels else F.array().cast("array<int>"),
    )


def encode_column(c: Column, labels: list[str]) -> Column:
    """Code of a category column under a vocabulary; null reads as '', unseen gives 0."""
    value = F.coalesce(c, F.lit(""))
    return F.coalesce(F.try_element_at(_lookup_map(labels), value), F.lit(0)).cast("int")


def decode_column(code: Column, labels: list[str]) -> Column:
    """Value of a code under a vocabulary (null for a code out of range)."""
    arr = F.array(*[F.lit(v) for v in labels]) if labels else F.array().cast("array<string>")
    return F.try_element_at(arr, code.cast("int") + 1)


def nominal_metadata(name: str, arity: int) -> dict:
    """ML attribute metadata marking a code column as categorical with ``arity`` values."""
    return {"ml_attr": {"type": "nominal", "num_vals": int(arity), "name": name}}


class _EncoderParams(HasInputCols, HasOutputCols):
    order = Param(Params._dummy(), "order", "vocabulary order: alphabetical or frequency",
                  typeConverter=TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol",
                  "claim id column; frequencies count distinct ids",
                  typeConverter=TypeConverters.toString)
    maxCategories = Param(Params._dummy(), "maxCategories",
                          "mark an output column categorical when its arity is at most this",
                          typeConverter=TypeConverters.toInt)
    maxEntries = Param(Params._dummy(), "maxEntries",
                       "largest vocabulary held as literal lookup maps",
                       typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(order=ALPHABETICAL, idCol="id", maxCategories=0,
                         maxEntries=DEFAULT_MAX_ENTRIES)


class CategoryEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns per-column vocabularies and encodes values as integer codes.

    Unlike ``StringIndexer(handleInvalid='keep')``, an unseen value gets code 0 and the
    arity does not grow. Output columns whose arity is at most ``maxCategories`` carry
    nominal metadata, so tree learners treat them as categorical.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, order=ALPHABETICAL, idCol="id",
                 maxCategories=0, maxEntries=DEFAULT_MAX_ENTRIES):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        cols = self.getInputCols()
        id_col = self.getOrDefault(self.idCol)
        spec = TableSpec(id=id_col, categorical=tuple(cols), continuous=(), label="")
        rows = dataset.select(id_col, *cols) if id_col in dataset.columns else dataset.select(
            F.monotonically_increasing_id().alias(id_col), *cols)
        order = self.getOrDefault(self.order)
        vocab = vocabulary(rows, spec, order=order, with_counts=(order == FREQUENCY))
        labels = collect_labels(vocab, cols, self.getOrDefault(self.maxEntries))
        model = CategoryEncoderModel(labels=labels)
        return self._copyValues(model)


class CategoryEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "values of each input column in code order",
                   typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, labels=None, inputCols=None, outputCols=None, order=ALPHABETICAL,
                 idCol="id", maxCategories=0, maxEntries=DEFAULT_MAX_ENTRIES):
        super().__init__()
        self._set(**self._input_kwargs)

    def getLabels(self) -> list[list[str]]:
        return self.getOrDefault(self.labels)

    def arities(self) -> list[int]:
        return [len(v) for v in self.getLabels()]

    def code_columns(self) -> list[Column]:
        """Code expressions for every input column, named by the output columns."""
        max_cat = self.getOrDefault(self.maxCategories)
        out = []
        for c, o, labels in zip(self.getInputCols(), self.getOutputCols(), self.getLabels()):
            expr = encode_column(F.col(c), labels)
            if 2 <= len(labels) <= max_cat:
                out.append(expr.alias(o, metadata=nominal_metadata(o, len(labels))))
            else:
                out.append(expr.alias(o))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Codes for every input column; wide columns use a hashed lookup.

        Columns with at least ``HASHED_LOOKUP_MIN_ARITY`` values go through a
        ``StringIndexerModel`` built from the same labels (index = code); its index for
        unseen values (the arity) is mapped back to 0. Other columns use literal maps.
        """
        outs = set(self.getOutputCols())
        max_cat = self.getOrDefault(self.maxCategories)
        triples = list(zip(self.getInputCols(), self.getOutputCols(), self.getLabels()))
        wide = [(c, o, lab) for c, o, lab in triples if len(lab) >= HASHED_LOOKUP_MIN_ARITY]
        if not wide:
            keep = [F.col(c) for c in dataset.columns if c not in outs]
            return dataset.select(*keep, *self.code_columns())
        staged = dataset.withColumns(
            {f"__in_{o}": F.coalesce(F.col(c), F.lit("")) for c, o, _ in wide})
        indexed = StringIndexerModel.from_arrays_of_labels(
            [lab for _, _, lab in wide], inputCols=[f"__in_{o}" for _, o, _ in wide],
            outputCols=[f"__idx_{o}" for _, o, _ in wide], handleInvalid="keep",
        ).transform(staged)
        exprs = []
        for c, o, lab in triples:
            if len(lab) >= HASHED_LOOKUP_MIN_ARITY:
                idx = F.col(f"__idx_{o}")
                expr = F.when(idx >= F.lit(len(lab)), F.lit(0)).otherwise(idx).cast("int")
            else:
                expr = encode_column(F.col(c), lab)
            if 2 <= len(lab) <= max_cat:
                exprs.append(expr.alias(o, metadata=nominal_metadata(o, len(lab))))
            else:
                exprs.append(expr.alias(o))
        keep = [F.col(c) for c in dataset.columns if c not in outs]
        return indexed.select(*keep, *exprs)


def fit_encoder(train: DataFrame, spec: TableSpec = CLAIMS, order: str = ALPHABETICAL,
                max_categories: int = 0, suffix: str = "_code") -> CategoryEncoderModel:
    """Fit a CategoryEncoder on the categorical columns of a claim table."""
    cols = list(spec.categorical)
    return CategoryEncoder(inputCols=cols, outputCols=[c + suffix for c in cols], order=order,
                           idCol=spec.id, maxCategories=max_categories).fit(train)
