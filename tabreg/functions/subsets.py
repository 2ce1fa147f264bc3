"""Feature subsets as array columns.

A subset is a list of global feature ids. Its *mask* of width ``w`` has entry i equal to 1
when id i is in the subset. All functions are higher-order array expressions evaluated
per row inside whole-stage code, with no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 130
N_CAT = 116


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized(features) -> Column:
    """Sorted ascending with repeats removed; subsets compare in this form."""
    return F.array_sort(F.array_distinct(_c(features)))


def subset_to_mask(features, width: int = WIDTH) -> Column:
    """0/1 mask of the given width; order and repeats in the subset do not matter."""
    f = _c(features)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.array_contains(f, i).cast("int"))


def mask_to_subset(mask) -> Column:
    """Ascending positions of the mask holding 1."""
    m = _c(mask)
    return F.filter(F.transform(m, lambda x, i: F.when(x == 1, i)), lambda x: x.isNotNull())


def removed_ids(features, width: int = WIDTH) -> Column:
    """Ids of 0..width-1 not in the subset, ascending."""
    return F.array_except(F.sequence(F.lit(0), F.lit(width - 1)), _c(features))


def categorical_ids(features, n_cat: int = N_CAT) -> Column:
    return F.filter(normalized(features), lambda x: x < n_cat)


def continuous_ids(features, n_cat: int = N_CAT) -> Column:
    """Continuous ids counted within their group (global id minus the categorical count)."""
    return F.transform(F.filter(normalized(features), lambda x: x >= n_cat),
                       lambda x: x - n_cat)


def merge_group_masks(cat_ids, cont_ids, n_cat: int = N_CAT, n_cont: int = WIDTH - N_CAT) -> Column:
    """Categorical mask of width n_cat followed by the continuous mask of width n_cont."""
    return F.concat(subset_to_mask(cat_ids, n_cat), subset_to_mask(cont_ids, n_cont))


def mask_ones(mask) -> Column:
    """Number of entries equal to 1."""
    return F.aggregate(_c(mask), F.lit(0), lambda acc, x: acc + x)
