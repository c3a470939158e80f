"""Sparse vectors stored as parallel arrays: ascending ``features`` and their ``weights``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import array_sum


def squared_length(weights: Column) -> Column:
    """Return the squared L2 norm of a vector."""
    return array_sum(weights, lambda weight: weight * weight)


def explode_vector(features: Column, weights: Column) -> Column:
    """Explode a sparse vector into one ``(feature, weight)`` row per entry."""
    return F.inline(F.arrays_zip(features, weights)).alias("feature", "weight")
