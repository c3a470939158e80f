"""Array expressions for processing each review within its row, avoiding a shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression captured by a lambda is re-evaluated for every array element, which takes
    quadratic time on long reviews. Passing it as a lambda argument avoids this.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nested_literal(value: list, data_type: DataType | str) -> Column:
    """Build a nested literal from a single JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each element of an array of doubles and sum from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def value_counts(values: Column) -> Column:
    """Return sorted ``(value, count)`` structs for an array that contains no nulls.

    Run-length encodes the sorted array, so it takes O(n log n) time.
    """

    def count_runs(sorted_values: Column) -> Column:
        def index_if_run_end(value: Column, index: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    sorted_values[end].alias("value"), length.alias("count")
                )

            return F.transform(run_ends, encode_run)

        return bind(
            F.array_compact(F.transform(sorted_values, index_if_run_end)), encode_runs
        )

    return bind(F.sort_array(values), count_runs)
