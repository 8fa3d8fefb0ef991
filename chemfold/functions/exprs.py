"""Small helpers for building array expressions.

Catalyst inlines a projected column into every place that uses it.  When the
use sits inside a lambda of a higher-order function, the column's expression
would then be evaluated once per array element instead of once per row.
:func:`let` binds a value to a lambda variable so it is evaluated once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def let_many(values: dict[str, Column], body: Callable[..., Column]) -> Column:
    """Bind several values at once; ``body`` receives them as keyword arguments."""
    packed = F.struct(*[v.alias(k) for k, v in values.items()])
    return let(packed, lambda s: body(**{k: s[k] for k in values}))


def at(arr: Column, i) -> Column:
    """0-based element access that yields NULL when out of range."""
    return F.get(arr, i)


def run_length_counts(keys: Column) -> Column:
    """Count equal values of a string array in O(n log n): ``map<key, double>``.

    Sorts the array, finds the last position of each run, and takes the
    difference of consecutive run ends as the run length.
    """
    def from_sorted(s: Column) -> Column:
        n = F.size(s)
        ends = F.filter(F.sequence(F.lit(1), n),
                        lambda i: (i == n) | (F.element_at(s, i) != F.element_at(s, i + 1)))
        return F.when(n == 0, F.create_map().cast("map<string,double>")).otherwise(
            let(ends, lambda e: F.map_from_arrays(
                F.transform(e, lambda x: F.element_at(s, x)),
                F.transform(e, lambda x, j: (x - F.coalesce(F.get(e, j - 1), F.lit(0))).cast("double")))))
    return let(F.sort_array(keys), from_sorted)
