"""Side inputs: datasets made visible to every row of a main input.

* a single value (sum, mean, sorted list) becomes a scalar subquery, computed once
  and shipped to every task - no join at all;
* a keyed side is joined, and Spark chooses how from its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_value(side: DataFrame, agg: Column) -> Column:
    """A one-value aggregate of ``side`` as a Column usable on any row of another DataFrame."""
    return side.agg(agg).scalar()


def side_singleton(side: DataFrame, value: Column) -> Column:
    """The single value of ``side`` for every row: null when ``side`` is empty, an error when it has
    more than one row."""
    return side.select(value).scalar()


def side_list(side: DataFrame, value: Column, sort: bool = False) -> Column:
    """All values of ``side`` as one array Column (ascending when ``sort``)."""
    values = F.collect_list(value)
    return side.agg(F.sort_array(values) if sort else values).scalar()
