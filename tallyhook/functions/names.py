"""Matching keys for tenant names and categories.

Tenant names, install classes and server names are matched ignoring letter
case and trailing spaces; categories ignoring case and accents.  Outputs keep a
real spelling (the first seen), never the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: str | Column) -> Column:
    """Key under which tenant names compare: trailing spaces dropped, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def category_key(col: str | Column) -> Column:
    """Key under which categories compare: case- and accent-insensitive collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UNICODE_CI_AI")


def pick_first(order: str | Column, *cols: str) -> Column:
    """Aggregate: the named columns of the row with the least ``order``.

    Built as ``min(struct(order, cols...))`` so it stays inside code-generated
    hash aggregation and is deterministic; unpack with ``.getField``.
    """
    o = F.col(order) if isinstance(order, str) else order
    return F.min(F.struct(o.alias("_o"), *[F.col(c) for c in cols]))


def first_spelling_agg(df, keys: dict, order: str, spelled, aggs=()):
    """Group ``df`` by ``keys`` and pick the ``spelled`` columns of the row with the least ``order``.

    Two steps keep the pass over all rows a hash aggregation: rows are first
    grouped by the keys *and* the exact spellings with fixed-width buffers
    only (the least ``order`` and the first-step aggregates); the few rows
    left per key are then reduced with ``min(struct(...))``.  A hot key is
    absorbed by map-side partial aggregation in the first step.

    ``keys``: output name → key Column.  ``aggs``: (output name, first-step
    aggregate Column, second-step function name among sum/min/max).
    Returns the key columns, ``_pick`` (struct of ``_o`` and the spellings)
    and the aggregates.
    """
    second = {"sum": F.sum, "min": F.min, "max": F.max}
    step1 = df.groupBy(*[c.alias(n) for n, c in keys.items()], *[F.col(c) for c in spelled]).agg(
        F.min(order).alias("_o"), *[c.alias(n) for n, c, _ in aggs])
    return step1.groupBy(*keys).agg(
        F.min(F.struct("_o", *spelled)).alias("_pick"),
        *[second[fn](n).alias(n) for n, _, fn in aggs])
