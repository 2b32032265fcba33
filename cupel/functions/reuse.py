"""Helpers for evaluating an expensive expression once and reusing the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct, transform


def eval_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so downstream steps reuse its result instead of recomputing it.

    The optimizer inlines a plain expression into every filter that references it, but does not
    inline generator output.
    """
    return explode(array(expr))


def eval_each_once(*aliased_exprs: Column) -> Column:
    """Evaluate several aliased expressions once each, like `eval_once`."""
    return inline(array(struct(*aliased_exprs)))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)` as a single expression that evaluates `expr` only once."""
    return transform(array(expr), func)[0]
