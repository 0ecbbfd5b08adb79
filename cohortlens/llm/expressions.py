"""Spark SQL expression builders shared by the text operators."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    An intermediate column is not enough: the optimizer may inline it into a lambda and re-evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def ngrams(words: str, n: int | str) -> str:
    """Build an expression that hashes each n-gram of an array, in order. ``words`` should be a column or variable."""
    starts = f"slice({words}, 1, greatest(size({words}) - {n} + 1, 0))"
    return f"transform({starts}, (_, i) -> xxhash64(slice({words}, i + 1, {n})))"


def regex_literal(pattern: str) -> str:
    """Quote a regular expression as a raw SQL string literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"
