"""SQL helpers that prevent repeated evaluation of an expression."""

from __future__ import annotations


def evaluate_once(expression: str) -> str:
    """Return a SQL select expression that is evaluated once per row, even if reused downstream.

    Catalyst inlines a plain projection into every filter that it pushes down, which multiplies the
    cost of a parser or a long CASE. It can't push a filter through the generator that feeds it.
    """
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Unlike a separate column, this works inside one branch of a conditional, and costs nothing for
    rows that take the other branch.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
