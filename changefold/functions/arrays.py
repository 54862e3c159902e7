"""Array-based helpers for features missing from Spark SQL: let bindings and prefix sums."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``body`` with ``name`` bound to ``value``.

    Spark only eliminates common subexpressions outside conditional branches. Binding the value to a
    lambda variable evaluates it once, wherever it is used.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(numbers: str) -> str:
    """Build an expression for the prefix sums of an integer array.

    Summing each prefix separately is quadratic. Splitting the array into blocks of about sqrt(n) elements
    handles 100,000 elements in seconds.
    """

    def sum_prefix(array: str, count: str, initial: str = "0") -> str:
        return f"aggregate(slice({array}, 1, {count}), {initial}, (_sum, _term) -> _sum + _term)"

    blocks = "transform(sequence(0, INT(size(_all) DIV _width)), _no -> slice(_all, _no * _width + 1, _width))"
    block_scan = f"transform(_block, (_number, _place) -> {sum_prefix('_block', '_place + 1', '_opening')})"
    sums = f"flatten(transform(_blocks, (_block, _no) -> {let('_opening', sum_prefix('_totals', '_no'), block_scan)}))"
    sums = let(
        "_totals",
        f"transform(_blocks, _block -> {sum_prefix('_block', '_width')})",
        sums,
    )
    sums = let("_width", "INT(sqrt(size(_all))) + 1", let("_blocks", blocks, sums))
    return let("_all", numbers, f"IF(size(_all) < 2, _all, {sums})")
