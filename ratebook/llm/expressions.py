"""Column expression helpers for working with arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, and for every element inside a higher-order
    function. Binding it to a lambda variable is the only way to guarantee it is not inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the rounding to double caused by `/`."""
    return F.call_function("div", dividend, F.lit(divisor))


def scan_left(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold like `aggregate`, but return `initial` followed by the state after each item.

    Appending to an array copies it, so states are accumulated in blocks. `items` is referenced many
    times and should be a lambda variable.
    """

    def append_state(states: Column, item: Column) -> Column:
        return F.array_append(states, merge(F.element_at(states, -1), item))

    def append_block(blocks: Column, block_index: Column) -> Column:
        block = F.slice(items, block_index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)
        states = F.aggregate(
            block, F.slice(F.element_at(blocks, -1), -1, 1), append_state
        )
        return F.array_append(blocks, F.slice(states, 2, _SCAN_BLOCK_SIZE))

    block_indices = index_range(F.ceil(F.size(items) / _SCAN_BLOCK_SIZE).cast("int"))
    return F.flatten(
        F.aggregate(block_indices, F.array(F.array(initial)), append_block)
    )
