"""Column functions on long arrays whose work grows with the array, not with its square.

``aggregate`` with ``array_append`` copies what it has for every element. Here
an array is cut into about as many blocks as each has elements, so only short
arrays are ever appended to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` or functions in it use it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def blocks(values: Column) -> Column:
    """``values`` cut into blocks, none of them empty. ``values`` must be cheap to read, as ``once`` makes it."""
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
    firsts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(values)), size), lambda at: at <= F.size(values))
    return F.transform(firsts, lambda at: F.slice(values, at, size))


def running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """For each of the integers ``values``, what ``merge`` makes of all before it.

    ``merge`` is associative, and ``start`` changes nothing in it: a sum from 0, a maximum from the least value.
    """

    def short(block: Column) -> Column:  # one more than the block has: the last is of all
        return F.aggregate(block, F.array(F.lit(start)), lambda done, value: F.array_append(done, merge(F.element_at(done, -1), value)))

    def joined(own: Column) -> Column:
        before = short(F.transform(own, lambda block: F.element_at(block, -1)))
        shifted = lambda so_far: F.flatten(F.transform(own, lambda block, i: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda value: merge(F.get(so_far, i), value))))
        return once(before, shifted)

    return once(values, lambda all_values: once(F.transform(blocks(all_values), short), joined))
