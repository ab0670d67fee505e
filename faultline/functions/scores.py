"""Column expressions over arrays of class scores (logits).

All are built-in higher-order functions, evaluated in the JVM per row: no Python
UDF and no shuffle. A "usable" score row is non-null, has the expected number
of elements and holds no NaN or NULL element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """Zero-based position of the largest score, the first on ties.

    ``array_max`` orders NaN above every number, so the first NaN wins; NULL or
    empty arrays give NULL.
    """
    top = F.array_max(scores)
    return F.when(
        F.size(scores) > 0, (F.array_position(scores, top) - 1).cast("int")
    )


def is_usable(scores: Column, n_classes: int) -> Column:
    """True when the row has exactly ``n_classes`` finite-or-infinite numbers."""
    return (
        scores.isNotNull()
        & (F.size(scores) == n_classes)
        & ~F.exists(scores, lambda x: x.isNull() | F.isnan(x))
    )


def logsumexp(scores: Column) -> Column:
    """ln(sum(exp(s))) computed as max + ln(sum(exp(s - max))), safe for large s."""
    top = F.array_max(scores)
    total = F.aggregate(
        scores, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top)
    )
    return top + F.log(total)


def cross_entropy(scores: Column, actual: Column) -> Column:
    """Softmax cross-entropy of one row: logsumexp(scores) - scores[actual]."""
    return logsumexp(scores) - F.element_at(scores, actual.cast("int") + 1)


def softmax(scores: Column) -> Column:
    """Probabilities exp(s_j - lse) for each j, keeping length and order."""
    lse = logsumexp(scores)
    return F.transform(scores, lambda x: F.exp(x - lse))
