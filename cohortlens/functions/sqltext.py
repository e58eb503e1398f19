"""SQL text for generated expressions.

The feature matrix has hundreds of generated columns (window aggregates, category bit tests,
score sums). Composing each of them from many small `Column` operations costs one round trip to
the JVM per operation; writing each as one SQL expression and handing it to `F.expr` costs one.
The expressions are the same built-in Spark SQL functions either way, so the plans are identical.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A quoted column name: `name`, with backticks doubled."""
    return "`%s`" % name.replace("`", "``")


def slug(name: str) -> str:
    """Column-name form of a category: every non-ASCII-alphanumeric character becomes "_",
    one per character, then lower case ("HIV/AIDS" -> "hiv_aids")."""
    return re.sub(r"[^A-Za-z0-9]", "_", name).lower()


def literal(value) -> str:
    """A SQL literal for a Python value (None, bool, int, float or str)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return "%dL" % value if not -(2**31) <= value < 2**31 else str(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return "CAST('%s' AS DOUBLE)" % ("NaN" if math.isnan(value) else
                                             ("Infinity" if value > 0 else "-Infinity"))
        return "%rD" % value
    if isinstance(value, str):
        return "'%s'" % value.replace("\\", "\\\\").replace("'", "\\'")
    raise TypeError("no SQL literal for %r" % (value,))


def as_column(sql: str, alias: str | None = None) -> Column:
    """One `Column` from SQL text, optionally named."""
    c = F.expr(sql)
    return c.alias(alias) if alias is not None else c


def sum_of(terms, empty: str = "0") -> str:
    """`(t1 + t2 + ...)`, or `empty` when there are no terms."""
    terms = list(terms)
    return "(%s)" % " + ".join(terms) if terms else empty


def any_true(terms) -> str:
    """`(t1 OR t2 OR ...)`, or FALSE when there are no terms."""
    terms = list(terms)
    return "(%s)" % " OR ".join(terms) if terms else "FALSE"
