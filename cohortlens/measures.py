"""What can be measured over the events of a window.

A `Measure` asks for the aggregates it needs and states its value in terms of them. Measures that need
the same aggregate share it, so a table costs one grouped aggregate however many measures it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import functions as F

from cohortlens.functions.sqltext import ident, literal, slug


class WindowAggregates:
    """The aggregates of one window, each kept once under its own name.

    `inside` is the SQL test for an event of the window; `masks` gives the category mask words of a
    column, as SQL references.
    """

    def __init__(self, label: str, inside: str, masks: dict, catalog=None):
        self.label, self.inside, self.masks, self.catalog = label, inside, masks, catalog
        self.found = {}
        self.many = {}

    def add(self, key: str, aggregate) -> str:
        """Ask for an aggregate (SQL text or a Column); returns the reference to its result."""
        name = "_%s: %s" % (self.label, key)
        self.found.setdefault(name, aggregate)
        return ident(name)

    def add_many(self, column: str) -> str:
        """Ask for the distinct values of a column that may have as many as there are rows."""
        name = "_%s: many %s" % (self.label, column)
        self.many[name] = column
        return ident(name)

    def seen_masks(self, column: str) -> list:
        """Mask words of all categories that the window's values of `column` belong to."""
        return [self.add("categories %d of %s" % (k, column), "bit_or(CASE WHEN %s THEN %s END)" % (self.inside, word))
                for k, word in enumerate(self.masks[column])]

    def last_event(self, column: str) -> str:
        """The latest event with a value in `column`; ties go to the highest row id, then value."""
        words = ["'w%d', %s" % (k, word) for k, word in enumerate(self.masks.get(column, ()))]
        fields = ", ".join(["'day', event_date", "'row', _order", "'value', " + ident(column), *words])
        return self.add("last " + column, "max(CASE WHEN %s AND %s IS NOT NULL THEN named_struct(%s) END)"
                        % (self.inside, ident(column), fields))


@dataclass(frozen=True)
class Measure:
    """One output column per window.

    `value` maps the window's aggregates to the SQL of the result, null where the window holds
    nothing; `default` then fills it. `scaled` tells standardization to include the column, and
    `additive` that totals over persons make sense.
    """

    name: str
    value: Callable[[WindowAggregates], str] = field(compare=False)
    columns: tuple = ()
    category: str | None = None
    default: object = 0
    scaled: bool = True
    additive: bool = False


def truncated(ref: str) -> str:
    """SQL for a number without its fraction, as BIGINT: 2.9 gives 2 and -2.7 gives -2."""
    return "CAST(CASE WHEN %s >= 0 THEN floor(%s) ELSE ceil(%s) END AS BIGINT)" % (ref, ref, ref)


def rows() -> Measure:
    """Events in the window, repeated rows and null concepts included."""
    return Measure("count", lambda a: a.add("rows", "count_if(%s)" % a.inside), additive=True)


def days_since_first() -> Measure:
    """Days from the window's first event to the anchor, negative if it comes after; a double."""
    return Measure("duration", lambda a: a.add(
        "first", "CAST(-min(CASE WHEN %s THEN day_offset END) AS DOUBLE)" % a.inside), default=0.0)


def distinct(column: str, many: bool = False) -> Measure:
    """Distinct non-null values.

    The values of a coded column are few, and a group's are held in memory. With `many`, as for row
    ids, the events are first grouped by value and then counted, which needs a shuffle of its own but
    spreads even one person's values over all tasks.
    """
    few = "CAST(size(collect_set(CASE WHEN %s THEN %s END)) AS BIGINT)"
    return Measure("%s_distinct_count" % column, lambda a: a.add_many(column) if many else a.add(
        "distinct " + column, few % (a.inside, ident(column))), (column,), additive=True)


def total(column: str) -> Measure:
    """Sum of the values, each without its fraction."""
    return Measure("%s_sum" % column, lambda a: a.add(
        "total " + column, "sum(CASE WHEN %s THEN %s END)" % (a.inside, truncated(ident(column)))),
        (column,), additive=True)


def last(column: str) -> Measure:
    """The value of the latest event that has one."""
    return Measure("%s_last_defined" % column, lambda a: a.last_event(column) + ".value", (column,),
                   default=None, scaled=False)


def last_in(column: str, category: str) -> Measure:
    """1 if the latest value belongs to the category."""
    def value(a):
        event = a.last_event(column)
        words = ["%s.w%d" % (event, k) for k in range(len(a.masks[column]))]
        return "CASE WHEN %s IS NOT NULL THEN CAST(%s AS INT) END" % (event, a.catalog.has_sql(words, category))
    return Measure("%s_last_defined_%s" % (column, slug(category)), value, (column,), category, scaled=False)


def rows_in(column: str, category: str) -> Measure:
    """Events whose value belongs to the category."""
    return Measure("%s_count_%s" % (column, slug(category)), lambda a: a.add(
        "rows of %s in %s" % (column, category),
        "count_if(%s AND %s)" % (a.inside, a.catalog.has_sql(a.masks[column], category))),
        (column,), category, additive=True)


def any_in(column: str, category: str) -> Measure:
    """1 if any value of the window belongs to the category, null if there is no value."""
    return Measure("%s_exists_%s" % (column, slug(category)), lambda a: "CAST(%s AS INT)" % a.catalog.has_sql(
        a.seen_masks(column), category), (column,), category, scaled=False)


def own(name: str, make: Callable, columns: tuple = (), default=None, scaled: bool = True) -> Measure:
    """A caller's own aggregate: `make(inside)` gets the window test as a Column and returns an
    aggregate Column over the events (event_date, day_offset and the listed columns)."""
    return Measure(name, lambda a: a.add("own " + name, make(F.expr(a.inside))), tuple(columns), None, default, scaled)


# Names of the measures in specs written as plain dicts.
BY_NAME = {f.__name__: f for f in (rows, days_since_first, distinct, total, last, last_in, rows_in, any_in)}


def from_dict(entry: dict) -> Measure:
    """A measure from a plain dict such as {"measure": "total", "column": "quantity"}."""
    arguments = dict(entry)
    name = arguments.pop("measure", None)
    if name not in BY_NAME:
        raise ValueError("unknown measure %s (known: %s)" % (literal(name), ", ".join(sorted(BY_NAME))))
    return BY_NAME[name](**arguments)
