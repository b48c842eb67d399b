"""Column helpers for item pairs, where the second item's columns have the suffix ``2``."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from corate.operators.skew import lookup_join

# One user's contribution to a pair sum, given their entries for the first and second item.
Term = Callable[[Mapping[str, Column], Mapping[str, Column]], Column]


class Folded(NamedTuple):
    """A term with its aggregate function and the equivalent binary combine function."""

    term: Term
    aggregate: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = operator.add

    @classmethod
    def of(cls, term: Term | Folded) -> Folded:
        """Wrap a plain term with sum aggregation; return a ``Folded`` unchanged."""
        return term if isinstance(term, Folded) else cls(term)


Terms = Mapping[str, Term | Folded]


class Between(NamedTuple):
    """A filter for pairs where one entry satisfies ``is_left`` and the other ``is_right``.

    An entry may satisfy both predicates, and neither may evaluate to null. The predicates do not
    affect the order within a pair: the smaller item still comes first.
    """

    is_left: Column
    is_right: Column

    @classmethod
    def involving(cls, predicate: Column) -> Between:
        """Select pairs in which at least one entry satisfies ``predicate``."""
        return cls(predicate, lit(True))

    @classmethod
    def everything(cls) -> Between:
        """Select all pairs."""
        return cls.involving(lit(True))


def one_per_user(first: Mapping[str, Column], second: Mapping[str, Column]) -> Column:
    """Return 1 per user, so that the sum counts a pair's common users."""
    return lit(1)


def product_of(col_name: str) -> Term:
    """Build the term for a dot product over column ``col_name``."""
    return lambda first, second: first[col_name] * second[col_name]


def is_weighted(entries: DataFrame) -> bool:
    """Return whether entries have a ``weight``, meaning each can represent several rows."""
    return "weight" in entries.columns


def get_entry_value_columns(entries: DataFrame) -> list[str]:
    """Return the columns that appear on both sides of a pair, starting with ``item``."""
    excluded = ("user_id", "item", *Between._fields)
    return ["item", *(name for name in entries.columns if name not in excluded)]


def as_second(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Add the second-item suffix ``2`` to every column except ``shared_cols``."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}2" for name in df.columns)
    )


def attach_to_both(pairs: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join both items of each pair to a lookup table with one row per ``item``."""
    with_first = lookup_join(pairs, items, "item", how)
    return lookup_join(with_first, as_second(items), "item2", how)


def swap_where(pairs: DataFrame, condition: str, columns: Sequence[str]) -> DataFrame:
    """Swap ``columns`` with their ``2``-suffixed counterparts in rows matching a SQL condition."""
    swaps = {name: f"{name}2" for name in columns} | {
        f"{name}2": name for name in columns
    }
    return pairs.withColumns(
        {
            name: expr(f"IF({condition}, `{other}`, `{name}`)")
            for name, other in swaps.items()
        }
    )
