"""Generate co-occurring item pairs, the most expensive step of every similarity job.

The input is a table of *entries*: ``user_id``, ``item`` and any value columns, with one row per
user and item. An optional ``weight`` column gives the number of rows an entry represents. In a
pair, the second item's columns have the suffix ``2``, and ``item < item2``.

A user with d items produces d(d - 1)/2 pairs. ``pair_sums`` uses three exact optimizations:

* ``stripes``: each entry is shuffled by item along with arrays of its co-occurring entries. Pairs
  are exploded, aggregated and filtered after the shuffle, so individual pairs are never shuffled.
* ``rows``: the self-join for a heavy user, such as a critic, a crawler or a relay account, is
  split into tiles that are distributed across many tasks. Each tile also produces stripes.
* ``deferral``: pairs supported by only a few heavy users cannot reach the minimum overlap and are
  never generated. These users' contributions to the remaining pairs are added afterwards.

When baskets are large but most items have few users, ``prefixes`` computes the same sums faster.
"""

from corate.operators.pairing.columns import (
    Between,
    Folded,
    Term,
    Terms,
    as_second,
    attach_to_both,
    is_weighted,
    one_per_user,
    product_of,
    swap_where,
)
from corate.operators.pairing.rows import (
    measure_users,
    pair_rows,
    probe_pairs,
    rows_of_pairs,
)
from corate.operators.pairing.sums import (
    MAX_USERS_PER_STRIPED_ITEM,
    pair_sums,
    sum_terms,
)

__all__ = [
    "MAX_USERS_PER_STRIPED_ITEM",
    "Between",
    "Folded",
    "Term",
    "Terms",
    "as_second",
    "attach_to_both",
    "is_weighted",
    "measure_users",
    "one_per_user",
    "pair_rows",
    "pair_sums",
    "probe_pairs",
    "product_of",
    "rows_of_pairs",
    "sum_terms",
    "swap_where",
]
