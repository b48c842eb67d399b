"""Find strongly similar pairs without counting all pairs, and without a limit on popularity.

Each search draws candidates by hashing or sampling and then scores only those, exactly. A pair
can thus be missed, with a small probability, but a reported score is never wrong. All draws are
hashes of ids, so a rerun gives the same rows.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from corate.operators.ordering import top_k, with_position
from corate.operators.pairing import as_second, attach_to_both, pair_sums, probe_pairs
from corate.operators.ranking import symmetrize_pairs
from corate.operators.similarity import rater_counts, with_jaccard
from corate.operators.skew import lookup_join, estimate_num_tasks
from corate.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

MIN_MATCHING_BANDS = 2
# An item with more users than this is hashed by several tasks.
USERS_PER_TASK = 20_000
# One pass of the search for look-alikes puts all users in so many orders, each by so many
# MinHash values, and compares everybody with so many predecessors.
ORDERS_PER_PASS = 16
HASHES_PER_ORDER = 5
PREDECESSORS = 3
USERS_PER_WINDOW = 4096


def _hash_to_uniform(*values: Column | str) -> Column:
    """A number between 0 and 1 that is random but fixed by the values."""
    return xxhash64(*values) / 2.0**64 + 0.5


def _aggregate_per_band(
    counted: DataFrame, rows: int, bands: range, *minima: Column
) -> DataFrame:
    """Aggregate the entries, which know their ``num_raters``, for every ``item`` and ``band``."""
    # An item's users are gathered first, so its bands are nearly complete before they are shuffled.
    salt = pmod(xxhash64("user_id"), ceil(col("num_raters") / USERS_PER_TASK))
    gathered = counted.repartition(
        estimate_num_tasks(counted, rows * len(bands)), "item", salt
    )
    band = explode(sequence(lit(bands[0]), lit(bands[-1])))
    return gathered.withColumn("band", band).groupBy("item", "band").agg(*minima)


def _minhash_buckets(counted: DataFrame, rows: int, bands: int) -> DataFrame:
    """For every item and band, a hash of the band's two minima. It takes the place of the user.

    A band splits the users into two halves and takes a minimum from each. Items thus need two
    common users to agree, and a crawler that has read everything fills no bucket on its own.
    """
    draw = xxhash64("band", "user_id")
    even, odd = (F.min(when(pmod(draw, lit(2)) == half, draw)) for half in (0, 1))
    minima = _aggregate_per_band(
        counted, rows, range(bands), even.alias("even"), odd.alias("odd")
    )
    return materialize(
        minima.dropna().select("item", xxhash64("even", "odd").alias("user_id"))
    )


def jaccard_pairs(
    audiences: DataFrame, threshold: float = 0.3, min_users: int = 5, bands: int = 80
) -> DataFrame:
    """Pairs whose ``jaccard_similarity`` reaches the threshold, found by MinHash.

    Two items agree on a band with about the square of their Jaccard as the chance, and are
    candidates if they agree on two. With 80 bands that finds over 99.9% of the pairs at 0.4, over
    96% at 0.3, and bothers with 2% of those at 0.05. A lower threshold needs more bands.
    """
    large_enough = rater_counts(audiences).filter(col("num_raters") >= min_users)
    counts, totals = materialize_with_metrics(large_enough, entries=F.sum("num_raters"))
    buckets = _minhash_buckets(
        lookup_join(audiences, counts, "item"), totals["entries"] or 0, bands
    )
    candidates = pair_sums(buckets, min_size=MIN_MATCHING_BANDS, gather_by_item=True)
    common = probe_pairs(candidates.drop("size"), audiences).groupBy("item", "item2")
    scored = with_jaccard(
        attach_to_both(common.agg(F.count("*").alias("size")), counts)
    )
    return scored.filter(col("jaccard_similarity") >= threshold)


def cosine_pairs(
    ratings: DataFrame,
    threshold: float = 0.3,
    min_raters: int = 3,
    evidence: float = 15.0,
) -> DataFrame:
    """Pairs whose whole-vector ``cosine_similarity`` reaches the threshold, found by sampling.

    A rating is drawn with a chance in proportion to its part in the item's unit vector, as in
    DIMSUM (Zadeh and Carlsson, 2013). A pair at the threshold then keeps about ``evidence``
    common raters, however popular its items are. Those that show two thirds of that are
    candidates, which finds over 99% of the pairs that lie a third above the threshold.
    """
    items = rater_counts(ratings, sqrt(expr("sum(rating * rating)")).alias("norm"))
    items = items.filter((col("num_raters") >= min_raters) & (col("norm") > 0))
    units = lookup_join(ratings, items, "item").selectExpr(
        "user_id", "item", "rating / norm AS part"
    )
    units = materialize(units)
    chance = least(lit(1.0), (evidence / threshold) ** 0.5 * F.abs("part"))
    sample = units.filter(_hash_to_uniform("user_id", "item") < chance).select(
        "user_id", "item", (col("part") / chance).alias("weight")
    )
    # An item's sample grows only with the square root of its raters, so none is hot any more.
    candidates = pair_sums(
        sample, min_size=threshold * 2 / 3, gather_by_item=True
    ).drop("size")
    common = probe_pairs(candidates, units).groupBy("item", "item2")
    scored = common.agg(expr("sum(part * part2) AS cosine_similarity"))
    return scored.filter(col("cosine_similarity") >= threshold)


def _sorted_neighborhood_pairs(
    counted: DataFrame, rows: int, orders: range
) -> DataFrame:
    """The pairs of items that stand close together when all are sorted by their MinHash values.

    Neighbors in such an order agree on as many values as the data allows (an LSH forest), so the
    same number of comparisons serves rare and popular users, and any size of the input.
    """
    minima = {
        f"minimum_{n}": F.min(xxhash64("band", lit(n), "user_id"))
        for n in range(HASHES_PER_ORDER)
    }
    keyed = _aggregate_per_band(
        counted, rows, orders, *(value.alias(n) for n, value in minima.items())
    )
    placed = with_position(keyed, [*minima, xxhash64("band", "item")])
    stretch = Window.partitionBy(expr(f"position div {USERS_PER_WINDOW}"), "minimum_0")
    before = (
        lag("item", n + 1).over(stretch.orderBy("position"))
        for n in range(PREDECESSORS)
    )
    met = placed.select("item", array(*before).alias("others"))
    pairs = met.select("item", explode("others").alias("item2")).dropna()
    return pairs.selectExpr(
        "least(item, item2) item", "greatest(item, item2) item2"
    ).distinct()


def nearest_users(
    audiences: DataFrame,
    k: int = 5,
    min_items: int = 5,
    quality: float = 0.98,
    judges: int = 200,
) -> DataFrame:
    """For every user (as ``item``), about the ``k`` users (``item2``) with the highest Jaccard.

    All items count alike, however popular. The search adds passes of fixed cost per user until
    it is measured to be good enough, so its quality does not depend on the size of the input.

    Args:
        quality: The share of the best possible sum of scores to reach.
        judges: It is measured on so many users, drawn by hash, who are compared with everybody.
    """
    if not 0 <= quality < 1:
        raise ValueError("quality must be at least 0 and below 1")
    swapped = audiences.selectExpr("item AS user_id", "user_id AS item")
    active = rater_counts(swapped).filter(col("num_raters") >= min_items)
    users, totals = materialize_with_metrics(active, entries=F.sum("num_raters"))
    counted = materialize(lookup_join(swapped, users, "item"))
    entries = counted.drop("num_raters")

    def scored(common: DataFrame) -> DataFrame:
        sizes = common.groupBy("item", "item2").agg(F.count("*").alias("size"))
        return with_jaccard(attach_to_both(sizes, users))

    def best(directed: DataFrame) -> DataFrame:
        return top_k(directed, "item", [desc("jaccard_similarity"), "item2"], k)

    drawn = materialize(users.orderBy(xxhash64("item"), "item").limit(judges))

    def judged_sum(lists: DataFrame) -> float:
        own = lookup_join(lists, drawn, "item", "left_semi")
        return own.select(F.sum("jaccard_similarity")).first()[0] or 0.0

    of_judges = lookup_join(entries, drawn, "item", "left_semi")
    with_judges = lookup_join(as_second(entries, "user_id"), of_judges, "user_id")
    target = quality * judged_sum(best(scored(with_judges.filter("item != item2"))))

    def improved(lists: DataFrame | None, orders: range) -> DataFrame:
        candidates = _sorted_neighborhood_pairs(counted, totals["entries"] or 0, orders)
        found = symmetrize_pairs(scored(probe_pairs(candidates, entries)))
        return best(
            found if lists is None else found.union(lists.drop("rank")).distinct()
        )

    lists = None
    for first in count(0, ORDERS_PER_PASS):
        one_pass = partial(improved, lists, range(first, first + ORDERS_PER_PASS))
        lists = materialize_with_cleanup(audiences.sparkSession, one_pass)
        if judged_sum(lists) >= target:
            return lists
