"""Item-to-item similarity: compute four scores for every pair of co-rated items.

``item_similarities`` accepts any ratings. The other functions are its steps and take *entries*:
a materialized table with one row per user and item, holding either a single ``rating`` or the
sums of several from ``aggregate_repeated_ratings``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    grouping,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import IntegralType

from corate.config import DEFAULT, IMPLICIT, SimilarityConfig
from corate.functions import measures
from corate.operators import moments, skew
from corate.operators.moments import aggregate_repeated_ratings
from corate.operators.pairing import (
    MAX_USERS_PER_STRIPED_ITEM,
    Between,
    Terms,
    as_second,
    attach_to_both,
    is_weighted,
    one_per_user,
    pair_rows,
    pair_sums,
    prefixes,
    product_of,
    sum_terms,
    swap_where,
)
from corate.operators.skew import JoinLoad, lookup_join
from corate.sources.ratings import as_ratings
from corate.storage.scratch import materialize, materialize_with_metrics

# Larger catalogs are rarely broadcast. The join then shuffles, so it is materialized to run once.
LARGE_CATALOG = 250_000


def rater_counts(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each item's ratings, including repeats, as ``num_raters``, plus any ``extra_aggs``."""
    count = F.sum("weight") if is_weighted(ratings) else F.count("*")
    return ratings.groupBy("item").agg(count.alias("num_raters"), *extra_aggs)


def compute_item_stats(entries: DataFrame) -> DataFrame:
    """Compute ``rater_counts`` with ``scale`` and ``pivot`` for ``compute_entry_similarities``."""
    return rater_counts(entries, *moments.scale_and_pivot_aggregates(entries))


def filter_popularity_band(counts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the rows whose ``num_raters`` is within the configured popularity band."""
    return counts.filter(config.in_band(col("num_raters")))


def with_rater_counts(
    ratings: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Add ``num_raters`` to each rating. With a config, keep only the items within its band."""
    counts = rater_counts(ratings)
    return lookup_join(
        ratings,
        counts if config is None else filter_popularity_band(counts, config),
        "item",
    )


def build_co_rating_pairs(
    ratings: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return every pair of ratings by the same user, with the rater counts of both items.

    No job needs this table, since ``compute_pair_statistics`` gets its sums without building it.
    """
    counted_df = with_rater_counts(ratings, config)
    indexed_df = materialize(
        counted_df.withColumn("row_id", monotonically_increasing_id())
    )
    output_cols = ("item", "rating", "num_raters", "item2", "rating2", "num_raters2")
    return pair_rows(indexed_df).select(*output_cols)


@dataclass(frozen=True)
class EncodedItems:
    """The items included in a run, with their integer codes.

    Attributes:
        table: Materialized item counts with a ``code``: a surrogate key that replaces the item,
            such as a long title, during pairing. The item with the smaller code comes first.
        count: The number of items.
        most_raters: The maximum ``num_raters`` of any item.
        load: An upper bound on the self-join size, if it is known that no user is a hot key.
        left_out: A materialized table of all items that cannot be paired, if they are the
            minority and every code equals its item.
    """

    table: DataFrame
    count: int
    most_raters: int
    load: JoinLoad | None = None
    left_out: DataFrame | None = None


def filter_and_encode_items(
    counts: DataFrame, config: SimilarityConfig, preserve_order: bool = True
) -> EncodedItems:
    """Filter ``rater_counts`` to the popularity band, assign codes and materialize the result.

    Args:
        preserve_order: Make codes sort in item order. Requires a sort unless items are integers.
    """
    in_band_df = filter_popularity_band(counts, config)
    if isinstance(in_band_df.schema["item"].dataType, IntegralType):
        encoded_df = in_band_df.withColumn("code", col("item"))
    else:
        ordered_df = in_band_df.orderBy("item") if preserve_order else in_band_df
        encoded_df = ordered_df.withColumn("code", monotonically_increasing_id())
    table, metrics = materialize_with_metrics(
        encoded_df, count=F.count("*"), most=F.max("num_raters")
    )
    return EncodedItems(table, metrics["count"], metrics["most"] or 0)


def prepare_scoring_items(entries: DataFrame, config: SimilarityConfig) -> EncodedItems:
    """Prepare items for ``compute_entry_similarities``, measuring user skew in the same pass."""
    num_raters = F.sum("weight") if is_weighted(entries) else F.count("*")
    stats_df = entries.groupingSets([["item"], ["user_id"]], "item", "user_id").agg(
        num_raters.alias("num_raters"),
        *moments.scale_and_pivot_aggregates(entries),
        when(grouping("item") == 1, F.count("*")).alias("basket"),
    )
    user_metrics = Observation()
    observed_df = stats_df.observe(
        user_metrics, expr("max(basket) most"), expr("sum(pow(basket, 2)) pairs")
    )
    items = filter_and_encode_items(
        observed_df.filter("basket IS NULL").drop("user_id", "basket"), config, False
    )
    if (user_metrics.get["most"] or 0) > skew.TILE_ROWS:
        return items
    return replace(items, load=JoinLoad(user_metrics.get["pairs"] or 0.0))


def _narrowest_integer_type(low: int, high: int) -> str:
    """Return the name of the smallest integer type that holds the given range."""
    limits = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}
    return next(
        name for name, limit in limits.items() if -limit <= low and high < limit
    )


def _prepare_audience_items(
    audiences: DataFrame, config: SimilarityConfig
) -> EncodedItems:
    """Prepare items for ``compute_audience_similarities``, whose stripes contain only codes.

    Integer items are cast to the narrowest type for their range, so encoding needs no join.
    """
    counts = rater_counts(audiences)
    if is_weighted(audiences) or not isinstance(
        counts.schema["item"].dataType, IntegralType
    ):
        return filter_and_encode_items(counts, config)
    num_raters = col("num_raters")
    is_pairable = config.in_band(num_raters) & (num_raters >= config.min_intersection)
    counts, metrics = materialize_with_metrics(
        counts,
        low=F.min("item"),
        high=F.max("item"),
        keeps_most=count_if(is_pairable) > count_if(~is_pairable),
    )
    items = filter_and_encode_items(counts, config)
    code = col("code").cast(
        _narrowest_integer_type(metrics["low"] or 0, metrics["high"] or 0)
    )
    excluded_df = counts.filter(~is_pairable).select("item")
    left_out = materialize(excluded_df) if metrics["keeps_most"] else None
    return replace(items, table=items.table.withColumn("code", code), left_out=left_out)


def _encode_entries(
    entries: DataFrame,
    items: DataFrame,
    values: Mapping[str, Column],
    between: Between | None,
    left_out: DataFrame | None = None,
) -> DataFrame:
    """Filter entries to ``items`` and select item codes, ``values`` and the ``between`` flags.

    Args:
        left_out: The excluded items, as in ``EncodedItems``, to anti-join instead when only the
            codes are needed. A smaller table is more likely to be broadcast, avoiding a shuffle.
    """
    if left_out is not None:
        code = col("item").cast(items.schema["code"].dataType)
        return lookup_join(entries, left_out, "item", "anti").select(
            "user_id", code.alias("item")
        )
    columns = {
        "item": col("code"),
        **values,
        **({} if between is None else between._asdict()),
    }
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return lookup_join(entries, items, "item").select("user_id", *aliased_cols)


def _is_hot_item() -> Column:
    """Check whether an item has too many users for all its pairs to be summed in one task."""
    return col("num_raters") > MAX_USERS_PER_STRIPED_ITEM


def _try_list_pair_sums(
    entries: DataFrame,
    config: SimilarityConfig,
    terms: Terms | None,
    values: Mapping[str, Column],
    items: EncodedItems,
) -> DataFrame | None:
    """Sum all pairs except those of two hot items, or return None if user lists are unsuitable.

    Pairs of list-eligible items are computed by comparing their user lists. The remaining pairs
    are shuffled as stripes.
    """
    min_size = max(config.min_intersection, config.min_common_users, 1)
    load = items.load
    if (
        is_weighted(entries)
        or not load
        or not prefixes.should_use_lists(items.table, load, min_size)
    ):
        return None
    pairable_df = items.table.filter(col("num_raters") >= min_size)
    stripe_filter = Between(~_is_hot_item(), ~prefixes.is_list_eligible())
    sized_df = prefixes.with_basket_sizes(
        _encode_entries(entries, pairable_df, values, stripe_filter)
    )
    if sized_df is None:
        return None
    encoded_df = sized_df.drop("basket_size")
    sides = Between(col("is_left"), col("is_right"))
    stripe_sums = pair_sums(
        encoded_df, terms, min_size, between=sides, gather_by_item=True
    )
    list_sums = prefixes.compute_list_pair_sums(
        sized_df.filter(~sides.is_right), terms or {}, min_size, load
    )
    return stripe_sums.union(list_sums)


def compute_item_pair_sums(
    entries: DataFrame,
    config: SimilarityConfig,
    terms: Terms | None = None,
    values: Mapping[str, Column] | None = None,
    *,
    items: EncodedItems | None = None,
    between: Between | None = None,
    with_counts: bool = True,
    try_lists: bool = False,
) -> DataFrame:
    """Compute ``pair_sums`` within the configured thresholds, with both items' rater counts.

    Items outside the popularity band are dropped before pairing. To avoid skew, the pairs of a
    hot item are partitioned by their other item, unless that item is also hot.

    Args:
        values: Inputs to the terms, as expressions over the entry and item columns. No other
            columns are shuffled with the pairs.
        items: The items to pair. Pass these if the entries are a subset of all ratings, or if
            the counts have extra columns to add to each pair.
        between: Restrict which pairs are generated, using conditions on the item columns.
        with_counts: Join the columns of both items, which can cost two shuffles of all pairs.
        try_lists: Use ``pairing.prefixes`` for items with few users if that is estimated to be
            cheaper. The result is the same.
    """
    items = items or filter_and_encode_items(rater_counts(entries), config)
    pairable_df = items.table
    value_cols = dict(values or {})
    if is_weighted(entries):
        value_cols["weight"] = col("weight")
    else:
        pairable_df = pairable_df.filter(col("num_raters") >= config.min_intersection)
    has_hot_items = items.most_raters > MAX_USERS_PER_STRIPED_ITEM
    left_out = (
        None if has_hot_items or value_cols or between is not None else items.left_out
    )
    is_large = items.count > LARGE_CATALOG
    if is_large and left_out is not None:
        is_large = left_out.count() > LARGE_CATALOG

    def compute_sums(
        items_df: DataFrame, pair_filter: Between | None, gather_by_item: bool
    ) -> DataFrame:
        encoded_df = _encode_entries(
            entries, items_df, value_cols, pair_filter, left_out
        )
        return pair_sums(
            materialize(encoded_df) if is_large and not items.load else encoded_df,
            terms,
            config.min_intersection,
            min_users=config.min_common_users,
            between=(
                None
                if pair_filter is None
                else Between(col("is_left"), col("is_right"))
            ),
            gather_by_item=gather_by_item,
            load=items.load,
        )

    if between is None:
        sums = (
            _try_list_pair_sums(entries, config, terms, value_cols, items)
            if try_lists
            else None
        )
        if sums is None:
            non_hot_filter = (
                Between.involving(~_is_hot_item()) if has_hot_items else None
            )
            sums = compute_sums(pairable_df, non_hot_filter, gather_by_item=True)
        if has_hot_items:
            sums = sums.union(
                compute_sums(
                    pairable_df.filter(_is_hot_item()), None, gather_by_item=False
                )
            )
    else:
        sums = compute_sums(pairable_df, between, gather_by_item=not has_hot_items)
    if not with_counts:
        if isinstance(entries.schema["item"].dataType, IntegralType):
            return sums
        pairable_df = pairable_df.select("item", "code")
    joined_df = attach_to_both(
        sums, pairable_df.withColumnsRenamed({"item": "name", "code": "item"})
    )
    return joined_df.withColumns({"item": col("name"), "item2": col("name2")}).drop(
        "name", "name2"
    )


def compute_pair_statistics(
    entries: DataFrame,
    config: SimilarityConfig = DEFAULT,
    *,
    items: EncodedItems | None = None,
    between: Between | None = None,
) -> DataFrame:
    """Compute each pair's size, five rating sums and rater counts. See ``compute_item_pair_sums``."""
    terms = moments.get_sum_terms(entries)
    values = moments.raw_value_columns(entries)
    sums = compute_item_pair_sums(
        entries, config, terms, values, items=items, between=between
    )
    return sums.select("item", "item2", "size", *terms, "num_raters", "num_raters2")


def build_similarity_scores(
    pairs: DataFrame, correlation: Column, cosine: Column, config: SimilarityConfig
) -> DataFrame:
    """Build the nine similarity columns from pairs that have a size and both rater counts.

    Correlation and cosine use only the users who rated both items. Jaccard compares those users
    with all raters and ignores the rating values.
    """
    size, num_raters, num_raters2 = map(col, ("size", "num_raters", "num_raters2"))
    scored_df = pairs.select(
        "item",
        "item2",
        correlation.alias("correlation"),
        lit(None).alias("regularized_correlation"),
        cosine.alias("cosine_similarity"),
        measures.jaccard(size, num_raters, num_raters2).alias("jaccard_similarity"),
        size,
        num_raters,
        num_raters2,
    )
    return regularize(scored_df, config.prior_count, config.prior_correlation)


def score_pairs(statistics: DataFrame, config: SimilarityConfig = DEFAULT) -> DataFrame:
    """Compute the four scores from the stored output of ``compute_pair_statistics``.

    Raw sums are precise enough for star ratings. ``compute_entry_similarities`` handles any scale.
    """
    size, (xy, x, y, xx, yy) = col("size"), map(col, moments.RATING_TERMS)
    has_variance = measures.has_nonzero_variance(
        size, x, xx
    ) & measures.has_nonzero_variance(size, y, yy)
    correlation = when(has_variance, measures.pearson(size, xy, x, y, xx, yy))
    return build_similarity_scores(
        statistics, correlation, measures.cosine(xy, xx, yy), config
    )


def regularize(
    similarities: DataFrame, prior_count: float, prior_correlation: float
) -> DataFrame:
    """Set ``regularized_correlation`` for the given prior, without rereading the ratings."""
    regularized = measures.shrink_toward_prior(
        col("correlation"), col("size"), prior_count, prior_correlation
    )
    return similarities.withColumn("regularized_correlation", regularized)


def compute_entry_similarities(
    entries: DataFrame,
    config: SimilarityConfig = DEFAULT,
    *,
    items: EncodedItems | None = None,
    between: Between | None = None,
    correlation_only: bool = False,
    try_lists: bool = False,
) -> DataFrame:
    """Compute the four scores from materialized entries.

    See ``compute_item_pair_sums`` for the shared arguments. If given, ``items`` must come from
    ``prepare_scoring_items`` or be encoded from the output of ``compute_item_stats``.

    Args:
        correlation_only: Return only the size and both correlations, which need no rater counts.
    """
    items = items or prepare_scoring_items(entries, config)
    terms = {**moments.get_sum_terms(entries), **moments.RANGE_TERMS}
    sums = compute_item_pair_sums(
        entries,
        config,
        terms,
        moments.shifted_value_columns(entries),
        items=items,
        between=between,
        with_counts=not correlation_only,
        try_lists=try_lists,
    )
    if correlation_only:
        correlation_df = sums.select(
            "item", "item2", "size", moments.correlation().alias("correlation")
        )
        regularized_df = regularize(
            correlation_df, config.prior_count, config.prior_correlation
        )
        return swap_where(regularized_df, "item > item2", ["item"])
    scored_df = build_similarity_scores(sums, *moments.correlation_and_cosine(), config)
    return swap_where(scored_df, "item > item2", ["item", "num_raters"])


def item_similarities(
    ratings: DataFrame, config: SimilarityConfig = DEFAULT
) -> DataFrame:
    """Score every pair of items that the same users have rated.

    Ratings are not deduplicated: a user with p ratings of one item and q of another adds p * q to
    the size of that pair, which can push Jaccard outside 0 to 1. Apply ``aggregate_ratings`` or
    ``get_latest_ratings`` first to avoid this.

    Args:
        ratings: ``user_id``, ``item`` and ``rating``, as returned by ``as_ratings``. A row with
            a missing key or without a finite rating fails the job.

    Returns:
        ``item`` < ``item2``, ``correlation``, ``regularized_correlation``, ``cosine_similarity``,
        ``jaccard_similarity``, ``size``, ``num_raters`` and ``num_raters2``. A score that is
        undefined, such as the correlation with a constant vector, is null.
    """
    entries = aggregate_repeated_ratings(as_ratings(ratings, native_ids=True))
    return compute_entry_similarities(materialize(entries), config)


def compute_similarities_for_item(
    ratings: DataFrame,
    item: object,
    config: SimilarityConfig = DEFAULT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``item_similarities`` rows that involve one item, with that item first in each.

    Only ratings by that item's raters are shuffled, and each of them produces a single pair.

    Args:
        counts: The output of ``compute_item_stats``, if already computed.
    """
    in_band_df = filter_popularity_band(
        materialize(compute_item_stats(ratings)) if counts is None else counts, config
    )

    def build_shifted_entries(df: DataFrame) -> DataFrame:
        entries = aggregate_repeated_ratings(df)
        values = (
            value.alias(name)
            for name, value in moments.shifted_value_columns(entries).items()
        )
        return lookup_join(entries, in_band_df, "item").select(
            "user_id", "item", *values
        )

    is_target = col("item") == lit(item)
    target_df = materialize(build_shifted_entries(ratings.filter(is_target)))
    co_rated_df = build_shifted_entries(
        lookup_join(ratings.filter(~is_target), target_df, "user_id", "left_semi")
    )
    pairs_df = lookup_join(as_second(co_rated_df, "user_id"), target_df, "user_id")
    count_terms = {"users": one_per_user, "size": product_of("weight")}
    sums = (
        sum_terms(
            pairs_df, {**count_terms, **moments.AGGREGATED_TERMS, **moments.RANGE_TERMS}
        )
        .filter(col("size") >= config.min_intersection)
        .filter(col("users") >= config.min_common_users)
    )
    return build_similarity_scores(
        attach_to_both(sums, in_band_df), *moments.correlation_and_cosine(), config
    )


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add ``jaccard_similarity`` to pairs that have a size and both rater counts."""
    jaccard = measures.jaccard(col("size"), col("num_raters"), col("num_raters2"))
    return pairs.withColumn("jaccard_similarity", jaccard)


def compute_audience_similarities(
    audiences: DataFrame,
    config: SimilarityConfig = IMPLICIT,
    *,
    items: EncodedItems | None = None,
    between: Between | None = None,
) -> DataFrame:
    """Compute only Jaccard, for entries without ratings. See ``compute_item_pair_sums``."""
    items = items or _prepare_audience_items(audiences, config)
    pairs = compute_item_pair_sums(audiences, config, items=items, between=between)
    return with_jaccard(
        pairs.select("item", "item2", "size", "num_raters", "num_raters2")
    )
