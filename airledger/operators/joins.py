"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.bloom import build_filter, probe_filter
from airledger.operators.skew import (
    NUM_SPLITS_COLUMN,
    can_broadcast,
    hot_keys,
    join_hot_keys,
    get_min_hot_key_rows,
)
from airledger.scratch import materialize

_SALT = "_salt"
_BLOOM_MATCH = "_passes"
# A screen has at most this many rows of 256 bits, however many keys it stands for.
_SCREEN_BLOCKS = 2**19


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """``rows.join(lookup, on, how)`` for a left, inner, semi or anti join with skewed ``rows``.

    Spark broadcasts a lookup within the session's threshold. Beyond it both sides are shuffled,
    with the hot keys of ``rows`` salted.

    Args:
        keyed_like: a cheaper frame with the same keys as ``rows``, in which to find the hot ones.
    """
    keys = [on] if isinstance(on, str) else list(on)
    counted = rows if keyed_like is None else keyed_like
    hot = None if can_broadcast(lookup) else hot_keys(counted, keys)
    return salted_join(rows, lookup, keys, how, hot)


def join_lookups(
    rows: DataFrame,
    *lookups: DataFrame,
    where: Column | None = None,
    many_miss: bool = False,
) -> DataFrame:
    """Left-join several lookups, each on its first column, which is named as in ``rows``.

    Args:
        where: look up only the rows that meet this condition; the others match nothing.
        many_miss: if just one lookup is too large to broadcast, read the rows a second time to
            keep those that it surely lacks out of the shuffle. It changes no result.
    """
    small, large = split_by_broadcast_size(lookups)
    if large:
        rows = _join_where(rows, large, where, partial(_join_large_lookups, many_miss))
    return _join_where(rows, small, where, _join_small_lookups) if small else rows


def split_by_broadcast_size(
    lookups: Sequence[DataFrame],
) -> tuple[list[DataFrame], list[DataFrame]]:
    """The lookups that can be broadcast, and the others."""
    small, large = [], []
    for lookup in lookups:
        (small if can_broadcast(lookup) else large).append(lookup)
    return small, large


def join_lookups_with_counts(
    rows: DataFrame, lookup: DataFrame, counts: DataFrame, where: Column
) -> DataFrame:
    """``join_lookups`` in one pass over the rows, given at least their ``count`` per key.

    If those keys are few, a large lookup is cut down to them, which spares the rows their shuffle.
    """
    name = lookup.columns[0]
    if can_broadcast(counts.select(name)) and not can_broadcast(lookup):
        lookup = materialize_for_size_stats(lookup.join(counts, name, "left_semi"))
    # Any of the rows may fail the condition, and so end up under the null key. The keys that are
    # too small to be hot are counted there too, so that they need no shuffle of their own.
    if_large = F.when(
        F.col("count") > get_min_hot_key_rows(rows.sparkSession), F.col(name)
    )
    weights = counts.select(
        F.explode(F.array(if_large, F.lit(None))).alias(name), "count"
    )

    def join(masked: DataFrame, renamed: Sequence[DataFrame]) -> DataFrame:
        [other] = renamed
        key = other.columns[0]
        if can_broadcast(other):
            return _join_small_lookups(masked, renamed)
        hot = hot_keys(
            weights.toDF(key, "count"), [key], weight=F.col("count"), counted=rows
        )
        return salted_join(masked, other, [key], "left", hot)

    return _join_where(rows, [lookup], where, join)


def _join_where(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    where: Column | None,
    join: Callable[[DataFrame, Sequence[DataFrame]], DataFrame],
) -> DataFrame:
    """Apply ``join`` on copies of the keys that are null where the condition is not met."""
    if where is None:
        return join(rows, lookups)
    keys = [lookup.columns[0] for lookup in lookups]
    masked = {f"_{key}": F.when(where, F.col(key)) for key in keys}
    renamed = [
        lookup.withColumnRenamed(key, f"_{key}") for key, lookup in zip(keys, lookups)
    ]
    return join(rows.withColumns(masked), renamed).drop(*masked)


def _join_small_lookups(rows: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    for lookup in lookups:
        rows = rows.join(lookup, lookup.columns[0], "left")
    return rows


def _join_large_lookups(
    many_miss: bool, rows: DataFrame, lookups: Sequence[DataFrame]
) -> DataFrame:
    if len(lookups) > 1:
        return _join_by_distinct_keys(
            rows, {lookup.columns[0]: lookup for lookup in lookups}
        )
    [lookup] = lookups
    key = lookup.columns[0]
    if not many_miss:
        return lookup_join(rows, lookup, key)
    probed = probe_filter(
        rows,
        key,
        _build_broadcast_filter(_align_key_types(rows, lookup, [key]), key),
        _BLOOM_MATCH,
    )
    joined = lookup_join(probed.filter(_BLOOM_MATCH).drop(_BLOOM_MATCH), lookup, key)
    return joined.unionByName(
        probed.filter(~F.col(_BLOOM_MATCH)).drop(_BLOOM_MATCH), allowMissingColumns=True
    )


def _build_broadcast_filter(keys: DataFrame, key: str) -> DataFrame:
    """A Bloom filter of the keys that is small enough to send to every executor."""
    return F.broadcast(materialize(build_filter(keys, key, _SCREEN_BLOCKS), "screen"))


def _align_key_types(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """``other`` with the key types of ``rows``, as equal keys only hash alike in the same type."""
    return other.withColumns(
        {key: F.col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )


def _join_by_distinct_keys(
    rows: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the distinct combinations of the keys, which are few and narrow.

    The full rows are then shuffled at most once, rather than once per lookup. For a small batch of
    rows the lookups are also cut down to its keys before they are shuffled.
    """
    wanted = materialize(rows.select(*lookups).distinct(), "keys")
    few_wanted = can_broadcast(wanted)
    hot = hot_keys(wanted, *([key] for key in lookups))
    resolved = wanted
    for key, lookup in lookups.items():
        needed = lookup.join(wanted, key, "left_semi") if few_wanted else lookup
        resolved = salted_join(
            resolved, needed, [key], "left", hot, spread_by=F.hash(*lookups)
        )
    # As a struct, a combination matches even where some of its keys are null.
    keyed, found = (
        side.withColumn("_keys", F.struct(*lookups)) for side in (rows, resolved)
    )
    return lookup_join(
        keyed, materialize_for_size_stats(found.drop(*lookups)), "_keys"
    ).drop("_keys")


def shuffle_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner join that always shuffles, as Spark's size estimates overlook an ``explode``."""
    return salted_join(rows, other.hint("merge"), keys, "inner", hot_keys(rows, keys))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame | None,
    spread_by: Column | None = None,
) -> DataFrame:
    """Join with the ``rows`` of each hot key spread over several tasks, and its matches copied.

    Args:
        spread_by: a number that varies among the rows of a key. The default is their partition,
            which separates even identical rows and, unlike a random number, is the same when a
            lost task is run again.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"Copied rows would change the result of a {how} join")
    if hot is None:
        return rows.join(other, list(keys), how)

    pieces = F.coalesce(NUM_SPLITS_COLUMN, F.lit(1)).cast("int")
    salt = F.pmod(F.spark_partition_id() if spread_by is None else spread_by, pieces)
    spread = join_hot_keys(rows, keys, hot, "left").withColumn(_SALT, salt)
    copied = join_hot_keys(
        _align_key_types(rows, other, keys), keys, hot, "left"
    ).withColumn(_SALT, F.explode(F.sequence(F.lit(0), pieces - 1)))
    salted = spread.drop(NUM_SPLITS_COLUMN).join(
        copied.drop(NUM_SPLITS_COLUMN).hint("merge"), [*keys, _SALT], how
    )
    return salted.drop(_SALT)


def flag_new_keys(
    rows: DataFrame,
    known: DataFrame,
    key: str,
    flag: str,
    counts: DataFrame | None = None,
    new_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag``, which is true unless the row's ``key`` occurs in ``known``. Null never does.

    An incremental load finds few new keys in a long history. So where the known keys are too many
    to broadcast, the two sides are first compared on keys alone. The full rows then only meet the
    new keys. If those are many too, a Bloom filter stands in for them, and the rows meet the few
    known keys that it mistakes for new. They are not shuffled unless even those are many.

    Args:
        counts: the ``count`` of rows per key, if it is at hand. That spares a pass over the rows.
        new_keys: the keys of the rows that ``known`` lacks, once each, if they are at hand. That
            spares the comparison.
    """
    known_keys = known.select(key).distinct()
    marked = F.lit(True).alias(flag)
    if can_broadcast(known_keys):
        matched = rows.join(known_keys.select(key, marked), key, "left")
        return matched.withColumn(flag, F.isnull(flag))
    if counts is None:
        counts = materialize(rows.groupBy(key).count(), "key-counts")
    if new_keys is None:
        new_keys = materialize(
            counts.select(key).join(known_keys, key, "left_anti"), "new-keys"
        )
    if can_broadcast(new_keys):
        matched = rows.join(F.broadcast(new_keys.select(key, marked)), key, "left")
        return matched.withColumn(flag, F.isnotnull(flag) | F.isnull(key))

    screen = _build_broadcast_filter(_align_key_types(rows, new_keys, [key]), key)
    probed = probe_filter(
        _align_key_types(rows, known.select(key), [key]), key, screen, _BLOOM_MATCH
    )
    mistaken = materialize(
        probed.filter(_BLOOM_MATCH).select(key, marked).distinct(), "mistaken-keys"
    )
    hot = (
        None
        if can_broadcast(mistaken)
        else hot_keys(counts, [key], weight=F.col("count"))
    )
    matched = salted_join(
        probe_filter(rows, key, screen, _BLOOM_MATCH), mistaken, [key], "left", hot
    )
    return matched.withColumn(
        flag, F.col(_BLOOM_MATCH) & F.isnull(flag) | F.isnull(key)
    ).drop(_BLOOM_MATCH)


def materialize_for_size_stats(summary: DataFrame) -> DataFrame:
    """A summary of a large table, written down so that its real size decides how it is joined.

    Spark takes it to be at least as large as its input, and would shuffle the other side for it.
    """
    return summary if can_broadcast(summary) else materialize(summary, "summary")
