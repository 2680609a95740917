"""Joins that stay balanced at scale.

``broadcast_if_small`` broadcasts a side only after proving its size with a
bounded count, and falls back to a shuffle join otherwise.

``salted_join`` is an equi-join that splits hot keys. A key holding a large
share of both sides makes one task produce n x m rows in a plain shuffle join.
Here each hot key's larger side is spread over several salt buckets by a hash of
the whole row (deterministic, so a lost task recomputes the same split) and its
smaller side is copied into every bucket, so the n x m pairs are produced by
many tasks. Keys that are not hot join as usual, and without any hot key the
join is a plain one. Results are exactly those of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import materialize

# Default bound on the rows of a side that may be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; every task sends only its count."""
    return df.count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    *,
    pairs_per_task: int = 5_000_000,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys`` with hot keys split.

    A key is hot when it would produce at least ``pairs_per_task`` pairs or holds
    at least ``hot_rows`` rows on one side. Each hot key gets
    ``ceil(pairs / pairs_per_task)`` buckets (at most its larger side's row
    count), so a task's share stays the same however many pairs a key makes and
    however many keys are hot.

    The result has the keys once, then the other columns of ``left``, then those
    of ``right``; the two sides must not share other column names.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    clash = set(map(str.lower, left_cols)) & set(map(str.lower, right_cols))
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")

    # Rows per key on both sides from one partial-aggregated count over the union of the two sides,
    # grouped by a 64-bit hash of the key: a number groups far faster than strings, and a collision
    # only merges two keys' counts, which can salt a key that did not need it but never changes a row.
    def key_hash(side: DataFrame):
        return F.xxhash64(*[side[k] for k in keys])

    sides = left.select(key_hash(left).alias("_h"), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(key_hash(right).alias("_h"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = sides.groupBy("_h").agg(F.sum("_l").alias("_n_left"), F.sum("_r").alias("_n_right"))
    pairs = F.col("_n_left") * F.col("_n_right")
    larger = F.greatest("_n_left", "_n_right")
    hot = materialize(
        counts.where((F.col("_n_left") > 0) & (F.col("_n_right") > 0))
        .where((pairs >= pairs_per_task) | (larger >= hot_rows))
        .select(
            F.col("_h").alias("_hot_h"),
            F.least(F.ceil(pairs / F.lit(pairs_per_task)), larger).cast("int").alias("_salts"),
            (F.col("_n_left") >= F.col("_n_right")).alias("_split_left"),
        ),
        "hot-keys",
    )
    # The table of hot keys is written once, so Spark knows its size: it broadcasts a small one and
    # shuffles a large one, whose skewed partitions adaptive execution splits. Without a hot key the
    # join is a plain shuffle join.
    if hot.isEmpty():
        return left.join(right, keys, "inner").select(*keys, *left_cols, *right_cols)

    def salted(side: DataFrame, cols: list[str], split_here: bool) -> DataFrame:
        split = F.col("_split_left") if split_here else ~F.col("_split_left")
        bucket = F.pmod(F.xxhash64(*[side[c] for c in [*keys, *cols]]), F.col("_salts")).cast("int")
        salts = (
            F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
            .when(split, F.array(bucket))
            .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        return side.join(hot, key_hash(side) == hot["_hot_h"], "left").select(
            *[side[c] for c in [*keys, *cols]], F.explode(salts).alias("_salt")
        )

    joined = salted(left, left_cols, True).join(salted(right, right_cols, False), [*keys, "_salt"], "inner")
    return joined.select(*keys, *left_cols, *right_cols)


def join_fanout(left: DataFrame, right: DataFrame, left_key: str, right_key: str, value=None) -> DataFrame:
    """How many rows an inner equi-join makes per key value, without making them.

    Per key: n rows on the left, m on the right and n x m joined rows (not
    max(n, m)). ``value`` restricts the report to one key value. Both sides are
    counted with partial aggregation, so a hot key costs one row per task.
    """
    if value is not None:
        left = left.where(F.col(left_key) == F.lit(value))
        right = right.where(F.col(right_key) == F.lit(value))
    n = left.groupBy(F.col(left_key).alias("key")).agg(F.count(F.lit(1)).alias("left_rows"))
    m = right.groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias("right_rows"))
    return n.join(m, "key").select(
        "key", "left_rows", "right_rows", (F.col("left_rows") * F.col("right_rows")).alias("joined_rows")
    )


def _hour_bucket(ts, bucket_hours: int):
    """Hours since 1970-01-01 of a timestamp (either timestamp type), divided into buckets."""
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)
    return F.floor(hours / F.lit(bucket_hours))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    *,
    bucket_hours: int = 1,
) -> DataFrame:
    """Every ``left`` row with the ``right`` row of the same key in force at its time.

    The row in force is the one with the greatest ``right_time`` not after
    ``left_time``; it is returned as the struct column ``_asof`` holding all
    right columns (NULL when the key has no row that early). Left rows keep
    their columns; a NULL key or time never matches.

    No pairs are formed. Both sides become one event stream, partitioned by
    (key, time bucket) and ordered by time, and a running ``last`` picks the
    latest right row at each left row. A right row from an earlier bucket is
    carried in: per key, a window over the buckets that have events (at most
    one row per key and bucket, so bounded by the time span, not the data)
    finds the last right row before each bucket, and that row is placed at
    the start of the bucket. A key with a third of all rows is spread over
    its buckets instead of one task.
    """
    right_struct = F.struct(*[F.col(c) for c in right.columns])
    l_time = F.col(left_time)
    r_time = F.col(right_time)
    matchable = F.col(key).isNotNull() & l_time.isNotNull()
    # Rows that can match nothing skip the windows, so NULL keys never gather in one partition.
    unmatched = left.where(~matchable | matchable.isNull()).select(
        *left.columns, F.lit(None).cast(right_struct_type(right)).alias("_asof")
    )
    lft = left.where(matchable).select(
        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
        F.col(key).alias("_k"), l_time.alias("_t"), _hour_bucket(l_time, bucket_hours).alias("_b"),
    )
    rgt = right.where(F.col(key).isNotNull() & r_time.isNotNull()).select(
        right_struct.alias("_r"),
        F.col(key).alias("_k"), r_time.alias("_t"), _hour_bucket(r_time, bucket_hours).alias("_b"),
    )
    r_type = rgt.schema["_r"].dataType
    l_type = lft.schema["_l"].dataType

    # Last right row of each bucket, and each bucket a left row falls in; per key, the left bucket
    # takes the last right row of the buckets before it (ordering left before right in one bucket).
    last_in_bucket = rgt.groupBy("_k", "_b").agg(F.max_by("_r", "_t").alias("_r")).select(
        "_k", "_b", F.lit(1).alias("_o"), "_r"
    )
    left_buckets = lft.select("_k", "_b").distinct()
    by_bucket = Window.partitionBy("_k").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        left_buckets.select("_k", "_b", F.lit(0).alias("_o"), F.lit(None).cast(r_type).alias("_r"))
        .unionByName(last_in_bucket)
        .select("_k", "_b", "_o", F.last("_r", ignorenulls=True).over(by_bucket).alias("_r"))
        .where((F.col("_o") == 0) & F.col("_r").isNotNull())
    )

    # Events of one bucket in time order: the carried row first (no time), then right rows before
    # left rows at the same time, so a version stamped exactly at the left time is in force.
    events = (
        carried.select("_k", "_b", F.lit(None).cast(lft.schema["_t"].dataType).alias("_t"),
                       F.lit(0).alias("_o"), "_r", F.lit(None).cast(l_type).alias("_l"))
        .unionByName(rgt.select("_k", "_b", "_t", F.lit(1).alias("_o"), "_r", F.lit(None).cast(l_type).alias("_l")))
        .unionByName(lft.select("_k", "_b", "_t", F.lit(2).alias("_o"), F.lit(None).cast(r_type).alias("_r"), "_l"))
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = events.select("_o", "_l", F.last("_r", ignorenulls=True).over(in_bucket).alias("_asof")).where(
        F.col("_o") == 2
    )
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns], "_asof").unionByName(unmatched)


def right_struct_type(right: DataFrame):
    """The type of the struct of all ``right`` columns that ``asof_join`` returns."""
    return right.select(F.struct(*[F.col(c) for c in right.columns]).alias("_r")).schema["_r"].dataType
