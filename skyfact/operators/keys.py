"""Gapless surrogate keys: 1..N in a given order, on a cluster.

An unpartitioned ``row_number()`` would move every row into one task, and
``monotonically_increasing_id()`` leaves gaps. Instead a distributed sort cuts
the rows into ordered slices of about equal size, whatever their key values,
and each row is shifted by the number of rows in all earlier slices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfact.session import checkpoint_dir

# Most rows of one group that are numbered in one task.
ROWS_PER_TASK = 1 << 20

# Most keys that a task holds to tell the rows with a repeated key from the rest.
KEYS_PER_TASK = 1 << 22

# ``monotonically_increasing_id`` holds the partition above this bit and the
# row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, name: str, order_cols: list[str]) -> DataFrame:
    """Add ``name`` = 1..N without gaps in ascending ``order_cols`` (NULLs
    first), which must identify rows uniquely.

    The sorted rows are written to the checkpoint folder, so their places stay
    the same when a task runs again. The table of slice sizes has one row per
    partition of the sort, which bounds its one-task window and broadcast.
    """
    checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        .withColumn("__at", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("__slice", F.shiftright("__at", _PLACE_BITS))
    )
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__slice")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    )
    place = F.col("__at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), "__slice")
        .withColumn(name, F.col("__before") + place + 1)
        .drop("__slice", "__at", "__before")
    )


def number_members(
    df: DataFrame,
    member_cols: list[str],
    name: str,
    order_col: str = "row_idx",
) -> DataFrame:
    """Distinct ``member_cols`` tuples numbered 1..N by first appearance.

    NULLs compare equal, text exactly. The first appearance of a tuple is
    its smallest ``order_col``; the result has the member columns, ``name``
    and ``first_seen``.
    """
    members = df.groupBy(*member_cols).agg(F.min(order_col).alias("first_seen"))
    return number_rows(members, name, ["first_seen"])


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def split_repeated(df: DataFrame, key_cols: list[str], most_keys: int = KEYS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their key, and all other rows. NULLs are equal,
    and so are NaNs.

    Only a hash of each key is shuffled. The hashes that occur more than once go
    to every task, so rows that are alone stay where they are, whole. Different
    keys with the same hash are among the other rows, which a caller still has to
    group by key. With more than ``most_keys`` repeated hashes, all rows are.
    """
    checkpoint_dir(df.sparkSession)
    key = F.xxhash64(*[F.col(f"`{c}`") for c in key_cols])
    hashes = df.select(key.alias("__key")).groupBy("__key").agg(F.count(F.lit(1)).alias("__n"))
    repeated = hashes.where("__n > 1").select("__key").checkpoint()
    if repeated.count() > most_keys:
        return df.limit(0), df
    keyed, repeated = df.withColumn("__key", key), F.broadcast(repeated)
    return tuple(keyed.join(repeated, "__key", how).select(*[F.col(f"`{c}`") for c in df.columns]) for how in ("left_anti", "left_semi"))


def number_within_groups(
    df: DataFrame,
    name: str,
    group_cols: list[str],
    order_cols: list[str],
    hot_rows: int = ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Add ``name`` = 1..n within each group in ascending ``order_cols``
    (which must be unique within a group). NULL group values form groups.

    Groups are first counted (a map-side combined aggregate). Groups of at
    most ``hot_rows`` rows are numbered with one window per group. Larger
    groups are range-partitioned on (group, order) into balanced slices,
    the slice of every row is fixed by a reliable checkpoint, rows are
    numbered within (slice, group) and shifted by the group's rows in
    earlier slices. So no task ever holds more than about ``hot_rows`` rows
    of one group, however large the group is.

    Returns (ordinary rows, rows of oversized groups), both numbered, so a
    caller can use window functions on the first and joins on the second.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__gn"))
    hot = sizes.where(F.col("__gn") > hot_rows).select(*group_cols)
    hot_count = hot.count()
    plain = Window.partitionBy(*group_cols).orderBy(*order)
    if hot_count == 0:
        return df.withColumn(name, F.row_number().over(plain).cast("long")), df.limit(0).withColumn(
            name, F.lit(None).cast("long")
        )
    checkpoint_dir(spark)
    hot = hot.checkpoint(eager=True)
    ordinary = df.join(hot, _null_safe(df, hot, group_cols), "left_anti")
    big = df.join(hot, _null_safe(df, hot, group_cols), "left_semi")
    big_rows = big.count()
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), math.ceil(big_rows / hot_rows))
    sliced = (
        big.repartitionByRange(slices, *[F.col(c).asc_nulls_first() for c in group_cols], *order)
        .withColumn("__slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("__slice", *group_cols).orderBy(*order)
    counted = sliced.groupBy(*group_cols, "__slice").agg(F.count(F.lit(1)).alias("__sn"))
    earlier = Window.partitionBy(*group_cols).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(
        *group_cols, "__slice", F.coalesce(F.sum("__sn").over(earlier), F.lit(0)).alias("__off")
    )
    numbered = sliced.withColumn("__rn", F.row_number().over(within))
    # One row per (oversized group, slice): about twice the number of slices.
    # Spark broadcasts it when its measured size allows, else joins by hash.
    joined = numbered.join(offsets, _null_safe(numbered, offsets, group_cols + ["__slice"]))
    big_out = joined.select(
        *[numbered[c] for c in df.columns], (F.col("__off") + F.col("__rn")).cast("long").alias(name)
    )
    return ordinary.withColumn(name, F.row_number().over(plain).cast("long")), big_out
