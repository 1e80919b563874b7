"""Ordering operators: numbering rows of very long series, running sums, seeded
shuffles, folds and hold-out splits.

A single series can hold a large share of all rows (one recording run may be a
third of the table), so nothing here opens one window over a whole series.
Long series are cut into blocks of positions; each block is numbered or summed
in its own task, and a small table of per-block totals carries the running
state from block to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.columns import md5_int, seeded_text
from lodestar.session import shared_dir

# Positions per block. A block is one task's worth of a long series; 2^20 rows of
# a few columns is a few tens of MB, comfortably inside one executor core.
DEFAULT_BLOCK = 1 << 20


# Rows that one task compares when copies are dropped: about 100 MB of keys and values.
DISTINCT_ROWS = 500_000


def distinct_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row for each ``key``, whose rows must be copies of each other.

    Rows are dealt out by key first, into partitions as many as the rows need. Where
    nearly every row is distinct, looking for copies before that only fills a task's
    memory with all the rows of its input. ``df`` is counted, so it should be stored rows.
    """
    return df.repartition(df.count() // DISTINCT_ROWS + 1, *key).dropDuplicates(key)


def number_distinct_in_order(df: DataFrame, by: list[str], order: str, block: int = DEFAULT_BLOCK,
                             offset_col: str = "offset", count_col: str | None = None) -> DataFrame:
    """Drop rows repeating (by, order) and number each series' rows from 0 in ``order``.

    ``order`` must be an integer column. Rows equal in (by, order) must be exact
    copies (any one is kept). One shuffle by (by, block) does the de-duplication
    and the numbering; the per-block counts are a table of size rows / block.
    With ``count_col`` the series' total row count is attached too.
    """
    blk = "__blk"
    framed = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(*by, blk).orderBy(order)
    local = (framed
             .withColumn("__prev", F.lag(order).over(w))
             .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col(order)))
             .drop("__prev")
             .withColumn("__local", F.row_number().over(w) - 1))
    counts = local.groupBy(*by, blk).agg(F.count(F.lit(1)).alias("__cnt"))
    wb = Window.partitionBy(*by).orderBy(blk)
    bases = counts.withColumn(
        "__base", F.coalesce(F.sum("__cnt").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if count_col:
        bases = bases.withColumn(count_col, F.sum("__cnt").over(Window.partitionBy(*by)))
    keep = [blk, "__base"] + ([count_col] if count_col else [])
    out = local.join(bases.select(*by, *keep), [*by, blk])
    out = out.withColumn(offset_col, (F.col("__base") + F.col("__local")).cast("bigint"))
    return out.drop(blk, "__base", "__local")


def blocked_running_sum(df: DataFrame, by: list[str], order: str, value: str, out: str,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """Inclusive running sum of ``value`` per series in ``order`` (an integer column).

    Each block of ``block`` positions is summed locally; a running sum over the
    small per-block totals supplies each block's starting value. Exact for
    integer and decimal inputs.
    """
    blk = "__rblk"
    framed = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = framed.withColumn("__lsum", F.sum(value).over(w))
    totals = local.groupBy(*by, blk).agg(F.sum(value).alias("__tot"))
    wb = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.withColumn("__rbase", F.coalesce(F.sum("__tot").over(wb), F.lit(0))).drop("__tot")
    out_df = local.join(bases, [*by, blk])
    return out_df.withColumn(out, F.col("__lsum") + F.col("__rbase")).drop(blk, "__lsum", "__rbase")


def carry_last_non_null(df: DataFrame, by: list[str], order: str, value: str, out: str,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """The last non-NULL ``value`` strictly before each row of its series, in ``order``.

    Within a block a window finds it; where a block has none yet, the last
    non-NULL value of the nearest earlier block (from a small per-block table)
    is carried in.
    """
    blk = "__cblk"
    framed = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = framed.withColumn("__lprev", F.last(value, ignorenulls=True).over(w))
    lasts = (local.filter(F.col(value).isNotNull())
             .groupBy(*by, blk).agg(F.max_by(value, order).alias("__blast")))
    wb = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    # blocks without any non-NULL value still need the carry from before them
    blocks = local.select(*by, blk).distinct()
    allb = blocks.join(lasts, [*by, blk], "left")
    allb = allb.withColumn("__carry", F.last("__blast", ignorenulls=True).over(wb)).drop("__blast")
    out_df = local.join(allb, [*by, blk], "left")
    return out_df.withColumn(out, F.coalesce("__lprev", "__carry")).drop(blk, "__lprev", "__carry")


def global_position(df: DataFrame, order: list, out: str = "pos") -> DataFrame:
    """Number all rows from 0 in ``order`` without gathering them into one task.

    The rows are range-partitioned by the sort key and stored with their place in
    their partition, so that counting and numbering see the same partitions. A
    running sum over the counts (one row per partition) gives each its start.
    """
    shared_dir(df.sparkSession)
    stored = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__at", 33)  # the id's upper bits number the partition, the lower 33 its rows
    counts = stored.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select("__pid", F.coalesce(
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__start"))
    out_df = stored.withColumn("__pid", part).join(F.broadcast(starts), "__pid")
    local = F.col("__at") - F.shiftleft("__pid", 33)
    return out_df.withColumn(out, (F.col("__start") + local).cast("bigint")).drop("__pid", "__at", "__start")


def seeded_order_key(seed, *parts) -> "F.Column":
    """MD5 hex of 'seed:part...' — a shuffled but reproducible sort key."""
    return F.md5(seeded_text(seed, *parts))


def seeded_bucket(seed, modulus: int, *parts) -> "F.Column":
    """First 8 hex digits of MD5('seed:part...') as an integer, modulo ``modulus``."""
    return F.pmod(md5_int(seeded_text(seed, *parts)), F.lit(modulus))


def split_by_hash(df: DataFrame, seed, key_cols: list[str], test_percent: int = 20,
                  out: str = "split") -> DataFrame:
    """Seeded hold-out: a row (or a whole group sharing ``key_cols``) is 'test'
    when its hashed bucket in 0..99 is below ``test_percent``."""
    bucket = seeded_bucket(seed, 100, *key_cols)
    return df.withColumn(out, F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train")))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, salts: int = 64,
                    salt_key: str | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total
    order), ranked from 1.

    A group may hold a large share of all rows, so the rows are first split by
    a salt (a hash of ``salt_key``, or of the whole row) and each (group, salt)
    keeps only its own top k; the final ranking sees at most ``salts * k``
    candidates per group. The result is exact: a row outside its salt's top k
    cannot be in the group's top k.
    """
    key = F.col(salt_key) if salt_key else F.struct(*df.columns)
    salted = df.withColumn("__salt", F.pmod(F.hash(key), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    local = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2).cast("int")).filter(F.col(rank_col) <= k)
