"""Global positions in a sort order, without moving all rows into one task.

``row_number()`` over a window without ``partitionBy`` sends the whole table
through a single task.  The helpers here number rows in three distributed
steps instead:

1. One aggregate over the sort key gives the row count and its extremes,
   and a bounded random sample (about 20,000 keys) gives a grid of
   approximate quantiles.  Quantiles become coarse range bounds, and
   each coarse range is cut into equal-width sub-ranges, so the number of
   buckets grows with the data while each holds about ``rows_per_bucket``
   rows.  A key so frequent that it fills several grid cells is a *hot key*.
2. Rows of a hot key are pre-aggregated into one row per distinct row with
   a weight, so a hot group of copies costs one row in the shuffle, not
   millions; the weight is then cut into fixed-size chunks.
3. The weight per (bucket, part) is summed into a table with at most about
   a million rows (grid size x sub-ranges), whose running totals are
   broadcast as offsets; a window partitioned by (bucket, part) adds the running weight
   inside each bucket.

Copies are then expanded again with ``explode(sequence(...))``; a hot group
of copies expands in as many tasks as it has chunks.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import checkpoint_root


def with_start_positions(df: DataFrame, part_cols: Sequence[str], order_cols: Sequence[Column],
                         weight_col: str, start_col: str = "_start",
                         totals: DataFrame | None = None,
                         group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``start_col``: the total weight of all rows before each row.

    Rows are ordered by ``part_cols`` first (whole parts in ascending order),
    then by ``order_cols`` inside a part.  With ``group_cols`` (a prefix of
    ``part_cols``) positions restart at 0 in every group.  ``totals`` may give
    the weight of each part (columns ``part_cols`` and ``_t``) when it is
    cheaper to compute from another source; the part table is small by
    construction (one row per range bucket) and is broadcast.
    """
    if totals is None:
        totals = df.groupBy(*part_cols).agg(F.sum(weight_col).alias("_t"))
    inner = [c for c in part_cols if c not in group_cols]
    before = (Window.partitionBy(*group_cols).orderBy(*inner)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part_cols,
                            F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    inside = (Window.partitionBy(*part_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        df.join(F.broadcast(offsets), list(part_cols))
        .withColumn(start_col, F.col("_off") + F.sum(weight_col).over(inside) - F.col(weight_col))
        .drop("_off")
    )


@dataclass(frozen=True)
class RangePlan:
    """How a sort key is cut into ordered buckets; all sizes are bounded by parameters.

    ``bounds`` are quantile cut points (coarse buckets), found for each row by
    a binary search (Spark ML's ``Bucketizer``).  Each coarse bucket is cut
    again into ``fine`` equal-width sub-ranges starting at ``lows[i]`` with
    width ``widths[i]``, so the bucket count grows with the data (coarse x
    fine) while the driver holds at most ``2 x max_buckets`` values (after
    reading a bounded sample to find them).
    ``hot`` maps keys that fill several quantile cells to their row estimate.
    """

    bounds: list
    lows: list
    widths: list
    fine: int
    hot: dict
    integral: bool

    def with_bucket(self, df: DataFrame, key: str, out: str = "_b") -> DataFrame:
        """Add the bucket number of ``key`` as column ``out`` (ascending with the key)."""
        k = F.col(key)
        if not self.bounds:
            coarse = F.lit(0)
            staged = df
        else:
            splits = [float("-inf"), *self.bounds, float("inf")]
            staged = Bucketizer(splits=splits, inputCol="_key_double", outputCol="_coarse",
                                handleInvalid="keep").transform(df.withColumn("_key_double", k.cast("double")))
            coarse = F.col("_coarse").cast("long")
        if self.fine == 1:
            bucket = coarse
        else:
            index = coarse + 1
            lo = F.element_at(F.array(*[F.lit(v) for v in self.lows]), index.cast("int"))
            width = F.element_at(F.array(*[F.lit(v) for v in self.widths]), index.cast("int"))
            if self.integral:
                step = F.floor((k.cast("decimal(38,0)") - lo.cast("decimal(38,0)"))
                               / width.cast("decimal(38,0)"))
            else:
                step = F.floor((k - lo) / width)
            bucket = coarse * self.fine + F.least(F.lit(self.fine - 1), F.greatest(F.lit(0), step.cast("long")))
        last = len(self.lows) * self.fine
        if not self.integral:
            bucket = F.when(F.isnan(k), F.lit(last)).otherwise(bucket)
        bucket = F.when(k.isNull(), F.lit(0)).otherwise(bucket).cast("long")
        return staged.withColumn(out, bucket).drop("_key_double", "_coarse")

    def bucket_of(self, value) -> int:
        """The bucket number of one non-null key value, as :meth:`with_bucket` computes it."""
        coarse = bisect.bisect_right(self.bounds, float(value))
        if self.fine == 1:
            return coarse
        lo, width = self.lows[coarse], self.widths[coarse]
        step = (int(value) - int(lo)) // int(width) if self.integral else math.floor((value - lo) / width)
        return coarse * self.fine + min(self.fine - 1, max(0, step))


def sample_grid(df: DataFrame, column: str, count: int, cells: int, sample_size: int,
                seed: int = 17) -> list:
    """``cells - 1`` evenly spaced quantiles of ``column`` from a bounded random sample.

    Only about ``sample_size`` values reach the driver, whatever the table
    size; a global quantile sketch would instead merge one sketch per task
    in a single task.  NULL and NaN values are left out.
    """
    if count == 0:
        return []
    fraction = min(1.0, 1.5 * sample_size / count)
    picked = df.select(column).where(F.col(column).isNotNull())
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        picked = picked.where(~F.isnan(column))
    values = sorted(r[0] for r in (picked.sample(fraction=fraction, seed=seed) if fraction < 1.0 else picked)
                    .limit(2 * sample_size).collect())
    if not values:
        return []
    return [values[min(len(values) - 1, (i * len(values)) // cells)] for i in range(1, cells)]


def plan_ranges(df: DataFrame, key: str, rows_per_bucket: int, max_buckets: int,
                sample_size: int = 20_000, max_fine: int = 4096) -> RangePlan:
    """Plan the buckets of ``key``: one aggregate (count, extremes) and a bounded sample.

    ``max_buckets`` is the size of the quantile grid (coarse buckets) and
    ``max_fine`` the most sub-ranges per coarse bucket, so there are at most
    ``max_buckets x max_fine`` buckets of about ``rows_per_bucket`` rows.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    integral = isinstance(df.schema[key].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    n = row["n"]
    grid = sample_grid(df, key, n, max_buckets, sample_size)
    if n == 0 or not grid:
        return RangePlan([], [], [], 1, {}, integral)
    hot = {}
    for value, cells in Counter(grid).items():
        estimated_rows = (cells + 1) * n / max_buckets
        if cells >= 2 and estimated_rows > rows_per_bucket:
            hot[value] = estimated_rows
    # Bounds are compared as doubles by the binary search; keep them distinct as doubles.
    bounds = sorted({float(v) for v in grid})
    lowest = row["lo"] if not (isinstance(row["lo"], float) and math.isnan(row["lo"])) else bounds[0]
    highest = row["hi"] if not (isinstance(row["hi"], float) and math.isnan(row["hi"])) else bounds[-1]
    edges = [lowest, *bounds, highest]
    if integral:
        edges = [int(e) for e in edges]
    fine = max(1, min(max_fine, math.ceil(n / (len(bounds) + 1) / rows_per_bucket)))
    lows, widths = [], []
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        if integral:
            lows.append(lo)
            widths.append(max(1, -(-max(hi - lo + 1, 1) // fine)))
        else:
            lows.append(float(lo))
            widths.append(max((hi - lo) / fine, 1e-300))
    return RangePlan(bounds, lows, widths, fine, hot, integral)


def _chunked(df: DataFrame, count_col: str, rows_per_chunk: int) -> DataFrame:
    """One row per chunk of ``rows_per_chunk`` copies: chunk number ``_c`` and its size."""
    chunks = F.ceil(F.col(count_col) / F.lit(rows_per_chunk)).cast("long")
    return (df.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
            .withColumn(count_col, F.least(F.lit(rows_per_chunk).cast("long"),
                                           F.col(count_col) - F.col("_c") * rows_per_chunk)))


def _parts(staged: DataFrame, plan: RangePlan, is_hot: Column, first_hash: Column) -> DataFrame:
    """Part number ``_s`` inside a bucket: ranges of a hot key's row hash first, then the rest of its bucket.

    All chunks of one row lie in one range, so copies stay together.
    """
    if not plan.hot:
        return staged.withColumn("_s", F.lit(0).cast("long"))
    hot_buckets = F.col("_b").isin(sorted({plan.bucket_of(value) for value in plan.hot}))
    return staged.withColumn("_s", F.when(is_hot, F.shiftright(first_hash.cast("long"), 52)).when(hot_buckets, F.lit(2 ** 62))
                             .otherwise(F.lit(0)).cast("long"))


def null_positions(columns: Sequence[Column]) -> Column:
    """A bit mask of the NULL columns: hashes skip NULLs, so (NULL, 'x') and ('x', NULL) would agree."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(c.isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)).cast("long")
    return mask


def _hash_pair(columns: Sequence[Column]) -> list[Column]:
    if not columns:
        return [F.lit(0).cast("long"), F.lit(0)]
    nulls = null_positions(columns)
    return [F.xxhash64(*columns, nulls), F.hash(*columns, nulls)]


def row_hashes(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_h1`` and ``_h2``: two hashes (96 bits) of every column but ``order_col``.

    Computed once on the raw row and carried through cleaning, they let rows
    be numbered in the same tie order whether or not they were cleaned first.
    """
    first, second = _hash_pair([F.col(c) for c in df.columns if c != order_col])
    return df.withColumns({"_h1": first, "_h2": second})


def number_rows(df: DataFrame, order_col: str, id_col: str = "row_id",
                tie_cols: Sequence[str] | None = None, where: Column | None = None,
                rows_per_bucket: int = 1_000_000, max_buckets: int = 256,
                sample_size: int = 20_000, max_fine: int = 4096) -> DataFrame:
    """Number rows 0..n-1 in ascending ``order_col``; ``id_col`` comes first.

    ``order_col`` must be numeric (it is range-bucketed by its quantiles).
    Ties on it are ordered by ``tie_cols`` when given, else by two hashes (96
    bits) of the other columns, so identical rows (copies) take adjacent
    numbers and the result does not depend on the input's partitioning.

    With ``where``, rows are numbered within the whole table but only rows
    meeting the predicate are returned.  Positions are then computed on a
    narrow table (key and row hashes, copies counted), and only the selected
    rows travel at full width; two different rows with the same key are told
    apart by their 96 bits of hash.

    Rows of a hot key are counted, not carried: each distinct row of the key
    travels once with its count, and the count is cut into chunks of
    ``rows_per_bucket`` rows that are dealt out anew before the copies are
    expanded.  Different rows under a hot key are split by ranges of their
    hash.  Everything is derived from row contents, so any recomputation
    after a lost executor gives the same numbers.
    """
    cols = df.columns
    carried = "_h1" in cols and "_h2" in cols
    others = [c for c in cols if c not in (order_col, "_h1", "_h2")]
    key = F.col(order_col)
    plan = plan_ranges(df, order_col, rows_per_bucket, max_buckets, sample_size, max_fine)
    is_hot = F.coalesce(key.isin(list(plan.hot)), F.lit(False)) if plan.hot else F.lit(False)
    tie_hashes = [F.col("_h1"), F.col("_h2")] if carried else _hash_pair([F.col(c) for c in others])
    hashes = [tie_hashes[0].alias("_h1"), tie_hashes[1].alias("_h2")]

    if where is not None and tie_cols is None:
        narrow = df.select(key, *hashes).groupBy(order_col, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_w"))
        narrow = _chunked(narrow, "_w", rows_per_bucket) if plan.hot else narrow.withColumn("_c", F.lit(0).cast("long"))
        staged = _parts(plan.with_bucket(narrow, order_col), plan, is_hot, F.col("_h1"))
        order = [key, F.col("_h1"), F.col("_h2"), F.col("_c")]
        starts = with_start_positions(staged, ["_b", "_s"], order, "_w").select(
            order_col, "_h1", "_h2", "_c", "_start", "_w")
        # Selected copies are counted under their (key, hashes) identity; the
        # other columns ride along as values, not as grouping keys.
        picked = df.where(where) if carried else df.where(where).select("*", *hashes)
        identity = [order_col, "_h1", "_h2"]
        chosen = picked.groupBy(*identity).agg(F.count(F.lit(1)).alias("_n"),
                                               *[F.any_value(c).alias(c) for c in others])
        if plan.hot:
            joined = _chunked(chosen, "_n", rows_per_bucket).join(starts, [*identity, "_c"])
        else:
            joined = chosen.join(starts.drop("_c"), identity)
        return joined.select(F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_n") - 1))
                             .alias(id_col), *cols)

    light = df.withColumn("_w", F.lit(1).cast("long")).withColumn("_c", F.lit(0).cast("long"))
    if plan.hot:
        heavy = _chunked(df.where(is_hot).groupBy(*cols).agg(F.count(F.lit(1)).alias("_w")), "_w",
                         rows_per_bucket)
        staged = light.where(~is_hot).unionByName(heavy)
    else:
        staged = light
    # Given tie columns rule the order alone, so a hot key is then one part.
    staged = _parts(plan.with_bucket(staged, order_col), plan, is_hot,
                    F.lit(0) if tie_cols is not None else tie_hashes[0])
    if tie_cols is not None:
        order = [key, *[F.col(c) for c in tie_cols], F.col("_c")]
    else:
        order = [key, *tie_hashes, F.col("_c")]  # no other column, so that those nobody reads don't travel
    positioned = with_start_positions(staged, ["_b", "_s"], order, "_w")
    if not plan.hot:
        return positioned.select(F.col("_start").alias(id_col), *cols)
    return (
        positioned.repartition("_start")
        .select(F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_w") - 1))
                .alias(id_col), *cols)
    )


def rank_groups(df: DataFrame, measure: str, key: str, rank_col: str = "posicao",
                descending: bool = True) -> DataFrame:
    """1-based place of each group by ``measure`` (nulls last), ties by ``key`` ascending.

    Meant for aggregated results with one row per dimension value (store,
    product, category, payment method): such tables stay small as the data
    grows, so one ordered window over them is cheap.
    """
    measure_order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    w = Window.orderBy(measure_order, F.asc_nulls_first(key))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_many(df: DataFrame, measure: str, key: str, rank_col: str = "posicao") -> DataFrame:
    """As :func:`rank_groups`, highest first, for dimensions whose values grow with the data.

    The aggregated table is written to the checkpoint folder once and numbered by ranges of ``measure``, so no
    task sees all groups.  ``measure`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    lowest_first = df.withColumn("_neg", -F.col(measure)).checkpoint()
    return (number_rows(lowest_first, "_neg", "_place", tie_cols=[key])
            .withColumn(rank_col, (F.col("_place") + 1).cast("int")).drop("_neg", "_place"))


def rank_within(df: DataFrame, group: str, measure: str, key: str, rank_col: str = "posicao") -> DataFrame:
    """1-based place of each row inside its ``group`` by ``measure``, highest first and nulls last, ties by ``key``.

    As in :func:`rank_many`, ranges of ``measure`` are numbered on their own, so a group that holds most rows is
    spread over many tasks.  ``group`` must not be null and should have few values.
    """
    checkpoint_root(df.sparkSession)
    # NaN sorts after every number, so it stands for a missing measure.
    staged = (df.withColumn("_neg", F.coalesce(F.lit(0.0) - F.col(measure), F.lit(float("nan"))))
              .withColumn("_w", F.lit(1).cast("long")).checkpoint())
    plan = plan_ranges(staged, "_neg", rows_per_bucket=1_000_000, max_buckets=256)
    placed = with_start_positions(plan.with_bucket(staged, "_neg"), [group, "_b"], [F.col("_neg"), F.col(key)], "_w",
                                  group_cols=[group])
    return placed.withColumn(rank_col, (F.col("_start") + 1).cast("int")).select(*df.columns, rank_col)


def running_totals(df: DataFrame, amount: str, key: str, rank_col: str = "posicao",
                   before_col: str = "antes") -> DataFrame:
    """Place of each row by a whole-number ``amount``, highest first (ties by ``key``), and the sum of those before it.

    Numbered by ranges like :func:`rank_many`; ``amount`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    staged = df.withColumn("_neg", -F.col(amount)).withColumn("_w", F.lit(1).cast("long")).checkpoint()
    plan = plan_ranges(staged, "_neg", rows_per_bucket=1_000_000, max_buckets=256)
    order = [F.col("_neg"), F.col(key)]
    placed = with_start_positions(plan.with_bucket(staged, "_neg"), ["_b"], order, "_w", "_place")
    placed = with_start_positions(placed, ["_b"], order, amount, before_col)
    return placed.withColumn(rank_col, (F.col("_place") + 1).cast("int")).select(*df.columns, rank_col, before_col)
