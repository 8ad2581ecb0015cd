"""Running (prefix) aggregates in arrival order, without a single hot task.

Many click jobs need a value "so far" at every row: the greatest event time
seen before a click (its watermark), a user's click count up to a click, the
leader so far.  A plain ``Window.orderBy(seq)`` moves every row into one task,
and ``Window.partitionBy(user).orderBy(seq)`` moves a hot user's rows (which
may be a third of the table) into one task.

Here the order column is cut into contiguous ranges ("buckets") of about
``rows_per_bucket`` rows each.  The range boundaries are equal-depth: they
come from a seeded sample of the order column (a bounded number of values
reaches the driver) and are applied with a binary search in the JVM, so a
dense burst of order values is split like any other stretch.  The plan is:

1. hash-partition the rows once by (key, bucket), so a hot key is spread
   over all its buckets;
2. aggregate each (key, bucket) to one row and take the prefix over buckets
   per key (a small table: one row per key and bucket);
3. join that carry back and finish with a window partitioned by
   (key, bucket), which reuses the partitioning of step 1.

Only max, min and sum are supported: they are associative, so the value at a
row is the bucket carry combined with the in-bucket running value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per order range; about one task's worth of sorted rows.
DEFAULT_ROWS_PER_BUCKET = 1 << 20
# Rows that one task sorts, about, where keys are spread over tasks.
ROWS_PER_TASK = 1 << 17
# The global carry table has one row per bucket; below this many buckets it
# is broadcast (a few MB at most), above it it is shuffled like any table.
BROADCAST_MAX_BUCKETS = 100_000

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


@dataclass(frozen=True)
class Measure:
    """One running value: ``kind`` over ``expr``, written to ``name``."""

    name: str
    kind: str
    expr: Column


# Equal-depth boundaries are drawn from about this many sampled values per
# range, for at most MAX_SPLIT_BUCKETS ranges (so at most ~1.6M values reach
# the driver).
SAMPLES_PER_BUCKET = 16
MAX_SPLIT_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketPlan:
    """How an order column is cut into ranges: interior ``splits`` (sorted)
    when equal-depth, else ranges of equal ``width``.  ``rows`` were counted."""

    width: float
    buckets: int
    splits: tuple = ()
    rows: int = 0

    def mirrored(self) -> "BucketPlan":
        """The same ranges for the negated order column."""
        return BucketPlan(self.width, self.buckets, tuple(sorted(-v for v in self.splits)), self.rows)

    def column(self, df: DataFrame, order_col: str, out: str) -> DataFrame:
        """Add the range number of ``order_col`` as ``out`` (monotone in it)."""
        if not self.splits:
            return df.withColumn(out, F.floor(F.col(order_col) / F.lit(self.width)).cast("long"))
        from pyspark.ml.feature import Bucketizer

        tmp = f"{out}_value"
        cut = Bucketizer(splits=[-math.inf, *self.splits, math.inf], inputCol=tmp,
                         outputCol=f"{out}_index", handleInvalid="keep")
        placed = cut.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
        return placed.withColumn(out, F.col(f"{out}_index").cast("long")).drop(tmp, f"{out}_index")


def plan_buckets(df: DataFrame, order_col: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> BucketPlan:
    """Choose ranges of about ``rows_per_bucket`` rows for ``order_col``.

    One aggregate job (three numbers reach the driver) and, when more than
    one range is needed, one sampling job (a bounded sample reaches the
    driver) for equal-depth boundaries.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return BucketPlan(1.0, 1)
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    # Beyond MAX_SPLIT_BUCKETS ranges, the ranges grow instead.
    target = min(MAX_SPLIT_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))
    width = max(1.0, (hi - lo + 1) / target)
    buckets = math.floor(hi / width) - math.floor(lo / width) + 1
    if target <= 1:
        return BucketPlan(width, buckets)
    fraction = min(1.0, target * SAMPLES_PER_BUCKET / n)
    sample = sorted(r[0] for r in df.select(F.col(order_col).cast("double"))
                    .sample(fraction=fraction, seed=17).collect() if r[0] is not None)
    if len(sample) < 2:
        return BucketPlan(width, buckets)
    step = len(sample) / target
    picks = (int(i * step) for i in range(1, target))
    splits = sorted({sample[k] for k in picks if k < len(sample)})
    return BucketPlan(width, len(splits) + 1, tuple(splits), n)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))


def _partitions(df: DataFrame, plan: BucketPlan) -> list[int]:
    """How many tasks share the rows: for more than one range at least two a
    range and one per ROWS_PER_TASK rows, so that a task's memory doesn't grow
    with the input (adaptive execution would merge partitions by their
    compressed size)."""
    if not plan.splits:
        return []
    return [max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * plan.buckets, math.ceil(plan.rows / ROWS_PER_TASK))]


def running(df: DataFrame, order_by: str | list[str], measures: list[Measure],
            partition_by: list[str] | tuple = (), inclusive: bool = True,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            bucket_plan: BucketPlan | None = None, drop_copies: bool = False) -> DataFrame:
    """Add running aggregates over ``order_by`` (per ``partition_by`` if given).

    ``inclusive`` decides whether a row's own value takes part.  The first
    ``order_by`` column must be numeric; the whole order must be unique within
    a partition (e.g. ``seq``).  Null partition keys form one group.

    With ``drop_copies`` the input may hold identical copies of rows (replayed
    deliveries); they share their key and range, so they are removed right
    after the one shuffle by (key, range) instead of by a shuffle of their own,
    and the range sizing scans the input without shuffling it.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    pcols = list(partition_by)
    for m in measures:
        if m.kind not in _AGG:
            raise ValueError(f"unsupported running aggregate: {m.kind}")
    plan = bucket_plan or plan_buckets(df, order_by[0], rows_per_bucket)

    x = plan.column(df, order_by[0], "_rb")
    if pcols:
        # A struct key keeps null keys as one group and joins them by equality.
        x = x.withColumn("_pk", F.struct(*[F.col(c) for c in pcols]))
        keys = ["_pk", "_rb"]
    else:
        keys = ["_rb"]
    scanned = x
    parts = _partitions(df, plan)
    x = x.repartition(*parts, *[F.col(k) for k in keys])
    if drop_copies:
        x = x.distinct()

    # Copies don't change a maximum or minimum, so their totals come from the
    # scan: one row per range and task is shuffled, not the rows again.
    source = x if any(m.kind == "sum" for m in measures) else scanned
    totals = source.groupBy(*keys).agg(*[_AGG[m.kind](m.expr).alias(m.name) for m in measures])
    prior = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    if pcols:
        # There may be almost as many totals as rows.
        totals = totals.repartition(*parts, "_pk")
        prior = Window.partitionBy("_pk").orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, *[_AGG[m.kind](F.col(m.name)).over(prior).alias(f"_c_{m.name}")
                                   for m in measures])
    if not pcols and plan.buckets <= BROADCAST_MAX_BUCKETS:
        carry = F.broadcast(carry)
    joined = x.join(carry, on=keys, how="left")

    upper = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*keys).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, upper))
    out = joined
    for m in measures:
        local = _AGG[m.kind](m.expr).over(within)
        out = out.withColumn(m.name, _combine(m.kind, F.col(f"_c_{m.name}"), local))
    drop = ["_rb", *(["_pk"] if pcols else []), *[f"_c_{m.name}" for m in measures]]
    return out.drop(*drop)


def first_position_reaching(series: DataFrame, pos_col: str, value_col: str,
                            probes: DataFrame, threshold_col: str, out: str = "reach_pos",
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                            partition_by: list[str] | tuple = ()) -> DataFrame:
    """For each probe row, the least ``pos`` among series rows whose value is
    at least the probe's threshold (null when none is), within the probe's
    ``partition_by`` group when given (columns present in both inputs).

    This is the lookup "when did the watermark first reach t": the series and
    the probes are ordered together by value, descending, and a running
    minimum of ``pos`` is taken with :func:`running`, so no task holds more
    than a bucket and no pairs are formed.
    """
    parts = [F.col(c).alias(f"_g{i}") for i, c in enumerate(partition_by)]
    groups = [f"_g{i}" for i in range(len(parts))]
    payload = F.struct(*[F.col(c) for c in probes.columns])
    p = probes.select(*parts, (-F.col(threshold_col)).cast("long").alias("_nv"),
                      F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_pos"),
                      payload.alias("_p"))
    s = series.where(F.col(value_col).isNotNull()).select(
        *parts, (-F.col(value_col)).cast("long").alias("_nv"),
        F.lit(0).alias("_kind"), F.col(pos_col).cast("long").alias("_pos"),
        F.lit(None).cast(p.schema["_p"].dataType).alias("_p"))
    both = s.unionByName(p)
    scanned = running(both, ["_nv", "_kind", "_pos"],
                      [Measure("_reach", "min", F.col("_pos"))], partition_by=groups,
                      inclusive=True, rows_per_bucket=rows_per_bucket)
    return scanned.where(F.col("_kind") == 1).select("_p.*", F.col("_reach").alias(out))
