"""Two-feed payment reconciliation: app records against gateway records.

Records match when their order ids are equal and their times differ by at
most ``tolerance_ms``.  The join adds a time bucket of width
``tolerance_ms + 1`` to the order id: each app record is joined against its
own bucket and the two next to it, so a recurring order id (a probe id seen
all day) is compared only with records a few seconds away instead of with
every record of that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.functions import day_start
from clickwork.plans.materialize import materialize
from clickwork.plans.running import DEFAULT_ROWS_PER_BUCKET, Measure, running

TOLERANCE_MS = 5000


def _bucket(ts: str, width: int):
    return F.expr(f"({ts} - pmod({ts}, {width})) div {width}")


def matched_pairs(app: DataFrame, gateway: DataFrame,
                  tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Every (app, gateway) pair of one order within the tolerance."""
    width = tolerance_ms + 1
    a = (app.select("order_id", F.col("seq").alias("app_seq"), F.col("ts_ms").alias("app_ts_ms"))
         .withColumn("_jb", F.explode(F.array(
             *[_bucket("app_ts_ms", width) + F.lit(k) for k in (-1, 0, 1)]))))
    g = gateway.select("order_id", F.col("seq").alias("gateway_seq"),
                       F.col("ts_ms").alias("gateway_ts_ms"), "status",
                       _bucket("ts_ms", width).alias("_jb"))
    pairs = a.join(g, on=["order_id", "_jb"])
    return (pairs.where(F.abs(F.col("gateway_ts_ms") - F.col("app_ts_ms")) <= tolerance_ms)
            .select("order_id", "app_seq", "gateway_seq", "app_ts_ms", "gateway_ts_ms", "status"))


def unmatched(app: DataFrame, gateway: DataFrame, pairs: DataFrame,
              tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Records of either side without a partner, with the missing side and
    the event time at which the wait expires."""
    a = (app.join(pairs.select(F.col("app_seq").alias("seq")).distinct(), on="seq",
                  how="left_anti")
         .select(F.lit("app").alias("side"), "seq", "order_id", "ts_ms",
                 F.lit("missing_third_party").alias("outcome")))
    g = (gateway.join(pairs.select(F.col("gateway_seq").alias("seq")).distinct(), on="seq",
                      how="left_anti")
         .select(F.lit("gateway").alias("side"), "seq", "order_id", "ts_ms",
                 F.lit("missing_app").alias("outcome")))
    return a.unionByName(g).withColumn("due_ms", F.col("ts_ms") + F.lit(tolerance_ms))


def nearest_unmatched(lone: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each row of :func:`unmatched` with the nearest one of the other side and
    the same order (of two equally near the earlier, then the smaller seq).

    The nearest record before and after are running values in order of time, so
    an order id that recurs all day forms no pairs.
    """
    columns = ["side", "seq", "order_id", "ts_ms"]
    rows = materialize(lone.select(*columns, (-F.col("ts_ms")).alias("back_ms")), "unmatched")

    def last_of_other_side(rows: DataFrame, order: str, out: str) -> DataFrame:
        place = F.struct(order, (-F.col("seq")).alias("back_seq"))
        sides = [Measure(f"_{side}", "max", F.when(F.col("side") == side, place)) for side in ("app", "gateway")]
        found = running(rows, [order, "side", "seq"], sides, ["order_id"], rows_per_bucket=rows_per_bucket)
        return found.withColumn(out, F.when(F.col("side") == "app", F.col("_gateway")).otherwise(F.col("_app"))).drop("_app", "_gateway")

    found = materialize(last_of_other_side(rows, "ts_ms", "earlier"), "unmatched")
    found = last_of_other_side(found, "back_ms", "later")
    before, after = F.col("earlier.ts_ms") - F.col("ts_ms"), -F.col("later.back_ms") - F.col("ts_ms")
    first = after.isNull() | (-before <= after)
    gap = F.when(first, before).otherwise(after)
    return found.select(*columns, F.when(first, -F.col("earlier.back_seq")).otherwise(-F.col("later.back_seq")).alias("partner_seq"),
                        (F.col("ts_ms") + gap).alias("partner_ts_ms"), gap.alias("gap_ms"))


def outcomes(app: DataFrame, gateway: DataFrame,
             tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Every matched pair and every record left without a partner."""
    # The pairs feed three outputs; write them once instead of joining thrice.
    pairs = materialize(matched_pairs(app, gateway, tolerance_ms), "matched_pairs")
    lone = unmatched(app, gateway, pairs, tolerance_ms)
    null = F.lit(None).cast("bigint")
    m = pairs.select(F.lit("matched").alias("outcome"), "order_id", "app_seq", "gateway_seq",
                     "app_ts_ms", "gateway_ts_ms")
    is_app = F.col("side") == "app"
    u = lone.select("outcome", "order_id",
                    F.when(is_app, F.col("seq")).otherwise(null).alias("app_seq"),
                    F.when(~is_app, F.col("seq")).otherwise(null).alias("gateway_seq"),
                    F.when(is_app, F.col("ts_ms")).otherwise(null).alias("app_ts_ms"),
                    F.when(~is_app, F.col("ts_ms")).otherwise(null).alias("gateway_ts_ms"))
    return m.unionByName(u)


def daily_summary(outcome_rows: DataFrame) -> DataFrame:
    """Outcome counts per UTC day of the app time (gateway time if no app)."""
    def n(name):
        return F.sum(F.when(F.col("outcome") == name, 1).otherwise(0)).cast("bigint").alias(name)
    return (outcome_rows
            .withColumn("day_start_ms", day_start(F.coalesce("app_ts_ms", "gateway_ts_ms")))
            .groupBy("day_start_ms")
            .agg(n("matched"), n("missing_third_party"), n("missing_app")))


def gateway_status_audit(app: DataFrame, gateway: DataFrame,
                         tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Gateway records per stored status and how many found an app partner."""
    partnered = (matched_pairs(app, gateway, tolerance_ms)
                 .select(F.col("gateway_seq").alias("seq")).distinct()
                 .withColumn("_hit", F.lit(1)))
    flagged = gateway.join(partnered, on="seq", how="left")
    return (flagged.groupBy("status")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("_hit").alias("matched_records")))


def tagged_payments(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Both feeds in one table: side, seq, order_id, source, status, ts_ms."""
    a = app.select(F.lit("app").alias("side"), "seq", "order_id", "source",
                   F.lit(None).cast("string").alias("status"), "ts_ms")
    g = gateway.select(F.lit("gateway").alias("side"), "seq", "order_id", "source",
                       "status", "ts_ms")
    return a.unionByName(g)


def duplicate_payment_report(app: DataFrame, gateway: DataFrame) -> DataFrame:
    """Order ids seen more than once on one side."""
    return (tagged_payments(app, gateway).groupBy("side", "order_id")
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.min("ts_ms").alias("min_ts_ms"),
                 F.max("ts_ms").alias("max_ts_ms"))
            .where(F.col("records") >= 2))
