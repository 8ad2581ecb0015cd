"""Payment reconciliation jobs over the app and gateway feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwork.operators import keyed, reconcile
from clickwork.sources.tables import read_payments


def reconcile_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """App and gateway records of one order within 5 s of each other."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.matched_pairs(app, gw).select(
        "order_id", "app_seq", "gateway_seq", "app_ts_ms", "gateway_ts_ms", "status")


def reconcile_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose partner did not come within 5 s, naming the missing side."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.unmatched(app, gw, reconcile.matched_pairs(app, gw))


def reconcile_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched pair and every record left without a partner."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.outcomes(app, gw)


def reconcile_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched and missing counts per UTC day."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.daily_summary(reconcile.outcomes(app, gw))


def reconcile_stateful(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one matching with one waiting record per order and side."""
    app, gw = read_payments(spark, base_dir)
    return keyed.reconcile_stateful(app, gw, 5000)


def missing_payment_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each record without a partner, the other side's nearest such record
    of the same order, however far apart."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.nearest_unmatched(reconcile.unmatched(app, gw, reconcile.matched_pairs(app, gw)))


def duplicate_payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids repeated on one side."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.duplicate_payment_report(app, gw)


def gateway_status_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway records per status and how many found an app partner."""
    app, gw = read_payments(spark, base_dir)
    return reconcile.gateway_status_audit(app, gw)


def payment_feeds_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds, read with explicit schemas, as one tagged table."""
    from clickwork.session import new_work_dir
    from clickwork.sources.sinks import write_table

    app, gw = read_payments(spark, base_dir)
    path = new_work_dir(spark, "payments")
    write_table(reconcile.tagged_payments(app, gw), path)
    return spark.read.parquet(path)
