"""Alerts for members who have bought nothing for a while, raised while sale lines stream in.

The stream's clock is the time at which lines were loaded. Each batch of lines meets what is known of the members still
waited for, one row each: their latest purchase day. Those whose time is up are handed over as alerts, and the rest are
stored for the next batch. All of it is joins, grouping and one window, so a batch takes as long as its lines and the waiting
members need, not a call per member.

Restarts are safe: a batch that runs again starts from what the batch before it stored, so it raises the same alerts, and
readers see each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from ..operators import sales as L
from ..sources import store
from .line_store import run_to_completion

QUIET_DAYS = 180
ALERTS = "dim_customer_key bigint, last_purchase date, alert_date date"
#: A member's purchase day, when it was first loaded, and whether the member has lapsed since.
FOLLOWED = "dim_customer_key bigint, last_purchase date, loaded timestamp_ntz, lapsed boolean"


def member_purchases(lines: DataFrame, customers: DataFrame, dates: DataFrame, label: str = C.MEMBER_LABEL) -> DataFrame:
    """(dim_customer_key, last_purchase, loaded) of every line with which a member bought something."""
    members = customers.where(L.member_filter(label)).select("dim_customer_key")
    days = L.window_dates(dates, None, None).select("dim_date_key", F.col("full_date").alias("last_purchase"))
    bought = L.non_voucher(lines).where(F.col("sale_qty") > 0).join(F.broadcast(days), "dim_date_key")
    found = bought.select("dim_customer_key", "last_purchase", F.col("etl_loaded_at").alias("loaded"))
    return found.join(members, "dim_customer_key", "left_semi")


def follow_members(purchases: DataFrame, clock: str | None, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """FOLLOWED rows of the purchases that no later one followed in time.

    clock: when the newest line was loaded. A purchase that comes to light after its own time is up counts for nothing."""
    known = purchases.groupBy("dim_customer_key", "last_purchase").agg(F.min("loaded").alias("loaded"))
    later = Window.partitionBy("dim_customer_key").orderBy(F.desc("last_purchase")).rowsBetween(Window.unboundedPreceding, -1)
    due = F.date_add("last_purchase", quiet_days).cast("timestamp_ntz")
    last = known.withColumn("_later", F.min("loaded").over(later)).where((F.col("loaded") < due) & (F.col("_later").isNull() | (F.col("_later") >= due)))
    lapsed = F.coalesce(due <= F.lit(clock).cast("timestamp_ntz"), F.lit(False))
    return last.select("dim_customer_key", "last_purchase", "loaded", lapsed.alias("lapsed"))


class LapseAlerts:
    """foreachBatch handler that appends the alerts of each batch to a table under root.

    The stream holds the sale lines in load order. Repeated lines and the way lines fall into batches change nothing."""

    def __init__(self, customers: DataFrame, dates: DataFrame, root: str, quiet_days: int = QUIET_DAYS, label: str = C.MEMBER_LABEL):
        self.customers = customers
        self.dates = dates
        self.root = root.rstrip("/")
        self.quiet_days = quiet_days
        self.label = label

    def _followed(self, spark: SparkSession, batch_id: int) -> DataFrame:
        folder = f"{self.root}/followed/{batch_id:010d}"
        path = store.latest_complete(spark, folder)
        if path is None:
            raise RuntimeError(f"{folder} holds no complete rows; were files removed, or is the checkpoint another one's?")
        return spark.read.schema(FOLLOWED).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # as text, so that no time zone shifts it
        clock = batch.agg(F.max("etl_loaded_at").cast("string")).first()[0]
        purchases = member_purchases(batch, self.customers, self.dates, self.label)
        if batch_id > 0:
            purchases = purchases.unionByName(self._followed(spark, batch_id - 1).where("not lapsed").drop("lapsed"))
        store.publish_parquet(follow_members(purchases, clock, self.quiet_days), f"{self.root}/followed/{batch_id:010d}")
        lapsed = self._followed(spark, batch_id).where("lapsed")
        alerts = lapsed.select("dim_customer_key", "last_purchase", F.date_add("last_purchase", self.quiet_days).alias("alert_date"))
        alerts.write.mode("append").parquet(f"{self.root}/alerts")


def start_lapse_alerts(fact_stream: DataFrame, alerts: LapseAlerts, available_now: bool = False) -> StreamingQuery:
    """Raise alerts while lines stream in, each exactly once."""
    w = fact_stream.writeStream.foreachBatch(alerts).option("checkpointLocation", f"{alerts.root}/checkpoint")
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts handed over so far. A batch that ran again has added its alerts again; they count once."""
    if not store.path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").distinct()


def lapse_alerts_until_caught_up(fact_stream: DataFrame, customers: DataFrame, dates: DataFrame, root: str) -> DataFrame:
    """Process all lines there are and return every alert raised so far."""
    run_to_completion(start_lapse_alerts(fact_stream, LapseAlerts(customers, dates, root), available_now=True))
    return raised_alerts(fact_stream.sparkSession, root)
