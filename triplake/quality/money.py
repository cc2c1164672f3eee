"""Financial audits: mismatched totals, charge reversals, underreported revenue and levies to remit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.numbers import is_finite, sum_if
from triplake.functions.times import date_key, month_key
from triplake.operators.frames import union_all
from triplake.plans.silver import clean_trips
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import FHVHV, GREEN, TAXI_FEEDS, YELLOW, FeedReader

# The charges that make up the total of a metered trip.
_METER_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)
CHARGES = {
    YELLOW: (*_METER_CHARGES, "Airport_fee"),
    GREEN: (*_METER_CHARGES, "ehail_fee"),
}

# The charges that a service collects on behalf of the state, a fund or an airport.
_METER_LEVIES = ("mta_tax", "improvement_surcharge", "congestion_surcharge")
LEVIES = {
    YELLOW: (*_METER_LEVIES, "Airport_fee"),
    GREEN: _METER_LEVIES,
    FHVHV: ("sales_tax", "bcf", "congestion_surcharge", "airport_fee"),
}


def _null_safe_sum(columns: tuple[str, ...]) -> str:
    return " + ".join(f"coalesce({column}, 0)" for column in columns)


def fare_total_audit(source: FeedReader, tolerance: float = 0.005) -> DataFrame:
    """Report how often and by how much totals differ from the sum of charges, per taxi feed and meter vendor."""
    differences_df = union_all(
        source.read(feed).selectExpr(
            f"'{feed.name}' AS feed",
            "VendorID AS vendor_id",
            f"total_amount - ({_null_safe_sum(charges)}) AS gap",
        )
        for feed, charges in CHARGES.items()
    )
    return (
        differences_df.filter(is_finite("gap"))
        .groupBy("feed", "vendor_id")
        .agg(
            F.count("*").alias("rows_checked"),
            F.count_if(F.col("gap") > tolerance).alias("rows_over"),
            F.count_if(F.col("gap") < -tolerance).alias("rows_under"),
            sum_if(F.abs("gap") > tolerance, F.abs("gap")).alias("absolute_gap"),
        )
    )


def reversal_matching(source: FeedReader) -> DataFrame:
    """Count reversals (negative totals) with and without a matching charge, per taxi feed and day.

    Rows with the same match key are interchangeable, so counting charges and reversals pairs them without a join.
    """
    transactions_df = union_all(
        source.read(feed).selectExpr(
            f"'{feed.name}' AS feed",
            "VendorID",
            f"{feed.pickup} AS pickup",
            f"{feed.dropoff} AS dropoff",
            feed.pickup_zone,
            feed.dropoff_zone,
            "abs(total_amount) AS amount",
            "total_amount < 0 AS is_reversal",
        )
        for feed in TAXI_FEEDS
    )
    matched_count = F.least("charges", "reversals")
    return (
        transactions_df.filter(is_finite("amount") & (F.col("amount") > 0))
        .groupBy(transactions_df.drop("is_reversal").columns)
        .agg(
            F.count_if(~F.col("is_reversal")).alias("charges"),
            F.count_if("is_reversal").alias("reversals"),
        )
        .filter("reversals > 0")
        .groupBy("feed", date_key("pickup").alias("pickup_date"))
        .agg(
            F.sum("reversals").alias("reversals"),
            F.sum(matched_count).alias("matched"),
            F.sum(F.col("reversals") - matched_count).alias("unmatched"),
            F.sum(matched_count * F.col("amount")).alias("voided_amount"),
        )
    )


def fhvhv_lost_revenue(source: FeedReader) -> DataFrame:
    """Compute the daily FHVHV revenue that goes unreported because a null charge makes a trip's total 0."""
    has_null_charge = F.expr(
        " OR ".join(f"{column} IS NULL" for column in FHVHV.total_terms)
    )
    return (
        clean_trips(source, [FHVHV], carry=FHVHV.total_terms)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(has_null_charge).alias("incomplete_trips"),
            F.sum("total_amount").alias("reported_revenue"),
            sum_if(has_null_charge, F.expr(_null_safe_sum(FHVHV.total_terms))).alias(
                "lost_revenue"
            ),
        )
        .withColumn("full_revenue", F.col("reported_revenue") + F.col("lost_revenue"))
    )


def levies_by_month(source: FeedReader) -> DataFrame:
    """Sum the charged and refunded amounts of each levy on valid silver trips, by service and pickup month.

    ``unreported_trips`` counts trips with no finite levy amount, so ``net_amount`` may understate what is owed.
    """
    levy_dfs = []
    for feed, levies in LEVIES.items():
        keys = ["service_type", "pickup_month"]
        trips_df = clean_trips(source, [feed], carry=levies).withColumn(
            "pickup_month", month_key("pickup_date")
        )
        monthly_df = trips_df.groupBy(keys).agg(
            *[_levy_metrics(levy).alias(levy.lower()) for levy in levies]
        )
        levy_dfs.append(
            monthly_df.unpivot(keys, None, "levy", "figures").select(
                *keys, "levy", "figures.*"
            )
        )
    return union_all(levy_dfs).withColumn(
        "net_amount", F.col("charged") - F.col("refunded")
    )


def _levy_metrics(levy: str) -> Column:
    amount = F.when(is_finite(levy), F.col(levy))
    return F.struct(
        F.count_if(amount > 0).alias("charged_trips"),
        F.count_if(amount.isNull()).alias("unreported_trips"),
        sum_if(amount > 0, amount).alias("charged"),
        sum_if(amount < 0, -amount).alias("refunded"),
    )


def fare_total_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much taxi trip totals differ from the sum of charges, per meter vendor."""
    return fare_total_audit(Dataset(spark, data_dir))


def reversal_matching_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match taxi reversals to the charges they void, and count refunds with no matching charge."""
    return reversal_matching(Dataset(spark, data_dir))


def fhvhv_lost_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FHVHV revenue that goes unreported because a null charge makes a trip's total zero."""
    return fhvhv_lost_revenue(Dataset(spark, data_dir))


def levies_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly taxes and surcharges that each service collected and must remit."""
    return levies_by_month(Dataset(spark, data_dir))
