"""Registry and runner for the reports, audits, graph analyses and models that read a lake's stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import bases, demand, fares, fleet, revenue, summaries, timing
from triplake.graph import communities, flows, paths, rank
from triplake.lake import Lake
from triplake.models import anomalies, forecast, tariff, zone_clusters
from triplake.plans.bronze import Bronze
from triplake.plans.gold import daily_table, hourly_table
from triplake.plans.loaded_files import read_committed
from triplake.plans.silver import trips_table
from triplake.quality import clocks, deliveries, layers, lineage, money, profile
from triplake.sources.dataset import MESSAGES_SCHEMA, ZONES_SCHEMA
from triplake.sources.raw import RawFolder

# Maps each analysis to the LakeInputs properties passed as its positional arguments.
INPUTS: dict[Callable[..., DataFrame], tuple[str, ...]] = {
    revenue.borough_revenue_rollup: ("daily", "zones"),
    revenue.top_zones_per_day: ("daily", "zones"),
    revenue.zone_rolling_revenue: ("daily",),
    revenue.monthly_revenue_bridge: ("daily",),
    revenue.airport_traffic_daily: ("trips", "zones"),
    revenue.origin_destination_matrix: ("trips",),
    demand.service_share_by_zone: ("daily",),
    demand.zone_monthly_growth: ("daily",),
    demand.weekday_hour_demand: ("hourly",),
    demand.zone_demand_spikes: ("hourly",),
    demand.zone_hourly_net_flow: ("trips",),
    fares.fare_by_distance_band: ("trips",),
    fares.route_fare_outliers: ("trips",),
    fares.tipping_by_payment_type: ("bronze",),
    fares.driver_pay_share: ("bronze",),
    fares.shared_ride_matching: ("bronze",),
    fleet.peak_concurrent_trips: ("trips",),
    fleet.dropoff_to_next_pickup: ("trips",),
    fleet.poolable_trips: ("trips",),
    bases.dispatch_base_activity: ("bronze",),
    bases.fhv_zone_demand_estimate: ("bronze",),
    timing.travel_time_percentiles: ("trips", "zones"),
    timing.fhvhv_wait_times: ("bronze", "zones"),
    summaries.approx_trip_quantiles: ("trips",),
    summaries.frequent_routes: ("trips",),
    summaries.stratified_trip_sample: ("trips",),
    layers.table_quality_checks: ("trips", "daily", "hourly", "zones"),
    layers.layer_reconciliation: ("bronze", "trips", "daily", "hourly"),
    layers.bronze_stale_months: ("raw", "bronze"),
    deliveries.late_rows_by_file: ("raw",),
    deliveries.feed_missing_days: ("raw",),
    deliveries.monthly_distance_drift: ("trips",),
    lineage.silver_file_lineage: ("raw",),
    lineage.resent_rows_by_file: ("raw",),
    profile.feed_column_profile: ("bronze",),
    money.fare_total_audit: ("bronze",),
    money.reversal_matching: ("bronze",),
    money.fhvhv_lost_revenue: ("bronze",),
    money.levies_by_month: ("bronze",),
    clocks.fhvhv_clock_audit: ("bronze",),
    clocks.change_feed_lag: ("messages",),
    rank.zone_flow_rank: ("trips",),
    flows.zone_catchment_groups: ("trips",),
    paths.airport_fastest_paths: ("trips", "zones"),
    communities.zone_communities: ("trips", "zones"),
    tariff.fare_rate_model: ("trips",),
    tariff.hourly_price_index: ("trips",),
    forecast.zone_demand_forecast: ("daily",),
    zone_clusters.zone_demand_clusters: ("hourly",),
    anomalies.trip_anomaly_scores: ("trips",),
}
ANALYSES = {analysis.__name__: analysis for analysis in INPUTS}


@dataclass(frozen=True)
class LakeInputs:
    """Lake inputs available to analyses. Tables are opened lazily, and a partially written table raises an error."""

    spark: SparkSession
    lake: Lake
    mixed_schemas: bool = False

    @property
    def raw(self) -> RawFolder:
        return RawFolder(self.spark, self.lake.raw, self.mixed_schemas)

    @property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, self.lake.bronze)

    @property
    def trips(self) -> DataFrame:
        return read_committed(trips_table(self.spark, self.lake.silver))

    @property
    def daily(self) -> DataFrame:
        return read_committed(daily_table(self.spark, self.lake.gold))

    @property
    def hourly(self) -> DataFrame:
        return read_committed(hourly_table(self.spark, self.lake.gold))

    @property
    def zones(self) -> DataFrame:
        return self.spark.read.schema(ZONES_SCHEMA).parquet(self.lake.zones)

    @property
    def messages(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(
            self.lake.change_messages
        )


def analyse(name: str, inputs: LakeInputs, **parameters: Any) -> DataFrame:
    """Run the named analysis, forwarding ``parameters`` such as ``max_gap_min`` as keyword arguments."""
    analysis = ANALYSES[name]
    return analysis(
        *[getattr(inputs, input_name) for input_name in INPUTS[analysis]], **parameters
    )
