"""Deduplication, validation and upsert jobs for a shop's CSV export of order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.parsing import with_pushdown_barrier, parse_as, parse_time
from triplake.operators.dedupe import deduplicate_by_key, latest_per_key
from triplake.operators.frames import union_all
from triplake.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, schema_of
from triplake.scratch import cached, new_scratch_path
from triplake.session import run_concurrently
from triplake.sources.csv import MALFORMED, PARSERS, ValueType, read_csv, split_line
from triplake.sources.dataset import ORDER_LINES_SCHEMA, Dataset
from triplake.sources.journal import TableJournal
from triplake.sources.table import Table

CUSTOMER = "CustomerID"
DEFAULT_BUCKETS = 16
ORDERS_SCHEMA = schema_of(
    OrderNo=STRING,
    Sku=STRING,
    Description=STRING,
    Quantity=LONG,
    OrderedAt=TIMESTAMP,
    UnitPrice=DOUBLE,
    CustomerID=STRING,
    ShipRegion=STRING,
)
LATEST_SCHEMA = schema_of(
    CustomerID=STRING,
    line_no=LONG,
    OrderNo=STRING,
    Sku=STRING,
    Description=STRING,
    ordered_at=TIMESTAMP,
)
_RECENCY = ("ordered_at", "line_no")

# Accepted formats for the quantity and price fields.
QUANTITY_PATTERN = r"-?[0-9]{1,18}"
PRICE_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def dedupe_csv(
    spark: SparkSession, source: str, target: str, keys: Sequence[str] = (CUSTOMER,)
) -> Table:
    """Read a CSV with inferred types, deduplicate it by ``keys`` and overwrite the table at ``target``."""
    deduped_df = deduplicate_by_key(read_csv(spark, source, infer_types=True), keys)
    table = Table(spark, target, deduped_df.schema)
    table.overwrite(deduped_df)
    return table


def dedupe_csv_as_text(
    spark: SparkSession, source: str, target: str, keys: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Deduplicate a CSV by ``keys``, overwrite ``target`` with plain all-string Parquet files and read them back."""
    deduped_df = deduplicate_by_key(read_csv(spark, source), keys)
    deduped_df.write.mode("overwrite").parquet(target)
    return spark.read.schema(deduped_df.schema).parquet(target)


def with_stable_types(orders: DataFrame) -> DataFrame:
    """Cast orders with inferred types to a fixed schema. Values that can't be converted become null."""
    dtypes = dict(orders.dtypes)

    def cast_column(name: str) -> Column:
        column, inferred_type = F.col(name), dtypes[name]
        if name == "OrderedAt":
            return (
                column
                if inferred_type == "timestamp"
                else PARSERS[ValueType.TIME](column.cast("string"))
            )
        if name == "UnitPrice":
            return (
                column
                if inferred_type == "double"
                else PARSERS[ValueType.DECIMAL](column.cast("string"))
            )
        return column.cast("string")

    return orders.select(
        [cast_column(name).alias(name) for name in ORDERS_SCHEMA.names]
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    fields = with_pushdown_barrier(split_line(F.col("line_text"), ORDERS_SCHEMA.names))
    return lines.withColumn("fields", fields).select("line_no", "line_text", "fields.*")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into typed columns and set ``reason`` to the first failed check, or null if valid."""
    typed_df = _parse_fields(lines).withColumns(
        {
            "Quantity": parse_as(F.col("Quantity"), QUANTITY_PATTERN, "bigint"),
            "OrderedAt": parse_time(F.col("OrderedAt"), " "),
            "UnitPrice": parse_as(F.col("UnitPrice"), PRICE_PATTERN, "double"),
        }
    )
    reason = (
        F.when(F.col("line_text") == "", "empty_line")
        .when(F.isnotnull(MALFORMED), "field_count")
        .when(F.isnull("Quantity"), "bad_quantity")
        .when(F.isnull("OrderedAt"), "bad_time")
        .when(F.isnull("UnitPrice"), "bad_price")
        .when(F.isnull(CUSTOMER), "no_customer")
    )
    return typed_df.withColumn("reason", reason)


def load_validated(
    lines: DataFrame, orders_path: str, quarantine_path: str
) -> tuple[Table, Table]:
    """Write valid lines as typed orders and quarantine the rest unchanged, with their rejection reason."""
    spark = lines.sparkSession
    parsed_df = validate_lines(lines)
    orders = Table(spark, orders_path, schema_of(ORDERS_SCHEMA, line_no=LONG))
    quarantine = Table(
        spark, quarantine_path, schema_of(ORDER_LINES_SCHEMA, reason=STRING)
    )
    outputs = [
        (orders, parsed_df.filter("reason IS NULL")),
        (quarantine, parsed_df.filter("reason IS NOT NULL")),
    ]
    run_concurrently(spark, lambda output: Table.overwrite(*output), outputs)
    return orders, quarantine


class LatestOrders:
    """A persisted table of each customer's latest order line.

    Customers are hash-partitioned into buckets, and the first batch fixes the bucket count. Each batch is first
    compared against three stored columns of the affected buckets. Only buckets with a superseded row are rewritten;
    new customers in the other buckets are appended.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.table = Table(
            spark, path, schema_of(LATEST_SCHEMA, bucket=INT), ("bucket",)
        )
        self._buckets = buckets

    def read(self) -> DataFrame:
        return self.table.read_or_empty().select(LATEST_SCHEMA.names)

    def upsert(self, lines: DataFrame) -> None:
        """Upsert a batch of numbered CSV lines. Batches may arrive out of order or be replayed."""
        journal = TableJournal(self.table)
        buckets = journal.progress().get("buckets", self._buckets)
        orders = _parse_fields(lines).filter(F.isnotnull(CUSTOMER))
        orders = orders.withColumns(
            {
                "ordered_at": parse_time(F.col("OrderedAt"), " "),
                "bucket": F.pmod(F.hash(CUSTOMER), buckets),
            }
        )
        batch = latest_per_key(
            orders.select(self.table.schema.names), [CUSTOMER], _RECENCY
        )
        with cached(batch), cached(self._winners(batch)) as upserts:
            # Both writes are idempotent, so a batch that fails between them can simply be retried.
            stale_buckets = self.table.partitions_of(
                upserts.filter("stored IS NOT NULL")
            )
            needs_rewrite = F.col("bucket").isin(
                [bucket for (bucket,) in stale_buckets]
            )
            if stale_buckets:
                retained_df = self.table.read_partitions(stale_buckets).join(
                    upserts, CUSTOMER, "left_anti"
                )
                journal.replace_partitions(
                    union_all([retained_df, upserts.filter(needs_rewrite)]),
                    {"buckets": buckets},
                )
            journal.append(upserts.filter(~needs_rewrite), {"buckets": buckets})

    def _winners(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert: those for new customers or newer than the customer's ``stored`` row."""
        existing_df = self.table.read_partitions(self.table.partitions_of(batch))
        joined_df = batch.join(
            existing_df.select(CUSTOMER, F.struct(*_RECENCY).alias("stored")),
            CUSTOMER,
            "left",
        )
        return joined_df.filter(
            F.isnull("stored") | (F.struct(*_RECENCY) > F.col("stored"))
        )


def orders_csv_validate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines against the declared schema and return the quarantined ones with their reasons."""
    out_dir = new_scratch_path(spark, "orders")
    _, quarantine = load_validated(
        Dataset(spark, data_dir).order_lines(),
        f"{out_dir}/orders",
        f"{out_dir}/quarantine",
    )
    return quarantine.read()


def orders_latest_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export in two batches and return each customer's latest order line."""
    lines = Dataset(spark, data_dir).order_lines()
    median_line_no = lines.agg(F.percentile_approx("line_no", 0.5, 100)).first()[0] or 0
    latest_orders = LatestOrders(spark, new_scratch_path(spark, "latest_orders"))
    latest_orders.upsert(lines.filter(F.col("line_no") <= median_line_no))
    latest_orders.upsert(lines.filter(F.col("line_no") > median_line_no))
    return latest_orders.read()
