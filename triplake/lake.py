"""Directory layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from triplake.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Paths of the raw, bronze, silver and gold layers under a root on any Hadoop-compatible file system."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the session's shared scratch directory."""
        return cls(new_scratch_path(spark, "lake"))

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def zones(self) -> str:
        return f"{self.raw}/taxi_zones"

    @property
    def change_messages(self) -> str:
        return f"{self.raw}/trip_changes"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"
