"""Check that a cluster is configured to read and write the lake."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from triplake.schemas import BOOLEAN, STRING, local_frame, schema_of
from triplake.scratch import CHECKPOINT_SETTING
from triplake.session import run_concurrently
from triplake.sources.dataset import Dataset
from triplake.sources.feeds import ALL_FEEDS, Feed, FeedReader
from triplake.sources.table import TABLE_FORMAT_KEY, Table

REDACTED = "<hidden>"
SETTINGS_SCHEMA = schema_of(scope=STRING, name=STRING, value=STRING, is_hidden=BOOLEAN)

# Settings that are reported even when not explicitly set, because their defaults matter.
ALWAYS_LISTED = (
    "spark.sql.session.timeZone",
    "spark.sql.ansi.enabled",
    "spark.sql.adaptive.enabled",
    "spark.sql.shuffle.partitions",
    "spark.sql.catalogImplementation",
    "spark.sql.catalog.spark_catalog",
    "spark.sql.extensions",
    "spark.sql.warehouse.dir",
)
LISTED_IF_UNSET = (
    "spark.jars",
    "spark.jars.packages",
    CHECKPOINT_SETTING,
    TABLE_FORMAT_KEY,
)
STORAGE_SETTINGS = (
    "fs.defaultFS",
    "fs.s3a.endpoint",
    "fs.s3a.path.style.access",
    "fs.s3a.connection.ssl.enabled",
)

_SECRET_WORDS = r"secret|passw|pwd|passphrase|token|credential|authorization|signature|key\b|keyid|\bsas\b|\bsig\b"
_SECRET_NAME = re.compile(_SECRET_WORDS, re.IGNORECASE)
# Matches a secret embedded in a value: credentials in a URL, or a key-value pair with a sensitive key.
_EMBEDDED_SECRET = re.compile(
    rf"://\S*:\S*@|(?:{_SECRET_WORDS})[\w.-]*[\"']?\s*[=:]", re.IGNORECASE
)


def is_secret(name: str, value: str | None) -> bool:
    """Return whether a setting may contain a credential, erring on the side of redaction."""
    if value is None:
        return False
    return bool(
        _SECRET_NAME.search(name.replace("_", "."))
        or _EMBEDDED_SECRET.search(value.replace("_", "."))
    )


def settings_report(spark: SparkSession, source: FeedReader | None = None) -> DataFrame:
    """Report the effective session and storage settings with secrets redacted, and whether each feed is readable."""
    scopes = {
        "runtime": {
            "spark.version": spark.version,
            "parallelism": str(spark.sparkContext.defaultParallelism),
        },
        "session": _session_settings(spark),
        "storage": _storage_settings(spark),
        "access": (
            dict(
                run_concurrently(
                    spark, lambda feed: _probe_feed(source, feed), ALL_FEEDS
                )
            )
            if source
            else {}
        ),
    }
    rows = [
        (
            (scope, name, REDACTED, True)
            if is_secret(name, value)
            else (scope, name, value, False)
        )
        for scope, settings in scopes.items()
        for name, value in sorted(settings.items())
    ]
    return local_frame(spark, rows, SETTINGS_SCHEMA)


def _session_settings(spark: SparkSession) -> dict[str, str | None]:
    return {
        **dict.fromkeys(LISTED_IF_UNSET),
        **dict(spark.sparkContext.getConf().getAll()),
        **spark.conf.getAll,
        **{name: spark.conf.get(name) for name in ALWAYS_LISTED},
    }


def _storage_settings(spark: SparkSession) -> dict[str, str | None]:
    """Return ``STORAGE_SETTINGS`` and any Hadoop overrides, without variable expansion as it could leak a secret."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    writer = spark._jvm.java.io.StringWriter()
    spark._jvm.org.apache.hadoop.conf.Configuration.dumpConfiguration(
        hadoop_conf, writer
    )
    properties = json.loads(writer.toString())["properties"]
    overridden_keys = [
        entry["key"]
        for entry in properties
        if not entry["resource"].endswith("-default.xml")
    ]
    return {
        name: hadoop_conf.getRaw(name) for name in (*STORAGE_SETTINGS, *overridden_keys)
    }


def _probe_feed(source: FeedReader, feed: Feed) -> tuple[str, str]:
    """Check read access by counting a feed's rows, which also verifies the executors' credentials."""
    try:
        return feed.name, f"readable, {source.read(feed).count()} rows"
    except (PySparkException, Py4JError, OSError) as error:
        return feed.name, f"not readable: {' '.join(str(error).splitlines()[:2])}"


def verify_write_round_trip(
    spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str], path: str
) -> Table:
    """Overwrite the table at ``path`` with a few local rows, and raise if the rows read back differ."""
    df = spark.createDataFrame(rows, list(columns))
    table = Table(spark, path, df.schema)
    table.overwrite(df)
    actual_rows = table.read().take(len(rows) + 1)
    if sorted(repr(tuple(row)) for row in actual_rows) != sorted(
        repr(tuple(row)) for row in rows
    ):
        raise OSError(f"The rows read from {path} are not those that were written.")
    return table


def session_settings_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effective session and storage settings with secrets redacted, and whether each feed is readable."""
    return settings_report(spark, Dataset(spark, data_dir))
