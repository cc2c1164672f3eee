from __future__ import annotations

import pytest

from tests.builders import write_raw_file, make_trip
from tests.compare import assert_same_rows, collect_records
from triplake.plans.diagnostics import (
    REDACTED,
    is_secret,
    settings_report,
    verify_write_round_trip,
)
from triplake.session import using_settings

# Fake credentials, for testing only.
SECRETS = {
    "spark.hadoop.fs.s3a.access.key": "made-up-1",
    "spark.hadoop.fs.azure.account.key.example.net": "made-up-2",
    "spark.executorEnv.STORE_ACCESS_KEY_ID": "made-up-3",
    "spark.example.url": "jdbc:postgresql://db.example/x?user=me&password=made-up-4",
    "spark.example.proxy": "https://me:made-up-5@proxy.example",
}


@pytest.mark.parametrize(
    "name", ["fs.s3a.endpoint", "fs.s3a.path.style.access", "spark.sql.warehouse.dir"]
)
def test_non_sensitive_settings_are_not_redacted(name):
    assert not is_secret(name, "http://store.example:9000")


def test_settings_report_redacts_secrets_and_shows_feed_readability(spark, lake, raw):
    def collect_report():
        return {
            row["name"]: row["value"]
            for row in collect_records(settings_report(spark, raw))
        }

    assert collect_report()["yellow"].startswith("not readable")
    write_raw_file(lake, "2024-06", [make_trip()] * 2)
    with using_settings(spark, SECRETS):
        report = collect_report()
    assert {report[name] for name in SECRETS} == {REDACTED}
    assert "made-up" not in str(report)
    assert report["yellow"] == "readable, 2 rows"
    assert report["spark.sql.session.timeZone"] == "America/Chicago"


def test_write_round_trip_overwrites_existing_table(spark, tmp_path):
    rows = [(1, " Zoë ", 30), (2**40, "", None)]
    columns = ["id", "name", "age"]
    verify_write_round_trip(spark, [(9, "earlier", 9)], columns, str(tmp_path))
    stored_df = verify_write_round_trip(spark, rows, columns, str(tmp_path)).read()
    assert stored_df.dtypes == [("id", "bigint"), ("name", "string"), ("age", "bigint")]
    assert_same_rows(stored_df, rows)
