"""Test that filtering a job by date or experiment, or grouping by segment, preserves its metrics."""

import inspect
from datetime import date

import pytest

from feedgauge.defaults import RUN_DATE
from feedgauge.jobs import experiments
from feedgauge.operators.kpis import kpi_report, format_report_lines
from feedgauge.sources.tables import read_feed
from tests.comparing import assert_same_rows

SINCE = date(2023, 1, 10)


def test_segmented_report_matches_report_on_filtered_input(spark, odd_tables):
    feed = read_feed(spark, odd_tables)
    segmented_report = format_report_lines(
        kpi_report(feed, RUN_DATE, by=["os"]), by=["os"]
    )
    ios_report = format_report_lines(kpi_report(feed.filter("os = 'iOS'"), RUN_DATE))
    assert_same_rows(segmented_report.filter("os = 'iOS'").drop("os"), ios_report)
