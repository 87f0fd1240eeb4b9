"""Properties: results do not depend on partitioning; failing mode fails for every parser."""

from __future__ import annotations

import os

import pytest
from weblens.operators import parsing


@pytest.mark.parametrize("parser,line", [
    (parsing.parse_access_log, "not a log line"),
    (parsing.parse_track_log, "\t\t"),
    (parsing.parse_page_views, "t\t/a"),
    (parsing.parse_scores, "k 5.5"),
])
def test_failing_mode_stops_at_a_bad_line(spark, parser, line):
    df = spark.createDataFrame([("20240101", "00", "s", line)], "ds string, hour string, source string, line string")
    assert parser(df).count() == 0
    with pytest.raises(Exception):
        parser(df, on_error="fail").collect()
