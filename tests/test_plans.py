"""What the plans of the message statistics move between tasks."""

from __future__ import annotations

import re

import pytest

from parley.operators import analytics, sketches
from tests.rows import table


@pytest.mark.parametrize("statistic", [
    analytics.flag_empty, analytics.room_daily_activity, analytics.user_activity,
    analytics.message_length_stats, sketches.approx_length_quantiles])
def test_text_is_measured_before_the_shuffle(spark, tmp_path, capsys, statistic):
    path = str(tmp_path / "messages")
    table(spark, "messages", []).write.parquet(path)
    statistic(spark.read.parquet(path)).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("content#" in columns for columns in moved)
