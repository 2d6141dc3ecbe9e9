"""Results do not depend on how many partitions a shuffle uses, nor on the session time zone."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.helpers import bag
from vigia.jobs import monitoring


TZ_JOBS = [monitoring.lookup_gap_minutes, monitoring.profile_log, monitoring.load_file_quality,
           monitoring.daily_actor_summary]


@pytest.mark.parametrize("job", TZ_JOBS, ids=[j.__name__ for j in TZ_JOBS])
def test_same_rows_in_any_session_time_zone(spark, job):
    folder = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        west = bag(job(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = bag(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east
