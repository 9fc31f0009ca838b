"""Typing a topic and putting rejected logs aside take one pass and lose nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoppulse.operators import logs
from shoppulse.plans import logs as log_jobs
from shoppulse.sources.tables import app_requests
from tests.compare import diff


def test_rejected_logs_lie_beside_the_parsed_ones(spark, odd_dir, tmp_path):
    want = logs.log_rejects(app_requests(spark, odd_dir)).collect()
    ids = [r["req_id"] for r in want]
    for job in (log_jobs.parse_startup_logs, log_jobs.parse_event_logs):
        path = str(tmp_path / job.__name__)
        ids += [r["req_id"] for r in job(spark, odd_dir, table=path).collect()]
        table = spark.read.parquet(path)
        assert want and not diff(table.where("rejected = 'true'").select(*logs.REJECT_COLUMNS).collect(), want)
        assert table.where("rejected = 'false' and log_string is not null").count() == 0
    # Every delivery is in exactly one of the three.
    assert sorted(ids) == [r[0] for r in app_requests(spark, odd_dir).select("req_id").distinct().orderBy(F.col("req_id")).collect()]
