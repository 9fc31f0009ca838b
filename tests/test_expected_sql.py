"""Every job that has an expected-result SQL statement beside it returns exactly what the SQL returns."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import diff, duck_rows

MODULES = ["logs", "activity", "orders", "alerts", "engagement", "sales", "dashboard", "streams"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"shoppulse.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((m, job))
    return out


PAIRS = _pairs()
# The statements of jobs with parameters are written for these values.
SEARCH = {"date": "2024-03-05", "keyword": "widget"}
ARGUMENTS = {"realtime_total": {"date": "2024-03-05"}, "realtime_hour": {"date": "2024-03-05"},
             "sale_detail_search": SEARCH, "sale_detail_page": SEARCH, "sale_age_share": SEARCH, "sale_gender_share": SEARCH,
             "sale_level_share": SEARCH, "sale_detail_level_search": SEARCH | {"level": 3}}
# Jobs that carry most of the dirty-data handling; also checked on the odd tables.
DIRTY = {"parse_startup_logs", "parse_event_logs", "log_rejects", "ingest_quality_daily", "dau_backfill",
         "order_backfill", "order_rejects", "order_state_current", "binlog_table_flatten", "alert_windows",
         "alert_stream", "device_sessions", "user_info_current", "binlog_column_inventory",
         "order_history", "order_cancellation_daily", "order_topic_stream", "alerted_account_orders_daily",
         "late_event_report", "dashboard_headline_daily", "sale_line_outcomes", "buyer_value_segments", "session_length_distribution", "alert_repeat_devices"}


def test_every_module_has_expected_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_matches_expected_sql(spark, small_dir, duck_small, module, job):
    mod = importlib.import_module(f"shoppulse.plans.{module}")
    got = getattr(mod, job)(spark, small_dir, **ARGUMENTS.get(job, {})).collect()
    want = duck_rows(duck_small, getattr(mod, job.upper() + "_SQL"))
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("module,job", [p for p in PAIRS if p[1] in DIRTY], ids=[j for _, j in PAIRS if j in DIRTY])
def test_matches_expected_sql_on_dirty_rows(spark, odd_dir, duck_odd, module, job):
    mod = importlib.import_module(f"shoppulse.plans.{module}")
    got = getattr(mod, job)(spark, odd_dir).collect()
    want = duck_rows(duck_odd, getattr(mod, job.upper() + "_SQL"))
    assert not diff(got, want), diff(got, want)
