"""Physical plans: filters and column pruning reach the scans, and no Python runs per row."""

from __future__ import annotations

import re

from oracle import data_dir
from tellerframe.plans import activity, atm, profiles


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_counts_read_only_the_needed_columns(spark, capsys):
    plan = _plan(activity.channel_activity_counts(spark, data_dir("sf0.001")), capsys)
    assert _read_schemas(plan) == ["struct<actor_id:string,theme:string>"]
    assert "Python" not in plan and "ArrowEval" not in plan


def test_snapshot_filters_reach_the_profile_scan(spark, capsys):
    plan = _plan(activity.status_rows(spark, data_dir("sf0.001")), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert sum("EqualTo(partition_time" in p for p in pushed) == 2
    assert all("aum" not in s and "birth_time" not in s for s in _read_schemas(plan))


def test_feed_filter_reaches_the_event_scan(spark, capsys):
    plan = _plan(atm.atm_usage_edges(spark, data_dir("sf0.001")), capsys)
    assert "EqualTo(theme,atm)" in plan
    assert _read_schemas(plan) == ["struct<actor_id:string,channel_id:string,theme:string>"]


def test_payload_paths_are_parsed_without_python(spark, capsys):
    plan = _plan(atm.payload_fields_job(spark, data_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The parse runs inside the generated (starred) projection over the scan.
    assert "* Project" in plan


def test_audits_read_their_tables_once(spark, capsys):
    for job in (atm.atm_payload_audit, atm.region_total_reconciliation, profiles.profile_audit):
        # After the one read, every check works on a checkpointed table.
        schemas = _read_schemas(_plan(job(spark, data_dir("sf0.001")), capsys))
        assert not any("attrs" in s or "customer_id" in s for s in schemas)


def test_region_lists_combine_before_the_shuffle(spark, capsys):
    plan = _plan(profiles.region_customer_lists(spark, data_dir("sf0.001")), capsys)
    # The (region, customer) counts are partially aggregated before the first exchange.
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[:first_exchange] or plan.count("HashAggregate") >= 2
