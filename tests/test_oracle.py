"""Each job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import data_dir, diff, duck
from tellerframe.plans import activity, atm, graph, holdings, profiles

CASES = [
    (activity.channel_activity_counts, activity.CHANNEL_ACTIVITY_COUNTS_SQL),
    (activity.late_events, activity.LATE_EVENTS_SQL),
    (activity.customer_activity_by_period, activity.CUSTOMER_ACTIVITY_BY_PERIOD_SQL),
    (activity.customer_feed_mix, activity.CUSTOMER_FEED_MIX_SQL),
    (activity.activity_by_wealth, activity.ACTIVITY_BY_WEALTH_SQL),
    (activity.channel_transitions, activity.CHANNEL_TRANSITIONS_SQL),
    (activity.channel_activity_status, activity.CHANNEL_ACTIVITY_STATUS_SQL),
    (activity.product_transitions_job, activity.PRODUCT_TRANSITIONS_SQL),
    (activity.activity_log_scores, activity.ACTIVITY_LOG_SCORES_SQL),
    (activity.standardized_features, activity.STANDARDIZED_FEATURES_SQL),
    (profiles.gender_asset_stats, profiles.GENDER_ASSET_STATS_SQL),
    (profiles.profit_assets_regression, profiles.PROFIT_ASSETS_REGRESSION_SQL),
    (atm.atm_transaction_types, atm.ATM_TRANSACTION_TYPES_SQL),
    (atm.atm_events_per_zip, atm.ATM_EVENTS_PER_ZIP_SQL),
    (atm.zip_event_lookup, atm.ZIP_EVENT_LOOKUP_SQL),
    (atm.card_level_frequency, atm.CARD_LEVEL_FREQUENCY_SQL),
    (atm.atm_usage_edges, atm.ATM_USAGE_EDGES_SQL),
    (atm.customer_atm_dot_export, atm.CUSTOMER_ATM_DOT_EXPORT_SQL),
    (atm.machine_customers_job, atm.MACHINE_CUSTOMERS_SQL),
    (atm.customer_machines_job, atm.CUSTOMER_MACHINES_SQL),
    (atm.machine_users_by_snapshot_job, atm.MACHINE_USERS_BY_SNAPSHOT_SQL),
    (atm.shared_atm_customers, atm.SHARED_ATM_CUSTOMERS_SQL),
    (atm.region_atm_map, atm.REGION_ATM_MAP_SQL),
    (atm.postal_region_mapping, atm.POSTAL_REGION_MAPPING_SQL),
    (atm.atm_zip_coverage, atm.ATM_ZIP_COVERAGE_SQL),
    (atm.zip_machines, atm.ZIP_MACHINES_SQL),
    (atm.machine_zip_conflicts, atm.MACHINE_ZIP_CONFLICTS_SQL),
    (atm.machine_zip_moves, atm.MACHINE_ZIP_MOVES_SQL),
    (atm.zip_account_conflicts, atm.ZIP_ACCOUNT_CONFLICTS_SQL),
    (atm.account_zip_conflicts, atm.ACCOUNT_ZIP_CONFLICTS_SQL),
    (atm.region_total_reconciliation, atm.REGION_TOTAL_RECONCILIATION_SQL),
    (atm.region_atm_usage, atm.REGION_ATM_USAGE_SQL),
    (atm.region_atm_flows, atm.REGION_ATM_FLOWS_SQL),
    (atm.payload_fields_job, atm.PAYLOAD_FIELDS_SQL),
    (atm.atm_payload_audit, atm.ATM_PAYLOAD_AUDIT_SQL),
    (profiles.region_postal_codes, profiles.REGION_POSTAL_CODES_SQL),
    (profiles.code_region_conflicts, profiles.CODE_REGION_CONFLICTS_SQL),
    (profiles.feed_partition_sizes, profiles.FEED_PARTITION_SIZES_SQL),
    (profiles.snapshot_times_job, profiles.SNAPSHOT_TIMES_SQL),
    (profiles.profile_audit, profiles.PROFILE_AUDIT_SQL),
    (profiles.profile_cardinalities, profiles.PROFILE_CARDINALITIES_SQL),
    (profiles.profiles_per_region, profiles.PROFILES_PER_REGION_SQL),
    (profiles.region_customer_lists, profiles.REGION_CUSTOMER_LISTS_SQL),
    (profiles.members_by_snapshot, profiles.MEMBERS_BY_SNAPSHOT_SQL),
    (profiles.snapshot_region_customers, profiles.SNAPSHOT_REGION_CUSTOMERS_SQL),
    (profiles.profile_at_snapshot, profiles.PROFILE_AT_SNAPSHOT_SQL),
    (profiles.customer_age_job, profiles.CUSTOMER_AGE_SQL),
    (profiles.location_moves_job, profiles.LOCATION_MOVES_SQL),
    (graph.build_social_graph, graph.BUILD_SOCIAL_GRAPH_SQL),
    (graph.in_degrees_job, graph.IN_DEGREES_SQL),
    (graph.follow_edge_count, graph.FOLLOW_EDGE_COUNT_SQL),
    (graph.youngest_vertex_age, graph.YOUNGEST_VERTEX_AGE_SQL),
    (graph.mutual_pairs_job, graph.MUTUAL_PAIRS_SQL),
    (graph.three_hop_walks_job, graph.THREE_HOP_WALKS_SQL),
    (graph.friend_heavy_walks, graph.FRIEND_HEAVY_WALKS_SQL),
    (graph.filtered_subgraph, graph.FILTERED_SUBGRAPH_SQL),
    (graph.younger_follows_older, graph.YOUNGER_FOLLOWS_OLDER_SQL),
    (graph.bfs_shortest_paths, graph.BFS_SHORTEST_PATHS_SQL),
    (graph.bfs_filtered_paths, graph.BFS_FILTERED_PATHS_SQL),
    (graph.friend_circles, graph.FRIEND_CIRCLES_SQL),
    (graph.friend_suggestions, graph.FRIEND_SUGGESTIONS_SQL),
    (graph.graph_round_trip, graph.GRAPH_ROUND_TRIP_SQL),
    (holdings.cohort_history_job, holdings.COHORT_HISTORY_SQL),
    (holdings.tenure_cohort_history, holdings.TENURE_COHORT_HISTORY_SQL),
    (holdings.top_cohort_rows, holdings.TOP_COHORT_ROWS_SQL),
    (holdings.existing_members_job, holdings.EXISTING_MEMBERS_SQL),
    (holdings.panel_balance_job, holdings.PANEL_BALANCE_SQL),
    (holdings.holdings_monthly_holders, holdings.HOLDINGS_MONTHLY_HOLDERS_SQL),
    (holdings.ingest_holdings, holdings.INGEST_HOLDINGS_SQL),
    (holdings.ingest_holdings_with_tenure, holdings.INGEST_HOLDINGS_WITH_TENURE_SQL),
    (holdings.holdings_field_widths, holdings.HOLDINGS_FIELD_WIDTHS_SQL),
    (holdings.holdings_rejects, holdings.HOLDINGS_REJECTS_SQL),
    (holdings.product_retention_job, holdings.PRODUCT_RETENTION_SQL),
    (holdings.holdings_product_changes, holdings.HOLDINGS_PRODUCT_CHANGES_SQL),
    (profiles.region_customer_counts, profiles.REGION_CUSTOMER_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    con = duck(folder)
    assert diff(job(spark, folder), con, sql, digits=8) is None


def test_sorted_outputs_are_sorted(spark):
    folder = data_dir("sf0.001")
    ids = [r[0] for r in activity.channel_activity_status(spark, folder).select("actor_id").collect()]
    assert ids == sorted(ids)
    rows = atm.card_level_frequency(spark, folder).collect()
    keys = [(-r["events"], r["card_level"]) for r in rows]
    assert keys == sorted(keys)
    cust = [r["ncodpers"] for r in holdings.cohort_history_job(spark, folder).collect()]
    assert cust == sorted(cust)
