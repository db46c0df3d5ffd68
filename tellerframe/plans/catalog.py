"""Every named job of the package, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerframe.plans import activity, atm, graph, holdings, profiles

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Activity and segments.
    "channel_activity_counts": activity.channel_activity_counts,
    "channel_activity_status": activity.channel_activity_status,
    "late_events": activity.late_events,
    "customer_activity_by_period": activity.customer_activity_by_period,
    "customer_feed_mix": activity.customer_feed_mix,
    "events_with_profile": activity.events_with_profile,
    "channel_transitions": activity.channel_transitions,
    "activity_by_wealth": activity.activity_by_wealth,
    "segment_product_uptake": activity.segment_product_uptake,
    "product_transitions": activity.product_transitions_job,
    "activity_log_scores": activity.activity_log_scores,
    "standardized_features": activity.standardized_features,
    "customer_segments": activity.customer_segments,
    "segment_centers": activity.segment_centers_job,
    "segment_projection_2d": activity.segment_projection_2d,
    # Payloads, ATM usage and region maps.
    "payload_fields": atm.payload_fields_job,
    "atm_transaction_types": atm.atm_transaction_types,
    "atm_events_per_zip": atm.atm_events_per_zip,
    "zip_event_lookup": atm.zip_event_lookup,
    "card_level_frequency": atm.card_level_frequency,
    "atm_usage_edges": atm.atm_usage_edges,
    "customer_atm_dot_export": atm.customer_atm_dot_export,
    "machine_customers": atm.machine_customers_job,
    "customer_machines": atm.customer_machines_job,
    "machine_users_by_snapshot": atm.machine_users_by_snapshot_job,
    "shared_atm_customers": atm.shared_atm_customers,
    "postal_region_mapping": atm.postal_region_mapping,
    "region_atm_map": atm.region_atm_map,
    "region_atm_flows": atm.region_atm_flows,
    "region_atm_usage": atm.region_atm_usage,
    "atm_zip_coverage": atm.atm_zip_coverage,
    "zip_machines": atm.zip_machines,
    "machine_zip_conflicts": atm.machine_zip_conflicts,
    "machine_zip_moves": atm.machine_zip_moves,
    "zip_account_conflicts": atm.zip_account_conflicts,
    "account_zip_conflicts": atm.account_zip_conflicts,
    "region_total_reconciliation": atm.region_total_reconciliation,
    "atm_payload_audit": atm.atm_payload_audit,
    # Profiles.
    "profile_cardinalities": profiles.profile_cardinalities,
    "approx_profile_cardinalities": profiles.approx_profile_cardinalities,
    "profiles_per_region": profiles.profiles_per_region,
    "region_customer_lists": profiles.region_customer_lists,
    "region_customer_counts": profiles.region_customer_counts,
    "members_by_snapshot": profiles.members_by_snapshot,
    "snapshot_region_customers": profiles.snapshot_region_customers,
    "approx_members_by_snapshot": profiles.approx_members_by_snapshot,
    "profile_at_snapshot": profiles.profile_at_snapshot,
    "snapshot_times": profiles.snapshot_times_job,
    "feed_partition_sizes": profiles.feed_partition_sizes,
    "region_postal_codes": profiles.region_postal_codes,
    "code_region_conflicts": profiles.code_region_conflicts,
    "profile_audit": profiles.profile_audit,
    "gender_asset_stats": profiles.gender_asset_stats,
    "profit_assets_regression": profiles.profit_assets_regression,
    "asset_bootstrap_intervals": profiles.asset_bootstrap_intervals,
    "customer_age": profiles.customer_age_job,
    "location_moves": profiles.location_moves_job,
    "current_customer_profile": profiles.current_customer_profile,
    # Holdings.
    "ingest_holdings": holdings.ingest_holdings,
    "ingest_holdings_with_tenure": holdings.ingest_holdings_with_tenure,
    "holdings_rejects": holdings.holdings_rejects,
    "holdings_field_widths": holdings.holdings_field_widths,
    "cohort_history": holdings.cohort_history_job,
    "tenure_cohort_history": holdings.tenure_cohort_history,
    "top_cohort_rows": holdings.top_cohort_rows,
    "existing_members": holdings.existing_members_job,
    "panel_balance": holdings.panel_balance_job,
    "holdings_monthly_holders": holdings.holdings_monthly_holders,
    "holdings_product_changes": holdings.holdings_product_changes,
    "product_retention": holdings.product_retention_job,
    "next_product_ranking": holdings.next_product_ranking,
    # Social graph.
    "build_social_graph": graph.build_social_graph,
    "in_degrees": graph.in_degrees_job,
    "follow_edge_count": graph.follow_edge_count,
    "youngest_vertex_age": graph.youngest_vertex_age,
    "mutual_pairs": graph.mutual_pairs_job,
    "three_hop_walks": graph.three_hop_walks_job,
    "friend_heavy_walks": graph.friend_heavy_walks,
    "filtered_subgraph": graph.filtered_subgraph,
    "younger_follows_older": graph.younger_follows_older,
    "bfs_shortest_paths": graph.bfs_shortest_paths,
    "bfs_filtered_paths": graph.bfs_filtered_paths,
    "influence_ranking": graph.influence_ranking,
    "friend_circles": graph.friend_circles,
    "friend_suggestions": graph.friend_suggestions,
    "graph_round_trip": graph.graph_round_trip,
}
