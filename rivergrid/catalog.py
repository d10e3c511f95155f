"""Every job of the library by name, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from rivergrid.plans import distances, exports, ingest, network, observations, panels, signals, sketches, training

QUERIES = {
    # ingest
    "ingest_model_daily": ingest.ingest_model_daily,
    "ingest_temp_obs": ingest.ingest_temp_obs,
    "ingest_flow_obs": ingest.ingest_flow_obs,
    "ingest_subset_lists": ingest.ingest_subset_lists,
    # panels
    "model_panel_build": panels.model_panel_build,
    "temperature_panel_build": panels.temperature_panel_build,
    "flow_panel_build": panels.flow_panel_build,
    "combined_obs_panel_build": panels.combined_obs_panel_build,
    "model_grids_plain": panels.model_grids_plain,
    "obs_temp_flow_grids": panels.obs_temp_flow_grids,
    "model_panel_quarantine": panels.model_panel_quarantine,
    "combined_panel_quarantine": panels.combined_panel_quarantine,
    "model_key_check": panels.model_key_check,
    "temperature_key_check": panels.temperature_key_check,
    "flow_key_check": panels.flow_key_check,
    "combined_key_check": panels.combined_key_check,
    "model_panel_profile": panels.model_panel_profile,
    "panel_profile_history": panels.panel_profile_history,
    "temperature_panel_profile": panels.temperature_panel_profile,
    "flow_panel_profile": panels.flow_panel_profile,
    "combined_panel_profile": panels.combined_panel_profile,
    "subset_profiles": panels.subset_profiles,
    "panel_grid_sizes": panels.panel_grid_sizes,
    "grid_fill_share": panels.grid_fill_share,
    "qa_mask_report": panels.qa_mask_report,
    "model_segment_major_arrays": panels.model_segment_major_arrays,
    "model_date_major_arrays": panels.model_date_major_arrays,
    "model_panel_chunked_by_subset": panels.model_panel_chunked_by_subset,
    "temperature_panel_written_grids": panels.temperature_panel_written_grids,
    "subset_member_check": panels.subset_member_check,
    "subset_membership_lookup": panels.subset_membership_lookup,
    "segment_aggregate_functions": panels.segment_aggregate_functions,
    "date_fill_values": panels.date_fill_values,
    "global_fill_values": panels.global_fill_values,
    # distances
    "distance_matrix_build": distances.distance_matrix_build,
    "distance_bundle_rows": distances.distance_bundle_rows,
    "distance_matrix_tiles": distances.distance_matrix_tiles,
    "upstream_segment_counts": distances.upstream_segment_counts,
    "matrix_antisymmetry_check": distances.matrix_antisymmetry_check,
    "nearest_downstream_gauge": distances.nearest_downstream_gauge,
    # network
    "reach_topology_check": network.reach_topology_check,
    "network_distance_from_reaches": network.network_distance_from_reaches,
    "upstream_closure": network.upstream_closure,
    "upstream_network_length": network.upstream_network_length,
    "hops_to_outlet": network.hops_to_outlet,
    "topological_levels": network.topological_levels,
    "matrix_vs_topology_check": network.matrix_vs_topology_check,
    # observations
    "segment_day_temperature": observations.segment_day_temperature,
    "segment_day_discharge": observations.segment_day_discharge,
    "aggregated_combined_panel": observations.aggregated_combined_panel,
    "site_record_summary": observations.site_record_summary,
    "gauge_record_summary": observations.gauge_record_summary,
    "site_water_year_summary": observations.site_water_year_summary,
    "basin_daily_water_temperature": observations.basin_daily_water_temperature,
    "segment_monthly_climatology": observations.segment_monthly_climatology,
    "model_vs_observed_discharge": observations.model_vs_observed_discharge,
    "model_vs_observed_temperature": observations.model_vs_observed_temperature,
    "observation_coverage_by_segment": observations.observation_coverage_by_segment,
    "flow_temperature_overlap": observations.flow_temperature_overlap,
    "attach_reach_attributes": observations.attach_reach_attributes,
    "busiest_segments": observations.busiest_segments,
    "basin_inventory": observations.basin_inventory,
    "observed_gap_runs": observations.observed_gap_runs,
    "delivery_copy_report": observations.delivery_copy_report,
    "panel_csv_export": exports.panel_csv_export,
    # signals
    "annual_temperature_signal": signals.annual_temperature_signal,
    "warmest_week_by_year": signals.warmest_week_by_year,
    "upstream_daily_rain": signals.upstream_daily_rain,
    "gauge_to_gauge_flow": signals.gauge_to_gauge_flow,
    "recovered_observation_segments": signals.recovered_observation_segments,
    "model_ready_table": training.model_ready_table,
    "temperature_gaps_from_neighbours": training.temperature_gaps_from_neighbours,
    "holdout_temperature_prediction": training.holdout_temperature_prediction,
    "inflow_from_upstream": signals.inflow_from_upstream,
    # sketches
    "approx_sites_per_segment": sketches.approx_sites_per_segment,
    "approx_dimension_sizes": sketches.approx_dimension_sizes,
    "approx_panel_quartiles": sketches.approx_panel_quartiles,
    "segment_median_temperature_approx": sketches.segment_median_temperature_approx,
}
