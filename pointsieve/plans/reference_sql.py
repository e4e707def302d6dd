"""Reference SQL of each query that SQL can state, collected by query name."""

from __future__ import annotations

from pointsieve.plans import archive, flight_runs, octree_runs, reports, runs, sink_runs

ALL = {
    "clean_flagship": runs.CLEAN_FLAGSHIP_SQL,
    "clean_test_settings": runs.CLEAN_TEST_SETTINGS_SQL,
    "dedup_only": runs.DEDUP_ONLY_SQL,
    "intensity_band_run": runs.INTENSITY_BAND_RUN_SQL,
    "angle_limit_run": runs.ANGLE_LIMIT_RUN_SQL,
    "intensity_floor_run": runs.INTENSITY_FLOOR_RUN_SQL,
    "intensity_floor_dedup_run": runs.INTENSITY_FLOOR_DEDUP_RUN_SQL,
    "filter_intensity_max": runs.FILTER_INTENSITY_MAX_SQL,
    "filter_range": runs.FILTER_RANGE_SQL,
    "filter_range_min": runs.FILTER_RANGE_MIN_SQL,
    "filter_range_max": runs.FILTER_RANGE_MAX_SQL,
    "point_range": runs.POINT_RANGE_SQL,
    "clean_each_tile": runs.CLEAN_EACH_TILE_SQL,
    "merge_flight_tiles": runs.MERGE_FLIGHT_TILES_SQL,
    "clean_points_all_subsets": runs.CLEAN_POINTS_ALL_SUBSETS_SQL,
    "flagship_run_report": runs.FLAGSHIP_RUN_REPORT_SQL,
    "count_points": reports.COUNT_POINTS_SQL,
    "cloud_metadata": reports.CLOUD_METADATA_SQL,
    "cloud_metadata_total": reports.CLOUD_METADATA_TOTAL_SQL,
    "filter_rejection_breakdown": reports.FILTER_REJECTION_BREAKDOWN_SQL,
    "clean_summary_per_flight": reports.CLEAN_SUMMARY_PER_FLIGHT_SQL,
    "dedup_loss_per_file": reports.DEDUP_LOSS_PER_FILE_SQL,
    "cross_file_duplicates": reports.CROSS_FILE_DUPLICATES_SQL,
    "top_repeated_positions": reports.TOP_REPEATED_POSITIONS_SQL,
    "repeated_record_report": reports.REPEATED_RECORD_REPORT_SQL,
    "points_outside_header_bounds": reports.POINTS_OUTSIDE_HEADER_BOUNDS_SQL,
    "validate_las_headers": archive.VALIDATE_LAS_HEADERS_SQL,
    "file_crs_catalog": archive.FILE_CRS_CATALOG_SQL,
    "sink_las": sink_runs.SINK_LAS_SQL,
    "sink_parquet": sink_runs.SINK_PARQUET_SQL,
    "sink_text": sink_runs.SINK_TEXT_SQL,
    "intensity_bit_depth": reports.INTENSITY_BIT_DEPTH_SQL,
    "return_number_anomalies": reports.RETURN_NUMBER_ANOMALIES_SQL,
    "scan_angle_outliers": reports.SCAN_ANGLE_OUTLIERS_SQL,
    "remove_isolated_points": flight_runs.REMOVE_ISOLATED_POINTS_SQL,
    "repair_scan_colours": flight_runs.REPAIR_SCAN_COLOURS_SQL,
    "retile_flights": flight_runs.RETILE_FLIGHTS_SQL,
    "octree_lod_counts": octree_runs.OCTREE_LOD_COUNTS_SQL,
}
