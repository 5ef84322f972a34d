"""Every query with a reference statement equals it, on the regular tables and
on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from skyweave.plans import catalog, episodes, ingest, monitoring, search
from skyweave.plans.reference import with_core

CIRCLE = (4096.0, 2048.0, 3000.0)
A, B = 2232100, 2318500

CASES = {
    "template_stars": (lambda s, r: catalog.template_stars(s, r), catalog.TEMPLATE_STARS_SQL),
    "template_stars_ccd": (lambda s, r: catalog.template_stars(s, r, ccd=2),
                           catalog.TEMPLATE_STARS_SQL + " WHERE ccd_num = 2"),
    "stars_by_mag": (lambda s, r: catalog.stars_by_mag(s, r, 9.0, 12.5),
                     "SELECT star_id, mag FROM ref_stars WHERE mag > 9.0 AND mag < 12.5"),
    "star_position": (lambda s, r: catalog.star_position(s, r, "ref_2_7"),
                      catalog.STAR_POSITION_SQL + " WHERE star_id = 'ref_2_7'"),
    "stars_on_ccd": (lambda s, r: catalog.stars_on_ccd(s, r, 3),
                     catalog.STARS_ON_CCD_SQL + " WHERE ccd_num = 3"),
    "star_block": (lambda s, r: catalog.star_block(s, r), with_core(catalog.STAR_BLOCK_SQL)),
    "field_bounds": (lambda s, r: catalog.field_bounds(s, r), with_core(catalog.FIELD_BOUNDS_SQL)),
    "sky_bounds": (lambda s, r: catalog.sky_bounds(s, r), catalog.sky_bounds_sql()),
    "cell_occupancy": (lambda s, r: catalog.cell_occupancy(s, r), with_core(catalog.CELL_OCCUPANCY_SQL)),
    "build_sky_index": (lambda s, r: catalog.build_sky_index(s, r), with_core(catalog.BUILD_SKY_INDEX_SQL)),
    "ccds_in_circle": (lambda s, r: catalog.ccds_in_circle(s, r, CIRCLE),
                       with_core(catalog.ccds_in_circle_sql(CIRCLE))),
    "blocks_in_circle": (lambda s, r: catalog.blocks_in_circle(s, r, CIRCLE),
                         with_core(catalog.blocks_in_circle_sql(CIRCLE))),
    "clip_to_detector": (lambda s, r: catalog.clip_to_detector(s, r), with_core(catalog.CLIP_TO_DETECTOR_SQL)),
    "match_plane": (lambda s, r: ingest.match_plane(s, r), with_core(ingest.MATCH_PLANE_SQL)),
    "matched_pairs": (lambda s, r: ingest.matched_pairs(s, r), with_core(ingest.MATCHED_PAIRS_SQL)),
    "match_report": (lambda s, r: ingest.match_report(s, r), with_core(ingest.MATCH_REPORT_SQL)),
    "transient_candidates": (lambda s, r: ingest.transient_candidates(s, r),
                             with_core(ingest.TRANSIENT_CANDIDATES_SQL)),
    "identify_observations": (lambda s, r: ingest.identify_observations(s, r),
                              with_core(ingest.IDENTIFY_OBSERVATIONS_SQL)),
    "nearest_plane": (lambda s, r: ingest.nearest_plane(s, r), with_core(ingest.NEAREST_PLANE_SQL)),
    "assign_flux_cells": (lambda s, r: ingest.assign_flux_cells(s, r), with_core(ingest.ASSIGN_FLUX_CELLS_SQL)),
    "cell_flux_stats": (lambda s, r: ingest.cell_flux_stats(s, r), with_core(ingest.CELL_FLUX_STATS_SQL)),
    "frame_flux_stats": (lambda s, r: ingest.frame_flux_stats(s, r), with_core(ingest.FRAME_FLUX_STATS_SQL)),
    "normalize_mags": (lambda s, r: ingest.normalize_mags(s, r), with_core(ingest.NORMALIZE_MAGS_SQL)),
    "flag_variables": (lambda s, r: ingest.flag_variables(s, r), with_core(ingest.FLAG_VARIABLES_SQL)),
    "flag_in_field": (lambda s, r: ingest.flag_in_field(s, r), with_core(ingest.FLAG_IN_FIELD_SQL)),
    "frame_summary": (lambda s, r: ingest.frame_summary(s, r), with_core(ingest.FRAME_SUMMARY_SQL)),
    "expected_mag_error": (lambda s, r: ingest.expected_mag_error(s, r),
                           with_core(ingest.EXPECTED_MAG_ERROR_SQL)),
    "derive_catalog_columns": (lambda s, r: ingest.derive_catalog_columns(s, r),
                               with_core(ingest.DERIVE_CATALOG_COLUMNS_SQL)),
    "match_sphere": (lambda s, r: ingest.match_sphere(s, r), with_core(ingest.match_sphere_sql())),
    "match_any": (lambda s, r: ingest.match_any(s, r), with_core(ingest.match_any_sql())),
    "has_counterpart": (lambda s, r: ingest.has_counterpart(s, r), with_core(ingest.has_counterpart_sql())),
    "count_counterparts": (lambda s, r: ingest.count_counterparts(s, r),
                           with_core(ingest.count_counterparts_sql())),
    "match_multiplicity": (lambda s, r: ingest.match_multiplicity(s, r),
                           with_core(ingest.match_multiplicity_sql())),
    "compare_matches": (lambda s, r: ingest.compare_matches(s, r), with_core(ingest.compare_matches_sql())),
    "nearest_sphere": (lambda s, r: ingest.nearest_sphere(s, r), with_core(ingest.NEAREST_SPHERE_SQL)),
    "build_episodes": (lambda s, r: episodes.build_episodes(s, r), with_core(episodes.BUILD_EPISODES_SQL)),
    "label_episode_points": (lambda s, r: episodes.label_episode_points(s, r),
                             with_core(episodes.LABEL_EPISODE_POINTS_SQL)),
    "block_event_counts": (lambda s, r: episodes.block_event_counts(s, r),
                           with_core(episodes.BLOCK_EVENT_COUNTS_SQL)),
    "recovered_stars": (lambda s, r: episodes.recovered_stars(s, r), with_core(episodes.RECOVERED_STARS_SQL)),
    "abnormal_star_total": (lambda s, r: episodes.abnormal_star_total(s, r),
                            with_core(episodes.ABNORMAL_STAR_TOTAL_SQL)),
    "episodes_active_at": (lambda s, r: episodes.episodes_active_at(s, r),
                           with_core(episodes.EPISODES_ACTIVE_AT_SQL)),
    "find_episodes": (lambda s, r: search.find_episodes(s, r, A, B, CIRCLE),
                      with_core(search.find_episodes_sql(A, B, CIRCLE))),
    "find_episodes_exact": (lambda s, r: search.find_episodes(s, r, A, B, CIRCLE, True),
                            with_core(search.find_episodes_sql(A, B, CIRCLE, True))),
    "find_episodes_open_start": (lambda s, r: search.find_episodes(s, r, None, B, CIRCLE),
                                 with_core(search.find_episodes_sql(None, B, CIRCLE))),
    "count_episodes": (lambda s, r: search.count_episodes(s, r, A, B, CIRCLE),
                       with_core(search.count_episodes_sql(A, B, CIRCLE))),
    "count_episodes_exact": (lambda s, r: search.count_episodes_exact(s, r, A, B, CIRCLE),
                             with_core(search.count_episodes_sql(A, B, CIRCLE, True))),
    "count_episodes_fast": (lambda s, r: search.count_episodes_fast(s, r, A, B, CIRCLE),
                            with_core(search.count_episodes_fast_sql(A, B, CIRCLE))),
    "episodes_per_star": (lambda s, r: search.episodes_per_star(s, r, A, B, CIRCLE),
                          with_core(search.episodes_per_star_sql(A, B, CIRCLE))),
    "abnormal_stars": (lambda s, r: search.abnormal_stars(s, r, A, B, CIRCLE),
                       with_core(search.abnormal_stars_sql(A, B, CIRCLE))),
    "most_active_stars": (lambda s, r: search.most_active_stars(s, r, k=5),
                          with_core(search.most_active_stars_sql(k=5))),
    "episode_curves": (lambda s, r: search.episode_curves(s, r, A, B, CIRCLE),
                       with_core(search.episode_curves_sql(A, B, CIRCLE))),
    "context_curves": (lambda s, r: search.context_curves(s, r, A, B, CIRCLE),
                       with_core(search.context_curves_sql(A, B, CIRCLE))),
    "episode_star_curve": (lambda s, r: search.episode_star_curve(s, r, None, A, B),
                           with_core(search.episode_star_curve_sql(A, B))),
    "light_curves": (lambda s, r: search.light_curves(s, r, None, A, B),
                     with_core(search.light_curves_sql(A, B))),
    "star_curve": (lambda s, r: search.star_curve(s, r, None, A, B), with_core(search.star_curve_sql(A, B))),
    "scan_blocks": (lambda s, r: search.scan_blocks(s, r, None, A, B), with_core(search.scan_blocks_sql(A, B))),
    "scan_stars": (lambda s, r: search.scan_stars(s, r), with_core(search.SCAN_STARS_SQL)),
    "star_variability": (lambda s, r: search.star_variability(s, r), with_core(search.STAR_VARIABILITY_SQL)),
    "frame_zero_points": (lambda s, r: search.frame_zero_points(s, r), with_core(search.FRAME_ZERO_POINTS_SQL)),
    "scan_episode": (lambda s, r: search.scan_episode(s, r), with_core(search.SCAN_EPISODE_SQL)),
    "ccd_coverage": (lambda s, r: search.ccd_coverage(s, r, None, A, B), with_core(search.ccd_coverage_sql(A, B))),
    "frame_delivery_report": (lambda s, r: monitoring.frame_delivery_report(s, r),
                              monitoring.FRAME_DELIVERY_REPORT_SQL),
    "lost_frames": (lambda s, r: monitoring.lost_frames(s, r), monitoring.LOST_FRAMES_SQL),
    "reconcile_reported_rows": (lambda s, r: monitoring.reconcile_reported_rows(s, r),
                                monitoring.RECONCILE_REPORTED_ROWS_SQL),
    "node_ingest_rates": (lambda s, r: monitoring.node_ingest_rates(s, r), monitoring.NODE_INGEST_RATES_SQL),
    "round_completeness": (lambda s, r: monitoring.round_completeness(s, r), monitoring.ROUND_COMPLETENESS_SQL),
    "running_totals": (lambda s, r: monitoring.running_totals(s, r, every=1),
                       with_core(monitoring.RUNNING_TOTALS_SQL.replace("round_no % 5 = 0", "TRUE"))),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, check_sql, name):
    fn, sql = CASES[name]
    check_sql(fn(spark, sf001), sql, sf001)


ODD_CASES = ["match_plane", "identify_observations", "cell_flux_stats", "frame_flux_stats", "normalize_mags",
             "build_episodes", "label_episode_points", "frame_summary", "match_sphere", "count_counterparts",
             "find_episodes", "count_episodes_fast", "reconcile_reported_rows", "round_completeness",
             "derive_catalog_columns", "clip_to_detector", "flag_in_field"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, odd, check_sql, name):
    fn, sql = CASES[name]
    check_sql(fn(spark, odd), sql, odd)
