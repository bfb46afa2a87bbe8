"""Registry of the jobs exposed by the CLI, keyed by name."""

from groupmix.incremental.latest_supplier import merge_records
from groupmix.incremental.membership_register import merge_snapshots
from groupmix.incremental.staged_bundles import load_new_bundles
from groupmix.plans import refresh
from groupmix.plans.acquisition import fetches, links, packing
from groupmix.plans.bundles import (
    archive_folder,
    contents,
    fallback,
    images,
    releases,
    reports,
)
from groupmix.plans.history import backfill, monthly, networks, sketches, timeline
from groupmix.plans.maps import coverage, layer, neighbours, premises, shapes, tiles
from groupmix.plans.models import forecast, imputation, segments, switching
from groupmix.plans.quality import memberships, records
from groupmix.plans.reports import areas, counts, mapping_files, practices
from groupmix.streaming.arrivals import track_arrivals
from groupmix.streaming.outages import track_outages
from groupmix.streaming.publication import track_publications
from groupmix.streaming.supplier_counts import track_supplier_counts
from groupmix.streaming.switches import track_switches

# Each batch job takes (spark, data_dir) and returns its result.
_JOBS = (
    refresh.weekly_refresh,
    refresh.weekly_map_pictures,
    links.download_manifest,
    links.page_links,
    links.pages_without_link,
    links.discover_past_editions,
    fetches.download_file_names,
    fetches.source_fetch_health,
    fetches.download_versions,
    packing.acquire_source_bundles,
    contents.archive_members,
    contents.locate_bundle_inputs,
    contents.read_mapping_csv,
    contents.read_membership_sheet,
    contents.read_feature_collections,
    reports.bundle_supplier_counts,
    reports.bundle_map_layer,
    reports.bundle_run_status,
    fallback.missing_input_fallback,
    fallback.bundle_status_with_fallback,
    releases.release_count_changes,
    releases.source_header_drift,
    images.coverage_map_images,
    counts.pcn_supplier_counts,
    counts.publish_counts_csv,
    counts.pcn_counts_by_usual_name,
    counts.supplier_totals,
    practices.practice_supplier_register,
    practices.patient_weighted_share,
    practices.minority_supplier_practices,
    areas.pcn_parent_areas,
    areas.area_supplier_rollup,
    areas.pcn_mix_classes,
    areas.area_market_concentration,
    layer.pcn_map_layer,
    layer.pcn_share_colors,
    layer.map_coverage_gaps,
    shapes.geometry_faults,
    shapes.reproject_shapes,
    shapes.pcn_shape_measures,
    shapes.simplify_map_shapes,
    coverage.supplier_land_coverage,
    coverage.dissolve_area_outlines,
    coverage.coverage_raster,
    tiles.coverage_tiles,
    neighbours.pcn_neighbours,
    neighbours.pcn_shape_overlaps,
    neighbours.share_hot_spots,
    neighbours.supplier_territories,
    premises.premises_in_pcn_shapes,
    premises.nearest_rival_practice,
    premises.outline_pcns_from_premises,
    timeline.practice_timeline,
    monthly.supplier_spells,
    monthly.supplier_transitions,
    monthly.monthly_supplier_share,
    monthly.area_share_trend,
    backfill.pcn_counts_backfill,
    networks.pcn_membership_flows,
    networks.pcn_lineage_groups,
    sketches.approx_supplier_reach,
    sketches.approx_list_size_quantiles,
    sketches.approx_flooding_codes,
    memberships.duplicate_current_memberships,
    memberships.membership_period_faults,
    memberships.source_reconciliation,
    records.late_row_supplier_conflicts,
    records.supplier_name_variants,
    records.monthly_extract_quality,
    records.match_uncoded_records,
    forecast.supplier_share_forecast,
    imputation.impute_missing_supplier,
    switching.supplier_switch_risk,
    segments.cluster_pcn_profiles,
)

BATCH_JOBS = {job.__name__: job for job in _JOBS}

# Batch jobs whose data directory contains raw files instead of tables.
FOLDER_JOBS = {
    "process_archive_folder": archive_folder.process_archive_folder,
    "csv_folder_latest_supplier": mapping_files.latest_in_csv_folder,
    "salvage_csv_records": mapping_files.salvage_csv_folder,
}

# Jobs that update a store incrementally. Each entry is (function, *input_table_names).
MERGES = {
    "upsert_latest_supplier": (merge_records, "supplier_records"),
    "stage_new_bundles": (load_new_bundles, "bundles"),
    "merge_membership_snapshots": (merge_snapshots, "bundles"),
}
STREAMS = {
    "stream_pcn_supplier_counts": (
        track_supplier_counts,
        "supplier_records",
        "memberships",
    ),
    "stream_supplier_switches": (track_switches, "supplier_records"),
    "stream_record_arrivals": (track_arrivals, "supplier_records"),
    "stream_bundle_publication": (track_publications, "bundles"),
    "stream_fetch_outages": (track_outages, "crawl_pages", "downloads"),
}
