"""All reference SQL by job name, for checking the Spark jobs against DuckDB on small data."""

from __future__ import annotations

from landalloc.plans import audits, comparisons, matrix, observed, split


def all_reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the tables registered as views under their names.

    Jobs whose result depends on storage order (the ordered split) or that only move
    data through files of their own have the SQL of the result they must equal.
    """
    return {
        "allocation_matrix": matrix.ALLOCATION_MATRIX_SQL,
        "allocation_matrix_by_scenario": matrix.ALLOCATION_MATRIX_BY_SCENARIO_SQL,
        "allocation_matrix_all_listed_years": matrix.ALLOCATION_MATRIX_SQL,
        "allocation_matrix_ordered": matrix.ALLOCATION_MATRIX_ORDERED_SQL,
        "allocation_long": matrix.ALLOCATION_LONG_SQL,
        "allocation_long_by_scenario": matrix.ALLOCATION_LONG_BY_SCENARIO_SQL,
        "scenario_class_totals": matrix.SCENARIO_CLASS_TOTALS_SQL,
        "region_class_area": matrix.REGION_CLASS_AREA_SQL,
        "region_land_total": matrix.REGION_LAND_TOTAL_SQL,
        "irrigated_share": matrix.IRRIGATED_SHARE_SQL,
        "class_area_change": matrix.CLASS_AREA_CHANGE_SQL,
        "export_matrix_csv": matrix.ALLOCATION_MATRIX_SQL,
        "decode_labels": audits.DECODE_LABELS_SQL,
        "unmapped_allocation": audits.UNMAPPED_ALLOCATION_SQL,
        "scenario_summary": audits.SCENARIO_SUMMARY_SQL,
        "resolve_region_lookup": audits.RESOLVE_REGION_LOOKUP_SQL,
        "resolve_basin_lookup": audits.RESOLVE_BASIN_LOOKUP_SQL,
        "lookup_conflicts": audits.LOOKUP_CONFLICTS_SQL,
        "observed_cover_quality": audits.OBSERVED_COVER_QUALITY_SQL,
        "observed_shares_basin": observed.OBSERVED_SHARES_BASIN_SQL,
        "observed_shares_aez": observed.OBSERVED_SHARES_AEZ_SQL,
        "observed_shares_all_classes": observed.OBSERVED_SHARES_ALL_CLASSES_SQL,
        "observed_class_totals": observed.OBSERVED_CLASS_TOTALS_SQL,
        "split_landclass": split.SPLIT_LANDCLASS_SQL,
        "split_landclass_aez": split.SPLIT_LANDCLASS_AEZ_SQL,
        "split_landclass_listed_years": split.SPLIT_LANDCLASS_LISTED_YEARS_SQL,
        "split_landclass_chain": split.SPLIT_LANDCLASS_CHAIN_SQL,
        "projected_with_shares": split.PROJECTED_WITH_SHARES_SQL,
        "unobserved_subregions": split.UNOBSERVED_SUBREGIONS_SQL,
        "zero_total_subregions": split.ZERO_TOTAL_SUBREGIONS_SQL,
        "export_split_csv": split.SPLIT_LANDCLASS_SQL,
        "matrix_then_split": split.MATRIX_THEN_SPLIT_SQL,
        "matrix_then_split_by_scenario": split.MATRIX_THEN_SPLIT_BY_SCENARIO_SQL,
        "split_area_audit": split.SPLIT_AREA_AUDIT_SQL,
        "split_target_near_misses": split.SPLIT_TARGET_NEAR_MISSES_SQL,
        "projected_summary": split.PROJECTED_SUMMARY_SQL,
        "observed_dominant_class": observed.OBSERVED_DOMINANT_CLASS_SQL,
        "yearly_allocation": matrix.YEARLY_ALLOCATION_SQL,
        "observed_cover_levels": observed.OBSERVED_COVER_LEVELS_SQL,
        "run_spread": matrix.RUN_SPREAD_SQL,
        "run_matrix_difference": comparisons.RUN_MATRIX_DIFFERENCE_SQL,
        "basin_matrix_to_zones": comparisons.BASIN_MATRIX_TO_ZONES_SQL,
        "base_year_reconciliation": comparisons.BASE_YEAR_RECONCILIATION_SQL,
        "projected_cover_grid": comparisons.PROJECTED_COVER_GRID_SQL,
        "fill_cell_ids": observed.FILL_CELL_IDS_SQL,
        "suggest_names": audits.SUGGEST_NAMES_SQL,
        "allocation_matrix_stream": matrix.ALLOCATION_MATRIX_SQL,
        "observed_shares_stream": observed.OBSERVED_SHARES_BASIN_SQL,
        "split_landclass_stream": split.SPLIT_LANDCLASS_SQL,
    }
