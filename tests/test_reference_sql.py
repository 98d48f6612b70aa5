"""Each job against its reference SQL in DuckDB, on the small tables and the odd copy."""

from __future__ import annotations

import pytest

from addrkit.plans import addresses as A
from addrkit.plans import completion as C
from addrkit.plans import diagnostics as D
from addrkit.plans import geocoding as G
from addrkit.plans import incoming as N
from addrkit.plans import profiles as R
from addrkit.plans import quality as Q
from addrkit.plans import reports as S
from addrkit.plans import spatial as P
from tests.conftest import assert_same_rows, duck

CASES = {
    "incoming_lines_to_final_addresses": (N.incoming_lines_to_final_addresses, N.INCOMING_LINES_TO_FINAL_ADDRESSES_SQL),
    "recover_addresses_by_parcel": (C.recover_addresses_by_parcel, C.RECOVER_ADDRESSES_BY_PARCEL_SQL),
    "consolidated_addresses": (C.consolidated_addresses, C.CONSOLIDATED_ADDRESSES_SQL),
    "complete_final_addresses": (C.complete_final_addresses, C.COMPLETE_FINAL_ADDRESSES_SQL),
    "block_lookup_requests": (C.block_lookup_requests, C.BLOCK_LOOKUP_REQUESTS_SQL),
    "add_constant": (C.add_constant, C.ADD_CONSTANT_SQL),
    "raw_profile_report": (D.raw_profile_report, D.RAW_PROFILE_REPORT_SQL),
    "out_of_state_counties": (D.out_of_state_counties, D.OUT_OF_STATE_COUNTIES_SQL),
    "missingness_by_income": (D.missingness_by_income, D.MISSINGNESS_BY_INCOME_SQL),
    "street_suffix_variants": (D.street_suffix_variants, D.STREET_SUFFIX_VARIANTS_SQL),
    "clean_addresses": (A.clean_addresses, A.CLEAN_ADDRESSES_SQL),
    "dedupe_rows": (A.dedupe_rows, A.DEDUPE_ROWS_SQL),
    "row_null_count": (A.row_null_count, A.ROW_NULL_COUNT_SQL),
    "tag_state": (A.tag_state, A.TAG_STATE_SQL),
    "source_county_names": (A.source_county_names, A.SOURCE_COUNTY_NAMES_SQL),
    "source_file_filter": (A.source_file_filter, A.SOURCE_FILE_FILTER_SQL),
    "filter_states": (A.filter_states, A.FILTER_STATES_SQL),
    "filter_has_coordinates": (A.filter_has_coordinates, A.FILTER_HAS_COORDINATES_SQL),
    "filter_missing_postcode": (A.filter_missing_postcode, A.FILTER_MISSING_POSTCODE_SQL),
    "line_count": (A.line_count, A.LINE_COUNT_SQL),
    "source_quality_report": (A.source_quality_report, A.SOURCE_QUALITY_REPORT_SQL),
    "select_columns": (A.select_columns, A.SELECT_COLUMNS_SQL),
    "drop_columns": (A.drop_columns, A.DROP_COLUMNS_SQL),
    "preview": (A.preview, A.PREVIEW_SQL),
    "centroid_lookup": (G.centroid_lookup, G.CENTROID_LOOKUP_SQL),
    "county_lookup": (G.county_lookup, G.COUNTY_LOOKUP_SQL),
    "pad_zip_codes": (G.pad_zip_codes, G.PAD_ZIP_CODES_SQL),
    "nearest_centroid": (G.nearest_centroid, G.NEAREST_CENTROID_SQL),
    "infer_zipcodes": (G.infer_zipcodes, G.INFER_ZIPCODES_SQL),
    "build_final_addresses": (G.build_final_addresses, G.BUILD_FINAL_ADDRESSES_SQL),
    "fill_null_strings": (G.fill_null_strings, G.FILL_NULL_STRINGS_SQL),
    "address_centroid_distance": (G.address_centroid_distance, G.ADDRESS_CENTROID_DISTANCE_SQL),
    "postcode_mismatch_by_state": (G.postcode_mismatch_by_state, G.POSTCODE_MISMATCH_BY_STATE_SQL),
    "zip_centroid_from_addresses": (G.zip_centroid_from_addresses, G.ZIP_CENTROID_FROM_ADDRESSES_SQL),
    "mean_missing_by_state": (S.mean_missing_by_state, S.MEAN_MISSING_BY_STATE_SQL),
    "mean_missing_by_county": (S.mean_missing_by_county, S.MEAN_MISSING_BY_COUNTY_SQL),
    "addresses_by_state": (S.addresses_by_state, S.ADDRESSES_BY_STATE_SQL),
    "addresses_by_county": (S.addresses_by_county, S.ADDRESSES_BY_COUNTY_SQL),
    "addresses_by_zip_county": (S.addresses_by_zip_county, S.ADDRESSES_BY_ZIP_COUNTY_SQL),
    "geography_summaries": (S.geography_summaries, S.GEOGRAPHY_SUMMARIES_SQL),
    "county_match_coverage": (S.county_match_coverage, S.COUNTY_MATCH_COVERAGE_SQL),
    "state_map_table": (S.state_map_table, S.STATE_MAP_TABLE_SQL),
    "county_map_table": (S.county_map_table, S.COUNTY_MAP_TABLE_SQL),
    "filter_key_not_null": (S.filter_key_not_null, S.FILTER_KEY_NOT_NULL_SQL),
    "exclude_codes": (S.exclude_codes, S.EXCLUDE_CODES_SQL),
    "filter_code_below": (S.filter_code_below, S.FILTER_CODE_BELOW_SQL),
    "cast_tax_columns": (S.cast_tax_columns, S.CAST_TAX_COLUMNS_SQL),
    "tax_totals_by_zip": (S.tax_totals_by_zip, S.TAX_TOTALS_BY_ZIP_SQL),
    "address_tax_join": (S.address_tax_join, S.ADDRESS_TAX_JOIN_SQL),
    "returns_per_address": (S.returns_per_address, S.RETURNS_PER_ADDRESS_SQL),
    "loan_interest_per_address": (S.loan_interest_per_address, S.LOAN_INTEREST_PER_ADDRESS_SQL),
    "tax_map_table": (S.tax_map_table, S.TAX_MAP_TABLE_SQL),
    "split_address_lines": (R.split_address_lines, R.SPLIT_ADDRESS_LINES_SQL),
    "raw_blank_profile": (R.raw_blank_profile, R.RAW_BLANK_PROFILE_SQL),
    "blanks_by_state": (R.blanks_by_state, R.BLANKS_BY_STATE_SQL),
    "blanks_by_field": (R.blanks_by_field, R.BLANKS_BY_FIELD_SQL),
    "incomplete_record_count": (R.incomplete_record_count, R.INCOMPLETE_RECORD_COUNT_SQL),
    "completeness_summary": (R.completeness_summary, R.COMPLETENESS_SUMMARY_SQL),
    "postcode_profile": (R.postcode_profile, R.POSTCODE_PROFILE_SQL),
    "state_file_inventory": (R.state_file_inventory, R.STATE_FILE_INVENTORY_SQL),
    "inventory_summary": (R.inventory_summary, R.INVENTORY_SUMMARY_SQL),
    "random_split": (R.random_split, R.RANDOM_SPLIT_SQL),
    "sample_n": (R.sample_n, R.SAMPLE_N_SQL),
    "sample_postcode_profile": (R.sample_postcode_profile, R.SAMPLE_POSTCODE_PROFILE_SQL),
    "tax_zip_profile": (R.tax_zip_profile, R.TAX_ZIP_PROFILE_SQL),
    "distinct_tax_zip_count": (R.distinct_tax_zip_count, R.DISTINCT_TAX_ZIP_COUNT_SQL),
    "top_tax_zips": (R.top_tax_zips, R.TOP_TAX_ZIPS_SQL),
    "point_in_polygon": (P.point_in_polygon, P.POINT_IN_POLYGON_SQL),
    "polygon_zip_fill": (P.polygon_zip_fill, P.POLYGON_ZIP_FILL_SQL),
    "block_fips_fill": (P.block_fips_fill, P.BLOCK_FIPS_FILL_SQL),
    "address_duplicate_clusters": (Q.address_duplicate_clusters, Q.ADDRESS_DUPLICATE_CLUSTERS_SQL),
    "polygon_zip_coverage": (P.polygon_zip_coverage, P.POLYGON_ZIP_COVERAGE_SQL),
    "county_tax_gaps": (S.county_tax_gaps, S.COUNTY_TAX_GAPS_SQL),
    "centroid_drift": (G.centroid_drift, G.CENTROID_DRIFT_SQL),
    "source_overlap": (A.source_overlap, A.SOURCE_OVERLAP_SQL),
    "hash_collisions": (Q.hash_collisions, Q.HASH_COLLISIONS_SQL),
    "city_name_variants": (G.city_name_variants, G.CITY_NAME_VARIANTS_SQL),
    "unit_designators": (A.unit_designators, A.UNIT_DESIGNATORS_SQL),
    "state_postcode_quality": (A.state_postcode_quality, A.STATE_POSTCODE_QUALITY_SQL),
    "block_county_mismatch": (P.block_county_mismatch, P.BLOCK_COUNTY_MISMATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir).collect(), duck(small_dir).execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir).collect(), duck(odd_dir).execute(sql).fetchall())
