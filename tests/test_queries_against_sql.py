"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from sheetmill.queries import (
    files,
    files_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    register,
    register_sql,
    runs,
    runs_sql,
    sheets,
    sheets_sql,
    streams,
    streams_sql,
    taxpayers,
    taxpayers_sql,
    text,
    text_sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    loads.resume_stopped_load: loads_sql.RESUMED_LOAD_SQL,
    loads.count_tables: loads_sql.STORED_COUNTS_SQL,
    loads.refresh_table: loads_sql.REFRESHED_LISTS_SQL,
    files.changed_sources: files_sql.CHANGED_SOURCES_SQL,
    sheets.prepare_tables: sheets_sql.PREPARED_ROWS_SQL,
    sheets.isolate_failures: sheets_sql.TABLE_VERDICTS_SQL,
    sheets.number_rows: sheets_sql.ROW_NUMBERS_SQL,
    sheets.select_sheet: sheets_sql.SELECTED_SHEETS_SQL,
    sheets.skip_rows: sheets_sql.ROWS_BELOW_TITLES_SQL,
    sheets.limit_rows: sheets_sql.CONFIGURED_WINDOWS_SQL,
    sheets.trim_columns: sheets_sql.FITTED_ROWS_SQL,
    sheets.bind_columns: sheets_sql.NAMED_REGISTERS_SQL,
    sheets.cut_table_at_blank: sheets_sql.ROWS_BEFORE_TABLE_CUT_SQL,
    sheets.cut_sheet_at_blank: sheets_sql.ROWS_BEFORE_SHEET_CUT_SQL,
    sheets.trim_stats: sheets_sql.CUT_STATISTICS_SQL,
    sheets.rows_lost_to_cut: sheets_sql.LOST_ROWS_SQL,
    sheets.tail_rows: sheets_sql.LAST_ROWS_SQL,
    text.scrub_null_tokens: text_sql.SCRUBBED_CELLS_SQL,
    text.sanitize_text: text_sql.SANITIZED_CELLS_SQL,
    text.escape_unicode: text_sql.ESCAPED_CELLS_SQL,
    text.unescape_unicode: text_sql.REPAIRED_NAMES_SQL,
    text.decode_keyword_columns: text_sql.STORED_REGISTER_SQL,
    text.unsafe_chars: text_sql.UNSAFE_CHARACTERS_SQL,
    text.replace_unencodable: text_sql.FORCED_CHARSET_SQL,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS_SQL,
    quality.key_gaps: quality_sql.KEY_GAPS_SQL,
    quality.header_drift: quality_sql.HEADER_DRIFT_SQL,
    quality.profile_columns: quality_sql.COLUMN_PROFILES_SQL,
    quality.infer_column_types: quality_sql.COLUMN_TYPES_SQL,
    quality.validate_register: quality_sql.REGISTER_PROBLEMS_SQL,
    quality.validate_arrears: quality_sql.CHECKED_AMOUNTS_SQL,
    quality.unknown_codes: quality_sql.UNKNOWN_CODES_SQL,
    register.upsert_register: register_sql.MERGED_REGISTER_SQL,
    register.register_history: register_sql.COMPANY_VERSIONS_SQL,
    register.register_changes: register_sql.WEEKLY_CHANGES_SQL,
    register.enrich_register: register_sql.ENRICHED_COMPANIES_SQL,
    register.territory_rollup: register_sql.TERRITORY_COUNTS_SQL,
    register.classifier_tree: register_sql.CODE_HIERARCHY_SQL,
    register.similar_company_names: register_sql.SIMILAR_NAMES_SQL,
    taxpayers.list_movements: taxpayers_sql.LIST_MOVEMENTS_SQL,
    taxpayers.screen_companies: taxpayers_sql.SCREENED_COMPANIES_SQL,
    taxpayers.match_listed_by_name: taxpayers_sql.NAME_MATCHES_SQL,
    taxpayers.owner_groups: taxpayers_sql.OWNER_GROUPS_SQL,
    taxpayers.pseudo_company_distance: taxpayers_sql.SHAM_COMPANY_DISTANCES_SQL,
    taxpayers.arrears_rollup: taxpayers_sql.DEBT_TOTALS_SQL,
    taxpayers.top_debtors: taxpayers_sql.TOP_DEBTORS_SQL,
    runs.reconcile_counts: runs_sql.RECONCILED_COUNTS_SQL,
    runs.count_levels: runs_sql.SEVERITY_COUNTS_SQL,
    runs.run_summary: runs_sql.RUN_SUMMARIES_SQL,
    runs.stage_durations: runs_sql.STAGE_DURATIONS_SQL,
    runs.table_freshness: runs_sql.TABLE_FRESHNESS_SQL,
    runs.row_count_drops: runs_sql.ROW_COUNT_DROPS_SQL,
    streams.stream_land_files: streams_sql.LANDED_VERSIONS_SQL,
    streams.stream_register_upsert: streams_sql.CURRENT_COMPANIES_SQL,
    streams.stream_listing_alerts: streams_sql.LISTING_ALERTS_SQL,
    streams.stream_reconcile_counts: streams_sql.CONFIRMED_COUNTS_SQL,
    streams.stream_error_windows: streams_sql.HOURLY_ERRORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, data_dir, SQL_BY_QUERY[query])
