"""DDL schemas for the entries table and the supporting export tables."""

KEY = "entry_id"

ENTRY_FIELDS = """
    upload_id STRING, entry_type STRING, entry_name STRING,
    owner_id STRING, shared_with ARRAY<STRING>, published BOOLEAN,
    created_at TIMESTAMP_NTZ, tags ARRAY<STRING>, entry_refs ARRAY<STRING>,
    results_version BIGINT,
    results STRUCT<
        material STRUCT<formula STRING, elements ARRAY<STRING>, space_group BIGINT>,
        method STRUCT<method_name STRING, status STRING>,
        properties STRUCT<total_energy DOUBLE, band_gap DOUBLE, spectrum ARRAY<DOUBLE>>>,
    data STRUCT<
        lab_id STRING, description STRING,
        results ARRAY<STRUCT<quantity STRING, value DOUBLE, unit STRING, flag STRING>>,
        steps ARRAY<STRUCT<
            activity STRING, duration BIGINT,
            inputs ARRAY<STRUCT<substance STRING, grams DOUBLE>>>>>
"""

ENTRY_SCHEMA = f"{KEY} STRING, {ENTRY_FIELDS}"

ENTRY_CHANGE_SCHEMA = f"""
    change_id BIGINT, {KEY} STRING, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
    deleted BOOLEAN, entry STRUCT<{ENTRY_FIELDS}>
"""

REQUEST_FIELDS = """
    upload_id STRING, user_id STRING,
    search_settings STRUCT<
        owner STRING, page_size BIGINT, query STRING,
        required_include ARRAY<STRING>, required_exclude ARRAY<STRING>>,
    output_settings STRUCT<output_file_type STRING, zip_output BOOLEAN>
"""

EXPORT_REQUEST_SCHEMA = (
    f"request_id BIGINT, submitted_at TIMESTAMP_NTZ, {REQUEST_FIELDS}"
)

MANIFEST_SCHEMA = f"""
    data STRUCT<
        num_entries_exported BIGINT, num_entries_available BIGINT,
        reached_max_entries_limit BOOLEAN, search_start_time STRING, search_end_time STRING,
        user_input STRUCT<{REQUEST_FIELDS}>, error_info STRING, max_entries BIGINT>
"""

PAGE_RESULT_SCHEMA = """
    request_id BIGINT, page BIGINT, num_entries_exported BIGINT, num_entries_available BIGINT,
    search_start_time STRING, search_end_time STRING, pagination_next_page_after_value STRING
"""

JSON_BATCH_SCHEMA = "request_id BIGINT, page BIGINT, content STRING"

RAW_ENTRY_SCHEMA = f"{KEY} STRING, doc STRING"

UPLOAD_SCHEMA = (
    "upload_id STRING, owner_id STRING, shared_with ARRAY<STRING>, published BOOLEAN"
)

UPLOAD_FILE_SCHEMA = "upload_id STRING, path STRING, size_bytes BIGINT, content STRING"

SAVED_SEARCH_SCHEMA = """
    search_id BIGINT, user_id STRING, owner STRING, page_size BIGINT, query STRING,
    required_include ARRAY<STRING>, required_exclude ARRAY<STRING>,
    output_file_type STRING, zip_output BOOLEAN
"""

TABLE_SCHEMAS = {
    "entries": ENTRY_SCHEMA,
    "entry_changes": ENTRY_CHANGE_SCHEMA,
    "export_requests": EXPORT_REQUEST_SCHEMA,
    "json_batches": JSON_BATCH_SCHEMA,
    "page_results": PAGE_RESULT_SCHEMA,
    "raw_entries": RAW_ENTRY_SCHEMA,
    "saved_searches": SAVED_SEARCH_SCHEMA,
    "upload_files": UPLOAD_FILE_SCHEMA,
    "uploads": UPLOAD_SCHEMA,
}
