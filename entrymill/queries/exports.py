"""End-to-end export queries that publish a bundle and read it back from its files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, posexplode_outer
from pyspark.sql.types import StructType

from entrymill import cli
from entrymill.errors import ExportFailed
from entrymill.operators.counts import (
    AVAILABLE_COLUMN,
    EXPORTED_COLUMN,
    REACHED_LIMIT_COLUMN,
)
from entrymill.operators.criteria import match_entries
from entrymill.operators.shape import selected_schema
from entrymill.plans.export import export_entries, export_with_citations, replay_export
from entrymill.queries.common import (
    ALL_PUBLIC,
    ALL_VISIBLE,
    FLAT_ENTRIES_SQL,
    PROJECT_ID,
    SAMPLE_RESULTS,
    STAGING_SQL,
    USER_ID,
    VISIBLE_SQL,
    flatten_to_leaf_names,
    join_array,
    summarize_key_ranges,
    length,
    manifest_count_columns,
    create_workspace,
    build_request,
    source,
    table,
    get_table_path,
    union,
)
from entrymill.request import (
    FILE_TYPES,
    NO_LIMIT,
    DeploymentSettings,
    OutputSettings,
    SearchSettings,
)
from entrymill.session import run_concurrently
from entrymill.sinks import bundles
from entrymill.sources.bundles import Bundle
from entrymill.sources.datasets import read_csv_header, read_json_elements


def export_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the standard export: results of the ELNSample entries visible to the user, as Parquet."""
    request = build_request(SAMPLE_RESULTS)
    bundle = export_entries(
        spark, source(sf_dir), request, create_workspace(spark), NO_LIMIT
    )
    exported_df = spark.read.parquet(bundle.data.pattern)
    return flatten_to_leaf_names(exported_df).select(
        "entry_id",
        "results_version",
        "formula",
        join_array("elements"),
        "space_group",
        "status",
        "total_energy",
        "band_gap",
        length("spectrum"),
        length("results"),
        lit(len(exported_df.columns)).alias("n_columns"),
    )


EXPORT_PARQUET_SQL = f"""
    SELECT entry_id, results_version, formula,
           if(elements IS NULL, NULL, coalesce(array_to_string(elements, '|'), '')) AS elements,
           space_group, status, total_energy, band_gap, len(spectrum)::INT AS n_spectrum,
           len(results)::INT AS n_results, 10 AS n_columns
    FROM {FLAT_ENTRIES_SQL} WHERE {VISIBLE_SQL} AND entry_type = 'ELNSample'
"""


def export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all public entries as CSV with JSON-encoded arrays, preserving text and precision."""
    request = build_request(ALL_PUBLIC, "csv")
    bundle = export_entries(
        spark, source(sf_dir), request, create_workspace(spark), NO_LIMIT
    )
    return flatten_to_leaf_names(bundle.read()).select(
        "entry_id",
        "entry_type",
        "entry_name",
        "created_at",
        "space_group",
        "total_energy",
        "description",
        join_array("tags"),
        length("results"),
        lit(len(read_csv_header(bundle.data))).alias("n_columns"),
    )


EXPORT_CSV_SQL = f"""
    SELECT entry_id, entry_type, entry_name, created_at, space_group, total_energy, description,
           if(tags IS NULL, NULL, coalesce(array_to_string(tags, '|'), '')) AS tags,
           len(results)::INT AS n_results, 23 AS n_columns
    FROM {FLAT_ENTRIES_SQL} WHERE published
"""


def export_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the user's own and shared entries as nested JSON, excluding `data.steps`."""
    search = SearchSettings({}, owner="shared", required_exclude=["data.steps"])
    request = build_request(search, "json")
    bundle = export_entries(
        spark, source(sf_dir), request, create_workspace(spark), NO_LIMIT
    )
    fields = [
        "entry_name",
        "created_at",
        "results.properties.total_energy",
        "data.description",
    ]
    schema = selected_schema(StructType.fromDDL(bundle.manifest.data_schema), fields)
    entry = from_json("doc", schema, {"mode": "FAILFAST"})
    documents = read_json_elements(bundle.data).withColumn("entry", entry)
    return documents.select(
        "entry.entry_id",
        "entry.entry_name",
        "entry.created_at",
        col("entry.results").isNotNull().alias("has_results"),
        col("entry.data").isNotNull().alias("has_data"),
        "entry.results.properties.total_energy",
        "entry.data.description",
        "doc",
    )


def export_compressed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export public measurements as compressed Parquet, CSV and JSON."""
    fields = ["entry_name", "results.properties.band_gap", "data.description"]
    search = SearchSettings(
        {"entry_type": "Measurement"}, "public", required_include=fields
    )
    entries = table(spark, sf_dir)
    workspace = create_workspace(spark)

    def export_as(file_type: str) -> DataFrame:
        request = build_request(search, file_type, zip_output=True)
        exported_df = export_entries(
            spark, entries, request, workspace, NO_LIMIT
        ).read()
        return flatten_to_leaf_names(exported_df).select(
            lit(file_type).alias("output_file_type"), "*"
        )

    return union(run_concurrently(spark, export_as, FILE_TYPES))


EXPORT_COMPRESSED_SQL = f"""
    SELECT unnest(['parquet', 'csv', 'json']) AS output_file_type,
           entry_id, entry_name, band_gap, description
    FROM {FLAT_ENTRIES_SQL} WHERE published AND entry_type = 'Measurement'
"""


def export_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export visible entries with the default limit and a 2,500 limit, adding manifest counts."""
    entries = table(spark, sf_dir)
    workspace = create_workspace(spark)

    def export_with_limit(deployment: DeploymentSettings) -> DataFrame:
        bundle = export_entries(
            spark, entries, build_request(ALL_VISIBLE), workspace, deployment
        )
        limit = lit(bundle.manifest.max_entries).cast("bigint").alias("max_entries")
        exported_df = bundle.read().select(limit, "entry_id", "entry_type")
        return exported_df.withColumns(manifest_count_columns(bundle))

    deployments = [DeploymentSettings(), DeploymentSettings(max_entries=2500)]
    return union(run_concurrently(spark, export_with_limit, deployments))


EXPORT_CAPPED_SQL = f"""
    SELECT max_entries, entry_id, entry_type, least(total, max_entries) AS num_entries_exported,
           total AS num_entries_available, total > max_entries AS reached_max_entries_limit
    FROM (
        SELECT *, unnest([100000, 2500]::BIGINT[]) AS max_entries
        FROM (
            SELECT entry_id, entry_type, count(*) OVER () AS total,
                   row_number() OVER (ORDER BY entry_id) AS entry_rank
            FROM entries WHERE {VISIBLE_SQL}
        )
    )
    WHERE entry_rank <= max_entries
"""


def export_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a minimal request file through the CLI and read the resulting manifest."""
    workspace = create_workspace(spark)
    request = {
        "upload_id": PROJECT_ID,
        "user_id": USER_ID,
        "search_settings": {"query": "{'entry_type': 'Simulation'}"},
        "output_settings": {},
    }
    request_file = workspace / "request.json"
    request_file.write_text(json.dumps(request))
    options = [
        "--source",
        get_table_path(sf_dir, "entries"),
        "--projects",
        workspace.uri,
    ]
    bundle = Bundle(spark, cli.run(spark, ["export", request_file.uri, *options]))
    return bundle.read_manifest().select(
        EXPORTED_COLUMN,
        AVAILABLE_COLUMN,
        REACHED_LIMIT_COLUMN,
        "error_info",
        "user_input.upload_id",
        "user_input.user_id",
        "user_input.search_settings.owner",
        "user_input.search_settings.page_size",
        col("user_input.search_settings.query").alias("query_text"),
        "user_input.output_settings.*",
    )


EXPORT_MANIFEST_SQL = f"""
    SELECT least(count(*), 100000) AS num_entries_exported, count(*) AS num_entries_available,
           count(*) > 100000 AS reached_max_entries_limit, NULL::TEXT AS error_info,
           'exports' AS upload_id, 'u3' AS user_id, 'visible' AS owner, 1000::BIGINT AS page_size,
           $${{'entry_type': 'Simulation'}}$$ AS query_text, 'parquet' AS output_file_type,
           true AS zip_output
    FROM entries WHERE {VISIBLE_SQL} AND entry_type = 'Simulation'
"""


def export_failure_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two failing and two successful exports into one project and summarize each bundle."""
    entries = table(spark, sf_dir)
    workspace = create_workspace(spark)
    queries = [
        "entry_type = Synthesis",
        {"results.method.colour": "red"},
        {"entry_id": {"lt": ""}},
        {"entry_type": "Synthesis"},
    ]
    outcomes = []
    for query in queries:
        request = build_request(SearchSettings(query, owner="public"))
        try:
            outcomes.append(
                (False, export_entries(spark, entries, request, workspace, NO_LIMIT))
            )
        except ExportFailed as exc:
            outcomes.append((True, Bundle(spark, exc.bundle)))
    return union(
        bundle.read_manifest().select(
            lit(attempt).alias("attempt"),
            lit(raised).alias("raised"),
            lit(bundle.name if raised else None).cast("string").alias("error_bundle"),
            lit(bundle.has_data).alias("has_data"),
            col("error_info").isNotNull().alias("has_error_info"),
            EXPORTED_COLUMN,
        )
        for attempt, (raised, bundle) in enumerate(outcomes, 1)
    )


EXPORT_FAILURE_MANIFEST_SQL = """
    SELECT * FROM (VALUES
        (1, true, 'export_entries_error', false, true, 0),
        (2, true, 'export_entries_error(1)', false, true, 0),
        (3, false, NULL, true, false, 0),
        (4, false, NULL, true, false,
         (SELECT count(*) FROM entries WHERE published AND entry_type = 'Synthesis'))
    ) attempts(attempt, raised, error_bundle, has_data, has_error_info, num_entries_exported)
"""


def publish_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish three datasets with the same requested name and summarize the resulting bundles."""
    entries = table(spark, sf_dir)
    project = create_workspace(spark) / PROJECT_ID
    published_bundles = [
        bundles.publish_dataset(
            match_entries(entries, {"entry_type": entry_type}), project, "dataset"
        )
        for entry_type in ("ELNSample", "Measurement", "Simulation")
    ]
    labels = {
        bundle: (attempt, bundle.name, bundle.manifest.num_entries_exported)
        for attempt, bundle in enumerate(published_bundles, 1)
    }
    return summarize_key_ranges(
        spark, labels, f"attempt INT, bundle_name STRING, {EXPORTED_COLUMN} BIGINT"
    ).select(
        "attempt",
        "bundle_name",
        "n_rows",
        "first_entry_id",
        "last_entry_id",
        EXPORTED_COLUMN,
    )


PUBLISH_DATASET_SQL = """
    SELECT attempt, bundle_name, count(entry_id) AS n_rows, min(entry_id) AS first_entry_id,
           max(entry_id) AS last_entry_id, count(entry_id) AS num_entries_exported
    FROM (VALUES
        (1, 'dataset', 'ELNSample'),
        (2, 'dataset(1)', 'Measurement'),
        (3, 'dataset(2)', 'Simulation')
    ) attempts(attempt, bundle_name, entry_type)
    LEFT JOIN entries USING (entry_type) GROUP BY ALL
"""


def replay_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export unpublished entries, replay the export from its manifest and return both outputs."""
    search = SearchSettings(
        {"entry_type": {"any": ["ELNSample", "Measurement"]}},
        owner="staging",
        required_include=["entry_name", "results.material.*"],
        required_exclude=["*.elements"],
    )
    entries = table(spark, sf_dir)
    workspace = create_workspace(spark)
    original = export_entries(
        spark, entries, build_request(search, "csv"), workspace, NO_LIMIT
    )
    replayed = replay_export(spark, entries, original, workspace)
    return union(
        flatten_to_leaf_names(bundle.read()).select(lit(run_no).alias("run_no"), "*")
        for run_no, bundle in enumerate([original, replayed], 1)
    )


REPLAY_MANIFEST_SQL = f"""
    SELECT unnest([1, 2]) AS run_no, entry_id, entry_name, formula, space_group
    FROM {FLAT_ENTRIES_SQL} WHERE {STAGING_SQL} AND entry_type IN ('ELNSample', 'Measurement')
"""


def reimport_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the nested `data.steps` arrays through CSV, then explode steps and inputs."""
    recipes = table(spark, sf_dir).select(
        "entry_id", "created_at", col("data.steps").alias("data.steps")
    )
    project = create_workspace(spark) / PROJECT_ID
    output = OutputSettings("csv", zip_output=False)
    reimported_df = bundles.publish_dataset(
        recipes, project, "recipes", output=output
    ).read()
    return (
        flatten_to_leaf_names(reimported_df)
        .select("*", posexplode_outer("steps").alias("step_index", "step"))
        .filter(col("step_index").isNotNull())
        .select("*", posexplode_outer("step.inputs").alias("input_index", "input"))
        .select(
            "entry_id",
            (col("step_index") + 1).alias("step_no"),
            (col("input_index") + 1).alias("input_no"),
            "created_at",
            "step.activity",
            "step.duration",
            "input.substance",
            "input.grams",
        )
    )


REIMPORT_CSV_EXPORT_SQL = """
    WITH steps AS (
        SELECT entry_id, created_at, unnest(e.data.steps) AS step,
               generate_subscripts(e.data.steps, 1)::INT AS step_no
        FROM entries e
    ), inputs AS (
        SELECT entry_id, step_no, unnest(step.inputs) AS input,
               generate_subscripts(step.inputs, 1)::INT AS input_no
        FROM steps
    )
    SELECT entry_id, step_no, input_no, created_at, step.activity, step.duration,
           input.substance, input.grams
    FROM steps LEFT JOIN inputs USING (entry_id, step_no)
"""


def export_with_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the user's entries and their transitive citations as a self-contained dataset."""
    request = build_request(SearchSettings({}, owner="user"))
    bundle = export_with_citations(
        spark, source(sf_dir), request, create_workspace(spark)
    )
    return bundle.read(["entry_id", "entry_type", "owner_id", "depth"])


EXPORT_WITH_REFERENCES_SQL = f"""
    WITH RECURSIVE
    visible AS (SELECT * FROM entries WHERE {VISIBLE_SQL}),
    citations AS (SELECT entry_id, unnest(entry_refs) AS cited FROM visible),
    reached(entry_id, depth) USING KEY (entry_id) AS (
        SELECT entry_id, 0 FROM entries WHERE owner_id = '{USER_ID}'
        UNION ALL
        SELECT DISTINCT cited, depth + 1 FROM reached JOIN citations USING (entry_id)
        WHERE cited NOT IN (SELECT entry_id FROM recurring.reached)
    )
    SELECT entry_id, entry_type, owner_id, depth FROM reached JOIN visible USING (entry_id)
"""
