"""An incremental export that appends the entries created since its previous run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from entrymill.errors import InvalidRequest
from entrymill.functions.times import to_naive_utc, timestamp_literal
from entrymill.manifest import DATA_PREFIX, Kind, Manifest
from entrymill.plans.export import ExportRun
from entrymill.plans.search import build_search_condition
from entrymill.request import NO_LIMIT, ExportRequest
from entrymill.sinks.bundles import with_data_stats
from entrymill.sinks.datasets import write_parquet
from entrymill.sources.entries import Source, scan_entries
from entrymill.storage import Location, PathLike, scratch_folder

RUN_COLUMN = "run_no"

# The leading underscore makes Parquet readers skip the manifest instead of reading it as data.
RUN_MANIFEST = "_manifest.json"


class IncrementalExport:
    """The Parquet dataset `<projects>/<upload_id>/<name>/data.parquet`, partitioned by run.

    Each run writes its data and its manifest, which stores the high watermark, to a hidden staging
    folder and then renames it to `run_no=<n>`. Data and watermark are committed together, so an
    interrupted run leaves neither and is safe to retry. Runs must not execute concurrently. No
    entry limit applies.
    """

    def __init__(
        self, spark: SparkSession, request: ExportRequest, projects: PathLike, name: str
    ):
        if request.output_settings.output_file_type != "parquet":
            raise InvalidRequest("An incremental export is always written as parquet")
        self._spark = spark
        self._request = request
        self._projects = projects
        self.data = (
            Location(spark, projects)
            / request.upload_id
            / name
            / f"{DATA_PREFIX}parquet"
        )

    def last_manifest(self) -> Manifest | None:
        """Return the manifest of the latest completed run, or None if there is none."""
        run_numbers = [
            int(name.removeprefix(f"{RUN_COLUMN}=")) for name in self.data.list_names()
        ]
        if not run_numbers:
            return None
        return Manifest.from_json(
            (self._run_folder(max(run_numbers)) / RUN_MANIFEST).read_text()
        )

    def run(self, source: Source, cutoff: datetime | None = None) -> Manifest:
        """Append matches created between the last watermark (inclusive) and `cutoff` (exclusive).

        Without `cutoff`, the run exports all new matches and sets the watermark just after the
        latest one. The watermark never moves backwards.
        """
        with ExportRun(self._spark, self._request, self._projects, NO_LIMIT) as run:
            run_no, since = self._next_run()
            entries = scan_entries(self._spark, source)
            until = max(
                since,
                to_naive_utc(cutoff) if cutoff else self._after_newest_match(entries),
            )
            time_range = {"since": since.isoformat(), "until": until.isoformat()}
            run.note(kind=Kind.PART, details={RUN_COLUMN: run_no, **time_range})
            created_at = col("created_at")
            is_new = (created_at >= timestamp_literal(since)) & (
                created_at < timestamp_literal(until)
            )
            matches_df = run.matches(entries.filter(is_new))

            with scratch_folder(self._spark, inside=self.data) as scratch:
                staging_path = scratch / "files"
                manifest = with_data_stats(
                    run.manifest,
                    matches_df,
                    run.output,
                    write_parquet(matches_df, staging_path),
                )
                (staging_path / RUN_MANIFEST).write_text(manifest.to_json())
                staging_path.move_to(self._run_folder(run_no))
            return manifest

    def read(self) -> DataFrame:
        """Read all exported entries, including the `run_no` partition column."""
        return self._spark.read.parquet(self.data.pattern)

    def _run_folder(self, run_no: int) -> Location:
        return self.data / f"{RUN_COLUMN}={run_no}"

    def _next_run(self) -> tuple[int, datetime]:
        previous = self.last_manifest()
        if previous is None:
            return 1, datetime.min
        if previous.user_input != self._request.to_dict():
            raise InvalidRequest(f"{self.data} was started with another request")
        return previous.details[RUN_COLUMN] + 1, datetime.fromisoformat(
            previous.details["until"]
        )

    def _after_newest_match(self, entries: DataFrame) -> datetime:
        user_id = self._request.user_id
        search = self._request.search_settings
        matches_df = entries.filter(
            build_search_condition(user_id, search, entries.schema)
        )
        (max_created_at,) = matches_df.agg(F.max("created_at")).first()
        return (
            datetime.min
            if max_created_at is None
            else to_naive_utc(max_created_at) + timedelta(microseconds=1)
        )
