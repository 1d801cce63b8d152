"""A paginated export that can resume after the whole Spark application fails.

Spark already retries failed tasks. This job is for long exports that are too expensive to rerun
from scratch: it checkpoints groups of pages (waves) and resumes after the last committed wave.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entrymill.errors import EntrymillError, InvalidRequest
from entrymill.manifest import Manifest
from entrymill.operators.batches import concat_batches
from entrymill.operators.paging import PageSpan, between, count_pages
from entrymill.operators.shape import flatten_structs
from entrymill.plans.export import ExportRun
from entrymill.request import BATCH_FILE_TYPES, DeploymentSettings, ExportRequest
from entrymill.session import get_parallelism
from entrymill.sinks.datasets import write_batches
from entrymill.sources.bundles import Bundle
from entrymill.sources.datasets import read_dataset
from entrymill.sources.entries import Source
from entrymill.storage import Location, OwnedFolder, PathLike

# Each wave rescans the collection, so cap the number of waves and write small exports in one.
MAX_WAVES = 8
MIN_PAGES_PER_WAVE = 10_000

ROWS_PER_MERGED_FILE = 1_000_000

_RUN_FILE = "run.json"
_PUBLISHED_FILE = "published.txt"


@dataclass(frozen=True)
class Wave:
    """Consecutive pages that one attempt wrote to `folder`. `cursor` is the last key written."""

    attempt: int
    first_page: int
    last_page: int
    num_entries: int
    cursor: Any
    folder: str


class ResumableExport:
    """A single attempt at an export that checkpoints its progress in the `work` folder.

    Attempts that share a `work` folder belong to the same run and must not execute concurrently.
    A wave is registered in `work/begun` before it is written and is committed once its record is in
    `work/progress`. Uncommitted waves are deleted on restart, and committed waves after publishing.
    The run only deletes folders that it registered and whose names contain its run ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        request: ExportRequest,
        projects: PathLike,
        work: PathLike,
        deployment: DeploymentSettings | None = None,
    ):
        self._run = ExportRun(spark, request, projects, deployment)
        self._work = Location(spark, work)
        self._page_size = request.search_settings.page_size
        self._batch_type = BATCH_FILE_TYPES[request.output_settings.output_file_type]
        self._n_begun = len((self._work / "begun").list_names())

        progress_folder = self._work / "progress"
        records = (
            json.loads((progress_folder / name).read_text())
            for name in progress_folder.list_names()
        )
        self.waves = [Wave(**record) for record in records]
        self.attempt = self.waves[-1].attempt + 1 if self.waves else 1
        with self._run:
            self._matches = self._run.matches(source)
            self._join_run()
        self._discard_waves(but=self.waves)

    @property
    def pages_done(self) -> int:
        """The number of committed pages across all attempts."""
        return self.waves[-1].last_page if self.waves else 0

    @property
    def entries_done(self) -> int:
        """The number of committed entries across all attempts."""
        return sum(wave.num_entries for wave in self.waves)

    @property
    def pages_left(self) -> int:
        """The number of pages still to write."""
        return count_pages(self._entries_due, self._page_size) - self.pages_done

    @property
    def _entries_due(self) -> int:
        n_available = self._run.manifest.num_entries_available
        return min(n_available, self._run.deployment.max_entries or n_available)

    def write_wave(self, n_pages: int) -> Wave:
        """Write up to `n_pages` more pages. They remain uncommitted until `commit` is called."""
        n_pages = min(n_pages, self.pages_left)
        if n_pages < 1:
            raise ValueError("There is no page to write")
        n_entries = min(
            n_pages * self._page_size, self._entries_due - self.entries_done
        )
        remaining_df = between(
            self._matches, self.waves[-1].cursor if self.waves else None, None
        )
        span = PageSpan.of(
            remaining_df, self._page_size, n_entries, first_page=self.pages_done + 1
        )
        if (
            self.entries_done + span.n_available
            != self._run.manifest.num_entries_available
        ):
            raise EntrymillError(
                "The collection has changed since the run began; export anew"
            )
        self._n_begun += 1
        (self._work / "begun" / str(self._n_begun)).write_text("")
        folder = self._wave_folder(self._n_begun).create()
        n_written = write_batches(span, folder / "pages", self._batch_type)
        last_page = self.pages_done + n_pages
        return Wave(
            self.attempt,
            span.first_page,
            last_page,
            n_written,
            span.last_key,
            folder.name,
        )

    def commit(self, wave: Wave) -> None:
        """Commit a wave by writing its progress record."""
        record_path = self._work / "progress" / f"{wave.first_page:019d}.json"
        record_path.write_text(json.dumps(asdict(wave)))
        self.waves.append(wave)

    def finish(self) -> Bundle:
        """Write the remaining pages, then merge all pages and publish the bundle.

        If the run has already been published, return the existing bundle.
        """
        published_marker = self._work / _PUBLISHED_FILE
        if not published_marker.exists():
            published_marker.write_text(self._publish().location.uri)
        self._discard_waves(but=[])
        return Bundle(self._run.spark, published_marker.read_text())

    def _publish(self) -> Bundle:
        with self._run as run:
            wave_size = max(MIN_PAGES_PER_WAVE, math.ceil(self.pages_left / MAX_WAVES))
            while self.pages_left:
                self.commit(self.write_wave(wave_size))
            n_partitions = max(
                get_parallelism(run.spark), self.entries_done // ROWS_PER_MERGED_FILE
            )
            details = {"waves": [asdict(wave) for wave in self.waves]}
            return run.publish(
                self._read_pages().drop("page").coalesce(n_partitions), details=details
            )

    def _wave_folder(self, number: int) -> OwnedFolder:
        run_id = uuid.UUID(self._run.manifest.details["run_id"])
        return OwnedFolder(self._run.spark, self._work / f"wave-{run_id.hex}-{number}")

    def _discard_waves(self, but: list[Wave]) -> None:
        folders_to_keep = {wave.folder for wave in but}
        for folder in map(self._wave_folder, range(1, self._n_begun + 1)):
            if folder.name not in folders_to_keep:
                folder.discard()

    def _join_run(self) -> None:
        """Save a new run's manifest, or restore the first attempt's start time and total count."""
        manifest_path = self._work / _RUN_FILE
        if not manifest_path.exists():
            details = {"run_id": uuid.uuid4().hex}
            self._run.note(num_entries_available=self._matches.count(), details=details)
            manifest_path.write_text(self._run.manifest.to_json())
            return
        saved = Manifest.from_json(manifest_path.read_text())
        current = self._run.manifest
        if (saved.user_input, saved.max_entries) != (
            current.user_input,
            current.max_entries,
        ):
            raise InvalidRequest(
                f"{self._work} holds the pages of another request or limit"
            )
        self._run.manifest = saved
        self.attempt = max(self.attempt, 2)

    def _read_pages(self) -> DataFrame:
        template_df = (
            self._matches
            if self._batch_type == "json"
            else flatten_structs(self._matches)
        )
        empty_df = template_df.withColumn("page", lit(None).cast("bigint")).limit(0)
        folders = [self._work / wave.folder / "pages" for wave in self.waves]
        wave_dfs = [
            read_dataset(folder, self._batch_type, empty_df.schema)
            for folder in folders
        ]
        return concat_batches(wave_dfs or [empty_df])
