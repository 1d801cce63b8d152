"""Check that retrying a task that failed midway does not affect output files or counts."""

import pytest
from pyspark import TaskContext

from entrymill import NO_LIMIT, DeploymentSettings, export_entries
from entrymill.request import FILE_TYPES
from tests.helpers import make_request, read_files, values


@pytest.fixture(scope="module")
def flaky_entries(entries):
    def fail_midway_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[len(batch) // 2 :]

    projected_df = entries.select("entry_id", "owner_id", "shared_with", "published")
    return projected_df.mapInArrow(fail_midway_on_first_attempt, projected_df.schema)


@pytest.mark.parametrize(
    "deployment", [NO_LIMIT, DeploymentSettings(900)], ids=["whole", "cut"]
)
@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_export_is_unaffected_by_task_retries(
    spark, entries, flaky_entries, project, file_type, deployment
):
    request = make_request("{}", file_type, owner="public")
    bundle = export_entries(spark, flaky_entries, request, project.parent, deployment)
    matching_ids = values(entries.filter("published"))
    exported_ids = sorted(row["entry_id"] for row in read_files(bundle.data))
    assert exported_ids == matching_ids[: deployment.max_entries]
    assert bundle.manifest.num_entries_exported == len(exported_ids)
    assert bundle.manifest.num_entries_available == len(matching_ids)
