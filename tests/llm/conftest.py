"""Spark join configurations under which the corpus operators must produce identical results."""

import pytest

from entrymill.llm.staging import BROADCAST_SETTING
from entrymill.session import overridden

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def any_join_plan(spark, request):
    """Run a test with both broadcast joins (small tables) and shuffle joins (large tables)."""
    with overridden(spark, request.param):
        yield
