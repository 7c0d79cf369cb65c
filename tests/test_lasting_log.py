"""Logs that grow run by run, and reports that are published with their star."""

import pytest

from tollgate.plans import screening
from tollgate.plans.normalize import StarValidationError, build_star_into
from tollgate.sources.schemas import REQUEST_LOG
from tollgate.sources.store import BatchSink


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_months_give_the_log_of_one_run(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    path = f"{scratch}/log"
    once = screening.gate_log(spark, folder).unionByName(
        screening.screen_requests(spark, folder).drop("request_id"))
    want = rows(once.select(*REQUEST_LOG.fieldNames()))
    assert rows(screening.screen_backlog(spark, folder, path)) == want
    held = BatchSink(spark, path + "_quarantine").paths()
    assert spark.read.parquet(*held).count() > 0
    assert rows(screening.screen_backlog(spark, folder, path)) == want      # nothing is logged again
