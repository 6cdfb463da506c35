"""Each job with reference SQL equals that SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from stay_analytics.operators import reference_sql, reference_sql_names
from stay_analytics.plans import catalog

from .compare import duck, duck_rows, spark_rows


RUN_TIME = dt.datetime(2025, 1, 27, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job = catalog.JOBS[name]
    # Jobs that stamp their run time get the fixed time their statement states.
    params = {"updated_at": RUN_TIME} if "updated_at" in inspect.signature(job).parameters else {}
    df = job(spark, folder, **params)
    got = spark_rows(df)
    want = duck_rows(duck(folder), reference_sql(name), df.columns)
    assert len(got) == len(want)
    assert got == want
