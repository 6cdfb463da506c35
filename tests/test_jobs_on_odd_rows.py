"""Every named job runs to completion on the small tables with odd rows.

The odd tables carry nulls, exact repeats and repeated keys in every input;
each job must finish and return rows of its declared, distinct columns.
"""

from __future__ import annotations

import pytest

from stay_analytics.plans import catalog


@pytest.mark.parametrize("name", sorted(catalog.JOBS))
def test_job_completes_on_odd_rows(spark, odd, name):
    df = catalog.JOBS[name](spark, odd)
    rows = df.collect()
    assert df.columns, name
    assert len(set(df.columns)) == len(df.columns), f"{name} repeats a column name"
    for row in rows:
        assert len(row) == len(df.columns)
