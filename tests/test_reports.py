"""Every query that has a DuckDB statement returns the same rows."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import quality
from starmart.plans.sql import available, statement
from tests.compare import assert_same_rows
from tests.conftest import duck_over

STAR = {"fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time"}
STATEMENTS = [n for n in available() if n not in STAR]


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_statement(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data)
    con = duck_over(data)
    want_cols = con.sql(statement(name)).columns
    assert df.columns == want_cols
    assert_same_rows(df, con, statement(name))


def test_null_profile_of_an_empty_log_lists_every_column(spark, sf_small):
    events = jobs.read_table(spark, sf_small, "app_events").limit(0)
    got = {tuple(r) for r in quality.event_null_profile(events).collect()}
    assert got == {(c, 0, 0, 0, 0) for c in events.columns}
