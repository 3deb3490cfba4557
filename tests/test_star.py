"""The five star builds against their DuckDB statements."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans.sql import statement
from tests.conftest import duck_over
from tests.compare import assert_same_rows

BUILDS = ["fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time"]


@pytest.mark.parametrize("name", BUILDS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_build_matches_statement(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data)
    assert_same_rows(df, duck_over(data), statement(name))


def test_fact_ids_unique_dense(spark, sf_small):
    df = jobs.fact_songplays(spark, sf_small)
    ids = sorted(r[0] for r in df.select("songplay_id").collect())
    assert ids == list(range(len(ids)))


def test_fact_ids_dense_when_files_roll_over(spark, sf_small):
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "37")
    try:
        df = jobs.fact_songplays(spark, sf_small)
        rows = sorted((r.songplay_id, tuple(r)[1:]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", before)
    assert [i for i, _ in rows] == list(range(len(rows)))
    ordered = [r for _, r in rows]
    key = lambda r: tuple((v is not None, v if v is not None else "") for v in r)
    assert ordered == sorted(ordered, key=key)
