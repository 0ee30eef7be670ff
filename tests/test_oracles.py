"""Each job that has a SQL statement of its result must match it row for row."""

from __future__ import annotations

import pytest

from moodlens import catalog
from moodlens.oracles import oracle_queries

from helpers import assert_same_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, folder)
    assert_same_rows(df, folder, ORACLES[name])


DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_types_match_sql(spark, small_dir, name):
    import duckdb

    from helpers import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    rel = con.sql(ORACLES[name])
    spark_types = dict(getattr(catalog, name)(spark, small_dir).dtypes)
    for col, ty in zip(rel.columns, rel.types):
        assert spark_types[col] == DUCK_TO_SPARK.get(str(ty), str(ty)), (col, ty)
