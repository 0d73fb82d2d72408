"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from trackmart import jobs
from trackmart.plans import sql as reference_sql
from trackmart.sources.inputs import INPUT_TABLES
from tests.helpers import bag, rows_of

CORE = ["ingest_historic_export", "quarantine_export_lines", "load_live_tracks", "live_snapshot_history",
        "combine_tracks", "genre_summary", "artist_collaborations", "artist_label_tracks",
        "late_manifests", "manifest_consistency", "duplicate_track_rows", "stream_live_snapshots",
        "hourly_live_refresh", "playlist_recommendations"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, small, name):
    expected = bag(_duck(small).execute(reference_sql.statement(name)).fetchall())
    assert rows_of(getattr(jobs, name)(spark, small)) == expected
