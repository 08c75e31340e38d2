import os
import shutil
import tempfile
from pathlib import Path

import duckdb
import pytest

from leaguelens.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("league_registry", "stat_categories", "standings", "scores", "rosters", "player_stats",
          "draft_results", "payloads")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leaguelens-tests-")
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    shutil.rmtree(scratch, ignore_errors=True)


def duck_for(folder: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def dataset(request):
    folder = DATA_DIR / request.param
    return str(folder), duck_for(folder)


@pytest.fixture(scope="session")
def data_root():
    return str(DATA_DIR / "sf0.01")
