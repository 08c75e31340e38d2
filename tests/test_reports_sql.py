"""Each flat-table report equals its reference SQL run by DuckDB over the same tables."""

from pathlib import Path

import pytest

from leaguelens import jobs
from tests.compare import assert_same_rows

SQL_DIRS = [Path(jobs.__file__).parent / sub / "sql" for sub in ("operators", "plans")]
SQL_FILES = {p.stem: p for d in SQL_DIRS for p in d.glob("*.sql") if hasattr(jobs, p.stem)}
NAMES = sorted(SQL_FILES)
ORDERED = {"team_games", "draft_slot_points", "limit_head"}


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, dataset, name):
    root, duck = dataset
    want = duck.execute(SQL_FILES[name].read_text()).df()
    if name == "agg_shape":
        want["columns"] = want["columns"].astype("int32")
    got = getattr(jobs, name)(spark, root)
    if name in ORDERED:
        # Ties in the order key may come back in any order, so compare as sets and check the order.
        assert_same_rows(got, want)
        keys = {"team_games": ["league_key", "game_reference", "side"]}.get(name, ["league_key", "round", "pick", "week"])
        rows = [tuple(r[k] for k in keys) for r in got.collect()]
        assert rows == sorted(rows)
    else:
        assert_same_rows(got, want)
