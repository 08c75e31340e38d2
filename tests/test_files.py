"""Response files in their folder layout load into the payloads table once, across reruns."""

import json

from leaguelens.sources import files
from leaguelens.sources.files import META_FILE, export_csv, ingest_response_files


def put(folder, payload_id, body, meta):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{payload_id}.xml").write_text(body, encoding="utf-8")
    with open(folder / META_FILE, "a", encoding="utf-8") as fh:
        fh.write(json.dumps({"payload_id": payload_id, **meta}) + "\n")


def test_ingest_reads_layout_and_skips_known_files(spark, tmp_path):
    land = tmp_path / "landing folder+1"
    # Made-up response bodies, one per folder layout; one is truncated on purpose.
    put(land / "roster" / "league_key=390.l.7" / "week=3", 11, "<fantasy_content>é\n</fantasy_content>",
        {"team_key": "390.l.7.t.1", "chunk": None, "fetched_at_us": 1_600_000_000_000_000, "http_status": 200})
    put(land / "teams" / "league_key=390.l.7", 12, "<fantasy_content><league>",
        {"team_key": None, "chunk": None, "fetched_at_us": 1_600_000_001_000_000, "http_status": 200})
    put(land / "game", 13, "<html/>",
        {"team_key": None, "chunk": None, "fetched_at_us": 1_600_000_002_000_000, "http_status": 999})
    state = str(tmp_path / "state")
    first = {r.payload_id: r for r in ingest_response_files(spark, str(land), state).collect()}
    assert set(first) == {11, 12, 13}
    assert (first[11].league_key, first[11].resource, first[11].week) == ("390.l.7", "roster", 3)
    assert first[11].payload == "<fantasy_content>é\n</fantasy_content>"
    assert (first[12].week, first[13].league_key, first[13].http_status) == (None, None, 999)
    assert ingest_response_files(spark, str(land), state).count() == 3
    put(land / "players" / "league_key=390.l.7" / "week=1", 14, "<fantasy_content/>",
        {"team_key": None, "chunk": 0, "fetched_at_us": 1_600_000_003_000_000, "http_status": 200})
    rows = ingest_response_files(spark, str(land), state).collect()
    assert sorted(r.payload_id for r in rows) == [11, 12, 13, 14]


def test_late_side_line_fills_its_row(spark, tmp_path):
    folder, state = tmp_path / "landing" / "teams" / "league_key=390.l.7", str(tmp_path / "state")
    folder.mkdir(parents=True)
    (folder / "21.xml").write_text("<fantasy_content/>", encoding="utf-8")  # made-up response
    assert [r.http_status for r in ingest_response_files(spark, str(tmp_path / "landing"), state).collect()] == [None]
    put(folder, 21, "<fantasy_content/>", {"team_key": None, "chunk": None, "fetched_at_us": 5, "http_status": 200})
    assert [r.http_status for r in ingest_response_files(spark, str(tmp_path / "landing"), state).collect()] == [200]


def test_export_csv_joins_arrays(spark, tmp_path):
    df = spark.createDataFrame([("a", ["QB", "W/R/T"])], "name string, eligible_pos array<string>")
    export_csv(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert [(r.name, r.eligible_pos) for r in back] == [("a", "QB|W/R/T")]


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, tmp_path, monkeypatch):
    put(tmp_path / "landing" / "game", 31, "<fantasy_content/>", {"http_status": 200})  # made-up response
    used, append = [], files.append_available
    monkeypatch.setattr(files, "append_available", lambda *a: used.append(int(spark.conf.get(files.LISTING_TASKS))) or append(*a))
    before = spark.conf.get(files.LISTING_TASKS)
    assert ingest_response_files(spark, str(tmp_path / "landing"), str(tmp_path / "state")).count() == 1
    assert used[0] <= 4 * spark.sparkContext.defaultParallelism and spark.conf.get(files.LISTING_TASKS) == before
