"""Current tables: merging pulls in any order or batch split, or again, gives the same tables."""

import pytest
from pyspark.sql import functions as F

from leaguelens.plans import current as CT
from leaguelens.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(CT.CURRENT_KEYS))
def test_merge_is_order_and_split_independent(spark, dataset, tmp_path, name):
    root, _ = dataset
    table = read_table(spark, root, name)
    key = CT.CURRENT_KEYS[name]
    pulls = sorted({r.pulled_at for r in table.select("pulled_at").distinct().collect()})
    cut = pulls[len(pulls) // 2]
    later, earlier = table.where(F.col("pulled_at") > cut), table.where(F.col("pulled_at") <= cut)
    folders = [str(tmp_path / f) for f in ("once", "later", "both", "again")]
    at_once = CT.write_current_tables({name: table}, folders[0])[name]
    CT.write_current_tables({name: later}, folders[1])
    CT.write_current_tables({name: earlier}, folders[2], previous_dir=folders[1])
    again = CT.write_current_tables({name: earlier}, folders[3], previous_dir=folders[2])[name]
    as_text = lambda df: df.select(F.to_json(F.struct("*")).alias("row"))
    assert_same_rows(as_text(again), as_text(at_once).toPandas())
    assert at_once.count() == table.select(*key).distinct().count()
