"""Files delivered again replace their first delivery, in any order and any batches."""

from __future__ import annotations

import pytest

from loomrec.plans import incremental, redelivery
from tests.compare import assert_same, duck

# Made-up files in order of arrival, and whether their lines count in the end.
FILES = {
    "r/late.redo.csv": True,  # before the file it replaces
    "r/a.csv": False,
    "r/b.csv": True,
    "r/B.redo.csv": True,  # another name, so b.csv stays
    "r/a.redo.csv": False,  # itself delivered again
    "r/only.redo.csv": True,  # of a file that never came
    "r/late.csv": False,
    "r/a.redo.redo.csv": True,
    "r/c.csv": False,
    "r/c.redo.csv": True,  # without a good line
}


@pytest.mark.parametrize("batch_files", [1, 3, 20])
def test_replaced_files_are_withdrawn(spark, tmp_path, batch_files):
    rows = []
    for number, name in enumerate(FILES):
        texts = ["bad", "bad"] if name == "r/c.redo.csv" else ["1,2,3", "1,2,3", "bad"]
        rows += [(10 * number + i, name, i, text, None) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "seq bigint, file_name string, line_no int, line string, rated_at timestamp")
    store = str(tmp_path)
    incremental.stop_resume_rerun(lambda **kw: redelivery.load_deliveries(spark, lines, **kw), store, batch_files)
    for table, bad in (("ratings", False), ("quarantine", True)):
        found = sorted(r.seq for r in redelivery.current_lines(spark, store, table).collect())
        assert found == [seq for seq, name, _, text, _ in rows if FILES[name] and (text == "bad") == bad]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    job = redelivery.replace_redelivered_files_job(spark, data, batch_files=60)
    assert assert_same(job, duck(data), redelivery.REPLACE_REDELIVERED_FILES_SQL) > 0
