"""Repair of quarantined rating lines: what is recovered, and that no line is lost or doubled."""

from __future__ import annotations

import datetime

import pytest

from loomrec.plans import incremental, repair
from tests.compare import assert_same, duck

# Lines damaged on purpose for these tests, and the rating each still holds.
DAMAGED = {
    "﻿1,10,4": (1, 10, 4.0),
    "2;10;3": (2, 10, 3.0),
    "０００００３,１２,4.5": (3, 12, 4.5),
    "4;1３,﻿5,x": (4, 13, 5.0),
    "user_id;item_id;rating": None,
    "1,10": None,
    " ": None,
    "99999999999;10;4": None,
    "5;10;NaN": None,
    "6.10.4": None,
}
T0 = datetime.datetime(2026, 3, 1)


def lines(spark, file: int, texts: list[str]):
    rows = [(100 * file + i, f"ratings/f{file}.csv", i, text, T0 if i % 2 else None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "seq bigint, file_name string, line_no int, line string, rated_at timestamp")


def held(spark, store):
    """Rows by ``seq`` of the ratings and of the quarantine; each occurs once."""
    tables = incremental.committed(spark, store, "ratings"), incremental.committed_quarantine(spark, store)
    found = [table.collect() for table in tables]
    assert all(len({r.seq for r in rows}) == len(rows) for rows in found)
    return [{r.seq: r for r in rows} for rows in found]


def test_repair_moves_each_line_once(spark, tmp_path, monkeypatch):
    store, texts = str(tmp_path), [*DAMAGED, "7,10,1", *DAMAGED]
    wanted = {100 + i: (*DAMAGED[t], T0 if i % 2 else None) for i, t in enumerate(texts) if DAMAGED.get(t)}
    incremental.ingest_rating_batches(spark, lines(spark, 1, texts), store)
    before = held(spark, store)
    assert set(before[0]) == {110}

    class Stop(Exception):
        pass

    def crash(*_):
        raise Stop

    # The process stops before, then after the second of the two tables is written.
    write = incremental.write_batch
    for broken in ("quarantine", "loaded_files"):
        monkeypatch.setattr(incremental, "write_batch", lambda df, path, batch: crash() if path.endswith(broken) else write(df, path, batch))
        with pytest.raises(Stop):
            repair.repair_rating_batches(spark, store)
        assert held(spark, store) == before
    monkeypatch.undo()

    assert repair.repair_rating_batches(spark, store) == len(wanted) == 8
    for _ in range(2):
        ratings, quarantine = held(spark, store)
        assert {s: (r.user_id, r.item_id, r.rating, r.rated_at) for s, r in ratings.items() if s != 110} == wanted
        assert quarantine == {s: r for s, r in before[1].items() if s not in wanted}
        assert repair.repair_rating_batches(spark, store) == 0

    # Later files are loaded, and their bad lines repaired, as before.
    more = lines(spark, 1, texts).union(lines(spark, 2, ["8;10;2", "8,11,2", "bad"]))
    assert incremental.ingest_rating_batches(spark, more, store) == 1
    assert repair.repair_rating_batches(spark, store) == 1
    ratings, quarantine = held(spark, store)
    assert set(ratings) == {110, 200, 201, *wanted} and 202 in quarantine and len(ratings) + len(quarantine) == len(texts) + 3
    assert {r.seq for r in repair.recovered_ratings(spark, store).collect()} == {200, *wanted}


def test_nothing_to_repair(spark, tmp_path):
    assert repair.repair_rating_batches(spark, str(tmp_path / "none")) == 0
    incremental.ingest_rating_batches(spark, lines(spark, 1, ["1,10,4"]), str(tmp_path))
    assert repair.repair_rating_batches(spark, str(tmp_path)) == 0
    assert repair.recovered_ratings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_ratings_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert assert_same(repair.repair_quarantined_ratings_job(spark, data), duck(data), repair.REPAIR_QUARANTINED_RATINGS_SQL) > 0
