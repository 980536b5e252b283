"""Versioned tables of many batches; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from paylanes.session import new_run_dir
from paylanes.sources.sinks import VersionedTable


@pytest.mark.parametrize("appended", [False, True])
def test_merging_bounds_the_folders_and_changes_no_row(spark, appended):
    chance, table = random.Random(3), VersionedTable(spark, new_run_dir(spark, "merged"), "day", folders=False)
    written, last = {}, 29
    for batch in range(last + 1):
        if batch in (4, 9):  # batches without rows write nothing
            continue
        rows = [(date(2024, 1, 1) + timedelta(days=d), batch * 10 + k) for d in chance.sample(range(6), 2) for k in range(2)]
        table.merge(batch, appended, width=3)
        table.write_batch(spark.createDataFrame(rows, "day date, value int").coalesce(1), batch)
        written[batch] = rows

    def expected(before: int) -> list:
        if appended:
            return sorted(r for b, rows in written.items() if b < before for r in rows)
        newest = {}
        for b in sorted(b for b in written if b < before):
            newest |= {day: [r for r in written[b] if r[0] == day] for day, _ in written[b]}
        return sorted(r for rows in newest.values() for r in rows)

    read = table.read_appended if appended else table.read
    for before in (1, 8, 27, last + 1):
        assert sorted(map(tuple, read(before=before).select("day", "value").collect())) == expected(before)
    folders = {name.rsplit("/", 1)[0].rsplit("/", 1)[1] for name in read().inputFiles()}
    assert folders == {"0-27", "_batch=27", "_batch=28", "_batch=29"}
    assert table.read(before=0) is None and table.read_appended(5).count() == 4
