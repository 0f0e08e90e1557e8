"""Erasing deleted accounts keeps every other value and total."""

from collections import Counter

import pytest

from shoplens.plans import publish
from shoplens.sources import tables


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_only_ids_of_deleted_accounts_go(spark, data_root, scratch, folder):
    source, out = f"{data_root}/{folder}", f"{scratch}/erased"
    report = publish.run_erase_deleted_accounts(spark, source, out).collect()
    assert any(r.erased_rows for r in report)
    known = {r.user_id for r in tables.app_users(spark, source).collect()}
    for read, keeps_rows in (
        (tables.user_events, True),
        (tables.shop_orders, True),
        (tables.ab_assignments, False),
        (tables.ab_conversions, False),
    ):
        want = Counter()
        for row in read(spark, source).collect():
            if row.user_id is None or row.user_id in known:
                want[tuple(row)] += 1
            elif keeps_rows:
                want[tuple(None if c == "user_id" else row[c] for c in row.__fields__)] += 1
        assert Counter(tuple(r) for r in read(spark, out).collect()) == want

    tables.app_users(spark, source).write.parquet(tables.table_path(out, "app_users"))
    again = publish.run_erase_deleted_accounts(spark, out, f"{scratch}/again").collect()
    assert [(r.rows_before, r.erased_rows, r.erased_accounts) for r in again] == [(r.rows_after, 0, 0) for r in report]


def test_tables_are_not_written_over_themselves(spark, data_root):
    with pytest.raises(ValueError):
        publish.run_erase_deleted_accounts(spark, f"{data_root}/odd/", f"{data_root}/odd")
