"""Groups of small files: complete, within the target, and as few as promised."""

import pytest

from tests.compare import duck
from ticklake.operators import upkeep
from ticklake.plans import keyed


@pytest.mark.parametrize("folder, slice_size, target", [("sf0.001", 10_000, 32_768), ("odd", 50, 9_000), ("sf0.01", 100, 32_768)])
def test_groups_of_small_files(spark, data_root, monkeypatch, folder, slice_size, target):
    monkeypatch.setattr(upkeep, "FILES_PER_SLICE", slice_size)
    rows = keyed.plan_file_rewrite(spark, f"{data_root}/{folder}", target).collect()
    done = "SELECT regexp_extract(file_path, '^changes/[^/]+') FROM keyed_table_files WHERE regexp_full_match(file_path, 'changes/[^/]+/_SUCCESS')"
    data = f"regexp_full_match(file_path, 'changes/[^/]+/ticker=[^/]*/[^._][^/]*') AND regexp_extract(file_path, '^changes/[^/]+') IN ({done})"
    want = duck(f"{data_root}/{folder}").execute(f"SELECT file_path FROM keyed_table_files WHERE {data} AND bytes < {target}").fetchall()
    assert sorted(r.file_path for r in rows) == sorted(path for path, in want)
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.partition, r.group_no), []).append(r)
    by_partition: dict = {}
    for (partition, _), files in groups.items():
        size = sum(r.bytes for r in files)
        assert size <= target and {r.group_bytes for r in files} == {size}
        by_partition.setdefault(partition, []).append(size)
    assert all(len(sizes) < 2 or sum(sorted(sizes)[:2]) > target for sizes in by_partition.values())
