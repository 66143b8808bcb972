"""Tests for tables with idempotent batch writes and for job scratch storage."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodline.files import SharedPath
from moodline.storage import segments
from moodline.storage.keyed import UpsertTable
from moodline.storage.segments import SegmentedTable
from moodline.workspace import (
    IterationMaterializer,
    materialize,
    new_output_path,
    require_shared_path,
    scratch_scope,
)
from tests.compare import assert_same_rows, physical_plan
from tests.rows import create_df

SCHEMA = "key bigint, version bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])


def upsert(table, *rows, batch=None):
    table.upsert(create_df(table.spark, SCHEMA, rows), batch)


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(table):
    assert_same_rows(table.read(), [])
    upsert(table, (1, 5, "new"), (1, 4, "old"), (2, 1, "z first"))
    snapshot_df = table.read()
    upsert(table, (1, 3, "late"), (2, 1, "a second"), (3, 1, None))

    assert_same_rows(table.read(), [(1, 5, "new"), (2, 1, "a second"), (3, 1, None)])
    assert_same_rows(snapshot_df, [(1, 5, "new"), (2, 1, "z first")])


def test_compaction_preserves_tombstones(spark, table):
    upsert(table, (1, 1, "x"), (2, 1, "y"))
    table.upsert(create_df(spark, f"{SCHEMA}, deleted boolean", [(1, 9, None, True)]))
    table.compact()
    upsert(table, (1, 2, "back again"))

    assert_same_rows(table.read(), [(2, 1, "y")])


def test_compaction_preserves_rows_and_marks_old_files_unused(table):
    for version in range(3):
        upsert(table, (0, version, "shared"), (version + 1, 0, "own"))
    rows = table.read().collect()
    old_folders = [segment.folder for segment in table.segments()]

    table.compact()

    assert_same_rows(table.read(), rows)
    unused_paths = table.manifest.unused_paths(retention=timedelta(0))
    assert {f"{table.path}/{folder}" for folder in old_folders} <= set(unused_paths)
    (file,) = table.read().inputFiles()
    assert not any(path in file for path in unused_paths)


def test_compacted_files_are_sorted_by_key(table):
    for start_key in range(3):
        upsert(table, *((key, 1, "x") for key in range(start_key, 300, 3)))

    table.compact()

    (file,) = table.read().inputFiles()
    assert pq.read_table(urlparse(file).path)["key"].to_pylist() == list(range(300))


def test_read_matching_pushes_down_key_list_on_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(segments, "ONE_TASK_BYTES", 0)
    keys = [-(2**63), *range(0, 3_998, 2)]
    upsert(table, *((key, 1, "x") for key in (*keys, 1)))

    assert_same_rows(table.read_matching(keys, "key").select("key"), zip(keys))
    assert "Or(EqualTo(key,1),EqualTo(key,9))" in physical_plan(
        table.read_matching({9, 1}, "key")
    )


def test_create_text_does_not_overwrite_local_file_in_race(
    spark, tmp_path, monkeypatch
):
    file = SharedPath(spark, f"{tmp_path}/commit")
    file.create_text("first")
    monkeypatch.setattr(SharedPath, "exists", lambda self: False)

    with pytest.raises(FileExistsError):
        file.create_text("second")

    assert file.read_text() == "first"


def test_rejects_relative_local_path_on_cluster(spark, monkeypatch):
    require_shared_path(spark, "data/checkpoint")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    require_shared_path(spark, "/mounted/everywhere")
    with pytest.raises(RuntimeError, match="every executor"):
        require_shared_path(spark, "data/checkpoint")


def test_concurrent_writers_do_not_lose_rows(spark, tmp_path):
    writer_a, writer_b = (
        SegmentedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer_a.append(spark.range(0, 1))
    writer_b.append(spark.range(1, 2))
    stale_segments = writer_a.segments()
    writer_b.compact()

    with pytest.raises(RuntimeError, match="another writer"):
        writer_a.compact(stale_segments)

    assert_same_rows(writer_a.read(), spark.range(2))


def test_small_upserts_do_not_shuffle_bulk_loaded_rows(spark, table):
    bulk_df = spark.range(5_000).selectExpr(
        "id AS key", "1 AS version", "md5(string(id)) AS value"
    )
    table.upsert(bulk_df, unique=True)
    upsert(table, (1, 2, "newer"), (2, 0, "older"), (-1, 1, "added"))

    expected = bulk_df.filter("key <> 1").collect() + [
        (1, 2, "newer"),
        (-1, 1, "added"),
    ]
    assert_same_rows(table.read(), expected)
    plan = physical_plan(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan


def test_read_matching_pushes_down_key_range(spark, table):
    upsert(table, *((key, 1, "old") for key in range(10)))
    upsert(table, (3, 2, "new"))

    matched_df = table.read_matching(
        create_df(spark, "key bigint", [(3,), (3,), (5,)]), "key"
    )

    assert_same_rows(matched_df, [(3, 2, "new"), (5, 1, "old")])
    assert "GreaterThanOrEqual(key,3), LessThanOrEqual(key,5)" in physical_plan(
        matched_df
    )


def test_outlier_key_does_not_widen_scan_range_on_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(segments, "BYTES_PER_KEY_SLICE", 1)
    boundary_keys = (-(2**63), 2**63 - 1)
    upsert(table, *((key, 1, "x") for key in (*range(1_000), *boundary_keys)))

    def read_keys(*keys):
        return table.read_matching(
            create_df(spark, "key bigint", zip(keys)), "key"
        ).select("key")

    matched_df = read_keys(3, 997, 999, None)
    assert_same_rows(matched_df, zip((3, 997, 999)))
    plan = physical_plan(matched_df)
    assert "LessThanOrEqual(key,3)" in plan and "GreaterThanOrEqual(key,997)" in plan
    assert_same_rows(read_keys(*boundary_keys), zip(boundary_keys))
    assert_same_rows(read_keys(None), [])


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    folder = SharedPath(spark, f"{tmp_path}/a, b/")
    names = ["x, y", "z", "{z}"]
    assert folder.names() == []
    (tmp_path / "a, b").mkdir()
    assert folder.names() == []

    for name in names:
        (folder / name).create_text(name)

    assert folder.names() == names
    with pytest.raises(FileExistsError):
        (folder / "z").create_text("again")
    assert folder.names() == names and (folder / "z").read_text() == "z"


def test_output_paths_are_unique_and_under_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    output_path = new_output_path(spark, "output")
    assert root is None or output_path.startswith(root.rstrip("/"))
    assert new_output_path(spark, "output") != output_path


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(outer_df.select(F.sum("id").alias("total")))
        assert_same_rows(scoped_df, [(3,)])

    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == 3


def test_iteration_materializer_retains_only_latest_iteration(spark):
    materializer = IterationMaterializer()
    first_df = materializer.materialize(spark.range(3))
    second_df = materializer.materialize(first_df.select((F.col("id") + 1).alias("id")))

    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())
    assert_same_rows(second_df, spark.range(1, 4))
