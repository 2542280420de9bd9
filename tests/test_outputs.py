from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from carekin.session import run_concurrently
from carekin.sources import keyed_table, outputs, scratch
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output
from tests.comparison import assert_rows_equal


def get_input_folders(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_rerun_replaces_output_but_interrupted_run_does_not(spark, tmp_path):
    output = Output(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.current()
    output.save("numbers", spark.range(1))
    output.save("numbers", spark.range(2))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.write("numbers", spark.range(3))
        raise InterruptedError
    assert output.current().read("numbers").count() == 2
    output.save("numbers", spark.range(4))
    assert output.current().read("numbers").count() == 4


def test_stage_reruns_only_for_new_inputs(spark, tmp_path):
    output, build_calls = Output(spark, tmp_path), []
    for inputs in ("a", "a", "b", "a"):
        output.stage("work", inputs, build_calls.append)
    assert len(build_calls) == 2


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 2)
    table = KeyedTable(Output(spark, tmp_path), "id BIGINT, merge INT", ["id"])
    expected = {}
    assert_rows_equal(table.read(), [])
    for batch in range(4):
        upserts = spark.range(2 * batch, 2 * batch + 4).selectExpr(
            "id", f"{batch} AS merge"
        )
        table.merge(upserts, deletes=spark.range(batch - 1, batch))
        expected |= dict.fromkeys(range(2 * batch, 2 * batch + 4), batch)
        expected.pop(batch - 1, None)
        assert_rows_equal(table.read(), list(expected.items()))
        assert ("changes" in get_input_folders(table.read())) == (batch in (1, 2))
    assert_rows_equal(table.read(only=spark.range(2, 5)), [(3, 1), (4, 2)])


def test_single_key_read_and_compaction_touch_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 1)
    table = KeyedTable(Output(spark, tmp_path), "id BIGINT, merge INT", ["id"])
    for batch, ids in enumerate(
        [spark.range(100), spark.range(7, 8), spark.range(7, 8)]
    ):
        table.merge(ids.selectExpr("id", f"{batch} AS merge"))
    assert len(list(tmp_path.glob("v00000003/snapshot/bucket=*"))) == 1
    assert len(get_input_folders(table.read(only=spark.range(7, 8)))) == 1
    assert table.versions_in_use() == {"v00000001", "v00000003"}
    assert_rows_equal(table.read(), [(id, 2 * (id == 7)) for id in range(100)])


def test_appended_parts_are_compacted_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "FAN_IN", 2)
    output = Output(spark, tmp_path)
    for batch in range(1, 12):
        with suppress(InterruptedError), output.publish() as version:
            output.append(version, "ids", spark.range(batch, batch + 1, 1, 1))
            if batch == 4:
                raise InterruptedError
    actual = output.read_appended("ids", "id BIGINT")
    assert_rows_equal(actual, [(id,) for id in range(1, 12) if id != 4])
    assert len({Path(file).parent for file in actual.inputFiles()}) == 3


def test_loop_checkpointer_deletes_old_checkpoints(spark):
    checkpointer = scratch.LoopCheckpointer(spark, keep=2)
    files = [checkpointer.store(spark.range(3)).inputFiles()[0] for _ in range(3)]
    assert [Path(urlparse(file).path).exists() for file in files] == [False, True, True]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_tables_from_concurrent_jobs_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        tables = run_concurrently(spark, scratch.materialize, [spark.range(3)] * 2)
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
