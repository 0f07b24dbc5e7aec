"""Tests for release expiry and for cleanup of the files written by the current run."""

import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from motorledger import cli
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.session import run_concurrently
from motorledger.sinks.folder import HadoopFolder
from motorledger.sinks.store import Store
from tests.builders import get_file_mtimes, put
from tests.comparing import to_sorted_tuples


def publish_releases(store, *values):
    for value in values:
        with store.release() as release:
            release.replace("latest", store.spark.range(value, value + 1, 1, 1))


def test_disk_usage_is_bounded_and_retained_releases_are_immutable(spark, output_dir):
    store = Store(spark, output_dir, keep=2)
    file_counts = []
    with store.release() as release:
        release.append("log", spark.range(1))
    unmanaged_file = put(Path(output_dir, "latest", "notes.txt"), b"not the library's")
    for value in range(6):
        publish_releases(store, value)
        file_counts.append(len(get_file_mtimes(output_dir)))
    assert len(set(file_counts[1:])) == 1 and unmanaged_file.exists()
    retained = [
        (to_sorted_tuples(r.read("latest")), r.read("log").count())
        for r in store.history()
    ]
    assert retained == [([(4,)], 1), ([(5,)], 1)]


def test_expire_lists_but_does_not_delete_files_from_other_runs(
    spark, tmp_path, capsys
):
    publish_releases(Store(spark, tmp_path / "own" / "job"), 1, 2, 3)
    copied_dir = shutil.copytree(tmp_path / "own", tmp_path / "other")
    store = Store(spark, copied_dir / "job")
    mtimes_before = get_file_mtimes(copied_dir)
    assert cli.main(["expire", str(copied_dir), "--keep", "2"]) == 0
    (expired_path,) = capsys.readouterr().out.splitlines()
    assert to_sorted_tuples(spark.read.parquet(expired_path)) == [(1,)]
    assert [release.number for release in store.history()] == [2, 3]
    assert mtimes_before.items() <= get_file_mtimes(copied_dir).items()


def test_interrupted_expiry_keeps_releases_consistent_and_can_resume(
    store, monkeypatch
):
    publish_releases(store, 1, 2, 3)
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(HadoopFolder, "discard", Mock(side_effect=KeyboardInterrupt))
        store.expire(keep=1)
    assert [
        to_sorted_tuples(release.read("latest")) for release in store.history()
    ] == [[(3,)]]
    assert store.expire(keep=5) == [] == store.superseded()
    with pytest.raises(ValueError, match="at least one"):
        store.expire(keep=0)


def test_failed_release_cleans_up_output_and_scratch_tables(
    spark, store, new_scratch_tables
):
    with pytest.raises(ConnectionError), scratch_scope(), store.release() as release:
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        with scratch_scope():
            materialize(df)
        assert len(new_scratch_tables()) == 1
        release.replace("latest", df)
        raise ConnectionError
    assert not new_scratch_tables() and not store.folder.names("latest")
