"""Tests that releases commit atomically and rewrite only the data they change."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from motorledger.sinks.folder import HadoopFolder
from motorledger.sinks.store import Store
from tests.builders import get_file_mtimes
from tests.comparing import to_sorted_tuples

MARCH, APRIL = date(2022, 3, 1), date(2022, 4, 1)


def test_release_replaces_tables_without_deleting_files(spark, store, output_dir):
    with store.release(run=1) as release:
        release.replace("a", spark.range(3))
    mtimes_before = get_file_mtimes(output_dir)
    first_paths = store.paths("a")
    with store.release() as release:
        release.replace("a", spark.range(5, 6))
    reopened = Store(spark, output_dir)
    assert (to_sorted_tuples(reopened.read("a")), reopened.notes) == (
        [(5,)],
        {"run": 1},
    )
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()
    assert reopened.superseded() == first_paths


def test_failed_release_is_not_visible_to_readers(spark, store, output_dir):
    with store.release() as release:
        release.replace("a", spark.range(1))
    with pytest.raises(InterruptedError), store.release(done=True) as release:
        release.append("a", spark.range(9))
        release.replace("b", spark.range(9))
        raise InterruptedError
    for reader in (store, Store(spark, output_dir)):
        assert (list(reader), reader.notes, reader.read("a").count()) == (["a"], {}, 1)


def test_stale_writer_fails_on_commit_conflict(spark, store, output_dir):
    stale_store = Store(spark, output_dir)
    with store.release(writer="first"):
        pass
    with pytest.raises(FileExistsError), stale_store.release(writer="second"):
        pass
    assert Store(spark, output_dir).notes == {"writer": "first"}


def test_month_partitions_are_replaced_and_read_independently(spark, store):
    df = spark.createDataFrame(
        [(date(2022, 3, 9), 1), (APRIL, 2), (None, 3)], "day date, n int"
    )
    with store.release() as release:
        release.replace("t", df, "day")
    assert store.months("t") == [MARCH, APRIL]
    march_paths = store.paths("t", [MARCH])
    with store.release() as release:
        release.replace_months(
            "t", df.where("n = 3").replace(3, 4), "day", [APRIL, None]
        )
    assert to_sorted_tuples(store.read("t"), "n") == [(1,), (4,)]
    assert store.paths("t", [MARCH]) == march_paths
    assert to_sorted_tuples(store.read("t", [None])) == [(None, 4)]
    assert store.read("t", [APRIL]).dtypes == df.dtypes


def test_retract_rewrites_only_subfolders_with_matching_keys(spark, store):
    rows = [(MARCH, 1), (MARCH, 2), (APRIL, 3), (None, 2)]
    df = spark.createDataFrame(rows, "day date, n int")
    with store.release() as release:
        release.replace("t", df, "day")
        release.append("t", df.where("n = 1").replace(1, 4), "day")
    unchanged_paths = {*store.paths("t", [APRIL]), store.paths("t", [MARCH])[1]}
    with store.release() as release:
        release.retract("t", df.where("n = 2").select("n"), "day")
        release.retract("absent", df.select("n"))
    assert to_sorted_tuples(store.read("t"), "n") == [(1,), (3,), (4,)]
    assert unchanged_paths < set(store.paths("t")) and len(store.paths("t")) == 3


def publish_files(store, *file_names):
    with store.release() as release:
        folder = Path(release.deliver_files("books").removeprefix("file:"))
        for name in file_names:
            (folder / name).write_text(name)


@pytest.mark.parametrize("step", ["create_text", "symlink_to", "replace"])
def test_interrupted_publish_leaves_complete_file_set(
    spark, store, output_dir, monkeypatch, step
):
    current_dir = Path(output_dir, "current", "books")
    publish_files(store, "a", "b")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        target_class = HadoopFolder if step == "create_text" else Path
        patch.setattr(target_class, step, Mock(side_effect=KeyboardInterrupt))
        publish_files(store, "b", "c")
    Store(spark, output_dir).expire(keep=1)
    assert sorted(os.listdir(current_dir)) in (["a", "b"], ["b", "c"])

    with Store(spark, output_dir).release():
        assert sorted(os.listdir(current_dir)) == (
            ["a", "b"] if step == "create_text" else ["b", "c"]
        )


def test_publish_is_atomic_for_concurrent_readers(store, output_dir):
    current_dir = Path(output_dir, "current", "books")
    listings = set()
    publish_files(store, "0a", "0b")
    with ThreadPoolExecutor() as pool:
        writer = pool.submit(
            lambda: [publish_files(store, f"{n}a", f"{n}b") for n in range(1, 10)]
        )
        while not writer.done():
            listings.add(tuple(sorted(os.listdir(current_dir))))
    assert writer.result() and listings <= {(f"{n}a", f"{n}b") for n in range(10)}


def test_each_release_keeps_its_own_folder_without_symlinks(
    store, output_dir, monkeypatch
):
    monkeypatch.setattr(Path, "symlink_to", Mock(side_effect=PermissionError))
    for name in "abc":
        publish_files(store, name)
    folders = [
        release.paths("books")[0].removeprefix("file:") for release in store.history()
    ]
    assert [os.listdir(folder) for folder in folders] == [["a"], ["b"], ["c"]]
    assert folders[-1] == f"{output_dir}/current/books"


def test_stale_store_does_not_republish_old_files(spark, store, output_dir):
    publish_files(store, "old")
    publish_files(Store(spark, output_dir), "new")
    with store.release():
        assert os.listdir(Path(output_dir, "current", "books")) == ["new"]
