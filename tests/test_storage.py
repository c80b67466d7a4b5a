from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from daylake import ClaimError
from daylake.functions.names import sql_string_literal
from daylake.sources.claims import TableLock
from daylake.sources.memo import MetadataStore
from daylake.sources.settings import scoped_setting
from daylake.sources.storage import (
    Location,
    ScratchDir,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.builders import settings


def test_file_names_are_listed_verbatim(spark, tmp_path):
    names = ["a", "a,b", "{c}", " d ", "_e", "line\nbreak", "주문"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(Location(spark, str(tmp_path)).names()) == sorted(names)
    assert Location(spark, str(tmp_path / "absent")).names() == []


@pytest.mark.parametrize(
    "text", ["it's", "a\\b", "\\'", "${spark.app.name}", "100%_", "a\nb"]
)
def test_sql_string_literal_round_trips(spark, text):
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    with ScratchDir(spark, "test") as scratch:
        assert scratch.folder.path.startswith(
            f"file:{spark.conf.get('spark.checkpoint.dir')}/"
        )
        assert scratch.save(spark.range(5), "rows").count() == 5
    assert not scratch.folder.exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "before")
    initial_dirs = set(get_shared_dir(spark).names())
    with scratch_scope():
        assert materialize(spark.range(2), "inside").count() == 2
    assert set(get_shared_dir(spark).names()) == initial_dirs and outer_df.count() == 1


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_scratch_dir_does_not_remove_external_paths(spark, tmp_path):
    with ScratchDir(spark, "test") as scratch:
        for path in (str(tmp_path), scratch.path(".."), f"{scratch.folder}-other"):
            with pytest.raises(ValueError, match="not made by this run"):
                scratch.remove(path)
    assert tmp_path.exists()


def test_metadata_store_recovers_from_partial_write(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    store = MetadataStore(folder)
    store.update({"a": [1, None], "b": 2})
    store.update({"b": None, "c": 3})
    (folder / "1.json").write_text('[3, {"cut short')
    assert store.facts() == {"a": [1, None], "c": 3}
    store.update({"a": 0})
    assert MetadataStore(folder).facts() == {"a": 0, "c": 3}


def test_scoped_setting_is_restored_and_respects_user_config(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with scoped_setting(spark, key, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: 5}), scoped_setting(spark, key, 3):
        assert spark.conf.get(key) == "5"
        with scoped_setting(spark, key, 3, force=True):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "5"


def test_exactly_one_concurrent_caller_acquires_lock(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    barrier = Barrier(8, timeout=60)

    def try_acquire(_worker_id: int) -> bool:
        barrier.wait()
        try:
            with TableLock(folder, "a test"):
                barrier.wait()
                return True
        except ClaimError:
            barrier.wait()
            return False

    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(try_acquire, range(8))) == 1
    assert folder.names() == []


def test_renewed_lock_is_held_past_initial_lease(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with TableLock(folder, "the first run", lease=2):
        time.sleep(3)
        with pytest.raises(ClaimError, match="already claimed"), TableLock(
            folder, "a rival", lease=2
        ):
            pass


def test_expired_lock_is_taken_over_and_stale_holder_check_fails(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with TableLock(folder, "a stalled run") as stale_lock:
        os.utime(tmp_path / "0.claim", (0, 0))
        with TableLock(folder, "the next run") as new_lock:
            new_lock.check()
            with pytest.raises(ClaimError, match="lapsed"):
                stale_lock.check()
            with pytest.raises(ClaimError, match="the next run"), TableLock(
                folder, "a third run"
            ):
                pass


def test_lock_with_timeout_blocks_until_released(spark, tmp_path):
    folder = Location(spark, str(tmp_path))

    def wait_for_lock() -> None:
        with TableLock(folder, "a stream", patience=30):
            pass

    with ThreadPoolExecutor(1) as pool:
        with TableLock(folder, "a compaction"):
            future = pool.submit(wait_for_lock)
            time.sleep(0.5)
            assert not future.done()
        future.result()
