"""Tests for concurrent, conflicting and interrupted publications."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from tests.support import settings
from wattledger.errors import ConflictError
from wattledger.sinks.editions import Edition, retry_on_conflict
from wattledger.sinks.files import HadoopFiles

NUM_WRITERS = 6


def publish(spark, root, **versions):
    edition = Edition(spark, root)
    for table, version in versions.items():
        edition.stage(table, version)
    edition.publish()


def test_publish_is_atomic_and_readers_have_snapshot_isolation(spark, tmp_path):
    publish(spark, tmp_path, ledger="1", closes="1")
    reader = Edition(spark, tmp_path)
    writer = Edition(spark, tmp_path)
    writer.stage("ledger", "2")
    assert (writer.version("ledger"), Edition(spark, tmp_path).version("ledger")) == (
        "2",
        "1",
    )
    writer.stage("closes", "2")
    writer.publish(grace_days=45)
    new_reader = Edition(spark, tmp_path)
    assert [
        edition.version(table)
        for edition in (reader, new_reader)
        for table in ("ledger", "closes")
    ] == ["1", "1", "2", "2"]
    assert new_reader.terms == {"grace_days": 45}


def test_publish_conflicts_only_when_read_set_has_changed(spark, tmp_path):
    stale_writer = Edition(spark, tmp_path)
    unrelated_writer = Edition(spark, tmp_path)
    stale_writer.stage("closes", f"from {stale_writer.version('ledger')}")
    unrelated_writer.stage("findings", "1")
    publish(spark, tmp_path, ledger="1")
    with pytest.raises(ConflictError, match="ledger"):
        stale_writer.publish()
    unrelated_writer.publish()
    assert [
        Edition(spark, tmp_path).version(table)
        for table in ("ledger", "findings", "closes")
    ] == ["1", "1", None]


def test_no_lost_updates_when_writers_race_for_same_edition_number(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(NUM_WRITERS, timeout=60)
    original_claim = HadoopFiles.claim

    def claim_after_barrier(files, path, text):
        if path.endswith("00000001.json"):
            barrier.wait()
        return original_claim(files, path, text)

    def append_writer_id(writer_id):
        edition = Edition(spark, tmp_path)
        edition.stage("signatures", f"{edition.version('signatures') or ''}{writer_id}")
        edition.publish()

    monkeypatch.setattr(HadoopFiles, "claim", claim_after_barrier)
    with ThreadPoolExecutor(NUM_WRITERS) as pool:
        list(
            pool.map(
                lambda writer_id: retry_on_conflict(
                    lambda: append_writer_id(writer_id), NUM_WRITERS
                ),
                range(NUM_WRITERS),
            )
        )
    assert sorted(map(int, Edition(spark, tmp_path).version("signatures"))) == list(
        range(NUM_WRITERS)
    )
    assert len(list((tmp_path / "manifests").iterdir())) == NUM_WRITERS


def test_partial_manifest_write_does_not_block_later_runs(spark, tmp_path, monkeypatch):
    original_create = HadoopFiles.create
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            HadoopFiles,
            "create",
            lambda files, path, text: original_create(files, path, text[:9]) or 1 / 0,
        )
        publish(spark, tmp_path, closes="cut short")
    for number in range(1, 12):
        publish(spark, tmp_path, closes=str(number))
        edition = Edition(spark, tmp_path)
        assert (edition.number, edition.version("closes")) == (number, str(number))


def test_historical_edition_is_read_only(spark, tmp_path):
    for version in "12":
        publish(spark, tmp_path, closes=version)
    assert [
        Edition(spark, tmp_path, number).version("closes") for number in range(3)
    ] == [None, "1", "2"]
    with pytest.raises(FileNotFoundError):
        Edition(spark, tmp_path, 3)
    historical_edition = Edition(spark, tmp_path, 1)
    historical_edition.stage("closes", "3")
    with pytest.raises(ConflictError):
        historical_edition.publish()


def test_failed_claim_without_concurrent_writer_raises_instead_of_retrying(
    spark, tmp_path, monkeypatch
):
    claim_results = iter([False])
    monkeypatch.setattr(HadoopFiles, "claim", lambda *_: next(claim_results))
    with pytest.raises(OSError, match="refuses"):
        publish(spark, tmp_path, closes="1")


def test_claim_on_viewfs_does_not_overwrite_existing_file(spark, tmp_path):
    path = "viewfs://claims/out/manifests/1.json"
    with settings(spark, {"fs.viewfs.mounttable.claims.link./out": tmp_path.as_uri()}):
        files = HadoopFiles(spark, path)
        assert [files.claim(path, text) for text in ("first", "second")] == [
            True,
            False,
        ]
        assert files.read(path) == "first"
    assert [manifest.name for manifest in (tmp_path / "manifests").iterdir()] == [
        "1.json"
    ]


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    viewfs_conf = {
        "fs.defaultFS": "viewfs://cluster/",
        "fs.viewfs.mounttable.cluster.link./scratch": tmp_path.as_uri(),
    }
    with settings(spark, viewfs_conf):
        assert (
            HadoopFiles(spark, "/scratch").qualified("/scratch/out")
            == "viewfs://cluster/scratch/out"
        )
