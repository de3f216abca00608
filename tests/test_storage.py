"""Tests for scratch folders and versioned folders."""

from types import SimpleNamespace

import pytest

from tallyfit.sources.storage import (
    exists,
    read_text,
    create_scratch_folder,
    scratch_scope,
    write_text,
)


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def publish_text(spark, versions, text):
    versions.publish(lambda path: write_text(spark, path, text), text=text)


def test_scratch_folder_is_created_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert create_scratch_folder(session, "work").path.startswith(
        "hdfs:///shared/tallyfit-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_stub_session(master, {}), "work")


def test_local_session_falls_back_to_temp_folder():
    assert create_scratch_folder(
        make_stub_session("local[4]", {}), "work"
    ).path.startswith("file:///")


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    with create_scratch_folder(spark, "outer") as outer_path:
        write_text(spark, f"{outer_path}/note", "stays")
        with scratch_scope():
            inner_path = create_scratch_folder(spark, "inner").path
            write_text(spark, f"{inner_path}/note", "goes")
        assert exists(spark, outer_path) and not exists(spark, inner_path)
    assert not exists(spark, outer_path)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    write_text(spark, f"{tmp_path}/note", "é")
    with pytest.raises(FileExistsError):
        write_text(spark, f"{tmp_path}/note", "other")
    assert read_text(spark, f"{tmp_path}/note") == "é"
