"""Tests for file operations on a filesystem accessible only through Hadoop clients."""

from reelbasket.sources import files


def test_version_changes_when_remote_files_change(spark, tmp_path):
    session = spark.newSession()
    paths = ["viewfs://versions/data/table"]
    session.conf.set("fs.viewfs.mounttable.versions.link./data", tmp_path.as_uri())
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part").write_text("one")
    initial_version = files.version(session, paths)
    assert files.version(session, paths) == initial_version
    (tmp_path / "table" / "part").write_text("another")
    assert files.version(session, paths) != initial_version
