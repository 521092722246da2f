"""Scratch space comes from the session's checkpoint directory."""

from __future__ import annotations

from shopfloor import session


def test_checkpoint_dir_is_read_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and session.checkpoint_dir(spark) == configured


def test_scratch_paths_are_fresh_and_under_the_checkpoint_dir(spark):
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b
    assert a.startswith(session.checkpoint_dir(spark).rstrip("/") + "/shopfloor/x-")
    assert not session.path_exists(spark, a)


def test_same_location_sees_nesting_and_uri_forms():
    assert session.same_location("/data/raw", "file:/data/raw/")
    assert session.same_location("/data/raw", "/data/raw/part")
    assert not session.same_location("/data/raw", "/data/raw_copy")
