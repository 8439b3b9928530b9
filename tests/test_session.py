"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

from lotwise.session import ensure_checkpoint_dir, shuffle_partitions, work_dir


def test_checkpoint_dir_is_kept_and_work_dirs_are_fresh(spark):
    first = ensure_checkpoint_dir(spark)
    assert first and ensure_checkpoint_dir(spark) == first
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and "/lotwise-work/job-" in a
    assert shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))
