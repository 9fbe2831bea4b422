"""Session settings, the shared folder and job labels."""

from __future__ import annotations

from tickforge.config import job_description, prepare_session, run_dir, shared_dir


def test_session_is_pinned_to_utc(spark):
    prepare_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_job_labels_are_restored(spark):
    context = spark.sparkContext
    context.setJobDescription("outer")
    with job_description(spark, "inner"):
        assert context.getLocalProperty("spark.job.description") == "inner"
    assert context.getLocalProperty("spark.job.description") == "outer"
    context.setJobDescription(None)
