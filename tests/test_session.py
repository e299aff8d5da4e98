"""Session helpers: UTC pinning and run folders under the shared checkpoint folder."""

from __future__ import annotations

from quarry.session import pin_utc, run_folder, shared_root, unique_name


def test_run_folders_live_under_the_configured_root(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert unique_name("t") != unique_name("t")


def test_pin_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        pin_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
