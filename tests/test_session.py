"""Session helpers: settings are only filled in where unset; storage comes from the session."""

from toastline.session import checkpoint_root, configure, cut_lineage, default_table_root


def test_configure_keeps_session_values(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_storage_locations_come_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert default_table_root(spark).startswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))


def test_cut_lineage_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    stored = cut_lineage(df, "test")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert checkpoint_root(spark) in stored.inputFiles()[0]
