"""Tables stay intact when runs overlap, and earlier results stay readable."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from data_folders import data_dir
from toastline.plans.checks import assertion_failures, data_test_run, table_profile
from toastline.plans.models import Models, model_build_run, time_spine_job
from toastline.sources.raw import RawTables
from toastline.sources.tables import publish_view, read_table, write_table


def test_overlapping_runs_all_succeed(spark, tmp_path):
    jobs = [model_build_run, data_test_run, time_spine_job]
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(job, spark, data_dir("sf0.001"), table_root=str(tmp_path)) for job in jobs]
        assert all(run.result().count() for run in runs)


def test_earlier_result_stays_readable_after_a_rerun(spark, tmp_path):
    first = write_table(spark.range(3), "numbers", str(tmp_path))
    write_table(spark.range(5), "numbers", str(tmp_path))
    assert first.count() == 3
    assert read_table(spark, "numbers", str(tmp_path)).count() == 5


def test_assertions_and_profile_are_complete_for_empty_tables(spark):
    raw = RawTables.load(spark, data_dir("sf0.001"))
    empty = RawTables(customers=raw.customers.limit(0), orders=raw.orders.limit(0), items=raw.items.limit(0),
                      stores=raw.stores.limit(0), products=raw.products.limit(0), supplies=raw.supplies.limit(0))
    report = assertion_failures(Models(empty))
    assert report.count() == 22 and report.where(F.col("failures") > 0).count() == 0
    assert table_profile("raw_orders", raw.orders.limit(0)).count() == len(raw.orders.columns)


def test_a_published_view_can_be_read_by_name(spark):
    publish_view(spark.range(4).where("id > 1"), "chosen_numbers")
    assert [row.id for row in spark.table("chosen_numbers").sort("id").collect()] == [2, 3]
    assert spark.sql("SELECT sum(id) AS total FROM chosen_numbers").first().total == 5
