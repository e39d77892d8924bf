import pytest

from sensorlake.session import configure, run_dir, run_together, shared_dir


def test_run_together_returns_results_in_order_and_raises_errors(spark):
    df = spark.range(100)
    assert run_together(lambda: df.count(), lambda: df.where("id < 10").count()) == [100, 10]

    def broken():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_together(lambda: df.count(), broken)


def test_run_dirs_live_under_the_shared_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert base.replace("file:", "").rstrip("/") in a


def test_rows_are_written_by_day_without_a_sort(spark, scratch):
    session = configure(spark.newSession())
    session.sql(f"CREATE TABLE rows_by_day (id LONG, day LONG) USING parquet PARTITIONED BY (day) LOCATION '{scratch}/rows'")
    try:
        plan = session.sql("EXPLAIN INSERT INTO rows_by_day SELECT id, id % 3 FROM range(100)").first()[0]
    finally:
        session.sql("DROP TABLE rows_by_day")
    assert "Execute InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan


def test_a_union_keeps_the_tasks_of_its_parts(spark):
    one = configure(spark.newSession()).range(10).coalesce(1)
    assert one.union(one).rdd.getNumPartitions() == 2
