"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from visitlens.__main__ import jobs, main


def test_jobs_are_functions_of_spark_and_folder():
    table = jobs()
    assert "conversion_by_source" in table and "train_full_model" in table
    assert "models_root" not in table and "fast_bundle" not in table


def test_runner_writes_csv(spark, sf001, scratch):
    main(["top_sources", sf001, "--out", f"{scratch}/out", "--format", "csv"])
    back = spark.read.option("header", True).csv(f"{scratch}/out")
    assert back.columns == ["utm_source", "visits"] and back.count() == 10
