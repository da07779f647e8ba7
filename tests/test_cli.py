"""The command-line runner writes a job's result where it is told."""

from relata.__main__ import main


def test_runner_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/mix"
    main(["relata.plans.firm:maker_product_mix", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["maker", "pc_models", "laptop_models", "printer_models", "other_models"]
    assert written.count() > 0
