"""Stored tables: paths, round trips and existence checks."""

from relata.sources.tables import path_exists, read_back, read_table, table_path, write_table


def test_table_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    path = table_path(scratch, "t")
    assert path == f"{scratch}/t.parquet" and not path_exists(spark, path)
    write_table(df, path)
    assert path_exists(spark, path)
    assert sorted(tuple(r) for r in read_table(spark, scratch, "t").collect()) == [(1, "a"), (2, None)]
    write_table(df.limit(1), path, mode="append")
    assert read_back(spark, path).count() == 3


def test_table_path_ignores_a_trailing_slash(scratch):
    assert table_path(scratch + "/", "t") == f"{scratch}/t.parquet"
