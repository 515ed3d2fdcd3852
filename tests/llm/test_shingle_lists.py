"""Lists of sets by shingle: which are kept, and that their rows are shuffled once."""

from spanline.llm import similarity


def test_rows_of_mixed_lists_are_shuffled_once(spark, tmp_path):
    rows = [(1, 10, 7), (1, 11, 7), (2, 10, 7), (3, 10, 7), (3, 10, 7), (4, 10, 7), (4, 12, 8), (4, 12, 8)]
    spark.createDataFrame(rows, "shingle long, key long, root long").write.parquet(str(tmp_path / "lists"))
    lists = spark.read.parquet(str(tmp_path / "lists"))
    by_key, by_root = similarity.in_mixed_lists(lists, "key"), similarity.in_mixed_lists(lists, "root")
    assert sorted(map(tuple, by_key.collect())) == [rows[0], rows[1], *rows[5:]]
    assert sorted(map(tuple, by_root.collect())) == rows[5:]
    final = by_key._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
