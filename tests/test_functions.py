"""Array and profile column functions on small hand-built rows."""

from pyspark.sql import functions as F

from spanline.functions.arrays import keyed_lookup, largest, symmetric_difference
from spanline.functions.profile import parse_profile, profile_label


def test_symmetric_difference_and_largest(spark):
    df = spark.createDataFrame([([1, 2, 3, 5, 10, 22], [1, 2, 3, 4, 5, 20]), ([1, 1, 2], [2, 1]), ([], [])],
                               "a array<bigint>, b array<bigint>")
    rows = df.select(symmetric_difference(F.col("a"), F.col("b")).alias("d")).select(
        "d", largest(F.col("d")).alias("m")).collect()
    assert [(r.d, r.m) for r in rows] == [([4, 10, 20, 22], 22), ([], None), ([], None)]


def test_keyed_lookup(spark):
    df = spark.createDataFrame([([1, 3, 3], ["a", None, "c"]), ([1, 2], ["a", "b"]), ([3, 3], ["x", "y"])],
                               "k array<int>, v array<string>")
    got = [r.f for r in df.select(keyed_lookup(F.col("k"), F.col("v"), F.lit(3)).alias("f")).collect()]
    assert got == [None, "not found", "x"]


def test_profile_parse_and_label(spark):
    # Profile documents below are made up for the test.
    docs = [
        ("1", '{"firstName": " Ann", "lastName": "Lé", "likesChineseFood": true, "numberOfDisplays": 2, "x": 1}'),
        ("2", '{\n "firstName": "Bo", "lastName": "Li", "likesChineseFood": null, "numberOfDisplays": 0}'),
        ("3", '{"firstName": 5, "lastName": "Ng", "likesChineseFood": "true", "numberOfDisplays": 2.5}'),
        ("4", '{"firstName": "Cy", "lastName": "Ow"'),
        ("5", None),
        ("6", "[1, 2]"),
    ]
    df = spark.createDataFrame(docs, "empl_id string, prfl_json string")
    parsed = df.select("empl_id", parse_profile("prfl_json").alias("p")).select("empl_id", "p.*")
    rows = {r.empl_id: r for r in parsed.collect()}
    assert (rows["1"].first_name, rows["1"].last_name, rows["1"].likes_chinese_food,
            rows["1"].number_of_displays, rows["1"].is_valid) == (" Ann", "Lé", True, 2, True)
    assert rows["2"].likes_chinese_food is None and rows["2"].number_of_displays == 0
    assert (rows["3"].first_name, rows["3"].likes_chinese_food, rows["3"].number_of_displays,
            rows["3"].is_valid) == (None, None, None, True)
    for key in ("4", "5", "6"):
        assert rows[key].is_valid is False and rows[key].first_name is None
    labels = {r.empl_id: r.label for r in parsed.select(
        "empl_id", profile_label(F.col("first_name"), F.col("last_name"), F.col("likes_chinese_food"),
                                 F.col("number_of_displays")).alias("label")).collect()}
    assert labels["1"] == " Ann Lé likes Chinese food and uses 3 displays for coding."
    assert labels["2"] == "Bo Li doesn't like Chinese food and uses 1 displays for coding."
    assert labels["3"] is None and labels["5"] is None


def test_profile_with_text_after_the_object_is_malformed(spark):
    # Made-up documents, most of them broken on purpose.
    texts = ['{"firstName":"A"}', ' {"firstName":"A"} ', '{"firstName":"A"} junk', '{"firstName":"A"}{"b":1}',
             '{"firstName":"A"},{"b":1}', '{"firstName":"A"}] {}', '{"firstName":"A"},"x":{}', '[1]', '', None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    valid = [r.k for r in rows.select("k", parse_profile("t").alias("p")).where("p.is_valid").orderBy("k").collect()]
    assert valid == [0, 1]
