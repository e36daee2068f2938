"""CSV extracts and publishing."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from reelstat.sources import seeds

# Made-up field values that stress CSV quoting: quotes, separators, line breaks, blanks, emoji.
TRICKY = [
    ("v1", 'say "hi", ok', "line one\nline two\r\nline three", "  padded  "),
    ("v2", "", None, "\ttab"),
    ("v3", "🔥 emoji ❤", "comma,inside", '"'),
    ("v3", "🔥 emoji ❤", "comma,inside", '"'),
]


def test_write_then_read_round_trip(spark):
    df = spark.createDataFrame(TRICKY, "id string, a string, b string, c string")
    folder = f"{tempfile.mkdtemp(prefix='seed-')}/extract"
    seeds.write_seed(df, folder)
    back = seeds.read_seed(spark, folder, ["c", "id", "b", "a", "missing"])
    got = sorted((r.id, r.a, r.b, r.c, r.missing) for r in back.collect())
    want = sorted((i, a or None, b or None, c or None, None) for i, a, b, c in TRICKY)
    assert got == want
    text = "".join(open(p, encoding="utf-8").read() for p in
                   [f.replace("file:", "") for f in spark.read.text(seeds.current_seed(spark, folder)).inputFiles()])
    assert text.startswith('"id","a","b","c"\n')
    assert '"say ""hi"", ok"' in text


def test_rewrite_replaces_even_with_an_empty_table(spark):
    folder = f"{tempfile.mkdtemp(prefix='seed-')}/extract"
    seeds.write_seed(spark.createDataFrame(TRICKY, "id string, a string, b string, c string"), folder)
    seeds.write_seed(spark.createDataFrame([], "id string, a string, b string, c string"), folder)
    assert seeds.read_seed(spark, folder, ["id", "a"]).count() == 0
    current = seeds.current_seed(spark, folder)
    assert spark.read.text(current).where("value NOT LIKE '\"id\"%'").count() == 0


def test_publish_twice_leaves_the_second(spark):
    location = tempfile.mkdtemp(prefix="publish-")
    first = spark.createDataFrame([("a", "1")], "k string, v string")
    second = spark.createDataFrame([("b", "2"), ("c", "3")], "k string, v string")
    seeds.publish(first, "t", "pub_test", "table", location)
    out = seeds.publish(second, "t", "pub_test", "table", location)
    assert sorted(map(tuple, out.collect())) == [("b", "2"), ("c", "3")]
    assert sorted(map(tuple, spark.table("pub_test.t").collect())) == [("b", "2"), ("c", "3")]


def test_views_live_in_their_namespace_and_follow_their_input(spark, tmp_path):
    path = f"{tmp_path}/input"
    spark.range(2).write.parquet(path)
    seeds.publish(seeds.parquet_query(path), "v", "pub_test", "view")
    assert spark.table("pub_test.v").count() == 2
    spark.range(3).write.mode("append").parquet(path)
    assert spark.table("pub_test.v").count() == 5
    seeds.publish(spark.range(1), "v", "pub_test", "table", str(tmp_path))
    assert [t.name for t in spark.catalog.listTables("pub_test") if t.name == "v"] == ["v"] and spark.table("pub_test.v").count() == 1


def test_tables_of_others_are_never_replaced(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS pub_test")
    spark.range(3).write.mode("overwrite").saveAsTable("pub_test.managed")
    with pytest.raises(AnalysisException):
        seeds.publish(spark.range(1), "managed", "pub_test", "table", str(tmp_path))
    assert spark.table("pub_test.managed").count() == 3
