"""Small inputs with results stated by hand."""

from pyspark.sql import functions as F

from orgledger.functions import html as H
from orgledger.functions import payload as P
from orgledger.functions.csv_text import csv_fields
from orgledger.operators import registry, store


def test_csv_fields(spark):
    cases = {
        ",012345678": ["", "012345678"], ",a,b": ["", "a", "b"], "a,,": ["a", "", ""], "": [""],
        '"a ""q"", b",c': ['a "q", b', "c"], '"a"b,c': ["ab", "c"], '"open,b': ['"open', "b"],
        '"' + "x" * 100_000 + '",y': ["x" * 100_000, "y"],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select("line", csv_fields(F.col("line")).alias("f")).collect()
    assert {r.line: r.f for r in rows} == cases


def test_page_parsing(spark):
    # Pages made up for the test.
    html = (
        '<script data-x="a>b" type="t">body</script><h1 title="x>y" class="charity_header__name">Food<!-- -->Bank &amp; <b>Co</b></h1>'
    )
    row = spark.createDataFrame([(html,)], "h string").select(H.script_elements(F.col("h")).alias("s"), H.heading_text(F.col("h")).alias("t")).first()
    assert [(s.type, s.body) for s in row.s] == [("t", "body")] and row.t == "FoodBank & Co"


def test_jsonld_with_a_repeated_key_keeps_the_other_fields(spark):
    body = '{"name":"A","url":"u","url":"v","nonprofitStatus":"s","review":{"reviewRating":{"ratingValue":4.0}}}'
    r = spark.createDataFrame([(body,)], "b string").select(P.jsonld_struct(F.col("b")).alias("s")).first().s
    assert (r.name, r.nonprofitStatus, r.review) == ("A", "s", "4.0") and r.url in ("u", "v")


def test_a_line_break_after_digits_is_no_clean_key(spark):
    found = spark.createDataFrame([("012345678",), ("012345678\n",)], "e string").select(registry.is_clean_ein(F.col("e")).alias("ok"))
    assert [r.ok for r in found.collect()] == [True, False]


def test_batches_that_share_one_key(spark):
    empty = spark.createDataFrame([], "ein string, name string")
    writes = spark.range(2000).selectExpr("id as batch_id", "id as seq", "'1' as ein", "string(id) as name")
    result = store.insert_abort(empty, writes)
    assert [r.name for r in result.store.collect()] == ["0"]
    assert result.conflicts.count() == 1999


def test_rows_of_a_table_without_key_all_stay(spark):
    rows = spark.createDataFrame([("1", "a"), (None, "b")], "ein string, name string")
    writes = rows.selectExpr("1L as batch_id", "1L as seq", "ein", "name")
    assert store.append_rows(rows, writes).groupBy("name").count().orderBy("name").collect() == [("a", 2), ("b", 2)]
