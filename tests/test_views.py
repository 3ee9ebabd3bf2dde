"""SQL over named tables and chained views."""

from __future__ import annotations

from reelstats.plans.views import query_views


def test_views_chain_and_leave_the_callers_views_alone(spark):
    spark.range(7).createOrReplaceTempView("ratings")
    ratings = spark.createDataFrame([(1, 5), (1, 3), (2, 4)], "user_id int, rating int")
    derived = {
        "totals": "select user_id, sum(rating) as total from ratings group by user_id",
        "busy": "select user_id from totals where total > 4",
    }
    got = query_views(spark, {"ratings": ratings}, "select * from busy join totals using (user_id)", derived)
    assert [tuple(row) for row in got.collect()] == [(1, 8)]
    assert spark.table("ratings").count() == 7
    names = {view.name for view in spark.catalog.listTables()}
    assert "totals" not in names and "busy" not in names
    spark.catalog.dropTempView("ratings")


def test_component_of_a_long_chain(spark):
    from reelstats.functions.components import connected_components

    chain = spark.range(3000).selectExpr("id + 1 as a", "id as b")
    assert {tuple(row) for row in connected_components(chain).select("component").distinct().collect()} == {(0,)}
