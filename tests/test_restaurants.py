import pytest
from pyspark.sql import Row

from quarry.functions.hashing import ratio_half_up
from quarry.operators import relational as rel
from quarry.plans import restaurants as plans
from tests.compare import assert_frames_match, duck, sql_rows

CASES = [
    (plans.city_income, plans.CITY_INCOME_SQL),
    (plans.zip_income, plans.ZIP_INCOME_SQL),
    (plans.city_income_self_join, plans.CITY_INCOME_SELF_JOIN_SQL),
    (plans.income_extremes, plans.INCOME_EXTREMES_SQL),
    (plans.businesses_by_state, plans.BUSINESSES_BY_STATE_SQL),
    (plans.restaurants, plans.RESTAURANTS_SQL),
    (plans.restaurants_by_city, plans.RESTAURANTS_BY_CITY_SQL),
    (plans.restaurants_in_box, plans.RESTAURANTS_IN_BOX_SQL),
    (plans.restaurant_heatmap, plans.RESTAURANT_HEATMAP_SQL),
    (plans.income_vs_restaurants, plans.INCOME_VS_RESTAURANTS_SQL),
    (plans.ingest_income, plans.INGEST_INCOME_SQL),
    (plans.ingest_businesses, plans.INGEST_BUSINESSES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, sql):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(job(spark, data_dir), sql_rows(duck(data_dir), sql))


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1005, 1000), (-1005, 1000), (1, 3), (5, 0)], "s long, c long")
    got = [r[0] for r in df.select(ratio_half_up(df.s, df.c)).collect()]
    assert got == [1.01, 1.01, -1.01, 0.33, None]


def test_sparse_rows_and_categories(spark):
    # made-up business rows for the edge cases of the filters
    rows = spark.createDataFrame(
        [("a", None, None, None, None, "Fast Food"), (None, None, None, float("nan"), None, "Restaurants"),
         ("c", "X", None, None, None, "Seafood"), ("d", None, None, None, None, None),
         ("e", None, None, None, None, "restaurants")],
        "business_id string, state string, city string, latitude double, longitude double, categories string")
    kept = rel.restaurants(rows).select("business_id").collect()
    assert [r[0] for r in kept] == ["a"]


def test_box_edges_are_outside(spark):
    df = spark.createDataFrame(
        [(35.80743, -115.0), (36.0, -115.0), (None, -115.0), (36.0, -114.76846)], "latitude double, longitude double")
    assert rel.filter_bbox(df).count() == 1


def test_same_city_in_two_states(spark):
    city = spark.createDataFrame(
        [Row(State_Name="A", City="Dale", Median=10), Row(State_Name="B", City="Dale", Median=20),
         Row(State_Name="B", City="Dale ", Median=20)])
    counts = spark.createDataFrame([Row(city="Dale", count=3)])
    out = rel.income_vs_restaurants(rel.city_income(city), counts).collect()
    assert sorted((r.State_Name, r["count"]) for r in out) == [("A", 3), ("B", 3)]
    joined = {(r.State_Name, r.City): (r.matched_mean, r.matches)
              for r in rel.city_income_self_join(rel.city_income(city)).collect()}
    assert joined[("A", "Dale")] == (15.0, 2) and joined[("B", "Dale ")] == (20.0, 1)
