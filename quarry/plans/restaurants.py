"""Income and restaurant analytics: from raw income and business tables to city reports.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` with declared schemas and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (as views
named after them); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.session import job_dir
from quarry.sources.tables import read_table

INCOME_COLUMNS = ["id", "State_Code", "State_Name", "State_ab", "County", "City", "Zip_Code",
                  "Mean", "Median"]


def _city_income(spark, data_dir):
    return rel.city_income(read_table(spark, data_dir, "income").select("State_Name", "City", "Median"))


def _restaurants(spark, data_dir):
    return rel.restaurants(read_table(spark, data_dir, "business"))


def ingest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the income file with its declared schema, every row kept, and store it as a table."""
    out = job_dir(spark, "income")
    read_table(spark, data_dir, "income").select(*INCOME_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business directory, dropping rows with no identifying or location field."""
    out = job_dir(spark, "business")
    rel.drop_sparse_rows(read_table(spark, data_dir, "business"), rel.BUSINESS_KEY_FIELDS).write.parquet(out)
    return spark.read.parquet(out)


def city_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean median household income per state and city, rounded half-up to cents."""
    return _city_income(spark, data_dir)


def zip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean median income per city and zip code."""
    return rel.zip_income(read_table(spark, data_dir, "income").select("City", "Zip_Code", "Median"))


def city_income_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """City income with the mean over every same-named city in any state."""
    return rel.city_income_self_join(_city_income(spark, data_dir))


def income_extremes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k richest and k poorest state-city pairs."""
    return rel.income_extremes(_city_income(spark, data_dir), k)


def businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of businesses per state, largest first, top 50."""
    return rel.businesses_by_state(
        read_table(spark, data_dir, "business").select(*rel.BUSINESS_KEY_FIELDS))


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business rows that are restaurants or food places."""
    return _restaurants(spark, data_dir)


def restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of restaurant addresses per city."""
    return rel.restaurants_by_city(_restaurants(spark, data_dir))


def restaurants_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants strictly inside the mapped box."""
    return rel.filter_bbox(_restaurants(spark, data_dir)).select(
        "business_id", "latitude", "longitude", "stars")


def restaurant_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating, the restaurant points inside the box, for a map layer."""
    return rel.restaurant_heatmap(_restaurants(spark, data_dir))


def income_vs_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per income city that has restaurants: rounded mean median income and restaurant count.

    Both sides are aggregated before the join (one row per state-city and one
    per city name), so the join moves two small tables rather than raw rows.
    """
    return rel.income_vs_restaurants(_city_income(spark, data_dir),
                                     rel.restaurants_by_city(_restaurants(spark, data_dir)))


# --- the same results in SQL -------------------------------------------------------

_HALF_UP_CENTS = ("CASE WHEN count(Median) > 0 THEN sign(sum(Median)) * "
                  "((200 * abs(sum(Median))::HUGEINT + count(Median)) // (2 * count(Median)))"
                  " / 100.0::DOUBLE END")

CITY_INCOME_SQL = f"""
SELECT State_Name, City, {_HALF_UP_CENTS} AS avg_median
FROM income GROUP BY State_Name, City
"""

ZIP_INCOME_SQL = """
SELECT City, Zip_Code, avg(Median) AS avg_median FROM income GROUP BY City, Zip_Code
"""

CITY_INCOME_SELF_JOIN_SQL = f"""
WITH c AS ({CITY_INCOME_SQL})
SELECT l.State_Name, l.City, avg(l.avg_median) AS avg_median,
       avg(r.avg_median) AS matched_mean, count(r.City) AS matches
FROM c l LEFT JOIN c r ON l.City = r.City
GROUP BY l.State_Name, l.City
"""

INCOME_EXTREMES_SQL = f"""
WITH c AS ({CITY_INCOME_SQL})
SELECT * FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY avg_median DESC NULLS LAST,
         State_Name ASC NULLS FIRST, City ASC NULLS FIRST) AS rank, State_Name, City, avg_median FROM c)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side, row_number() OVER (ORDER BY avg_median ASC NULLS FIRST,
         State_Name ASC NULLS FIRST, City ASC NULLS FIRST) AS rank, State_Name, City, avg_median FROM c)
WHERE rank <= 5
"""

# Present means non-NULL and, for coordinates, not NaN (tested through the text form,
# since DuckDB can mis-evaluate isnan() in a WHERE clause over Parquet scans).
_KEPT_BUSINESS = ("(state IS NOT NULL OR city IS NOT NULL OR business_id IS NOT NULL "
                  "OR CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan') "
                  "OR CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan'))")

INGEST_INCOME_SQL = "SELECT " + ", ".join(INCOME_COLUMNS) + " FROM income"

INGEST_BUSINESSES_SQL = f"SELECT * FROM business WHERE {_KEPT_BUSINESS}"

BUSINESSES_BY_STATE_SQL = f"""
SELECT state, count(*) AS count FROM business WHERE {_KEPT_BUSINESS}
GROUP BY state ORDER BY count DESC, state ASC NULLS FIRST LIMIT 50
"""

RESTAURANTS_SQL = f"""
SELECT * FROM business WHERE {_KEPT_BUSINESS}
  AND (contains(categories, 'Restaurants') OR contains(categories, 'Food'))
"""

RESTAURANTS_BY_CITY_SQL = f"SELECT city, count(address) AS count FROM ({RESTAURANTS_SQL}) GROUP BY city"

_IN_BOX = ("latitude > 35.80743 AND latitude < 36.70743 "
           "AND longitude > -115.56846 AND longitude < -114.76846")

RESTAURANTS_IN_BOX_SQL = f"""
SELECT business_id, latitude, longitude, stars FROM ({RESTAURANTS_SQL}) WHERE {_IN_BOX}
"""

RESTAURANT_HEATMAP_SQL = f"""
WITH r AS ({RESTAURANTS_SQL}),
inside AS (SELECT stars, business_id, latitude, longitude FROM r WHERE {_IN_BOX}),
ratings AS (SELECT DISTINCT stars FROM r),
counts AS (SELECT g.stars, count(i.business_id) AS n_points
           FROM ratings g LEFT JOIN inside i ON g.stars IS NOT DISTINCT FROM i.stars GROUP BY g.stars)
SELECT i.stars, i.business_id, i.latitude, i.longitude, c.n_points
FROM inside i JOIN counts c ON i.stars IS NOT DISTINCT FROM c.stars
UNION ALL
SELECT stars, NULL, NULL, NULL, n_points FROM counts WHERE n_points = 0
"""

INCOME_VS_RESTAURANTS_SQL = f"""
WITH c AS ({CITY_INCOME_SQL}), r AS ({RESTAURANTS_BY_CITY_SQL})
SELECT c.State_Name, c.City, c.avg_median AS Median, r.count
FROM c JOIN r ON c.City = r.city ORDER BY r.count
"""
