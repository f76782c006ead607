"""Nearest neighbours, recommendations and comparables against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.listings import comparable_prices
from quarry.operators.text import nearest_words
from tests.compare import assert_frames_match, duck

COMPARABLES_SQL = """
WITH h AS (
  SELECT *, row_number() OVER () AS id, Price / nullif(Sqrft, 0) AS ppsf
  FROM (SELECT DISTINCT Address, Building, Price, Beds, Bathrooms, Sqrft, href, latitude, longitude FROM homes
        WHERE Price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
), pair AS (
  SELECT a.id, b.ppsf, 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
  FROM h a JOIN h b ON a.Building = b.Building AND a.Address <> b.Address
), best AS (SELECT * FROM pair QUALIFY rank() OVER (PARTITION BY id ORDER BY km) <= 5),
stats AS (SELECT id, count(*) AS n, max(km) AS far, median(ppsf) AS mid FROM best GROUP BY id)
SELECT Address, Building, Price, Beds, Bathrooms, Sqrft, href, ppsf AS price_per_sqft, coalesce(n, 0) AS n_comparables,
  far AS farthest_km, mid AS comparable_price_per_sqft, ppsf / nullif(mid, 0) AS price_ratio
FROM h LEFT JOIN stats ON stats.id = h.id
"""


def brute_force(homes):
    con = duck("")
    con.register("homes", homes.toArrow())
    found = con.execute(COMPARABLES_SQL)
    return [d[0] for d in found.description], found.fetchall()


def test_comparables_near_the_poles_and_the_date_line(spark):
    rng = np.random.default_rng(3)
    spots = [(89.9, 0), (89.9, 179), (-90, 5), (10, 179.99), (10, -179.99), (0, 0), (41.9, -87.6)]
    rows = []
    for k in range(240):  # homes made up around odd places, some of them in one spot
        lat, lon = spots[k % 7]
        off = rng.normal(0, 0.02, 2) if k % 3 else (0, 0)
        rows.append((f"{k % 200} Way", "Condo" if k % 5 else "House", 100000 + 7 * k, "2", 1.0, 0 if k == 9 else 900 + k, None,
                     float(np.clip(lat + off[0], -90, 90)), float(lon + off[1])))
    rows += [("1 Lone", "Castle", 5, "1", 1.0, 10, None, 1.0, 1.0), ("2 No", "Condo", None, "1", 1.0, 10, None, 1.0, 1.0),
             ("3 No", "Condo", 5, "1", 1.0, 10, None, float("nan"), 1.0)]
    homes = spark.createDataFrame(rows, "Address string, Building string, Price long, Beds string, Bathrooms double, Sqrft int, href string, latitude double, longitude double")
    assert_frames_match(comparable_prices(homes), brute_force(homes))


def test_nearest_words(spark):
    words = {"a": [1.0, 0.0], "b": [2.0, 0.1], "c": [0.0, 3.0], "none": [0.0, 0.0]}
    rows = nearest_words(spark.createDataFrame(list(words.items()), "word string, vector array<double>"), 2).collect()
    assert {(r["word"], r["rank"]): r["neighbour"] for r in rows} == {
        ("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "b", ("c", 2): "a", ("none", 1): "a", ("none", 2): "b"}
