"""Row filters, projections and grouped statistics over income and business tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import ratio_half_up

# Columns of which a business row must have at least one to be kept.
BUSINESS_KEY_FIELDS = ("state", "city", "business_id", "latitude", "longitude")
# Category terms that mark a restaurant or food place (case-sensitive substrings).
RESTAURANT_TERMS = ("Restaurants", "Food")
# The mapped box around the main metro area: latitude and longitude bounds (exclusive).
METRO_BOX = (35.80743, 36.70743, -115.56846, -114.76846)


def drop_sparse_rows(df: DataFrame, subset, thresh: int = 1) -> DataFrame:
    """Keep rows where at least ``thresh`` of ``subset`` are present (NaN counts as missing)."""
    return df.dropna(thresh=thresh, subset=list(subset))


def filter_categories(df: DataFrame, col: str = "categories", terms=RESTAURANT_TERMS) -> DataFrame:
    """Rows whose ``col`` contains any of ``terms`` as a case-sensitive substring."""
    cond = reduce(lambda a, b: a | b, [F.col(col).contains(t) for t in terms])
    return df.filter(cond)


def in_box(lat: Column, lon: Column, box=METRO_BOX) -> Column:
    """Strictly inside the box; NULL coordinates are outside."""
    lat_min, lat_max, lon_min, lon_max = box
    return F.coalesce((lat > lat_min) & (lat < lat_max) & (lon > lon_min) & (lon < lon_max),
                      F.lit(False))


def filter_bbox(df: DataFrame, box=METRO_BOX, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.filter(in_box(F.col(lat), F.col(lon), box))


def restaurants(business: DataFrame) -> DataFrame:
    """Business rows that carry an identifying field and a restaurant or food category."""
    return filter_categories(drop_sparse_rows(business, BUSINESS_KEY_FIELDS))


def city_income(income: DataFrame) -> DataFrame:
    """Mean of non-NULL Median per (State_Name, City), rounded half-up to cents.

    A plain grouped aggregate: partial sums and counts are combined map-side,
    so a city holding a large share of rows costs no more than any other.
    """
    return (income.groupBy("State_Name", "City")
            .agg(F.sum("Median").alias("_s"), F.count("Median").alias("_c"))
            .select("State_Name", "City", ratio_half_up(F.col("_s"), F.col("_c")).alias("avg_median")))


def zip_income(income: DataFrame) -> DataFrame:
    """Unrounded mean of non-NULL Median per (City, Zip_Code)."""
    return income.groupBy("City", "Zip_Code").agg(F.avg("Median").alias("avg_median"))


def city_income_self_join(city: DataFrame) -> DataFrame:
    """Each (State_Name, City) with the mean and number of same-named cities in any state.

    Equivalent to a left self-join on City followed by a group-by, but computed
    as one aggregate per city name joined back, so a name shared by many
    states never fans out into all its pairs.
    """
    per_name = (city.filter(F.col("City").isNotNull())
                .groupBy("City")
                .agg(F.avg("avg_median").alias("matched_mean"),
                     F.count(F.lit(1)).alias("matches")))
    return (city.join(per_name, "City", "left")
            .select("State_Name", "City", "avg_median", "matched_mean",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def income_extremes(city: DataFrame, k: int = 5) -> DataFrame:
    """The k highest and k lowest rounded city incomes, ties by State_Name then City.

    Each side is a top-k (``orderBy`` + ``limit``), which Spark runs as a
    per-partition top-k merged at the end, never a full sort.
    """
    tie = [F.col("State_Name").asc_nulls_first(), F.col("City").asc_nulls_first()]
    top = city.orderBy(F.col("avg_median").desc_nulls_last(), *tie).limit(k)
    bottom = city.orderBy(F.col("avg_median").asc_nulls_first(), *tie).limit(k)
    w_top = Window.orderBy(F.col("avg_median").desc_nulls_last(), *tie)
    w_bottom = Window.orderBy(F.col("avg_median").asc_nulls_first(), *tie)
    cols = ["side", "rank", "State_Name", "City", "avg_median"]
    return (top.withColumn("side", F.lit("top")).withColumn("rank", F.row_number().over(w_top)).select(cols)
            .unionByName(bottom.withColumn("side", F.lit("bottom"))
                         .withColumn("rank", F.row_number().over(w_bottom)).select(cols)))


def businesses_by_state(business: DataFrame, n: int = 50) -> DataFrame:
    """Row count per state (NULL a group), largest first, ties by state, top n."""
    return (drop_sparse_rows(business, BUSINESS_KEY_FIELDS)
            .groupBy("state").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("state").asc_nulls_first())
            .limit(n))


def restaurants_by_city(rest: DataFrame) -> DataFrame:
    """Count of non-NULL addresses per city (empty strings count)."""
    return rest.groupBy("city").agg(F.count("address").alias("count"))


def restaurant_heatmap(rest: DataFrame, box=METRO_BOX) -> DataFrame:
    """Per star rating, the restaurants inside the box, with the rating's point count.

    Ratings come from all restaurants, so a rating with no point inside gets
    one row with NULL coordinates and a count of 0.  The per-rating count is
    an aggregate joined back (not a window), so a rating holding most rows is
    still counted in parallel.
    """
    inside = filter_bbox(rest, box).select("stars", "business_id", "latitude", "longitude")
    counts = inside.groupBy("stars").agg(F.count(F.lit(1)).alias("n_points"))
    ratings = rest.select("stars").distinct()
    per_rating = (ratings.alias("r").join(counts.alias("c"), F.col("r.stars").eqNullSafe(F.col("c.stars")), "left")
                  .select(F.col("r.stars").alias("stars"),
                          F.coalesce(F.col("c.n_points"), F.lit(0)).cast("long").alias("n_points")))
    points = (inside.alias("p").join(per_rating.alias("q"), F.col("p.stars").eqNullSafe(F.col("q.stars")))
              .select(F.col("p.stars").alias("stars"), "business_id", "latitude", "longitude", "n_points"))
    empty = (per_rating.filter(F.col("n_points") == 0)
             .select("stars", F.lit(None).cast("string").alias("business_id"),
                     F.lit(None).cast("double").alias("latitude"),
                     F.lit(None).cast("double").alias("longitude"), "n_points"))
    return points.unionByName(empty)


def income_vs_restaurants(city: DataFrame, rest_by_city: DataFrame) -> DataFrame:
    """City income next to its restaurant count; several states may share one name."""
    counts = rest_by_city.select(F.col("city").alias("_rcity"), "count")
    return (city.join(counts, F.col("City") == F.col("_rcity"))
            .select("State_Name", "City", F.col("avg_median").alias("Median"), "count")
            .orderBy("count"))


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (all columns when not given): a top-k, not a full sort."""
    keys = order_by or df.columns
    return df.orderBy(*keys).limit(n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a batch missing columns (or all of them) gets NULLs."""
    non_empty = [d for d in dfs if d.columns]
    if not non_empty:
        raise ValueError("no batch has columns")
    out = non_empty[0]
    for d in non_empty[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def lowercase_text(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, F.lower(F.col(col)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, different values (NaN is one) and, for text columns, characters.

    Equal values are counted together before the totals per column, so one
    pass serves all columns and a frequent value costs one row per task.
    """
    text = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    cells = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                          for c in df.columns))).alias("c")).select("c.*")
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum(F.char_length("value") * F.col("n")).alias("chars"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
    return names.join(totals, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_null", "n_distinct")),
        F.when(F.col("column_name").isin(text), F.coalesce("chars", F.lit(0).cast("long"))).alias("n_chars"))
