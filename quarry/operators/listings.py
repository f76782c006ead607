"""Homes for sale from stored web pages: cards, typed listing fields, fees, addresses and geocodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.html import elements, span_texts
from quarry.operators.nearest import nearest_places
from quarry.session import job_dir

CARD_CLASS = "zsg-photo-card-content zsg-aspect-ratio-content"
FIELD_CLASSES = ("zsg-photo-card-price", "zsg-photo-card-info", "zsg-photo-card-address")
FACT_CLASS = "ds-body ds-home-fact-value"
UNDISCLOSED = "(undisclosed Address), Chicago, IL"
LISTING_FIELDS = ["Address", "Building", "Price", "Beds", "Bathrooms", "Sqrft", "href"]
# Unit markers cut from an address before geocoding, in priority order.
UNIT_MARKERS = ("APT", "#", "UNIT")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*(/[^?#]*)", 1)


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)", 1)


def search_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches of search-result pages."""
    return pages.filter((F.col("http_status") == 200) & url_path(F.col("url")).contains("/homes/for_sale/"))


def detail_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches of listing detail pages."""
    return pages.filter((F.col("http_status") == 200) & url_path(F.col("url")).startswith("/homedetails/"))


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per listing card of each stored search page: url, fetched_at, pos, card_html.

    Pages are parsed one at a time, and only their html crosses into Python.
    """
    return (search_pages(pages).select("url", "fetched_at", elements(F.col("html"), "div", CARD_CLASS).alias("_c"))
            .select("url", "fetched_at", F.posexplode("_c").alias("pos", "card_html"))
            .withColumn("pos", F.col("pos").cast("int")))


def status_text(card: Column) -> Column:
    pattern = (r"class=[\"']zsg-photo-card-status[\"'][^>]*>(?:\s*<span[^>]*>[^<]*</span>)*\s*([^<]*)")
    return F.when(card.rlike(pattern), F.trim(F.regexp_extract(card, pattern, 1)))


def parse_price(text: Column) -> Column:
    """Digits of the first word, scaled by a K or M suffix; NULL when the word has no digit."""
    word = F.regexp_extract(text, r"^\s*(\S+)", 1)
    number = F.regexp_replace(word, r"[^0-9.]", "")
    scale = F.when(word.contains("M"), F.lit(1000000)).when(word.contains("K"), F.lit(1000)).otherwise(F.lit(1))
    value = number.try_cast("decimal(24,6)") * scale
    return F.when(number.rlike(r"[0-9]"), F.round(value, 0).cast("long"))


def extract_listings(cards: DataFrame) -> DataFrame:
    """Typed fields of every non-distressed card; the link is made absolute with the page's host."""
    card = F.col("card_html")
    status = status_text(card)
    price_text, info, address = (F.get(F.col("_texts")[k], F.lit(0)) for k in range(len(FIELD_CLASSES)))
    distressed = card.contains("Foreclosure") | card.contains("Foreclosed") | card.contains("foreclosure") \
        | F.coalesce(status == "Auction", F.lit(False))
    beds = F.regexp_extract(info, r"(\d+) bd", 1)
    baths = F.regexp_extract(info, r"(\d+(?:\.\d+)?) ba", 1)
    area = F.regexp_replace(F.regexp_extract(info, r"(\d[\d,]*) sqft", 1), ",", "")
    link = F.regexp_extract(card, r"href=[\"'](/homedetails[^\"']*)[\"']", 1)
    building = (F.when(F.coalesce(status, F.lit("")).contains("House"), "House")
                .when(F.coalesce(status, F.lit("")).contains("Condo"), "Condo").otherwise("NA"))
    return (cards.filter(~distressed).withColumn("_texts", span_texts(card, *FIELD_CLASSES)).filter(price_text.isNotNull())
            .select("url", "fetched_at", "pos",
                    address.alias("Address"),
                    building.alias("Building"),
                    parse_price(price_text).alias("Price"),
                    F.when(info.isNotNull(), F.when(beds != "", beds).otherwise("Studio")).alias("Beds"),
                    F.when(baths != "", baths.cast("double")).alias("Bathrooms"),
                    F.coalesce(F.when(area != "", area.try_cast("int")), F.lit(0)).alias("Sqrft"),
                    F.when(link != "", F.concat(url_host(F.col("url")), link)).alias("href")))


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """Distinct listings over the seven fields, NULLs equal.  Idempotent."""
    return listings.select(*LISTING_FIELDS).dropDuplicates()


def price_history(listings: DataFrame) -> DataFrame:
    """Per home (its link): first and last asking price over all page fetches, and how many prices it had.

    If one fetch time shows several prices, the lowest counts.  Sightings of
    one price are merged first, so a home seen very often stays small.
    """
    prices = (listings.where(F.col("href").isNotNull() & F.col("Price").isNotNull()).groupBy("href", "Price")
              .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    return (prices.groupBy("href")
            .agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                 F.min_by("Price", F.struct("first", "Price")).alias("first_price"),
                 F.max_by("Price", F.struct("last", -F.col("Price"))).alias("last_price"),
                 F.count(F.lit(1)).alias("n_prices"))
            .select("href", "first_seen", "last_seen", "first_price", "last_price",
                    (F.col("last_price") - F.col("first_price")).alias("change"), "n_prices"))


def filter_listings(listings: DataFrame) -> DataFrame:
    """Known area, known building type and a disclosed (or missing) address."""
    return listings.filter((F.col("Sqrft") != 0) & (F.col("Building") != "NA")
                           & (F.col("Address").isNull() | (F.col("Address") != UNDISCLOSED)))


def hoa_fees(pages: DataFrame) -> DataFrame:
    """Monthly fee of each detail page's latest fetch: the first fact span mentioning '/month'."""
    latest = (detail_pages(pages).groupBy("url")
              .agg(F.max_by("html", "fetched_at").alias("html"))
              .select("url", span_texts(F.col("html"), FACT_CLASS)[0].alias("facts")))
    monthly = F.filter(F.col("facts"), lambda t: t.contains("/month"))
    amount = F.regexp_replace(F.regexp_extract(F.element_at(monthly, 1), r"\$([\d,]+)", 1), ",", "")
    fee = F.when(F.size(monthly) > 0, amount.try_cast("int"))
    return latest.select("url", F.coalesce(fee, F.lit(0)).alias("hoa"))


def attach_hoa(listings: DataFrame, fees: DataFrame) -> DataFrame:
    """Each listing with its detail page's fee, 0 without page or fee."""
    joined = listings.join(fees.withColumnRenamed("url", "href"), "href", "left")
    return joined.select(*LISTING_FIELDS, F.coalesce("hoa", F.lit(0)).cast("int").alias("HOA"))


def normalize_address(address: Column, city: str = "Chicago IL") -> Column:
    """Cut before the first unit marker (APT, else #, else UNIT) and append the city."""
    expr = address
    for marker in reversed(UNIT_MARKERS):
        expr = F.when(address.contains(marker),
                      F.concat(F.substring_index(address, marker, 1), F.lit(city))).otherwise(expr)
    return expr


def geocode(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listings with input_string and coordinates from the lookup table (NULL on a miss)."""
    with_key = listings.withColumn("input_string", normalize_address(F.col("Address")))
    return with_key.join(gazetteer.select("input_string", "latitude", "longitude"), "input_string", "left") \
        .select(*listings.columns, "input_string", "latitude", "longitude")


def search_page_coverage(pages: DataFrame, suffix: str = "-Chicago-IL") -> DataFrame:
    """Expected search URLs (pages 1..max seen per area) and whether each has a successful fetch."""
    pattern = r"^(.*/homes/for_sale/)(.+)" + suffix + r"/(\d+)_p/$"
    seen = (pages.filter(F.col("url").rlike(pattern))
            .select(F.regexp_extract("url", pattern, 1).alias("base"),
                    F.regexp_extract("url", pattern, 2).alias("area"),
                    F.regexp_extract("url", pattern, 3).cast("int").alias("page")))
    areas = seen.groupBy("base", "area").agg(F.max("page").alias("_max")).filter(F.col("_max") >= 1)
    expected = (areas.select("base", "area", F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("page"))
                .withColumn("url", F.concat("base", "area", F.lit(suffix + "/"), F.col("page").cast("string"),
                                            F.lit("_p/"))))
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"),
                                       F.max(F.col("http_status") == 200).alias("_ok"))
    return (expected.join(fetches, "url", "left")
            .select("area", F.col("page").cast("int"), "url",
                    F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
                    F.coalesce("_ok", F.lit(False)).alias("ok")))


def page_urls(areas: DataFrame, base: str, suffix: str = "-Chicago-IL", pages=(8, 10)) -> DataFrame:
    """Search URLs base + slug + suffix + '/' + n + '_p/' for each area name and page n in ``pages``
    (inclusive); the slug is the name with spaces as hyphens."""
    first, last = pages
    slug = F.regexp_replace(F.col("name"), " ", "-")
    rows = areas.select(F.col("name").alias("area"), slug.alias("_slug"),
                        F.explode(F.sequence(F.lit(first), F.lit(max(first, last)))).alias("page"))
    if last < first:
        rows = rows.filter(F.lit(False))
    return rows.select("area", "page", F.concat(F.lit(base), "_slug", F.lit(suffix + "/"),
                                                F.col("page").cast("string"), F.lit("_p/")).alias("url"))


def price_per_sqft_by_area(listings: DataFrame, suffix: str = "-Chicago-IL", accuracy: int = 10000) -> DataFrame:
    """Per search area: distinct kept listings with a price and an area, and their price per square foot.

    ``listings`` are rows of ``extract_listings`` (they carry the page url,
    whose path names the area).  A listing seen on several pages of one area
    counts once.  The median is ``percentile_approx`` (rank error at most
    n / accuracy), which merges bounded sketches instead of sorting an area's
    rows in one task.
    """
    area = F.regexp_extract(F.col("url"), r"/homes/for_sale/(.+)" + suffix + r"/\d+_p/", 1)
    kept = (filter_listings(listings).filter(F.col("Price").isNotNull() & (F.col("Sqrft") > 0))
            .select(area.alias("area"), *LISTING_FIELDS).dropDuplicates())
    ppsf = F.col("Price") / F.col("Sqrft")
    return (kept.groupBy("area")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.avg(ppsf).alias("mean_ppsf"),
                 F.percentile_approx(ppsf, 0.5, accuracy).alias("median_ppsf"),
                 F.min(ppsf).alias("min_ppsf"), F.max(ppsf).alias("max_ppsf")))


def comparable_prices(geocoded: DataFrame, k: int = 5) -> DataFrame:
    """Each located listing with a price next to the median price per square foot of its ``k`` nearest comparables.

    Comparables have the same building type and another address; any as near as the
    last one count too.  ``price_ratio`` is above 1 where a home is priced high for its
    surroundings.  A home without comparables, or an area of 0, has no ratio.
    """
    spark = geocoded.sparkSession
    path = f"{job_dir(spark, 'comparable_listings')}/homes"
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    (geocoded.where(F.col("Price").isNotNull() & known[0] & known[1]).select(*LISTING_FIELDS, "latitude", "longitude").distinct()
     .withColumn("price_per_sqft", F.try_divide("Price", "Sqrft")).withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
    homes = spark.read.parquet(path)
    found = nearest_places(homes, "Building", "Address", k).join(homes.select(F.col("id").alias("near"), F.col("price_per_sqft").alias("other")), "near")
    stats = found.groupBy("id").agg(F.count(F.lit(1)).alias("n_comparables"), F.max("km").alias("farthest_km"), F.median("other").alias("comparable_price_per_sqft"))
    return (homes.join(stats, "id", "left").fillna(0, ["n_comparables"])
            .withColumn("price_ratio", F.try_divide("price_per_sqft", "comparable_price_per_sqft"))
            .select(*LISTING_FIELDS, "price_per_sqft", "n_comparables", "farthest_km", "comparable_price_per_sqft", "price_ratio"))
