import math
import re

import duckdb
import pyarrow as pa
import pytest
from quarry.operators import listings as ls

CARD = "zsg-photo-card-content zsg-aspect-ratio-content"


def _card(status="House for sale", price="$325,000", info="3 bds, 2.5 ba, 1,450 sqft",
          address="12 W Elm St APT 4, Chicago, IL", link="/homedetails/12/"):
    # a made-up listing card in the markup the extractor expects
    parts = [f'<div class="{CARD}"><div><span class="zsg-photo-card-status"><span class="zsg-icon-for-sale">'
             f'</span>{status}</span></div><p>']
    if price is not None:
        parts.append(f'<span class="zsg-photo-card-price">{price}</span> ')
    if info is not None:
        parts.append(f'<span class="zsg-photo-card-info">{info}</span>')
    parts.append("</p>")
    if address is not None:
        parts.append(f'<p><span class="zsg-photo-card-address">{address}</span></p>')
    if link is not None:
        parts.append(f'<a href="{link}">view</a>')
    return "".join(parts) + "</div>"


def test_listing_fields(spark):
    cards = [_card(), _card(status="Foreclosure"), _card(status="Auction"), _card(price=None),
             _card(info="2 bds, 2 ba, 900 sqft (foreclosed in 2010)"), _card(price="$1.2M", status="Condo for sale"),
             _card(price="$350K", status="Townhouse for sale"), _card(price="Contact agent"),
             _card(info="Studio, 1 ba, 500 sqft"), _card(info="2 bds, -- sqft"), _card(info=None, link=None)]
    df = spark.createDataFrame([("http://h.example/homes/for_sale/A-Chicago-IL/1_p/", i, c) for i, c in enumerate(cards)],
                               "url string, pos int, card_html string").withColumn("fetched_at", ls.F.current_timestamp())
    got = {r.pos: (r.Building, r.Price, r.Beds, r.Bathrooms, r.Sqrft, r.href) for r in ls.extract_listings(df).collect()}
    assert set(got) == {0, 4, 5, 6, 7, 8, 9, 10}
    assert got[0] == ("House", 325000, "3", 2.5, 1450, "http://h.example/homedetails/12/")
    assert got[5][:2] == ("Condo", 1200000) and got[6][:2] == ("NA", 350000) and got[7][1] is None
    assert got[8][2:5] == ("Studio", 1.0, 500) and got[9][2:5] == ("2", None, 0)
    assert got[10][2:] == (None, None, 0, None)


def test_normalize_address(spark):
    df = spark.createDataFrame([("12 Elm St #2 APT 4, Chicago, IL",), ("5 Oak UNIT 3, Chicago, IL",),
                                ("7 Pine St, Chicago, IL",), (None,)], "Address string")
    got = [r[0] for r in df.select(ls.normalize_address(df.Address)).collect()]
    assert got == ["12 Elm St #2 Chicago IL", "5 Oak Chicago IL", "7 Pine St, Chicago, IL", None]


def _snyder(lat, lon, lon0):
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi, lam = math.radians(lat), math.radians(lon - lon0)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t, c, aa = math.tan(phi) ** 2, ep2 * math.cos(phi) ** 2, math.cos(phi) * lam
    m = a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
             - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))
    x = k0 * n * (aa + (1 - t + c) * aa ** 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120) + 500000
    y = k0 * (m + n * math.tan(phi) * (aa ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
                                        + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return x, y + (10000000 if lat < 0 else 0)


def test_price_per_sqft_by_area(spark):
    cards = {
        ("http://h.example/homes/for_sale/Loop-Chicago-IL/1_p/", 0): _card(price="$300,000", info="2 bds, 1 ba, 1,000 sqft"),
        ("http://h.example/homes/for_sale/Loop-Chicago-IL/2_p/", 0): _card(price="$300,000", info="2 bds, 1 ba, 1,000 sqft"),
        ("http://h.example/homes/for_sale/Loop-Chicago-IL/2_p/", 1): _card(price="$500,000", info="3 bds, 2 ba, 2,000 sqft",
                                                                          address="9 Oak St, Chicago, IL"),
        ("http://h.example/homes/for_sale/Loop-Chicago-IL/3_p/", 0): _card(price="Contact agent"),
        ("http://h.example/homes/for_sale/Hyde-Park-Chicago-IL/1_p/", 0): _card(price="$1.2M", info="4 bds, 3 ba, 3,000 sqft"),
        ("http://h.example/homes/for_sale/Hyde-Park-Chicago-IL/1_p/", 1): _card(price="$200,000", info="1 bd, 1 ba, -- sqft"),
    }
    df = spark.createDataFrame([(u, p, c) for (u, p), c in cards.items()], "url string, pos int, card_html string") \
        .withColumn("fetched_at", ls.F.current_timestamp())
    got = {r.area: (r.n_listings, r.mean_ppsf, r.min_ppsf, r.max_ppsf)
           for r in ls.price_per_sqft_by_area(ls.extract_listings(df)).collect()}
    assert got == {"Loop": (2, 275.0, 250.0, 300.0), "Hyde-Park": (1, 400.0, 400.0, 400.0)}


def test_url_ranges_with_empty_and_zero_pages(spark):
    areas = spark.createDataFrame([("Loop",)], "name string")
    assert ls.page_urls(areas, "http://h.example/homes/for_sale/", pages=(3, 2)).count() == 0
    # made-up fetch records: page 0 alone must not expand to pages 1 and 0
    pages = spark.createDataFrame(
        [("http://h.example/homes/for_sale/Loop-Chicago-IL/0_p/", 200),
         ("http://h.example/homes/for_sale/Uptown-Chicago-IL/2_p/", 403)], "url string, http_status int")
    got = sorted((r.area, r.page, r.n_fetches, r.ok) for r in ls.search_page_coverage(pages).collect())
    assert got == [("Uptown", 1, 0, False), ("Uptown", 2, 1, False)]
