"""Page extraction rules on hand-made pages (all pages and listings are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from lotwise.schemas import DETAIL_PAGES, INDEX_PAGES

HOST = "https://www.autolist.example"
DAY = dt.datetime(2025, 3, 1, 1, 0, 0)


def card(lid, cls="listing js--listing", url=True, **attrs):
    a = {"data-listing-id": lid, "data-title": f"2020 Myvi {lid}", "data-installment": "RM 300/month",
         "data-year": "2020", "data-variant": "1.5 AV", "data-mileage": "1000", "data-transmission": "Automatic",
         "data-image-src": f"https://img.autolist.example/{lid}/1.jpg"}
    a.update(attrs)
    text = f"2020 Myvi &amp; more for RM 45,800. see {HOST}/myvi-1-5-av/{lid}." if url else "no link"
    a.setdefault("data-default-line-text", text)
    body = " ".join(f'{k}="{v}"' for k, v in a.items() if v is not None)
    return f'<article class="{cls}" {body}><h2>x</h2></article>'


def detail_html(doc_text, scripts=1):
    s = "".join(f'<script type="application/ld+json">{doc_text}</script>' for _ in range(scripts))
    return f"<html><head>{s}</head><body><p>long text</p></body></html>"


def vehicle(lid, **drop):
    doc = {"model": "Myvi", "name": f"2020 Myvi {lid}", "vehicleModelDate": "2020", "color": "Red",
           "mileageFromOdometer": {"value": "1000"},
           "offers": {"price": "45000", "seller": {"@type": "AutoDealer",
                                                   "homeLocation": {"address": {"addressLocality": "Town",
                                                                                "addressRegion": "Kelora"}}}},
           "image": [f"https://img.autolist.example/{lid}/1.jpg"]}
    for key in drop:
        if key == "homeLocation":
            del doc["offers"]["seller"]["homeLocation"]
        elif key == "address_empty":
            doc["offers"]["seller"]["homeLocation"]["address"] = {}
        elif key == "image_string":
            doc["image"] = f"https://img.autolist.example/{lid}/1.jpg"
        else:
            del doc[key]
    return doc


def _frames(spark, pages, details):
    index = spark.createDataFrame(
        [(i, f"{HOST}/cars-for-sale/myvi/all?page_number={i}", "myvi", i, DAY, status, html)
         for i, (status, html) in enumerate(pages)], INDEX_PAGES)
    det = spark.createDataFrame(
        [(1000 + i, url, DAY + dt.timedelta(minutes=i), status, html) for i, (url, status, html) in enumerate(details)],
        DETAIL_PAGES)
    return index, det


def u(lid):
    return f"{HOST}/myvi-1-5-av/{lid}"


def test_no_html_is_shuffled(spark, sf_small, monkeypatch):
    from lotwise.plans import jobs

    # A stored result hides the plan that made it.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self, *_, **options: self)
    for job in (jobs.extract_daily_listings, jobs.card_detail_price_mismatch, jobs.detail_refetch_changes):
        plan = job(spark, sf_small)._sc._jvm.PythonSQLUtils.explainString(job(spark, sf_small)._jdf.queryExecution(), "formatted")
        shuffled = [part for part in plan.split("\n\n") if "Exchange" in part.split("\n")[0]]
        assert shuffled and not any("html#" in part for part in shuffled)
