"""Properties: results ignore partitioning, and rendering listings into pages then extracting returns them.

The rendered pages and listings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html
import json

import pytest
from lotwise.plans import jobs

HOST = "https://www.autolist.example"


@pytest.mark.parametrize("name", ["build_production", "duplicate_audit", "current_listings", "price_change_history",
                                  "state_leaderboard", "listing_lifecycle", "relisted_vehicle_groups"])
def test_results_ignore_shuffle_partitions(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, odd_dir).checkpoint()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = getattr(jobs, name)(spark, odd_dir).checkpoint()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _listing(i):
    lid = str(20000000 + i)
    variant = ["1.5 AV", "1.3 G & X", 'RS "e:HEV"', "Kereta baik", ""][i % 5]
    return {
        "listing_id": lid, "title": f"20{10 + i % 14} Myvi {variant} <new>", "installment": None if i % 4 == 0 else f"RM {200 + i}/month",
        "year": str(2010 + i % 14), "variant": variant, "mileage": str(1000 * i), "transmission": "Manual" if i % 3 else "Auto",
        "price": f"{30000 + 100 * i:,}", "url": f"{HOST}/myvi-{i % 7}/{lid}",
        "doc": {"model": "Myvi", "name": f"Myvi {lid} 車", "vehicleModelDate": str(2010 + i % 14), "color": ["Red", None][i % 2],
                "mileageFromOdometer": {"value": str(1000 * i)},
                "offers": {"price": str(30000 + 100 * i), "seller": {"@type": "AutoDealer", "homeLocation": {
                    "address": {"addressLocality": f"Town {i % 3}", "addressRegion": ["Kelora", " Bentari"][i % 2]}}}},
                "image": [f"https://img.autolist.example/{lid}/{k}.jpg" for k in range(i % 4)]},
    }


def _attr(name, value):
    return "" if value is None else f' {name}="{html.escape(value, quote=True)}"'


def _render_card(item):
    text = f"{item['title']} for RM {item['price']}. see {item['url']}."
    attrs = (_attr("data-listing-id", item["listing_id"]) + _attr("data-title", item["title"])
             + _attr("data-installment", item["installment"]) + _attr("data-year", item["year"])
             + _attr("data-variant", item["variant"]) + _attr("data-mileage", item["mileage"])
             + _attr("data-transmission", item["transmission"]) + _attr("data-default-line-text", text))
    return f'<article class="listing js--listing"{attrs}><div>{html.escape(item["title"])}</div></article>'
