"""Values far outside the usual range never stop a job."""

from __future__ import annotations

import datetime as dt

from lotwise.functions.bands import price_band_index
from lotwise.functions.parsing import parse_installment, parse_price
from lotwise.operators import dashboard, market


def test_prices_too_large_for_the_type_are_missing(spark):
    rows = spark.createDataFrame([("12345678901234567890",), ("9999999999999999999",), ("RM 45,800",)], "p string")
    got = rows.select(parse_price("p"), parse_installment("p")).collect()
    assert [r[0] for r in got] == [None, None, 45800] and [r[1] for r in got] == [None, None, 45800]


def test_large_prices_fall_into_the_last_band(spark):
    rows = spark.createDataFrame([(1e17,), (0.0,), (10000.0,), (10000.5,), (60000.0,), (-1.0,), (None,)], "p double")
    assert [r[0] for r in rows.select(price_band_index("p", 6)).collect()] == [6, 1, 1, 2, 6, None, None]


def test_year_domain_ignores_years_that_are_no_integers(spark):
    rows = spark.createDataFrame([(2020.0,), (2017.5,), (20200000000.0,), (None,)], "year double")
    assert [tuple(r) for r in dashboard.year_domain(rows).orderBy("pos").collect()] == [(2020, 1), (2019, 2), (2018, 3), (2017, 4)]
    wide = spark.createDataFrame([(2020.0,), (-500.0,)], "year double")
    years = [r.year for r in dashboard.year_domain(wide).orderBy("pos").collect()]
    assert years == list(range(2020, -501, -1))


def test_fractions_of_a_year_belong_to_that_year(spark):
    rows = spark.createDataFrame([("Myvi", "Kelora", y, p) for y, p in ((2020.0, 10.0), (2020.5, 30.0))],
                                 "car_model string, state string, year double, price double")
    (row,) = dashboard.regional_price_gap(rows, min_sample=1).collect()
    assert (row.state, row.year, row.mean_price, row.n_prices) == ("Kelora", 2020, 20.0, 2)


def test_empty_ids_count_in_the_estimate(spark):
    rows = spark.createDataFrame([("", "s", 1), ("a", "s", 1)], "listing_id string, state string, run_date int")
    assert market.approx_distinct_listings(rows).first().n_approx == 2


# Made-up vehicle document for the tests below.
VEHICLE = ('{"model": "Myvi", "name": "%s", "mileageFromOdometer": {"value": "1"}, "offers": {"price": "45800.50", "seller": '
           '{"@type": "P", "homeLocation": {"address": {"addressRegion": "Kelora"}}}}}')
