"""Dashboard tables on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.operators import dashboard
from lotwise.plans import jobs


def test_flagship_row_count(spark, sf_small):
    assert jobs.regional_price_gap(spark, sf_small).count() > 0


def _snap(spark, rows):
    return spark.createDataFrame(rows, "car_model string, year double, price double, variant string, "
                                       "mileage string, state string, location string")


def test_price_gap_example(spark):
    snap = _snap(spark, [("Myvi", 2020.0, 10000.0, "v", "1", "A", "x"), ("Myvi", 2020.0, 20000.0, "v", "1", "A", "x"),
                         ("Myvi", 2020.0, 60000.0, "v", "1", "B", "x")])
    out = dashboard.regional_price_gap(snap, "Myvi", min_sample=2).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.state, r.mean_price, r.national_mean, r.price_diff) == ("A", 15000.0, 30000.0, -15000.0)


def test_national_mean_counts_null_state_and_small_states(spark):
    snap = _snap(spark, [("Myvi", 2020.0, 10000.0, None, None, "A", None), ("Myvi", 2020.0, 30000.0, None, None, None, None),
                         ("Myvi", 2020.0, 20000.0, None, None, "B", None), ("Myvi", None, 1.0, None, None, "A", None)])
    out = dashboard.regional_price_gap(snap, "Myvi", min_sample=1).orderBy("state").collect()
    assert [r.state for r in out] == ["A", "B"]
    assert all(r.national_mean == 20000.0 for r in out)
    assert out[0].std_price is None


def test_inverted_year_range_is_an_error(spark):
    snap = _snap(spark, [("Myvi", 2020.0, 1.0, None, None, "A", None)])
    with pytest.raises(ValueError):
        dashboard.regional_price_gap(snap, "Myvi", 2021, 2019)


def test_heatmap_dense_with_band_edges(spark):
    rows = [("Myvi", 2020.0, p, "v", None, "A", None) for p in (-1.0, 0.0, 10000.0, 10001.0, 50000.0, 95000.0, None)]
    rows.append(("Myvi", 2020.0, None, "w", None, "B", None))
    out = {(r.y_value, r.band_idx): (r.price_range, r.n) for r in dashboard.price_band_heatmap(_snap(spark, rows)).collect()}
    assert len(out) == 12
    assert out[("A", 1)] == ("0-10k", 2)
    assert out[("A", 2)] == ("10k-20k", 1)
    assert out[("A", 5)] == ("40k-50k", 1)
    assert out[("A", 6)] == ("50k+", 1)
    assert all(out[("B", i)][1] == 0 for i in range(1, 7))
    vios = dashboard.price_band_heatmap(_snap(spark, [("Vios", 2020.0, 95000.0, "v", None, "A", None)]), "Vios")
    assert {r.band_idx: r.price_range for r in vios.filter(F.col("n") > 0).collect()} == {10: "90k+"}


def test_band_counts_sum_to_banded_rows(spark, sf_mid):
    heat = jobs.price_band_heatmap_all_models(spark, sf_mid)
    snap = dashboard.select_rows(jobs.snapshot(spark, sf_mid), None)
    banded = snap.filter(F.col("state").isNotNull() & F.col("price").isNotNull() & (F.col("price") >= 0)).count()
    assert heat.agg(F.sum("n")).first()[0] == banded


def test_leaderboard_ranks_and_ties(spark):
    rows = [("Myvi", 2020.0, None, None, None, s, None) for s in ("b", "a", "c", "c", "", "a")]
    out = [(r.state, r.n, r.rank_pos, r.max_count)
           for r in dashboard.state_leaderboard(_snap(spark, rows)).orderBy("rank_pos").collect()]
    assert out == [("a", 2, 1, 2), ("c", 2, 2, 2), ("", 1, 3, 2), ("b", 1, 4, 2)]


def test_model_menu_order(spark):
    import datetime as dt
    rows = spark.createDataFrame([("City", dt.datetime(2025, 1, 2)), ("Myvi", dt.datetime(2025, 1, 1)),
                                  ("Vios", dt.datetime(2025, 1, 3)), ("City", dt.datetime(2025, 1, 1, 5))],
                                 "car_model string, seen timestamp_ntz")
    out = [(r.car_model, r.menu_pos, r.is_default) for r in dashboard.model_menu(rows).orderBy("menu_pos").collect()]
    assert out == [("Vios", 1, False), ("City", 2, False), ("Myvi", 3, True)]


def test_heatmap_by_variant_is_dense(spark, sf_small):
    heat = jobs.price_band_heatmap(spark, sf_small, y="variant")
    rows = dashboard.select_rows(jobs.snapshot(spark, sf_small), "Myvi").filter(F.col("variant").isNotNull())
    groups = rows.select("variant").distinct().count()
    assert heat.count() == groups * 6
    banded = rows.filter(F.col("price").isNotNull() & (F.col("price") >= 0)).count()
    assert heat.agg(F.sum("n")).first()[0] == banded
    with pytest.raises(ValueError):
        jobs.price_band_heatmap(spark, sf_small, y="colour")


def test_year_domain_gaps_and_empty(spark):
    snap = _snap(spark, [("Myvi", 2021.7, 1.0, None, None, "A", None), ("City", 2018.0, None, None, None, None, None)])
    assert [(r.year, r.pos) for r in dashboard.year_domain(snap).orderBy("pos").collect()] == [
        (2021, 1), (2020, 2), (2019, 3), (2018, 4)]
    empty = _snap(spark, [("Myvi", None, 1.0, None, None, "A", None)])
    assert dashboard.year_domain(empty).count() == 0


def test_inverted_range_raises_everywhere(spark):
    snap = _snap(spark, [("Myvi", 2020.0, 1.0, "v", None, "A", None)])
    for fn in (dashboard.state_leaderboard, dashboard.price_band_heatmap):
        with pytest.raises(ValueError):
            fn(snap, "Myvi", min_year=2022, max_year=2020)
