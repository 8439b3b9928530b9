"""Column functions on the edge cases of each rule (values are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.functions import (
    blank_to_null,
    canonical_model,
    coerce_finite_double,
    first_image,
    images_from_json,
    images_to_json,
    parse_installment,
    parse_price,
)
from lotwise.functions.bands import band_labels, price_band_index, price_band_label
from lotwise.functions.parsing import raw_spellings


def _one(spark, value, fn, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(fn(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("value,expected", [("myvi", "Myvi"), ("MYVI", "MYVI"), ("city", "city"), (None, None)])
def test_canonical_model(spark, value, expected):
    assert _one(spark, value, canonical_model) == expected


def test_raw_spellings():
    assert raw_spellings("Myvi") == ["Myvi", "myvi"]
    assert raw_spellings("City") == ["City"]


@pytest.mark.parametrize("value,expected", [("45,800", 45800), ("RM 45,800", 45800), ("45800.5", 45801), ("ask", None),
                                            ("Call for price", None), (None, None), ("45800.49", 45800)])
def test_parse_price(spark, value, expected):
    assert _one(spark, value, parse_price) == expected


@pytest.mark.parametrize("value,expected", [("RM 1,050/month", 1050), ("n/a", None), (None, None)])
def test_parse_installment(spark, value, expected):
    assert _one(spark, value, parse_installment) == expected


@pytest.mark.parametrize("value,expected", [("45,800", None), ("nan", None), ("12d", None), ("2019.0", 2019.0),
                                            ("1e3", 1000.0), (" 7 ", 7.0), ("", None), ("1e400", None), ("-3", -3.0)])
def test_coerce_finite_double(spark, value, expected):
    assert _one(spark, value, coerce_finite_double) == expected


def test_first_image_and_json(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    assert [r.o for r in df.select(first_image("v").alias("o")).collect()] == ["a", None, None]
    back = df.select(images_from_json(images_to_json("v")).alias("o")).collect()
    assert [r.o for r in back] == [["a", "b"], [], None]


def test_blank_to_null(spark):
    assert _one(spark, "", blank_to_null) is None
    assert _one(spark, " ", blank_to_null) == " "


@pytest.mark.parametrize("price,n,expected", [(-1.0, 6, None), (0.0, 6, "0-10k"), (10000.0, 6, "0-10k"),
                                              (10001.0, 6, "10k-20k"), (50000.0, 6, "40k-50k"), (None, 6, None),
                                              (95000.0, 6, "50k+"), (95000.0, 10, "90k+")])
def test_price_bands(spark, price, n, expected):
    df = spark.createDataFrame([(price,)], "p double")
    assert df.select(price_band_label(price_band_index("p", n), n).alias("o")).first().o == expected


def test_band_labels():
    assert band_labels(6) == ["0-10k", "10k-20k", "20k-30k", "30k-40k", "40k-50k", "50k+"]
    assert band_labels(10)[-2:] == ["80k-90k", "90k+"]


def test_images_from_bad_json_is_null(spark):
    df = spark.createDataFrame([("not json",), ('["a", "b"]',), (None,)], "v string")
    assert [r.o for r in df.select(images_from_json("v").alias("o")).collect()] == [None, ["a", "b"], None]


def test_length_rules_count_characters(spark):
    from lotwise.operators.quality import row_rules

    # Made-up state names: twenty and twenty-one characters, each several bytes in UTF-8.
    rows = spark.createDataFrame([("車" * 20,), ("車" * 21,)], "state string")
    for c in ("listing_id", "car_model", "variant", "transmission", "color", "title", "location", "price", "url"):
        rows = rows.withColumn(c, F.lit("x"))
    rows = rows.withColumn("image", F.array(F.lit("i")))
    rule = row_rules(rows)["long_state"]
    assert [r.o for r in rows.select(rule.alias("o")).collect()] == [False, True]
