"""Right-closed price bands of the dashboard heatmap.

Band 1 is [0, 10000], band i is (10000*(i-1), 10000*i], and the last band
is open-ended. ``Myvi`` has six bands (last ``50k+``), other models ten
(last ``90k+``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_WIDTH = 10000
# Number of bands per model; models not listed use the default.
BANDS_BY_MODEL = {"Myvi": 6}
DEFAULT_BANDS = 10


def band_labels(n_bands: int, width: int = BAND_WIDTH) -> list[str]:
    """Labels ``0-10k``, ``10k-20k``, ..., and the open last band ``<n-1>0k+``."""
    k = width // 1000
    labels = [f"{k * i if i else 0}{'k' if i else ''}-{k * (i + 1)}k" for i in range(n_bands - 1)]
    labels.append(f"{k * (n_bands - 1)}k+")
    return labels


def price_band_count(model: Column | str) -> Column:
    """Number of bands for a model column."""
    m = F.col(model) if isinstance(model, str) else model
    out = F.lit(DEFAULT_BANDS)
    for name, n in BANDS_BY_MODEL.items():
        out = F.when(m == F.lit(name), F.lit(n)).otherwise(out)
    return out


def price_band_index(price: Column | str, n_bands: Column | int, width: int = BAND_WIDTH) -> Column:
    """1-based band of a price; NULL for NULL or negative prices."""
    p = F.col(price) if isinstance(price, str) else price
    n = F.lit(n_bands) if isinstance(n_bands, int) else n_bands
    # Limited before the cast, so no price is too large for it.
    band = F.ceil(F.least(p / F.lit(width), n.cast("double"))).cast("int")
    return F.when(p.isNotNull() & (p >= 0) & ~F.isnan(p), F.greatest(band, F.lit(1)))


def price_band_label(idx: Column | str, n_bands: Column | int, width: int = BAND_WIDTH) -> Column:
    """Label of a band index for the given number of bands."""
    i = F.col(idx) if isinstance(idx, str) else idx
    n = F.lit(n_bands) if isinstance(n_bands, int) else n_bands
    k = width // 1000
    lo = F.when(i == 1, F.lit("0")).otherwise(F.concat((i - 1) * k, F.lit("k")))
    return F.when(i == n, F.concat((n - 1) * k, F.lit("k+"))).otherwise(F.concat(lo, F.lit("-"), i * k, F.lit("k")))
