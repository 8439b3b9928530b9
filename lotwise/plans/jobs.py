"""Jobs over a folder of tables, one per report or load step.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, reads what it needs with explicit schemas and returns a
lazy DataFrame. Parameters have defaults so that a job can run unattended;
pass others as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions import canonical_model
from lotwise.functions.parsing import ntz_literal, raw_spellings
from lotwise.operators import audit, dashboard, extract, history, maintenance, market, pricing, production, quality, staging
from lotwise.operators.comparables import comparable_listings as closest_listings
from lotwise.operators.consolidation import consolidate_listings as best_known_fields
from lotwise.operators.ordered import number_rows
from lotwise.plans.backfill import backfill, run_name
from lotwise.plans.daily import land_listings, run_day
from lotwise.plans.publish import append_audit
from lotwise.plans.publish import publish_snapshot as write_snapshot
from lotwise.schemas import SNAPSHOT, STAGING
from lotwise.session import ensure_checkpoint_dir, work_dir
from lotwise.sources import files
from lotwise.sources.tables import read_table, table_path
from lotwise.sources.warehouse import LAYERS, Warehouse
from lotwise.streaming import streams

# Batch time used when a job is not given one: the morning after the data span.
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 1, 0, 0)


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_listings")


def staged_with_fallback(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged rows whose processing time is the scrape time, else the batch time."""
    rows = staging.staged_rows(raw(spark, base_dir))
    ts = ntz_literal(run_ts)
    return rows.withColumns({
        "car_model": F.col("model"),
        "listing_image": F.try_element_at("image", F.lit(1)),
        "processing_date": F.coalesce(F.col("extracted_date"), ts),
        "extracted_date": F.coalesce(F.col("extracted_date"), ts),
    })


def snapshot(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Snapshot rows; with ``model``, only rows of that model are read (pushed to the scan)."""
    rows = staging.staged_rows(raw(spark, base_dir))
    if model is not None:
        rows = rows.filter(F.col("model").isin(*raw_spellings(model)))
    return dashboard.publish_snapshot(rows.withColumnRenamed("model", "car_model"))


# Loading -----------------------------------------------------------------

def _stored(spark: SparkSession, table: str, rows: DataFrame, version: str, warehouse_dir: str | None) -> DataFrame:
    """``rows`` written as a version of a warehouse table and read back; the same version again replaces it."""
    wh = Warehouse(spark, warehouse_dir or work_dir(spark, table))
    wh.write_version(table, rows, version)
    return wh.read_version(table, version)


def staging_rows(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Landed raw rows in the staging shape."""
    return staging.load_staging(raw(spark, base_dir), run_ts)


def load_staging(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 warehouse_dir: str | None = None) -> DataFrame:
    """Add the landed raw rows to the staging table as the batch of ``run_ts``; a rerun replaces that batch."""
    return _stored(spark, "staging", staging_rows(spark, base_dir, run_ts), run_name(run_ts), warehouse_dir)


def publish_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the dashboard's typed serving snapshot and return it as stored."""
    path = (out_dir or work_dir(spark, "serving")) + "/snapshot"
    write_snapshot(staging.staged_rows(raw(spark, base_dir)).withColumnRenamed("model", "car_model"), path)
    return spark.read.schema(SNAPSHOT).parquet(path)


def load_cards_staging(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       model: str = "myvi") -> DataFrame:
    """Card-form rows in the staging shape."""
    return staging.load_cards_staging(read_table(spark, base_dir, "raw_cards"), run_ts, model)


def latest_run_date(spark: SparkSession, base_dir: str) -> dt.date:
    """The newest landed run date (one aggregated row)."""
    return raw(spark, base_dir).agg(F.max("run_date")).first()[0]


def daily_sink(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily-sink rows of one run date (the newest by default); raises when that batch never landed."""
    rows = raw(spark, base_dir)
    run_date = run_date or latest_run_date(spark, base_dir)
    staging.require_batch(rows, run_date)
    return staging.daily_sink_rows(rows, run_date, run_ts)


def load_daily_sink(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS, warehouse_dir: str | None = None) -> DataFrame:
    """Load one run date (the newest by default) into the daily sink and record it in the audit log.

    Raises when no batch of that day landed. A rerun replaces the day and its audit row.
    """
    run_date = run_date or latest_run_date(spark, base_dir)
    root, version = warehouse_dir or work_dir(spark, "daily-sink"), run_date.isoformat()
    loaded = _stored(spark, "daily_sink", daily_sink(spark, base_dir, run_date, run_ts), version, root)
    _stored(spark, "batch_audit", audit.counted_audit(audit.batch_id(run_date), "load", loaded, run_ts), version, root)
    return loaded


def stage_new_listings(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Daily-sink rows whose listing is not live in the 7-day registry."""
    run_date = run_date or latest_run_date(spark, base_dir)
    sink = daily_sink(spark, base_dir, run_date, run_ts)
    return staging.stage_new_listings(sink, read_table(spark, base_dir, "recent_listings"), run_date, run_ts)


# Production --------------------------------------------------------------

def production_rows(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Production price history with dedup, parsing and installment imputation."""
    return production.build_production(staged_with_fallback(spark, base_dir, run_ts))


def build_production(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Write the production price history of ``run_ts`` and return it as stored; a rerun adds no rows."""
    return _stored(spark, "production_history", production_rows(spark, base_dir, run_ts), run_name(run_ts), warehouse_dir)


def current_listings(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One keyed production row per listing, its newest observation."""
    return production.current_listings(staging.staged_rows(raw(spark, base_dir)), run_ts)


def upsert_current_listings(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                            run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge one run date's newest observations into production."""
    run_date = run_date or latest_run_date(spark, base_dir)
    day = staging.staged_rows(raw(spark, base_dir).filter(F.col("run_date") == F.lit(run_date)))
    incoming = production.current_listings(day, run_ts)
    merged = production.upsert_current(read_table(spark, base_dir, "prod_listings"), incoming)
    return merged.drop("merge_action")


def duplicate_audit(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Number every staged row within its listing and raw model, newest first, to inspect repeats."""
    rows = staged_with_fallback(spark, base_dir, run_ts).select(
        "listing_id", "car_model", "price", "url", "title", F.col("extracted_date").alias("extracted"))
    order = [F.col("extracted").desc(), F.col("price").asc_nulls_first(), F.col("url").asc_nulls_first(),
             F.col("title").asc_nulls_first()]
    return number_rows(rows, ["listing_id", "car_model"], order, "row_num_col")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First few staged rows in a stable order after a load."""
    rows = staging.staged_rows(raw(spark, base_dir)).select(
        "listing_id", "model", "price", "state", "url", "extracted_date")
    order = [F.col(c).asc_nulls_first() for c in ("listing_id", "extracted_date", "price", "url", "model", "state")]
    top = rows.orderBy(*order).limit(n)
    # At most n rows: the window runs over the limited result only.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), *rows.columns)


# Dashboard ---------------------------------------------------------------

def regional_price_gap(spark: SparkSession, base_dir: str, model: str = "Myvi", min_year: float | None = None,
                       max_year: float | None = None, min_sample: int = 5) -> DataFrame:
    """One model's state-versus-national mean price per manufacturing year."""
    return dashboard.regional_price_gap(snapshot(spark, base_dir, model), model, min_year, max_year, min_sample)


def regional_price_gap_all_models(spark: SparkSession, base_dir: str, min_sample: int = 5) -> DataFrame:
    """The state-versus-national price gap of every model in one pass."""
    return dashboard.regional_price_gap_all_models(snapshot(spark, base_dir), min_sample)


def price_band_heatmap(spark: SparkSession, base_dir: str, model: str = "Myvi", y: str = "state",
                       min_year: float | None = None, max_year: float | None = None) -> DataFrame:
    """One model's dense state or variant by price-band counts."""
    return dashboard.price_band_heatmap(snapshot(spark, base_dir, model), model, y, min_year, max_year)


def price_band_heatmap_all_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense state-by-band matrix of every model with its own bands."""
    return dashboard.price_band_heatmap_all_models(snapshot(spark, base_dir))


def state_leaderboard(spark: SparkSession, base_dir: str, model: str = "Myvi", min_year: float | None = None,
                      max_year: float | None = None) -> DataFrame:
    """States ranked by listing rows with the largest count."""
    return dashboard.state_leaderboard(snapshot(spark, base_dir, model), model, min_year, max_year)


def model_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models in reverse order of first appearance with the default."""
    rows = staging.staged_rows(raw(spark, base_dir)).select(
        canonical_model("model").alias("car_model"),
        F.coalesce(F.col("extracted_date"), F.col("run_date").cast("timestamp_ntz")).alias("seen"),
    )
    return dashboard.model_menu(rows)


def year_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year from newest to oldest in the snapshot, gaps included."""
    return dashboard.year_domain(snapshot(spark, base_dir))


# Maintenance, images and registry -----------------------------------------



def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.staged_rows(raw(spark, base_dir))


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.listing_images(_staged(spark, base_dir))


def build_listing_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique (listing, image URL) rows with an over-length flag."""
    return _images(spark, base_dir)


def orphan_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image rows flagged by whether production holds their listing."""
    images = _images(spark, base_dir).drop("too_long")
    return maintenance.orphan_images(images, read_table(spark, base_dir, "prod_listings"))


def refresh_listing_images(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Merge one run date's images into the previous version of the image table, without listings that left production.

    A warehouse without an earlier version gets one from the rows before the
    run date. The images added and removed are counted in ``image_changes``.
    """
    run_date = run_date or latest_run_date(spark, base_dir)
    wh, version = Warehouse(spark, warehouse_dir or work_dir(spark, "images")), run_date.isoformat()
    staged = _staged(spark, base_dir)
    earlier = wh.latest_before("listing_images", version)
    if earlier is None:
        earlier = (run_date - dt.timedelta(days=1)).isoformat()
        wh.write_version("listing_images", maintenance.listing_images(staged.filter(F.col("run_date") < F.lit(run_date))), earlier)
    previous = wh.read_version("listing_images", earlier)
    day = staged.filter(F.col("run_date") == F.lit(run_date))
    wh.write_version("listing_images", maintenance.refresh_images(previous, day, read_table(spark, base_dir, "prod_listings")), version)
    compared = maintenance.compare_images(previous, wh.read_version("listing_images", version))
    compared.agg(F.count_if("is_new").alias("added"), F.count_if("is_gone").alias("removed")).write.mode("overwrite").parquet(
        wh.version_path("image_changes", version))
    return compared.filter(~F.col("is_gone")).drop("is_gone")


def image_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of distinct images per staged listing, zero included."""
    return maintenance.image_count_stats(_staged(spark, base_dir), _images(spark, base_dir))


def relisted_vehicle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of listings sharing image URLs (re-posted vehicles)."""
    return maintenance.relisted_groups(_images(spark, base_dir))


def registry_status(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Age and liveness of each recent-listings entry on a run date."""
    return maintenance.registry_status(read_table(spark, base_dir, "recent_listings"), run_date)


def refresh_recent_registry(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                            run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The registry as of a run date from the previous one and the day's sightings."""
    run_date = run_date or latest_run_date(spark, base_dir)
    sink = daily_sink(spark, base_dir, run_date, run_ts)
    return maintenance.refresh_registry(read_table(spark, base_dir, "recent_listings"), sink, run_date)


def recent_dedup_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing-days the 7-day rule admits over the whole history."""
    return maintenance.recent_dedup_backfill(market.sightings(_staged(spark, base_dir)))


def stale_production_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production listings not sighted for more than 7 days."""
    end_day = latest_run_date(spark, base_dir)
    return maintenance.stale_listings(read_table(spark, base_dir, "prod_listings"),
                                      market.sightings(_staged(spark, base_dir)), end_day)


# Quality and audit ----------------------------------------------------------

def _staged_for_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir).withColumn("car_model", F.col("model"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of every declared warehouse rule."""
    return quality.quality_report(_staged_for_rules(spark, base_dir), read_table(spark, base_dir, "batch_audit"))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows breaking row rules, with sorted reasons."""
    _, rejects = quality.split_rejects(_staged_for_rules(spark, base_dir))
    return rejects.select("listing_id", "car_model", "title", "price", "state", "url", "extracted_date", "reasons")


def column_profile(spark: SparkSession, base_dir: str, table: str = "raw_listings") -> DataFrame:
    """Type, non-null count and row count of every column of a table."""
    return quality.column_profile(read_table(spark, base_dir, table))


def layer_row_counts(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Row counts of raw, staged, rejected, production, current and image layers for reconciliation."""
    rows = raw(spark, base_dir)
    layers = {
        "raw": rows,
        "staged": staging.staged_rows(rows),
        "rejected_state": staging.rejected_state_rows(rows),
        "production": production_rows(spark, base_dir, run_ts),
        "current": current_listings(spark, base_dir, run_ts),
        "images": _images(spark, base_dir),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("layer"), "n")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_audit_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every (batch, job) from the append-only log."""
    return audit.latest_state(read_table(spark, base_dir, "batch_audit"))


def batch_run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, whether all four load jobs succeeded and which job stopped it."""
    return audit.run_health(batch_audit_latest(spark, base_dir))


def record_batch_audit(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       log_dir: str | None = None) -> DataFrame:
    """Append one ``load`` audit row per landed run date (its staged row count) to a copy of the log.

    Returns the log after the append: the existing attempts plus the new rows.
    """
    rows = raw(spark, base_dir)
    per = rows.groupBy("run_date").agg(F.count_if(F.col("state").isNotNull()).alias("__n"))
    bid = F.concat(F.lit("B"), F.date_format("run_date", "yyyyMMdd"), F.lit("-000-0000"))
    new = per.select(
        bid.alias("batch_id"), F.lit("load").alias("job_name"),
        ntz_literal(run_ts).alias("processed_time"),
        F.when(F.col("__n") > 0, F.lit("Success")).otherwise(F.lit("Failed")).alias("status"),
        F.col("__n").cast("decimal(18,0)").alias("row_count"),
    )
    path = (log_dir or work_dir(spark, "audit")) + "/batch_audit"
    append_audit(read_table(spark, base_dir, "batch_audit"), path)
    append_audit(new, path)
    return spark.read.schema(read_table(spark, base_dir, "batch_audit").schema).parquet(path)


# Market analytics -------------------------------------------------------------

def _sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.sightings(_staged(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, rows scraped before the file's run date and how late."""
    return market.late_rows_report(raw(spark, base_dir))


def repeated_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, exact repeated rows left by double landings."""
    return market.repeated_rows_report(raw(spark, base_dir))


def url_model_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose model disagrees with the model named in the URL."""
    return market.url_model_mismatch(raw(spark, base_dir))


def title_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose title year differs from the stated year."""
    return market.title_year_mismatch(raw(spark, base_dir))


def state_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of each state name and the main one."""
    return market.state_variants(_staged(spark, base_dir))


def listing_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sighting, sightings, days and first/last/lowest price per listing."""
    return market.listing_lifecycle(_sightings(spark, base_dir))


def price_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asking-price change of a listing with old and new price."""
    return market.price_change_history(_sightings(spark, base_dir))


def daily_new_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings first seen per day and model."""
    return market.daily_new_listings(_sightings(spark, base_dir))


def days_on_market(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per model and state, listings gone and how long they were listed."""
    return market.days_on_market(listing_lifecycle(spark, base_dir), current_listings(spark, base_dir, run_ts),
                                 latest_run_date(spark, base_dir))


def monthly_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and month, mean of each listing's last price that month."""
    return market.monthly_price_index(_sightings(spark, base_dir))


def weekly_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listings and rows per state and Monday-started week."""
    return market.weekly_state_counts(_sightings(spark, base_dir))


def seller_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dealer, private and other sellers per state from newest observations."""
    return market.seller_mix_by_state(_staged(spark, base_dir))


def installment_imputation_share(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per model, advertised, imputed and missing installments in production."""
    rows = staged_with_fallback(spark, base_dir, run_ts)
    prod = production.build_production(rows, keep_raw_installment=True)
    return market.installment_imputation_share(prod)


def model_year_price_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and year, count and mean/min/max price of current listings."""
    return market.model_year_price_curve(current_listings(spark, base_dir))


def variant_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and variant, count, mean price and mean mileage."""
    return market.variant_price_stats(current_listings(spark, base_dir))


def mileage_band_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and 20,000 km band, count and mean price."""
    return market.mileage_band_prices(current_listings(spark, base_dir))


def state_model_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's model mix and each model's regional spread."""
    return market.state_model_share(current_listings(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings more than 3 standard deviations from their model-year mean."""
    return market.price_outliers(current_listings(spark, base_dir))


def price_drop_leaderboard(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Listings with the largest fall from first to lowest price, top k."""
    return market.price_drop_leaderboard(listing_lifecycle(spark, base_dir), k)


def median_price_by_model_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median price per model, year and state."""
    return market.median_price(current_listings(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile per model and year."""
    return market.approx_price_quantiles(current_listings(spark, base_dir))


def approx_distinct_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate (DataSketches HLL) of distinct listings per run date and state, exact row counts."""
    return market.approx_distinct_listings(_staged(spark, base_dir))


def stratified_review_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of staged rows for review."""
    return market.stratified_review_sample(_staged(spark, base_dir), fraction, seed)


def fair_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-price regression of current listings with a held-out check."""
    return pricing.fair_price_model(current_listings(spark, base_dir))


def underpriced_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings at least 20% below their learned fair price."""
    return pricing.underpriced_listings(fair_price_model(spark, base_dir))


# Listings over time ---------------------------------------------------------

def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each listing's attributes with the time it was valid, to rebuild the market of a past day."""
    return history.listing_versions(_sightings(spark, base_dir))


def comparable_listings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar listings of every current listing, to judge its asking price."""
    return closest_listings(current_listings(spark, base_dir), k)


def dealer_inventory_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings in stock, added and gone per week, seller type and state."""
    return history.inventory_turnover(listing_lifecycle(spark, base_dir), market.newest_sellers(_staged(spark, base_dir)),
                                      latest_run_date(spark, base_dir))


def consolidate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One best-known record per listing from detail-form and card-form rows."""
    return best_known_fields(raw(spark, base_dir), read_table(spark, base_dir, "raw_cards"))


def vehicle_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's time on the market and price change across re-postings under new listing ids."""
    return history.vehicle_histories(market.timed_lifecycle(_sightings(spark, base_dir)), relisted_vehicle_groups(spark, base_dir))


def listing_price_elasticity(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """How asking-price drops relate to days on market, per model and state."""
    return history.price_elasticity(market.gone_listings(listing_lifecycle(spark, base_dir), current_listings(spark, base_dir, run_ts),
                                                         latest_run_date(spark, base_dir)))


# Extraction from stored pages -----------------------------------------------



def _pages(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "index_pages"), read_table(spark, base_dir, "detail_pages")


def latest_crawl_date(spark: SparkSession, base_dir: str) -> dt.date:
    """The newest day with a successful index-page fetch (one aggregated row)."""
    index = read_table(spark, base_dir, "index_pages")
    return index.filter(F.col("status") == 200).agg(F.max(F.to_date("fetched_at"))).first()[0]


def extract_daily_listings(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """One run date's stored pages to detail-form listings with reject reasons, landed as that day's raw files."""
    index, detail = _pages(spark, base_dir)
    run_date = run_date or latest_crawl_date(spark, base_dir)
    ensure_checkpoint_dir(spark)
    listings = extract.detail_listings(index, detail, run_date).checkpoint()
    root = out_dir or work_dir(spark, "extract")
    land_listings(listings, f"{root}/raw_files", f"{root}/extract_rejects", run_date)
    return listings


def extraction_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards per run date, model and reject reason, with shares."""
    index, detail = _pages(spark, base_dir)
    return extract.extraction_reject_summary(extract.detail_listings(index, detail))


def card_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    index, detail = _pages(spark, base_dir)
    return extract.card_listings(index, detail)


def extract_cards_csv(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      out_dir: str | None = None) -> DataFrame:
    """Land the card rows as CSV and return them as read back from the files."""
    cards = card_rows(spark, base_dir).drop("offer_price")
    path = files.write_cards_csv(cards, out_dir or work_dir(spark, "cards"), run_ts)
    return files.read_cards_csv(spark, path, cards.schema)


def card_detail_price_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose card-text price differs from the detail document's offer price."""
    return extract.card_detail_price_mismatch(card_rows(spark, base_dir))


def top_repeated_cards(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Listings on the most index cards (featured ads), top k."""
    return extract.top_repeated_cards(extract.card_texts(read_table(spark, base_dir, "index_pages")), k)


def page_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards per stored index page, failed and empty pages included."""
    return extract.page_yield(read_table(spark, base_dir, "index_pages"))


def crawl_coverage(spark: SparkSession, base_dir: str, model_keys=extract.DEFAULT_MODEL_KEYS, start: int = 1,
                   end: int = 133) -> DataFrame:
    """Expected index pages per crawl day and model, fetched and successful."""
    return extract.crawl_coverage(read_table(spark, base_dir, "index_pages"), model_keys, start, end)


def detail_refetch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail re-fetches whose extracted fields changed since the previous fetch of the URL."""
    return extract.refetch_changes(extract.refetched_documents(read_table(spark, base_dir, "detail_pages")))


def export_listings_json(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                         out_dir: str | None = None) -> DataFrame:
    """Write the staging rows as JSON records and return them as read back."""
    path = (out_dir or work_dir(spark, "export")) + "/listings_json"
    files.write_json_records(staging_rows(spark, base_dir, run_ts), path)
    return files.read_json_records(spark, path, STAGING)


# Streaming ------------------------------------------------------------------



def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_ingest_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw files streamed into staging exactly once."""
    out, ckpt = _stream_dirs(spark, "stream-ingest")
    streams.ingest_staging(spark, table_path(base_dir, "raw_listings"), out, ckpt)
    return streams.read_sink(spark, out, STAGING)


def stream_recent_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats of a listing within 7 days of event time suppressed in a stream."""
    out, ckpt = _stream_dirs(spark, "stream-dedup")
    streams.recent_dedup(spark, table_path(base_dir, "raw_listings"), out, ckpt)
    schema = "listing_id string, model string, price string, state string, run_date date, event_time timestamp_ntz"
    return spark.read.schema(schema).parquet(out)


def stream_extract_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail pages parsed into detail rows as a stream."""
    out, ckpt = _stream_dirs(spark, "stream-details")
    streams.extract_details(spark, table_path(base_dir, "detail_pages"), out, ckpt)
    return streams.read_sink(spark, out, streams.DETAIL_ROWS)


def stream_daily_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows and distinct listings per run date and state in a stream."""
    out, ckpt = _stream_dirs(spark, "stream-state-counts")
    streams.daily_state_counts(spark, table_path(base_dir, "raw_listings"), out, ckpt)
    return streams.state_counts_result(spark, out)


def stream_upsert_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-listings table merged per micro-batch in a stream."""
    out, ckpt = _stream_dirs(spark, "stream-upsert")
    streams.upsert_current(spark, table_path(base_dir, "raw_listings"), out, ckpt)
    return streams.current_result(spark, out)


def stream_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """An audit row per streaming micro-batch."""
    out, ckpt = _stream_dirs(spark, "stream-audit")
    audit_root = out + "_audit"
    streams.audited_ingest(spark, table_path(base_dir, "raw_listings"), out, audit_root, ckpt)
    return streams.read_audit(spark, audit_root)


# Whole-day runs and warehouse tables -------------------------------------------


def daily_run(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
              run_ts: dt.datetime = DEFAULT_RUN_TS, warehouse_dir: str | None = None) -> DataFrame:
    """Run one day end to end into a warehouse folder; returns production after the run."""
    index, detail = _pages(spark, base_dir)
    run_date = run_date or latest_crawl_date(spark, base_dir)
    wh = Warehouse(spark, warehouse_dir or work_dir(spark, "daily-run"))
    return run_day(spark, wh, index, detail, read_table(spark, base_dir, "recent_listings"),
                   read_table(spark, base_dir, "prod_listings"), run_date, run_ts)


def backfill_warehouse(spark: SparkSession, base_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Load the whole landed history into an empty warehouse; returns the production history."""
    return backfill(Warehouse(spark, warehouse_dir or work_dir(spark, "backfill")), raw(spark, base_dir), run_ts)


def create_warehouse_tables(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None,
                            drop: bool = False, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Create the layer tables when absent, load raw and staging rows into them, report their rows.

    With ``drop`` the tables are dropped from the catalog afterwards (their
    files stay), as they are without a ``warehouse_dir`` to keep them in.
    """
    wh = Warehouse(spark, warehouse_dir or work_dir(spark, "warehouse"), database=f"lotwise_{uuid.uuid4().hex[:8]}")
    names = wh.create_tables()
    wh.append_by_name("raw_listings", raw(spark, base_dir))
    wh.append_by_name("staging", staging_rows(spark, base_dir, run_ts))
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table_name"), F.lit(len(LAYERS[n].fields)).alias("n_columns"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Materialised before the tables may be dropped.
    result = out.checkpoint(eager=True)
    if drop or warehouse_dir is None:
        wh.drop_database()
    return result


def stream_recent_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact 7-day recent-listings rule applied to landed raw files as a stream: admitted listing-days."""
    out, ckpt = _stream_dirs(spark, "stream-rule")
    streams.recent_rule(spark, table_path(base_dir, "raw_listings"), out, ckpt)
    return streams.read_admitted(spark, out)
