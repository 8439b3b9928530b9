"""Physical-plan properties: where Python runs, how windows partition, what the scans read."""

from __future__ import annotations

import pytest

from lotwise.plans import jobs
from lotwise.schemas import RAW_LISTINGS

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

# Jobs that read stored HTML cards need the Python parser; nothing else may run Python.
CARD_JOBS = {"top_repeated_cards", "page_yield"}

# These match cards with details in an ordered pass that is stored before the plan goes on.
DETAIL_JOBS = {"card_rows", "card_detail_price_mismatch", "extraction_reject_summary"}

PLAIN_JOBS = [
    "staging_rows", "snapshot", "production_rows", "current_listings", "regional_price_gap",
    "regional_price_gap_all_models", "price_band_heatmap", "price_band_heatmap_all_models", "listing_lifecycle",
    "weekly_state_counts", "seller_mix_by_state", "quality_report", "batch_audit_latest", "batch_run_health",
    "late_rows_report", "repeated_rows_report", "monthly_price_index", "orphan_images", "image_count_stats",
    "median_price_by_model_year", "approx_distinct_listings", "stage_new_listings", "refresh_recent_registry",
    "upsert_current_listings", "detail_refetch_changes", "crawl_coverage", "recent_dedup_backfill",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


# A single partition may only receive one partial aggregate per task or a bounded limit.
BOUNDED_INPUTS = ("partial_", "TakeOrderedAndProject", "LocalLimit", "CollectLimit")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_single_partition_over_rows(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name
    for child in _single_partition_inputs(plan):
        assert any(tag in child for tag in BOUNDED_INPUTS), (name, child)


@pytest.mark.parametrize("name", sorted(CARD_JOBS))
def test_card_jobs_use_arrow_batches(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", sorted(DETAIL_JOBS))
def test_details_are_read_without_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "ExistingRDD" in plan and not any(node in plan for node in PYTHON_NODES)


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    plan = _plan(jobs.regional_price_gap(spark, sf_small))
    assert "PushedFilters: [IsNotNull(state), In(model, [Myvi,myvi])" in plan
    assert "ReadSchema: struct<model:string,year:string,price:string,state:string>" in plan
