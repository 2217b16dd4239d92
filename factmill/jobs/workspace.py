"""Shared job setup: raw schemas, the reporting year, bundled recipes, and runner/draft helpers."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factmill.errors import RecipeError
from factmill.model import RUN_ID, Run
from factmill.plans.draft import Draft
from factmill.plans.reading import read_recipe
from factmill.plans.recipes import Recipe
from factmill.plans.runner import Runner
from factmill.session import configure
from factmill.sources.raw import RawTables, file_tables
from factmill.sources.scratch import new_scratch_path

YEAR_2020 = Run.between(1, "2020-01-01", "2021-01-01")
MID_YEAR = dt.date(2020, 7, 1)

RECIPES = Path(__file__).resolve().parent / "recipes"
DAILY_FLOW = f"file://{RECIPES / 'daily_flow'}"
AGENT_TRACK_RECORD = f"file://{RECIPES / 'agent_track_record'}"
CUSTOMER_MONTHS = f"file://{RECIPES / 'customer_months'}"
RECORDINGS_BY_TIME = f"file://{RECIPES / 'recordings_by_time'}"

RAW_SCHEMAS = {
    "calltable": "call_id string, call_start_epoch bigint, call_duration int, customer_id string,"
    " agent_id string, loaded_at timestamp",
    "calldispositions": "disposition_epoch bigint, customer_id string, agent_id string,"
    " disp_code string, loaded_at timestamp",
    "outcomes": "outcome_date date, customer_id string, outcome_code string, loaded_at timestamp",
    "crm": "data_date date, customer_id string, customer_cat_attrib string,"
    " customer_num_attrib decimal(38,10), loaded_at timestamp",
    "product_ownership": "customer_id string, product_id string, subscription_date date,"
    " deactivation_date date, loaded_at timestamp",
    "agent_roster": "agent_id string, team_id string, site string, valid_from date, valid_to date",
    "dialer_lines": "line_id bigint, line_text string",
    "campaigns": "campaign_id bigint, campaign_name string, start_date date, end_date date,"
    " priority int",
}


def get_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Return the raw tables in ``data_dir``, each stored as a Parquet file or directory."""
    return file_tables(configure(spark), data_dir, schemas=RAW_SCHEMAS)


def run_for_months(first_month: int, last_month: int, *, run_id: int) -> Run:
    """Return a run covering an inclusive range of months in the reporting year."""
    year = YEAR_2020.start.year
    return Run(
        run_id,
        dt.date(year, first_month, 1),
        dt.date(year + last_month // 12, last_month % 12 + 1, 1),
    )


def load_recipe_document(name: str, **ingredients) -> dict:
    """Load a bundled recipe as a mutable dict, overriding the given ingredients.

    ``name`` is the recipe's file name without its directory, ordering prefix or extension.
    """
    for path in RECIPES.rglob("*.json"):
        if path.stem.lstrip("0123456789_") == name:
            document = json.loads(path.read_text(encoding="utf-8"))
            document["ingredients"].update(ingredients)
            return document
    raise RecipeError(f"there is no shipped recipe {name!r}")


def recipe(name: str, **ingredients) -> Recipe:
    """Load and parse a bundled recipe, overriding the given ingredients."""
    return read_recipe(load_recipe_document(name, **ingredients), name)


def recipes(*names: str) -> list[Recipe]:
    return [recipe(name) for name in names]


def build_outcome_amounts_recipe() -> dict:
    """Build a recipe for distinct amounts, which cannot be derived from the ``outcomes`` sums."""
    dedup_config = {"grouping_key": "customer_id, amount, date_outcome"}
    document = load_recipe_document(
        "collect_outcomes", coarsening=None, deduplication=dedup_config
    )
    document["target_fact"].update(id="outcome_amounts", entity="customer_id, amount")
    return document


def create_runner(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> Runner:
    """Create a runner over the raw tables. ``namespace`` defaults to a new shared scratch path."""
    return Runner(
        spark,
        namespace or new_scratch_path(spark, "facts"),
        get_raw_tables(spark, data_dir),
    )


def draft(spark: SparkSession, data_dir: str, run: Run, *recipe_names: str) -> Draft:
    """Apply the named recipes to the raw tables without persisting the resulting facts."""
    return Draft(spark, get_raw_tables(spark, data_dir), run).apply(
        *recipes(*recipe_names)
    )


def compute_fact(
    spark: SparkSession, data_dir: str, run: Run, *recipe_names: str
) -> DataFrame:
    """Compute the last recipe's target fact without persisting it, and drop the run ID column."""
    return (
        draft(spark, data_dir, run, *recipe_names)
        .read(recipe(recipe_names[-1]).target_id)
        .drop(RUN_ID)
    )
