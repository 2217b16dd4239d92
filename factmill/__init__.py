"""Build and maintain keyed, timestamped fact tables from raw tables on Spark."""

from factmill.errors import (
    AmbiguousMatchError,
    ConcurrentWriteError,
    FactKeyError,
    FactmillError,
    RecipeError,
    UnknownFactError,
)
from factmill.model import Fact, FactSpec, Keyed, Run
from factmill.plans.draft import Draft
from factmill.plans.reading import read_recipe, read_recipe_folder
from factmill.plans.runner import Runner
from factmill.session import build_session, configure
from factmill.sources.store import FactStore

__all__ = [
    "AmbiguousMatchError",
    "ConcurrentWriteError",
    "Draft",
    "Fact",
    "FactKeyError",
    "FactSpec",
    "FactStore",
    "FactmillError",
    "Keyed",
    "RecipeError",
    "Run",
    "Runner",
    "UnknownFactError",
    "build_session",
    "configure",
    "read_recipe",
    "read_recipe_folder",
]
