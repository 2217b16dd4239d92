"""Exceptions raised for invalid recipes and for data that would corrupt a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame


class FactmillError(Exception):
    """Base class for all factmill exceptions."""


class RecipeError(FactmillError, ValueError):
    """A recipe or an operator argument is malformed."""


class UnknownFactError(FactmillError, LookupError):
    """No fact table with the requested id exists in the namespace."""


class ConcurrentWriteError(FactmillError):
    """Another writer modified the fact table while this write was being prepared."""


class FactKeyError(FactmillError):
    """A batch has a null or duplicate key. ``violations`` lists the offending keys."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


class AmbiguousMatchError(FactmillError):
    """A blend that allows one source row per target row found multiple matches.

    ``matches`` contains the target key and payload of every match; ``conflicts`` contains the key
    and ``n_sources`` of each target row with more than one match.
    """

    def __init__(self, message: str, matches: DataFrame, conflicts: DataFrame):
        super().__init__(message)
        self.matches = matches
        self.conflicts = conflicts
