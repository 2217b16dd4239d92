"""Parses JSON recipes and rejects malformed ones before any data is read.

Each section parser handles one JSON object, and its parameters map to that object's fields.
Missing required fields and unknown fields raise an error; empty values are treated as absent.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import posixpath
import re
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from factmill.errors import RecipeError
from factmill.functions.expressions import (
    EXACT_DECIMAL_TYPE,
    NamedExpression,
    parse_column_names,
    parse_named_expressions,
    validate_choice,
)
from factmill.model import FactSpec, check_fact_id
from factmill.operators.blend_join import JoinRule
from factmill.operators.blend_window import WindowColumn, WindowRule
from factmill.operators.coarsen import Coarsening, maxima, build_presence_flags
from factmill.operators.collect import CollectRule
from factmill.operators.crowds import RankingCriterion
from factmill.operators.dedup import Deduplication
from factmill.operators.pairing import AsOf, ByKey, InRange, Pairing
from factmill.operators.rollup import Rollup
from factmill.operators.stamps import SCOPES
from factmill.operators.union import Branch, UnionRule
from factmill.plans.recipes import (
    BlendJoin,
    BlendWindow,
    ChopRollup,
    CollectFact,
    CollectUnion,
    Recipe,
)
from factmill.sources.files import Folder

RecipeLike = Recipe | Mapping[str, Any] | str
Built = TypeVar("Built")

# As a preference or aggregation, this keyword selects the maximum of each column independently.
ARBITRARY = "arbitrary"

_SAME_AS = re.compile(r'\s*\{\s*"same_as"\s*:\s*"([^"]+)"\s*\}\s*')


def read_recipe(recipe: RecipeLike, name: str | None = None) -> Recipe:
    """Parse a recipe from JSON text or an equivalent dict. ``name`` appears in logs and errors."""
    if isinstance(recipe, Recipe):
        return recipe
    try:
        document = json.loads(recipe) if isinstance(recipe, str) else recipe
        digest = hashlib.sha256(json.dumps(document, default=str).encode()).hexdigest()[
            :16
        ]
        return _parse_section("recipe", _parse_recipe, document, name, digest)
    except (RecipeError, json.JSONDecodeError) as error:
        raise RecipeError(f"{name}: {error}" if name else str(error)) from None


def read_recipe_file(spark: SparkSession, path: str) -> Recipe:
    """Load a recipe from a JSON file on any file system that Spark can read.

    A file containing only ``{"same_as": path}`` is an alias for the recipe file at that relative
    path, which lets several folders share a recipe.
    """
    parent_path, name = posixpath.split(path)
    folder = Folder(spark, parent_path or ".")
    if not folder.holds(name):
        raise RecipeError(f"there is no recipe file {path}")
    text = folder.read_text(name)
    if alias_match := _SAME_AS.fullmatch(text):
        if not folder.holds(alias_match[1]):
            raise RecipeError(f"{name}: there is no recipe file {alias_match[1]}")
        text = folder.read_text(alias_match[1])
    return read_recipe(text, name)


def read_recipe_folder(spark: SparkSession, path: str) -> list[Recipe]:
    """Load the recipes from a folder's ``.json`` files, sorted by file name."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise RecipeError(f"there is no recipe folder {path}")
    names = [name for name in folder.names() if name.endswith(".json")]
    return [read_recipe_file(spark, f"{folder.path}/{name}") for name in names]


def _parse_section(
    section: str, parser: Callable[..., Built], fields: Any, *context: Any
) -> Built:
    if not isinstance(fields, Mapping):
        raise RecipeError(f"{section} must be an object, not {fields!r}")
    kwargs = {
        key: value for key, value in fields.items() if value not in (None, "", [], {})
    }
    try:
        inspect.signature(parser).bind(*context, **kwargs)
    except TypeError as error:
        message = (
            str(error).replace("keyword argument", "field").replace("argument", "field")
        )
        raise RecipeError(f"{section}: {message}") from None
    return parser(*context, **kwargs)


def _parse_optional_section(
    section: str, parser: Callable[..., Built], fields: Any
) -> Built | None:
    return _parse_section(section, parser, fields) if fields else None


def _parse_recipe(
    name,
    digest,
    /,
    recipe_type,
    target_fact,
    ingredients,
    source_fact=None,
    description=None,
) -> Recipe:
    recipe_cls, parse_ingredients = _RECIPE_TYPES[
        validate_choice("recipe type", recipe_type, _RECIPE_TYPES)
    ]
    kwargs = _parse_section("ingredients", parse_ingredients, ingredients, target_fact)
    if recipe_cls is BlendJoin:
        kwargs["source_id"] = check_fact_id(source_fact)
    return recipe_cls(name=name or recipe_type, digest=digest, **kwargs)


def _parse_collect_fact(
    target,
    /,
    expression_extract,
    expression_extract_outer=None,
    filter_conjunctions=(),
    incremental_update_on=None,
    incremental_raw_column=None,
    deduplication=None,
    coarsening=None,
    quarantine=None,
    float_type=EXACT_DECIMAL_TYPE,
) -> dict:
    source_raw, columns, lateral = _parse_section(
        "expression_extract", _parse_extract, expression_extract
    )
    rule = CollectRule(
        columns=columns,
        derived=_parse_optional_section(
            "expression_extract_outer", _parse_derived_columns, expression_extract_outer
        )
        or (),
        filters=_parse_predicates(filter_conjunctions),
        range_on=incremental_update_on,
        deduplication=_parse_optional_section(
            "deduplication", _parse_deduplication, deduplication
        ),
        coarsening=_parse_optional_section("coarsening", _parse_coarsening, coarsening),
        raw_range_on=incremental_raw_column,
        quarantine=quarantine or {},
        lateral=lateral,
        float_type=float_type,
    )
    return {
        "target": _parse_section("target_fact", _parse_fact_spec, target),
        "source_raw": source_raw,
        "rule": rule,
    }


def _parse_collect_union(
    target, /, nested_union_all_list, filter=None, deduplicate=None, scope="delta"
) -> dict:
    rule = UnionRule(
        branches=[
            _parse_section("union branch", _parse_branch, branch)
            for branch in nested_union_all_list
        ],
        filters=_parse_optional_section("filter", _parse_filter, filter) or (),
        deduplication=_parse_optional_section(
            "deduplicate", _parse_deduplication, deduplicate
        ),
        scope=scope,
    )
    return {
        "target": _parse_section("target_fact", _parse_fact_spec, target),
        "rule": rule,
    }


def _parse_blend_join(
    target,
    /,
    matched_expressions,
    conjunctions=(),
    match_preferences=(),
    from_source_to_target_mapping="all",
    at_target_choose_sources="single",
    target_collapse_aggregations=(),
    in_range=None,
    as_of=None,
    target_grain=(),
    carry="maxima",
    scope="delta",
    only_changes=False,
    float_type=EXACT_DECIMAL_TYPE,
) -> dict:
    mapping = from_source_to_target_mapping.lower()
    rule = JoinRule(
        payload=parse_named_expressions(matched_expressions),
        conditions=_parse_predicates(conjunctions),
        preferences=_parse_list(match_preferences),
        mapping=mapping,
        choice=at_target_choose_sources.lower(),
        aggregations=parse_named_expressions(target_collapse_aggregations),
        carry=carry,
        pairing=_parse_pairing(
            in_range, as_of, chooser="source" if mapping == "best" else "target"
        ),
        target_grain=parse_named_expressions(target_grain),
        scope=scope,
        only_changes=only_changes,
        float_type=float_type,
    )
    return {"target": check_fact_id(target), "rule": rule}


def _parse_blend_window(
    target, /, window_expression_list, partition_by=(), order_by=(), scope="full"
) -> dict:
    columns = [
        _parse_section("window column", WindowColumn, entry)
        for entry in window_expression_list
    ]
    rule = WindowRule(columns, partition_by, order_by)
    return {
        "target": check_fact_id(target),
        "rule": rule,
        "scope": validate_choice("scope", scope, SCOPES),
    }


def _parse_chop_rollup(
    target,
    /,
    source_fact,
    date_expression,
    aggregations,
    entity=(),
    date_alias=None,
    expire_expression=None,
    expire_alias=None,
    having_filter=(),
    expression_extract=None,
    filter=None,
    histogram_of=(),
    scope="delta",
    retract=False,
) -> dict:
    time_columns = _parse_time_columns(
        date_expression, date_alias, expire_expression, expire_alias
    )
    rule = Rollup(
        grain=[*parse_named_expressions(entity), *time_columns],
        aggregations=parse_named_expressions(aggregations),
        having=_parse_predicates(having_filter),
        derived=_parse_optional_section(
            "expression_extract", _parse_derived_columns, expression_extract
        )
        or (),
        filters=_parse_optional_section("filter", _parse_filter, filter) or (),
        histogram_of=parse_column_names(histogram_of),
        scope=scope,
    )
    # The rollup grain defines the key, overriding any key fields in `target_fact`.
    key_fields = {
        "entity": [entry.name for entry in parse_named_expressions(entity)],
        "entity_and_dims": None,
        "date": time_columns[0].name,
        "expire": time_columns[1].name if expire_expression else None,
    }
    spec = _parse_section(
        "target_fact",
        _parse_fact_spec,
        target | key_fields if isinstance(target, dict) else target,
    )
    source_id = check_fact_id(source_fact)
    return {"target": spec, "source_id": source_id, "rule": rule, "retract": retract}


_RECIPE_TYPES = {
    "collect_fact": (CollectFact, _parse_collect_fact),
    "collect_union": (CollectUnion, _parse_collect_union),
    "blend_join": (BlendJoin, _parse_blend_join),
    "blend_window": (BlendWindow, _parse_blend_window),
    "chop_rollup": (ChopRollup, _parse_chop_rollup),
}


def _parse_fact_spec(
    id, date, entity=(), entity_and_dims=(), expire=None, period="month", row_ids=False
) -> FactSpec:
    time_columns = parse_column_names([date, expire] if expire else [date])
    entity_columns = tuple(
        parse_column_names(entity) + parse_column_names(entity_and_dims)
    )
    return FactSpec(id, entity_columns, *time_columns, period=period, row_ids=row_ids)


def _parse_extract(
    source_raw, expression_list, lateral=None
) -> tuple[str, list[NamedExpression], str | None]:
    return source_raw, parse_named_expressions(expression_list), lateral


def _parse_derived_columns(expression_list=()) -> list[NamedExpression]:
    return parse_named_expressions(expression_list)


def _parse_branch(source_fact, expression_list, lateral=None) -> Branch:
    return Branch(check_fact_id(source_fact), expression_list, lateral)


def _parse_filter(conjunctions=()) -> list[str]:
    return _parse_predicates(conjunctions)


def _parse_predicates(entries) -> list[str]:
    """Parse SQL predicates given as plain strings or as ``{"filter_expression": text}``."""
    return [
        (
            _parse_section("filter", lambda filter_expression: filter_expression, entry)
            if isinstance(entry, Mapping)
            else entry
        )
        for entry in _parse_list(entries)
    ]


def _parse_list(entries) -> list:
    if not isinstance(entries, (list, tuple)):
        raise RecipeError(f"expected a list, not {entries!r}")
    return list(entries)


def _parse_deduplication(grouping_key, preference=ARBITRARY) -> Deduplication:
    ordering = None if _is_arbitrary(preference) else preference
    return Deduplication(parse_named_expressions(grouping_key), ordering)


def _is_arbitrary(value) -> bool:
    return isinstance(value, str) and value.strip().lower() == ARBITRARY


def _parse_coarsening(
    entity_and_dims=(),
    date_expression=None,
    date_alias=None,
    expire_expression=None,
    expire_alias=None,
    aggregations=(),
) -> Coarsening:
    time_columns = _parse_time_columns(
        date_expression, date_alias, expire_expression, expire_alias
    )
    grain = parse_named_expressions(
        [*parse_named_expressions(entity_and_dims), *time_columns]
    )
    if _is_arbitrary(aggregations):
        return Coarsening(grain)
    if not isinstance(aggregations, Mapping):
        aggregations = [
            agg
            for entry in _parse_list(aggregations)
            for agg in _parse_aggregations(entry)
        ]
    return Coarsening(grain, parse_named_expressions(aggregations))


def _parse_time_columns(
    date_expression, date_alias, expire_expression, expire_alias
) -> list[NamedExpression]:
    pairs = ((date_expression, date_alias), (expire_expression, expire_alias))
    return [
        NamedExpression.of(expression, alias)
        for expression, alias in pairs
        if expression
    ]


def _parse_aggregations(entry) -> list[NamedExpression]:
    if not isinstance(entry, Mapping) or not entry.get("apply"):
        return parse_named_expressions([entry])
    parsers = {
        ARBITRARY: _parse_max_aggregations,
        "unpivot": _parse_presence_flags,
        "flags": _parse_presence_flags,
    }
    return _parse_section(
        "aggregation", parsers[validate_choice("apply", entry["apply"], parsers)], entry
    )


def _parse_max_aggregations(apply, column_list) -> list[NamedExpression]:
    return maxima(column_list)


def _parse_presence_flags(
    apply, cat_column, val_list, alias_prefix=""
) -> list[NamedExpression]:
    return build_presence_flags(cat_column, _parse_list(val_list), alias_prefix)


def _parse_pairing(in_range, as_of, chooser: str) -> Pairing:
    if in_range and as_of:
        raise RecipeError("a blend takes either `in_range` or `as_of`, not both")
    if in_range:
        return _parse_section("in_range", _parse_in_range, in_range)
    return _parse_section("as_of", _parse_as_of, as_of, chooser) if as_of else ByKey()


def _parse_in_range(
    time_of, time, start, end, cell=None, on=(), contenders=()
) -> InRange:
    ranking_criteria = [
        _parse_section("contender", RankingCriterion, entry)
        for entry in _parse_list(contenders)
    ]
    return InRange(
        time_of, time, start, end, cell, parse_column_names(on), ranking_criteria
    )


def _parse_as_of(
    chooser,
    /,
    target_time,
    source_time,
    on=(),
    source_on=(),
    direction="backward",
    within=None,
    prefer=(),
) -> AsOf:
    join_keys = parse_column_names(on), parse_column_names(source_on) or None
    return AsOf(
        chooser, target_time, source_time, *join_keys, direction, within, prefer
    )
