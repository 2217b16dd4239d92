"""Register SQL and Python UDFs that recipe expressions can call by name."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Digits with optional surrounding spaces, sign, decimal point and exponent.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Check the magnitude as a double first: casting `1e-9999999` to a decimal takes seconds.
_READ_AMOUNT_SQL = f"""
    case
        when not rlike(text, r'{_DECIMAL_PATTERN}') then null
        when abs(try_cast(text as double)) < 1e-11 then 0
        else try_cast(text as decimal(20,10))
    end
"""


def register_sql_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    """Register a SQL UDF. Spark inlines it, so it is as fast as a built-in expression.

    With ``return_type="table(...)"`` and a query as the body, this defines a table-valued function
    that a recipe can call in ``lateral``.
    """
    spark.sql(
        f"create or replace temporary function {signature} returns {return_type} return {body}"
    )


def register_python_function(spark: SparkSession, name: str, udf: Callable) -> None:
    """Register a scalar or aggregate UDF created with ``pandas_udf`` or ``arrow_udf``.

    The function is pickled by value, so its module does not need to be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[udf.func.__module__])
    spark.udf.register(name, udf)


def register_standard_functions(spark: SparkSession) -> None:
    """Define ``read_amount(text)``: a decimal number below 1e10 in magnitude, else null."""
    if not spark.catalog.functionExists("read_amount"):
        register_sql_function(
            spark, "read_amount(text string)", "decimal(38,10)", _READ_AMOUNT_SQL
        )
