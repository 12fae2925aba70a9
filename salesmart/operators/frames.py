"""General-purpose DataFrame transformation helpers."""

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for files and populated caches, high after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct."""
    return F.inline(F.array(*structs))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse
    a document once per predicate. Spark does not push such filters through a generator.
    """
    return rows.select("*", explode_structs([make_struct(**columns)]))


def with_json_object(rows: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse `json_col` into a `document` struct of `fields_ddl`; null unless it is one JSON object."""
    return _with_parsed_json(
        rows, json_col, f"struct<{fields_ddl}, _end: string>", '{"_end":"%s"}', "._end"
    )


def with_json_array(rows: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into a `document` array of strings; null unless it is one JSON array."""
    return _with_parsed_json(rows, json_col, "array<string>", '["%s"]', "")


def parse_json(json_col: Column, schema: str) -> Column:
    """Call `from_json` with its non-standard JSON extensions disabled."""
    return F.from_json(json_col, schema, _STRICT_JSON)


def _with_parsed_json(
    rows: DataFrame,
    json_col: str,
    schema: str,
    sentinel_template: str,
    sentinel_path: str,
) -> DataFrame:
    """Parse JSON and reject trailing content, which `from_json` ignores. The input is parsed as the
    first of two array elements; the second holds a random sentinel that the input cannot forge.
    """
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit("["), F.col(json_col), F.lit(f",{sentinel_template % sentinel}]")
    )
    parsed_df = evaluate_once(
        rows, _values=parse_json(wrapped_json, f"array<{schema}>")
    )
    is_valid = F.expr(f"CAST(get(_values, 1){sentinel_path} AS string)").isin(
        sentinel, f"[{sentinel}]"
    )
    return parsed_df.withColumn("document", F.when(is_valid, F.get("_values", 0))).drop(
        "_values"
    )
