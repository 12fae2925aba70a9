"""Parse annual GDP growth payloads, each a JSON array of pagination metadata and an item list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_decimal, parse_year
from salesmart.operators.frames import (
    evaluate_once,
    parse_json,
    make_struct,
    with_json_array,
)

# Field names in the source feed.
COUNTRY_FIELD = "countryiso3code"
YEAR_FIELD = "date"
VALUE_FIELD = "value"


def parse_indicator_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse `body` into `figures`, an array of typed country-year structs, and a `problem` column.

    Each payload is accepted or rejected as a whole, so exactly one of the two columns is null.
    Items with a null value are not yet published and are skipped regardless of their other fields.
    """
    # Parse items as maps to distinguish null fields from missing ones.
    items = parse_json(F.get("document", 1), "array<map<string, string>>")
    # A single object or a JSON-encoded string would also parse as an array.
    is_array = (F.size("items") == 0) | F.get_json_object("body", "$[1][0]").isNotNull()
    figures = F.when(
        is_array, F.transform(F.filter("items", _is_published), _parse_figure)
    )
    items_df = evaluate_once(with_json_array(payloads_df, "body"), items=items)
    parsed_df = evaluate_once(items_df, figures=figures)
    error_reason = (
        F.when(F.isnull("document"), "not readable JSON")
        .when(F.isnull("figures"), "no list of items")
        .when(F.exists("figures", _is_malformed), "bad item")
    )
    return evaluate_once(parsed_df, problem=error_reason).select(
        "payload_id",
        "fetched_at",
        F.when(F.isnull("problem"), F.col("figures")).alias("figures"),
        "problem",
    )


def flatten_indicator(payloads_df: DataFrame) -> DataFrame:
    """Return one typed row per published figure in each valid payload."""
    parsed_df = parse_indicator_payloads(payloads_df)
    return parsed_df.select("payload_id", "fetched_at", F.inline("figures"))


def _get_field(item: Column, name: str) -> Column:
    """Return a field's value, using the last one for duplicate keys as other JSON parsers do."""
    return F.try_element_at(
        F.map_values(F.map_filter(item, lambda key, _: key == name)), F.lit(-1)
    )


def _is_published(item: Column) -> Column:
    """Return true unless the value is explicitly null, so malformed items reach validation."""
    is_missing = item.isNull() | ~F.map_contains_key(item, VALUE_FIELD)
    return is_missing | _get_field(item, VALUE_FIELD).isNotNull()


def _parse_figure(item: Column) -> Column:
    """Parse an item into a typed struct. A malformed item yields a null date or value."""
    return make_struct(
        country_code=_get_field(item, COUNTRY_FIELD),
        date=F.when(
            F.map_contains_key(item, COUNTRY_FIELD),
            parse_year(_get_field(item, YEAR_FIELD)),
        ),
        gdp_growth=parse_decimal(_get_field(item, VALUE_FIELD)),
    )


def _is_malformed(figure: Column) -> Column:
    return figure["date"].isNull() | figure["gdp_growth"].isNull()
