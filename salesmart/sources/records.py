"""Parse transactions that arrive as JSON strings, one object per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from salesmart.operators.frames import evaluate_once, with_json_object
from salesmart.sources.tables import TRANSACTION_COLUMNS

OK = "ok"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"

# Read every field as a string first. Non-string values are returned as JSON text.
_FIELDS_DDL = ", ".join(f"{name}: string" for name in TRANSACTION_COLUMNS)


def parse_records(records_df: DataFrame) -> DataFrame:
    """Add the nine transaction columns parsed from `body`, plus a `status` column.

    A body that is not a JSON object is `MALFORMED`. An unparseable date or number becomes null and
    marks the record as `BAD_VALUE`; its other fields are preserved. Missing fields, nulls and a
    revenue of "NaN" become null without an error. Business rule ranges are not validated here.
    """
    raw_columns = {name: F.col("document")[name] for name in TRANSACTION_COLUMNS}
    typed_columns = {
        "date": parse_timestamp(raw_columns["date"]),
        "revenue_usd": parse_decimal(raw_columns["revenue_usd"]),
        "units_sold": parse_integer(raw_columns["units_sold"], "int"),
    }
    has_parse_error = (
        (F.isnull("date") & raw_columns["date"].isNotNull())
        | (F.isnull("revenue_usd") & (raw_columns["revenue_usd"] != "NaN"))
        | (F.isnull("units_sold") & raw_columns["units_sold"].isNotNull())
    )
    status = (
        F.when(F.isnull("document"), MALFORMED)
        .when(has_parse_error, BAD_VALUE)
        .otherwise(OK)
    )
    return evaluate_once(
        with_json_object(records_df, "body", _FIELDS_DDL),
        **(raw_columns | typed_columns),
    ).select(*records_df.columns, *TRANSACTION_COLUMNS, status.alias("status"))
