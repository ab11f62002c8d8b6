"""Transport-agnostic encoding and decoding of ticket messages, which are JSON objects with 41 fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.parsing import (
    decimal_number,
    zero_to_null,
    number,
    plain_moment,
)
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.schemas import MESSAGE_FIELDS
from kerbline.sources.sinks import UNSORTED_WRITE_SETTINGS
from kerbline.streaming.feed import DEFAULT_FEED, Feed, read_message_stream
from kerbline.streaming.job import StreamJob

DECODED_MESSAGES = "decoded_messages"

# Placeholder strings that producers send for missing values.
NULL_STRINGS = ("NaN", "nan", "None")

# Matches a key's closing quote followed by an unquoted numeric value. In JSON, a quote after a letter or digit always
# closes a string, so this cannot match inside one.
_UNQUOTED_NUMBER_PATTERN = r'"(?<=\w")(\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+|NaN|-?Infinity)'

_REQUIRED_FIELDS = ("summons_number", "issue_date")
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_FIELD_PARSERS = {
    "summons_number": number,
    "issue_date": plain_moment,
    "violation_code": number,
    "violation_county": lambda col: parse_borough_code(
        number(col).cast("string"), "digit"
    ),
    "street_code": lambda col: zero_to_null(number(col)),
    "latitude": decimal_number,
    "longitude": decimal_number,
}


def payload() -> Column:
    """Serialize the message field columns to a JSON object, including null fields."""
    return to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})


def decode_messages(
    messages_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add each message's ``status`` and the requested fields, which are null unless the status is ``ok``.

    The summons number, issue date, codes and coordinates are parsed to their types, and the county is decoded to
    ``borough``. Consumers should request only the fields they need, since the parser skips the rest.
    """
    fields = list(dict.fromkeys([*_REQUIRED_FIELDS, *fields]))
    typed_fields = [name for name in fields if name in _FIELD_PARSERS]
    typed_df = _with_typed_fields(
        _with_parsed_record(messages_df, fields), typed_fields
    )
    status = (
        when(isnull("_record"), "bad_json")
        .when(isnull("_summons_number"), "bad_summons")
        .when(isnull("_issue_date"), "bad_date")
        .otherwise("ok")
    )
    field_exprs = {name: _build_raw_field_sql(name) for name in fields}
    field_exprs |= {
        "borough" if name == "violation_county" else name: f"_{name}"
        for name in typed_fields
    }
    output_exprs = (
        f"if(status = 'ok', {expr}, NULL) AS {name}"
        for name, expr in field_exprs.items()
    )
    return typed_df.withColumn("status", status).selectExpr(
        *messages_df.columns, "status", *output_exprs
    )


def read_valid_messages(
    spark: SparkSession, data_dir: str, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Read the stream of valid messages, decoding the required fields and the requested ``fields``."""
    return decode_messages(read_message_stream(spark, data_dir, feed), fields).filter(
        "status = 'ok'"
    )


def stream_decode_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Decode the topic's JSON into typed records with all message fields, and quarantine invalid messages.

    The table is partitioned by ``status``: valid records go under ``ok``, and invalid messages go under their
    failure reason with the raw payload. A single sink commits both, so every message is stored exactly once.
    """
    job = StreamJob(spark, DECODED_MESSAGES, out_dir, feed)
    decoded_df = decode_messages(read_message_stream(spark, data_dir, feed))
    records_df = decoded_df.withColumn(
        "payload", F.expr("if(status = 'ok', NULL, payload)")
    )
    job.run(
        records_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", job.folder),
        UNSORTED_WRITE_SETTINGS,
    )
    output_columns = "summons_number issue_date borough street_code latitude longitude violation_code plate_id street_name"
    return (
        spark.read.schema(records_df.schema)
        .parquet(job.folder)
        .select("message_id", "status", *output_columns.split())
    )


def _with_parsed_record(messages_df: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_record``, a struct of string fields that is null unless the payload is exactly one JSON object."""
    # Quote numbers to preserve their original text; the parser would otherwise normalize 14.00 to 14.0.
    quoted_payload = regexp_replace("payload", _UNQUOTED_NUMBER_PATTERN, '"$1"$2"')
    # from_json ignores trailing content, so wrap the payload in an array followed by a sentinel it cannot contain
    # (its own hash). The payload is a single complete value only if the sentinel is the second and last element.
    sentinel = xxhash64("payload")
    wrapped_payload = concat(
        lit("["), quoted_payload, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    record_schema = ", ".join(f"{name} string" for name in (*fields, "_seal"))
    parsed_values = from_json(
        wrapped_payload, f"array<struct<{record_schema}>>", _JSON_OPTIONS
    )
    is_single_value = (array_size("_values") == 2) & (
        get("_values", 1)["_seal"] == sentinel.cast("string")
    )
    return with_columns_no_pushdown(
        messages_df.withColumn("_values", parsed_values),
        {"_record": when(is_single_value, get("_values", 0))},
    )


def _build_raw_field_sql(name: str) -> str:
    """Build the SQL for a field's raw string value, mapping ``NULL_STRINGS`` to null."""
    return f"if(_record.{name} IN {NULL_STRINGS}, NULL, _record.{name})"


def _with_typed_fields(records_df: DataFrame, fields: list[str]) -> DataFrame:
    """Add each field's typed value as ``_<name>``. A coordinate pair is set to null unless both values are in range."""
    raw_df = records_df.withColumns(
        {f"_{name}": F.expr(_build_raw_field_sql(name)) for name in fields}
    )
    typed_df = with_columns_no_pushdown(
        raw_df, {f"_{name}": _FIELD_PARSERS[name](F.col(f"_{name}")) for name in fields}
    )
    if not {"latitude", "longitude"} <= set(fields):
        return typed_df
    has_valid_coordinates = F.expr("abs(_latitude) <= 90 AND abs(_longitude) <= 180")
    return typed_df.withColumns(
        {
            name: when(has_valid_coordinates, F.col(name))
            for name in ("_latitude", "_longitude")
        }
    )
