"""Parse the JSON logs written by file-by-file uploads: `{"uploaded": [paths in order]}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_upload_logs(logs: DataFrame) -> DataFrame:
    """Parse each log's body into `paths`, which is null if the log is invalid.

    A valid log is a single well-formed JSON object whose `uploaded` field is an array of strings.
    For duplicate keys, the last value is used. The field is parsed as a variant because Spark
    would otherwise coerce numbers to strings.
    """
    # The parser stops after the first value. To detect trailing content, append a sentinel and
    # check that it is parsed next. The sentinel is the body's own digest, which it cannot contain.
    digest = F.sha2("body", 256)
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(', {"mark": "'), digest, F.lit('"}]')
    )
    document = F.from_json(
        wrapped_json,
        "array<struct<uploaded: variant, mark: string>>",
        _STRICT_JSON_OPTIONS,
    )
    uploaded = F.get("document", 0)["uploaded"]
    paths = uploaded.try_cast("array<string>")
    is_valid = (
        (F.get("document", 1)["mark"] == digest)
        & F.schema_of_variant(uploaded).isin("ARRAY<STRING>", "ARRAY<VOID>")
        & F.forall(paths, F.isnotnull)
    )
    parsed_df = with_columns_evaluated_once(logs, document=document)
    return parsed_df.select(
        "log_id", "run_id", "saved_at", F.when(is_valid, paths).alias("paths")
    )


def unreadable_logs(parsed_df: DataFrame) -> DataFrame:
    """Return the logs whose uploaded paths could not be parsed."""
    return parsed_df.filter(F.isnull("paths")).drop("paths")
