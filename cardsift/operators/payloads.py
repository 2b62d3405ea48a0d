"""JSON payload parsing, the first step in processing both events and scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from cardsift.functions import json_objects
from cardsift.operators.shaping import select_without_inlining


def parse_json_fields(
    df: DataFrame, json_col: str, keys: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols`, `is_object` and a string column for each top-level key in `keys`.

    All fields are null unless `json_col` contains exactly one strictly valid JSON object. Strings
    are returned unquoted and other non-null values as compact JSON, with numbers in their original
    notation. For duplicate keys, the last value is used.
    """
    body = col(json_col)
    helper_cols = {
        "seal": json_objects.make_sentinel(body),
        "unstable": json_objects.has_unstable_number(body),
    }
    with_helpers = select_without_inlining(
        df, list(dict.fromkeys([*passthrough_cols, json_col])), helper_cols
    )
    parse_expr = json_objects.parse_with_sentinels(
        body, col("seal"), col("unstable"), keys
    )
    parsed = select_without_inlining(
        with_helpers, [*passthrough_cols, *helper_cols], {"parsed": parse_expr}
    )
    valid_object = {"found": json_objects.extract_valid_object("parsed", "seal")}
    fields = {
        key: json_objects.restore_original_value(f"found.`{key}`", *helper_cols)
        for key in keys
    }
    output_cols = {"is_object": isnotnull("found"), **fields}
    return select_without_inlining(
        select_without_inlining(
            parsed, [*passthrough_cols, *helper_cols], valid_object
        ),
        passthrough_cols,
        output_cols,
    )
