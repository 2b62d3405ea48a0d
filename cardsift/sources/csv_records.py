"""Parallel parsing of CSV files of any size, with exact record boundary detection.

Files are read as lines, in blocks. Whether a line starts inside a quoted field depends on all
preceding lines, but a line, and therefore a block, can only preserve, toggle or set that state.
The first pass resolves each block's initial quote state using a table with one row per block, and
identifies the lines of multiline records. The second pass parses. Only those lines are regrouped;
no other text is shuffled unless the list of them is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    expr,
    last,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardsift.operators.shaping import select_without_inlining
from cardsift.schemas import SOURCE_COLUMNS
from cardsift.sources.files import Location
from cardsift.sources.scratch import materialize

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\n]*+)'
VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# A quote opens a quoted field only at the field's start; elsewhere it makes the record malformed.
UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def assemble_records(
    lines_df: DataFrame,
    source_exprs: dict[str, Column],
    allow_multiline: Column,
    work_dir: Location,
) -> DataFrame:
    """Parse lines (`path`, `block`, `serial`, `line`) into data records materialized in `work_dir`.

    `source_exprs` derives `source_file` and the chunk number `piece` from a path. Chunk 0 starts
    with the header, whose line ending determines whether the file uses CRLF. Negative-numbered
    chunks contain records with malformed quoting, one per line. A record can span multiple lines
    only where `allow_multiline` is true.
    """
    quote_states_df = materialize(
        _compute_quote_states(lines_df, allow_multiline), work_dir
    )
    multiline_index_df = materialize(
        _find_multiline_record_lines(quote_states_df), work_dir
    )
    # Safe to broadcast: one row per file, no more than the listing used to plan the scan.
    files_df = broadcast(_files(quote_states_df, source_exprs))

    annotated_df = lines_df.join(files_df, "path").join(
        multiline_index_df, "serial", "left"
    )
    ends_record = ~col("after").eqNullSafe(True)
    has_cr = col("crlf") & ends_record & col("line").endswith("\r")
    text = when(has_cr, expr("left(line, length(line) - 1)")).otherwise(col("line"))
    annotated_df = annotated_df.select(
        "source_file",
        struct("piece", "block", "serial").alias("place"),
        col("serial").eqNullSafe(col("header_serial")).alias("is_header"),
        text.alias("text"),
        *multiline_index_df.drop("serial").columns,
    )
    is_multiline = col("record").isNotNull()
    annotated_df = annotated_df.withColumn(
        "whole", ~is_multiline & (col("place.piece") >= 0)
    )
    parsed_df = materialize(_parse_records(annotated_df), work_dir)
    multiline_df = materialize(
        _parse_records(_joined(parsed_df.filter(is_multiline))), work_dir
    )

    single_line_df = parsed_df.filter(~is_multiline).withColumn(
        "lines", lit(1).cast("long")
    )
    columns = [
        *SOURCE_COLUMNS,
        "source_file",
        "place",
        "lines",
        "reason",
        "record_text",
    ]
    return (
        single_line_df.filter("NOT is_header")
        .select(*columns)
        .union(multiline_df.select(*columns))
    )


def _with_prior_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate the quote state transitions of preceding rows, given whether each ends inside
    quotes when it starts outside (`opens`) and when it starts inside (`stays`)."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flipped = count_if(expr("opens AND NOT stays")).over(preceding_window) % 2 == 1
    last_set_state = last(
        expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    )
    return df.withColumn("flipped", flipped).withColumn(
        "set_to", last_set_state.over(preceding_window)
    )


def _starts_in_quotes(initial_state: Column | bool) -> Column:
    """Return whether a row starts inside quotes, given the `initial_state` of its sequence."""
    return coalesce("set_to", lit(initial_state)) != col("flipped")


def _ends_in_quotes(initial_state: Column | bool) -> Column:
    return when(_starts_in_quotes(initial_state), col("stays")).otherwise(col("opens"))


def _compute_quote_states(lines_df: DataFrame, allow_multiline: Column) -> DataFrame:
    """Return quote states, without text, for lines that start or end inside quotes under either
    initial state of their block."""
    line = col("line")
    has_quote = col("line").contains('"')
    opens_quote = has_quote & line.rlike(UNCLOSED_QUOTE_PATTERN)
    stays_in_quotes = ~has_quote | concat(lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN)
    transitions_df = lines_df.select(
        "path",
        "block",
        "serial",
        line.endswith("\r").alias("cr"),
        (allow_multiline & opens_quote).alias("opens"),
        (allow_multiline & stays_in_quotes).alias("stays"),
    )
    states_df = _with_prior_quote_state(
        transitions_df, Window.partitionBy("path", "block").orderBy("serial")
    )
    return states_df.filter(
        _starts_in_quotes(True)
        | _starts_in_quotes(False)
        | _ends_in_quotes(True)
        | _ends_in_quotes(False)
    )


def _files(quote_states_df: DataFrame, source_exprs: dict[str, Column]) -> DataFrame:
    first_blocks = quote_states_df.filter("block = 0").groupBy("path")
    files_df = first_blocks.agg(
        F.min("serial").alias("serial"), min_by("cr", "serial").alias("cr")
    )
    uses_crlf = F.max(expr("piece = 0 AND cr")).over(Window.partitionBy("source_file"))
    return (
        files_df.withColumns(source_exprs)
        .filter("source_file IS NOT NULL")
        .withColumns(
            {"header_serial": expr("if(piece = 0, serial, NULL)"), "crlf": uses_crlf}
        )
        .drop("serial", "cr")
    )


def _find_multiline_record_lines(quote_states_df: DataFrame) -> DataFrame:
    """Return the lines that actually start or end inside quotes, with their `record` number."""

    def count_record_starts(initial_state: Column | bool) -> Column:
        return count_if(
            ~_starts_in_quotes(initial_state) & _ends_in_quotes(initial_state)
        )

    blocks_df = quote_states_df.groupBy("path", "block").agg(
        max_by(_ends_in_quotes(False), "serial").alias("opens"),
        max_by(_ends_in_quotes(True), "serial").alias("stays"),
        count_record_starts(False).alias("from_outside"),
        count_record_starts(True).alias("from_inside"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    records_started = expr("if(start, from_inside, from_outside)")
    blocks_df = _with_prior_quote_state(blocks_df, file_window).withColumn(
        "start", _starts_in_quotes(False)
    )
    blocks_df = blocks_df.withColumn(
        "earlier", F.sum(records_started).over(file_window) - records_started
    )

    initial_state = col("start")
    block_window = Window.partitionBy("path", "block").orderBy("serial")
    resolved_df = quote_states_df.join(
        blocks_df.select("path", "block", "start", "earlier"), ["path", "block"]
    )
    return resolved_df.filter(
        _starts_in_quotes(initial_state) | _ends_in_quotes(initial_state)
    ).select(
        "serial",
        (col("earlier") + count_record_starts(initial_state).over(block_window)).alias(
            "record"
        ),
        _starts_in_quotes(initial_state).alias("before"),
        _ends_in_quotes(initial_state).alias("after"),
    )


def _joined(lines_df: DataFrame) -> DataFrame:
    """Reassemble each multiline record into a single row.

    Quoting is validated line by line, and a malformed record keeps only its first line. Lines
    consumed by an unclosed quote are therefore counted but never collected in a single task.
    """
    lines_df = lines_df.withColumn("piece", col("place.piece"))
    record_key = ["source_file", "piece", "record"]
    balanced_line = expr("""if(before, '"', '') || record_text || if(after, '"', '')""")
    records_df = lines_df.groupBy(*record_key).agg(
        F.min(struct("place", "record_text", "is_header")).alias("first"),
        count("*").alias("lines"),
        (every(balanced_line.rlike(VALID_QUOTING_PATTERN)) & ~every("after")).alias(
            "whole"
        ),
    )
    sorted_lines = sort_array(collect_list(struct("place", "record_text")))
    valid_lines_df = lines_df.join(
        records_df.filter("whole").select(*record_key), record_key, "left_semi"
    )
    text_df = valid_lines_df.groupBy(*record_key).agg(
        array_join(sorted_lines["record_text"], "\n").alias("text")
    )
    return (
        records_df.join(text_df, record_key, "left")
        .filter("NOT first.is_header")
        .withColumn("text", coalesce("text", "first.record_text"))
        .select("source_file", "first.place", "lines", "whole", "text")
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Split the `text` of valid, `whole` records into fields; others get a `reason` and raw text."""
    text = col("text")

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = (
        when(~col("whole"), None)
        .when(~text.contains('"'), split(text, ","))
        .when(text.rlike(VALID_QUOTING_PATTERN), transform(raw_fields, unquote))
    )
    is_valid = f"array_size(fields) = {len(SOURCE_COLUMNS)}"
    values = (
        f"nullif(get(fields, {index}), '')" for index in range(len(SOURCE_COLUMNS))
    )
    return select_without_inlining(
        records_df, records_df.columns, {"fields": fields}
    ).selectExpr(
        *records_df.drop("text", "whole").columns,
        *(
            f"if({is_valid}, {value}, NULL) AS `{name}`"
            for value, name in zip(values, SOURCE_COLUMNS)
        ),
        f"if({is_valid}, NULL, if(fields IS NULL, 'bad_quoting', 'wrong_field_count')) AS reason",
        f"if({is_valid}, NULL, text) AS record_text",
    )
