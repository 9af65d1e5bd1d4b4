"""Read CSV files in parallel splits, even when quoted fields contain line breaks.

Spark's `multiLine` option reads each file in one task, because a split may start inside a quoted
field. This module evaluates every split for both initial quote states, in columns suffixed `_out`
and `_in`, then resolves the actual state from one summary row per split.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse import scratch
from tillhouse.files import Location
from tillhouse.functions.fields import QUOTED_TEXT
from tillhouse.functions.text import decode_utf8_ignore_errors
from tillhouse.operators.joins import Dimension
from tillhouse.operators.ordering import with_next_position

_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_CLOSES_MID_FIELD_PATTERN = rf'\A{QUOTED_TEXT}"(?!,|\r?\z)'
_SPLIT_KEY = ["object_key", "split"]


def read_lines(
    reader: DataFrameReader | DataStreamReader, bucket: Location
) -> DataFrame:
    """Read the lines of a bucket's files. Large files are split across multiple tasks."""
    lines_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(bucket.uri)
    return lines_df.select(
        _object_key(bucket),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )


def _object_key(bucket: Location) -> Column:
    """Return the file path relative to the bucket, or the file name for a single-file source."""
    folder = (
        bucket.uri.rpartition("/")[0] if bucket.is_file() else bucket.uri.rstrip("/")
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(folder) + 2)).alias("object_key")


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble CSV records from the output of `read_lines`, which must still be in scan order.

    `record_no` is the zero-based number of the record's first line. A record spans multiple lines
    when a quoted field contains a line break and closes before a comma or the end of a line. A
    quote that is not closed this way corrupts only its own line; later lines are parsed normally.
    """
    lines_df = scratch.stage(
        lines_df.withColumn("scan_order", F.monotonically_increasing_id())
    )
    offset_lookup = Dimension(_compute_split_offsets(lines_df))

    def with_line_numbers(df: DataFrame) -> DataFrame:
        return offset_lookup.attach(df, _SPLIT_KEY).withColumn(
            "line_no", F.expr("scan_order + offset")
        )

    join_keys = ["object_key", "line_no"]
    multiline_lookup = Dimension(
        _find_multiline_record_lines(
            with_line_numbers(_compute_quote_transitions(lines_df))
        )
    )
    numbered_df = with_line_numbers(lines_df).select(*join_keys, "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    multiline_records_df = scratch.stage(
        multiline_lookup.attach(numbered_df, join_keys)
        .groupBy("object_key", "record_no")
        .agg(
            F.array_join(sorted_lines.cast("array<string>"), "\n")
            .cast("binary")
            .alias("line")
        )
    )
    record_length = F.length("line") - F.endswith("line", F.lit(b"\r")).cast("int")
    return multiline_records_df.union(
        multiline_lookup.attach(numbered_df, join_keys, "anti")
    ).select(
        "object_key",
        "record_no",
        F.substring("line", 1, record_length).alias("record_bytes"),
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset from `scan_order` (contiguous within a split) to line number."""
    first_line_no = F.sum(F.count("*")).over(_file_window()) - F.count("*")
    return lines_df.groupBy(*_SPLIT_KEY).agg(
        (first_line_no - F.min("scan_order")).alias("offset")
    )


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute whether each line containing a quote ends inside a quoted field.

    Lines without quotes cannot change the state and are dropped. `restarts` flags a line that
    cannot continue a quoted field. The earlier opening quote is then treated as unmatched, and the
    line is parsed as if it started outside quotes.
    """
    text = decode_utf8_ignore_errors(F.col("line"))
    opens_quote = text.rlike(_ENDS_IN_QUOTES_PATTERN)
    resets_state = text.rlike(_CLOSES_MID_FIELD_PATTERN)
    stays_in_quotes = F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
    return (
        lines_df.filter(F.contains("line", F.lit(b'"')))
        .withColumns(
            {"opens": opens_quote, "restarts": resets_state, "stays": stays_in_quotes}
        )
        .selectExpr(
            "*", "opens AS inside_out", "if(restarts, opens, stays) AS inside_in"
        )
        .drop("line", "stays")
    )


def _find_multiline_record_lines(transitions_df: DataFrame) -> DataFrame:
    """Return the `line_no` and `record_no` of every line that belongs to a multiline record."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    transitions_df = scratch.checkpoint(
        _accumulate_quote_states(transitions_df, split_window)
    )

    end_states = (
        F.max_by(name, "line_no").alias(name) for name in ("inside_out", "inside_in")
    )
    split_states_df = _accumulate_quote_states(
        transitions_df.groupBy(*_SPLIT_KEY).agg(*end_states), _file_window()
    )
    begins_inside = (
        F.lag("inside_out", default=False).over(_file_window()).alias("begins_inside")
    )
    boundaries_df = scratch.checkpoint(
        transitions_df.join(
            split_states_df.select(*_SPLIT_KEY, begins_inside), _SPLIT_KEY
        )
        .withColumn("inside", F.expr("if(begins_inside, inside_in, inside_out)"))
        .withColumn(
            "was_inside",
            F.coalesce(F.lag("inside").over(split_window), "begins_inside"),
        )
        .withColumn("goes_on", F.expr("was_inside AND NOT restarts"))
        .filter("if(goes_on, NOT inside, opens)")
        .selectExpr("object_key", "2 * line_no + int(goes_on) AS turn")
    )
    # A multiline record spans an even `turn` (opening quote) followed by an odd one (valid close).
    return (
        with_next_position(boundaries_df, "object_key", "turn", "next")
        .filter("turn % 2 = 0 AND next % 2 = 1")
        .selectExpr("object_key", "turn div 2 AS record_no", "next div 2 AS last_no")
        .selectExpr(
            "object_key",
            "record_no",
            "explode(sequence(record_no, last_no)) AS line_no",
        )
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("object_key").orderBy("split")


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Make `inside_out` and `inside_in` cumulative over `window`, up to and including each row.

    The columns say whether a line or split ends inside quotes when it starts outside or inside
    them, respectively. Each row therefore sets, toggles or preserves the state, and the cumulative
    state is the last one set, with any later toggles applied.
    """
    sets_state = F.col("inside_out") == F.col("inside_in")
    toggles_state = F.col("inside_out") & ~F.col("inside_in")
    flipped = F.col("flipped")
    return (
        transitions_df.withColumn(
            "flipped", F.sum(toggles_state.cast("int")).over(window) % 2 == 1
        )
        .withColumn(
            "fixed",
            F.last(F.when(sets_state, F.col("inside_in") != flipped), True).over(
                window
            ),
        )
        .withColumn("inside_out", F.coalesce("fixed", F.lit(False)) != flipped)
        .withColumn("inside_in", F.coalesce("fixed", F.lit(True)) != flipped)
        .drop("flipped", "fixed")
    )
