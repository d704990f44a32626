"""Parse CSV files into records and fields using Spark's regex functions.

Spark's CSV reader doesn't meet the loader's needs. In multiline mode it reads each file in one task,
infers one line ending per file and rewrites line endings inside quotes, and it doesn't report the
header's field count.

Both readers here return one row per record: file_name, is_header, header_fields, record (the raw
text) and fields. A file with no records produces one row with only file_name set. Compressed files
are assumed to end in a line feed, since that cannot be determined from their size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
)

from tillroll.sources.scratch import materialize

# Large files are processed in runs of up to this many consecutive lines.
LINES_PER_RUN = 20_000

# Only a quote at the start of a field opens a quoted field. Possessive quantifiers prevent backtracking.
_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,\n]*+[,\n])*+{_OPEN_QUOTED_FIELD}\z'
)
_UNCLOSED_QUOTE = rf"\A{_OPEN_QUOTED_FIELD}\z"
_BYTE_ORDER_MARK = "\ufeff"


def file_name() -> Column:
    """Return the name of each row's source file. Filtering on it prunes whole files."""
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped)


def _records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _header_field_count() -> Column:
    return array_size(_split_fields(get("records", 0))).alias("header_fields")


def _explode_records(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "*", posexplode_outer("records").alias("position", "record")
    )
    return exploded.select(
        "file_name",
        (col("has_header") & (col("position") == 0)).alias("is_header"),
        "header_fields",
        "record",
        _split_fields(col("record")).alias("fields"),
    )


def read_small_file_records(
    spark: SparkSession, paths: list[str], wanted: Column
) -> DataFrame:
    """Read records from files that fit in a single task's memory, without a shuffle."""
    files = spark.read.text(paths, wholetext=True).filter(wanted)
    text, line_feed = col("value"), lit("\n")
    is_compressed = octet_length(text) != col("_metadata.file_size")
    text = when(is_compressed, concat(text, line_feed)).otherwise(text)
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    chunks = files.select(
        file_name().alias("file_name"), _records(text).alias("records")
    )
    return _explode_records(
        chunks.select("*", _header_field_count(), lit(True).alias("has_header"))
    )


def read_large_file_records(
    spark: SparkSession, paths: list[str], wanted: Column
) -> DataFrame:
    """Read records from files of any size, splitting each file across parallel tasks.

    Consecutive lines are grouped into runs. A run that starts inside a quoted field is merged with
    the previous one, so every resulting chunk contains only complete records.
    """
    lines = spark.read.text(paths, lineSep="\n").filter(wanted)
    indexed_lines = lines.select(
        file_name().alias("file_name"),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    run_key = struct("block", call_function("div", "line", lit(LINES_PER_RUN))).alias(
        "run"
    )
    runs = materialize(
        indexed_lines.groupBy("file_name", "file_size", run_key).agg(
            _concat_lines(order="line")
        )
    )
    original_text = when(
        col("added_line_feed"), left("text", length("text") - 1)
    ).otherwise(col("text"))
    chunks = (
        runs.join(materialize(_assign_runs_to_chunks(runs)), ["file_name", "run"])
        .withColumn("text", original_text)
        .groupBy("file_name", "piece", "has_header")
        .agg(_concat_lines(order="run"))
        .select("file_name", "has_header", _records(col("text")).alias("records"))
    )
    headers = materialize(
        chunks.filter("has_header").select("file_name", _header_field_count())
    )
    filtered_chunks = chunks.join(headers, "file_name").filter(
        col("has_header") | (size("records") > 0)
    )
    return _explode_records(filtered_chunks)


def _concat_lines(order: str) -> Column:
    sorted_parts = sort_array(collect_list(struct(order, "text")))
    return array_join(sorted_parts["text"], "").alias("text")


def _assign_runs_to_chunks(runs: DataFrame) -> DataFrame:
    """Assign runs to chunks, using one summary row per run to find those that start inside quotes.

    Each run is parsed twice: once assuming it starts outside quotes, and once inside. If both end in
    the same quote state, the run determines that state. Otherwise it propagates or flips the incoming
    state. A quote that no later run closes is treated as literal text, so later runs are not merged.
    """
    text = col("text")
    quote_prefixed_text = concat(lit('"'), "text")
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("run")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    last_known_state = last(
        when(from_outside == from_inside, from_outside.cast("int") + flips), True
    )
    first_non_empty_chunk = F.min(when(col("filled"), col("piece"))).over(file_window)
    has_closing_quote = col("run") <= F.max(when(col("closes"), col("run"))).over(
        file_window
    )
    # A line feed was appended to every line. If the file had no trailing line feed, the total exceeds the
    # file size by one byte, minus three if the reader stripped a byte order mark.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_size")
    added_line_feed = extra_bytes.isin(1, -2) & (
        col("run") == F.max("run").over(file_window)
    )
    return (
        runs.select(
            "file_name",
            "run",
            "file_size",
            octet_length(text).alias("bytes"),
            text.rlike(_ENDS_IN_QUOTES).alias("from_outside"),
            quote_prefixed_text.rlike(_ENDS_IN_QUOTES).alias("from_inside"),
            (~quote_prefixed_text.rlike(_UNCLOSED_QUOTE)).alias("closes"),
            text.rlike(_RECORD).alias("filled"),
        )
        .withColumn("flips", count_if(from_outside & ~from_inside).over(running_window))
        .withColumn(
            "ends_inside",
            (coalesce(last_known_state.over(running_window), lit(0)) + flips) % 2 == 1,
        )
        .withColumn(
            "starts_inside",
            lag("ends_inside", default=False).over(running_window)
            & has_closing_quote.eqNullSafe(True),
        )
        .withColumn("piece", count_if(~col("starts_inside")).over(running_window))
        .withColumn(
            "has_header", col("piece") == coalesce(first_non_empty_chunk, lit(1))
        )
        .select(
            "file_name",
            "run",
            "piece",
            "has_header",
            added_line_feed.alias("added_line_feed"),
        )
    )
