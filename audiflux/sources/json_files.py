"""JSON Lines sources, batch and streaming, always with a declared schema.

`json_scan` and the stream scans use Spark's JSON reader, which is
permissive: a malformed line becomes an all-null row, a scalar where an
array is declared becomes null, numbers and objects read into string fields
as their JSON text, and extra fields are ignored.

`read_json_lines` reads raw text first, so that a byte-order mark and a
trailing carriage return on any line are ignored and blank lines skipped,
then parses each line with the same declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiflux.schemas import SEGMENT, TIMED_SEGMENT


def json_scan(spark: SparkSession, path: str, schema: StructType = SEGMENT, **options) -> DataFrame:
    """Read JSON Lines files with a declared (never inferred) schema."""
    return spark.read.schema(schema).options(**options).json(path)


def json_stream_scan(
    spark: SparkSession,
    path: str,
    schema: StructType = SEGMENT,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Stream of the rows of each JSON Lines file that appears in `path`;
    every file is read once, tracked by the query's checkpoint."""
    r = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.json(path)


def json_stream_scan_timed(
    spark: SparkSession,
    path: str,
    schema: StructType = TIMED_SEGMENT,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """`json_stream_scan` for timed segments: also parses the event time."""
    return json_stream_scan(spark, path, schema, max_files_per_trigger, **options)


#: Spark's parser otherwise takes single quotes and numbers such as NaN, which JSON lacks.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\\r$", "")


def one_object(text: Column, kind: str) -> Column:
    """`text` read as `kind` when it is exactly one JSON object, else null.

    A JSON parser may stop after the first value.  Here the text is read as the
    first item of a list that ends in a known one: a second object, a comma or
    any other text behind the object breaks the list or makes it longer."""
    whole = F.concat(F.lit("["), text, F.lit(',"end"]') if kind == "variant" else F.lit(',{"_end":true}]'))
    is_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")

    def first(items: Column) -> Column:
        last = F.get(items, F.lit(1))
        ended = F.schema_of_variant(last) == "STRING" if kind == "variant" else last["_end"]
        return F.when((F.size(items) == 2) & ended, F.get(items, F.lit(0)))

    item = kind if kind == "variant" else f"struct<{kind},_end:boolean>"
    return F.when(is_object, F.get(F.transform(F.array(F.from_json(whole, f"array<{item}>", STRICT)), first), F.lit(0)))


def parse_lines(lines: DataFrame, schema: StructType = SEGMENT, line_col: str = "line") -> DataFrame:
    """Parse text lines with `schema`, keeping the other columns.

    Blank lines give no row; lines that are not one JSON object give an
    all-null record."""
    cleaned = clean_line(F.col(line_col))
    kept = [c for c in lines.columns if c != line_col]
    fields = ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in schema)
    return (
        lines.where(~cleaned.rlike("^\\s*$"))
        .select(*kept, one_object(cleaned, fields).alias("_r"))
        .select(*kept, *[F.col("_r")[name].alias(name) for name in schema.names])
    )


def _with_path(df: DataFrame, base: str | None) -> DataFrame:
    p = F.col("_metadata.file_path")
    if base:
        root = base.rstrip("/") + "/"
        p = F.when(F.instr(p, root) > 0, F.substring_index(p, root, -1)).otherwise(p)
    return df.withColumn("path", p)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType = SEGMENT, with_path: bool = False
) -> DataFrame:
    """Batch read of JSON Lines under `path` (recursively) with `schema`."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    if with_path:
        lines = _with_path(lines.withColumnRenamed("value", "line"), path)
    else:
        lines = lines.withColumnRenamed("value", "line")
    return parse_lines(lines, schema)


def read_json_lines_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of raw lines (`path`, `line`) from files arriving under `path`."""
    r = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = r.text(path).withColumnRenamed("value", "line")
    return _with_path(lines, path).select("path", "line")
