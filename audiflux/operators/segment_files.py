"""Raw segment export lines: strict validation against the declared
segment schema, and the parsed rows of valid lines.

Parsing uses Spark's VARIANT type so the validator can tell a JSON string
from a number, a missing field from a null, and an array from a scalar;
the permissive reader (`sources.json_files.parse_lines`) cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiflux.operators.messages import _present_only, with_parsed
from audiflux.sources.json_files import one_object


def _clean(line: Column) -> Column:
    """Drop one leading U+FEFF and all trailing white space."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\\s+$", "")


def _check(line: Column) -> Column:
    """struct(reason, id, visitorIds) of one raw line, parsed once."""
    text = _clean(line)

    def of(v: Column) -> Column:
        ids_ok = F.forall(v["visitorIds"], lambda x: F.schema_of_variant(x) == "STRING")
        schema_ok = (F.coalesce(F.schema_of_variant(v["id"]), F.lit("")) == "STRING") & F.coalesce(ids_ok, F.lit(False))
        reason = F.when(text == "", "blank").when(v.isNull(), "malformed").when(~schema_ok, "schema")
        return F.struct(
            reason.alias("reason"),
            F.try_variant_get(v["id"], "$", "string").alias("id"),
            F.transform(v["visitorIds"], lambda x: F.try_variant_get(x, "$", "string")).alias("visitorIds"),
        )

    return with_parsed(one_object(text, "id:variant,visitorIds:array<variant>"), of)


def with_checks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `reason` (null for a valid line), `id` and `visitorIds`."""
    return lines.withColumn("_c", _check(F.col(line_col))).select(
        *lines.columns, "_c.reason", "_c.id", "_c.visitorIds")


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row (path, line_no, reason) per failing line."""
    return lines.select("path", "line_no", _present_only(_check(F.col("line")).getField("reason")).alias("reason"))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines parsed as (path, id, visitorIds), failing lines with
    their reason), from one parse of each line."""
    checked = with_checks(lines)
    good = checked.where(F.col("reason").isNull()).select("path", "id", "visitorIds")
    bad = checked.where(F.col("reason").isNotNull()).drop("id", "visitorIds")
    return good, bad


def dated_lines(lines: DataFrame) -> DataFrame:
    """`with_checks` plus `export_day`, the date of the one folder in the
    line's path named dt=YYYY-MM-DD.  Valid lines without exactly one such
    folder with a real date get the reason `no_export_day`."""
    folders = F.filter(F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1),
                       lambda f: f.rlike("^dt=[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"))
    days = F.filter(F.transform(folders, lambda f: F.try_to_date(F.substring(f, 4, 10), "yyyy-MM-dd")), lambda d: d.isNotNull())
    return (
        with_checks(lines)
        .withColumn("export_day", F.when(F.size(days) == 1, F.get(days, F.lit(0))))
        .withColumn("reason", F.coalesce("reason", F.when(F.col("export_day").isNull(), "no_export_day")))
    )


def latest_exports(exports: DataFrame) -> DataFrame:
    """(id, visitorIds) of each segment's rows of its latest `export_day`."""
    latest = exports.groupBy("id").agg(F.max("export_day").alias("export_day"))
    return exports.join(latest, ["id", "export_day"]).select("id", "visitorIds")
