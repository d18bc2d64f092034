"""Schema-on-read of raw review lines.

Each landed line is meant to hold one JSON object.  A line counts only when it
is exactly one JSON value (outer JSON white space allowed) and that value is
an object.  Spark's JSON parsers stop after the first complete value and
ignore what follows, so a line is parsed twice, wrapped as ``[line]`` and as
``{"k": line}``: trailing content after the first value can close at most one
of those wrappers, so both parse to a single value only when nothing follows.
Lines without a "]" need only the first parse.  Everything stays in native
variant expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_from_text

# variant type names that are JSON numbers
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

RECORD_COLUMNS = (
    "line_id",
    "review_text",
    "overall",
    "summary",
    "reviewer_id",
    "reviewer_name",
    "asin",
    "verified",
    "vote",
    "review_time",
)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(v: Column) -> Column:
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _json_status(line: Column, as_array: Column, as_member: Column) -> Column:
    # Without a "]" in the line nothing after the first value can close "[line]",
    # so the second parse is only consulted (and only made) for lines holding one.
    closed = as_member.isNotNull() | ~line.contains("]")
    single = (
        as_array.isNotNull()
        & F.variant_get(as_array, "$[0]", "variant").isNotNull()
        & F.variant_get(as_array, "$[1]", "variant").isNull()
        & closed
    )
    # a single valid JSON value is an object exactly when it opens with a brace
    return (
        F.when(~single | single.isNull(), F.lit("not_json"))
        .when(line.rlike(r"^[ \t\n\r]*\{"), F.lit("ok"))
        .otherwise(F.lit("not_object"))
    )


def _wrapped_parses(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Parse each line once (twice when it holds a "]"), inside a one-row generator.

    Filters on anything derived from the parse stop at the generator, so
    Catalyst never copies the parse into a pushed-down predicate.  The parses
    are a column before they are a generator's output: Spark ignores what a
    generator adds to a row, and would take reviews for a hundredth of their
    size and broadcast them.
    """
    line = F.col(line_col)
    parses = F.struct(
        F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).alias("_as_array"),
        F.when(line.contains("]"), F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}")))).alias(
            "_as_member"
        ),
    )
    # the plain inline() would add a filter on the column, and with it another parse
    return df.select(*keep, line_col, F.array(parses).alias("_parses")).select(*keep, line_col, F.inline_outer("_parses"))


def typed_review_fields(doc: Column) -> dict[str, Column]:
    """Typed columns of a review document; a missing key, JSON null or wrong type gives null."""
    text = F.variant_get(doc, "$.reviewText", "variant")
    overall = F.variant_get(doc, "$.overall", "variant")
    vote = F.variant_get(doc, "$.vote", "variant")
    verified = F.variant_get(doc, "$.verified", "variant")
    when_ts = F.variant_get(doc, "$.unixReviewTime", "variant")
    vote_text = _string_field(vote)
    return {
        "review_text": _string_field(text),
        "overall": F.when(
            _vtype(overall).rlike(_NUMBER_TYPES), F.try_variant_get(overall, "$", "double")
        ).when(_vtype(overall) == "STRING", decimal_from_text(F.try_variant_get(overall, "$", "string"))),
        "summary": _string_field(F.variant_get(doc, "$.summary", "variant")),
        "reviewer_id": _string_field(F.variant_get(doc, "$.reviewerID", "variant")),
        "reviewer_name": _string_field(F.variant_get(doc, "$.reviewerName", "variant")),
        "asin": _string_field(F.variant_get(doc, "$.asin", "variant")),
        "verified": F.when(_vtype(verified) == "BOOLEAN", F.try_variant_get(verified, "$", "boolean")),
        "vote": F.when(
            vote_text.rlike(r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"),
            F.regexp_replace(vote_text, ",", "").try_cast("bigint"),
        ),
        "review_time": F.when(
            _vtype(when_ts).rlike(_NUMBER_TYPES),
            F.timestamp_seconds(F.try_variant_get(when_ts, "$", "double")),
        ),
        # Presence flags used by the ingest rules.
        "text_is_string": F.coalesce(_vtype(text) == "STRING", F.lit(False)),
        "overall_present": F.coalesce(overall.isNotNull() & (_vtype(overall) != "VOID"), F.lit(False)),
    }


def parse_review_documents(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every raw line with its JSON status and typed review fields (null unless status is ok)."""
    # of a repeated key the last value counts; without this setting the parser refuses such a line
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = _wrapped_parses(lines, line_col, ["line_id"])
    status = _json_status(F.col(line_col), F.col("_as_array"), F.col("_as_member"))
    with_doc = parsed.select(
        "line_id",
        status.alias("json_status"),
        F.when(status == "ok", F.variant_get(F.col("_as_array"), "$[0]", "variant")).alias("doc"),
    )
    fields = typed_review_fields(F.col("doc"))
    return with_doc.select("line_id", "json_status", *[c.alias(name) for name, c in fields.items()])


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed record per line that is exactly one JSON object."""
    return (
        parse_review_documents(lines, line_col)
        .where(F.col("json_status") == "ok")
        .select(*RECORD_COLUMNS)
    )
