"""JSON-lines sources and sinks for articles and raw shard lines."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.workspace import path_exists

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("shard", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Microsecond timestamps with an explicit offset, so a round trip is exact in any
# session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Fields a raw line may carry; anything else in the object is ignored.
_FIELDS = "struct<id: string, title: string, content: string>"
# Put behind a line before it is parsed; no text has it as its title.
_END = "\x01end of line"

# A number as its value would be written; the reader turns 1.50 into 1.5 and 1e3 into 1000.0.
_FRACTION = r"^-?([0-9.]+(E-?[0-9]+)?|Infinity)$"
# Everything up to a number that is the value of an id, strings passed over as a whole.
_UNQUOTED_ID = r'''\G((?:[^"]|"(?!id"\s*:\s*[-0-9])(?:[^"\\]|\\.)*+")*+"id"\s*:\s*)(-?[0-9][-+.0-9eE]*)'''
# How a content starts that may have been another value than a text.
_OTHER_VALUE = r"^(\[|\{|-?[0-9]|true$|false$)"
_WHITE_ENDS = r"(?U)^\s+|\s+$"


def write_articles_json(df: DataFrame, path: str, partition_col: str = "shard", mode: str = "errorifexists") -> None:
    """Write rows as JSON lines, one folder per value of ``partition_col``.

    Null fields are omitted from each object. ``mode="overwrite"`` replaces only the
    partitions present in ``df`` (dynamic partition overwrite), never the others.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "true")
        .partitionBy(partition_col)
        .json(path)
    )


def replace_shards(df: DataFrame, path: str, shards: Iterable[int]) -> None:
    """Write rows as JSON lines so that each of ``shards`` holds only these rows afterwards.

    What an earlier run left in a shard is emptied first, as a shard without new rows
    would keep it.
    """
    nothing = df.drop("shard").limit(0)
    for shard in shards:
        folder = f"{path}/shard={shard}"
        if path_exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").json(folder)
    write_articles_json(df, path, mode="overwrite")


def read_articles_json(
    spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = ARTICLE_SCHEMA
) -> DataFrame:
    """Read JSON lines; an explicit schema skips inference, None infers one."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if isinstance(schema, T.StructType):
        df = df.select(*schema.fieldNames())
    return df


def _objects(line: Column) -> Column:
    """A list with the line's object, or an empty one if the line is anything but one valid JSON object.

    The parser stops after the first value, so the line is parsed as the first item of a
    list whose second and last one is known. Lists and their functions keep the parsed value
    in one place; as a column of its own it would be parsed anew for every use.
    """
    braces = line.startswith("{") & line.endswith("}")
    text = F.when(braces, line).otherwise(F.regexp_replace(line, _WHITE_ENDS, ""))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"title":{json.dumps(_END)}}}]')), f"array<{_FIELDS}>", _STRICT)
    whole = F.filter(F.array(items), lambda i: (F.size(i) == 2) & (F.get(i, F.lit(1))["title"] == _END))
    return F.filter(F.transform(whole, lambda i: F.get(i, F.lit(0))), lambda o: o.isNotNull())


def _id_as_written(line: Column, parsed_id: Column) -> Column:
    quoted = F.regexp_replace(line, _UNQUOTED_ID, '$1"$2"')
    written = F.from_json(F.regexp_replace(quoted, _WHITE_ENDS, ""), "id string", _STRICT)["id"]
    return F.when(parsed_id.rlike(_FRACTION) & ~parsed_id.rlike("^-?[0-9]+$"), written).otherwise(parsed_id)


def parse_article_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw JSON lines into ``id, title, content`` text columns with a fixed schema.

    Only lines holding a JSON object are kept (``{}`` gives a row of nulls); blank,
    truncated and non-object lines are left for ``quarantine_bad_lines``. An id that is a
    number stays as written, other values in a text field are kept as their JSON text.
    Every other input column is carried along.
    """
    line = F.col(line_col)
    fields = F.transform(
        _objects(line),
        lambda o: F.struct(_id_as_written(line, o["id"]).alias("id"), o["title"].alias("title"), o["content"].alias("content")),
    )
    return lines.select(*(c for c in lines.columns if c != line_col), F.inline(fields))


def content_is_string(line: Column, content: Column | None = None) -> Column:
    """Whether the line's object has a text as its content, or none that can be told.

    Given the parsed ``content``, only lines where it may be another value are parsed again.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), "$.content", "variant"))
    # A line that the variant parser rejects (duplicate keys) keeps the JSON reader's verdict.
    text = kind.isNull() | (kind == F.lit("STRING"))
    return text if content is None else F.when(content.rlike(_OTHER_VALUE), text).otherwise(True)


def _reason(line: Column, objects: Column) -> Column:
    content = F.get(objects, F.lit(0))["content"]
    return (
        F.when(line.rlike(r"(?U)^\s*$"), F.lit("blank"))
        .when(F.size(objects) == 0, F.lit("malformed"))
        .when(content.isNull() | (content == F.lit("")), F.lit("no_content"))
        .when(~content_is_string(line, content), F.lit("no_content"))
    )


def quarantine_bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line an article job cannot use, with the first reason that applies.

    Reasons, in order: ``blank`` (empty or white space only), ``malformed`` (not a
    JSON object), ``no_content`` (content absent, null, not a string, or empty).
    White-space-only content passes. Other input columns are carried along.
    """
    keep = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    reasons = F.transform(F.array(_objects(line)), lambda objects: _reason(line, objects))
    return lines.select(*keep, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"), line)


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its ``reason`` to be refused, or with a null one and its ``article`` fields."""
    line = F.col(line_col)
    checked = F.transform(
        F.array(_objects(line)),
        lambda objects: F.struct(_reason(line, objects).alias("reason"), F.get(objects, F.lit(0)).alias("article")),
    )
    rows = lines.select(*lines.columns, F.inline(checked))
    written = _id_as_written(line, F.col("article.id"))
    return rows.withColumn("article", F.when(F.col("reason").isNull(), F.col("article").withField("id", written)))
