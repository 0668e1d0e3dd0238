"""JSON readers for song files and log files kept in nested folder trees.

Song files live three folders deep (``song_data/A/B/C/<track>.json``) and log
files two (``log_data/<yyyy>/<mm>/<file>.json``). A bare folder with nested
sub-folders would silently read as empty, so the readers take either a glob
or a root that is searched recursively for ``*.json`` files. Files compressed with
gzip (``*.json.gz``) are read as well.

Malformed lines are kept as all-NULL rows and mistyped fields become NULL
(Spark's PERMISSIVE mode), which is the behaviour the load has always had;
callers can pass ``mode="FAILFAST"`` or other reader options to change that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.schemas import CATALOG_SCHEMA, LOG_SCHEMA

# Default globs relative to a source root.
JSON_FILES = "*.json{,.gz}"
SONG_GLOB = f"*/*/*/{JSON_FILES}"
LOG_GLOB = f"*/*/{JSON_FILES}"


def _reader(spark: SparkSession, schema: T.StructType | None, recursive: bool, **options):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def read_json_declared(
    spark: SparkSession, path: str, schema: T.StructType = CATALOG_SCHEMA,
    recursive: bool = False, **options,
) -> DataFrame:
    """Read JSON lines against a fixed schema; missing fields are NULL."""
    return _reader(spark, schema, recursive, **options).json(path)


def read_json_inferred(spark: SparkSession, path: str, recursive: bool = False, **options) -> DataFrame:
    """Read JSON lines and infer the field types from the data."""
    return _reader(spark, None, recursive, **options).json(path)


def read_song_files(spark: SparkSession, root: str, **options) -> DataFrame:
    """All song files under ``root`` (``root/*/*/*/*.json``), declared schema."""
    return read_json_declared(spark, f"{root.rstrip('/')}/{SONG_GLOB}", CATALOG_SCHEMA, **options)


def read_log_files(spark: SparkSession, root: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """All log files under ``root`` (``root/*/*/*.json``).

    With no schema the field types are inferred from the data.
    """
    return _reader(spark, schema, False, **options).json(f"{root.rstrip('/')}/{LOG_GLOB}")


def _bare(line: str) -> Column:
    """The text without the white space that JSON allows around a value."""
    return F.trim(line, F.lit(" \t\r\n"))


def _records(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """One row per JSON line in any file under ``root``, with the file's path from ``root``'s last folder on.

    A value of another type leaves its field NULL; a line that is no complete
    JSON object, an empty one included, leaves every field NULL.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(root)
        .select(_bare("value").alias("line"), F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")).alias("path"))
    )
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    whole = F.col("line").startswith("{") & F.try_parse_json("line").isNotNull()
    return lines.select(
        F.from_json(F.when(whole, F.col("line")), schema, {"allowNonNumericNumbers": "false"}).alias("record"),
        F.concat(F.lit(f"{folder}/"), F.substring_index("path", f"/{folder}/", -1)).alias("path"),
    )


def song_records(spark: SparkSession, root: str) -> DataFrame:
    """The song files under ``root`` with the ten declared fields."""
    return _records(spark, root, CATALOG_SCHEMA).select(*(F.col(f"record.{c}").alias(c) for c in CATALOG_SCHEMA.fieldNames()))


def log_events(spark: SparkSession, root: str) -> DataFrame:
    """The log lines under ``root``; ``source_file`` is the path of their file."""
    fields = T.StructType([f for f in LOG_SCHEMA if f.name != "source_file"])
    return _records(spark, root, fields).select(*(F.col(f"record.{c}").alias(c) for c in fields.fieldNames()), F.col("path").alias("source_file"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line, reason, field) for what a load of (source_file, line) would lose or damage.

    ``broken`` lines are no complete JSON object. A ``mistyped`` field holds
    something else than a number of its column's type.
    """
    numbers = {f.name: f.dataType for f in LOG_SCHEMA if isinstance(f.dataType, T.NumericType)}
    kinds = lambda kind: r"^(VOID|BIGINT|DECIMAL.*|DOUBLE)$" if isinstance(kind, T.FractionalType) else r"^(VOID|BIGINT)$"
    parsed = lines.withColumn("_v", F.when(_bare("line").startswith("{"), F.try_parse_json("line")))
    faults = [
        F.when(~F.schema_of_variant(F.variant_get("_v", f"$.{name}", "variant")).rlike(kinds(kind)), F.struct(F.lit("mistyped").alias("reason"), F.lit(name).alias("field")))
        for name, kind in numbers.items()
    ]
    broken = F.when(F.col("_v").isNull(), F.struct(F.lit("broken").alias("reason"), F.lit(None).cast("string").alias("field")))
    return parsed.select("source_file", "line", F.explode(F.array_compact(F.array(broken, *faults))).alias("fault")).select("source_file", "line", "fault.*")


def inferred_field_types(df: DataFrame) -> DataFrame:
    """One row per field of ``df``: its name, its type and its non-NULL count.

    The counts come from one aggregate over the whole input.
    """
    counts = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in df.schema.fields])
    rows = [
        F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f.name).alias("non_null"))
        for f in df.schema.fields
    ]
    return counts.select(F.explode(F.array(*rows)).alias("_f")).select("_f.*")
