"""Raw record sources: JSON lines parsed against a declared schema, and whole files as bytes.

Lines are parsed with ``from_json`` in permissive mode, so a malformed line
never fails the job: it is classified and routed to a rejects table with its
shard, line number and reason.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake import schema
from featurelake.session import new_work_dir

CORRUPT = "_corrupt"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
COUNT_FIELDS = ("histogram", "byteentropy")


def _texts(kind: T.DataType) -> T.DataType | None:
    """``kind`` with its text fields as variants and without the others; None if it has no text."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(inner) if (inner := _texts(kind.elementType)) else None
    if isinstance(kind, T.MapType):
        return T.MapType(T.StringType(), inner) if (inner := _texts(kind.valueType)) else None
    if isinstance(kind, T.StructType):
        fields = [T.StructField(f.name, inner) for f in kind.fields if (inner := _texts(f.dataType))]
        return T.StructType(fields) if fields else None
    return None


def _all_text(value: Column, kind: T.DataType) -> Column:
    """True if every variant in ``value`` is a JSON string or null; absent parts pass."""
    if isinstance(kind, T.VariantType):
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(kind, T.StructType):
        ok = F.lit(True)
        for f in kind.fields:
            ok = ok & _all_text(value.getField(f.name), f.dataType)
        return ok
    inner = kind.valueType if isinstance(kind, T.MapType) else kind.elementType
    values = F.map_values(value) if isinstance(kind, T.MapType) else value
    return F.coalesce(F.forall(values, lambda x: _all_text(x, inner)), F.lit(True))


def parse_lines(lines: DataFrame, record_schema: T.StructType = schema.RAW_RECORD) -> DataFrame:
    """Add ``status`` (ok, blank, malformed), ``reason`` and the parsed ``record``.

    A line is ok when it is one JSON object, every present field has its declared
    type (imports an object of string arrays, histograms of 256 integers), and
    ``sha256`` is a non-empty string.  Missing keys are allowed.
    """
    with_corrupt = T.StructType(record_schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = (lines.withColumn("record", F.from_json("line", with_corrupt, PARSE_OPTIONS))
              .withColumn("_json", F.expr("try_parse_json(line)")))
    blank = F.col("line").rlike(r"(?U)\A\s*\z")
    # Wrapped in brackets, one JSON value with nothing after it is an array of one element.
    whole = F.when(F.expr("json_array_length(concat('[', line, ']'))") == 1, F.col("_json"))
    is_object = F.expr("coalesce(schema_of_variant(_json) like 'OBJECT%', false)")
    texts = _texts(record_schema)
    found = F.expr(f"try_variant_get(_json, '$', '{texts.simpleString()}')")
    string_ok = F.coalesce(_all_text(found, texts), F.lit(True))
    counts_ok = F.lit(True)
    for f in COUNT_FIELDS:
        c = F.col(f"record.{f}")
        counts_ok = counts_ok & (c.isNull() | ((F.size(c) == 256) & F.forall(c, lambda n: n.isNotNull())))
    sha = F.col("record.sha256")
    reason = (F.when(blank, F.lit("blank"))
              .when(whole.isNull(), F.lit("not valid JSON"))
              .when(~is_object, F.lit("not a JSON object"))
              .when(F.col(f"record.{CORRUPT}").isNotNull(), F.lit("field of the wrong type"))
              .when(~string_ok, F.lit("text field of the wrong type"))
              .when(~counts_ok, F.lit("histogram without 256 counts"))
              .when(sha.isNull() | (sha == ""), F.lit("missing sha256")))
    status = F.when(blank, F.lit("blank")).when(reason.isNull(), F.lit("ok")).otherwise(F.lit("malformed"))
    return parsed.withColumns({"status": status, "reason": reason}).drop("_json")


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with where they came from and why."""
    return parsed.where(F.col("status") != "ok").select("shard", "line_no", "status", "reason", "line")


def shard_counts(parsed: DataFrame) -> DataFrame:
    """Lines per shard by status."""
    return (parsed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "malformed").alias("n_malformed")))


def accepted_records(parsed: DataFrame, test_prefix: str = "raw/test/") -> DataFrame:
    """One record per ``sha256``: the accepted line with the smallest ``(shard, line_no)``.

    Adds ``subset`` (test for shards under ``test_prefix``, else train).  Picking a
    line is an aggregation with ``min_by``, which combines map-side, so a record
    repeated many times costs one row per task.
    """
    ok = parsed.where(F.col("status") == "ok")
    fields = [f.name for f in schema.RAW_RECORD.fields]
    first = ok.groupBy(F.col("record.sha256").alias("_key")).agg(
        F.min_by(F.struct(F.col("record").alias("r"), F.col("shard").alias("s")),
                 F.struct("shard", "line_no")).alias("_first"))
    subset = F.when(F.col("_first.s").startswith(test_prefix), F.lit("test")).otherwise(F.lit("train"))
    return first.select(*(F.col(f"_first.r.{f}").alias(f) for f in fields), subset.alias("subset"))


def read_record_lines(spark: SparkSession, root: str, glob: str | None = "*.jsonl") -> DataFrame:
    """Every line of the JSON-lines shards under ``root`` as ``(shard, line_no, line)``.

    ``shard`` is the file path below ``root`` and ``line_no`` the 1-based line
    within that file, exact even when a large file is read in several splits.
    Each line gets an increasing row id in the scan itself.  The lines of one split
    are consecutive rows of one task, so a line's number is its distance from the
    first row of its split plus the lines of the file's earlier splits.  The scanned
    lines are written once, and both the splits' sizes and the lines are read from
    that copy, so it doesn't matter how later scans would cut the files.  Fails when
    no file matches.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    text = reader.text(root)
    rows = text.select(F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    copy = new_work_dir(spark, "record_lines")
    rows.write.parquet(copy)
    rows = spark.read.schema(rows.schema).parquet(copy)
    splits = rows.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(splits.drop("_n"), ["_file", "_split"])
    prefix = root.split("://", 1)[-1].split(":", 1)[-1].rstrip("/")
    # File paths arrive URI-encoded, where a literal "+" stays "+" but would decode to a space.
    decoded = F.url_decode(F.regexp_replace("_file", r"\+", "%2B"))
    shard = F.regexp_replace(decoded, "^.*?" + _regex_literal(prefix) + "/", "")
    return numbered.select(
        shard.alias("shard"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


def _regex_literal(text: str) -> str:
    return "".join("\\" + c if not (c.isalnum() or c in "/_-") else c for c in text)


def read_binaries(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Whole files at any depth under ``path`` as ``(path, file, content)``; ``glob`` filters file names.

    ``file`` is the name without folders.  A file must fit into memory as one value.  Spark's
    reader passes over empty files, so they are taken from its list of all files.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", "true").load(path)
    listed = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(p)),) for p in files.inputFiles()], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti").withColumn("content", F.to_binary(F.lit(""), F.lit("hex")))
    return (files.select("path", "content").unionByName(empty)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def write_records(records: DataFrame, path: str) -> None:
    """Write raw records as JSON lines."""
    records.write.mode("errorifexists").json(path)
