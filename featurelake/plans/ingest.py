"""Jobs that turn raw inputs into stored feature vectors: record shards, the record corpus, whole files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake import layout
from featurelake.operators import content, nesting, profiling, tables, vectors
from featurelake.session import new_work_dir, read_table
from featurelake.sources import records as sources
from featurelake.sources import stores


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_lines")


def parse_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every shard line (ok, blank, malformed); writes rejects and per-shard counts."""
    return _line_status(spark, record_lines(spark, data_dir), "parse_record_lines")


def parse_record_files(spark: SparkSession, shards_root: str, glob: str | None = "*.jsonl") -> DataFrame:
    """Like :func:`parse_record_lines`, reading the shard files under ``shards_root`` from storage.

    Lines keep their exact 1-based number within each file (see
    :func:`featurelake.sources.records.read_record_lines`).
    """
    return _line_status(spark, sources.read_record_lines(spark, shards_root, glob), "parse_record_files")


def shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every shard are records, blank or malformed."""
    return sources.shard_counts(sources.parse_lines(record_lines(spark, data_dir)))


def _line_status(spark: SparkSession, lines: DataFrame, job: str) -> DataFrame:
    parsed = sources.parse_lines(lines).cache()
    store = stores.table_store(new_work_dir(spark, job))
    store.write("rejects", sources.rejects(parsed))
    store.write("shard_counts", sources.shard_counts(parsed))
    store.write("line_status", parsed.select(
        "shard", "line_no", "status", F.when(F.col("status") == "ok", F.col("record.sha256")).alias("sha256")))
    parsed.unpersist()
    return store.read(spark, "line_status")


def _vector_rows(records: DataFrame) -> DataFrame:
    unknown = {c: F.coalesce(c, F.lit("")) for c in ("appeared", "avclass")}
    return vectors.vectorize(records).withColumns({"label": tables.label_or_unknown(), **unknown})


def featurize_record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every accepted record of the shards, with metadata; writes groups and rejects.

    Fails when there is no shard line at all.
    """
    lines = record_lines(spark, data_dir)
    if lines.limit(1).count() == 0:
        raise FileNotFoundError(f"no record shard lines under {data_dir}")
    parsed = sources.parse_lines(lines).cache()
    out_dir = new_work_dir(spark, "featurize_record_shards")
    store = stores.table_store(out_dir)
    store.write("rejects", sources.rejects(parsed))
    store.write("shard_counts", sources.shard_counts(parsed))
    recs = sources.accepted_records(parsed)
    store.write("vectors", _vector_rows(recs).select("sha256", "label", "appeared", "avclass", "subset",
                                                    "valid", "features"))
    parsed.unpersist()
    rows = store.read(spark, "vectors")
    stores.group_store(out_dir).write(rows, layout.GROUP_WIDTHS, keep=("label", "appeared", "avclass", "subset"))
    return rows


STORED = ("sha256", "subset", "label", "appeared", "avclass", "valid", "features")


def _corpus_store(spark: SparkSession, data_dir: str, job: str) -> stores.VectorStore:
    recs = vectors.distinct_records(read_table(spark, data_dir, "pe_records"))
    store = stores.vector_store(new_work_dir(spark, job))
    store.write(_vector_rows(recs).select(*STORED))
    return store


def build_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorise the corpus into a store partitioned by subset and read it back."""
    return _corpus_store(spark, data_dir, "build_vector_store").read(spark).select(*STORED)


def add_shards(spark: SparkSession, store: stores.VectorStore, lines: DataFrame) -> DataFrame:
    """Vectorise the records of shard ``lines`` that ``store`` lacks, add them to it, and return them.

    A record whose ``sha256`` is stored already is dropped before anything is computed for it,
    whatever else it says.  Rejected lines are written with their reason.  Adding the same
    shards again adds nothing.
    """
    arrivals = stores.table_store(new_work_dir(spark, "arrivals"))
    arrivals.write("parsed", sources.parse_lines(lines))
    parsed = arrivals.read(spark, "parsed")
    arrivals.write("rejects", sources.rejects(parsed))
    new = tables.missing_from(sources.accepted_records(parsed), store.read(spark))
    arrivals.write("added", _vector_rows(new).select(*STORED))
    added = arrivals.read(spark, "added")
    store.extend(added)
    return added


def extend_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus after newly arrived shards were added to it; ``added`` marks their records."""
    store = _corpus_store(spark, data_dir, "extend_vector_store")
    held = store.read(spark)  # keeps to the files that are there now
    added = add_shards(spark, store, record_lines(spark, data_dir))
    columns = (*STORED[:-1], "added", STORED[-1])
    return (held.withColumn("added", F.lit(False)).select(*columns)
            .unionByName(added.withColumn("added", F.lit(True)).select(*columns)))


def _empty(type_sql: str):
    return F.expr(f"cast(array() as {type_sql})")


NO_PARSER_ROWS = ("entry string, sections array<struct<name:string,size:bigint,entropy:double,vsize:bigint,props:array<string>>>, "
                  "imports map<string,array<string>>, imports_count bigint, exports array<string>, exports_count bigint")


def build_records(samples: DataFrame, sections: DataFrame, entries: DataFrame,
                  imports: DataFrame, exports: DataFrame, key: str = "sample_id") -> DataFrame:
    """Raw records from whole files with a ``label``, plus parser rows.

    Byte groups come from the content; sections, imports and exports from the
    parser rows.  A file without parser rows gets the unparsed defaults: empty
    lists and strings, zero header fields, entry ``""`` and its real size.
    """
    files = content.byte_features(samples, key, keep=("label",))
    sec = nesting.nest_sections(sections, entries, key)
    imp = nesting.nest_imports(imports, key)
    exp = nesting.nest_exports(exports, key)
    return _nested(files.join(sec, key, "left").join(imp, key, "left").join(exp, key, "left"), (key, "label"))


def build_unparsed_records(samples: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Raw records from whole files alone, with the columns ``keep`` passed on; nothing is shuffled."""
    files = content.byte_features(samples, keep[0], keep=keep[1:])
    nothing = {name: F.lit(None).cast(kind) for name, kind in (c.strip().split(" ", 1) for c in re.split(r",(?= )", NO_PARSER_ROWS))}
    return _nested(files.withColumns(nothing), keep)


def _nested(joined: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The nested record of each file; what no parser found takes the defaults of an unparsed file."""
    zero = F.lit(0).cast("long")
    strings = F.struct(
        F.col("numstrings").alias("numstrings"), F.col("avlength").alias("avlength"),
        F.col("printabledist").cast("array<double>").alias("printabledist"),
        F.col("printables").alias("printables"), F.col("entropy").alias("entropy"),
        F.col("paths").alias("paths"), F.col("urls").alias("urls"),
        F.col("registry").alias("registry"), F.col("mz").alias("MZ"))
    general = F.struct(
        F.col("size").alias("size"), zero.alias("vsize"), F.lit(0).alias("has_debug"),
        F.coalesce("exports_count", zero).alias("exports"), F.coalesce("imports_count", zero).alias("imports"),
        F.lit(0).alias("has_relocations"), F.lit(0).alias("has_resources"), F.lit(0).alias("has_signature"),
        F.lit(0).alias("has_tls"), zero.alias("symbols"))
    header = F.struct(
        F.struct(zero.alias("timestamp"), F.lit("").alias("machine"),
                 _empty("array<string>").alias("characteristics")).alias("coff"),
        F.struct(F.lit("").alias("subsystem"), _empty("array<string>").alias("dll_characteristics"),
                 F.lit("").alias("magic"),
                 *(zero.alias(f) for f in layout.HEADER_VERSION_FIELDS)).alias("optional"))
    section = F.struct(
        F.coalesce("entry", F.lit("")).alias("entry"),
        F.coalesce(F.col("sections"), F.expr(
            "cast(array() as array<struct<name:string,size:bigint,entropy:double,vsize:bigint,"
            "props:array<string>>>)")).alias("sections"))
    return joined.select(
        *(F.col(c).cast("int") if c == "label" else c for c in keep), "sha256", F.lit("").alias("appeared"),
        F.lit("").alias("avclass"), "histogram", "byteentropy", strings.alias("strings"),
        general.alias("general"), header.alias("header"), section.alias("section"),
        F.coalesce(F.col("imports"), F.expr("cast(map() as map<string,array<string>>)")).alias("imports"),
        F.coalesce(F.col("exports"), _empty("array<string>")).alias("exports"),
        F.expr("cast(array() as array<struct<name:string,size:bigint,virtual_address:bigint>>)")
        .alias("datadirectories"))


def featurize_binaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records and feature vectors of every file; both are written."""
    recs = build_records(read_table(spark, data_dir, "binaries"), read_table(spark, data_dir, "pe_sections"),
                         read_table(spark, data_dir, "pe_entries"), read_table(spark, data_dir, "pe_imports"),
                         read_table(spark, data_dir, "pe_exports")).cache()
    out_dir = new_work_dir(spark, "featurize_binaries")
    sources.write_records(recs.drop("sample_id"), f"{out_dir}/records")
    vec = vectors.vectorize(recs, keep=("sample_id", "sha256", "label"))
    out = vec.select("sample_id", "sha256", "label", "features")
    out.write.mode("errorifexists").parquet(f"{out_dir}/features")
    recs.unpersist()
    return spark.read.parquet(f"{out_dir}/features")


def analyze_file_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Digest, size, sparsity and value statistics of every file at any depth of ``folder``.

    The files' raw records are written as JSON, and their feature values by name: one row a
    file, with the values that are not 0.
    """
    out_dir = new_work_dir(spark, "analyze_file_folder")
    store = stores.table_store(out_dir)
    recs = build_unparsed_records(sources.read_binaries(spark, folder, glob).select("file", "content"), ("file",))
    store.write("nested", recs)
    recs = store.read(spark, "nested")
    sources.write_records(recs, f"{out_dir}/records")
    names = F.array(*(F.lit(row[4]) for row in layout.catalog_rows()))
    vec = vectors.vectorize(recs.withColumn("size", F.col("general.size")), keep=("file", "sha256", "size"))
    store.write("features", vec.select("file", "sha256", "size", "features", F.filter(
        F.arrays_zip(names.alias("name"), F.col("features").alias("value")), lambda v: v["value"].isNull() | (v["value"] != 0)).alias("named")))
    nonzero = F.size(F.filter("features", lambda v: v != 0))
    rows = store.read(spark, "features").withColumn("nonzero", nonzero).withColumn(
        "sparsity_pct", 100 * (1 - F.col("nonzero") / layout.total_width()))
    return profiling.sample_value_stats(rows, ("file", "sha256", "size", "nonzero", "sparsity_pct"))
