"""Nest flat parser rows (sections, imports, exports, entry points) into per-file structures.

Each child table has a ``sample_id`` and a ``pos`` column giving the parser's
order.  Nesting is one aggregation per file; lists are ordered by ``pos`` with
``array_sort`` over collected structs, so the result does not depend on the
order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_LIMIT = 10000   # longest function or export name kept, in characters


def cut_property(col: str = "p") -> str:
    """SQL: the part of a property name after its last dot (the whole name if it has none)."""
    return f"substring_index({col}, '.', -1)"


def nest_sections(sections: DataFrame, entries: DataFrame, key: str = "sample_id") -> DataFrame:
    """``(key, entry, sections)`` for every file present in either table.

    The entry section is the lowest-``pos`` section whose ``[rva, rva + vsize)``
    contains the entry address, else the lowest-``pos`` section with the
    ``MEM_EXECUTE`` property, else ``""``.  Repeated ``(key, pos)`` rows are copies.
    """
    sec = (sections.dropDuplicates([key, "pos"])
           .withColumn("props", F.expr(f"transform(props, p -> {cut_property()})")))
    joined = sec.join(entries.select(key, "entry_rva"), key, "full")
    contains = ((F.col("rva") <= F.col("entry_rva"))
                & (F.col("entry_rva") < F.col("rva") + F.col("vsize")))
    executable = F.array_contains("props", "MEM_EXECUTE")
    present = F.col("pos").isNotNull()
    item = F.struct("pos", "name", "size", "entropy", "vsize", "props")
    agg = joined.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(present, item))).alias("_items"),
        F.min(F.when(present & contains, F.struct("pos", "name"))).alias("_by_address"),
        F.min(F.when(present & executable, F.struct("pos", "name"))).alias("_by_props"))
    listed = F.expr("transform(_items, s -> named_struct('name', s.name, 'size', s.size, "
                    "'entropy', s.entropy, 'vsize', s.vsize, 'props', s.props))")
    return agg.select(
        key,
        F.coalesce(F.col("_by_address.name"), F.col("_by_props.name"), F.lit("")).alias("entry"),
        listed.alias("sections"))


def _function_name() -> F.Column:
    return F.when(F.col("function").isNotNull(), F.substring("function", 1, NAME_LIMIT)) \
        .otherwise(F.concat(F.lit("ordinal"), F.col("ordinal").cast("string")))


def nest_imports(imports: DataFrame, key: str = "sample_id") -> DataFrame:
    """``(key, imports, imports_count)``: library -> functions in ``pos`` order, repeats kept.

    Libraries are grouped by their exact name; a null function becomes
    ``ordinal<N>``; names are cut to 10,000 characters.  The per-library lists are
    built by ``(key, library)`` and then merged per file; rows are first
    partitioned by file so both aggregations share one shuffle.
    """
    rows = imports.repartition(key).select(key, "pos", "library", _function_name().alias("fn"))
    per_lib = rows.groupBy(key, "library").agg(
        F.min("pos").alias("_first"),
        F.array_sort(F.collect_list(F.struct("pos", "fn"))).alias("_fns"),
        F.count(F.lit(1)).alias("_n"))
    return per_lib.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_first", "library", F.col("_fns.fn").alias("fns"))))
        .alias("_libs"),
        F.sum("_n").alias("imports_count")).select(
        key,
        F.map_from_arrays(F.col("_libs.library"), F.col("_libs.fns")).alias("imports"),
        F.col("imports_count").cast("long"))


def nest_exports(exports: DataFrame, key: str = "sample_id") -> DataFrame:
    """``(key, exports, exports_count)``: exported names in ``pos`` order, cut to 10,000 characters."""
    agg = exports.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.substring("name", 1, NAME_LIMIT).alias("n"))))
        .alias("_e"),
        F.count(F.lit(1)).alias("exports_count"))
    return agg.select(key, F.col("_e.n").alias("exports"), F.col("exports_count").cast("long"))
