"""Feature vector layout: the ordered feature groups, their widths and names.

A feature vector is the concatenation of nine groups in a fixed order.  Version 1
of the layout stops after ``exports`` (2,351 values); version 2 appends the data
directories (2,381 values).  Every operator that cuts, names or profiles vectors
takes its offsets from here, so the layout is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Feature groups in vector order with their widths.
GROUP_WIDTHS: list[tuple[str, int]] = [
    ("histogram", 256),
    ("byteentropy", 256),
    ("strings", 104),
    ("general", 10),
    ("header", 62),
    ("section", 255),
    ("imports", 1280),
    ("exports", 128),
    ("datadirectories", 30),
]

# Groups computed from raw bytes alone (no parser output needed).
BYTE_GROUPS = ("histogram", "byteentropy", "strings")

# Groups exempt from the variance filter when cleaning.
VARIANCE_EXEMPT = ("histogram", "byteentropy")

# Names of the ten general fields, in vector order.
GENERAL_FIELDS = [
    "size", "vsize", "has_debug", "exports", "imports",
    "has_relocations", "has_resources", "has_signature", "has_tls", "symbols",
]

# Numeric optional-header fields that close the header group, in vector order.
HEADER_VERSION_FIELDS = [
    "major_image_version", "minor_image_version",
    "major_linker_version", "minor_linker_version",
    "major_operating_system_version", "minor_operating_system_version",
    "major_subsystem_version", "minor_subsystem_version",
    "sizeof_code", "sizeof_headers", "sizeof_heap_commit",
]

# Trailing scalar fields of the strings group, after the 96-bin distribution.
STRINGS_TAIL_FIELDS = ["entropy", "paths", "urls", "registry", "MZ"]

# Data directory slots used by the vector (the rest are ignored).
DIRECTORY_SLOTS = 15


@dataclass(frozen=True)
class Group:
    name: str
    width: int
    offset: int
    order: int


def groups(version: int = 2) -> list[Group]:
    """Ordered groups of a layout version; versions other than 1 and 2 are rejected."""
    if version not in (1, 2):
        raise ValueError(f"unknown feature version {version!r}; expected 1 or 2")
    chosen = GROUP_WIDTHS if version == 2 else GROUP_WIDTHS[:-1]
    out, offset = [], 0
    for order, (name, width) in enumerate(chosen):
        out.append(Group(name, width, offset, order))
        offset += width
    return out


def total_width(version: int = 2) -> int:
    return sum(g.width for g in groups(version))


def _local_names(name: str, width: int) -> list[str]:
    if name == "histogram":
        return [f"byte_0x{i:02x}" for i in range(width)]
    if name == "byteentropy":
        return [f"entropy_bin{i // 16:02d}_nibble{i % 16:x}" for i in range(width)]
    if name == "strings":
        return (["numstrings", "avlength", "printables"]
                + [f"printable_0x{0x20 + i:02x}" for i in range(96)]
                + STRINGS_TAIL_FIELDS)
    if name == "general":
        return list(GENERAL_FIELDS)
    if name == "header":
        hashed = [f"{field}_hash{i}" for field in
                  ("machine", "characteristics", "subsystem", "dll_characteristics", "magic")
                  for i in range(10)]
        return ["timestamp"] + hashed + HEADER_VERSION_FIELDS
    if name == "section":
        counts = ["n_sections", "n_zero_size", "n_unnamed", "n_read_execute", "n_write"]
        hashed = [f"{field}_hash{i}" for field in
                  ("size", "entropy", "vsize", "entry_name", "entry_props") for i in range(50)]
        return counts + hashed
    if name == "imports":
        return [f"library_hash{i}" for i in range(256)] + [f"function_hash{i}" for i in range(1024)]
    if name == "exports":
        return [f"export_hash{i}" for i in range(width)]
    if name == "datadirectories":
        return [f"dir{i // 2:02d}_{'size' if i % 2 == 0 else 'virtual_address'}" for i in range(width)]
    return [f"{name}_{i}" for i in range(width)]


def catalog_rows(version: int = 2) -> list[tuple[str, int, int, int, str]]:
    """Rows ``(grp, group_order, local_idx, global_idx, name)`` for every vector slot."""
    rows = []
    for g in groups(version):
        for i, local in enumerate(_local_names(g.name, g.width)):
            rows.append((g.name, g.order, i, g.offset + i, f"{g.name}.{local}"))
    return rows


CATALOG_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType(), False),
    T.StructField("group_order", T.IntegerType(), False),
    T.StructField("local_idx", T.IntegerType(), False),
    T.StructField("global_idx", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
])


def catalog(spark: SparkSession, version: int = 2) -> DataFrame:
    """The feature catalog as a small DataFrame (at most 2,381 rows, safe to broadcast)."""
    return spark.createDataFrame(catalog_rows(version), CATALOG_SCHEMA)
