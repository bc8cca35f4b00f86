"""Declared schemas of the raw record, the parser child tables and process snapshots.

Raw records are never read with schema inference: inference would turn the
library-to-functions map into one struct field per library name.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, I, S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


STRINGS_TYPE = T.StructType([
    _f("numstrings", L), _f("avlength", D), _f("printabledist", T.ArrayType(D)),
    _f("printables", L), _f("entropy", D), _f("paths", L), _f("urls", L),
    _f("registry", L), _f("MZ", L),
])

GENERAL_TYPE = T.StructType([
    _f("size", L), _f("vsize", L), _f("has_debug", I), _f("exports", L), _f("imports", L),
    _f("has_relocations", I), _f("has_resources", I), _f("has_signature", I),
    _f("has_tls", I), _f("symbols", L),
])

COFF_TYPE = T.StructType([
    _f("timestamp", L), _f("machine", S), _f("characteristics", T.ArrayType(S)),
])

OPTIONAL_TYPE = T.StructType([
    _f("subsystem", S), _f("dll_characteristics", T.ArrayType(S)), _f("magic", S),
    _f("major_image_version", L), _f("minor_image_version", L),
    _f("major_linker_version", L), _f("minor_linker_version", L),
    _f("major_operating_system_version", L), _f("minor_operating_system_version", L),
    _f("major_subsystem_version", L), _f("minor_subsystem_version", L),
    _f("sizeof_code", L), _f("sizeof_headers", L), _f("sizeof_heap_commit", L),
])

HEADER_TYPE = T.StructType([_f("coff", COFF_TYPE), _f("optional", OPTIONAL_TYPE)])

SECTION_ENTRY_TYPE = T.StructType([
    _f("name", S), _f("size", L), _f("entropy", D), _f("vsize", L), _f("props", T.ArrayType(S)),
])

SECTION_TYPE = T.StructType([_f("entry", S), _f("sections", T.ArrayType(SECTION_ENTRY_TYPE))])

IMPORTS_TYPE = T.MapType(S, T.ArrayType(S))

DIRECTORY_TYPE = T.StructType([_f("name", S), _f("size", L), _f("virtual_address", L)])

# Feature-group fields of a raw record, in vector order.
GROUP_FIELDS = [
    _f("histogram", T.ArrayType(L)),
    _f("byteentropy", T.ArrayType(L)),
    _f("strings", STRINGS_TYPE),
    _f("general", GENERAL_TYPE),
    _f("header", HEADER_TYPE),
    _f("section", SECTION_TYPE),
    _f("imports", IMPORTS_TYPE),
    _f("exports", T.ArrayType(S)),
    _f("datadirectories", T.ArrayType(DIRECTORY_TYPE)),
]

METADATA_FIELDS = [_f("sha256", S), _f("appeared", S), _f("label", I), _f("avclass", S)]

# One JSON line of a record shard.
RAW_RECORD = T.StructType(METADATA_FIELDS + GROUP_FIELDS)

# A stored record carries its subset as well.
RECORD = T.StructType(METADATA_FIELDS + [_f("subset", S)] + GROUP_FIELDS)

SNAPSHOT = T.StructType([
    _f("event_id", L), _f("host", S), _f("ts", T.TimestampType()), _f("pid", L),
    _f("name", S), _f("exe", S), _f("username", S), _f("cmdline", S),
    _f("cpu_percent", D), _f("write_bytes", L), _f("sha256", S),
])

ALERT = T.StructType([
    _f("event_id", L), _f("host", S), _f("ts", T.TimestampType()), _f("rule", S),
    _f("name", S), _f("pid", L), _f("exe", S),
])
