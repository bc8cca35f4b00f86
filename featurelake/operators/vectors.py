"""Vectorisation: raw records to fixed-width float32 feature groups.

Every group is computed from one record, so vectorising is a map with no
shuffle.  Plain groups are column expressions; hashed groups collect their
tokens in the JVM and hash and sum them in one vectorised Arrow step (see
:mod:`featurelake.functions.hashing`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake import layout
from featurelake.functions.hashing import densify, shift_tokens_sql, tokens_sql

FLOAT_ARRAY = "array<float>"


def distinct_records(records: DataFrame, key: str = "sha256") -> DataFrame:
    """One row per record key; repeated rows of a key are copies, so any one is kept."""
    return records.dropDuplicates([key])


def _floats(*exprs: str) -> Column:
    return F.expr("array(" + ", ".join(f"cast({e} as float)" for e in exprs) + ")")


def normalize_counts(col: str) -> Column:
    """Counts divided by their total, as float; an all-zero (or empty) array gives NULL elements."""
    total = f"aggregate({col}, cast(0 as bigint), (acc, x) -> acc + coalesce(x, 0))"
    # The total is computed once per row and bound to ``s``, not once per element.
    return F.expr(f"transform(array({total}), s -> transform({col}, x -> cast(try_divide(x, s) as float)))[0]")


def strings_vector(col: str = "strings") -> Column:
    """numstrings, avlength, printables, 96 shares of printables, entropy, paths, urls, registry, MZ."""
    divisor = f"if({col}.printables > 0, cast({col}.printables as double), 1D)"
    head = _floats(f"{col}.numstrings", f"{col}.avlength", f"{col}.printables")
    dist = F.expr(f"transform({col}.printabledist, x -> cast(x / {divisor} as float))")
    tail = _floats(*(f"{col}.{f}" for f in layout.STRINGS_TAIL_FIELDS))
    return F.concat(head, dist, tail)


def general_vector(col: str = "general") -> Column:
    return _floats(*(f"{col}.{f}" for f in layout.GENERAL_FIELDS))


def header_tokens(col: str = "header") -> str:
    """Tokens of the five 10-bucket header hashes, slots 0-49."""
    blocks = [
        f"array({col}.coff.machine)",
        f"{col}.coff.characteristics",
        f"array({col}.optional.subsystem)",
        f"{col}.optional.dll_characteristics",
        f"array({col}.optional.magic)",
    ]
    return "concat(" + ", ".join(tokens_sql(b, 10, offset=10 * i) for i, b in enumerate(blocks)) + ")"


def header_head(col: str = "header") -> Column:
    return _floats(f"{col}.coff.timestamp")


def header_tail(col: str = "header") -> Column:
    return _floats(*(f"{col}.optional.{f}" for f in layout.HEADER_VERSION_FIELDS))


def section_counts_columns(col: str = "section") -> dict[str, Column]:
    """The five section counts: all, zero-size, unnamed, read+execute, write."""
    s = f"coalesce({col}.sections, array())"
    return {
        "n_sections": F.expr(f"size({s})"),
        "n_zero_size": F.expr(f"size(filter({s}, x -> x.size = 0))"),
        "n_unnamed": F.expr(f"size(filter({s}, x -> x.name = ''))"),
        "n_read_execute": F.expr(
            f"size(filter({s}, x -> array_contains(x.props, 'MEM_READ') "
            f"and array_contains(x.props, 'MEM_EXECUTE')))"),
        "n_write": F.expr(f"size(filter({s}, x -> array_contains(x.props, 'MEM_WRITE')))"),
    }


def section_tokens(col: str = "section") -> str:
    """Tokens of five 50-bucket hashes: name/size, name/entropy, name/vsize, entry, entry props."""
    s = f"coalesce({col}.sections, array())"
    entry_props = (f"flatten(transform(filter({s}, x -> x.name = {col}.entry), "
                   f"x -> coalesce(x.props, array())))")
    parts = [
        tokens_sql(s, 50, 0, weight_sql="x.size", token_field="name"),
        tokens_sql(s, 50, 50, weight_sql="x.entropy", token_field="name"),
        tokens_sql(s, 50, 100, weight_sql="x.vsize", token_field="name"),
        tokens_sql(f"array({col}.entry)", 50, 150),
        tokens_sql(entry_props, 50, 200),
    ]
    return f"concat({', '.join(parts)})"


def section_head(col: str = "section") -> Column:
    return F.array(*(c.cast("float") for c in section_counts_columns(col).values()))


def imports_tokens(col: str = "imports") -> str:
    """Tokens of distinct lower-cased libraries (slots 0-255) and ``lower(library):function``."""
    m = f"coalesce({col}, map())"
    libraries = f"array_distinct(transform(map_keys({m}), k -> lower(k)))"
    functions = (f"flatten(transform(map_entries({m}), e -> "
                 f"transform(coalesce(e.value, array()), f -> concat(lower(e.key), ':', f))))")
    return f"concat({tokens_sql(libraries, 256, 0)}, {tokens_sql(functions, 1024, 256)})"


def exports_tokens(col: str = "exports") -> str:
    return tokens_sql(col, 128, 0)


def directories_vector(col: str = "datadirectories") -> Column:
    """size and virtual address of the first 15 entries by position, zero-padded."""
    d = f"coalesce({col}, array())"
    return F.expr(
        f"flatten(transform(sequence(0, {layout.DIRECTORY_SLOTS - 1}), i -> "
        f"array(cast(coalesce(get({d}, i).size, 0) as float), "
        f"cast(coalesce(get({d}, i).virtual_address, 0) as float))))")


@dataclass(frozen=True)
class FeatureGroup:
    """A named feature group of ``width`` float values computed from one record column.

    A plain group gives ``vector``, a column expression over the record column.
    A hashed group gives ``tokens`` (SQL for its hashed tokens over
    ``hashed_width`` slots) plus optional ``head`` and ``tail`` arrays placed before
    and after the hashed block.  Users add groups of their own as :class:`CustomGroup`.
    """
    name: str
    width: int
    vector: Callable[[str], Column] | None = None
    source: str | None = None
    tokens: Callable[[str], str] | None = None
    hashed_width: int = 0
    head: Callable[[str], Column] | None = None
    tail: Callable[[str], Column] | None = None

    @property
    def column(self) -> str:
        return self.source or self.name


GROUPS: dict[str, FeatureGroup] = {
    "histogram": FeatureGroup("histogram", 256, normalize_counts),
    "byteentropy": FeatureGroup("byteentropy", 256, normalize_counts),
    "strings": FeatureGroup("strings", 104, strings_vector),
    "general": FeatureGroup("general", 10, general_vector),
    "header": FeatureGroup("header", 62, tokens=header_tokens, hashed_width=50,
                           head=header_head, tail=header_tail),
    "section": FeatureGroup("section", 255, tokens=section_tokens, hashed_width=250, head=section_head),
    "imports": FeatureGroup("imports", 1280, tokens=imports_tokens, hashed_width=1280),
    "exports": FeatureGroup("exports", 128, tokens=exports_tokens, hashed_width=128),
    "datadirectories": FeatureGroup("datadirectories", 30, directories_vector),
}


@dataclass(frozen=True)
class CustomGroup:
    """A feature group of the user's own, which :func:`vectorize` appends to the built-in ones.

    ``raw`` takes the group's raw value from a record, and ``vector`` turns the column that
    holds it into ``width`` floats.
    """
    name: str
    width: int
    raw: Callable[[], Column]
    vector: Callable[[str], Column]


def _of_width(group: CustomGroup, raw: str) -> Column:
    """The group's vector; an error if it differs from the declared width, which would shift later groups."""
    values = group.vector(raw)
    return F.when(F.size(values) == group.width, values).otherwise(F.raise_error(F.concat(
        F.lit(f"group {group.name} declares {group.width} values but gives "), F.size(values).cast("string"))))


def section_entropy() -> CustomGroup:
    """Lowest, mean and highest entropy of a file's sections; zeros if no entropy is known."""
    def spread(column: str) -> Column:
        total = F.aggregate(column, F.lit(0.0), lambda s, x: s + x)
        values = (F.array_min(column), F.try_divide(total, F.size(column)), F.array_max(column))
        return F.array(*(F.coalesce(v, F.lit(0.0)).cast("float") for v in values))

    return CustomGroup("section_entropy", 3, lambda: F.filter(
        F.transform("section.sections", lambda s: s["entropy"].cast("double")), lambda e: e.isNotNull()), spread)


def group_names(version: int = 2) -> list[str]:
    return [g.name for g in layout.groups(version)]


def group_columns(df: DataFrame, chosen: Sequence[FeatureGroup], keep: Sequence[str],
                  prefix: str = "_g_") -> DataFrame:
    """Project ``keep`` plus one ``array<float>`` column ``<prefix><group>`` per chosen group.

    Plain groups and the head/tail parts of hashed groups are JVM expressions.
    The tokens of all hashed groups go into one array, each block placed at its
    own slots; one vectorised :func:`densify` step hashes them and sums them
    into a dense block, which is then sliced back into groups.
    """
    cols: list[Column] = [F.col(c) for c in keep]
    token_parts: list[str] = []
    base = 0
    spans: dict[str, tuple[int, int]] = {}
    for g in chosen:
        if g.tokens is None:
            cols.append(g.vector(g.column).alias(prefix + g.name))
            continue
        if g.head:
            cols.append(g.head(g.column).alias(f"_head_{g.name}"))
        if g.tail:
            cols.append(g.tail(g.column).alias(f"_tail_{g.name}"))
        token_parts.append(shift_tokens_sql(g.tokens(g.column), base))
        spans[g.name] = (base, g.hashed_width)
        base += g.hashed_width
    if not token_parts:
        return df.select(*cols)
    tokens = token_parts[0] if len(token_parts) == 1 else f"concat({', '.join(token_parts)})"
    cols.append(F.expr(tokens).alias("_tokens"))
    out = densify(df.select(*cols), {"_tokens": ("_dense", base)}, hashed=True)
    assembled: list[Column] = []
    for g in chosen:
        if g.tokens is None:
            assembled.append(F.col(prefix + g.name))
            continue
        start, width = spans[g.name]
        block = F.slice("_dense", start + 1, width) if len(spans) > 1 else F.col("_dense")
        parts = ([F.col(f"_head_{g.name}")] if g.head else []) + [block] \
            + ([F.col(f"_tail_{g.name}")] if g.tail else [])
        assembled.append((F.concat(*parts) if len(parts) > 1 else parts[0]).alias(prefix + g.name))
    return out.select(*(F.col(c) for c in keep), *assembled)


def _present(value: Column, kind: T.DataType) -> Column:
    """True when a value and, in a structure, all its fields are there."""
    ok = value.isNotNull()
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            ok = ok & _present(value.getField(f.name), f.dataType)
    return ok


def group_valid(records: DataFrame, record_col: str, group: str) -> Column:
    """True when a record's raw group value has all its fields and the declared shape; never null."""
    c = F.col(record_col)
    ok = _present(c, records.schema[record_col].dataType)
    if group in ("histogram", "byteentropy"):
        ok = ok & (F.size(c) == 256)
    if group == "strings":
        ok = ok & (F.size(c.getField("printabledist")) == 96)
    return F.coalesce(ok, F.lit(False))


def vectorize(records: DataFrame, version: int = 2, groups: Sequence[str] | None = None,
              keep: Sequence[str] = ("sha256", "label", "appeared", "avclass", "subset"),
              keep_groups: bool = False, extra: Sequence[CustomGroup] = ()) -> DataFrame:
    """``keep`` columns plus ``valid`` and ``features`` (float32 array), optionally one array per group.

    ``groups`` defaults to the layout of ``version``; an explicit list is taken
    literally, in the order given, and unknown names are rejected.  A record whose
    groups cannot all be computed gets an all-zero vector and ``valid = false``.
    The vectors of ``extra`` groups follow, also for such a record.
    """
    names = list(groups) if groups is not None else group_names(version)
    unknown = [n for n in names if n not in GROUPS]
    if unknown:
        raise ValueError(f"unknown feature groups: {unknown}")
    chosen = [GROUPS[n] for n in names]
    width = sum(g.width for g in chosen)
    valid = F.lit(True)
    for g in chosen:
        valid = valid & group_valid(records, g.column, g.name)
    keep = [c for c in keep if c in records.columns]
    own = {f"_own_{g.name}": g for g in extra}
    with_valid = records.withColumn("valid", valid)
    if own:
        with_valid = with_valid.withColumns({c: g.raw() for c, g in own.items()})
        with_valid = with_valid.withColumns({c: _of_width(g, c) for c, g in own.items()})
    out = group_columns(with_valid, chosen, [*keep, "valid", *own])
    concat = F.concat(*(F.col(f"_g_{g.name}") for g in chosen))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    out = out.withColumn("features", F.when(F.col("valid"), concat).otherwise(zeros))
    if own:
        out = out.withColumn("features", F.concat("features", *own)).drop(*own)
    if keep_groups:
        return out.withColumnsRenamed({f"_g_{g.name}": f"{g.name}_vec" for g in chosen})
    return out.drop(*(f"_g_{g.name}" for g in chosen))


def group_vector(df: DataFrame, group: str, keep: Sequence[str] = ("sha256",),
                 out: str = "values") -> DataFrame:
    """``keep`` columns plus one group's vector as column ``out``."""
    res = group_columns(df, [GROUPS[group]], list(keep))
    return res.withColumnRenamed(f"_g_{group}", out)


def split_groups(features: DataFrame, col: str = "features",
                 widths: Sequence[tuple[str, int]] = layout.GROUP_WIDTHS) -> DataFrame:
    """Cut a flat vector into one array column per group, by name and width in vector order."""
    cols, start = {}, 1
    for name, width in widths:
        cols[name] = F.slice(F.col(col), start, width)
        start += width
    return features.withColumns(cols)
