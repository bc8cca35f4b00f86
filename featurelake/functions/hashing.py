"""Signed feature hashing.

A token is hashed with MurmurHash3 (x86, 32 bit, seed 0) over its UTF-8 bytes.  The
signed 32-bit result ``h`` selects bucket ``|h| mod n`` and adds ``+w`` when
``h >= 0`` and ``-w`` otherwise, ``w`` being 1 for plain tokens or the paired weight.
Spark's own ``hash``/``HashingTF`` use seed 42 and treat the trailing bytes
differently, so neither can be used.

Two implementations give the same values:

* :func:`murmur3_sql`, a Spark SQL column expression: a fold (``aggregate``) over
  4-byte little-endian words in 64-bit arithmetic, with every product masked
  back to 32 bits so nothing overflows under ANSI mode.  Bytes are read by
  decoding the UTF-8 encoding as ISO-8859-1, which maps each byte to one
  character.  It suits single columns and queries written in SQL.
* :func:`densify` with ``hashed=True``: vectorisation hashes a whole Arrow batch
  of tokens with NumPy (about a hundred times faster than the interpreted fold)
  in the same per-partition step that sums the slots into dense arrays.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from featurelake.functions.batches import ROWS

MASK = "4294967295"
# MurmurHash3 x86_32 constants, as signed 32-bit values where they exceed 2**31.
C1 = "-862048943"      # 0xcc9e2d51
C2 = "461845907"       # 0x1b873593
N_ADD = "3864292196"   # 0xe6546b64
F1 = "-2048144789"     # 0x85ebca6b
F2 = "-1028477387"     # 0xc2b2ae35

_ids = itertools.count()


def _var(prefix: str) -> str:
    return f"{prefix}{next(_ids)}"


def _bind(value: str, body) -> str:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    v = _var("v")
    return f"transform(array({value}), {v} -> {body(v)})[0]"


def _signed(x: str) -> str:
    return f"if({x} >= 2147483648, {x} - 4294967296, {x})"


def _mul32(x: str, c: str) -> str:
    return f"(({_signed(x)} * {c}) & {MASK})"


def _rotl(x: str, r: int) -> str:
    return f"((shiftleft({x}, {r}) | shiftrightunsigned({x}, {32 - r})) & {MASK})"


def _mix_k(k: str) -> str:
    return _bind(_mul32(k, C1), lambda a: _bind(_rotl(a, 15), lambda b: _mul32(b, C2)))


def _mul32_split(x: str, c: int) -> str:
    """``x * c mod 2**32`` for unsigned 32-bit ``x`` and ``c``, via 16-bit halves of ``x``."""
    return f"((({x} & 65535) * {c} + ((shiftrightunsigned({x}, 16) * {c}) & 65535) * 65536) & {MASK})"


def _fold_step(h: str, w: str) -> str:
    """One body step of the hash as plain arithmetic (no lambdas inside the fold)."""
    k = _mul32_split(_rotl(_mul32_split(w, 0xCC9E2D51), 15), 0x1B873593)
    r = _rotl(f"({h} ^ {k})", 13)
    return f"((({r} * 5) + {N_ADD}) & {MASK})"


def _byte(s: str, pos: str) -> str:
    return f"cast(ascii(substr({s}, {pos} + 1, 1)) as bigint)"


def _word(s: str, k: str) -> str:
    parts = [f"shiftleft({_byte(s, f'4 * {k} + {i}')}, {8 * i})" for i in range(4)]
    return "(" + " | ".join(parts) + ")"


def _fmix(h: str, length: str) -> str:
    """Final avalanche: xor the length, then shift-xor and multiply twice."""
    def xorshift(x, r):
        return f"({x} ^ shiftrightunsigned({x}, {r}))"

    return _bind(f"({h} ^ {length})", lambda x: _bind(
        xorshift(x, 16), lambda a: _bind(
            _mul32(a, F1), lambda b: _bind(
                xorshift(b, 13), lambda c: _bind(
                    _mul32(c, F2), lambda d: xorshift(d, 16))))))


def murmur3_sql(token_sql: str) -> str:
    """SQL expression: signed 32-bit MurmurHash3 (seed 0) of a string's UTF-8 bytes."""
    def with_bytes(s):
        n_words = f"(length({s}) div 4)"
        words = (f"if({n_words} > 0, transform(sequence(0, {n_words} - 1), k -> {_word(s, 'k')}), "
                 f"cast(array() as array<bigint>))")
        w = _var("w")
        h = _var("h")
        # The word array is bound first: ``aggregate`` must only see a lambda
        # variable, not a lambda that reads an outer variable.
        body = _bind(words, lambda ws: f"aggregate({ws}, cast(0 as bigint), ({h}, {w}) -> {_fold_step(h, w)})")
        tail_pos = f"(4 * {n_words})"
        rem = f"(length({s}) % 4)"
        tail = (f"(if({rem} >= 1, {_byte(s, tail_pos)}, 0) | "
                f"if({rem} >= 2, shiftleft({_byte(s, tail_pos + ' + 1')}, 8), 0) | "
                f"if({rem} >= 3, shiftleft({_byte(s, tail_pos + ' + 2')}, 16), 0))")

        def finish(h0):
            tail_mixed = _bind(tail, lambda tk: _mix_k(tk))
            return _bind(f"if({rem} > 0, {h0} ^ {tail_mixed}, {h0})",
                         lambda h1: _bind(_fmix(h1, f"cast(length({s}) as bigint)"), _signed))

        return _bind(body, finish)

    return _bind(f"decode(encode({token_sql}, 'UTF-8'), 'ISO-8859-1')", with_bytes)


def tokens_sql(tokens: str, n: int, offset: int = 0, weight_sql: str | None = None,
               token_field: str | None = None) -> str:
    """SQL for ``array<struct<t:string, w:double, n:int, o:int>>``: the tokens of one hashed block.

    ``tokens`` is an array expression.  For plain tokens each element is the
    token (weight 1); for pairs give ``token_field`` and ``weight_sql`` as
    expressions over the lambda variable ``x``.  ``n`` is the block's bucket count
    and ``o`` its first slot, so tokens of many blocks can share one hash pass.
    NULL tokens are dropped.
    """
    tok = f"x.{token_field}" if token_field else "x"
    weight = f"coalesce(cast({weight_sql} as double), 0D)" if weight_sql else "1D"
    built = (f"transform(coalesce({tokens}, array()), x -> named_struct("
             f"'t', {tok}, 'w', {weight}, 'n', {n}, 'o', {offset}))")
    return f"filter({built}, x -> x.t is not null)"


def shift_tokens_sql(tokens: str, by: int) -> str:
    """Move a token array's slots by ``by`` (to place a block inside a wider slot range)."""
    if by == 0:
        return tokens
    return f"transform({tokens}, x -> named_struct('t', x.t, 'w', x.w, 'n', x.n, 'o', x.o + {by}))"


def _scatter_function():
    """The scatter-add kernel, built as a closure so executors need only NumPy and PyArrow."""
    def scatter_add(pairs, width):
        if isinstance(pairs, pa.ChunkedArray):
            pairs = pairs.combine_chunks()
        n_rows = len(pairs)
        flat = pc.list_flatten(pairs)
        slots = flat.field("b").to_numpy(zero_copy_only=False).astype(np.int64)
        weights = flat.field("w").to_numpy(zero_copy_only=False).astype(np.float64)
        rows = pc.list_parent_indices(pairs).to_numpy(zero_copy_only=False).astype(np.int64)
        dense = np.bincount(rows * width + slots, weights=weights, minlength=n_rows * width)
        offsets = np.arange(0, n_rows * width + 1, width, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(dense.astype(np.float32)))

    return scatter_add


def _hash_function():
    """Signed MurmurHash3 x86_32 (seed 0) of every string in an Arrow array, vectorised with NumPy.

    Tokens are processed longest first, so the tokens still holding a 4-byte
    block at step ``j`` are a prefix of that order and each step is one slice.
    Arithmetic is in unsigned 64 bits, masked to 32 bits after each product.
    """
    mask = np.uint64(0xFFFFFFFF)

    def rotl(x, r):
        return ((x << np.uint64(r)) | (x >> np.uint64(32 - r))) & mask

    def mul(x, c):
        return (x * np.uint64(c)) & mask

    def mix_k(k):
        return mul(rotl(mul(k, 0xCC9E2D51), 15), 0x1B873593)

    def murmur(strings):
        strings = pc.cast(strings, pa.large_string()) if strings.type != pa.large_string() else strings
        n = len(strings)
        if n == 0:
            return np.zeros(0, dtype=np.int64)
        offs = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset:strings.offset + n + 1]
        data = strings.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        # A slice shares the bytes of its whole batch; only its own are widened.
        raw = np.concatenate([raw[offs[0]:offs[-1]], np.zeros(4, dtype=np.uint8)]).astype(np.uint64)
        start = offs[:-1] - offs[0]
        length = (offs[1:] - offs[:-1]).astype(np.int64)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        blocks = length // 4
        h = np.zeros(n, dtype=np.uint64)
        descending = -blocks
        for j in range(int(blocks[0])):
            m = int(np.searchsorted(descending, -j, side="left"))
            idx = start[:m] + 4 * j
            k = raw[idx] | (raw[idx + 1] << np.uint64(8)) | (raw[idx + 2] << np.uint64(16)) | (raw[idx + 3] << np.uint64(24))
            x = h[:m] ^ mix_k(k)
            h[:m] = (rotl(x, 13) * np.uint64(5) + np.uint64(0xE6546B64)) & mask
        rem = length % 4
        tail_at = start + 4 * blocks
        k = np.zeros(n, dtype=np.uint64)
        for b in (2, 1, 0):
            has = rem > b
            k[has] = (k[has] << np.uint64(8)) | raw[tail_at[has] + b]
        has = rem > 0
        h[has] ^= mix_k(k[has])
        h ^= length.astype(np.uint64)
        h ^= h >> np.uint64(16)
        h = mul(h, 0x85EBCA6B)
        h ^= h >> np.uint64(13)
        h = mul(h, 0xC2B2AE35)
        h ^= h >> np.uint64(16)
        signed = h.astype(np.int64)
        signed[signed >= 2 ** 31] -= 2 ** 32
        out = np.empty(n, dtype=np.int64)
        out[order] = signed
        return out

    return murmur


murmur3_arrow = _hash_function()


def _hash_scatter_function():
    """Kernel: ``list<struct<t, w, n, o>>`` tokens to dense ``list<float>`` rows (hash, then scatter-add)."""
    murmur = _hash_function()

    def hash_scatter(tokens, width):
        if isinstance(tokens, pa.ChunkedArray):
            tokens = tokens.combine_chunks()
        n_rows = len(tokens)
        flat = pc.list_flatten(tokens)
        h = murmur(flat.field("t"))
        w = flat.field("w").to_numpy(zero_copy_only=False).astype(np.float64)
        buckets = flat.field("n").to_numpy(zero_copy_only=False).astype(np.int64)
        base = flat.field("o").to_numpy(zero_copy_only=False).astype(np.int64)
        slots = base + np.abs(h) % buckets
        signed = np.where(h >= 0, w, -w)
        rows = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
        dense = np.bincount(rows * width + slots, weights=signed, minlength=n_rows * width)
        offsets = np.arange(0, n_rows * width + 1, width, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(dense.astype(np.float32)))

    return hash_scatter


def densify(df: DataFrame, columns: dict[str, tuple[str, int]], hashed: bool = False) -> DataFrame:
    """Replace pair columns by dense ``array<float>`` columns: ``{pairs: (out, width)}``.

    With ``hashed`` the columns hold tokens (:func:`tokens_sql`) that are hashed in
    the same vectorised step; otherwise they hold (slot, weight) pairs.

    Spark has no scatter-add array function (map lookups and array updates are
    linear per element), so this one step runs as a vectorised ``mapInArrow``
    over each partition, a few rows at a time: dense rows take far more memory than
    their pairs.  Callers should select only the columns they still need before this
    step.  Other columns pass through unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = []
    for f in df.schema.fields:
        if f.name in columns:
            fields.append(T.StructField(columns[f.name][0], T.ArrayType(T.FloatType()), True))
        else:
            fields.append(f)
    schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(schema)
    kernel = _hash_scatter_function() if hashed else _scatter_function()
    spec = dict(columns)

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                arrays = []
                for name in batch.schema.names:
                    col = batch.column(name)
                    arrays.append(kernel(col, spec[name][1]) if name in spec else col)
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)
