"""The click record's bare Avro binary encoding (no container header).

Wire format: each field in schema order; a long is a zig-zag varint, a
string is a zig-zag varint byte length followed by its UTF-8 bytes.

Encoding is built from JVM expressions only (hex pieces of the varints,
then ``unhex``), so it runs inside whole-stage code generation.  Decoding
walks variable-length fields one after another.  ``decode_click`` does it
for a whole Arrow batch at a time (the faster path measured);
``decode_click_columns`` does it with JVM higher-order functions only.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ..schemas import CLICK_FIELDS

# Ship this module's code to Python workers by value, so executors decode
# payloads without needing the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING, _LONG = "string", "long"
CLICK_WIRE_TYPES = [_STRING, _STRING, _LONG, _STRING, _STRING, _STRING]


def _zigzag(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_hex(u: Column) -> Column:
    """Hex text of an unsigned 64-bit varint (``u`` read as unsigned)."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(u, 7 * i)
        # The tenth byte holds the last bit; Spark would take a shift by 70 as one by 6.
        more = F.shiftrightunsigned(u, 7 * (i + 1)) != 0 if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(0x7F).bitwiseOR(F.when(more, 0x80).otherwise(0))
        present = F.lit(True) if i == 0 else (rest != 0)
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.concat(*parts)


def _string_hex(s: Column) -> Column:
    raw = F.encode(s, "UTF-8")
    return F.concat(_varint_hex(_zigzag(F.octet_length(raw))), F.hex(raw))


def encode_click(*cols) -> Column:
    """Bare Avro datum of a click from its six fields; null if any field is null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (cols or CLICK_FIELDS)]
    pieces = []
    for c, typ in zip(cols, CLICK_WIRE_TYPES):
        pieces.append(_varint_hex(_zigzag(c)) if typ == _LONG else _string_hex(c))
    return F.unhex(F.concat(*pieces))


_MASK64 = (1 << 64) - 1


def decode_datum(buf: bytes | None):
    """Decode one click datum; None when it ends early or holds invalid text.

    Bytes after a complete record are ignored.
    """
    if buf is None:
        return None
    pos, size, out = 0, len(buf), []
    for typ in CLICK_WIRE_TYPES:
        acc = shift = 0
        while True:
            if pos >= size or shift > 63:
                return None
            b = buf[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            if b < 0x80:
                break
            shift += 7
        acc &= _MASK64
        value = (acc >> 1) ^ -(acc & 1)
        if typ == _LONG:
            out.append(value)
            continue
        if value < 0 or pos + value > size:
            return None
        try:
            out.append(bytes(buf[pos:pos + value]).decode("utf-8"))
        except UnicodeDecodeError:
            return None
        pos += value
    return out


_DECODED_TYPE = T.StructType(
    [T.StructField("decoded", T.BooleanType())]
    + [T.StructField(c, T.LongType() if t == _LONG else T.StringType())
       for c, t in zip(CLICK_FIELDS, CLICK_WIRE_TYPES)])


def _varints(data: np.ndarray, at: np.ndarray, end: np.ndarray, ok: np.ndarray) -> np.ndarray:
    """Read a zig-zag varint of each record at ``at``, which moves on; clears ``ok`` where it ends early."""
    acc, todo = np.zeros(len(at), "u8"), np.flatnonzero(ok)
    for i in range(10):
        short = at[todo] >= end[todo]
        ok[todo[short]] = False
        todo = todo[~short]
        byte = data[at[todo]].astype("u8")
        acc[todo] |= (byte & np.uint64(0x7F)) << np.uint64(7 * i)
        at[todo] += 1
        todo = todo[byte >= 0x80]
        if not len(todo):
            break
    ok[todo] = False
    return (acc >> np.uint64(1)).view("i8") ^ -(acc & np.uint64(1)).view("i8")


def _cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Strings of ``size`` bytes from ``start`` on."""
    ends = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    return pa.Array.from_buffers(pa.large_string(), len(size), [
        None, pa.py_buffer(ends.astype("i8")), pa.py_buffer(data[place])]).cast(pa.string())


def decode_data(payload: pa.Array) -> pa.StructArray:
    """Decode many datums field by field, each as :func:`decode_datum` does."""
    payload = payload.cast(pa.large_binary())
    bounds = np.frombuffer(payload.buffers()[1], "i8")[payload.offset:payload.offset + len(payload) + 1]
    data = np.frombuffer(payload.buffers()[2] or b"", "u1")
    at, end = bounds[:-1].copy(), bounds[1:]
    ok = payload.is_valid().to_numpy(zero_copy_only=False).copy()
    wide = np.concatenate([[0], np.cumsum(data >= 0x80)])
    read = []
    for typ in CLICK_WIRE_TYPES:
        value = _varints(data, at, end, ok)
        if typ == _LONG:
            read.append((value, None))
            continue
        ok &= (value >= 0) & (value <= end - at)
        size = np.where(ok, value, 0)
        # Only text beyond ASCII can be invalid.
        for i in np.flatnonzero(wide[at + size] > wide[at]):
            try:
                data[at[i]:at[i] + size[i]].tobytes().decode("utf-8")
            except UnicodeDecodeError:
                ok[i] = False
        read.append((at.copy(), size))
        at += size
    lost = pa.array(~ok)
    fields = [pa.array(x, mask=~ok) if size is None else
              pc.if_else(lost, pa.scalar(None, pa.string()), _cut(data, x, np.where(ok, size, 0))) for x, size in read]
    return pa.StructArray.from_arrays([pa.array(ok), *fields], names=["decoded", *CLICK_FIELDS])


@arrow_udf(_DECODED_TYPE)
def decode_click(payload: pa.Array) -> pa.Array:
    """Arrow-batched decode of click payloads into (decoded, six fields)."""
    return decode_data(payload)


def _decode_steps_sql(bytes_col: str, size_col: str, payload_col: str) -> str:
    """SQL walking the datum field by field, three steps per field.

    Step 0 of a field reads its varint, step 1 slices the string it
    announces (or takes the long), step 2 checks and keeps the value.
    ``bytes_col`` is an array of the payload's byte values, ``size_col`` its
    length.  The accumulator keeps the read position, whether every step so
    far succeeded, the varint just read, the slice, the strings and the long.
    """
    # try_ forms: Spark may evaluate both sides of an IF, so reads past the
    # end must give null rather than fail.
    byte = f"try_element_at({bytes_col}, acc.pos + k + 1)"
    varint = (
        "aggregate(sequence(0, 9), named_struct('v', 0L, 'len', 0, 'done', false), "
        f"(a, k) -> IF(a.done OR acc.pos + k >= {size_col}, a, named_struct("
        f"'v', a.v | shiftleft(CAST({byte} & 127 AS BIGINT), 7 * k), "
        f"'len', k + 1, 'done', {byte} < 128)))")
    zz = "(shiftrightunsigned(acc.tmp.v, 1) ^ -(acc.tmp.v & 1L))"
    start = "(acc.pos + acc.tmp.len)"
    fits = f"(acc.tmp.done AND {zz} >= 0 AND {start} + {zz} <= {size_col})"

    def state(pos="acc.pos", ok="acc.ok", tmp="acc.tmp", cut="acc.cut", s="acc.s", ts="acc.ts"):
        return (f"named_struct('pos', {pos}, 'ok', {ok}, 'tmp', {tmp}, 'cut', {cut}, "
                f"'s', {s}, 'ts', {ts})")

    read = state(tmp=varint)
    take_long = state(pos=start, ok="acc.tmp.done", ts=zz)
    slice_text = state(
        pos=f"IF({fits}, {start} + try_cast({zz} AS INT), acc.pos)", ok=fits,
        cut=f"IF({fits}, CAST(substring({payload_col}, {start} + 1, try_cast({zz} AS INT)) AS STRING), NULL)")
    keep_text = state(ok="coalesce(is_valid_utf8(acc.cut), false)", s="concat(acc.s, array(acc.cut))")
    init = ("named_struct('pos', 0, 'ok', true, "
            "'tmp', named_struct('v', 0L, 'len', 0, 'done', false), "
            "'cut', CAST(NULL AS STRING), 's', CAST(array() AS array<string>), "
            "'ts', CAST(NULL AS BIGINT))")
    # Steps 6-8 belong to the long field (click_ts), the third in wire order.
    step = (f"(acc, t) -> IF(NOT acc.ok, acc, IF(t % 3 = 0, {read}, "
            f"IF(t = 7, {take_long}, IF(t = 8, acc, IF(t % 3 = 1, {slice_text}, {keep_text})))))")
    return f"aggregate(sequence(0, 17), {init}, {step})"


def decode_click_columns(df, payload: str = "payload", prefix: str = "_avro"):
    """Add ``decoded`` and the six click fields, decoded with JVM expressions only.

    A null payload gives null fields and a null ``decoded``.  Bytes after a
    complete record are ignored; a datum that ends early, has a negative
    length or holds text that is not valid UTF-8 gives ``decoded`` false and
    null fields.
    """
    size, values, walk = (f"{prefix}_n", f"{prefix}_b", f"{prefix}_w")
    # Byte values: the payload read as ISO-8859-1 has one character per
    # byte, whose code is the byte's value.
    staged = (df.withColumn(size, F.length(F.col(payload)))
              .withColumn(values, F.expr(
                  f"transform(split(decode({payload}, 'ISO-8859-1'), ''), c -> ascii(c))"))
              .withColumn(walk, F.expr(_decode_steps_sql(values, size, payload))))
    ok = F.when(F.col(payload).isNotNull(), F.col(f"{walk}.ok"))
    texts = F.col(f"{walk}.s")
    fields = {
        "event_id": texts[0], "ad_id": texts[1], "click_ts": F.col(f"{walk}.ts"),
        "user_id": texts[2], "ip": texts[3], "country": texts[4],
    }
    out = staged.withColumn("decoded", ok)
    for name in CLICK_FIELDS:
        out = out.withColumn(name, F.when(F.col("decoded"), fields[name]))
    return out.drop(size, values, walk)
