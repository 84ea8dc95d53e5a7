"""Texts that each hold one JSON array, read an element at a time.

Python's own decoder decides what is valid.  It takes an object that repeats a key, where the last
value counts, and texts of any size: no more than one element is held as Python objects, and what
has been read of a text waits in Arrow arrays until its end proves it valid.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Elements that are turned into one Arrow array.
TOGETHER = 5_000
BLANK = re.compile(r"[ \t\n\r]*")


def _whole_number(digits: str) -> int | float:
    return int(digits) if len(digits) < 4_000 else float(digits)  # Python refuses to read longer ones as integers


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


_decoder = json.JSONDecoder(parse_int=_whole_number, parse_constant=_not_json)


def elements(text: str) -> Iterator[tuple[object, str]]:
    """Each element of the array and its text; a ``ValueError`` at the first fault.

    Anything but white space around the array is a fault too.
    """
    after = lambda at: BLANK.match(text, at).end()
    at = after(0)
    if not text.startswith("[", at):
        raise ValueError("not an array")
    at = after(at + 1)
    if text.startswith("]", at):
        at = after(at + 1)
    else:
        sign = ","
        while sign == ",":
            try:
                value, end = _decoder.raw_decode(text, at)
            except RecursionError:
                raise ValueError("nested too deeply") from None
            yield value, text[at:end]
            at = after(end)
            sign, at = text[at:at + 1], after(at + 1)
        if sign != "]":
            raise ValueError("the array doesn't end")
    if at < len(text):
        raise ValueError("text after the array")


def fitted(kind: T.DataType) -> Callable:
    """Reads a decoded value as ``kind``: null where it, or a part of it, has another JSON type."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, fitted(f.dataType)) for f in kind]
        return lambda v: {name: read(v.get(name)) for name, read in fields} if isinstance(v, dict) else None
    if isinstance(kind, T.ArrayType):
        item = fitted(kind.elementType)
        return lambda v: [item(x) for x in v] if isinstance(v, list) else None
    if isinstance(kind, T.BooleanType):
        return lambda v: v if isinstance(v, bool) else None
    if isinstance(kind, T.LongType):
        return lambda v: v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
    if isinstance(kind, T.StringType):
        return lambda v: valid_text(v) if isinstance(v, str) else None
    raise TypeError(f"no JSON value is read as {kind}")


def valid_text(text: str) -> str:
    """The text with half surrogate pairs, which JSON can write but UTF-8 can't, as question marks."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def filter_arrays(texts: DataFrame, column: str, keep: Callable[[object, object], bool], given: str) -> DataFrame:
    """The rows with only those elements of each readable array that ``keep`` accepts, their text unchanged.

    ``keep`` gets an element's value and the row's value of ``given``, which is dropped.
    """
    others = [c for c in texts.columns if c not in (column, given)]
    source = texts.select(*others, given, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.columns[-1], batch.columns[-2], strict=True)
            kept = [f"[{', '.join(own for value, own in elements(text.as_py()) if keep(value, known.as_py()))}]" for text, known in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(kept, pa.string())], names=[*others, column])

    return source.mapInArrow(run, texts.select(*others, column).schema)


def read_arrays(texts: DataFrame, column: str, kind: T.DataType, read: Callable[[object, str], object],
                cut_off: bool = False) -> DataFrame:
    """A row per element of each text: the other columns, ``readable``, and ``element`` as ``read`` returns it.

    ``read`` gets an element's value and text and returns something that fits ``kind``.  A text without
    elements has one row whose ``element`` is null, and so has an unreadable text.  With ``cut_off``
    an unreadable text also has a row for each element before its first fault.
    """
    others = [c for c in texts.columns if c != column]
    source = texts.select(*others, column)
    arrow = to_arrow_type(kind)
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("readable", T.BooleanType()), T.StructField("element", kind)])

    def arrays(text: str | None) -> tuple[bool, list[pa.Array]]:
        done, part, readable = [], [], text is not None
        try:
            for value, own in elements(text or "[]"):
                part.append(read(value, own))
                if len(part) == TOGETHER:
                    done.append(pa.array(part, arrow))
                    part = []
        except ValueError:
            readable = False
            if not cut_off:
                done, part = [], []
            part.append(None)
        if part or not done:
            done.append(pa.array(part or [None], arrow))
        return readable, done

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, flags, found = [], [], []

            def table() -> pa.RecordBatch:
                of = pa.array(rows, pa.int64())
                return pa.RecordBatch.from_arrays([*(c.take(of) for c in batch.columns[:-1]), pa.array(flags, pa.bool_()),
                                                   pa.concat_arrays(found)], names=schema.names)

            for k in range(batch.num_rows):
                readable, parts = arrays(batch.columns[-1][k].as_py())
                for part in parts:
                    rows += [k] * len(part)
                    flags += [readable] * len(part)
                    found.append(part)
                    if len(rows) >= TOGETHER:
                        yield table()
                        rows, flags, found = [], [], []
            if found:
                yield table()

    return source.mapInArrow(run, schema)
