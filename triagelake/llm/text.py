"""Words of whole texts, and running Python over texts in Arrow batches.

Texts are handled as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` cut a text into
words at C speed, and bytes beyond ASCII always belong to a word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
ALPHANUMERIC = bytes(LOWER[c] if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Documents handed to a function at once; keeps its temporary arrays small.
SLICE = 256


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; none for a null."""
    return text.translate(LOWER).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters and digits; none for a null."""
    return text.translate(ALPHANUMERIC).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 32-bit hash per word, as 64-bit integers."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def text_key(text: Column) -> Column:
    """With a document id, tells rows apart when ids repeat."""
    return F.xxhash64(text)


def map_texts(docs: DataFrame, keep: list[Column | str], text: Column, schema: str | T.StructType,
              measure: Callable[[list], list]) -> DataFrame:
    """One row per document: the ``keep`` columns, then the columns that ``measure`` returns.

    ``schema`` names all columns of the result.  ``measure`` gets the texts of up to
    ``SLICE`` documents and returns one list or array per new column.
    """
    # names of the tables' own, which may repeat or hold any character, stay outside
    columns = [*(F.col(k) if isinstance(k, str) else k for k in keep), text]
    source = docs.select(*[c.alias(f"column_{i}") for i, c in enumerate(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in
                                           zip(measure(part.columns[-1].to_pylist()), types, strict=True)]], names=names)

    parsed = schema if isinstance(schema, T.StructType) else docs.sparkSession.createDataFrame([], schema).schema
    names = parsed.names
    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in parsed.fields[len(source.columns) - 1:]]
    return source.mapInArrow(run, parsed)
