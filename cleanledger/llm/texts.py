"""Running a text function over a documents table, slice by slice.

Arrow hands a task thousands of rows at a time. Here they are cut into slices
of bounded text, so the memory of a task does not follow the longest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices holding about `most` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    prepare: Callable[[], Callable[[list[str | None]], dict]],
    added: str,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that a function computes from the text column.

    `prepare` runs once per task and returns the function, which takes a list
    of texts (None where null) and returns the values of each added column
    (`added`, as DDL). `keep` names the columns carried along, all of them by
    default; one that shares its name with an added column is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*dict.fromkeys([*kept, text]))
    schema = StructType([*(source.schema[c] for c in kept), *new])
    types = {f.name: f.type for f in to_arrow_schema(new)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in text_slices(batches, text):
            values = compute(part.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), *(pa.array(values[n], t) for n, t in types.items())],
                [*kept, *types],
            )

    return source.mapInArrow(run, schema)
