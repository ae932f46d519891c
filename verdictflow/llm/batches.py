"""Running NumPy and Arrow code on texts inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def whole_text(column: str = "text") -> Column:
    """A text column with null as empty, and with invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Cut a batch into runs of whole texts, each of at most ``slice_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop].to_numpy(
            zero_copy_only=False
        ).tolist()


def map_text_batches(
    describe: Callable[..., Mapping | Sequence],
    schema: str,
    text: Column,
    *others: Column
) -> Column:
    """A struct column computed by ``describe`` from a text that is never null and other columns.

    ``describe`` gets a slice's texts as a list of bytes and the other columns as Arrow arrays. It
    returns one tuple per text, or a mapping from each field of ``schema`` to an array.
    """
    struct = StructType.fromDDL(schema)
    layout = to_arrow_type(struct)

    def as_struct(found: Mapping | Sequence) -> pa.Array:
        if not isinstance(found, Mapping):
            return pa.array(found, layout)
        fields = [
            pa.array(found[field.name], field.type, from_pandas=True)
            for field in layout
        ]
        return pa.StructArray.from_arrays(fields, fields=list(layout))

    def run(*columns: pa.Array) -> pa.Array:
        texts, *rest = columns
        parts = [
            as_struct(describe(part, *(column[rows] for column in rest)))
            for rows, part in slices(texts)
        ]
        return pa.concat_arrays(parts or [as_struct([])])

    # The mark stops Catalyst from running the function again for a filter on its result.
    return F.arrow_udf(run, struct).asNondeterministic()(text.cast("binary"), *others)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def compute_row_offsets(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` rows starts in the ascending ``rows``, and where the last ends."""
    return np.searchsorted(rows, np.arange(count + 1))


def group_values_by_row(
    rows: np.ndarray, count: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list per row from values whose ascending row numbers are ``rows``."""
    return pa.ListArray.from_arrays(
        compute_row_offsets(rows, count).astype(np.int32), values
    )
