"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


#: Texts turned into Python objects at a time; Spark's own batches can hold thousands of long ones.
ROWS = 500


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds a worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null becomes an empty text."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def strings(column: pa.Array) -> list[str]:
    """The column's texts; a null becomes an empty text."""
    return column.fill_null("").to_pylist()


def add_per_text(
    df: DataFrame, keep: list[str], text: str, added: str, compute: Callable[[pa.Array], dict[str, object]]
) -> DataFrame:
    """The ``keep`` columns of ``df`` beside what ``compute`` derives from each batch of texts.

    ``added`` is the schema of the derived columns in DDL form, ``compute`` returns one list
    or array per derived column. Rows stay in their partition: nothing is shuffled.
    """
    kept = df.select(*[f"`{c}`" for c in keep])
    out_types = kept.limit(0).schema.fields
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in out_types] + [added])
    n_keep = len(keep)
    staged = df.select(*[df[f"`{c}`"] for c in keep], df[f"`{text}`"].cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {keep[i]: batch.column(i) for i in range(n_keep)}
            yield pa.RecordBatch.from_pydict({**columns, **compute(batch.column(n_keep))})

    return staged.mapInArrow(run, ddl)
