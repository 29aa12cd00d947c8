"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jamlens.session import checkpoint_dir, scratch_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def map_texts(df: DataFrame, fn: Callable[[list, list], dict], schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Run ``fn(keys, texts) -> columns`` over slices of ``df`` inside its tasks.

    Only the key and text columns reach Python. Slices hold at most about
    ``SLICE_CHARS`` characters (or one text), so memory follows the longest
    text, not the number of rows.
    """
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            for part in slices(batch, 1):
                out = fn(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.select(key, text).mapInArrow(run, target)


SLICE_CHARS = 500_000


def slices(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``SLICE_CHARS`` bytes."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_pylist()
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE_CHARS:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so a lost executor or a
    second use does not compute it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as a Parquet table, which packs many short rows far tighter."""
    folder = scratch_dir(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


SMALL_ROWS = 500_000


def small(written: DataFrame) -> DataFrame:
    """Mark a written table of short rows for broadcast if it has at most
    ``SMALL_ROWS`` rows; a larger one is left to a shuffled join."""
    from pyspark.sql import functions as F

    return F.broadcast(written) if written.count() <= SMALL_ROWS else written
