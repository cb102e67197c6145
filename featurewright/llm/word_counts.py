"""How often each word occurs in a corpus."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.columns import slices, utf8

#: Latin letters, once A-Z are lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Different words that a task counts before it hands its counts on.
HELD = 500_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every run of Latin letters in the texts; only A-Z are lower-cased.

    Tasks add up their own texts first, so what is shuffled grows with the vocabulary. Null
    texts have no words, and repeated rows count each time.
    """

    def packed(total: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in slices(batches):
            for content in utf8(batch.column(0)):
                # Lower-casing bytes leaves all but ASCII letters alone.
                total.update(LETTERS.findall(content.lower().decode()))
            if len(total) > HELD:
                yield packed(total)
                total.clear()
        yield packed(total)

    counted = docs.select(docs[f"`{text}`"].cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))
