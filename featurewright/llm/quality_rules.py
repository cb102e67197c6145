"""Rule-based quality filter: word counts, repetition and compression bands."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.llm.columns import add_per_text, utf8

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: UTF-8 continuation bytes; every other byte starts a code point.
CONTINUATION = bytes(range(0x80, 0xC0))

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

LEVEL = 3
CHUNK = 2048
MAX_ODD_CHUNKS = 0.25
#: From this many bytes on, compressed size / size of ordinary prose lies between these limits.
#: Longer texts compress better, so the band sinks; shorter ones than the first row pass.
BANDS = (
    (128, 0.48, 1.05),
    (256, 0.44, 0.95),
    (512, 0.41, 0.85),
    (1024, 0.38, 0.78),
    (2048, 0.36, 0.72),
    (4096, 0.34, 0.68),
    (16384, 0.30, 0.65),
    (65536, 0.25, 0.62),
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more, first run included."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    run = np.zeros(runs, np.uint64)
    for k in range(window):
        run = run * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs]
    ordered = np.sort(run)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(run, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def in_band(size: int, compressed: int) -> bool:
    """Whether a text of ``size`` bytes compresses as ordinary prose of that length does."""
    limits = [(low, high) for least, low, high in BANDS if size >= least]
    return not limits or limits[-1][0] <= compressed / size <= limits[-1][1]


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def measure(text: bytes) -> tuple[int, int, int, int, int, bool, bool, float, int, int]:
    """The columns of ``quality_measures`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    compress = _compressor().compress
    whole = len(compress(text))
    last = len(text) - CHUNK
    chunks = [text[i : i + CHUNK] for i in (*range(0, last, CHUNK), last)] if last > 0 else []
    odd = sum(not in_band(CHUNK, len(compress(c))) for c in chunks)
    kept = not failed and in_band(len(text), whole) and odd <= MAX_ODD_CHUNKS * len(chunks)
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        kept,
        whole / len(text) if text else 0.0,
        len(chunks),
        odd,
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compression_ratio double, n_chunks long, n_odd_chunks long"
)
NAMES = [column.split()[0] for column in MEASURES.split(", ")]


def quality_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, compression ratios and the verdict ``kept`` for every row.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated runs of eight.
    ``kept`` also needs the whole text's zstandard ratio in the band of its length, and at
    least three quarters of its 2 KB chunks in theirs: repetitive text compresses too well,
    random or encoded text hardly at all. The last chunk ends with the text, so that every part of
    a text longer than one chunk is tested.

    Null and empty texts have no words and are rejected. Repeated rows each get their own
    row, ids may be null, other columns are ignored.
    """
    return add_per_text(
        docs, [doc_id], text, MEASURES,
        lambda column: {
            name: list(values)
            for name, values in zip(NAMES, zip(*map(measure, utf8(column))) if len(column) else [()] * len(NAMES))
        },
    )


def passes_rules(text: Column) -> Column:
    """The verdict ``kept`` of a text column, for use as a filter."""

    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        return pa.array([measure(t)[NAMES.index("kept")] for t in utf8(column)], pa.bool_())

    return kept(text)
