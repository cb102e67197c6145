"""Encoded lengths of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from featurewright.llm.columns import add_per_text, strings

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's encoder cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as that pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that no token crosses: a word with the space before it, or white space.
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40


class RunLengths(dict):
    """Tokens in each run of characters, worked out once per frequent run."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("runs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, run: str) -> int:
        length = len(self.encoding.encode_ordinary(run))
        if len(self) < REMEMBERED and len(run) <= LONGEST_REMEMBERED:
            self[run] = length
        return length

    def tokens(self, text: str) -> int:
        return sum(map(self.__getitem__, RUNS.findall(text)))


@lru_cache(maxsize=1)
def run_lengths(vocabulary: bytes) -> RunLengths:
    """One table per worker process, whatever the number of its tasks."""
    return RunLengths(vocabulary)


def token_lengths(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary_file: str | None = None
) -> DataFrame:
    """``doc_id, n_tokens`` for every row; null and empty texts have none.

    ``vocabulary_file`` lists tokens and ranks, by default the 50k byte-level one in the folder
    that ``TOKENIZER_DIR`` names. Only the driver reads it; tasks get its content (under 1 MB).
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        vocabulary = file.read()

    def compute(column: pa.Array) -> dict[str, list[int]]:
        lengths = run_lengths(vocabulary)
        return {"n_tokens": [lengths.tokens(t) for t in strings(column)]}

    return add_per_text(docs, [doc_id], text, "n_tokens long", compute)
