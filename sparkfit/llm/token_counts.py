"""Token counts of whole texts without materialising token ids.

Texts are cut into pre-tokens.  Every distinct pre-token of a block of documents is
encoded once; its piece count is joined to the documents' pre-token frequencies and summed.
"""

from __future__ import annotations

import itertools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.pretokens import BYTE_LEVEL_CLASSES, read_tokenizer, splitter
from sparkfit.llm.text import blocks, id_field, strings


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of each text: columns ``id_col``, n_bytes, n_tokens.

    ``tokenizer_file`` is a tokenizers JSON file with a byte-level pre-tokenizer and no
    normalizer.  Counts equal the library's own without added special tokens; special
    strings inside a text count as one token each, as the library does by default.
    A null or empty text has 0 bytes and 0 tokens.  Each input row gives one output row,
    repeated and null ids included; other columns are ignored.
    """
    source = read_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(source)  # one vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        split = splitter(tokenizer, BYTE_LEVEL_CLASSES)
        for block in blocks(batches, "text", 24 << 20):
            frequencies, specials, n_bytes = [], [], []
            index: dict[str, int] = {}
            for text in strings(block, "text"):
                pieces, special = split(text)
                frequency = Counter(pieces)
                frequencies.append(frequency)
                specials.append(special)
                n_bytes.append(len(text) if text.isascii() else len(text.encode()))
                index.update(frequency)
            distinct = list(index)
            sizes: list[int] = []
            for start in range(0, len(distinct), 20_000):
                sizes += map(len, tokenizer.encode_batch_fast(distinct[start : start + 20_000], add_special_tokens=False))
            size_of = dict(zip(distinct, sizes)).__getitem__
            totals = [
                special + sum(map(int.__mul__, map(size_of, frequency), frequency.values()))
                for frequency, special in zip(frequencies, specials)
            ]
            yield pa.RecordBatch.from_arrays(
                [block.column("id").combine_chunks(), pa.array(n_bytes, pa.int64()), pa.array(totals, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"{id_field(docs, id_col)}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
