"""Token counts of whole texts without tokenizing every word again.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
on its own, so a text's count is the sum of its pre-tokens' lengths. Lengths of
the corpus's most frequent pre-tokens are broadcast as a table of bounded size;
the rest are encoded once per worker and kept in its cache. Pre-tokens are never
shuffled; only each task's most frequent ones are added up to find the table's
entries, which decide the speed and not the result.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters on whose class regex libraries may differ; texts with one are left to the tokenizer whole.
UNSURE = "[\x1c-\x1f\x80-\x9f\u0250-\u200f\u2028-\U0010ffff]"
TABLE_SIZE = 65_536
CACHE_SIZE = 1_000_000


def _tokenizer(shared: dict):
    """The worker's tokenizer, built on first use and kept beside the broadcast data."""
    if "tokenizer" not in shared:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        shared["tokenizer"] = Tokenizer.from_str(shared["json"])
        shared["tokenizer"].no_truncation()
        shared["tokenizer"].no_padding()
    return shared["tokenizer"]


def _lengths(shared: dict, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in _tokenizer(shared).encode_batch(texts, add_special_tokens=False)]


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    letters, spare = {}, 0x100
    for byte in range(256):
        if 33 <= byte <= 126 or (byte >= 161 and byte != 173):
            letters[byte] = chr(byte)
        else:
            letters[byte], spare = chr(spare), spare + 1
    return letters


BYTE_LETTERS = _byte_letters()


def pre_token_lengths(shared: dict, parts: list[str]) -> list[int]:
    """Tokens of single pre-tokens, which need no further splitting."""
    encode = _tokenizer(shared).model.tokenize
    return [len(encode(p.encode().decode("latin-1").translate(BYTE_LETTERS))) for p in parts]


def count_text(shared: dict, text: str, split, unsure, added: list[str]) -> int:
    """Tokens of one text, from the table and the worker's cache where they have its pre-tokens."""
    if unsure.search(text) or any(a in text for a in added):
        return _lengths(shared, [text])[0]
    table, cache = shared["table"], shared["cache"]
    parts = split.findall(text)
    counts = list(map(table.get, parts))
    if None in counts:
        rare = [p for p, n in zip(parts, counts, strict=True) if n is None]
        new = list({p for p in rare if p not in cache})
        if new:
            if len(cache) > CACHE_SIZE:
                cache.clear()
                new = list(set(rare))
            cache.update(zip(new, pre_token_lengths(shared, new), strict=True))
        return sum(n for n in counts if n is not None) + sum(map(cache.__getitem__, rare))
    return sum(counts)


def frequent_pre_tokens(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The most frequent words of all texts with the blank before them, which most pre-tokens are.

    Near enough: every task reports its own ``size`` most frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").split(" "))
                if len(counts) > 8 * size:
                    counts = Counter(dict(counts.most_common(4 * size)))
        top = [(f" {word}", n) for word, n in counts.most_common(size) if word.isalpha() and word.isascii()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["token", "n"]
        )

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "token string, n long")
    best = found.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(size)
    return [r["token"] for r in best.select("token").collect()]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per row of ``docs``: the length of the tokenizer's own encoding.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. No
    begin, end or padding tokens are added; strings of special tokens inside a
    text are read as the tokenizer does by default. NULL texts are empty.
    """
    shared = {"json": tokenizer_json, "table": {}, "cache": {}}
    table = frequent_pre_tokens(docs)
    lengths = dict(zip(table, pre_token_lengths(dict(shared), table), strict=True))
    data = docs.sparkSession.sparkContext.broadcast(shared | {"table": lengths})
    added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, unsure = regex.compile(PRE_TOKENS), regex.compile(UNSURE)
        for batch in batches:
            counts = [count_text(data.value, t.as_py(), split, unsure, added) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
