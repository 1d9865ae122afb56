"""Log probabilities of texts under a language model learned from the corpus.

A text is a sequence of words and a final end. Two probabilistic suffix trees
predict it. Each retains a context if the distribution of what follows differs
enough from that after the next shorter context, and each predicts from the
longest retained suffix of what came before.

- The spelling tree predicts the bytes of a word. A word's own probability is
  ``(count + weight * spelled) / (total + weight)``, where the weight is the
  number of words seen once, which estimates how much of new text is unseen.
- The word tree predicts a word from the two words before it. It knows every
  pair and triple of words that occurs at least twice, at any size of the corpus.

Together they give all possible next words a probability of one.

Everything is counted over all training texts. The word tree is a table: what
each context and each of its successors adds to a word's log probability, by
hash. Only what a fixed share of the corpus consists of is broadcast; all other
words, contexts and successors meet by hash. A bitmap of fixed size saves
sending most of those that the table does not hold, which changes no score.

What the model is learned from is stored only until it is there: each step has a
``keep`` that stores a table and reads it back.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.native import broadcast_if_small
from starmart.session import PassingTables, checkpointed, passing_tables

Keep = Callable[[DataFrame], DataFrame]

# Share of all tokens from which a word, context or successor counts as frequent; at most 1 / share of each can be.
FREQUENT = 1e-6
# Bytes of the longest context, and the share of all bytes from which a context's successor is kept.
DEPTH = 6
KEPT = 1e-6
# Bits by which a context's own distribution has to shorten the training text to be retained.
DIVERGENCE = 16.0
# Occurrences from which a pair or triple of words is known.
REPEATED = 2
# Tokens that a task handles at a time.
HELD_TOKENS = 1_000_000
# Bits of the hashes that tell apart what the bitmap holds.
FILTER_BITS = 27
# Words counted by a task before it hands on what it has.
HELD_WORDS = 500_000


def tokens(text: bytes | None) -> list[bytes]:
    """ASCII-lower-cased words, then the end: an empty word."""
    return [*(text or b"").lower().split(), b""]


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the binary column ``text``; the end counts as an empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(out, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


# --- the suffix tree ----------------------------------------------------------------------------------


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of every word and the blank after it: the eight bytes up to it, its place, its word's number."""
    text = np.frombuffer(b" " * 8 + b"".join(w + b" " for w in words), np.uint8)
    window = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,)).astype(np.uint64)[1:]
    sizes = np.array([len(w) + 1 for w in words])
    place = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return window, place, np.repeat(np.arange(len(words)), sizes)


def _last(window: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes of each window."""
    return window & np.uint64((1 << (8 * n)) - 1)


def gram_counts(counts: DataFrame, depth: int) -> DataFrame:
    """How often each byte follows each context of up to ``depth`` bytes; contexts start at a word's start at the earliest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            window, place, word = _spelled(batch.column(0).to_pylist())
            n = batch.column(1).to_numpy()[word]
            for size in range(depth + 1):
                # The blank before a word belongs to its contexts.
                rows = place + 1 >= size
                keys, at = np.unique(_last(window[rows], size + 1), return_inverse=True)
                total = np.bincount(at, n[rows]).astype(np.int64)
                arrays = [pa.array(np.full(len(keys), size, np.int32)), pa.array(keys.view(np.int64)), pa.array(total)]
                yield pa.RecordBatch.from_arrays(arrays, names=["size", "gram", "n"])

    return counts.mapInArrow(run, "size int, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))


class SuffixTree:
    """Retained contexts by length: successors' log10 probabilities, and what each context leaves to the shorter one."""

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]], totals: list[tuple[np.ndarray, np.ndarray]]):
        """``grams[d]``: sorted context-and-successor keys and counts; ``totals[d]``: sorted contexts and counts."""
        seen = np.ones(256)
        seen[(grams[0][0]).astype(np.int64)] += grams[0][1]
        self.root, shift = np.log10(seen / seen.sum()), np.uint64(8)
        self.levels: list[tuple[np.ndarray, ...]] = []
        for size in range(1, len(grams)):
            (key, n), (context, total) = grams[size], totals[size]
            if not len(key):
                break
            at = np.searchsorted(context, key >> shift)
            shorter = self.log_next(_last(key, size), size - 1)
            # A context hands the share of its rare successors, and one observation per known one, to the shorter one.
            known = np.bincount(at, minlength=len(context))
            left = total - np.bincount(at, n, len(context)) + known
            own = n + left[at] * 10**shorter
            p = np.log10(own / (total + known)[at])
            # Each occurrence is predicted from the others, or contexts seen a few times would seem to tell a lot.
            others = np.log10((own - 1 + 1e-9) / (total + known - 1 + 1e-9)[at])
            gain = np.bincount(at, n * (others - shorter), len(context)) * np.log2(10)
            keep = gain > DIVERGENCE
            back = np.log10(np.maximum(left, 1e-9) / np.maximum(total + known, 1))
            self.levels.append((key[keep[at]], p[keep[at]], context[keep], back[keep]))

    def log_next(self, window: np.ndarray, depth: int) -> np.ndarray:
        """log10 P(last byte | longest retained suffix of up to ``depth`` of those before it)."""
        result, shift = np.zeros(len(window)), np.uint64(8)
        left = np.arange(len(window))
        for size in range(min(depth, len(self.levels)), 0, -1):
            key, p, context, back = self.levels[size - 1]
            if not len(key):
                continue
            gram = _last(window[left], size + 1)
            at = np.minimum(np.searchsorted(key, gram), len(key) - 1)
            hit = key[at] == gram
            result[left[hit]] += p[at[hit]]
            left, gram = left[~hit], gram[~hit]
            at = np.minimum(np.searchsorted(context, gram >> shift), len(context) - 1)
            held = context[at] == gram >> shift
            result[left[held]] += back[at[held]]
        result[left] += self.root[_last(window[left], 1).astype(np.int64)]
        return result

    def spell(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of spelling each word and ending it."""
        if not words:
            return np.zeros(0)
        window, place, word = _spelled(words)
        depth = len(self.levels)
        result = np.zeros(len(window))
        for size in range(1, depth + 1):
            rows = np.flatnonzero(place + 1 == size if size < depth else place + 1 >= size)
            result[rows] = self.log_next(window[rows], size)
        if not depth:
            result = self.log_next(window, 0)
        return np.bincount(word, result, len(words))


def _by_size(df: DataFrame, least: float, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their counts per length, of the rows that count at least ``least``."""
    rows = df.where(F.col("n") >= least).toArrow()
    size, gram, n = (rows[c].to_numpy() for c in ("size", "gram", "n"))
    found = []
    for d in range(depth + 1):
        key = gram[size == d].astype(np.uint64)
        found.append((np.sort(key), n[size == d][np.argsort(key)].astype(float)))
    return found


def grow_tree(counts: DataFrame, depth: int = DEPTH, keep: Keep = checkpointed) -> SuffixTree:
    """The spelling tree of a table of word counts, from contexts and successors above a fixed share of all places."""
    grams = keep(gram_counts(counts, depth))
    least = KEPT * (grams.where("size = 0").agg(F.sum("n")).first()[0] or 0)
    contexts = grams.groupBy("size", F.shiftright("gram", 8).alias("gram")).agg(F.sum("n").alias("n"))
    return SuffixTree(_by_size(grams, least, depth), _by_size(contexts, least, depth))


# --- words in context ---------------------------------------------------------------------------------

# What tells a context's key from that of the same words as a successor, by number of words.
AS_CONTEXT = {1: 0x5851F42D4C957F2D, 2: 0x14057B7EF767814F}
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The hash of a context with its successor, from the context's and that of the successor in the next shorter context."""
    x = context * _MIX[0] + shorter
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    return x ^ (x >> np.uint64(29))


def _buckets(key: np.ndarray, buckets: int) -> np.ndarray:
    """Ranges of hashes, so sorted keys are sorted by bucket."""
    return ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _cuts(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]), len(sorted_values)]


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[bytes], np.ndarray]]:
    """Texts up to HELD_TOKENS at a time: the first one's place, their sizes, their distinct words and each token's word."""
    first, sizes, held = 0, [], []
    for i, text in enumerate(texts):
        words = tokens(text.as_py())
        sizes.append(len(words))
        held += words
        if len(held) >= HELD_TOKENS or i + 1 == len(texts):
            coded = pa.array(held, pa.binary()).dictionary_encode()
            yield first, np.array(sizes), coded.dictionary.to_pylist(), coded.indices.to_numpy()
            first, sizes, held = i + 1, [], []


def _in_context(word: np.ndarray, sizes: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of words before: each token's context, and the token in the next shorter one. Zero stands for a text's start."""
    starts = np.cumsum(sizes) - sizes

    def before(x: np.ndarray) -> np.ndarray:
        x = np.r_[np.uint64(0), x[:-1]]
        x[starts] = 0
        return x

    pair = _joined(before(word), word)
    return {1: (before(word), word), 2: (before(pair), pair)}


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bit each for the low FILTER_BITS of every ``key`` and for as many before them."""
    low = [F.shiftrightunsigned("key", bits).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for bits in (0, FILTER_BITS)]
    found = keys.select(F.explode(F.array(*low)).alias("low")).groupBy(F.shiftright("low", 3).alias("at")).agg(F.expr("bit_or(shiftleft(1, int(low & 7)))").alias("bits"))
    rows = found.toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def _maybe(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    """False only for keys that the bitmap was not made of."""
    last = 8 * len(bitmap) - 1

    def marked(key: np.ndarray) -> np.ndarray:
        low = (key & np.uint64(last)).astype(np.int64)
        return (bitmap[low >> 3] >> (low & 7).astype(np.uint8)) & 1 > 0

    return marked(key) & marked(key >> np.uint64(last.bit_length()))


def successor_counts(texts: DataFrame, size: int, shorter: DataFrame | None = None, keep: Keep = checkpointed) -> DataFrame:
    """Successors that follow a context of ``size`` words at least REPEATED times in the binary column ``text``.

    Returns ``context``, ``shorter`` (the successor in the next shorter context),
    ``key`` (the successor in this one) and ``n``. ``shorter`` is the result for
    the next smaller size, of which only ``key`` counts: a triple repeats only if both of its pairs do.
    """
    spark = texts.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated = None if shorter is None else spark.sparkContext.broadcast(_bitmap(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, names, code in _slices(batch.column(0)):
                context, short = _in_context(_hashes(names)[code], sizes)[size]
                if repeated:
                    likely = _maybe(repeated.value, context) & _maybe(repeated.value, short)
                    context, short = context[likely], short[likely]
                key, at, n = np.unique(_joined(context, short), return_index=True, return_counts=True)
                bucket, rows = _buckets(key, buckets), []
                cuts = _cuts(bucket)
                for a, b in zip(cuts, cuts[1:]):
                    part = pa.table({"context": context[at[a:b]], "shorter": short[at[a:b]], "n": n[a:b].astype(np.int32)})
                    rows.append({"bucket": int(bucket[a]), "packed": _table_bytes(part)})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("packed", pa.binary())]))

    def add(bucket: pa.Table) -> pa.Table:
        parts = pa.concat_tables([pa.ipc.open_stream(p.as_py()).read_all() for p in bucket["packed"]])
        context, short, n = (parts[c].to_numpy() for c in ("context", "shorter", "n"))
        key = _joined(context, short)
        by = np.argsort(key)
        starts = _cuts(key[by])[:-1]
        total = np.add.reduceat(n[by].astype(np.int64), starts)
        rows = by[starts[total >= REPEATED]]
        arrays = [x[rows].view(np.int64) for x in (context, short, key)]
        return pa.table([*arrays, total[total >= REPEATED]], names=["context", "shorter", "key", "n"])

    packed = texts.select("text").mapInArrow(run, "bucket int, packed binary")
    return keep(packed.groupBy("bucket").applyInArrow(add, "context long, shorter long, key long, n long"))


def retain(successors: DataFrame, shorter: DataFrame, keep: Keep = checkpointed) -> DataFrame:
    """Log10 probabilities ``p`` of ``successors``, and whether their context is ``retained``.

    ``shorter`` has ``key``, ``n`` and ``p`` of all successors in the next shorter
    context. Adds ``total`` (the context's occurrences), ``p_shorter`` and
    ``back``, the log10 share that the context leaves to the shorter one. A
    context that is not retained leaves everything to it.
    """
    sums = successors.groupBy("context").agg(F.sum("n").alias("seen"), F.count(F.lit(1)).alias("known"))
    totals = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"))
    known = shorter.select(F.col("key").alias("shorter"), F.col("p").alias("p_shorter"))
    rows = keep(successors.join(sums.join(totals, "context"), "context").join(known, "shorter").drop("shorter"))
    # A context hands the share of its rare successors, and one observation per known one, to the shorter one.
    rare, places = F.col("total") - F.col("seen"), F.col("total") + F.col("known")
    left = rare + F.col("known")
    own = F.col("n") + left * F.pow(F.lit(10.0), "p_shorter")
    # Each occurrence is predicted from the others, or contexts seen a few times would seem to tell a lot.
    told = F.sum(F.col("n") * (F.log2((own - 1) / (places - 1)) - F.col("p_shorter") * float(np.log2(10))))
    lost = F.when(rare > 0, rare * F.log2((left - 1) / (places - 1))).otherwise(0.0)
    gains = rows.groupBy("context", "total", "seen", "known").agg(told.alias("told")).where(F.col("told") + lost > DIVERGENCE)
    retained = F.col("retained").isNotNull()
    gains = broadcast_if_small(gains.select("context", F.lit(True).alias("retained")), keep=keep)
    return rows.join(gains, "context", "left").select(
        "context", "key", "n", "total", "p_shorter", retained.alias("retained"),
        F.when(retained, F.log10(own / places)).otherwise(F.col("p_shorter")).alias("p"),
        F.when(retained, F.log10(left / places)).otherwise(0.0).alias("back"),
    )


def word_tree(texts: DataFrame, words: DataFrame, tables: PassingTables) -> DataFrame:
    """The word tree of the training texts as ``key``, ``n`` and ``value``.

    ``words`` has ``key``, ``n`` and ``p`` of all words seen REPEATED times, and
    of a text's start. A token's log10 probability is its word's own plus the
    values of its contexts and of itself as their successor, where there are any.
    """
    found, shorter = [], words
    for size in AS_CONTEXT:
        successors = successor_counts(texts, size, shorter if found else None, tables.keep)
        shorter = retain(successors, shorter, tables.keep)
        tables.drop(successors)
        kept = shorter.where("retained")
        found.append(kept.select("key", "n", (F.col("p") - F.col("p_shorter") - F.col("back")).alias("value")))
        key = F.col("context").bitwiseXOR(F.lit(AS_CONTEXT[size]))
        found.append(kept.groupBy(key.alias("key")).agg(F.first("total").alias("n"), F.first("back").alias("value")))
    return functools.reduce(DataFrame.unionByName, found).checkpoint()


# --- scores -------------------------------------------------------------------------------------------


PACKED = "bucket int, first long, n int, packed binary"
SUMMED = "first long, packed binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double"


def _parts(row, n_known, base, model, doc_id=None, held_out=None, n_tokens=None) -> pa.Table:
    empty = lambda kind: pa.nulls(len(row), kind)
    return pa.table(
        {
            "row": pa.array(row, pa.int64()),
            "doc_id": empty(pa.int64()) if doc_id is None else doc_id,
            "held_out": empty(pa.bool_()) if held_out is None else held_out,
            "n_tokens": empty(pa.int64()) if n_tokens is None else pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "base": pa.array(base, pa.float64()),
            "model": pa.array(model, pa.float64()),
        }
    )


def _values(table: tuple[np.ndarray, np.ndarray], key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value in sorted keys and their values, zero if it has none, and whether it has one."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(key)), np.zeros(len(key), bool)
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    hit = keys[at] == key
    return np.where(hit, values[at], 0.0), hit


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _learn(texts: DataFrame, tables: PassingTables) -> tuple[int, int, int, DataFrame, dict]:
    """All tokens, distinct ones, the weight of spelling, the word tree, and what every task needs of the model."""
    counts = tables.keep(word_counts(texts))
    size = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), F.count_if(F.col("n") == 1).alias("once")).first()
    total, distinct, weight = size["n"] or 0, size["v"], size["once"] + 1
    tree = grow_tree(counts, keep=tables.keep)
    frequent = counts.where(F.col("n") >= max(1, FREQUENT * total)).toArrow()
    known = frequent["n"].to_numpy().astype(float)
    names = frequent["word"].to_pylist()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1)
            p = np.log10(n.to_numpy() + weight * 10 ** tree.spell(words)) - np.log10(total + weight)
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words).view(np.int64)), n, pa.array(p)], names=["key", "n", "p"])

    # Every text has one start and one end, the empty word.
    start = counts.where("word = X''").select(F.lit(0).cast("long").alias("key"), "n", F.lit(0.0).alias("p"))
    words = counts.where(F.col("n") >= REPEATED).mapInArrow(own, "key long, n long, p double").unionByName(start)
    context = word_tree(texts, tables.keep(words), tables)
    common = context.where(F.col("n") >= max(1, FREQUENT * total)).toArrow().sort_by("key")
    model = {
        "index": {w: i for i, w in enumerate(names)},
        "base": np.log10(known + 0.5),
        "model": np.log10(known + weight * 10 ** tree.spell(names)),
        "spelling": tree,
        "common": (common["key"].to_numpy(), common["value"].to_numpy()),
        "held": _bitmap(context),
    }
    return total, distinct, weight, context, model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text of ``docs`` (``doc_id``, ``text``) by a model of the rows where ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens with a count), ``train_tokens``, ``base_score`` (log10
    under counts with half a token added to each, and to one unseen word) and
    ``score`` (log10 under the model above). NULL texts are empty.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    with passing_tables(spark) as tables:
        total, distinct, weight, context, model = _learn(rows.where("NOT held_out"), tables)
    shared = spark.sparkContext.broadcast(model)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, base, model, common, held = (shared.value[k] for k in ("index", "base", "model", "common", "held"))
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, sizes, names, code in _slices(batch.column(2)):
                count = len(sizes)
                owner = np.repeat(np.arange(count), sizes)
                at = np.array([index.get(w, -1) for w in names])[code]
                found, missed = at >= 0, np.flatnonzero(at < 0)
                n_known, b, m = (np.bincount(owner[found], x, count) for x in (None, base[at[found]], model[at[found]]))
                # What the words before each one add to its own log probability.
                rare, rare_owner = [], []
                for size, (context, shorter) in _in_context(_hashes(names)[code], sizes).items():
                    # The table has a successor only if it has its context.
                    likely = np.arange(len(code))
                    for key in (context ^ np.uint64(AS_CONTEXT[size]), _joined(context, shorter)):
                        likely = likely[_maybe(held, key[likely])]
                        value, hit = _values(common, key[likely].view(np.int64))
                        m = m + np.bincount(owner[likely], value, count)
                        rare.append(key[likely[~hit]])
                        rare_owner.append(owner[likely[~hit]])
                ids, outs = batch.column(0).slice(start, count), batch.column(1).slice(start, count)
                parts = _parts(np.arange(count), n_known.astype(np.int64), b, m, ids, outs, sizes)
                out = [{"bucket": int(first // (1 << 40)) % buckets, "first": first, "n": -1, "packed": _table_bytes(parts)}]
                # A hash picks the bucket; training rows are marked, so a bucket can count its words itself.
                trains = ~np.array(outs.to_pylist(), bool)
                where = (np.array([zlib.crc32(w) for w in names]) % buckets)[code[missed]]
                missed = missed[np.argsort(where, kind="stable")]
                where.sort()
                cuts = _cuts(where)
                for a, z in zip(cuts, cuts[1:]):
                    rows = missed[a:z]
                    part = pa.table({"word": pa.array([names[j] for j in code[rows]], pa.binary()), "row": owner[rows].astype(np.int32), "train": trains[owner[rows]]})
                    out.append({"bucket": int(where[a]), "first": first, "n": z - a, "packed": _table_bytes(part)})
                key, row = np.concatenate(rare), np.concatenate(rare_owner).astype(np.int32)
                by = np.argsort(key)
                key, row = key[by], row[by]
                where = _buckets(key, buckets)
                cuts = _cuts(where)
                for a, z in zip(cuts, cuts[1:]):
                    part = pa.table({"key": key[a:z].view(np.int64), "row": row[a:z]})
                    out.append({"bucket": int(where[a]), "first": first, "n": 0, "packed": _table_bytes(part)})
                first += count
                kinds = [("bucket", pa.int32()), ("first", pa.int64()), ("n", pa.int32()), ("packed", pa.binary())]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(kinds))

    def count_rare(bucket: pa.Table, context: pa.Table) -> pa.Table:
        tree = shared.value["spelling"]
        out, parts, owners, firsts = [], [], [], []
        context = context.sort_by("key")
        values = context["key"].to_numpy(), context["value"].to_numpy()
        for row in bucket.to_pylist():
            if row["n"] < 0:
                out.append({"first": row["first"], "packed": row["packed"]})
                continue
            if row["n"] == 0:
                part = pa.ipc.open_stream(row["packed"]).read_all()
                value, hit = _values(values, part["key"].to_numpy())
                numbers, at = np.unique(part["row"].to_numpy()[hit], return_inverse=True)
                none = np.zeros(len(numbers), np.int64)
                out.append({"first": row["first"], "packed": _table_bytes(_parts(numbers, none, none, np.bincount(at, value[hit], len(numbers))))})
                continue
            parts.append(pa.ipc.open_stream(row["packed"]).read_all())
            owners.append(parts[-1]["row"].to_numpy().astype(np.int64) | len(firsts) << 32)
            firsts.append(row["first"])
        if parts:
            part, owner = pa.concat_tables(parts), np.concatenate(owners)
            coded = part["word"].combine_chunks().dictionary_encode()
            word = coded.indices.to_numpy()
            names = coded.dictionary.to_pylist()
            n = np.bincount(word, part["train"].to_numpy(), len(names))
            base, model = np.log10(n + 0.5), np.log10(n + weight * 10 ** tree.spell(names))
            numbers, at = np.unique(owner, return_inverse=True)
            n_known, b, m = (np.bincount(at, x[word], len(numbers)) for x in (n > 0, base, model))
            # The sums go back together to the batch of texts that they came from.
            cuts = np.searchsorted(numbers, np.arange(len(firsts) + 1) << 32)
            for first, start, end in zip(firsts, cuts, cuts[1:]):
                rows = numbers[start:end] & 0xFFFFFFFF
                out.append({"first": first, "packed": _table_bytes(_parts(rows, n_known[start:end].astype(np.int64), b[start:end], m[start:end]))})
        return pa.Table.from_pylist(out, schema=pa.schema([("first", pa.int64()), ("packed", pa.binary())]))

    def add_up(batch: pa.Table) -> pa.Table:
        parts = pa.concat_tables([pa.ipc.open_stream(p.as_py()).read_all() for p in batch["packed"]])
        own = parts.filter(parts["n_tokens"].is_valid())
        n_known, base, model = (np.bincount(parts["row"].to_numpy(), parts[c].to_numpy(), len(own)) for c in ("n_known", "base", "model"))
        columns = [own["doc_id"], own["held_out"], own["n_tokens"], n_known.astype(np.int64), base, model]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base", "model"])

    bucket = F.shiftright(F.shiftrightunsigned("key", 32) * buckets, 32).cast("int")
    by_bucket = context.select(bucket.alias("bucket"), "key", "value").groupBy("bucket")
    summed = rows.mapInArrow(look_up, PACKED).groupBy("bucket").cogroup(by_bucket).applyInArrow(count_rare, SUMMED)
    sums = summed.groupBy("first").applyInArrow(add_up, SCORED)
    base_norm, model_norm = float(np.log10(total + 0.5 * (distinct + 1))), float(np.log10(total + weight))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * base_norm).alias("base_score"),
        (F.col("model") - F.col("n_tokens") * model_norm).alias("score"),
    )
