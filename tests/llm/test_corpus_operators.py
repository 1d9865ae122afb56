"""Each corpus operator against a plain Python version, on made-up rows with NULLs, copies, ties and extreme texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import xxhash
from pyspark.sql import functions as F

from starmart.llm import chat, contamination, mixing, quality, repeats, scoring, simhash, tokens, toxicity, urls


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs, made_up, no_docs):
    def fingerprint(text):
        words = spaced(lower(text))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in made_up]
    group = list(range(len(made_up)))
    for _ in group:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    ids = defaultdict(list)
    for g, r in zip(group, made_up, strict=True):
        ids[g].append(r[0])
    want = Counter((r[0], f"{p:016x}", min(i for i in ids[g] if i is not None)) for r, p, g in zip(made_up, prints, group, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = [r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()]
    assert kept.count(None) == 1 and len(kept) == len(set(kept)) == len({w[2] for w in want}) + 1


def test_covering_masks_leave_out_any_three_bits():
    masks = simhash.covering_masks(list(range(20)), 3)
    for a in range(20):
        for b in range(a):
            for c in range(b):
                assert any(not m & (1 << a | 1 << b | 1 << c) for m in masks)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 4)
    values = [(x << 20) ^ 0x5A5A for x in range(200)]
    links = {frozenset(r) for r in simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 1).collect()}
    reached, todo = {values[0]}, [values[0]]
    while todo:
        at = todo.pop()
        new = {v for link in links if at in link for v in link} - reached
        reached |= new
        todo += new
    assert reached == set(values)


def test_repeated_passages_match_every_window(docs, made_up, no_docs, monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY", 2_000)
    rows = [(i, (t or "").encode()) for i, t, *_ in made_up]
    first = {}
    for i, b in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    want = Counter()
    for i, b in rows:
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if i is not None and first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        want[(i, bytes(x for x, g in zip(b, gone, strict=True) if not g), len(b), sum(gone), runs)] += 1
    got = Counter((r[0], bytes(r[1]), *r[2:]) for r in repeats.cut_repeats(docs).collect())
    assert got == want
    assert repeats.cut_repeats(no_docs).count() == 0
    assert repeats.drop_repeats(docs).columns == docs.columns


def test_quality_counts_match_plain_python(docs, made_up, no_docs):
    def counts(text):
        words, lines = spaced(text), [x for x in (text or "").split("\n") if spaced(x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed

    got = Counter(tuple(r)[:7] for r in quality.judge(docs).collect())
    assert got == Counter((r[0], *counts(r[1])) for r in made_up)
    assert quality.judge(no_docs).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_hosts_that_always_fail_are_rejected(spark):
    rows = [("bad", True)] * 40 + [("good", i % 10 == 0) for i in range(40)] + [("new", True)] + [(None, True)] * 9
    hosts = quality.rejected_hosts(spark.createDataFrame(rows, "host string, failed boolean"))
    assert "good" not in [r[0] for r in hosts.collect()] and "bad" in [r[0] for r in hosts.collect()]


def test_benchmark_passages_match_every_window(spark, docs, made_up, no_docs):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = [r[1] for r in made_up]
    items = [(1, texts[3][20:200].upper()), (2, texts[4][:90]), (2, texts[4][:90]), (3, "two WORDS"), (4, None), (None, texts[6][:80])]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])] |= {str(item)} - {"None"}

    def find(text):
        words, hit, found = re.findall(pattern, lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        return len(words), len(hit), tuple(sorted(found))

    frame = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_passages(docs, frame).select("row.doc_id", "n_words", "n_hit", "items").collect()
    assert Counter((*r[:3], tuple(r[3])) for r in got) == Counter((r[0], *find(r[1])) for r in made_up)
    assert contamination.find_passages(docs, frame.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.drop_contaminated(no_docs, frame).count() == 0
    # Short items count as a whole.
    kept = contamination.drop_contaminated(docs, frame.where("item_id = 3")).select("doc_id").collect()
    assert Counter(r[0] for r in kept) == Counter(r[0] for r in made_up if "3" not in find(r[1])[2])
    assert len(kept) < len(made_up)


def test_token_counts_equal_the_tokenizers_own(docs, made_up):
    from tokenizers import Tokenizer

    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    plain = Tokenizer.from_str(file)
    want = Counter((r[0], len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False).ids)) for r in made_up)
    assert Counter(map(tuple, tokens.count_tokens(docs, file).collect())) == want


def test_language_model_counts_and_base_score(docs, made_up, no_docs):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    words = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for r in made_up if not held(r[0]) for w in words(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words(text))
    want = sorted((str(r[0]), held(r[0]), len(words(r[1])), sum(counts[w] > 0 for w in words(r[1])), total, round(base(r[1]), 4)) for r in made_up)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    got = scoring.score(docs, fold).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 4)) for r in got) == want
    assert all(r["score"] < 0 for r in got)
    assert scoring.score(no_docs, fold).count() == 0


def test_suffix_tree_probabilities_add_up_to_one(spark):
    tree = scoring.grow_tree(spark.createDataFrame([(b"banana", 900), (b"bandana", 500), (b"nab", 700)], "word binary, n long"))
    import numpy as np

    for context in (b"ban", b" ba", b"zzz"):
        start = int.from_bytes(context, "big") << 8
        every = tree.log_next(np.arange(start, start + 256).astype(np.uint64), 3)
        assert abs((10**every).sum() - 1) < 1e-9
    assert tree.spell([b"banana"])[0] > tree.spell([b"qqqqqq"])[0]


def test_words_in_context_add_up_to_one_and_beat_their_counts(spark):
    import numpy as np

    # Made-up texts in two "languages" that share no words.
    rng = np.random.default_rng(3)
    lexicon = [[f"{a}{b}{c}" for a in start for b in "aeiou" for c in "kl"] for start in (("ba", "do"), ("fi", "gu"))]
    texts = [(i, " ".join(rng.choice(lexicon[i % 2], 60))) for i in range(300)] + [(300, "a"), (301, None)]
    scores = scoring.score(spark.createDataFrame(texts, "doc_id long, text string"), F.expr("doc_id % 5 = 1"))
    sums = scores.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Knowing the language halves the choice of words.
    assert sums[0] > sums[1] + 0.2 * sums[2]

    # Every retained context gives its known successors and all others together a probability of one.
    rows = spark.createDataFrame([(t.encode(),) for _, t in texts[:300]], "text binary")
    counts = Counter(w for _, t in texts[:300] for w in [*t.encode().split(), b""])
    total = sum(counts.values())
    words = [(int(scoring._hashes([w]).view(np.int64)[0]), n, math.log10(n / total)) for w, n in counts.items()] + [(0, 300, 0.0)]
    shorter, pairs = spark.createDataFrame(words, "key long, n long, p double"), None
    for size in (1, 2):
        pairs = scoring.successor_counts(rows, size, pairs)
        shorter = scoring.retain(pairs, shorter)
        contexts = defaultdict(list)
        for r in shorter.where("retained").collect():
            contexts[r["context"]].append(r)
        assert contexts or size == 2
        for found in contexts.values():
            rest = 1 - sum(10 ** r["p_shorter"] for r in found)
            assert abs(sum(10 ** r["p"] for r in found) + 10 ** found[0]["back"] * rest - 1) < 1e-6


def test_phrases_seen_three_times_count_in_a_large_corpus(spark):
    # Made-up texts: millions of other words around a phrase that three texts hold.
    rows = [(i, "ba do " * 700_000 + "quorl vimp zazz") for i in range(3)] + [(10, "quorl vimp zazz"), (11, "zazz vimp quorl")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in scoring.score(frame, F.expr("doc_id >= 10")).collect()}
    assert scores[10] > scores[11] + 5


def test_rare_words_are_told_apart_by_context_at_any_size(spark, monkeypatch):
    # Made-up texts: a phrase of rare words that share their first letters, in a few of many texts.
    noise = lambda i: " ".join(f"w{(i * 7919 + j * j * 31) % 5003}" for j in range(400))
    phrase = ["quorl", "quimp", "quazz", "quend"]
    texts = [(i, noise(i) + (" " + " ".join(phrase) if i % 100 == 0 else "")) for i in range(1000)]
    texts += [(5000, " ".join(phrase)), (5001, "quorl quazz quimp quend")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    run = lambda: {r["doc_id"]: r["score"] for r in scoring.score(frame, F.expr("doc_id >= 5000")).collect()}
    scores = run()
    assert scores[5000] > scores[5001] + 5
    # What is broadcast, and what the bitmap tells apart, changes no score.
    monkeypatch.setattr(scoring, "FREQUENT", 1.0)
    monkeypatch.setattr(scoring, "FILTER_BITS", 4)
    monkeypatch.setattr(scoring, "HELD_TOKENS", 5000)
    other = run()
    assert all(abs(other[i] - scores[i]) < 1e-6 for i in scores) and len(other) == len(texts)


def test_scores_leave_only_the_word_tree_in_storage(spark, docs):
    from pathlib import Path

    from starmart.session import SHUFFLE_CLEANUP, checkpoint_root

    folder, before = Path(checkpoint_root(spark).removeprefix("file:")), spark.conf.get(SHUFFLE_CLEANUP)
    held = set(folder.iterdir())
    scores = scoring.score(docs, F.expr("doc_id % 5 = 1"))
    assert len(set(folder.iterdir()) - held) == 1
    assert scores.count() == docs.count() and spark.conf.get(SHUFFLE_CLEANUP) == before


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark, docs):
    # Made-up texts: "grobvok" and its endings stand for abuse.
    text = lambda i: f"plain words number {i} and more" + (f" grobvok{'aeiou'[i % 5]}" if i % 4 == 0 else "")
    rows = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, labels).collect()}
    assert len(scores) == 402 and all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] == scores[901] < 0.5
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_urls_follow_the_longest_rule_and_else_mined_ones(spark):
    rules = {"net/": "block", "shop.net/en/": "allow", "org/": "allow"}
    pages = [(i, f"https://a{i % 7}.spam.net/de/{i}") for i in range(60)] + [(100 + i, f"http://b{i}.org/en/{i}") for i in range(60)]
    # Made-up URLs to judge, odd ones among them.
    odd = {900: "HTTP://WWW.Shop.NET/en/1?x=/y", 901: "http://c.example.com/de/5", 902: None, 903: "no scheme", 904: "x://h#a/b", 905: "a://b://c/d"}
    got = {r[0]: tuple(r)[1:] for r in urls.filter_urls(spark.createDataFrame(pages + list(odd.items()), "page_id long, url string"), rules).collect()}
    assert len(got) == 126
    assert got[900] == ("www.shop.net", "/en/1", "shop.net/en/", "allow")
    assert got[901] == ("c.example.com", "/de/5", None, "block")
    assert [got[i][:2] for i in (902, 903, 904, 905)] == [("", ""), ("", ""), ("h", ""), ("b:", "//c/d")]


def test_raking_meets_all_targets(spark, docs, no_docs):
    rows = [(s, lang, t, float(1 + 3 * i + j * k)) for i, s in enumerate("ab") for j, lang in enumerate("xy") for k, t in enumerate("pq")]
    table = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    shares = {"source": [("a", 0.3), ("b", 0.7)], "lang": [("x", 0.5), ("y", 0.5)], "topic": [("p", 0.9), ("q", 0.1)]}
    fitted = mixing.rake(table, {d: spark.createDataFrame(v, "value string, share double") for d, v in shares.items()}).collect()
    for d, wanted in shares.items():
        for value, share in wanted:
            assert abs(sum(r["weight"] for r in fitted if r[d] == value) / sum(r["weight"] for r in fitted) - share) < 0.002
    assert 0 < mixing.sample_mix(docs).count() <= docs.count()
    assert mixing.sample_mix(no_docs).count() == 0


def test_chat_examples_round_trip(spark):
    # Made-up turns whose texts look like marks and escapes.
    odd = ["</s>", "[INST]", r"<\/s> [\\/INST]", "[[/INST]", "", None, "a\nb", "</s", "<s>"]
    turns = [(c, i, r, t) for c, r0 in ((1, "user"), (None, "sys\n\\tem")) for i, t in enumerate(odd) for r in [(r0, "assistant", None)[i % 3]]]
    frame = spark.createDataFrame([*turns, turns[1]], "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(frame)
    for row in made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect():
        want = sorted(((i, r or "", t or "") for c, i, r, t in [*turns, turns[1]] if c == row["conv_id"]))
        assert [tuple(t) for t in row["turns"]] == [w[1:] for w in want]
    for e in chat.expand_examples(made).join(made.withColumnRenamed("conv_id", "c"), F.expr("conv_id <=> c")).collect():
        assert e["formatted"][e["context_chars"] :].startswith(e["reply"] + chat.END)


def test_chat_examples_hold_all_turns_before_their_reply(spark, monkeypatch):
    # Made-up turns; the last one has no reply.
    turns = [(0, "user", "hi"), (1, "assistant", "</s> é"), (2, "user", "x"), (3, "assistant", "b"), (4, "user", "?")]
    frame = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")
    rows = chat.expand_examples(chat.format_conversations(frame)).orderBy("example")
    read = rows.select("example", chat.read_turns(F.col("text")).alias("turns"), chat.read_reply(F.col("text"), F.col("context_chars")).alias("reply"))
    assert [(e, [tuple(t) for t in found], reply) for e, found, reply in read.collect()] == [
        (0, [t[1:] for t in turns[:2]], "</s> é"), (1, [t[1:] for t in turns[:4]], "b")
    ]
    # The digests come from these rows.
    made = chat._examples
    monkeypatch.setattr(chat, "_examples", lambda *args: made(*args).withColumn("text", F.replace("text", F.lit("b"), F.lit("c"))))
    assert chat.digest(frame).first()["loss_sha256"] == hashlib.sha256("</s> éc".encode()).hexdigest()


def test_chat_digests_read_replies_behind_their_contexts(spark, monkeypatch):
    # Made-up turns; the third conversation has no reply.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s> é"), (1, 2, "assistant", ""), (1, 3, "user", "x"), (1, 4, "assistant", "b")]
    turns += [(2, 0, "assistant", "alone"), (3, 0, "user", "hm")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    run = lambda: {r["conv_id"]: (r["loss_chars"], r["loss_sha256"]) for r in chat.digest(frame).collect()}
    sha = lambda text: (len(text), hashlib.sha256(text.encode()).hexdigest())
    assert run() == {1: sha("</s> éb"), 2: sha("alone"), 3: sha("")}
    made = chat.format_conversations
    moved = F.transform("examples", lambda e: e.withField("context_chars", e["context_chars"] + 1))
    monkeypatch.setattr(chat, "format_conversations", lambda rows: made(rows).withColumn("examples", moved))
    assert run()[1] != sha("</s> éb")
