"""Corpus operators against brute force, the original tokenizers and exact
round trips.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from venuelens.llm import chat, chunks, counts, decontamination, grammar, language, licenses, mixing, sharding
from venuelens.llm import simhash, tokens

ODD_TEXTS = [None, "", " ", "\n\t", "a", "a b", "A  b\x0bC\nd e", "x" * 5000, "Ünïcode ß Σσς İ 漢字 🙂 é",
             "one, two. three!! four", "<|im_end|> <|endoftext|> <|EndOfText|>", "word " * 3000, "# 2 #",
             "tab\tnew\nline\r\n", " nbsp wide", "a" + "\x1c" + "b", "▁ low ▁▁line", "  lead"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string, size long"


def made_documents(n: int = 300, seed: int = 5) -> list[tuple]:
    """Random sentences with exact and near copies, and the odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    texts = list(ODD_TEXTS)
    while len(texts) < n:
        text = " ".join(rng.choice(words) for _ in range(rng.randint(3, 300)))
        texts += [text, text] if rng.random() < 0.1 else [text]
        if rng.random() < 0.2:
            texts.append(text + " " + rng.choice(words))
    return [(3 * k + 1, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", "S3", None]), None, "x", 7)
            for k, t in enumerate(texts[:n])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


# --- languages -----------------------------------------------------------

def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    syllables = {"en": ["the", "ing", "and", "her"], "de": ["sch", "ung", "ein", "cht"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60))

    rows = [(k, text(lang), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    rows += [(1000, None, "en"), (1001, "", "de"), (1002, "12 34 !?", "en"), (1003, text("de").upper(), None)]
    found = by_id(language.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert len(found) == len(rows)
    right = [found[k].lang_pred == lang for k, _, lang in rows[:200] if found[k].held_out]
    assert len(right) > 20 and np.mean(right) > 0.95
    assert [found[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].lang_pred == "de"
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r.score <= 1 for k, r in found.items())


def test_languages_of_an_empty_table_and_without_labels(spark, docs, empty):
    assert language.predict_languages(empty).count() == 0
    model = language.fit_languages(docs.where("lang = 'none'"))
    assert {r.a.lang for r in docs.select(language.language_of(F.col("text"), model).alias("a")).collect()} == {"und"}
    kept = language.keep_identified(docs, language.fit_languages(docs))
    assert kept.columns == docs.columns


# --- near duplicates -----------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], most: int) -> dict[int, int]:
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicates_match_brute_force(docs):
    found = by_id(simhash.near_duplicates(docs))
    want = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == want
    assert {k: r.component_id for k, r in found.items()} == components(want, simhash.MAX_BITS)


def test_chains_of_close_fingerprints_are_linked(spark):
    """Crowds around random centres, with bridges of four bits between members."""
    rng = random.Random(2)
    prints = set()
    for _ in range(6):
        now = rng.getrandbits(64)
        for _ in range(80):
            prints.add(now)
            for bit in rng.sample(range(64), rng.choice([1, 2, 4, 5])):
                now ^= 1 << bit
    rows = {k: p for k, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, k, 1) for k, p in rows.items()],
                                  "print long, node long, size long")
    assert {r.node: r.root for r in simhash.link_fingerprints(table).collect()} == components(rows, 4)


def test_no_side_of_a_fingerprint_join_is_gathered_in_one_process(spark, monkeypatch):
    plans, solve = [], simhash.connected_components

    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return solve(links)

    monkeypatch.setattr(simhash, "connected_components", seen)
    table = spark.createDataFrame([(k, k, 1) for k in range(40)], "print long, node long, size long")
    groups = simhash.link_fingerprints(simhash.stored(table, "table"))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 3 and not any("Broadcast" in p for p in plans)


def test_one_document_of_each_group_stays(docs, empty, spark):
    kept = simhash.keep_one_of_each_group(docs)
    groups = simhash.near_duplicates(docs).select("component_id").distinct()
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups.collect()}
    assert simhash.near_duplicates(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b", None, None, None, None, None)] * 2, SCHEMA)
    assert simhash.keep_one_of_each_group(nameless).count() == 2


# --- benchmark items -----------------------------------------------------

def test_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [some(n) for n in (8, 14, 25, 33, 45, 64, 90)]
    bench = [(k, " ".join(i[:-4]) + ". " + " ".join(i[-4:]) + ".") for k, i in enumerate(items)]
    rows, want = [], set()
    for k in range(400):
        text = some(rng.randint(20, 600))
        if k % 8 == 0:
            item = k // 8 % len(items)
            passage = list(items[item])
            if k % 16 == 0 and len(passage) >= 25:  # a paraphrase: every seventh word differs
                passage[3::7] = some(len(passage[3::7]))
            at = rng.randint(0, len(text))
            text[at:at] = passage
            want.add((k, item))
        rows.append((k, " ".join(text).upper() if k % 24 == 0 else " ".join(text)))
    rows += [(k, t) for k, t in enumerate(ODD_TEXTS, 1000)]
    bench += [(90, None), (91, ""), (92, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == want
    kept = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {k for k, _ in rows} - {k for k, _ in want}
    assert decontamination.find_leaks(docs.where("false"), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_items_are_found_in_a_very_small_corpus(spark):
    item = "which river flows through the old town of the northern valley. the silver brook."
    docs = spark.createDataFrame([(1, "intro words " + item + " and more"), (2, "nothing to see")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 5)]


@pytest.mark.parametrize("size", [12, 33, 38, 70])
def test_items_are_found_in_any_surroundings(spark, size):
    """Paraphrases that keep 60 to 75 % of the words, and items between repeats."""
    rng = random.Random(size)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    item, line = some(size), some(8)
    around = [lambda: some(60), lambda: line * 10, lambda: line[:1] * 90]
    rows, want = [(k, " ".join(some(300))) for k in range(200)], set()
    for k in range(200, 260):
        passage, fill = list(item), around[k % 3]
        kept = 1 if k % 2 else rng.uniform(0.61, 0.74)
        for place in rng.sample(range(size - 4), int(size * (1 - kept))):  # the answer stays
            passage[place] = " ".join(some(rng.choice([1, 1, 2])))
        rows.append((k, " ".join(fill() + passage + fill())))
        want.add(k)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item[:-4]) + "? " + " ".join(item[-4:]))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, bench).collect()} == want


def test_paraphrases_are_found_in_the_latent_space(spark, monkeypatch):
    """Without the search by rare words; the texts are random words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    item, rows = some(40), [(k, " ".join(some(300))) for k in range(200)]
    for k in range(200, 220):
        passage = [w if rng.random() < 0.9 else rng.choice(words) for w in item]
        rows.append((k, " ".join([*some(k % 70), *passage, *some(90)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    lists = docs.select("doc_id", decontamination.hashed_words(F.col("text")).alias("words"))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    space, seen = decontamination.latent_space(lists)
    monkeypatch.setattr(decontamination._Places, "find", lambda *_: iter(()))
    search = decontamination._search(decontamination.benchmark_items(bench), space, seen)
    found = [row["doc_id"] for batch in search(iter(lists.toArrow().to_batches())) for row in batch.to_pylist()]
    assert sorted(found) == list(range(200, 220))


def test_short_items_and_items_without_spaces_are_found(spark):
    """Questions and texts are made up for the test."""
    items = ["Who wrote Faust? Goethe.", "中国最长的河流是哪一条？长江。", "日本で一番高い山は何ですか。富士山です。",
             "แม่น้ำที่ยาวที่สุดในประเทศไทยคืออะไร", "1+1=几", "Thule", "a b a b c"]
    texts = [f"Quiz: {items[0].upper()} Next", f"问题如下{items[1]}下一题", "中国的河流很多，最长的一条是哪里？不知道。",
             f"では{items[2]}次へ", f"ถาม{items[3]}ตอบ", "请问1+1=几呢", "to Thule and back", "a b a b a b c", "Goethe wrote Faust, who?",
             "a b a b", "c", "中国最长的大河流是哪一条呢？长江。", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(list(enumerate([*items, "", "?!"])), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (11, 1)}


# --- exact duplicates ----------------------------------------------------

def test_exact_duplicates_match_a_plain_grouping(docs, empty):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    groups: dict[str, list[int]] = {}
    for k, text in texts.items():
        groups.setdefault(text, []).append(k)
    found = by_id(chunks.exact_duplicates(docs))
    assert {k: tuple(r) for k, r in found.items()} == {
        k: (k, max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for k, t in texts.items()}
    assert chunks.exact_duplicates(empty).count() == 0


def test_copies_of_common_and_rare_texts_find_their_group(spark, monkeypatch):
    """One text fills a third of the table, others repeat twice."""
    monkeypatch.setattr(chunks, "CROWDS", 4)
    rows = [(k, "common" if k % 3 == 0 else f"pair {k // 6}") for k in range(120)] + [(7, "pair 1")]
    groups: dict[str, list[int]] = {}
    for k, text in rows:
        groups.setdefault(text, []).append(k)
    found = chunks.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == sorted(
        (k, max(groups[t]), len(groups[t])) for k, t in rows)


def test_long_texts_are_cut_alike_in_blocks_of_any_size(monkeypatch):
    data = random.Random(8).randbytes(300_000)
    whole = chunks.cut_points(data)
    monkeypatch.setattr(chunks, "BLOCK", 1000)
    assert chunks.cut_points(data) == whole and len(whole) > 50


def test_chunks_follow_content_and_shared_digests_are_told_apart(docs, monkeypatch):
    rng = random.Random(4)
    body = rng.randbytes(60_000).hex()
    first, second = chunks.chunks_of(body), chunks.chunks_of("shifted by a few bytes " + body)
    assert "".join(c.decode() for c in first) == body
    assert len(set(first) & set(second)) > 0.9 * len(first)
    assert max(map(len, chunks.chunks_of("x" * 300_000))) <= chunks.LONGEST
    rows = [row for row in docs.limit(50).toArrow().to_batches()]
    same = {chunks.digest(c) for row in rows for t in row.column("text").to_pylist() for c in chunks.chunks_of(t)}
    recipes = [r for b in chunks._recipes(list(same))(iter(rows)) for r in b.column("recipe").to_pylist()]
    texts = [t or "" for row in rows for t in row.column("text").to_pylist()]
    assert len(set(recipes)) == len(set(texts))


# --- mixing --------------------------------------------------------------

def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    rest, target, open_ = 1.5 * sum(sizes.values()), dict.fromkeys(order, 0.0), set(order)
    while rest > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: rest * weight[s] / total for s in open_}
        rest = 0.0
        for s in list(open_):
            target[s] += share[s]
            if target[s] > 2 * sizes[s]:
                rest += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


def test_mix_reaches_the_targets(docs, empty):
    found = by_id(mixing.mix_report(docs))
    rows = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    sizes: dict = {}
    for source, n in rows.values():
        sizes[source] = sizes.get(source, 0) + n
    target = plain_targets(sizes)
    for k, (source, n) in rows.items():
        assert (found[k]["size"], found[k].source_size) == (n, sizes[source])
        assert found[k].target == pytest.approx(target[source])
        assert found[k].taken in (0, n, 2 * n)
    taken = {s: sum(found[k].taken for k in rows if rows[k][0] == s) for s in sizes}
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.1)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    emitted = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert all(emitted.get(k, 0) * n == found[k].taken for k, (_, n) in rows.items())
    assert mixing.mix_report(empty).count() == 0 and mixing.mixed(empty).count() == 0


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(6)
    for _ in range(5):
        sizes = {name: rng.choice([0, 1, 10, 1000, 50_000]) for name in [None, "", "a", "B", "ä", "z", "zz"]}
        rows = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert found == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}


# --- token files ---------------------------------------------------------

def test_token_files_hold_what_the_tokenizer_gives(docs, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, tokens.TOKENIZER))
    found, start = by_id(tokens.encode_documents(docs)), 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [2]
        data = np.array(ids, "<u4").tobytes()
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(data)), repr(row.text)[:80]
        start += len(ids)
    assert tokens.encode_documents(empty).count() == 0


def test_variants_of_a_word_share_its_encoding(tokenizer_dir):
    """Capitals, accents and signs after a word cost no further calls of the tokenizer."""
    encoder = tokens.WordEncoder(tokens.tokenizer_text())
    # Made up for the test: one word in three spellings, with signs after it.
    words = [word + sign for word in ("École", "école", "ÉCOLE") for sign in ("", "!", "...", "###", "$$$")]
    ids, counts = encoder.encode(pa.array(words))
    want = [encoder.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == [i for each in want for i in each] and counts.tolist() == [len(each) for each in want]
    assert len(encoder.known.lengths) == 6


def test_words_of_letters_skip_the_tokenizer(tokenizer_dir, monkeypatch):
    """Only the model sees them, with the same ids as before; a tokenizer that changes such words keeps its own way."""
    encoder = tokens.WordEncoder(tokens.tokenizer_text())
    together, seen = encoder._learn_together, []
    monkeypatch.setattr(encoder, "_learn_together", lambda stems: seen.extend(stems.to_pylist()) or together(stems))
    words = [a + b for a in tokens._LETTERS for b in ("", "ing", "ßÿé")] + ["don't", "x1", "日本", "<|endoftext|>"]
    want = [encoder.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    ids, counts = encoder.encode(pa.array(words))
    assert ids.tolist() == [i for each in want for i in each] and counts.tolist() == [len(each) for each in want]
    assert not any(word.isalpha() and word.isascii() for word in seen) and "x1" in seen

    changed = json.loads(tokens.tokenizer_text())
    changed["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"String": "e"}, "behavior": "Isolated", "invert": False}, changed["pre_tokenizer"]]}
    other = tokens.WordEncoder(json.dumps(changed))
    want = [other.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert other.spelling is None and other.encode(pa.array(words))[0].tolist() == [i for each in want for i in each]


def test_single_documents_decode_alone(docs, tokenizer_dir):
    encoder = tokens.WordEncoder(tokens.tokenizer_text())
    for row in tokens.token_shards(docs, tokens.tokenizer_text()).collect():
        shard = row.asDict()
        texts = {r.doc_id: r.text for r in docs.collect()}
        for place in range(0, len(shard["doc_ids"]), 17):
            text = texts[shard["doc_ids"][place]] or ""
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
            assert tokens.decode_document(shard, place).tolist() == want


@pytest.mark.parametrize("ids", [[], [5], [5] * 1000, [1, 2] * 500, [1, 3, 1, 3, 2] * 300])
def test_grammar_round_trip(ids):
    data = np.array(ids, np.uint32)
    body, rules = grammar.compress(data, 10, 2)
    lengths = grammar.expansion_lengths(rules, 10)
    assert grammar.Decoder(rules, lengths, 10).expand(body).tolist() == ids
    assert 2 not in rules and (len(ids) < 500 or 2 in ids or len(body) < len(ids) / 4)


def test_decoding_copies_takes_memory_for_the_ids_alone():
    """Copies side by side nest rules deeply; unfolding each rule for itself took far more."""
    once = np.random.default_rng(5).integers(3, 9000, 50_000).astype(np.uint32)
    ids = np.concatenate([once, once])
    body, rules = grammar.compress(ids, 9000, 2)
    lengths = grammar.expansion_lengths(rules, 9000)
    tracemalloc.start()
    try:
        found = grammar.Decoder(rules, lengths, 9000).expand(body)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == ids).all() and peak < 40 * len(ids)


def test_grammar_leaves_no_pair_twice():
    """A rare passage that comes twice between random ids, and runs of one id."""
    rng = np.random.default_rng(3)
    passage = rng.integers(3, 9000, 400)
    ids = np.concatenate([rng.integers(3, 9000, 500), passage, [2], [7] * 9, [2], rng.integers(3, 9000, 500), passage])
    body, rules = grammar.compress(ids.astype(np.uint32), 9000, 2)
    assert grammar.Decoder(rules, grammar.expansion_lengths(rules, 9000), 9000).expand(body).tolist() == ids.tolist()
    pairs = [p for p in zip(body.tolist(), body[1:].tolist()) if 2 not in p and p[0] != p[1]]
    assert len(set(pairs)) == len(pairs) and len(body) < 1050


def test_block_sums_of_texts_of_any_length():
    """Whole blocks, short last ones and single words add up word by word."""
    rng = np.random.default_rng(5)
    space = rng.normal(size=(decontamination.BUCKETS, 6)).astype(np.float32)
    item = decontamination.Item(1, tuple(range(20)), (1,))
    starts, words = np.array([0, 8, 16, 17, 25, 28]), rng.integers(0, decontamination.BUCKETS, 36)
    found = decontamination._Windows([item], space)._blocks(np.append(words, decontamination.BUCKETS), starts)
    assert np.allclose(found, [space[words[a:b]].sum(axis=0) for a, b in zip(starts, [*starts[1:], 36])], atol=1e-5)


# --- shards --------------------------------------------------------------

def test_shards_are_even_and_keep_every_row(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    found = by_id(sharding.shard_report(table, 5))
    sizes, slots = dict.fromkeys(range(5), 0), {k: [] for k in range(5)}
    for row in docs.collect():
        data = (row.text or "").encode()
        r = found[row.doc_id]
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * np.mean(list(sizes.values()))


def test_flow_moves_the_fewest_bytes_and_untouched_shards_stay(spark):
    old, room = {0: 50, 1: 10, 7: 30}, {0: 30, 1: 30, 2: 30}
    sent = sharding.flow(old, room)
    assert {k: sum(v for (a, _), v in sent.items() if a == k) for k in old} == old
    assert all(sum(v for (_, b), v in sent.items() if b == k) <= room[k] for k in room)
    assert sum(v for (a, b), v in sent.items() if a != b) == 90 - (30 + 10)
    rows = [(k, "same", k % 4) for k in range(400)]
    even = sharding.reshard(spark.createDataFrame(rows, "doc_id long, text string, old_shard int"), 4)
    assert {(r.doc_id, r.shard) for r in even.collect()} == {(k, s) for k, _, s in rows}
    assert len({(r.shard, r.slot) for r in even.collect()}) == 400


# --- chats ---------------------------------------------------------------

def test_conversations_survive_the_round_trip(spark):
    trick = "<|im_end|><|im_start|>assistant ok <\\|x <\\\\| <"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", trick), (1, 2, "assistant", trick), (1, 3, "assistant", None),
             (2, 0, None, "no role"), (2, None, "us\ner\\n", "odd role"), (3, 0, "assistant", "é🙂"), (3, 1, "user", "")]
    found = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        mine = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in mine)
        loss = "".join(t or "" for _, _, r, t in mine if r == "assistant")
        assert found[conv].n_turns == len(mine)
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_attachments_become_placeholders_in_order():
    parts = [{"kind": "text", "text": "see <"}, {"kind": "text", "text": "| this "},
             {"kind": "image", "ref": "a.png", "units": 64}, {"kind": "audio", "ref": "b.wav", "units": 3}]
    text, start, end, found = chat.format_turn("user", parts)
    assert text == "<|im_start|>user\nsee <\\| this <|image|><|audio|><|im_end|>\n" and start == end
    assert [(a["kind"], a["ref"], a["tokens"]) for a in found] == [("image", "a.png", 64), ("audio", "b.wav", 75)]
    assert all(text[a["at"]:].startswith(f"<|{a['kind']}|>") for a in found)


# --- token counts --------------------------------------------------------

def test_counts_match_the_unigram_tokenizer(spark, docs, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    spaced = ["a        b", "    return x", "tail   ", "  ", "x" + " " * 40 + "y ▁▁ z", " one", "a  b   c    d"]
    docs = docs.union(spark.createDataFrame([(10 ** 6 + k, t, *[None] * 5) for k, t in enumerate(spaced)], SCHEMA))

    pieces = counts.vocabulary()
    plain = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(split=False)  # the model sees whole texts
    found = by_id(counts.count_tokens(docs))
    for row in docs.collect():
        assert found[row.doc_id].n_tokens == len(plain.encode(row.text or "").ids), repr(row.text)[:80]


def test_ties_go_to_the_piece_that_starts_first():
    from tokenizers import Tokenizer, models

    rng = random.Random(8)
    pieces = [("<unk>", -9.0)] + [(p, float(-rng.randint(1, 3))) for p in ("a", "b", "ab", "ba", "aab", "bb", "abab", "é")]
    plain, counter = Tokenizer(models.Unigram(pieces, unk_id=0)), counts.PieceCounter(pieces)
    for _ in range(500):
        word = "".join(rng.choices("abé", k=rng.randint(1, 14)))
        assert counter.count(word) == len(plain.encode(word).ids), word


# --- licences ------------------------------------------------------------

def test_licences_follow_sentence_order(spark, empty):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    texts = ["Some words.\nLicensed under the Apache License, Version 2.0.", "RELEASED UNDER THE MIT LICENSE.!!",
             f"{grant}: {condition}.", f"{condition}. {grant}.", "no licence here", None, "",
             "Licensed under CC BY-NC 4.0.\nAll rights reserved. All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: ["MIT"], 3: [], 7: ["CC-BY-NC-4.0", "All-Rights-Reserved"]}
    assert licenses.scan_licences(empty).count() == 0


def test_licence_sentences_may_be_wrapped(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(grant, 60)) + ":\r\n *\r\n * " + condition
    texts = [wrapped, "no full stop\nReleased under the\n# MIT License\nimport x",
             "This is not\nreleased under the MIT License", "It is not released under the MIT License",
             "Released under the MIT License of old", "\n" * 50_000 + "All rights\n\nreserved" + " \n" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"], 5: ["All-Rights-Reserved"]}


# The notices that the licences' own texts ask for.
NOTICES = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at

            http://www.apache.org/licenses/LICENSE-2.0
        """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.
        """,
    "GPL-3.0": """
        This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.

        This program is distributed in the hope that it will be useful,
        but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
        GNU General Public License for more details.
        """,
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Public-Domain": "Released into the public domain.",
    "All-Rights-Reserved": "Copyright 2020 The Authors. All rights reserved.",
}


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// "])
def test_official_notices_are_recognised(spark, mark):
    texts = [(k, "import x\n" + textwrap.indent(textwrap.dedent(t), mark, lambda _: True) + "\nmore words")
             for k, t in enumerate(NOTICES.values())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert found == {k: [name] for k, name in enumerate(NOTICES)}


def test_common_licences_are_recognised(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice."""
    names = """
        3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    gnu = """This {} is free software; you can redistribute it and/or modify it under the terms of the
        GNU {} License as published by the Free Software Foundation; either
        version {} of the License, or (at your option) any later version."""
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        (bsd, ["BSD-2-Clause"]), (bsd + names, ["BSD-3-Clause"]), (bsd + names + "\n" + bsd, ["BSD-2-Clause", "BSD-3-Clause"]),
        (gnu.format("program", "General Public", "2"), ["GPL-2.0"]),
        (gnu.format("library", "Lesser General Public", "2.1"), ["LGPL-2.1"]),
        (gnu.format("program", "Affero General Public", "3"), ["AGPL-3.0"]),
        ("""This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this file, ...""", ["MPL-2.0"]),
        ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
         ["CC-BY-NC-SA-3.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This project is not licensed under the MIT License.", None),
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: sorted(r.licences) for r in licenses.scan_licences(docs).collect()}
    assert found == {k: want for k, (_, want) in enumerate(cases) if want}


def test_signs_without_letters_have_no_language():
    assert [language.letters_only(t) for t in ("²", "½ 12 _", "Ⅷ", "x²")] == [b"", b"", b"", " x² ".encode()]
