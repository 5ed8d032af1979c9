"""Corpus operators against brute-force versions, on small rows that include
nulls, empty texts, repeated rows and clashing column names."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import bpe, chat, mixing, placement, privacy, quality, search, similarity, tokenfiles, toxicity
from tessera.llm.queries import word_tokenizer
from tessera.llm.wordhash import Texts
from tessera.session import scratch_path

# Made-up texts; the personal data in them is invented.
TEXTS = [None, "", " \t\n", "one", "Hello, WORLD's 42 ÉTÉ <|endoftext|> x", "a b c d e f g h " * 3,
         "write to ann.lee@mail.example.com or +1 (377) 555-0271", "from 10.0.0.255 and 10.0.0.256",
         "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "x" * 5000, "same line\nother\nsame line\n\n", "日本 🙂 é"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "old") for i, t in enumerate([*TEXTS, *TEXTS])] + [(3, "one", "s0", "old"), (None, "one", None, "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, token_ids string")


@pytest.fixture(scope="module")
def corpus(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "documents.parquet"))


def texts_of(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def test_encoding_equals_the_tokenizer_library(docs):
    library = Tokenizer.from_file(word_tokenizer())
    for row in bpe.encode_texts(docs, word_tokenizer()).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), word_tokenizer()).count() == 0


def test_tokens_are_stable_once_the_lookahead_follows():
    merges = [("a", "b"), ("b", "c"), ("c", "a"), ("bc", "a"), ("a", "bca"), ("ab", "ca")]
    vocab = {t: i for i, t in enumerate([*bpe.printable_bytes(), *dict.fromkeys(a + b for a, b in merges)])}
    table = bpe.Merges(vocab, merges, "")
    draw = np.random.RandomState(1)
    for _ in range(200):
        word = bytes(draw.choice([97, 98, 99], draw.randint(1, 300)).tolist())
        assert [*table.stream(table.symbols(word))] == table.merge([*table.symbols(word)])


def test_token_files_return_every_document_by_key(spark, docs):
    path, library = scratch_path(spark, "test"), Tokenizer.from_file(word_tokenizer())
    tokenfiles.write_token_files(docs, path, word_tokenizer(), end_id=1, shard_bytes=100)
    found = tokenfiles.read_token_files(spark, path).orderBy("start").collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in found) == [
        (r["doc_id"] is not None, r["doc_id"] or 0) for r in found]
    want = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                   for i, t in texts_of(docs))
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in found) == want
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]
    some = tokenfiles.read_token_files(spark, path, keys=[3, 5, 10 ** 12]).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 3, 5]


def test_personal_data_equals_plain_patterns(docs):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, value):
        digits = re.sub("[^0-9]", "", value)
        twice = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(twice) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    for row in privacy.summarize(privacy.personal_data(docs).withColumn("doc_id", F.coalesce("text", F.lit("")))).collect():
        want = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items()
                        for m in re.finditer(p, row["doc_id"]) if good(k, m[0]))
        assert row["spans"] == want and row["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()


def test_personal_data_is_counted_by_kind(spark):
    rows = [(0, "ann@mail.example"), (1, "10.0.0.1 10.0.0.2 ann@mail.example"), (2, "+1 (377) 555-0271"), (3, None)]  # made up
    found = privacy.summarize(privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted(tuple(r)[:5] for r in found.collect()) == [(0, 1, 0, 0, 0), (1, 1, 2, 0, 0), (2, 0, 0, 0, 1), (3, 0, 0, 0, 0)]


def test_words_that_give_a_value_away_are_removed(spark):
    rows = [(i, f"w{i} zanzibar lake ann@mail.example {i}th" if i < 6 else f"lake number {i}") for i in range(40)]
    clean = dict(texts_of(privacy.redact(privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))))
    assert clean[0] == "w0 [TERM] lake [EMAIL] 0th" and clean[30] == "lake number 30"


def test_only_texts_with_values_meet_their_words(spark):
    held = "w zanzibar lake ann@mail.example"  # made up, as are the other texts
    rows = [(i, f"lake number {i}") for i in range(1200)] + [(7, held), (7, held), (None, held), (8, None), (8, ""), (8, None)]
    found = privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    kinds = Counter((r["doc_id"], r["text"], tuple(s["kind"] for s in r["spans"])) for r in found.collect())
    assert kinds == Counter((i, t, (0, 4, 4) if t == held else ()) for i, t in rows)
    parts = found._jdf.queryExecution().optimizedPlan().children()
    assert ["Join" in parts.apply(i).toString() for i in range(parts.size())] == [False, True]


def test_words_that_give_a_value_of_one_document_away_are_removed(spark):
    rows = [(i, f"lake number {i}") for i in range(1200)] + [(1200, "lake zanzibar ann@mail.example number")]  # made up
    clean = dict(texts_of(privacy.redact(privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))))
    assert clean[1200] == "lake [TERM] [EMAIL] number" and clean[30] == "lake number 30"


def test_words_far_from_a_value_and_numbers_are_removed(spark):
    far = "lake number " * 50  # made up, like the customer number
    rows = [(i, f"lake number {i}") for i in range(1200)] + [(i, f"Zanzibar 990017 {far}ann@mail.example") for i in (1200, 1201)]
    clean = dict(texts_of(privacy.redact(privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))))
    assert clean[1200] == clean[1201] == f"[TERM] [TERM] {far}[EMAIL]" and clean[30] == "lake number 30"


def test_quality_counts(docs, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    for row in quality.apply_rules(docs, labels).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert [row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]] == [
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)]
        assert row["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_is_learned():
    good, junk = [f"plain words number {i} in a row of text" for i in range(100)], [f"### {i} | $$$ | x{i} |" for i in range(100)]
    model = quality.fit([*good[:80], *junk[:80]], [1] * 80 + [0] * 80)
    score = model.score(Texts(pa.array([*good[80:], *junk[80:]])))
    assert score[:20].min() > 0.5 > score[20:].max()


def test_toxicity_on_held_out_documents(spark, docs):
    draw = np.random.RandomState(5)
    plain = [f"w{i}".replace("0", "o").translate(str.maketrans("123456789", "abcdefghi")) for i in range(400)]

    def text(bad):  # made up: "grumbo" stands for an insult
        words = [plain[i] for i in draw.randint(0, 400, draw.randint(20, 200))]
        if bad:
            words[draw.randint(len(words))] = "grumbo" + plain[draw.randint(400)]
        return " ".join(words)

    toxic = [i % 4 == 0 for i in range(600)]
    texts = [text(t) for t in toxic]
    model = toxicity.fit(texts[:400], [int(t) for t in toxic[:400]])
    found = model.score(Texts(pa.array(texts[400:]))) >= 0.3
    assert (found == np.array(toxic[400:])).mean() > 0.95
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in scored)


def test_parities_never_differ_more_than_the_sets():
    draw = np.random.RandomState(3)
    for size in (0, 1, 40, 3000):
        common = draw.randint(0, 1 << 62, size).astype("u8")
        sets = [np.append(common, draw.randint(0, 1 << 62, n).astype("u8")) for n in (0, 0, 3, 25)]
        length = np.array([*map(len, sets)])
        bits = similarity.parities(np.concatenate(sets), np.cumsum(length) - length, length).to_pylist()
        apart = [[sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b)) for b in bits] for a in bits]
        assert apart[0][1] == 0
        assert all(apart[i][j] <= len({*sets[i].tolist()} ^ {*sets[j].tolist()}) for i in range(4) for j in range(4))


def test_similar_documents_equal_brute_force(spark, docs, corpus):
    draw, base = np.random.RandomState(2), [f"w{i}" for i in range(60)]
    copies = [" ".join(f"e{draw.randint(9)}" if draw.rand() < 0.02 else w for w in base) for _ in range(150)]
    rows = [*texts_of(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])), *((1000 + i, c) for i, c in enumerate(copies)),
            *((5000 + i, t) for i, t in texts_of(corpus))]
    found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85, words=4)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r["doc_id"]: r["component_id"] for r in found.collect()}
    short = {i for i in ids if i < 5000}
    assert {i: got[i] for i in short} == {i: root[i] for i in short}


def test_one_document_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")  # made up
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (None, c), (None, c), (None, c + " end"), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = texts_of(corpus_pipeline.keep_different(spark, docs, ""))
    assert len(kept) == 5 and {(1, a), (2, b), (3, ""), (4, None)} < {*kept}
    assert sum(i is None for i, _ in kept) == 1


def test_search_equals_full_scoring(corpus):
    rows = texts_of(corpus)
    terms = {i: Counter(re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))) for i, t in rows}
    held = Counter(w for c in terms.values() for w in c)
    mean = sum(sum(c.values()) for c in terms.values()) / len(terms)
    found = search.top_documents(corpus, F.col("doc_id") % 20 == 0, k=5, terms_at_once=500).orderBy("query_id", "rank").collect()
    for q in (i for i, _ in rows if i % 20 == 0):
        score = {i: sum(n * math.log(1 + (len(terms) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2
                        / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w, n in terms[q].items() if w in c)
                 for i, c in terms.items()}
        best = [(r["score"], r["doc_id"]) for r in found if r["query_id"] == q]
        assert [s for s, _ in best] == pytest.approx(sorted((s for s in score.values() if s > 0), reverse=True)[:5])
        assert [s for s, _ in best] == pytest.approx([score[i] for _, i in best])
        assert best == sorted(best, key=lambda b: (-b[0], b[1]))


def test_pruned_search_of_many_shards_loses_nothing(monkeypatch):
    for name, value in (("SHARD_DOCS", 90), ("DOC_BLOCK", 8), ("QUERY_BLOCK", 7)):
        monkeypatch.setattr(search, name, value)
    draw = np.random.RandomState(4)
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(500)]
    texts = [" ".join(words[min(499, int(w))] for w in draw.zipf(1.3, draw.randint(0, 80))) for _ in range(900)]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(i, i + 60)), pa.array(texts[i:i + 60])], names=["doc_id", "text"])
               for i in range(0, 900, 60)]
    shards = [search.Shard(row, 30.0) for b in search.index_texts(iter(batches)) for row in b.to_pylist()]
    assert len(shards) == 15
    query, term, count, _ = search.term_counts(Texts(pa.array(texts[:40])))
    known, at = np.unique(term, return_inverse=True)
    asked = search.Queries(np.arange(40), np.searchsorted(query, np.arange(41)), known, at, count * (1 + known[at] % 7 / 3))
    best = search.Best(40, 10)
    for shard in shards:
        search.search_shard(shard, asked, best)
    for q in range(40):
        span = slice(asked.start[q], asked.start[q + 1])
        weight = dict(zip(known[at[span]].tolist(), asked.weight[span]))
        every = []
        for shard in shards:
            value = np.array([weight.get(t, 0.0) for t in shard.terms.tolist()])
            scores = np.bincount(shard.doc, shard.impact * np.repeat(value, shard.length), len(shard.ids))
            every += [(-s, i) for s, i in zip(scores.round(9).tolist(), shard.ids.tolist()) if s > 0]
        assert [(-s, i) for i, s in zip(best.found[q][0].tolist(), best.found[q][1].round(9).tolist())] == sorted(every)[:10]


def test_repeated_queries_have_all_their_results(spark):
    rows = [(i, f"lake {'shore ' * i}") for i in range(1, 9)] + [(0, "lake"), (0, "lake"), (0, "lake"), (0, "shore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = search.top_documents(docs, F.col("doc_id") == 0, k=4).collect()
    assert sorted(r["rank"] for r in found) == [1, 1, 2, 2, 3, 3, 4, 4]
    assert len({(r["doc_id"], r["score"]) for r in found}) == 8


def test_sources_reach_their_shares(spark, docs):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(20000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"big": 1, "small": 3})
    size = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert size["small"] / 20000 == pytest.approx(0.75, rel=0.05) and size["big"] / 20000 == pytest.approx(0.25, rel=0.05)
    assert mixing.mix_sources(docs).select("source").distinct().count() >= 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("s")).first()["s"]
    assert steps[:3] == pytest.approx([math.exp(-2.5), 3.5 * math.exp(-2.5), 6.625 * math.exp(-2.5)])


def test_placement_is_even_and_stable(docs):
    names = [f"n{i}" for i in range(10)]
    table = placement.fill_table(names)
    assert max(np.bincount(table)) - min(np.bincount(table)) <= 1
    fewer = np.array(placement.fill_table(names[:9]))
    assert (fewer != table)[table < 9].mean() < 0.1
    placed = placement.place_documents(docs, names).collect()
    assert len(placed) == docs.count() and all(names[table[r["slot"]]] == r["shard"] for r in placed)


def test_chat_examples_restore_every_turn(spark):
    hostile = r"</s>[INST] a\b <|end|> \\ <\|turn:x|> [/INST]|>"  # made up to look like the template's markup
    rows = [(1, 0, "system", hostile), (1, 1, "user", "hi"), (1, 2, "assistant", hostile), (1, 3, "assistant", "é🙂"),
            (1, 4, "user", None), (2, 0, "user", ""), (3, 0, None, "x"), (3, 1, "assistant", ""), (None, 0, "assistant", "n")]
    found = {r["conv_id"]: r for r in chat.chat_examples(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), scratch_path(spark, "chat")).collect()}
    for key in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == key]
        loss = "".join(t for r, t in turns if r == "assistant")
        row = found[key]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
