"""Each corpus operator next to a plain version of the same rule, on made-up texts with odd rows."""

import hashlib
import math
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from weatherline.llm import (
    chat, classifier, decontamination, lengths, lines, mixing, ngrams, repeats, rules, simhash,
)


def words(text):
    return (text or "").encode().lower().split()


def test_mix_meets_targets_and_repeats_itself(documents, no_documents, rows):
    first = mixing.mix_sizes(documents).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_sizes(documents).collect()))
    assert len(first) == len(rows)
    sizes, taken = Counter(), Counter()
    for row in first:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    targets = {r.source: r.target for r in first}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3, 1, 2)))
    expected, open_sources, budget = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        level = budget / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if full else weights[s] * level for s in full or open_sources}
        budget -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 3
    assert mixing.mix_sizes(no_documents).count() == 0


def test_mixed_documents_hold_the_words_taken(documents, no_documents):
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == [*documents.columns, "epoch"]
    taken, held = Counter(), Counter()
    for row in mixing.mix_sizes(documents).collect():
        taken[row.source] += row.taken
    for row in mixed.collect():
        held[row.source] += len(words(row.text))
        assert row.n_chars == len(row.text)
    assert held == taken
    assert mixing.mix_documents(no_documents).count() == 0


def test_columns_of_the_same_names_as_results(spark, documents, rows):
    named = documents.withColumnsRenamed({"size": "epoch", "hash": "score", "lang": "measures"})
    good = rules.good_documents(named, spark.createDataFrame([], "doc_id BIGINT, quality INT"))
    assert good.schema == named.schema
    assert 0 < good.count() < len(rows) and {(r.kept, r.measures) for r in good.collect()} <= {("no", "en"), (None, None)}
    mixed = mixing.mix_documents(named)
    assert mixed.columns == [c for c in named.columns if c != "epoch"] + ["epoch"]
    assert {r.epoch for r in mixed.collect()} <= {1, 2}
    scored = ngrams.score_texts(named)
    assert scored.columns.count("score") == 1 and all(r.score <= 0 for r in scored.collect())
    assert simhash.keep_one_of_each(named).schema.names == lines.without_repeated_chunks(named).schema.names == named.columns


def test_chat_reads_back(spark):
    # Invented turns, with the control strings of several templates in them.
    texts = [f"a{c}b{c}{c}" for c in chat.CONTROL_STRINGS] + ["\\", "\\:", "\\n\n", "", "[[INST]INST]", "<<s>s>"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "odd\nrole|")]
    formatted, spans = chat.render(turns)
    assert chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[s["start"]:s["stop"]]) for s in spans] == texts
    for control in chat.CONTROL_STRINGS[2:]:
        assert control not in formatted

    events = [(1, 0, "message", 0, "user", "hi"), (1, 1, "delta", 1, "assistant", "no"), (1, 2, "regenerate", 1, None, None),
              (1, 3, "delta", 1, None, "a"), (1, 3, "delta", 1, None, "a"), (1, 4, "delta", 1, None, "b"),
              (2, 0, "message", 0, "user", "old"), (2, 1, "message", 1, "assistant", "gone"), (2, 2, "edit", 0, None, "new"),
              (None, None, None, None, None, None)]
    log = spark.createDataFrame(events, "conv_id BIGINT, seq BIGINT, kind STRING, message BIGINT, role STRING, text STRING")
    found = {r.conv_id: chat.read_back(r.formatted) for r in chat.format_conversations(log).collect()}
    assert found == {1: [("user", "hi"), ("assistant", "ab")], 2: [("user", "new")], None: [("", "")]}
    assert chat.format_conversations(log.limit(0)).count() == 0


def test_classifier_learns_and_scores_whole_texts(documents, no_documents, rows):
    rng = np.random.default_rng(1)
    good = [" ".join("".join(rng.choice(list("abcdef"), 5)) for _ in range(80)).encode() for _ in range(120)]
    bad = [t.replace(b" ", b"### ") for t in good]
    network = classifier.train([classifier.example(t) for t in good[:80] + bad[:80]], np.repeat([True, False], 80), steps=200)
    held = network.score(good[80:] + bad[80:])
    assert ((held > 0.5) == np.repeat([True, False], 40)).mean() > 0.95
    # Each bad text is good but for a passage in the middle.
    hidden = [good[i] * 9 + b" " + bad[i] + good[i + 1] * 9 for i in range(60)]
    whole = classifier.train([classifier.example(t) for t in [g * 19 for g in good[:40]] + hidden[:40]], np.repeat([True, False], 40), steps=150)
    assert ((whole.score([g * 19 for g in good[40:60]] + hidden[40:]) > 0.5) == np.repeat([True, False], 20)).mean() > 0.9
    late = good[0] * 40 + bad[0] * 60  # the bad part is far from the start
    assert network.score([late])[0] < network.score([good[0] * 100])[0]
    assert np.allclose(network.score(good[:9] + [b""]), [network.score([t])[0] for t in good[:9] + [b""]])
    scores = classifier.score_documents(documents, network).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert classifier.score_documents(no_documents, network).count() == 0


def test_signatures_hold_the_least_hash_of_each_bin():
    hashes = np.unique(np.random.default_rng(4).integers(0, 2**64, 400, np.uint64) >> np.uint64(3))
    classes = decontamination.first_classes(hashes)
    for size_class in (0, 3, 9, 20):
        bins = [int(h) >> (64 - size_class - decontamination.SPARE_BITS) for h in hashes]
        assert (classes <= size_class).tolist() == [i == 0 or b != bins[i - 1] for i, b in enumerate(bins)]
    assert len(decontamination.first_classes(hashes[:0])) == 0


def test_benchmark_items_are_found_wherever_they_are(spark, documents, no_documents, rows):
    texts = {i: t for i, t, *_ in rows if i is not None}
    items = [(i, " ".join((texts[i] or "").split()[:30])) for i in range(20, 40)] + [(90, None), (91, "a b c"), (92, ""), (20, None)]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    long = spark.createDataFrame([(500, " ".join(texts[58].split() * 50 + items[3][1].upper().split()))], "doc_id BIGINT, text STRING")

    def shingles(text):
        found = words(text)
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    docs = documents.select("doc_id", "text").union(long)
    expected = Counter((d, i) for d, t in docs.collect() for i, item in items
                       if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item)))
    assert Counter((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()) == expected
    assert (500, items[3][0]) in expected
    clean = decontamination.without_benchmark(documents, benchmark)
    assert clean.schema == documents.schema and clean.count() == len(rows) - len(
        [1 for d, t, *_ in rows if any(shingles(i) and len(shingles(i) & shingles(t)) >= 0.8 * len(shingles(i)) for _, i in items)])
    assert decontamination.contained_items(no_documents, benchmark).count() == 0
    assert decontamination.contained_items(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "most"), [(40, 20_000), (100, 20_000), (40, 2)])
def test_repeats_are_removed_byte_for_byte(documents, no_documents, rows, length, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_SUFFIXES", most)
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    starts = Counter(t[s:s + length] for _, t in texts for s in range(len(t) - length + 1))
    expected = Counter()
    for i, text in texts:
        end, covered = 0, []
        for s in range(len(text)):
            if s + length <= len(text) and starts[text[s:s + length]] > 1:
                end = s + length
            covered.append(s < end)
        runs = sum(c and not (s and covered[s - 1]) for s, c in enumerate(covered))
        kept = bytes(b for b, c in zip(text, covered) if not c)
        expected[(i, len(text), sum(covered), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))] += 1
    assert Counter(map(tuple, repeats.without_repeats(documents, length).collect())) == expected
    assert repeats.without_repeats(no_documents, length).count() == 0
    groups, covered = {}, {}
    for r in repeats.repeat_groups(documents, length).collect():
        groups.setdefault(r.group, []).append((r.doc_id, r.start))
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    assert all(len(places) > 1 for places in groups.values())
    sizes = {i: len(c) for i, c in covered.items()}
    assert {i: removed for i, _, removed, *_ in expected if removed} == sizes


def plain_fingerprint(text):
    found = words(text)
    shingles = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_form_whole_groups(documents, no_documents, rows):
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    marks = np.array([r.fingerprint for r in found]).view(np.uint64)
    assert Counter(marks.tolist()) == Counter(plain_fingerprint(t) for _, t, *_ in rows)
    label = np.arange(len(found))
    for _ in found:
        label = np.array([label[np.bitwise_count(marks ^ m) <= 4].min() for m in marks])
    for group in set(label):
        members = [r for r, g in zip(found, label) if g == group]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids) if ids else None}
    assert simhash.keep_one_of_each(documents).count() == len(set(label))
    assert simhash.near_duplicates(no_documents).count() == 0 == simhash.keep_one_of_each(no_documents).count()


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [f"{name} " + " ".join(f"{name}{i}" for i in range(60)) for name in ("oak", "elm", "ash", "fir", "yew")]
    found = list(zip([None, None, 7, 7, 8], texts))
    documents = spark.createDataFrame([*found, (None, texts[0]), (9, texts[2])], "doc_id BIGINT, text STRING")
    assert Counter(map(tuple, simhash.keep_one_of_each(documents).collect())) == Counter(found)


def test_gray_index_links_what_is_near():
    rng = np.random.default_rng(2)
    codes = np.unique(np.concatenate([rng.integers(0, 2**64, 300, np.uint64), np.uint64(77) ^ (
        np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 12, 300, np.uint64))]))
    buckets = (codes & np.uint64(1)).astype(np.int64)
    index = simhash.GrayIndex(codes, buckets)
    label = index.links(3)
    side = index.codes & np.uint64(1)
    plain = np.arange(len(codes))
    for _ in range(20):
        plain = np.array([plain[(np.bitwise_count(index.codes ^ c) <= 3) & (side == s)].min() for c, s in zip(index.codes, side)])
    assert (label == plain).all()


def test_line_chunks_keep_their_first_place(documents, no_documents, rows):
    cut = lines.without_repeated_chunks(documents)
    assert cut.columns == documents.columns
    left = {(r.doc_id, r.n_chars): r.text for r in cut.collect()}
    assert len(cut.collect()) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for i in range(60, 72):  # exact copies of the first documents
        if texts[i].count("\n"):
            assert (i, 0) in left
    passage = texts[80].split("\n")
    assert sum("\n".join(passage[-8:-4]) in (r.text or "") for r in cut.collect()) <= 1
    kept = "".join(r.text or "" for r in cut.collect())
    assert {line for _, t, *_ in rows for line in (t or "").split("\n") if line.strip()} <= set(
        line for r in cut.collect() for line in (r.text or "").split("\n")) and kept
    assert lines.without_repeated_chunks(no_documents).count() == 0


def test_short_repeated_passages_leave_different_documents(spark):
    def invented(name, count):
        return [f"{name} line {i}" for i in range(count)]

    passages = [invented(f"passage {n} of {size}", size) for size in range(2, 9) for n in range(10)]
    texts = [invented(f"{side} {i} before", 3) + passage + invented(f"{side} {i} after", 3)
             for side in ("first", "second") for i, passage in enumerate(passages)]
    texts += [["again"] * 3, ["more"] * 5, invented("blank", 2)[:1] + ["", " "] + invented("blank", 2)[1:]]
    documents = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    left = {r.doc_id: r.text.rstrip("\n").split("\n") for r in lines.without_repeated_chunks(documents).collect()}
    for i, text in enumerate(texts):
        again = len(passages) <= i < 2 * len(passages)
        assert left[i] == (text[:3] + text[-3:] if again else text[:2] if text[0] == "more" else text)


def test_token_totals_at_every_limit(documents, no_documents, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    sizes = [len(lengths.encoding(ranks).encode_ordinary(t or "")) for _, t, *_ in rows]
    limits = lengths.context_limits(lengths.length_histogram(documents, ranks)).cache()
    for row in limits.collect():
        assert row.kept_tokens == sum(min(s, row.n_tokens) for s in sizes)
        assert row.tokens == sum(s for s in sizes if s <= row.n_tokens)
        assert row.longer_documents == sum(s > row.n_tokens for s in sizes)
    for limit in (0, 3, 77, 10**6):
        assert lengths.kept_at(limits, limit).first().kept_tokens == sum(min(s, limit) for s in sizes)
    assert lengths.context_limits(lengths.length_histogram(no_documents, ranks)).count() == 0


def test_rules_measure_and_decide(spark, documents, no_documents, rows):
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id BIGINT, quality INT")
    marked = documents.selectExpr("doc_id", "IF(doc_id % 2 = 1, replace(text, ' ', '## '), text) AS text", "size")
    judged = rules.judge_documents(marked, labels)
    assert judged.columns == ["doc_id", "text", "size", "measures", "kept"]
    for row in judged.collect():
        found, text = words(row.text), row.text or ""
        plain = text.encode().split()
        runs = Counter(zip(plain, plain[1:], plain[2:]))
        again = {i + k for i, run in enumerate(zip(plain, plain[1:], plain[2:])) if runs[run] > 1 for k in range(3)}
        filled = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        m = row.measures
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines) == (len(found), len(again), len(filled) - len(set(filled)))
        assert m.word_chars == sum(len(w.decode()) for w in plain) and m.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        failed = len(found) < 50 or 100 * len(again) > 50 * len(found)
        if row.doc_id is not None and row.doc_id < 60:
            assert row.kept == (not failed and row.doc_id % 2 == 0)
    assert rules.judge_documents(no_documents, labels).count() == 0
    assert rules.judge_documents(documents, labels.limit(0)).where("kept").count() > 0


def test_ngram_scores_beat_words_alone(documents, no_documents, rows):
    counts = Counter(w for _, t, *_ in rows for w in [*words(t), b"\n"])
    mass = sum(counts.values()) + len(counts) + 1
    scored = ngrams.score_texts(documents.select("doc_id", "text", "hash")).collect()
    assert len(scored) == len(rows)
    expected = Counter((i, len(words(t)) + 1, round(sum(math.log10((counts[w] + 1) / mass) for w in [*words(t), b"\n"]), 6)) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in scored) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(counts.values()) for r in scored)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert ngrams.score_texts(no_documents).count() == 0
    nothing = ngrams.score_texts(documents, False).collect()
    assert len(nothing) == len(rows) and all((r.n_known, r.train_tokens, r.score) == (0, 0, r.base_score) for r in nothing)


def test_chances_after_any_words_sum_to_one():
    rng = np.random.default_rng(6)
    before, context, word = (rng.zipf(1.4, 20_000).astype(np.uint32) % 60 for _ in range(3))
    counts = np.bincount(word, minlength=60)
    mass = counts.sum() + len(counts) + 1
    alone = (counts + 1) / mass
    trie = ngrams.shard_trie(before, context, word, alone, mass)
    for a, b in ((0, 1), (1, 1), (3, 40), (59, 59), (ngrams.NOTHING, 2)):
        every = np.arange(60, dtype=np.uint32)
        chance, known = ngrams.token_chances(trie, np.full(60, a, np.uint32), np.full(60, b, np.uint32), every)
        assert 0.98 < (10 ** chance * np.where(known, 1, alone)).sum() <= 1.0001


@pytest.mark.parametrize(("one_in", "shard"), [(ngrams.ONE_IN, ngrams.SHARD_TOKENS), (2_000, 20_000), (2_000, 1_500)])
def test_ngrams_seen_twice_count_in_a_corpus_of_any_size(spark, one_in, shard, monkeypatch):
    monkeypatch.setattr(ngrams, "ONE_IN", one_in)
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", shard)
    rng = np.random.default_rng(3)
    texts = [[f"w{int(w)}" for w in rng.zipf(1.3, 300) % 5000] for _ in range(400)]
    texts += [t[50:90] for t in texts[:100]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    tokens = [(*t, "\n") for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 5]
    counts = [Counter(t[i:i + n] for t in learned for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total = sum(counts[0].values())
    mass = total + len(counts[0]) + 1
    chance, taken, given = {}, Counter(), Counter()
    for level in (1, 2):
        for gram, count in counts[level].items():
            if count >= 2:
                chance[gram] = (count - 0.5) / counts[level - 1][gram[:-1]]
                taken[gram[:-1]] += chance[gram]
                word = counts[0][gram[-1:]]
                given[gram[:-1]] += chance[gram[1:]] if level > 1 else ((word if word * one_in >= total else count) + 1) / mass

    def plain(gram):
        if len(gram) == 1:
            return (counts[0][gram] + 1) / mass
        return chance.get(gram) or min(1, (1 - taken[gram[:-1]]) / (1 - given[gram[:-1]])) * plain(gram[1:])

    found = ngrams.score_texts(documents, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(texts)
    for row in found:
        text = tokens[row.doc_id]
        expected = sum(math.log10(plain(text[max(0, i - 2):i + 1])) for i in range(len(text)))
        assert abs(row.score - expected) < 0.001 * len(text)
        assert row.n_known == sum((w,) in counts[0] for w in text)


def test_tokens_after_a_common_word_are_dealt_over_shards(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"the w{int(w)}" for w in rng.integers(0, 3000, 500)) for _ in range(100)]
    rows = spark.createDataFrame([(i, True, t) for i, t in enumerate(texts)], "key BIGINT, trains BOOLEAN, text STRING")
    hashes, counts = np.unique(ngrams.token_hashes([t.encode() for t in texts])[0], return_counts=True)
    sent = spark.sparkContext.broadcast(ngrams.Trie([ngrams.EliasFano.build(hashes)], [counts]).pack())
    dealt = (rows.mapInArrow(ngrams._to_shards(sent, 1e5, 50, 2_000), ngrams._SENT_TYPES).where("keys is null")
             .groupBy("shard").agg((F.sum(F.length("tokens")) / 16).alias("n")))
    assert dealt.agg(F.sum("n"), F.max("n") < 10_000).first() == (99_900 + 100, True)


def test_texts_go_to_many_shards_in_few_batches(monkeypatch):
    monkeypatch.setattr(ngrams, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [" ".join(f"w{i * j % 997}" for j in range(300)) for i in range(50)]
    hashes, counts = np.unique(ngrams.token_hashes([t.encode() for t in texts])[0], return_counts=True)
    sent = SimpleNamespace(value=ngrams.Trie([ngrams.EliasFano.build(hashes)], [counts]).pack())
    rows = pa.RecordBatch.from_pydict({"key": list(range(50)), "trains": [True] * 50, "text": texts})
    batches = list(ngrams._to_shards(sent, 1e5, 400, 10**6)(iter([rows])))
    assert len(batches) <= 16
    assert len({s for b in batches for s in b.column("shard").to_pylist()}) > 300
    assert sum(len(t) for b in batches for t, k in zip(b.column("tokens").to_pylist(), b.column("keys").to_pylist()) if k is None) == 16 * 50 * 300


def test_tokens_are_as_different_as_their_words():
    texts = [b"", b" ", b"A b\0 a\0 b a", b"x" * 40 + b" " + b"X" * 40 + b" y" * 3, b"\t\n\x0b\x0c\r a\x1c ", "é É 中文".encode(),
             b"abcdefgh abcdefghi ABCDEFGH abcdefghijklmnopq " * 2, b"\0 \0\0", b"z" * 32 + b" " + b"z" * 33]
    tokens = [w for t in texts for w in [*t.lower().split(), b"\n"]]
    hashes, offsets = ngrams.token_hashes(texts)
    assert np.diff(offsets).tolist() == [len(t.split()) + 1 for t in texts]
    assert len(hashes) == len(tokens)
    assert len(set(zip(tokens, hashes.tolist()))) == len(set(tokens)) == len(set(hashes.tolist()))


def test_elias_fano_finds_members_only():
    rng = np.random.default_rng(3)
    for top in (50, 10**4, 2**40, 2**63):
        values = np.unique(rng.integers(0, top, 500, np.uint64))
        sequence = ngrams.EliasFano.build(values)
        assert (sequence.find(values) == np.arange(len(values))).all()
        others = np.setdiff1d(np.concatenate([values + np.uint64(1), values // np.uint64(2)]), values)
        assert (sequence.find(others) == -1).all()
    assert (ngrams.EliasFano.build(values[:0]).find(values) == -1).all()
