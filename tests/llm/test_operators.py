"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import bpe, chat, common, decontamination, jaccard, jobs, passages, quality_classifier, quality_rules, shards, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: random words, copies, near copies, shared passages, blank and very long texts."""
    rng = random.Random(5)
    words = [w + e for w in ("la", "Mo", "ti", "éa", "ru", "Σa", "#x", "w1") for e in ("", "n", "s,", "ra.", "ß", "-")]
    make = lambda n: rng.choices(words, k=n)
    shared = make(60)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "x" * 30_000, 6: " ".join(make(20_000))}
    for i in range(10, 90):
        base = make(rng.randrange(1, 120))
        out[i] = " ".join(base)
        if i % 3 == 0:
            near = base.copy()
            near[rng.randrange(len(near))] = "changed"
            out[i + 100] = "\n".join(near)
        if i % 5 == 0:
            out[i + 200] = " ".join(base + shared + make(10))
        if i % 7 == 0:
            out[i + 300] = out[i]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, some named like results."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", "y") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(folded(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark, data_dir):
    # Made up: a text of 100 words and its copy with 20 more, which share 96 of 116 five-word n-grams.
    words = [f"word{i}" for i in range(120)]
    rows = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rows, data_dir).collect()] == [1]


def test_large_groups_in_parts_give_the_same_components(spark, docs, monkeypatch):
    whole = sorted(jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 50)
    assert sorted(jaccard.near_duplicates(docs).collect()) == whole


def test_repeated_passages_match_a_scan(spark, docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        kept = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                kept[k : k + 20] = [False] * 20
            seen.add(window)
        want[i] = (" ".join(w for w, k in zip(words, kept) if k), len(words), kept.count(False))
    got = passages.drop_repeated_passages(docs, layout=False)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got.collect()} == want
    whole = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs).where("n_removed = 0").collect()}
    assert whole == {i: texts[i] if WORD.search(texts[i] or "") else "" for i in whole}


def test_leaks_match_a_scan(spark, docs, texts):
    items = {1: " ".join(WORD.findall(texts[6])[50:75]), 2: "one", 3: None, 4: "changed la", 5: ""}
    # Items of every length up to a window, each found in some text.
    items |= {10 + n: " ".join(WORD.findall(texts[6])[100 * n : 101 * n]) for n in range(1, 12)}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.items():
        words = word.findall(folded(text))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    want = {}
    for i, text in texts.items():
        words, hit, found = word.findall(folded(text)), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= own
        want[i] = (len(words), len(hit), sorted(map(str, found)))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(docs, table).collect()}
    assert got == want
    assert decontamination.find_leaks(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_token_ids_match_the_tokenizers_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    vocabulary, known = bpe.load_vocabulary(path), Tokenizer.from_file(path)
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for r in ids.withColumn("text", bpe.decode(F.col("ids"), vocabulary)).collect():
        want = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(want)}I", r.ids)) == want
        assert r.text == known.decode(want, skip_special_tokens=False)


def test_shards_are_gapless_and_even(spark):
    # Made up: a third of the rows share a text.
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 9).cast("int"))).alias("text"))
    size = shards.text_size(F.col("text"))
    got = shards.shard_by_bytes(rows.union(rows.limit(2)), 7).groupBy("shard").agg(F.sum(size), F.count("*"), F.max("slot"), F.count_distinct("slot")).collect()
    sizes = [r[1] for r in got]
    assert len(got) == 7 and max(sizes) - min(sizes) <= 60
    assert all(r[2] == r[3] + 1 == r[4] for r in got)
    assert shards.shard_by_bytes(rows.limit(0), 7).count() == 0


def test_shards_of_several_pieces_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(shards, "PIECE_BYTES", 500)
    monkeypatch.setattr(shards, "MAX_COUNTS", 64)
    # Made up: a third of the rows share a text.
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 9).cast("int")))
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"), F.crc32(F.coalesce(text, F.lit(""))).alias("crc"))
    found = shards.shard_by_bytes(rows, 5).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += len(r["text"]) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 60
    assert all(r["crc"] == zlib.crc32(r["text"].encode()) for r in found)


def test_common_passages_and_ngrams_change_no_result(spark, docs, monkeypatch):
    results = lambda: (
        sorted(jaccard.near_duplicates(docs).collect()),
        sorted(tuple(r) for r in passages.drop_repeated_passages(docs).select("doc_id", "text", "n_removed").collect()),
    )
    expected = results()
    monkeypatch.setattr(common, "LEAST", 2)
    assert len(common.common_hashes(docs, passages._windows(20))) > 40
    assert results() == expected


def test_formatted_conversations_read_back(spark):
    # Made up: chat turns that spell out the template's marks.
    turns = [(1, 0, "user", "<|end|>\n\\ |>"), (1, 1, "assistant", "\\<|user|>\n"), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 5, None, "é")]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = out.select("conv_id", "in_order", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("segments")).alias("learned")).collect()
    got = {r.conv_id: (r.in_order, [tuple(t) for t in r.turns], r.learned) for r in rows}
    assert got == {
        1: (True, [("user", "<|end|>\n\\ |>"), ("assistant", "\\<|user|>\n")], ["\\<|user|>\n"]),
        2: (False, [("assistant", "")] * 2, ["", ""]),
        3: (False, [("", "é")], []),
    }


def test_url_rules(spark):
    urls = ["http://a.NET/x", "http://b.example.net/en/1?q", "net/x", None, "x://example.net", "https://www.example.com/de/#a", "s://fakenet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, jobs.URL_RULES, [0.0] * (url_filter.BUCKETS + 1)).collect()}
    assert got == {
        0: ("a.net", "/x", "net/"), 1: ("b.example.net", "/en/1", "example.net/en/"), 2: ("", "", None), 3: ("", "", None),
        4: ("example.net", "", None), 5: ("www.example.com", "/de/", "example.com/de/"), 6: ("fakenet", "/", None),
    }


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = jobs.score_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97
    good = jobs.score_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    screened = jobs.screen_documents(spark, folder).join(labels, "doc_id").where("not base_failed and quality = 1")
    assert screened.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99


def test_thresholds_of_unusual_documents_cover_all_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    screened = quality_rules.screen_documents(docs, quality_rules.fit(docs, labels, rows=200))
    good = screened.join(labels.where("quality = 1"), "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 5 <> 0")
    unusual = good.agg(F.avg((F.col("margin") < 0).cast("int"))).first()[0]
    # One threshold for each statistic and one for all of them.
    assert unusual <= (quality_rules.SHARES + 1) * quality_rules.GOOD_REJECTED


def test_quality_is_learned_from_the_whole_corpus(spark):
    # Made up: half of the documents are junk, and only good ones have labels.
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choices(["the", "river", "runs", "along", "old", "stone", "walls", "quietly"], k=rng.randrange(60, 200)))
    junk = lambda: " ".join(rng.choices(["#$%", "9921", "<|>", "AAAA", "x*&", "=="], k=rng.randrange(60, 200)))
    docs = spark.createDataFrame([(i, junk() if i % 2 else prose()) for i in range(1000)], "doc_id long, text string")
    labels = spark.range(0, 1000, 4).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    scored = quality_classifier.score_quality(docs, quality_classifier.train(docs, labels))
    assert scored.where("held_out and predicted = doc_id % 2").count() == 0


def test_classifiers_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, none)).collect()} == {0.5}
    assert {r.score for r in quality_classifier.score_quality(docs, quality_classifier.train(docs, none)).collect()} == {0.5}
    screened = quality_rules.screen_documents(docs, quality_rules.fit(docs, none))
    assert screened.where("kept = base_failed").count() == 0


def test_every_stage_takes_an_empty_table(spark, data_dir, docs):
    folder = f"{data_dir}/sf0.001"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_judge_every_row_and_keep_extra_columns(spark, data_dir, texts):
    # Made up: rows without an id, rows given twice, and columns named like what the operators add.
    good = [t for t in texts.values() if t and 60 < len(t.split()) < 200]
    leak = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").where("length(text) > 100").first()["text"]
    rows = [(1, good[0], 5), (1, good[0], 5), (None, good[0], 6), (None, good[1], 7), (None, "few words", 8), (None, leak, 9), (2, None, 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words long").selectExpr("*", "n_words as n_removed", "cast(1 as long) as n_chars", "'x' as row")
    stages, folder = dict(corpus_pipeline.STAGES), f"{data_dir}/sf0.001"
    left = lambda name: sorted(r["n_removed"] for r in stages[name](spark, table, folder).collect())
    assert 8 not in left("quality rules") and 10 not in left("quality rules")
    once = left("near duplicates")
    assert once[1:] == [7, 8, 9, 10] and once[0] in (5, 6)
    assert left("benchmark leaks") == [5, 5, 6, 7, 8, 10]
    cut = stages["repeated passages"](spark, table, folder)
    assert cut.columns == table.columns
    assert sorted(r["n_words"] for r in cut.collect()) in ([5, 5, 7, 8, 9, 10], [6, 7, 8, 9, 10])


def test_forest_finds_what_is_unusual_only_in_combination():
    # Made up: two statistics that go together, but for the bad rows.
    rng = np.random.default_rng(6)
    x = rng.random(2000)
    good = np.stack([x, x + rng.normal(0, 0.02, 2000)], axis=1)
    bad = np.stack([rng.uniform(0, 0.2, 200), rng.uniform(0.8, 1, 200)], axis=1)
    forest = quality_rules.grow(np.vstack([good, bad[:5]]))
    lengths = [(group, length, 1 - kind, kind) for kind, rows in enumerate((good, bad)) for row in forest.path_lengths(rows) for group, length in enumerate(row)]
    counts = pd.DataFrame(lengths, columns=["statistic", "length", "good", "bad"]).groupby(["statistic", "length"], as_index=False).sum()
    forest = quality_rules.calibrate(forest, counts, rejected=0.02)
    unusual = forest.path_lengths(bad) < forest.thresholds
    assert unusual[:, 2].mean() > 0.8 and unusual[:, :2].mean() < 0.1
    assert (forest.margin(good) < 0).mean() < 0.05


def test_rule_counts_match_a_plain_count(spark, docs, texts):
    odd = {1000: "a b c a b c d", 1001: "x\nx\n \n \ny x\nx", 1002: "#*$ %&| <> é é é é", 1003: "a b\na b\na b"}
    every = {**texts, **odd}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules.screen_documents(table, quality_rules.fit(table, none)).collect():
        text = every[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 2000 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert inside is None or r["n_repeat_words"] == len(inside)
