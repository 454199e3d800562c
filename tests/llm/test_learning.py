"""The learning steps against plain versions, and digests of formatted conversations."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import chat, toxicity, url_filter


def test_toxicity_weights_match_a_plain_update():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 12, 5)).astype(np.uint32) for _ in range(120)]
    labels = np.array([int(3 in r) for r in rows])
    rate, smoothing, l1, l2 = toxicity.RATE, toxicity.SMOOTHING, toxicity.L1, toxicity.L2
    z, n = defaultdict(float), defaultdict(float)

    def weight(name) -> float:
        limit = 0.0 if name == "constant" else l1
        if abs(z[name]) <= limit:
            return 0.0
        return -(z[name] - math.copysign(limit, z[name])) / ((smoothing + math.sqrt(n[name])) / rate + l2)

    for _ in range(toxicity.PASSES):
        for row, label in zip(rows, labels):
            names = [*map(int, row), "constant"]
            weights = {name: weight(name) for name in names}
            slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for name in names:
                step = (math.sqrt(n[name] + slope**2) - math.sqrt(n[name])) / rate
                z[name] += slope - step * weights[name]
                n[name] += slope**2
    model = toxicity.learn(rows, labels)
    assert dict(zip(map(int, model.features), model.weights)) == {
        name: pytest.approx(weight(name)) for name in range(12) if weight(name)
    }
    assert model.constant == pytest.approx(weight("constant")) and 3 in model.features


def test_url_weights_match_a_plain_update(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "STEPS", 3)
    # Made up: hosts to block and to allow, one given twice, one without a label.
    urls = [(f"ads{i}.example", "/x", True) for i in range(6)] + [(f"news{i}.example", "/long/path", False) for i in range(9)]
    table = spark.createDataFrame([*urls, urls[0], ("other.example", "", None)], "host string, path string, blocked boolean")
    runs = {r.host: r.runs for r in table.select("host", url_filter.character_runs(F.col("host"), F.col("path")).alias("runs")).collect()}
    constant = url_filter.BUCKETS
    weights, squares = np.zeros(constant + 1), np.full(constant + 1, 1e-8)
    for _ in range(3):
        slopes = defaultdict(list)
        for host, _, blocked in urls:
            scale = math.sqrt(len(runs[host]))
            odds = weights[runs[host]].sum() / scale + weights[constant]
            miss = 1 / (1 + math.exp(-odds)) - blocked
            slopes[constant].append(miss)
            for bucket in runs[host]:
                slopes[bucket].append(miss / scale)
        for bucket, found in slopes.items():
            slope = np.mean(found) + url_filter.DECAY * weights[bucket]
            squares[bucket] += slope**2
            weights[bucket] -= url_filter.RATE * slope / math.sqrt(squares[bucket])
    learned = url_filter.train(table)
    assert learned == pytest.approx(list(weights))
    pages = spark.createDataFrame([(1, "http://ads77.example/x"), (2, "http://news77.example/long/path")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (), learned).collect()} == {1: "block", 2: "allow"}


def test_digests_of_conversations(spark):
    # Made up: chat turns in mixed order, with the template's marks and characters beyond ASCII in their texts.
    turns = [
        (1, 1, "assistant", "yes </turn> <|end|>"), (1, 0, "user", "\\<|assistant|>\n?"), (1, 3, "assistant", "é🚓"), (1, 2, "user", None),
        (2, 0, "system", ""), (2, 1, "user", "### Assistant:"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat.summarize_formatted(chat.format_conversations(table)).collect():
        own = [(role, text or "") for conv, _, role, text in sorted(turns, key=lambda t: t[:2]) if conv == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        assert r.formatted_chars > sum(len(text) for _, text in own)
