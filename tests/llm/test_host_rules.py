"""Document measures and host verdicts against plain counts; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stay_analytics.llm.host_rules import host_of, host_rates, judge_by_host

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_measures_equal_plain_counts(spark):
    rng = np.random.default_rng(4)
    joints = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x0c"]
    texts = [None, "", " \n ", "one", "a b", "a a a", "a a a a", "a b c a b c", "a b c x a b c", "  　", "é #* 漢字 \U0001f600 a$b"]
    for _ in range(150):
        words = rng.choice(["a", "b", "cc", "#", "d|e", "é", "\U0001f600"], rng.integers(1, 60))
        texts.append("".join(w + joints[rng.integers(len(joints))] for w in words))
    texts.append("the same line of words\n" * 20000 + "x" * 100000)
    df = spark.createDataFrame([(i, t, "h", "y") for i, t in enumerate(texts)], "doc_id int, text string, source string, n_words string")
    got = {r.doc_id: r for r in judge_by_host(df).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_lines) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_hosts_in_urls(spark):
    rows = ["src0", "https://www.Example.org:80/a?b", "http://user@news.example.org/x", " Example.org/x ", "//cdn.example.org", "", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(rows)], "i int, s string")
    got = [r.h for r in df.orderBy("i").select(host_of(F.col("s")).alias("h")).collect()]
    assert got == ["src0", "example.org", "news.example.org", "example.org", "cdn.example.org", None, None]


def test_rates_of_small_hosts_are_drawn_to_the_mean(spark):
    hosts = [("big-good", 1000, 20), ("big-bad", 1000, 400), ("tiny", 1, 1), ("good", 200, 10), ("fair", 300, 60)]
    apart = [("bad", 500, 499), ("good", 500, 1), ("tiny", 1, 1)]
    df = spark.createDataFrame([(h, "r", n, f) for h, n, f in hosts] + [(h, "never", n, 0) for h, n, _ in hosts] + [(h, "apart", n, f) for h, n, f in apart], "host string, rule string, n long, failed long")
    n, f = (np.array([row[k] for row in hosts], float) for k in (1, 2))
    mean = f.sum() / n.sum()
    alike = (n * (f / n - mean) ** 2).sum() - mean * (1 - mean) * (len(n) - 1)
    alike /= mean * (1 - mean) * (n.sum() - (n**2).sum() / n.sum() - (len(n) - 1))
    weight = 1 / alike - 1
    got = {(r.host, r.rule): r.rate for r in host_rates(df).collect()}
    for host, size, failed in hosts:
        assert got[host, "r"] == pytest.approx((failed + mean * weight) / (size + weight))
        assert got[host, "never"] == 0
    assert mean < got["tiny", "r"] < 0.5
    assert got["tiny", "apart"] == pytest.approx((1 + 2 * 501 / 1001) / 3)


def test_documents_of_a_bad_host_go(spark):
    words = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"#{i} $" for i in range(60))
    rows = [(i, junk if i % 10 else words, "bad.example") for i in range(50)]
    rows += [(100 + i, words if i % 10 else junk, "good.example") for i in range(50)]
    rows += [(200, junk, None), (201, "short", "good.example"), (202, "short", None), (203, junk, "new.example")] + [(204, words, "")] * 2
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = judge_by_host(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} - {203} == set(range(50)) | {201, 202}
    assert {r.host for r in got if r.host_rejected} >= {"bad.example"}
    assert judge_by_host(df.limit(0)).count() == 0
