"""Quality figures against plain Python, and limits that follow each source, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetscope.llm import quality

DOCS = "id long, text string, lang string, source string, documents int, low string, kept string"


def expected(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by plain loops."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, covered = Counter(zip(words, words[1:], words[2:], strict=False)), set()
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(letter in quality.SYMBOLS for letter in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(8)
    vocabulary = ["at", "béta", "|", "#x", "gamma", "delta\U0001f600", " ", "of", "it"]
    texts = [None, "", " \t\r\n", "a b c", "a b c a b c", "a a a a a", "a\n\na\r\na", "one\x0btwo\x0cthree", "z " * 3000]
    texts += ["".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    rows = [(k, text, rng.choice(["en", None]), rng.choice(["a", None]), 1, "x", "y") for k, text in enumerate(texts)]
    # Made-up sources: one writes many symbols throughout, the other hardly any, apart from one document.
    plain = [f"w{k}x" for k in range(400)]
    for k in range(500):
        words = rng.sample(plain, 80)
        rows.append((1000 + k, " ".join(words + ["#"] * (60 if k % 2 or k == 0 else 0)), "de", "code" if k % 2 else "prose", 1, "x", "y"))
    found = quality.judge(spark.createDataFrame(rows, DOCS).repartition(3), "id", "text", "lang", "source").collect()
    assert len(found) == len(rows)
    return texts, {row.id: row for row in found}


def test_figures_match_plain_loops(judged):
    texts, found = judged
    for k, text in enumerate(texts):
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected(text), text
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_limits_follow_the_source(judged):
    _, found = judged
    assert [k for k in range(1000, 1500) if not found[k].kept] == [1000]
    assert found[1000].outlying == ["word_length", "symbol_share", "repeated_words"]


def test_sketch_quantiles_are_within_their_accuracy(spark):
    rows = spark.range(1, 10_001).selectExpr("'en' as lang", "'a' as source", "id as word_chars", "1 as n_words", "0 as n_symbols", "1 as n_lines", "0 as n_dup_lines", "0 as n_repeat_words")
    span = quality.limits(quality.sketch(rows), ["lang"]).first().word_length
    width = 5000 * quality.REACH
    assert abs(span.low - (2500 - width)) < 0.02 * width and abs(span.high - (7500 + width)) < 0.02 * width


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], DOCS), "id", "text", "lang", "source").count() == 0
