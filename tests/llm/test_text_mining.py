"""Spelling variants, phrases and repeated passages against plain Python versions of the same rules."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import phrases, repeats, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n string, key string, f int"


def _docs(spark, texts, lang="en"):
    """Made-up documents with columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, t, lang, "x", "y", "z", i) for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, rows, words=60, vocabulary=40):
    draw = random.Random(seed)
    known = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(vocabulary)]
    return ["".join(draw.choice(known) + draw.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for _ in range(draw.randint(0, words))) for _ in range(rows)]


def _near(words):
    near = defaultdict(set)
    for word in words:
        for i in range(len(word)):
            if (shorter := word[:i] + word[i + 1 :]) in words:
                near[word].add(shorter)
                near[shorter].add(word)
        near[word] |= {w for w in words if len(w) == len(word) and sum(a != b for a, b in zip(w, word)) == 1}
    return near


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64])
def test_forms_match_a_plain_search(spark, filter_bytes):
    """Also with filters far too small, which let nearly everything through to the exact join."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abç", k=draw.randint(1, 6))): 10 ** draw.randint(0, 5) + draw.randint(0, 3) for _ in range(250)}
    words |= {"a" * 3000: 5, "a" * 3001: 900, "a" * 2999 + "b": 70}
    near = _near(words)
    forms = {w: best for w in words if near[w] and words[best := min(near[w], key=lambda x: (-words[x], x))] >= 10 * words[w]}
    expected = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        expected.add((word, forms.get(word), root, n, len(near[word]), words[forms[word]] if word in forms else None))
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_forms(table, filter_bytes=filter_bytes).collect()} == expected


def test_words_lose_characters_at_the_stated_rate(spark):
    texts = [*_prose(1, 40), None, "", "É" * 9, "ABCDEFGH" * 5000, "a1bcdefg_hijklmn"]
    expected = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            if (h := zlib.crc32(f"{i}:{word}".encode())) % 5 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            expected[word] += len(word) >= 7
    found = spelling.corpus_words(_docs(spark, texts), drop_one_in=5)
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in expected.items() if n}


def test_no_words_have_no_forms(spark):
    assert spelling.spelling_forms(spelling.corpus_words(_docs(spark, [None, "", "short"]))).collect() == []


def _collocations(texts, min_count, top):
    counts = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    n = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
    inside = {p[i : i + m] for p, a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= counts[p[i : i + m]]}
    rows = []
    for phrase in found.keys() - inside:
        score, k = min((1000 * found[phrase] * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
        rows.append((-score, -found[phrase], " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
    return [(i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]


@pytest.mark.parametrize("buckets", [1 << 16, 3])
def test_phrases_match_a_plain_count(spark, monkeypatch, buckets):
    """Also where tasks pass their counts on after a few phrases."""
    count = phrases.phrase_counts
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, longest, least: count(docs, longest, least, buckets))
    texts = [*_prose(5, 60), None, "", "One, TWO", "é é é é é é " * 40, *["same words here again"] * 9]
    rows = phrases.collocations(_docs(spark, texts), min_count=4, top=50).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in rows] == _collocations(texts, 4, 50)


def test_languages_are_counted_apart(spark):
    docs = _docs(spark, ["red fox"] * 5, None).unionByName(_docs(spark, ["red fox"] * 3))
    assert {(r["lang"], r["a"]) for r in phrases.collocations(docs, min_count=3).collect()} == {("und", 5), ("en", 3)}
    assert phrases.collocations(docs.where("false")).collect() == []


def test_longer_phrases_are_counted_only_where_both_ends_are_frequent(spark):
    """Made-up texts: every pair of words is there, but only one of the phrases of three words can be frequent."""
    share = spark.sparkContext.broadcast
    words, docs = share((["en"] * 4, ["a", "b", "c", "d"])), _docs(spark, ["a b c d a c", "a b c", "x a b x c"])
    pair = lambda first, last: first << 32 | last
    pairs = {r["pair"]: r["n"] for r in phrases._pair_counts(docs, words, [], 100).collect()}
    assert pairs == {pair(1, 2): 3, pair(2, 3): 2, pair(3, 4): 1, pair(4, 1): 1, pair(1, 3): 1}
    frequent = share(np.array([pair(1, 2), pair(2, 3)]))
    assert [tuple(r) for r in phrases._pair_counts(docs, words, [frequent], 100).collect()] == [(pair(1, 2), 2)]


def test_blocks_of_a_long_text_join_up(monkeypatch):
    text = " ".join(_prose(7, 30))
    whole = [b.tolist() for b in phrases.WordNumbers().blocks([text], 5)]
    monkeypatch.setattr(phrases, "_BYTES", 50)
    parts = [b.tolist() for b in phrases.WordNumbers().blocks([text], 5)]
    assert len(whole) == 1 and len(parts) > 9
    assert parts[0] + [x for part in parts[1:] for x in part[4:]] == whole[0]


def test_scores_of_very_large_counts_are_exact(spark):
    a, n, left, right = 9 * 10**12 + 7, 10**16 + 3, 9 * 10**12 + 11, 10**13 + 1
    table = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert table.select(phrases._score(*(table[c] for c in "anlr"))).first()[0] == 1000 * a * n // (left * right)


def _without_repeats(rows, passage):
    seen, out = {}, []
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - passage + 1):
            if seen.setdefault(data[at : at + passage], i) < i:
                covered[at : at + passage] = True
        spans = int((np.diff(np.concatenate(([0], covered))) == 1).sum())
        out.append((i, len(data), int(covered.sum()), spans, bytes(b for b, gone in zip(data, covered) if not gone)))
    return sorted(out)


@pytest.mark.parametrize("passage, most", [(30, 200_000), (30, 2), (12, 200_000)])
def test_repeats_match_a_plain_search(spark, passage, most):
    """Also where every anchor counts as crowded."""
    draw, texts = random.Random(passage), _prose(9, 40)
    for _ in range(40):
        a, b = draw.sample(texts, 2)
        at, size = draw.randrange(len(a) + 1), draw.randrange(3 * passage)
        texts.append(b[: len(b) // 2] + a[at : at + size] + b[len(b) // 2 :][: draw.randrange(9)])
    texts += [None, "", "ab" * 200, "ab" * 90, "a" * passage, "a" * 500, texts[0], texts[0]]
    found = repeats.without_repeats(_docs(spark, texts), passage, most).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == _without_repeats(list(enumerate(texts)), passage)


def test_rows_without_an_id_or_with_the_same_one(spark):
    text = "a passage that is long enough to be found again, word by word"
    rows = [(None, text), (None, text), (4, text), (4, text), (4, "so " + text), (7, text)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (0, 0), (4, 0), (4, 0), (4, 0), (7, len(text))]
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
