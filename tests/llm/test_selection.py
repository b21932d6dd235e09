"""Source divergence, importance resampling and quality rules against plain models, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auctionlake.llm import divergence, resampling, rules

SCHEMA = "doc_id bigint, text string, lang string, source string, rank string, row int, words string, block int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages, with copies, nulls, odd characters and one very long text."""
    rng = random.Random(11)
    stems = ["ka", "Lo", "mi", "né", "RU", "ß", "x1", "日本", "tor", "Zed"]
    out = []
    for i in range(150):
        n = rng.choice([0, 1, 3, 8, 25, 60, 120])
        text = "".join(rng.choice(stems) * rng.choice([1, 1, 1, 2]) + rng.choice([" ", " ", " ", ", ", "\n", "  ", " # ", "\t"])
                       for _ in range(n))
        out.append((i, text, rng.choice(["en", "en", "id", None]), rng.choice(["a", "b", "c", "é", "", None])))
    out += [(150, None, "en", "a"), (151, "", "xx", "only"), (152, "ka lo mi " * 20_000, "en", "a"), (153, "w" * 5000, "id", "b"),
            (154, out[20][1], "id", "a"), (155, out[20][1], "id", "a"), (156, "one\none\n \none two\none two three", "en", "b")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- divergence

def divergence_model(rows, k, least_docs):
    group, lang, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, language, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        group[language or "", source or ""].update(terms)
        lang[language or ""].update(terms)
        documents[language or ""].update(set(terms))
    out = set()
    for (language, source), counts in group.items():
        kept = [t for t, n in documents[language].items() if n >= least_docs]

        def shares(of):
            total = sum(of[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (of[t] + 1) // total for t in kept}

        p, q = shares(counts), shares(lang[language])
        pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other.encode())
                 for (l, other), c in group.items() if l == language and other != source for o in [shares(c)]]
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, k)):
            out |= {(language, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("k", [2, 200])
def test_divergence_equals_the_plain_computation(docs, rows, k):
    found = divergence.source_divergence(docs, k).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == divergence_model(rows, k, 3)


def test_divergence_of_nothing_and_of_languages_without_kept_terms(empty, docs, rows):
    assert divergence.source_divergence(empty).count() == 0
    none_kept = divergence.source_divergence(docs, least_docs=10_000)
    assert {tuple(r) for r in none_kept.collect()} == divergence_model(rows, 200, 10_000)


def test_skyband_keeps_what_few_others_dominate():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 40, 1500), rng.integers(0, 40, 1500)
    for k in (1, 7):
        over = np.array([((high[:i] >= high[i]) & (low[:i] <= low[i])).sum() for i in range(1500)])
        assert (divergence.skyband(high, low, k) == (over < k)).all()


def test_probabilities_of_huge_counts_are_exact(spark):
    n, size = 9 * 10 ** 17, 10 ** 18 + 7
    row = spark.range(1).select(F.lit(n).alias("n"), F.lit(size).alias("size")).select(divergence._probability("n", "size"))
    assert row.first()[0] == 1 + 10 ** 9 * (n + 1) // size


# ---------------------------------------------------------------- resampling

def test_checksums_equal_those_of_zlib():
    rng = random.Random(2)
    features = [b"", b"", b"a", "日本 é".encode(), b"x" * 5000, *(rng.randbytes(rng.randint(0, 40)) for _ in range(500))]
    assert resampling.checksums(pa.array(features)).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.checksums(pa.array(features).slice(3)).tolist() == [zlib.crc32(f) for f in features[3:]]


def draw_model(rows, target, percent=25, least=20):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(buckets(row[1])[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    out = {}
    for doc_id, text, *_ in rows:
        n, found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))]
    fit = sorted((-score, doc_id) for doc_id, (n, _, _, score) in out.items() if n >= least)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(fit[:percent * len(fit) // 100], 1)}
    return {(doc_id, *values, ranks.get(doc_id)) for doc_id, values in out.items()}


def test_draw_equals_the_plain_computation(spark, docs, rows):
    target = ["mi né tor tor", "Zed ZED zed, ka", None, "", "日本 tor"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance_draw(docs, items)
    assert {tuple(r) for r in found.collect()} == draw_model(rows, target)
    kept = resampling.drawn_documents(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found.collect() if r["rank"]}


def test_draw_with_empty_tables_and_rows_without_an_id(spark, docs, empty):
    nothing = empty.select("text")
    assert resampling.importance_draw(empty, nothing).count() == 0
    assert resampling.importance_draw(docs, nothing).count() == docs.count()
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 75, F.col("doc_id") % 5))
    found = resampling.importance_draw(odd, nothing).collect()
    assert len(found) == docs.count()
    assert all(r["rank"] is None for r in found if r.doc_id is None)
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1))


# ---------------------------------------------------------------- quality rules

def measures_model(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures_equal_the_plain_computation(docs, rows):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = rules.judged(docs, measures=names).select("row.doc_id", *names).collect()
    assert {tuple(r) for r in found} == {(r[0], *measures_model(r[1])) for r in rows}


def test_the_order_of_the_rules_changes_no_verdict(docs):
    def rejected(**options):
        return {r.doc_id: r.failed_rule for r in rules.judged(docs, **options).select("row.doc_id", "failed_rule").collect()}

    forward, backward = rejected(order=list(rules.RULES)), rejected(order=list(rules.RULES)[::-1])
    alone = {name: rejected(rules={name: rule}, order=[name]) for name, rule in rules.RULES.items()}
    for doc_id, first in rejected().items():
        failed = [name for name in rules.RULES if alone[name][doc_id]]
        assert forward[doc_id] == (failed[0] if failed else None)
        assert backward[doc_id] == (failed[-1] if failed else None)
        assert first in failed if failed else first is None


def test_rules_that_reject_much_for_little_come_first(docs):
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("words", F.expr(rules.WORDS))
    order = rules.cheapest_first(sample, {"never": "n_words < 0", "costly": "n_repeat_words >= 0", "cheap": "n_words >= 0"})
    assert order[0] == "cheap"


def test_kept_documents_keep_their_columns(docs, empty):
    kept = rules.kept_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert rules.kept_documents(empty).count() == 0
