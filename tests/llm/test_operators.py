"""The corpus operators on small made-up tables, against plain models of what they do."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auctionlake.llm import (decontamination, licenses, line_runs, mixing, near_duplicates, quality, search,
                             sharding, tokens, warc)
from auctionlake.llm.components import _large_star, connected_components
from auctionlake.session import new_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size int"


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") * rng.randint(1, 4) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, edited copies, exact copies and odd values."""
    rng = random.Random(3)
    out = []
    for _ in range(25):
        base = words(rng, rng.randint(30, 200))
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    return out + [out[0], out[0], None, None, "", " \n\t ", "Two words", "two  WORDS", "é" * 50, "a " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, texts, empty):
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_node_with_many_neighbours_is_linked_once(spark):
    # Node 100 has smaller neighbours only, all of which node 0 links as well.
    links = [(0, n) for n in range(1, 60)] + [(n, 100) for n in range(1, 60)]
    found = sorted(map(tuple, _large_star(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == sorted(set(found)) and found.count((0, 100)) == 1
    whole = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, whole)) == [(n, 0) for n in [*range(60), 100]]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(found) == [(i, 0) for i in range(61)] + [(100, 100), (101, 100)]


def test_tokens_come_back_as_the_tokenizer_gives_them(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = tokens.token_summary(docs, path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokens.token_summary(empty, path).count() == 0


def test_words_and_punctuation_learned_apart_give_the_ids_of_whole_texts():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(5)
    texts = ["so,\u0301 d'été; we'll 1st st1 a_b", "x\x01, y", "an <|endoftext|> b<|endoftext|>,", "д,日本. ǅ, a×b", " ", ""]
    texts += ["".join(rng.choices("ab é,.'\n$1×д\u0301sT日", k=rng.randrange(40))) for _ in range(3000)]
    encoder = tokens.WordEncoder(path)
    expected = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == expected


def test_forgetting_words_loses_no_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_KNOWN_WORDS", 3)
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["one two three four five, six", "one two seven", "one two eight nine ten eleven", "one two"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        control, data = tokens.pack(ranks[:n])
        assert tokens.unpack(control, data, n).tolist() == ranks[:n].tolist()


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_a_bijection_with_an_inverse(n):
    places = sharding.permuted(np.arange(n), n, seed=5)
    assert sorted(places.tolist()) == list(range(n))
    assert sharding.permuted(places, n, seed=5, inverse=True).tolist() == list(range(n))


def test_shards_are_even_and_keep_every_row(spark, docs, empty):
    repeated = docs.unionAll(docs.filter("doc_id < 5"))
    folder = new_folder(spark, "test-shards")
    sharding.write_shards(repeated, folder, shards=4)
    kept = spark.read.parquet(folder)
    assert sorted(kept.select(docs.columns).collect(), key=str) == sorted(repeated.collect(), key=str)
    slots = collections.defaultdict(list)
    for row in kept.collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(empty, 4).count() == 0


def test_shards_and_mix_keep_columns_of_any_name(spark, docs):
    names = ["run", "place", "row_number", "row_file", "row_at", "row_offset", "row_place", "mix_id", "mix_draw"]
    clashing = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in [*names, "shard", "slot"]})
    folder = new_folder(spark, "test-names")
    sharding.write_shards(clashing, folder, shards=3, rows_per_file=5)
    kept = spark.read.parquet(folder)
    assert sorted(kept.select("doc_id", *names).collect()) == sorted(clashing.select("doc_id", *names).collect())
    assert {r.shard for r in kept.select("shard").collect()} == {0, 1, 2}
    mixed = mixing.mix_sources(clashing)
    assert mixed.columns == clashing.columns and mixed.count() > 0


def test_shards_of_a_filtered_table_have_no_gaps(spark):
    folder = new_folder(spark, "test-rows")
    spark.range(64).coalesce(1).write.parquet(folder)
    rows = sharding.assign_shards(spark.read.parquet(folder).filter("id % 4 = 3"), 1).collect()
    assert sorted(r.slot for r in rows) == list(range(16))


def test_archive_keeps_each_payload_once_and_rebuilds_records(spark):
    # Addresses and pages made up for the test.
    pages = spark.createDataFrame(
        [(3, "http://a.example/x y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b.example", None),
         (4, "http://c.example", ""), (5, "http://d.example", "é\r\n\r\nWARC/1.1")],
        "page_id bigint, url string, html string")
    folder = new_folder(spark, "test-archive")
    warc.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert {i: bytes(r.payload) for i, r in records.items()} == html
    assert all(r.intact for r in records.values())
    assert b"WARC-Type: revisit" in records[3].header and b"<urn:page:1>" in records[3].header
    assert b"Content-Length: 14\r\n" in records[5].header


def test_records_are_rebuilt_byte_for_byte(spark):
    # Addresses and pages made up for the test.
    pages = spark.createDataFrame([(1, "http://a.example", "<p>é</p>"), (2, "http://b.example/x y", "<p>é</p>")],
                                  "page_id bigint, url string, html string")
    folder = new_folder(spark, "test-records")
    warc.write_archive(pages, folder)
    payload = "<p>é</p>".encode()
    digest = b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()) + b"\r\n"
    archive = warc.read_archive(spark, folder)
    records = archive.select("page_id", warc.record_bytes(archive.header, archive.payload).alias("record")).collect()
    assert {r.page_id: bytes(r.record) for r in records} == {
        1: b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
           b"WARC-Target-URI: http://a.example\r\n" + digest + b"Content-Type: text/html; charset=utf-8\r\n"
           b"Content-Length: 9\r\n\r\n" + payload + b"\r\n\r\n",
        2: b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
           b"WARC-Target-URI: http://b.example/x%20y\r\n" + digest
           + b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
           b"WARC-Refers-To: <urn:page:1>\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 0\r\n\r\n\r\n\r\n"}


def test_licence_places(spark, docs, texts):
    notes = ["Under the MIT License. under the mit-license", "the Apache License, Version 2.0", "CC BY-NC 4.0",
             "mit license under the", "under the the mit license", None]
    notes = spark.createDataFrame(list(enumerate(notes)), "doc_id bigint, text string")
    found = {r.doc_id: {n.label: n.starts for n in r.notices} for r in licenses.license_notices(notes).collect()}
    assert found == {0: {"mit": [0, 4]}, 1: {"apache-2": [1]}, 2: {"cc-by-nc": [0]}, 3: {}, 4: {}, 5: {}}


def test_licence_texts_without_a_notice_line(spark):
    # Licence texts with holders made up for the test.
    mit = ("MIT License\n\nCopyright (c) 2020 A. Holder\n\nPermission is hereby granted, free of charge, to any person "
           "obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the "
           "Software without restriction, including without limitation the rights to use, copy")
    bsd = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that "
           "the following conditions are met:\n# 1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer.\n# 2. Redistributions in binary form must reproduce the "
           "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
           "materials provided with the distribution.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission.")
    fourth = ("3. All advertising materials mentioning features or use of this software must display the following "
              "acknowledgement: This product includes software developed by A. Holder.\n")
    gpl = ("under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either "
           "version 3 of the License, or (at your option) any later version.")
    texts = [mit, bsd, bsd + third, bsd + fourth + third, gpl, gpl.replace("either version 3", "version 2"),
             "Permission is hereby granted, free of charge, to park here."]
    rows = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in rows} == {
        0: ["mit"], 1: ["bsd-2"], 2: ["bsd-3"], 3: ["bsd-4"], 4: ["gpl-3"], 5: ["gpl-2"], 6: []}
    assert all((r.score > 0) == (r.doc_id < 6) for r in rows)


def test_benchmark_items_are_found_despite_edits(spark, empty):
    rng = random.Random(9)
    items = [words(rng, n) for n in (20, 60, 200, 3)]
    around = [words(rng, 40) for _ in range(4)]
    edited = items[2][:100] + ["new"] + items[2][100:]
    spoiled = [w if i % 6 else "new" for i, w in enumerate(items[1])]
    planted = [around[0] + items[0] + around[1], edited, spoiled, around[2], items[3] + around[3], items[1][:56]]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(planted)] + [(9, None), (None, "x")],
                                 "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(9, None)],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 2), (5, 1)}
    assert found[0, 0] == 1.0
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == {2, 3, 4, 9, None}


def test_benchmark_items_are_found_with_parts_swapped_or_cut_off(spark):
    rng = random.Random(10)
    item, other = words(rng, 59), words(rng, 80)
    texts = [other[:40] + item[30:] + item[:30] + other[40:], other + item[:50], item[9:], other + item[:47], other]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: (r.first_word, r.similarity) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert found == {0: (40, 51 / 59), 1: (80, 46 / 55), 2: (0, 46 / 55)}


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.plan_mix(docs).collect()
    by_target = collections.defaultdict(list)
    for r in rows:
        by_target[r.source_size, r.target].append(r)
    for (_, target), members in by_target.items():
        taken = sum(r["size"] * len(r.draws) for r in members)
        assert abs(taken - target) <= max(r["size"] for r in members) / 2
        assert all(len(r.draws) <= 2 for r in members)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(mixing.plan_mix(docs).collect()) == sorted(rows)
    assert mixing.mix_sources(docs).count() == sum(len(r.draws) for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_quality_of_held_out_documents(spark, empty):
    rng = random.Random(1)
    good = [" ".join(words(rng, 60)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, 60)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(good + bad + [None, ""])), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (3, None)],
                                   "doc_id bigint, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 302
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == int(r.doc_id < 150) for r in rows if r.doc_id < 300)
    assert quality.score_quality(empty, labels).count() == 0


def test_repeated_passages_are_cut_but_for_the_first_copy(spark, empty):
    rng = random.Random(4)
    line = [" ".join(words(rng, 12)) for _ in range(40)]
    passage = line[:6]
    texts = ["\n".join(line[10:13] + passage + line[13:15]), "\n".join(passage), "\n".join(line[20:22] + passage[:3]),
             "\n".join([line[30], *passage[:3], "", *passage[3:], line[31]]), "\n".join([line[35]] * 12), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_runs.without_repeats(docs).collect()}
    assert found[0] == (texts[0], None) and found[2] == (texts[2], None)
    assert found[1] == ("", list(range(6)))
    assert found[3] == ("\n".join([line[30], "", line[31]]), [1, 2, 3, 5, 6, 7])
    assert found[4] == ("\n".join([line[35]] * 5), list(range(5, 12)))
    assert found[5] == (None, None) and found[6] == ("", None)
    assert line_runs.without_repeats(empty).count() == 0

    odd = docs.unionAll(docs).withColumn("doc_id", F.when(F.col("doc_id") > 2, 9).otherwise(F.col("doc_id"))).withColumns(
        {name: F.lit(1) for name in ("cut_id", "row_key", "cut_lines", "removed_lines")})
    cut = line_runs.without_repeats(odd)
    assert cut.columns == odd.columns
    assert sorted(r.text or "" for r in cut.collect()) == sorted(2 * [r[0] or "" for r in found.values()])


def test_search_finds_the_best_of_all_documents(docs, texts, empty):
    bags = [collections.Counter(re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) for t in texts]
    sizes = [sum(bag.values()) for bag in bags]
    n, mean = sum(map(bool, bags)), sum(sizes) / sum(map(bool, bags))
    known = collections.Counter(w for bag in bags for w in bag)

    def score(query, i):
        norm = search.K1 * (1 - search.B + search.B * sizes[i] / mean)
        return sum(np.log1p((n - known[w] + 0.5) / (known[w] + 0.5)) * bags[i][w] * (search.K1 + 1) / (bags[i][w] + norm)
                   for w in bags[query] if bags[i][w])

    rows = search.top_documents(docs, docs.filter("doc_id % 3 = 0"), k=4).collect()
    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.doc_id, round(r.score, 4)))
    for query in range(0, len(texts), 3):
        scores = sorted((-round(score(query, i), 6), i) for i in range(len(texts)) if score(query, i) > 0)[:4]
        assert [round(-s, 4) for s, _ in scores] == pytest.approx([s for _, s in found[query]], abs=2e-4)
        assert [i for _, i in scores] == [i for i, _ in found[query]]
    assert search.top_documents(empty, docs).count() == 0


def test_search_of_a_block_is_exact_for_common_and_rare_words():
    """Texts are made up, in two languages that share no word."""
    rng = np.random.default_rng(5)
    n, k = 1_200, 5
    bags = [np.unique(np.append(rng.integers(0, 300, 40), 0)) + 1_000 * (i % 2) for i in range(n)]
    sizes = np.array([len(bag) for bag in bags])
    terms = np.concatenate(bags)
    rarity = np.log1p((n - np.bincount(terms) + 0.5) / (np.bincount(terms) + 0.5))
    queries = search.Queries(np.arange(n), sizes, terms, rarity[terms])
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (terms, np.ones(len(terms), np.int32))]
    part = pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(sizes), *lists], ["id", "length", "terms", "counts"])
    best = search.Best(n, k)
    for first in range(0, n, 500):
        search.search_block(search.Block(part.slice(first, 500), queries, sizes.mean()), queries, best)
    norm = search.K1 * (1 - search.B + search.B * sizes / sizes.mean())
    held = np.zeros((n, len(rarity)))
    held[np.repeat(np.arange(n), sizes), terms] = 1
    scores = np.round(held @ (held * rarity * ((search.K1 + 1) / (1 + norm))[:, None]).T, 6)
    for row in range(0, n, 7):
        assert best.scores[row] == pytest.approx(np.sort(scores[row])[::-1][:k], abs=2e-6)
