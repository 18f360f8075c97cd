"""The text operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import (boilerplate, chat, contamination, cutting_stock, licenses, packing, quality, sharding,
                           similarity, url_filter, warc)

DOCS = "doc_id long, text string, source string, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(start: int, n: int) -> str:
    return " ".join(f"w{(start * 7919 + i) % 100003}" for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, copies, repeated rows and ids, an extra column."""
    copy = words(1, 60)
    rows = [(1, copy, "a"), (2, copy, "a"), (3, copy + " more", "b"), (4, None, "a"), (5, "", None), (6, " \n\t", "a"),
            (7, words(9, 9000), "b"), (8, "!!! ???", "a"), (None, words(5, 30), None), (9, words(6, 70), "b"),
            (9, words(6, 70), "b"), (9, words(7, 80), "b"), (10, "Één É x", "a")]
    return spark.createDataFrame([(*r, "clash") for r in rows], DOCS).cache()


def test_contamination_equals_brute_force(spark, odd_docs):
    items = [(1, words(9, 40).upper()), (2, "één É"), (3, None), (4, "..."), (5, words(6, 13)), (5, words(1, 20)), (6, "W7919")]
    got = contamination.contaminated_documents(odd_docs, spark.createDataFrame(items, "item_id long, text string"))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = split.findall((text or "").translate(LOWER))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(item))
    expected = []
    for row in odd_docs.collect():
        w, hit, found = split.findall((row.text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected.append((row.doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    rows = [tuple(r) for r in got.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_base_measures_equal_brute_force(spark):
    texts = ["a b c a b c d", "x # y|\nx # y|\n\n\n", None, "", "one", "a a a a", "ü ü\x0bz <&>"]
    got = quality.base_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in got.collect():
        text = texts[row.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_separates_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    judged = quality.judge_documents(docs, quality.trusted_ids(labels.filter(~held_out)))
    right = (judged.join(labels.filter(held_out), "doc_id").filter("not base_failed")
             .agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0])
    assert right > 0.97


def test_boilerplate_is_relative_to_the_site(spark):
    pages = [(i, f"menu\nown {i}\n", "a") for i in range(20)] + [(i, f"menu\ntext {i}" if i < 22 else f"text {i}", "b")
                                                             for i in range(20, 60)] + [(60, None, None), (61, "menu", None)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    for row in got.collect():
        text = pages[row.doc_id][1]
        dropped = row.doc_id < 20
        assert row.text == (text.replace("menu\n", "") if dropped else text) and row.dropped_lines == int(dropped)


def test_small_sites_lose_their_menu_too(spark):
    pages = [(i, f"menu\nown {i}", "small") for i in range(9)] + [(i, f"menu\nown {i}", "two") for i in (9, 10)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: f"own {i}" if i < 9 else f"menu\nown {i}" for i in range(11)}


def test_copies_do_not_make_their_text_boilerplate(spark):
    texts = ["first\nsecond"] * 30 + ["first\nother"] + [f"menu\nown {i}" for i in range(60)] + ["menu\n\n"]
    got = boilerplate.drop_boilerplate(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)],
                                                             "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: t.replace("menu\n", "") if "own" in t else t for i, t in enumerate(texts)}


def test_near_copies_group_copies_and_leave_others(odd_docs):
    rows = similarity.near_copies(odd_docs).collect()
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id not in (None, 9)}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 10: 10}
    assert len(rows) == odd_docs.count()


def test_near_copies_of_a_group_larger_than_a_block(spark):
    base = words(3, 400).split()
    texts = [" ".join([*base[:i % 390], f"new{i}", *base[i % 390 + 1:]]) for i in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, words(77777, 300))], "doc_id long, text string")
    rows = similarity.near_copies(docs).collect()
    assert {r.class_id for r in rows if r.doc_id < 1000} == {0} and sum(r.is_first for r in rows) == 2


def test_a_document_loaded_twice_stays_once(spark):
    rows = [(1, words(1, 50), "a", "x")] * 3 + [(2, words(1, 50), "a", "x"), (None, None, "b", "x"), (None, None, "b", "x")]
    got = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted({rows[0], rows[-1]}, key=str)


def test_similar_texts_of_one_template_are_all_found_and_counted(spark):
    # Made-up texts that share a template: most are less similar than the threshold, every two neighbours more.
    template, texts = words(5, 200).split(), []
    for i in range(1200):
        own = [f"own{i // 2}x{k}" for k in range(40)] + [f"only{i}"]
        texts.append(" ".join([*template, *own]))
    texts += [" ".join([*words(8, 300).split(), f"end{i}"]) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.near_copies(docs).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    assert len(sets[0] & sets[2]) < 0.8 * len(sets[0] | sets[2]) and len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1])
    assert got == {i: (i // 2 * 2, 1) if i < 1200 else (1200, 2) for i in range(1203)}


def test_permutation_is_exact_and_can_be_undone():
    for n in (1, 2, 5, 1000, 4097):
        places = sharding.permute(np.arange(n), n, seed=3)
        assert sorted(places) == list(range(n))
        assert (sharding.permute(places, n, seed=3, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_slots_have_no_gaps(odd_docs):
    slots = {}
    for row in sharding.shard_rows(odd_docs, shards=4).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_cutting_stock_holds_the_demand_exactly():
    widths, demand = np.array([3, 5, 7, 16]), np.array([101, 57, 33, 4])
    patterns = cutting_stock.cut(widths, demand, 16)
    assert (sum(t * p for t, p in patterns) == demand).all() and all(p @ widths <= 16 for _, p in patterns)
    assert sum(t for t, _ in patterns) <= np.ceil(widths @ demand / 16) + len(widths)


def test_packed_pieces_hold_every_id_once(spark, odd_docs):
    path = packing.default_tokenizer()
    docs = odd_docs.unionByName(spark.createDataFrame(  # made up: combining marks and control tokens
        [(20, "J̌ á <|ENDOFTEXT|> <|endoftext|> it's\x00x", "a", "")], DOCS))
    tokenizer, seen = Tokenizer.from_file(path), {}
    for row in packing.token_pieces(docs, path, length=512).collect():
        seen.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, row.ids))
    for row in docs.filter("doc_id <> 9").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert [i for _, piece in sorted(seen[row.doc_id, len(ids)]) for i in piece] == ids
    ends = {}
    for row in packing.pack_documents(docs, path, length=512).orderBy("sequence_id", "offset").collect():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 512


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    pages = [(1, "http://a/", "x"), (2, "http://b/\r\nX: y", "x"), (3, None, None), (4, "u", ""), (5, "u", "é" * 100_000), (5, "u", "é" * 100_000)]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    rows = sorted(warc.read_archives(spark, f"{tmp_path}/a").collect(), key=lambda r: r.record_id)
    assert [r.refers_to for r in rows] == [None, "urn:page:1", None, "urn:page:3", None, None]
    for row, (_, _, html) in zip(rows, pages):
        payload = (html or "").encode()
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload) and (row.record_type == "revisit" or bytes(row.payload) == payload)
    record = warc.build_record("urn:page:1", "u", "2024-01-01T00:00:00Z", b"text", None)
    for damaged in (record[:-5] + b"\r\n\r\n", record.replace(b"text", b"tixt", 1), record[10:]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_archive_with_a_dictionary_round_trips():
    records = [f"record {i} of many alike, {words(i, 50)}".encode() for i in range(500)]
    frames = list(warc.compress_records(iter(records)))
    assert int.from_bytes(frames[0][:4], "little") == warc.DICTIONARY_MAGIC
    assert list(warc.read_frames(memoryview(b"".join(frames)))) == records


def test_chat_windows_hold_each_turn_once(spark):
    # Made-up turns, among them control strings of the template.
    turns = [(1, 0, "system", "be brief")] + [(1, i, "user" if i % 2 else "assistant", words(i, i % 40)) for i in range(1, 300)]
    turns += [(2, None, None, None), (2, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "<\\s> [\\\\INST]<")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 300, 100).cache()
    assert windows.filter("n_tokens > 300 and n_new > 1").count() == 0
    assert windows.filter("conv_id = 1 and position > 0 and text not like '%be brief%'").count() == 0
    for row in chat.read_back(windows).collect():
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == row.conv_id)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_licences_match_in_other_spelling(spark):
    mit = licenses.KNOWN_TEXTS[0][1]
    texts = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")), (2, mit + " not"),
             (3, "Text.\n  released under the MIT licence\n"), (4, None), (5, "...")]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, [])}


def test_licence_files_match_with_title_and_rights_line(spark):
    mit, folder = licenses.KNOWN_TEXTS[0][1], "/usr/share/common-licenses"
    texts = {"MIT": f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\nAll rights reserved.\n\n{mit}\n"}
    for name, file in (("Apache-2.0", "Apache-2.0"), ("GPL-3.0-only", "GPL-3"), ("MPL-2.0", "MPL-2.0")):
        if os.path.exists(f"{folder}/{file}"):
            with open(f"{folder}/{file}", encoding="utf-8") as text:
                texts[name] = text.read()
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    docs = spark.createDataFrame([*enumerate(texts.values()), (99, header), (100, "All rights reserved.")], "doc_id long, text string")
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(docs).collect()}
    assert [got[i][0] for i in range(len(texts))] == list(texts)
    assert got[99] == (None, ["Apache-2.0"]) and got[100][0] == "LicenseRef-all-rights-reserved"


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://bad.org/x/1", "http://alias.net/1", "https://other.net/2", "http://bad.org/ok/2", "http://free.net", "none"]
    links = [(urls[1], urls[0]), (urls[2], urls[0]), (urls[4], urls[3]), (urls[4], "http://bad.org/x/9")]
    rules = [("block", "org", "/"), ("allow", "bad.org", "/ok/")]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*urls, None, urls[0]]], "url string"),
                                spark.createDataFrame(links, "src string, dst string"),
                                spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == {
        urls[0]: ("org/", "block"), urls[1]: (None, "block"), urls[2]: (None, "block"),
        urls[3]: ("bad.org/ok/", "allow"), urls[4]: (None, "allow"), "none": (None, "allow")}


def test_blocks_reach_pages_through_urls_that_are_no_pages(spark):
    pages = [("http://a.net/x/1", '<link rel="canonical" href="https://www.bad.org/p">'), ("http://a.net/x/2", ""),
             ("http://b.net/d/e?q", '<meta http-equiv="refresh" content="0; url=../no/1">'),
             ("http://c.net/d/e", '<link rel=canonical href=.././no/2>'), ("http://d.net", "<link rel=canonical href=no/>"),
             ("http://e.net/", '<link rel="canonical" href="mailto:no">'), ("http://f.net/", '<link rel="canonical" href="//bad.org/">')]
    pages = spark.createDataFrame(pages, "url string, html string")
    rules = [("block", "bad.org", "/"), *(("block", f"{h}.net", "/no/") for h in "bcde")]
    got = url_filter.judge_urls(pages, url_filter.page_links(pages),
                                spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r.url[7]: r.verdict for r in got.filter("url not like '%x/2'").collect()} == {
        "a": "block", "b": "block", "c": "block", "d": "block", "e": "allow", "f": "block"}
    assert got.count() == 7


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (contamination.contaminated_documents(none, items), similarity.near_copies(none),
                  packing.pack_documents(none, packing.default_tokenizer()), sharding.shard_rows(none),
                  boilerplate.drop_boilerplate(none), quality.judge_documents(none, none), licenses.scan_licenses(none)):
        assert frame.count() == 0


def test_only_linked_or_ruled_pages_are_blocked(spark):
    """Every verdict equals a brute-force one, also for pages that differ only in their query."""
    pages = [("http://a.org/p?id=1", '<link rel="canonical" href="http://bad.org/x">'), ("http://a.org/p?id=2", ""),
             ("http://www.a.org/p.html?id=1#top", ""), ("http://a.org/p", None), ("http://a.org/p/", ""), ("http://sub.bad.org/y?q", ""),
             ("http://bad.org/ok/1?x", '<link rel="canonical" href="/z">'), ("http://nobad.org/x", ""), ("https://b.org?u=http://bad.org/", ""),
             ("https://b.org/of/http://bad.org/", "")]
    pages = spark.createDataFrame([(*p, "clash") for p in pages], "url string, html string, host string").drop("host")
    rules = [("block", "bad.org", "/"), ("allow", "bad.org", "/ok/")]
    got = url_filter.judge_urls(pages, url_filter.page_links(pages), spark.createDataFrame(rules, "verdict string, host string, path string"))
    blocked = {r.url for r in got.collect() if r.verdict == "block"}
    assert blocked == {"http://a.org/p?id=1", "http://www.a.org/p.html?id=1#top", "http://sub.bad.org/y?q"}


def test_pipeline_stages_handle_odd_rows_and_keep_their_columns(spark, odd_docs, tmp_path):
    # Made-up labels and benchmark items beside the made-up documents; every stage works on what the one before kept.
    docs = odd_docs.withColumn("n_chars", F.length("text"))
    spark.createDataFrame([(9, 1, 0), (7, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(9, 40)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, some, str(tmp_path))
            assert left.columns == docs.columns and left.count() <= some.count()
        assert corpus_pipeline.STAGES[-1][1](spark, some, str(tmp_path)).count() >= some.count()


def test_pipeline_run_packs_what_its_stages_keep(spark, tmp_path):
    texts = [words(i, 80 + i) for i in range(8)]
    texts += [texts[0], texts[1] + " end", "too short", None, words(900, 60)]
    docs = spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(900, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(8))


def test_scores_count_each_word_and_each_pair_once(spark):
    features = quality._features(spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a"]), (3, [])], "doc_id long, words array<string>"))
    assert {r.doc_id: r["count"] for r in features.groupBy("doc_id").count().collect()} == {1: 5, 2: 1}
