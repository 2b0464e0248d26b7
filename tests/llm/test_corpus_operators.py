"""The corpus operators on small tables that the tests build; all texts are made up."""

import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmarts.llm import (decontaminate, interleave, language_id, license_notices, near_duplicates, phrase_fingerprint,
                           suffix_tree, temperature_mix, url_filter, warc)
from tripmarts.llm.storage import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, shard string, `block` int, score double"
EN = "the of and to in is that it was for with on as are this be at from have by".split()
DE = "der die und das ist nicht ein zu den mit von auf für sich dem eine auch als nach bei".split()


def made_up(words, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", words[0], words[3]]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, repeated, near-equal, empty, NULL, very long and symbol-only texts; columns with the results' names."""
    rows = []
    for i in range(40):
        text, lang = (made_up(EN, 60, i), "en") if i % 2 else (made_up(DE, 60, i), "de")
        rows.append((i, text, lang, f"s{i % 3}", "x", 1, 0.5))
    rows += [(100, rows[5][1], "en", "s0", "x", 1, 0.5), (101, rows[5][1].upper() + " more", "en", None, None, None, None),
             (102, "", None, "s1", "x", 1, 0.5), (103, None, "en", "s1", "x", 1, 0.5), (None, "?!? 123", "en", "s2", "x", 1, 0.5),
             (104, made_up(EN, 30_000, 7), "en", "s2", "x", 1, 0.5), (3, rows[3][1], "en", "s0", "x", 1, 0.5)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [made_up(EN, 50, i) for i in range(6)]
    for i in range(60):
        words = pick.choice(texts).split()
        words[pick.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += ["", None, "one two", "ONE\ttwo", "one"]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] | sets[b])
            if both and 100 * len(sets[a] & sets[b]) >= 75 * both:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.duplicate_groups(spark, df).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.deduplicated(spark, df).count() == len(set(group))


def test_near_copies_on_one_template_are_all_linked(spark):
    """Pages with much text in common are no copies of each other, but each has one near copy."""
    pick = random.Random(8)
    template, texts = [f"menu{i}" for i in range(100)], []
    for i in range(800):
        page = template + [f"page{i}word{j}" for j in range(17)]
        copy = list(page)
        for k in (10, 40, 70):
            copy[k + pick.randrange(20)] = f"edit{i}at{k}"
        texts += [" ".join(page), " ".join(copy)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(spark, df).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_scores_are_probabilities_and_the_baseline_is_exact(spark, docs):
    import math
    rows = suffix_tree.score_documents(spark, docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 for r in rows)
    counts = Counter()
    texts = docs.select("doc_id", "text").collect()
    tokens = [[*(t["text"] or "").lower().split(), "\n"] for t in texts]
    for t, words in zip(texts, tokens):
        if t["doc_id"] is not None and t["doc_id"] % 4:
            counts.update(words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words) for words in tokens)
    assert sorted(r["base_score"] for r in rows) == pytest.approx(want)
    assert {r["train_tokens"] for r in rows} == {total}
    held = [r for r in rows if r["held_out"] and r["n_tokens"] > 20]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_next_byte_probabilities_of_every_context_sum_to_one():
    import numpy as np
    texts = [suffix_tree.encoded(made_up(EN, 200, i).encode().split()) for i in range(5)]
    keys, n = np.unique(suffix_tree.context_keys(texts), return_counts=True)
    totals = Counter()
    for k, c in zip(keys.tolist(), n.tolist()):
        for d in range(suffix_tree.DEPTH + 1):
            totals[d, k >> 8 * (7 - d) << 8 | k & 255] += c
    depth, gram, count = (np.array(x, dtype=np.int64) for x in zip(*((d, g, c) for (d, g), c in totals.items())))
    tree = suffix_tree.SuffixTree(depth, gram, count)
    contexts = np.unique(keys >> np.uint64(8))
    p = tree.probabilities((contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel())
    assert np.allclose(p.reshape(-1, 256).sum(1), 1)


def test_contexts_that_recur_leave_a_counting_task_once(monkeypatch):
    import pandas as pd
    text = made_up(EN, 60, 1)
    keys = suffix_tree.context_keys([suffix_tree.encoded(text.encode().split())])
    monkeypatch.setattr(suffix_tree, "MERGE_KEYS", 3 * len(set(keys.tolist())) // 2)
    batches = [pd.DataFrame({"text": [text], "held_out": [False]}) for _ in range(20)]
    sent = pd.concat(suffix_tree._counted(iter(batches))).query("kind == 1")
    assert sent["key"].is_unique and sent["n"].sum() == 20 * len(keys)


def test_texts_scored_together_keep_their_own_positions():
    import numpy as np
    texts = [suffix_tree.encoded(made_up(EN, i % 7, i).encode().split()) for i in range(suffix_tree.SLICE_ROWS)]
    each = [suffix_tree.context_keys([t]) for t in texts]
    different = np.unique(np.concatenate(each))
    known, log_p = np.append(different[::2], ~np.uint64(0)), np.append(-1.0 - np.arange(len(different[::2])), 0.0)
    by_key = dict(zip(known.tolist(), log_p.tolist()))
    scores, left_open = suffix_tree._known_scores(known, log_p, texts)
    assert scores.tolist() == [sum(by_key.get(k, 0.0) for k in keys.tolist()) for keys in each]
    assert [k.tolist() for k in left_open] == [sorted(k for k in keys.tolist() if k not in by_key) for keys in each]


def plain_tree_score(learned, text, depth=suffix_tree.DEPTH, least=suffix_tree.LEAST_COUNT):
    """log10 probability of a text by the definition of the tree, context by context."""
    import math
    follows = {}
    for t in learned:
        data = suffix_tree.encoded(t.lower().encode().split())
        for i in range(depth, len(data)):
            for d in range(depth + 1):
                follows.setdefault(data[i - d:i], Counter())[data[i]] += 1

    def kept(context):
        counts, total = follows.get(context, {}), sum(follows.get(context, {}).values())
        if not context or total < least:
            return not context
        suffix = follows[context[1:]]
        return sum(n * math.log(n / total / (suffix[b] / sum(suffix.values()))) for b, n in counts.items()) > len(counts)

    data, score = suffix_tree.encoded(text.lower().encode().split()), 0
    for i in range(depth, len(data)):
        p = 1 / 256
        for context in (data[i - d:i] for d in range(depth + 1)):
            if kept(context):
                counts = follows[context]
                p = (counts[data[i]] + len(counts) * p) / (sum(counts.values()) + len(counts))
        score += math.log10(p)
    return score


@pytest.mark.parametrize("sent_rows", [suffix_tree.SENT_ROWS, 300, 0])
def test_tree_scores_equal_a_plain_search_wherever_contexts_are_kept(spark, sent_rows):
    texts = [made_up(EN, 60, i) for i in range(12)] + ["", "quite other w\u00f6rds", made_up(EN, 60, 3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(spark, df, F.col("doc_id") < 10, sent_rows).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([plain_tree_score(texts[:10], t) for t in texts])


def test_positions_seen_often_are_not_joined_however_small_the_sent_tree(spark, monkeypatch):
    stored, keep = {}, suffix_tree.Scratch.keep
    monkeypatch.setattr(suffix_tree.Scratch, "keep", lambda self, name, df: stored.setdefault(name, keep(self, name, df)))
    df = spark.createDataFrame([(i, made_up(EN, 60, i)) for i in range(12)], "doc_id long, text string")
    suffix_tree.score_documents(spark, df, F.col("doc_id") < 10, 0)
    joined = {r["doc_id"]: r["joined"] for r in stored["scored"].selectExpr("doc_id", "size(left_open) joined").collect()}
    assert all(joined[str(i)] == 0 for i in range(10)) and joined["10"] > 0


def test_shards_match_the_mixture(spark, docs):
    for frame in (docs, docs.limit(0)):
        dealt = interleave.interleaved_shards(frame, shards=4)
        assert dealt.columns == ["doc_id", "text", "lang", "source", "block", "score", "shard", "slot"]
        rows = dealt.collect()
        assert len(rows) == frame.count()
        sizes = Counter(r["shard"] for r in rows)
        assert max(sizes.values(), default=0) - min(sizes.values(), default=0) <= 1
        assert {(r["shard"], r["slot"]) for r in rows} == {(k, i) for k, n in sizes.items() for i in range(n)}
        for source in {r["source"] for r in rows}:
            each = Counter(r["shard"] for r in rows if r["source"] == source)
            assert max(each[k] for k in range(4)) - min(each[k] for k in range(4)) <= 2


def test_places_past_64_bits_are_exact(spark):
    sizes = [("=a", 3_000_000_000), ("=b", 4_000_000_000)]
    place = spark.range(1).select(F.lit("=a").alias("_stratum"), F.lit(3_000_000_000).alias("_n"),
                                  F.lit(2_999_999_999).alias("_rank")).select(interleave._place(sizes)).first()[0]
    assert place == 6_999_999_998


def test_mixture_keeps_every_document_and_the_limit(spark, docs):
    tokens = {"a": 1000, "b": 100, "c": 10, "d": 0}
    exponent = temperature_mix.fitted_exponent(tokens, 4.0)
    played = temperature_mix.passes(tokens, exponent, None)
    assert max(played.values()) == pytest.approx(4) and played["a"] == pytest.approx(1)
    target = temperature_mix.fitted_exponent(tokens, 1e9, target_entropy=0.9)
    assert temperature_mix.entropy(temperature_mix.tempered(tokens, target)) == pytest.approx(0.9)
    rows = temperature_mix.mixed(spark, docs).select("doc_id", "text", "block", "position").collect()
    assert {(r[0], r[1]) for r in rows} == {tuple(r) for r in docs.select("doc_id", "text").collect()}
    assert {r["block"] for r in rows} <= {0, 1} and all(0 <= r["position"] <= 1 for r in rows)
    assert temperature_mix.mixed(spark, docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, docs):
    model = language_id.fit(spark, docs.where("doc_id < 20"))
    found = language_id.identified(docs, model)
    assert found.where("doc_id between 20 and 39 and lang != lang_pred").count() == 0
    assert found.where("doc_id < 40 and rejected").count() == 0
    assert {r["lang_pred"] for r in found.where("text is null or text = '' or doc_id is null").collect()} == {"und"}
    assert language_id.identified(docs, language_id.fit(spark, docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_fingerprints_follow_the_phrases(spark):
    assert phrase_fingerprint.phrases("aababc") == {b"a", b"ab", b"abc"}
    one, other = made_up(EN, 400, 1), made_up(DE, 400, 2)
    df = spark.createDataFrame([(1, one, one), (2, one, one[:len(one) * 2 // 3] + other), (3, one, other), (4, None, "")],
                               "k long, a string, b string")
    prints = phrase_fingerprint.with_fingerprints(df, {"a": "x", "b": "y"})
    near = [r[0] for r in prints.orderBy("k").select(phrase_fingerprint.likeness(F.col("x"), F.col("y"))).collect()]
    assert near[0] == near[3] == 1.0 and 1 > near[1] > near[2] + 0.1


def test_edited_copies_of_benchmark_items_are_found(spark):
    item = made_up(EN, 40, 11) + " quartz lantern meadow"
    edited = item.split()
    for i in (4, 13, 22, 31):
        edited[i] = "changed"
    del edited[35]
    docs = spark.createDataFrame([(1, f"{made_up(DE, 50, 1)} {item} {made_up(DE, 50, 2)}"), (2, " ".join(edited).upper()),
                                  (3, made_up(EN, 400, 12)), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, "!! ?? .. -- ,, ;;")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.leaks(spark, docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1.0
    assert {r["doc_id"] for r in decontaminate.decontaminated(spark, docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.leaks(spark, docs, benchmark.limit(0)).count() == 0


def test_licence_notices_are_named(spark, docs):
    texts = [(1, "Some words.\nReleased under the MIT License.\nThe end"), (2, "Licensed under the Apache License, Version 2.0"),
             (3, "He lost his driving licence in May"), (4, None), (5, "CC BY 4.0"), (6, "")]
    found = license_notices.notices(spark, docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(texts, "doc_id long, text string"))).where("doc_id <= 6 and family is not null")
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found.collect()} == {
        (1, 1, "MIT"), (2, 0, "Apache"), (3, 0, "unknown"), (5, 0, "CC-BY")}


def test_notices_without_a_mark_are_named(spark, docs):
    texts = ["Released under the MIT", "This program is distributed under the GPL, version 2 or later", "Released under the three clause BSD"]
    found = license_notices.notices(spark, docs.select("doc_id", "text").where("doc_id < 40").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))).where("doc_id >= 1000")
    assert {r["doc_id"]: r["family"] for r in found.collect()} == {1000: "MIT", 1001: "GPL", 1002: "BSD"}


def test_notices_over_several_lines_are_one(spark, docs):
    texts = ["Words before.\nThis work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License\nWords after.",
             "Released under the MIT License\nLicensed under CC BY 4.0"]
    found = license_notices.notices(spark, docs.select("doc_id", "text").where("doc_id < 40").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))).where("doc_id >= 1000")
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found.collect()} == {
        (1000, 1, "CC-BY-NC"), (1001, 0, "MIT"), (1001, 1, "CC-BY")}


def test_every_licence_template_has_a_mark():
    assert all(any(m in t.lower() for m in license_notices.MARKS) for _, t in license_notices.TEMPLATES)


def test_titles_and_sentences_of_licences_are_named(spark, docs):
    texts = {"MIT License": "MIT", "GNU LESSER GENERAL PUBLIC LICENSE": "LGPL", "ISC License": "ISC",
             "The above copyright notice and this permission notice shall be\nincluded in all copies or substantial\nportions of the Software.": "MIT",
             "SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL", "A permit is needed to fish here": "unknown"}
    found = license_notices.notices(spark, docs.select("doc_id", "text").where("doc_id < 40").unionByName(
        spark.createDataFrame([(2**60 + i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string"))).where(
            "doc_id is null or doc_id >= 1000")
    assert {(r["doc_id"], r["text"]): r["family"] for r in found.collect()} == {(2**60 + i if i else None, t): f for i, (t, f) in enumerate(texts.items())}


def test_places_of_notices_equal_a_plain_search(spark):
    """The best runs of lines first, none of their lines taken twice, in texts mixed from pieces of notices."""
    import re
    pick = random.Random(9)
    pieces = [p for _, t in license_notices.TEMPLATES[:12] for p in (t, t[:len(t) // 2], t[len(t) // 2:])] + ["other words", "", "the and of"]
    texts = ["\n".join(pick.choice(pieces) for _ in range(pick.randrange(1, 12))) for _ in range(40)]

    def places(text):
        lines = text.split("\n")
        words = [re.findall(r"[^\W_]+", x.lower()) for x in lines]
        runs = []
        for i in range(len(lines)):
            for n in range(1, min(license_notices.MOST_LINES, len(lines) - i) + 1):
                run = {w for ws in words[i:i + n] for w in ws}
                best = max(len(run & set(t)) / len(t) for t in license_notices.ALL_WORDINGS)
                runs += [(-best, n, i)] * (best >= license_notices.CONFIRMED)
            runs += [(0.0, 1, i)] * any(m in lines[i].lower() for m in license_notices.MARKS)
        taken = []
        for run in sorted(runs):
            if all(t[2] >= run[2] + run[1] or run[2] >= t[2] + t[1] for t in taken):
                taken.append(run)
        return {(i, "\n".join(lines[i:i + n])) for _, n, i in taken}

    found = license_notices.possible_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["text"]) for r in found} == {(i, *p) for i, t in enumerate(texts) for p in places(t)}


def test_url_rules(spark):
    urls = {"https://A.example.ORG/en/12?q": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://x.com/de/": ("com/de/", "block"), "http://org": (None, "allow"), "no address": (None, "allow"),
            "": (None, "allow"), None: (None, "allow"), "http://notexample.org/es/": ("org/", "allow")}
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame(list(url_filter.RULES), "verdict string, host string, path string")
    rows = url_filter.judged(pages, rules).collect()
    assert len(rows) == 16
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == urls
    assert {r["verdict"] for r in url_filter.judged(pages, rules.limit(0), "block").collect()} == {"block"}


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nX: y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (4, "u", ""), (None, "u", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    scratch = Scratch(spark)
    read = warc.read_archives(scratch.keep("list", warc.write_archives(df, scratch.folder("archives"))))
    rows = {r["page_id"]: r for r in read.collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(payload)
        assert rows[page_id]["payload_digest"] == warc.payload_digest(payload)
    assert {k: r["refers_to"] for k, r in rows.items()} == {1: None, 2: 1, 3: None, 4: 3, None: None}
    assert bytes(rows[None]["payload"]) == b"z" * 3_000_000


def test_large_ids_stay_exact_beside_missing_ones(spark):
    big = 2**60 + 1
    pages = spark.createDataFrame([(big, "u", "<p>"), (big + 1, "u", "<p>"), (None, "u", "own"), (5, "u", "own too")], "page_id long, url string, html string")
    scratch = Scratch(spark)
    read = warc.read_archives(scratch.keep("list", warc.write_archives(pages, scratch.folder("archives")))).collect()
    assert {r["page_id"]: r["refers_to"] for r in read} == {big: None, big + 1: big, None: None, 5: None}
    texts = spark.createDataFrame([(big, made_up(EN, 30, 1), "en"), (None, made_up(EN, 30, 2), "en")], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language_id.identified(texts, language_id.fit(spark, texts)).collect()} == {big, None}
    assert {r["doc_id"] for r in suffix_tree.score_documents(spark, texts, F.lit(True)).collect()} == {big, None}
    assert {r["component_id"] for r in near_duplicates.duplicate_groups(spark, texts).collect()} == {big, None}
    items = texts.select(F.lit(1).cast("long").alias("item_id"), "text")
    assert {r["doc_id"] for r in decontaminate.leaks(spark, texts, items).collect()} == {big, None}


def test_short_benchmark_items_are_found_as_whole_texts(spark):
    texts = ["Two plus two?", "they asked: two plus two? and left", "two plus", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, "two plus two"), (8, " ... "), (9, None)], "item_id long, text string")
    found = decontaminate.leaks(spark, docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["similarity"]) for r in found] == [(0, 7, 1.0)]


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """Made-up archive as crawlers write it: a record about itself, a request, a page without a digest and a bare revisit."""
    import gzip
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    parts = [("warcinfo", b"software: x\r\n"), ("request", b"GET / HTTP/1.1\r\n\r\n"), ("response", http + b"<p>hello"), ("revisit", http)]
    data = b"".join(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                                  + block + b"\r\n\r\n") for kind, block in parts)
    (tmp_path / "a.warc.gz").write_bytes(data)
    rows = warc.read_archives(spark.createDataFrame([(f"file:{tmp_path}/a.warc.gz",)], "archive string")).collect()
    assert [(r["record_type"], r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in rows] == [
        ("response", None, 8, warc.payload_digest(b"<p>hello")), ("revisit", None, None, None)]


def test_unlabelled_documents_pass_the_language_stage(spark, docs):
    import corpus_pipeline
    unlabelled = docs.where("doc_id < 40").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == unlabelled.count()


def test_damaged_archives_are_reported():
    whole = warc.record(1, "u", b"payload") + warc.record(2, "u", b"other")
    assert [p for _, _, p in warc.records(io.BytesIO(whole))] == [b"payload", b"other"]
    with pytest.raises(warc.DamagedArchive):
        list(warc.records(io.BytesIO(whole[:-20])))


def test_all_stages_keep_clean_documents(spark, docs):
    import corpus_pipeline
    benchmark_dir = Scratch(spark).folder("source")
    spark.createDataFrame([(1, "nothing of this kind is in the texts at all")], "item_id long, text string").write.parquet(f"{benchmark_dir}/benchmark.parquet")
    for frame in (docs, docs.limit(0)):
        current = frame
        for name, stage in corpus_pipeline.STAGES:
            current = Scratch(spark).keep("stage", stage(spark, current, benchmark_dir))
            if name != "shards":
                assert current.columns == docs.columns, name
        ids = {r["doc_id"] for r in current.select("doc_id").collect()}
        assert ids == (set(range(40)) | {104} if frame is docs else set())


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(list(url_filter.RULES), "verdict string, host string, path string")
    items = spark.createDataFrame([(1, "a long enough item of a benchmark")], "item_id long, text string")
    scratch = Scratch(spark)
    for found in (suffix_tree.score_documents(spark, none, F.lit(True)), near_duplicates.duplicate_groups(spark, none),
                  decontaminate.leaks(spark, none, items), license_notices.notices(spark, none),
                  phrase_fingerprint.with_fingerprints(none, {"text": "print"}), url_filter.judged(pages, rules),
                  warc.read_archives(scratch.keep("list", warc.write_archives(pages, scratch.folder("archives"))))):
        assert found.count() == 0


def test_scores_with_nothing_learned(spark, docs):
    rows = suffix_tree.score_documents(spark, docs, F.lit(False)).collect()
    assert len(rows) == docs.count() and {(r["n_known"], r["train_tokens"]) for r in rows} == {(0, 0)}


def test_rows_without_values_keep_their_place(spark):
    """Every column NULL, twice."""
    docs = spark.createDataFrame([(None,) * 7] * 2, SCHEMA)
    groups = near_duplicates.duplicate_groups(spark, docs).collect()
    assert [(r["n_shingles"], r["component_id"]) for r in groups] == [(0, None)] * 2
    assert suffix_tree.score_documents(spark, docs, F.col("doc_id") > 0).where("held_out and n_tokens = 1").count() == 2
    assert interleave.interleaved_shards(docs, shards=2).count() == 2
    assert license_notices.notices(spark, docs).count() == 0
    assert language_id.identified(docs, language_id.fit(spark, docs)).where("lang_pred = 'und' and rejected").count() == 2
    assert temperature_mix.mixed(spark, docs).select("doc_id").distinct().count() == 1
