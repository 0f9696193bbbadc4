"""Operators against brute force, exact round trips and the tokenizers' own results, on small made-up rows."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from shiftlens.llm import licenses, neighbours, outliers, packing, personal_data, piece_spans, preferences, shards, signature_tree, token_store, web_archive
from shiftlens.session import new_folder, stored

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, lang string, source string, a string"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: NULL, empty, very long and repeated ones, near copies, odd characters."""
    long = prose(1, 30_000)
    edited = prose(2, 300).split()
    edited[150] = "other"
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "One  TWO"), (5, prose(2, 300)), (6, " ".join(edited)), (7, long), (8, long), (8, long),
            (9, "á \x1c b\x00 <|endoftext|>  </s>\n\n  c "), (10, prose(3, 40)), (None, prose(4, 40)), (11, "mail me@x.example.org, +1 (212) 555-0199 or 10.0.0.256 and 10.0.0.25"),
            (12, "one<|endoftext|><|startoftext|> two  <|ENDOFTEXT|> <|endoftext|>\n")]
    return stored(spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], DOCS), "docs")


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def library(name):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, docs):
    folder, encode = new_folder(spark, "store"), library("byte_bpe_50k.json")
    token_store.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = token_store.with_corpus_start(stored(token_store.read_tokens(spark, folder), "read")).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, list(r.ids)) for r in read) == sorted((i is not None, i or 0, encode(t) + [0]) for i, t in texts(docs))
    at = 0
    for row in sorted(read, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    assert token_store.read_document(spark, folder, 3) == encode("one two") + [0]
    assert token_store.read_document(spark, folder, 99) is None


def test_packing_keeps_every_id_once(spark, docs):
    encode = library("word_bpe_49k.json")
    pieces = stored(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=64), "pieces")
    rows = packing.pack_pieces(pieces, window=64).collect()
    want = sorted(i for _, t in texts(docs) for i in encode(t) + [1])
    assert sorted(i for r in rows for i in r.ids) == want
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.95 * 64 * len(filled)


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(0).integers(1, 101, 500)
    numbers, _ = packing.best_fit(lengths, 100)
    rooms = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= lengths[i]]
        k = min(fits)[1] if fits else len(rooms)
        rooms += [100] * (not fits)
        rooms[k] -= lengths[i]
    assert len(set(numbers)) == len(rooms) and np.bincount(numbers, lengths).max() <= 100


def test_pieces_equal_the_library_and_cover_the_source(spark, docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    by_id = dict(texts(docs))
    for row in piece_spans.encode_documents(docs, path).collect():
        data = by_id[row.doc_id].encode()
        assert list(row.ids) == model.encode(by_id[row.doc_id]) and row.aligned_bytes == len(data)
        assert (np.diff(row.starts) >= 0).all() and all(a <= b for a, b in zip(row.starts, row.ends))


def test_archives_and_index_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://b.example.com/x", "same"), (2, "http://a.example.com/", "same"), (3, None, None), (4, "http://a.example.com/ü \n", "ä\r\n\r\n"), (5, "odd", "")], "page_id long, url string, html string")
    archives, index = new_folder(spark, "warc"), new_folder(spark, "index")
    web_archive.write_archives(pages, archives)
    records = stored(web_archive.read_archives(spark, archives), "records")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in records.collect()}
    assert found == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 5, 0), 4: ("response", None, 6), 5: ("response", None, 0)}
    assert {r.payload_digest for r in records.where("page_id = 2").collect()} == {base64.b32encode(hashlib.sha1(b"same").digest()).decode()}
    web_archive.write_index(records, index)
    assert web_archive.read_index(spark, index).join(records, ["file", "offset"]).count() == 5
    assert [bytes(r["payload"]) for r in web_archive.look_up(spark, archives, index, "http://a.example.com/")] == [b"same"]


def test_archives_are_plain_gzip_but_for_a_last_line_feed():
    members = [zlib.compress(os.urandom(n), wbits=31) for n in (0, 5000, 90, 20_000)]
    rows = list(shards.cut_at_line_feeds(members, 3000))
    assert len(rows) > 1 and b"".join(row + b"\n" for row in rows) == b"".join(members) + b"\n"


def test_similar_groups_equal_brute_force(docs):
    sets = {}
    for i, text in texts(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in signature_tree.similar_groups(docs).collect()}
    for i, own in sets.items():
        if i is not None:
            linked = [j for j, other in sets.items() if j is not None and own and 100 * len(own & other) >= 80 * len(own | other)]
            assert got[i] == (len(own), min([i, *linked]))
    assert signature_tree.keep_one_of_each(docs).where("doc_id IN (3, 4, 5, 6, 7, 8)").count() == 3


def test_personal_data_by_form_and_context(spark, docs):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [k for k, _, _ in found[11]] == ["email", "ip", "phone"] and found[0] == []
    cued = [(i, f"{prose(i, 9)} you can reach me at user{i}@mail.example.com today") for i in range(8)]  # made-up addresses
    cued += [(8, "so you can reach me at user8_at_mail, bye"), (9, "room 1234 is free")]
    rows = spark.createDataFrame([(*r, "en", "s", "x") for r in cued], DOCS)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[8] == "so you can reach me at <context>, bye" and masked[9] == cued[9][1] and "<email> today" in masked[0]


def test_short_cues_are_learned(spark):
    cued = [(i, f"{prose(i, 9)}\nEmail: user{i}@mail.example.com\n{prose(i, 5)} name{i} Tel. +1 212 555 01{i}0") for i in range(10, 20)]  # made-up contacts
    cued += [(20, "Email: user20_at_mail"), (21, f"{prose(1, 5)} other Tel. 5550199 bye"), (22, "Tel. (212) 555-0199, bye"), (23, "Tel. 0207 946 0958 bye"), (24, "Email: somebody, bye")]
    rows = spark.createDataFrame([(*r, "en", "s", "x") for r in cued], DOCS)
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind == "context"] for r in personal_data.find_personal_data(rows).join(rows.select("doc_id", "text"), "doc_id").collect()}
    assert found[20] == ["user20_at_mail"] and found[21] == ["5550199"] and found[10] == []
    assert (found[22], found[23], found[24]) == (["(212) 555-0199"], ["0207 946 0958"], ["somebody"])


def test_outliers_go_and_ordinary_texts_stay(spark):
    good = [(i, prose(i, 50 + i), "en", "web", "x") for i in range(80)]
    bad = [(100, " ".join(w + "$$$" for w in prose(5, 60).split()), "en", "web", "x"), (101, "a b c d e " * 20, "en", "web", "x"), (102, None, None, None, None)]
    rows = stored(spark.createDataFrame(good + bad, DOCS), "judged")
    assert {r.doc_id for r in outliers.judge_documents(rows).where("NOT kept").collect()} == {100, 101, 102}
    assert outliers.keep_ordinary(rows).columns == rows.columns and outliers.keep_ordinary(rows).count() == 80


def test_nearest_vectors_recall(spark):
    x = np.random.default_rng(3).normal(size=(600, 16))
    x[50:60] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = sum(len(set(np.lexsort((np.arange(600), -np.where(np.arange(600) == q, -9, (unit @ unit[q]).round(12))))[:5]) & set(found)) for q, found in got.items())
    assert got[0] == [50, 51, 52, 53, 54] and len(got) == 12 and hits >= 0.9 * 60


def test_few_and_tied_vectors(spark):
    x = np.random.default_rng(4).normal(size=(6, 64))
    few = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(few, few).groupBy("query_id").count().where("count = 5").count() == 6
    copies = [(i, [float(v * (i + 1)) for v in x[0]]) for i in range(400)]
    tied = spark.createDataFrame(copies, "vec_id long, embedding array<double>")
    got = neighbours.nearest(tied, tied.where("vec_id IN (0, 300)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]
    assert neighbours.nearest(few.limit(0), few).count() == 0


def test_licenses_are_found_anywhere(spark):
    rows = [(0, None), (1, ""), (2, f"{prose(1, 50)}\nReleased under the MIT License. {prose(2, 50)}"), (3, "A licence to sing."), (4, "licensed under the apache license version 2.0")]
    docs = spark.createDataFrame([(*r, "en", "s", "x") for r in rows], DOCS)
    assert {(r.doc_id, r.license) for r in licenses.scan_licenses(docs, licenses.notices(spark)).collect()} == {(2, "MIT"), (4, "Apache-2.0")}


def test_every_notice_names_its_own_license(spark):
    wrapped = [(i, f"{prose(i, 30)} {notice.replace(' ', chr(10))} {prose(i, 30)}", "en", "s", "x") for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame(wrapped, DOCS), licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert {"BSD-3-Clause", "MPL-2.0", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "GPL-2.0-or-later", "ISC", "CC0-1.0", "Unlicense"} <= {r.license for r in found}


def test_notices_without_usual_words_are_found(spark):
    given = spark.createDataFrame([("own", "Everybody may copy these pages as often as they like")], "license string, notice string")
    docs = spark.createDataFrame([(1, "So: everybody may copy\nthese pages as often as they like!", "en", "s", "x"), (2, prose(1, 50), "en", "s", "x")], DOCS)
    assert [r.doc_id for r in licenses.scan_licenses(docs, given).collect()] == [1]
    assert licenses.scan_licenses(docs, given.limit(0)).count() == 0


def test_preferences_share_a_prompt_and_mask_answers(spark):
    turns = "array<struct<role:string,text:string>>"
    rows = [(1, [("user", "q"), ("assistant", "good")], [("user", "q"), ("assistant", "bad")]), (2, None, [("user", "q")]), (3, [("user", "q")], [("user", "q")])]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert got[1].prompt == "<|user|>\nq\n" and [got[1].chosen[s.start : s.end] for s in got[1].chosen_mask] == ["good"]
    assert [got[1].rejected[s.start : s.end] for s in got[1].rejected_mask] == ["bad"]
    assert (got[2].prompt, got[2].chosen, got[3].chosen, got[3].shared_turns) == ("", "", "", 1)


def test_empty_tables(spark):
    none = stored(spark.createDataFrame([], DOCS), "empty")
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert signature_tree.similar_groups(none).count() == 0
    assert outliers.judge_documents(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert packing.pack_pieces(stored(packing.token_pieces(none, path("word_bpe_49k.json")), "pieces")).count() == 0
    folder = new_folder(spark, "store")
    token_store.write_tokens(none, folder, path("byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, folder).count() == 0
