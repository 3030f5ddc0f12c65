"""Each operator against a plain version, on made-up texts with odd rows, and on an empty table."""

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shoplens.llm import (
    curve_shards, decontamination, jaccard_join, licence_scan, licence_texts, personal_data, quality, repeated_passages,
    sentence_pieces, transcripts, web_archive,
)
from shoplens.session import scratch_path

from tests.llm.corpus import documents, texts

WORD = re.compile("[^\x20\x09-\x0D]+")


def _rows(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_near_duplicates(spark):
    sets = {}
    for i, text in texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert len(links) > 10
    assert _rows(jaccard_join.near_duplicates(documents(spark))) == {i: (len(s), first[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(documents(spark, [])).count() == 0


def test_texts_that_share_much_without_links_meet_once(spark, monkeypatch):
    """A large family of such texts must not become a row for each shared shingle of each pair."""
    monkeypatch.setattr(jaccard_join, "LIST", 7)  # lists are compared in parts
    sets = {k: {*range(20), *range(100 * k, 100 * k + (2 if k % 9 else 30))} for k in range(1, 41)}
    rows = [(t, k, len(s) * 16 + 1, 1) for k, s in sets.items() for t in s if t < 20]
    shared = spark.createDataFrame(rows, "token long, node long, size long, leader long")
    marks = spark.createDataFrame([(k, tuple(jaccard_join._marks(np.array(sorted(s), np.uint64)).tolist())) for k, s in sets.items()],
                                  jaccard_join.NODES_SCHEMA.replace("doc_id long, n_shingles long, ", ""))
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")  # linked before
    found = jaccard_join._between_groups(shared, groups, marks).collect()
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if (a, b) != (1, 2) and (a % 9 > 0) == (b % 9 > 0)]
    likely = [(a, b) for a, b in pairs if 7 * len(sets[a] ^ sets[b]) <= len(sets[a]) + len(sets[b])]
    assert len(likely) > 500 and {(r.a, r.b) for r in found} >= set(likely)
    assert len(found) == len({(r.a, r.b) for r in found}) <= len(pairs) and {r.shared for r in found} == {20}


def test_pairs_that_meet_in_several_lists_are_one_row(spark):
    """Their shared shingles count in full, though each list holds only some of them.  Long texts
    that stand in one list by different shingles, and whose bitmaps are too full to tell, share none."""
    near = range(1, 31)
    sets = {k: {*range(20), 100 * k} for k in near} | {k: set(range(k * 10_000, k * 10_000 + 1_000)) for k in range(31, 35)}
    rows = [(t, k, len(s) * 16 + 1, t % 5) for k, s in sets.items() for t in s if t < 20 or k > 30 and t % 10_000 == 0]
    rows += [(t, 40, 16 * 9_000 + 1, 0) for k in range(31, 35) for t in [k * 10_000]]
    sets[40] = set(range(400_000, 409_000))
    shared = spark.createDataFrame(rows, "token long, node long, size long, leader long")
    marks = spark.createDataFrame([(k, tuple(jaccard_join._marks(np.array(sorted(s), np.uint64)).tolist())) for k, s in sets.items()],
                                  jaccard_join.NODES_SCHEMA.replace("doc_id long, n_shingles long, ", ""))
    groups = spark.createDataFrame([], "node long, component long")
    found = jaccard_join._between_groups(shared, groups, marks).collect()
    assert sorted((r.a, r.b, r.shared) for r in found) == [(a, b, 20) for a, b in itertools.combinations(near, 2)]


def test_texts_of_different_groups_are_dealt_out_once(spark, capsys):
    """Rows with all that is known of a text are wide: they go straight to the place where they are
    compared, also where no table is small enough to be sent to every task."""
    shared = spark.createDataFrame([(t, k, 20 * 16 + 1, 1) for k in range(1, 5) for t in range(20)],
                                   "token long, node long, size long, leader long")
    marks = spark.createDataFrame([(k, (0,) * len(jaccard_join.MARKS)) for k in range(1, 5)],
                                  jaccard_join.NODES_SCHEMA.replace("doc_id long, n_shingles long, ", ""))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = jaccard_join._between_groups(shared, spark.createDataFrame([], "node long, component long"), marks)
        found.explain()
        assert len(found.collect()) == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    dealt = re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
    assert sorted(dealt) == ["block", "leader"]  # the latter only counts the rows of each list


def test_repeated_passages(spark):
    words = {i: WORD.findall(t or "") for i, t in texts()}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert sum(e[1] for e in expected.values()) > 500
    assert _rows(repeated_passages.remove_repeats(documents(spark))) == expected
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0


def test_statistics_and_learned_rules(spark):
    found = {r.doc_id: r for r in quality.text_statistics(documents(spark)).collect()}
    for i, text in texts():
        w = WORD.findall(text or "")
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    # Made-up labels: texts with many symbols are poor.  Learned on some, checked on others.
    rows = [(i, " ".join(f"w{(i * 7 + k) % 97}{'#' if i % 3 == 0 else ''}" for k in range(60 + i % 40))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    kept = _rows(quality.judge_quality(documents(spark, rows), labels).select("doc_id", "kept"))
    assert all(kept[i][0] == (i % 3 > 0) for i in range(1, 600, 2))
    assert quality.judge_quality(documents(spark, []), labels).count() == 0
    assert quality.judge_quality(documents(spark), labels.limit(0)).where("kept = base_failed").count() == 0


def test_leaks_with_substituted_words(spark):
    items = [(1, texts(5, seed=8)[0][1].split()[:20]), (2, [f"q{k}" for k in range(40)]), (3, ["short", "item"])]
    changed = [w if k % 7 else "other" for k, w in enumerate(items[1][1])]
    rows = [*texts(), (700, "intro " + " ".join(items[1][1]).upper() + "."), (701, " ".join(["before", *changed, "after"])),
            (702, " ".join(items[0][1])), (703, " ".join(items[1][1][:9])), (704, "short item")]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (4, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(700, 2), (701, 2), (702, 1)}
    assert decontamination.find_leaks(documents(spark), benchmark.limit(0)).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@x-y.example.com or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111 tel +1 (555) 010-9999 é@ü"
    spans = personal_data.find_patterns(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "a.b@x-y.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = [(i, f"word{i} filler{i} zephyrine{i % 2} writes from boss@corp.example today{i} and more{i}") for i in range(12)]
    rows += [(100 + i, f"an ordinary text {i} writes from home and rests") for i in range(200)] + [(400, None), (401, "")]
    found = _rows(personal_data.find_personal_data(documents(spark, rows)).select("doc_id", "n_email", "base_sha256", "spans"))
    assert found[400] == found[401] == (0, hashlib.sha256(b"").hexdigest(), "")
    assert found[150][2] == "" and found[3][0] == 1
    clean = _rows(personal_data.sanitise(documents(spark, rows)).select("doc_id", "text"))
    assert "boss@" not in clean[3][0] and "zephyrine" not in clean[3][0] and "word3" in clean[3][0]
    assert clean[150][0] == rows[62][1] and clean[400][0] is None
    assert personal_data.sanitise(documents(spark, [])).count() == 0


def test_terms_that_meet_an_entity_once_or_twice(spark):
    # Made-up names and addresses.
    rows = [(i, f"an ordinary text {i % 50} speaks of harvest{i % 9} and rests") for i in range(300)]
    rows += [(400, "an ordinary text of quillon and ann@one.example speaks of harvest1"), (401, "ordinary ostrava rests, bob@two.example"),
             (402, "bob@two.example speaks: ostrava"), *((k, "an ordinary copy of yvaine, eve@six.example") for k in range(500, 506))]
    clean = _rows(personal_data.sanitise(documents(spark, rows)).select("doc_id", "text"))
    assert clean[400][0] == "an ordinary text of [TERM] and [EMAIL] speaks of harvest1"
    assert not any(name in clean[i][0] for i, name in ((401, "ostrava"), (402, "ostrava"), (500, "yvaine"), (505, "yvaine")))
    assert "ordinary" in clean[401][0] and "speaks" in clean[402][0] and clean[7][0] == rows[7][1]


def test_disclosing_terms_are_marked_wherever_they_stand(spark):
    # Made-up names and addresses.
    rows = [(i, f"é 🙂 an ordinary text {i % 50} speaks of harvest{i % 9} and rests") for i in range(300)]
    far = "é 🙂 " + "an ordinary text speaks and rests " * 5
    rows += [(400 + i, f"ordinary Quillon, ann@one.example {'rests ' * i}") for i in range(4)]
    rows += [(410, f"quillon: ann@one.example {far}QUILLON rests"), (411, f"{far}quillon! quillon@two.example"), (412, "quillons rest")]
    clean = _rows(personal_data.sanitise(documents(spark, rows)).select("doc_id", "text"))
    assert clean[410][0] == f": [EMAIL] {far} rests" and clean[411][0] == f"{far}! [EMAIL]" and clean[412][0] == "quillons rest"
    found = _rows(personal_data.find_personal_data(documents(spark, rows)).select("doc_id", "spans"))
    assert found[411][0] == f"email:{len(far) + 9}:{len(far) + 28},remove:{len(far)}:{len(far) + 7}"


def test_pieces_match_the_library_and_decode(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentence_pieces.UnigramModel(path)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # unigram, with the scores that the operator uses
    for piece, score in zip(proto.pieces, model.scores, strict=True):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    plain = [t for _, t in texts() if t and "▁" not in t and "\x00" not in t and len(t) < 10_000]
    ours = model.encode_all(plain)
    total = lambda ids: sum(model.scores[i] for i in ids)
    assert all(abs(total(a.tolist()) - total(b)) < 1e-2 for a, b in zip(ours, library.encode(plain), strict=True))
    units = [u for u in list(model.known)[:500]]
    assert all(np.array(model.segment(u), np.int32).tobytes() == model.known[u] for u in units)
    found = sentence_pieces.encode_documents(documents(spark), path)
    assert found.where("text is not null and not decodes").count() == 0
    assert found.where("text is null").first().token_ids is None


def test_shards(spark):
    cells = spark.createDataFrame(list(itertools.product(range(4), repeat=3)), "a int, b int, c int")
    walk = cells.withColumn("at", curve_shards.hilbert_position([F.col(x) for x in "abc"], 2)).orderBy("at").collect()
    assert [r.at for r in walk] == list(range(64))
    assert all(abs(x.a - y.a) + abs(x.b - y.b) + abs(x.c - y.c) == 1 for x, y in zip(walk, walk[1:]))
    shards = curve_shards.assign_shards(documents(spark), 8, ["source", "lang", "n_chars"]).collect()
    slots = collections.defaultdict(list)
    for r in shards:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(shards) == len(texts())
    assert curve_shards.assign_shards(documents(spark, []), 8, ["source"]).count() == 0


def test_licences(spark):
    mit = licence_texts.LICENCE_TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,")), (2, "some code\nReleased under the MIT Licence\nmore"),
            (3, "MIT"), (4, None), (5, ""), (6, "(c) 2020 Someone")]
    known = spark.createDataFrame(licence_texts.LICENCE_TEXTS, "license_id string, text string")
    found = _rows(licence_scan.scan_licences(documents(spark, rows), known))
    assert found == {1: (["MIT"], True), 2: (["MIT"], False), **{i: ([], False) for i in (3, 4, 5, 6)}}


def test_texts_and_notices_of_common_licences(spark):
    known = licence_texts.LICENCE_TEXTS
    text = lambda name: max((t for i, t in known if i == name), key=len)
    wanted = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only"]
    rows = [(i, "Copyright (c) 2020 Someone\nAll rights reserved.\n\n" + text(name)) for i, name in enumerate(wanted)]
    bullets = text("BSD-3-Clause").partition("\n")[2].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    notices = {"BSD-3-Clause": "Licensed under the BSD 3-Clause License.", "MPL-2.0": "released under the Mozilla Public License, v. 2.0",
               "GPL-2.0-only": "This program is licensed under the GNU GPL, version 2.", "GPL-2.0-or-later": "SPDX-License-Identifier: GPL-2.0-or-later"}
    rows += [(20, bullets), *((30 + k, f"some code\n{notice}\nmore") for k, notice in enumerate(notices.values()))]
    found = _rows(licence_scan.scan_licences(documents(spark, rows), spark.createDataFrame(known, "license_id string, text string")))
    assert [found[i] for i in range(len(wanted))] == [([name], True) for name in wanted]
    assert found[20] == (["BSD-3-Clause"], True) and [found[30 + k] for k in range(4)] == [([name], False) for name in notices]


def test_archives(spark):
    body = "<p>made up page</p>" * 20
    rows = [(5, "http://a.example/x y", body), (3, None, body), (9, "http://b.example", None), (7, "u", "short"), (8, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, scratch_path(spark, "test-warc"))
    found = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("response", None), 9: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    record = next(web_archive.members(__import__("io").BytesIO(web_archive.record_bytes(1, "u", b"abc", None, "2020-01-01T00:00:00Z"))))
    with pytest.raises(ValueError):
        web_archive.parse_record(record.replace(b"abc", b"abd"))


def test_roles_of_unmarked_lines(spark):
    # Made-up chats; learned on some, checked on others that lose a marker now and then.
    def chat(i: int, drop: bool):
        turns = [("user", f"what is {i} plus {k}?") for k in range(3)]
        turns = [x for k, t in enumerate(turns) for x in (t, ("assistant", f"it is {i + k}, and here is why.\nstep {k}"))]
        names = {"user": ["User", "Anna"][i % 2], "assistant": ["Assistant", "Ben"][i % 2]}
        lines = [("" if drop and k == 2 else names[r] + ": ") + t for k, (r, t) in enumerate(turns)]
        return "\n".join(lines), [r for r, t in turns for _ in t.split("\n")], [n == 0 for _, t in turns for n in range(t.count("\n") + 1)]

    model = transcripts.fit_roles([chat(i, i % 4 == 0) for i in range(200)])
    rows = [(str(i), chat(i, True)[0]) for i in range(200, 220)] + [("none", None), ("empty", "")]
    found = _rows(transcripts.parse_transcripts(spark.createDataFrame(rows, "transcript_id string, text string"), model))
    assert found["none"] == found["empty"] == (0, [], "")
    right = sum(found[str(i)][1] == ["user", "assistant"] * 3 for i in range(200, 220))
    assert right >= 18
