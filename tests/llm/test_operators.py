"""Each operator against a brute-force version, an exact round trip or planted cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from sentimill.llm import boilerplate, decontaminate, outliers, pieces, private_data, secrets, simhash, threads, toxicity, url_filter

WORDS = ["river", "stone", "cloud", "paper", "green", "music", "north", "table", "light", "seven", "ocean", "bread"]


def _prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 4)  # so that groups are dealt out over several tasks
    texts = [_prose(i // 4, 60) + " end" * (i % 4) for i in range(80)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= simhash.RADIUS
    root = np.arange(len(texts))
    for _ in texts:
        root = np.where(near, root[None, :], len(texts)).min(axis=1)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{int(m):016x}", int(r)) for i, (m, r) in enumerate(zip(marks, root, strict=True))}
    assert len(set(root)) < len(texts) - 10


def test_benchmark_words_equal_brute_force(spark):
    items = [_prose(1, 30), _prose(2, 10), "short item", None, ""]
    texts = [_prose(9, 200) + " " + items[0][30:120] + ", " + _prose(8, 30), _prose(2, 10).upper(), "A short, item!", "clean", None]
    windows = {w.strip().decode(): i for i, item in enumerate(items) for w in decontaminate.item_windows(item, 10)}
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for start in range(len(words)):
            for window, item in windows.items():
                size = window.count(" ") + 1
                if " ".join(words[start : start + size]) == window:
                    hit.update(range(start, start + size))
                    found.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontaminate.find_benchmark_text(docs, benchmark, ["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
    assert expected[0][1] > 0 and expected[1][1] == 10 and expected[2][1] == 2


def test_lines_on_many_sites_stay_once(spark):
    shared, local = "This notice is on every site.", "This line is on two sites only."
    rows = [(i, f"site{i}", f"{shared}\nOwn words of page number {i}.\n{local if i < 2 else ''}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in boilerplate.remove_boilerplate(docs).collect()}
    assert got[0] == (rows[0][2], 0)
    assert all(got[i] == (rows[i][2].removeprefix(shared + "\n"), 1) for i in range(1, 5))


def _segmentations(lattice, text):
    known = {content.decode(): i for i, content in enumerate(lattice.content) if content and i not in lattice.byte_ids.values()}

    def cut(rest):
        if not rest:
            return [()]
        return [(known[rest[:n]], *tail) for n in range(1, len(rest) + 1) if rest[:n] in known for tail in cut(rest[n:])]

    return cut(" " + text)


@pytest.mark.parametrize("text", ["the cat", "on, in it", "abc 12."])
def test_best_segmentations_equal_brute_force(text):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice, model = pieces.PieceLattice(path, 6), SentencePieceProcessor(model_file=path)
    scores = sorted((sum(map(model.get_score, ids)) for ids in _segmentations(lattice, text)), reverse=True)[:6]
    ids, score, others = lattice.encode(text)
    assert [score, *(other for other, _ in others)] == pytest.approx(scores)
    for other, changes in others:
        changed = list(ids)
        for start, end, new in reversed(changes):
            changed[start:end] = new
        assert lattice.decode(changed) == text and sum(map(model.get_score, changed)) == pytest.approx(other)


def test_pieces_round_trip(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(odd_docs, path, ["doc_id"])
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path, ["doc_id"]).collect()}
    assert decoded == {r.doc_id: r.text for r in odd_docs.collect()}


def test_obfuscated_insults_are_found(spark):
    # Made-up texts; "grubnik" stands in for an insult.
    clean = [(_prose(i, 40), 0) for i in range(60)]
    toxic = [(_prose(i, 40) + " you grubnik", 1) for i in range(100, 120)]
    labelled = spark.createDataFrame(clean + toxic, "text string, toxic int")
    model = toxicity.train(labelled, labelled)
    hidden = ["grubnik", "what a gru8nik", "grub.n.i.k", "g r u b n i k !", "GRUBNIIIIK", _prose(7, 50), ""]
    docs = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all(scores[i] >= 0.7 for i in range(5)) and scores[5] < 0.1 and scores[6] < 0.1


def test_insults_disguised_at_their_end_are_found(spark):
    # Made-up texts; "zat" and "uss" stand in for short insults.
    clean = [(_prose(i, 40), 0) for i in range(60)]
    toxic = [(f"{_prose(i, 40)} you {'zat' if i % 2 else 'uss'}", 1) for i in range(100, 140)]
    labelled = spark.createDataFrame(clean + toxic, "text string, toxic int")
    model = toxicity.train(labelled, labelled)
    hidden = ["za+", "what a u$$", "u$$!!", "(za+).", "zat!", "stone! river$ green+"]
    docs = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all(scores[i] >= 0.7 for i in range(5)) and scores[5] < 0.1


def test_identifiers_and_disclosing_terms(spark):
    # Made-up contacts.
    text = "Mail a.b@c.example.org, +49 (30) 1234567, 10.0.0.255, 10.0.0.256 or card 4111 1111 1111 1111."
    found = [(kind, text[start:end]) for kind, start, end in private_data.identifiers(text)]
    assert found == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"),
    ]
    beside = [f"{_prose(i, 12)} zanzibar boss@firm.example.com {_prose(i + 50, 12)}" for i in range(6)]
    texts = beside + [_prose(i, 30) for i in range(200, 400)] + ["Zanzibar alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in private_data.find_private_data(docs, ["doc_id"], sanitised=True).collect()}
    assert rows[206].sanitised_text == "<term> alone"
    assert rows[0].sanitised_text.count("<term>") == 1 and "<email>" in rows[0].sanitised_text
    assert all(not rows[i].private_spans for i in range(6, 206))


def test_secrets_by_form_and_by_randomness(spark):
    # Made-up credentials.
    rng = random.Random(3)
    key = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    texts = [
        f'é password = "{"".join(rng.choices("0123456789abcdef", k=12))}" then AKIA{"Q7" * 8} and secret: ab',
        f"see {key} here", "the " + "_".join(WORDS[:5]) + " identifier", *(f"call {a}_{b}_value now" for a in WORDS for b in WORDS),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secret_spans] for r in secrets.find_secrets(docs, ["doc_id"]).collect()}
    assert [kind for kind, _ in rows[0]] == ["assign", "access"] and rows[0][0][1].startswith("password = ")
    assert rows[1] == [("random", key)]
    assert rows[2] == []


def test_terms_far_from_a_rare_identifier_disclose_it(spark):
    # Made-up contact, named in one text only.
    texts = [f"Dear Zanzibar, {_prose(1, 40)} boss@firm.example.com"] + [_prose(i, 30) for i in range(2, 1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.private_spans for r in private_data.find_private_data(docs, ["doc_id"]).collect()}
    assert [texts[0][s.start : s.end] for s in rows.pop(0) if s.kind == "term"] == ["Dear", "Zanzibar"]
    assert not any(rows.values())


def test_every_identifier_of_a_text_is_learnt_from(spark):
    # Made-up credentials; the first identifier of each text has none of the pairs of the later ones.
    rng = random.Random(4)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz_", k=30)) for _ in range(200)]
    name = "_".join(WORDS[:5])
    texts = [f"zyxwvutsrqponmlkjihgfedcba_z {name} password={key}" for key in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, ["doc_id"]).collect()
    assert all([s.kind for s in row.secret_spans] == ["assign"] for row in found)


def test_statistics_and_outliers(spark):
    prose = [(i, _prose(i, 80 + i), "en", "site") for i in range(60)]
    junk = [(100, " ".join(f"{w}###" for w in _prose(5, 90).split()), "en", "site"), (101, "too short", "en", "site"), (102, "a b c " * 40, "en", "site")]
    docs = spark.createDataFrame(prose + junk, "doc_id long, text string, lang string, source string")
    stats = outliers.text_statistics(docs)
    rows = {r.doc_id: r for r in stats.collect()}
    assert (rows[102].n_words, rows[102].n_repeat_words, rows[102].base_failed) == (120, 120, True)
    assert rows[101].base_failed and rows[100].n_symbols == 270
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(stats.where("NOT base_failed"), ["lang", "source"]).collect()}
    assert not kept.pop(100) and all(kept.values())


def test_each_kind_of_junk_is_an_outlier(spark):
    # Made-up junk, each text odd in one statistic only.
    def words(size):
        return " ".join("".join(random.Random(i).choices("abcdefghij", k=size)) for i in range(100))

    lines = _prose(3, 100).split()
    junk = {
        "long words": words(40),
        "short words": words(2),
        "symbols": _prose(1, 100).replace(" ", " #"),
        "repeated words": words(5) + " " + "river stone cloud paper green music north table " * 10,
        "repeated lines": "\n".join(["ocean", *(" ".join(lines[i : i + 9]) + "\nocean" for i in range(0, 99, 9))]),
    }
    rows = [(str(i), words(5 + i % 2)) for i in range(60)] + list(junk.items())
    docs = spark.createDataFrame([(*row, "en", "site") for row in rows], "doc_id string, text string, lang string, source string")
    stats = outliers.text_statistics(docs).where("NOT base_failed")
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(stats, ["lang", "source"]).collect()}
    assert {name for name, stays in kept.items() if not stays} == set(junk)


def test_replies_are_linked_through_quotes(spark):
    mail = [
        (1, 1, "f", "First question?\nSecond line."), (2, 2, "f", "> First question?\n\nAn answer."),
        (3, 3, "f", "> > first  question?\n> An answer.\nThanks."), (4, 4, "f", "Unrelated."), (5, 5, "g", "> An answer.\nOther forum."),
        (6, 6, "f", "> lost mail\n> > Second line.\nLate reply."),
    ]
    rows = threads.build_conversations(spark.createDataFrame(mail, "message_id long, sent long, forum string, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.parent_id) for r in rows] == [
        (1, 0, 1, None), (1, 1, 2, 1), (1, 1, 6, 1), (1, 2, 3, 2), (4, 0, 4, None), (5, 0, 5, None),
    ]
    assert [r.text for r in rows if r.message_id in (3, 6)] == ["Late reply.", "Thanks."]


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "www.a.com", "/en/")]
    urls = ["http://B.com/x", "https://m.a.com/en/1?q", "http://www.a.com/en/1", "http://spam.org", "http://bad-spam.org/#/a", "com/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, ["page_id"], rules, ["spam.org"]).collect()}
    assert rows == {
        0: ("b.com", "/x", "com/", "allow"), 1: ("m.a.com", "/en/1", "a.com/en/", "block"),
        2: ("www.a.com", "/en/1", "www.a.com/en/", "allow"), 3: ("spam.org", "", None, "block"),
        4: ("bad-spam.org", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda raw: len(raw))
    arrays = url_filter.digest_arrays(["aa", "bb", "c"])
    assert url_filter.members(arrays, ["bb", "cc", "c", "d"]).tolist() == [True, False, True, False]
