"""The training-data operators against brute force, on small made-up texts with odd rows."""

import datetime as dt
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from spanline.llm import (decontamination, language, licenses, packing, quality, repeated_phrases, similarity, text_scores,
                          token_files, url_filters)

SCHEMA = "doc_id long, text string, lang string, score string, n_words string, kept string, group string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, repeated lines, odd white space and empty texts."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeimnorstué") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, base = prose(60), prose(220)
    texts = [None, "", " \n\t ", "Word", "two words", "x" * 50_000, "a  b \n\n c  ", "end <|endoftext|> of", "é  　 ü "]
    texts += [" ".join(prose(draw.randint(1, 400))) for _ in range(25)]
    texts += [" ".join(prose(30) + passage + prose(30)) for _ in range(5)] + [" ".join(base)] * 4
    for _ in range(8):
        near = list(base)
        for _ in range(draw.randint(1, 9)):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        texts.append(" ".join(near))
    return texts + ["The same LINE here.\n" * 30, "MIT License, apache license; CC-BY and cc by cc by", " ".join(prose(9000))]


TEXTS = dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "xy", "s", "w", "k", "g") for k, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def small(text):
    return (text or "").translate({k: k + 32 for k in range(65, 91)})


def test_token_files_round_trip(documents, nothing):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got, start = by_id(token_files.read_token_files(token_files.write_token_files(documents, VOCABULARY))), 0
    for doc_id, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(nothing, VOCABULARY)).count() == 0


def test_packed_ids_of_every_width():
    ids = np.random.default_rng(0).integers(0, 100_000, 99_999).astype("<u4")
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


def test_packing_is_gapless_and_tight(documents, nothing):
    rows = packing.pack_documents(documents, VOCABULARY).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= packing.SEQUENCE
    assert {row.doc_id for row in rows} == set(TEXTS)
    assert len(sequences) <= -(-sum(row.length for row in rows) // packing.SEQUENCE) + 1
    assert packing.pack_documents(nothing, VOCABULARY).count() == 0


def test_quality_counts(documents, nothing):
    got = by_id(quality.measure(documents))
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[doc_id])[1:6] == expected
    assert quality.measure(nothing).count() == 0


def test_compression_bands_reject_both_ends():
    noise = random.Random(1).randbytes(5000)
    assert not quality.in_band(5000, 5000) and not quality.in_band(5000, 50) and quality.in_band(5000, 2300)
    assert not quality.in_band(len(noise), len(zstandard.compress(noise)))


def test_random_letters_are_rejected_and_prose_is_kept(spark, data_dir):
    draw = random.Random(2)
    # Words of random letters, made up for the test.
    words = lambda letters, size: " ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(size))[:size]
    noise = [words(letters, size) for letters in ("abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz0123456789")
             for size in (2048, 4000, 6000, 32_768, 100_000)]
    got = quality.measure(spark.createDataFrame(list(enumerate(noise)), "doc_id int, text string")).collect()
    assert not any(row.kept or row.base_failed for row in got)
    prose = quality.quality_rules(spark, os.path.join(data_dir, "sf0.01")).where("not base_failed").collect()
    assert len(prose) > 800 and all(row.kept for row in prose)


def test_repeated_windows_are_removed(documents, nothing):
    got, seen, removed = by_id(repeated_phrases.without_repeats(documents, "had", "lost")), set(), 0
    for doc_id, text in TEXTS.items():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - repeated_phrases.WINDOW + 1):
            window = tuple(words[k : k + repeated_phrases.WINDOW])
            if window in seen:
                gone |= set(range(k, k + repeated_phrases.WINDOW))
            seen.add(window)
        row = got[doc_id]
        assert (row.had, row.lost) == (len(words), len(gone))
        assert WORD.findall(row.text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or row.text == text
        removed += len(gone)
    assert removed > 1000 and repeated_phrases.without_repeats(nothing).count() == 0


def test_documents_meet_only_the_recurring_phrases_that_they_hold(spark):
    draw = random.Random(5)
    # Words of random letters, made up for the test.
    words = lambda: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(40)]
    first, second = words(), words()
    texts = [" ".join(words() + passage + words()) for passage in (first, first, second, second, [])]
    got = repeated_phrases.confirmed_phrases(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    phrases = {row.doc_id: set(row.phrases) for row in got.collect()}
    assert phrases.keys() == {0, 1, 2, 3} and phrases[0] == phrases[1] and phrases[2] == phrases[3]
    assert not phrases[0] & phrases[2]


def test_similar_classes_match_all_pairs(documents, nothing):
    sets = {}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(small(text))
        sets[doc_id] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {doc_id: doc_id for doc_id in TEXTS}
    for a in TEXTS:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {k: (row.n_shingles, row.component_id) for k, row in by_id(similarity.similar_classes(documents)).items()}
    assert got == {k: (len(sets[k]), root[k]) for k in TEXTS}
    assert similarity.similar_classes(nothing).count() == 0


def test_text_scores_match_a_plain_model(documents, nothing):
    texts = {k: small(t).encode() for k, t in TEXTS.items()}
    training = {k: t for k, t in texts.items() if k % 3}
    followers = {}
    for text in training.values():
        text = b"\xff" * text_scores.ORDER + text + b"\xff"
        for at in range(text_scores.ORDER, len(text)):
            for k in range(text_scores.ORDER + 1):
                followers.setdefault(text[at - k : at], Counter())[text[at]] += 1
    words = Counter(w for t in training.values() for w in [*t.split(), None])
    total = sum(words.values())

    def plain(text):
        text, score = b"\xff" * text_scores.ORDER + text + b"\xff", 0.0
        for at in range(text_scores.ORDER, len(text)):
            excluded = set()
            for k in range(text_scores.ORDER, -1, -1):
                left = {b: n for b, n in followers.get(text[at - k : at], {}).items() if b not in excluded}
                whole = sum(left.values()) + len(left)
                if text[at] in left:
                    score += math.log10(left[text[at]] / whole)
                    break
                score += math.log10(len(left) / whole) if left else 0
                excluded |= set(left)
            else:
                score -= math.log10(256 - len(excluded))
        return score

    got = by_id(text_scores.score(documents, documents.filter("doc_id % 3 != 0")))
    for doc_id, text in texts.items():
        row, tokens = got[doc_id], [*text.split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in tokens))
        assert row.score == pytest.approx(plain(text))
    untrained = by_id(text_scores.score(documents, nothing))
    assert untrained[4].score == pytest.approx(-10 * math.log10(256))
    assert text_scores.score(nothing, documents).count() == 0


def test_rare_strings_are_joined(documents, monkeypatch):
    training = documents.filter("doc_id % 3 != 0")
    expected = by_id(text_scores.score(documents, training))
    monkeypatch.setattr(text_scores, "FREQUENT", 2.0**-9)
    monkeypatch.setattr(text_scores, "BLOCK", 500)
    for doc_id, row in by_id(text_scores.score(documents, training)).items():
        assert tuple(row) == pytest.approx(tuple(expected[doc_id]))


def test_contexts_stay_long_when_strings_are_many(spark):
    """Random characters, made up for the test, with nearly nine million different strings of five bytes."""
    characters = np.r_[33:65, 91:127].astype(np.uint8)
    text = np.random.default_rng(5).choice(characters, 9_000_000).tobytes().decode()
    training = spark.createDataFrame([(at, text[at : at + 500_000]) for at in range(0, len(text), 500_000)], "doc_id int, text string")
    piece = spark.createDataFrame([(1, text[1000:3000])], "doc_id int, text string")
    # Few bytes followed each context of four bytes, but some 24 each of three.
    assert text_scores.score(piece, training).first().score > -2000 * 0.8


def test_languages_by_held_out_accuracy(spark, data_dir, nothing):
    folder = os.path.join(data_dir, "sf0.01")
    rows = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held_out = [row.lang == row.lang_pred for row in rows.where("held_out and lang is not null and length(text) > 40").collect()]
    assert len(held_out) > 100 and sum(held_out) >= 0.98 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "a")], "doc_id int, text string")
    known = language.Profiles(["xy"], np.ones((1, language.RUNS), np.float32))
    assert [row.lang_pred for row in language.predict(odd, known).orderBy("doc_id").collect()] == ["und", "und", "und", "xy"]
    assert language.learn(nothing).languages == []


def test_license_places(documents, nothing):
    got = by_id(licenses.scan(documents))
    for doc_id, text in TEXTS.items():
        words, places, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text)), [], set()
        for label, phrase in licenses.NAMES:
            for k in range(len(words)):
                if words[k : k + len(phrase.split())] == phrase.split():
                    places.append(k)
                    labels.add(label)
        expected = len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))
        assert tuple(got[doc_id])[1:6] == expected
    assert licenses.scan(nothing).count() == 0


def test_a_phrase_repeated_is_no_license_notice(spark):
    terms = "The samples are free of charge. " + "Free of charge! " * 10
    notice = licenses.NOTICES[0][1]
    rows = by_id(licenses.scan(spark.createDataFrame([(1, terms), (2, terms + notice)], "doc_id int, text string")))
    assert (rows[1].labels, rows[1].score) == ("", 0.0)
    assert (rows[2].labels, rows[2].score) == ("mit", 1.0)


def test_license_notice_with_edits(spark):
    notice = licenses.NOTICES[0][1].replace("hereby ", "").replace("any person", "any other person")
    row = licenses.scan(spark.createDataFrame([(1, f"Some words. {notice.upper()}!")], "doc_id int, text string")).first()
    assert (row.base_labels, row.labels) == ("", "mit") and 0.6 <= row.score < 1


def test_edited_test_items_are_found(spark, documents, nothing):
    draw = random.Random(8)
    item = [f"w{draw.randrange(500)}" for _ in range(40)]
    edited = [f"new{k}" if k % 9 == 4 else word for k, word in enumerate(item) if k % 13 != 7]
    other = [f"w{draw.randrange(500)}" for _ in range(300)]
    rows = [(1000, " ".join(other[:100] + edited + other[100:])), (1001, " ".join(other)), (1002, "Start: " + ", ".join(item).upper())]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one"), (10, "")], "item_id int, text string")
    got = {row.doc_id: row for row in decontamination.contaminated(docs, items).collect()}
    assert set(got) == {1000, 1002} and got[1002].score == 1
    assert (got[1000].first_word, got[1000].last_word) == (100, 99 + len(edited))
    assert decontamination.contaminated(nothing, items).count() == decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_url_filters_as_of_the_capture(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)),
         ("adult", "site.example/x", "add", day(1)), ("spam", "tie.example", "add", day(3)), ("spam", "tie.example", "remove", day(3)),
         ("spam", None, "add", day(1))], "list string, pattern string, action string, dated_at timestamp_ntz")
    asked = [("http://www.BAD.example/a", 4, False), ("http://www.bad.example/a", 5, True), ("http://u@bad.example:80", 9, True),
             ("http://bad.example", 10, False), ("http://bad.example", 25, True), ("http://notbad.example", 6, False),
             ("https://site.example/x/y?q#f", 2, True), ("https://site.example/xy", 2, False), ("http://tie.example", 4, False),
             (None, 6, False), ("", 6, False)]
    captures = spark.createDataFrame([(k, url, day(n)) for k, (url, n, _) in enumerate(asked)], "page_id int, url string, fetched_at timestamp_ntz")
    got = [row.blocked for row in url_filters.judge(captures, entries).orderBy("page_id").collect()]
    assert got == [blocked for _, _, blocked in asked]
