"""Tokens, personal data, repeated lines and similar texts on invented documents."""

from __future__ import annotations

import os
import random
import re
import string

import pytest
from tokenizers import Tokenizer

from shopfloor.llm import pii, tokens
from shopfloor.llm.lines import drop_repeated_lines, shortest_runs
from shopfloor.llm.shingles import similar_documents
from shopfloor.session import checkpoint_dir, folder_names
from tests.llm.conftest import components, invented_words

DOCS = "doc_id long, text string, id string, n long"


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokeniser folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(11)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x0b", " ", "　", "'s", "'ll", "x1", "ß", "漢字", "🙂", "<|endoftext|>", "!?", "\x00", "a" * 30]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    return texts + [" ".join(invented_words(rng, 500)), "z" * 5000, " " * 3000, ""]


def test_pieces_encode_as_whole_texts(tokenizer_file):
    codec, whole = tokens.codec(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    assert len(tokens.joined_to_white_space(codec.vocabulary)) < 10
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert codec.decode(ids) == whole.decode(ids.tolist(), skip_special_tokens=False) == text


def test_cuts_stop_where_a_token_joins_the_bytes():
    assert tokens.joined_to_white_space([b" a", b"\n\n", b" \t"]) == set()
    joined = tokens.joined_to_white_space([b"a b", b" \n", "\u00e0 ".encode()])
    assert joined == {ord("a"), 0xA0}
    pieces = tokens.piece_pattern(joined).findall("ab  a b\n\u00e0 c d\u00e0 ")
    assert pieces == ["ab", "  a b", "\n\u00e0 c", " d\u00e0 "]


def test_ids_round_trip_through_columns(spark, tokenizer_file):
    df = spark.createDataFrame([(1, "One two", "a", 0), (2, None, None, None), (3, "", "b", 1)], DOCS)
    encoded = tokens.encode_texts(df, tokenizer_file)
    got = tokens.decode_ids(encoded, tokenizer_file).orderBy("doc_id").collect()
    assert [r["decoded"] for r in got] == ["One two", "", ""]
    assert [len(r["token_ids"]) for r in got] == [2, 0, 0]
    assert tokens.token_digests(df.limit(0), tokenizer_file).count() == 0


# All names, numbers and addresses below are made up.
def test_personal_data_spans():
    text = "Write to jo.li@mail.example.org or call +1 (555) 010-4477. Card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.30."
    found = {(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)}
    assert found == {
        ("email", "jo.li@mail.example.org"), ("phone", "+1 (555) 010-4477"),
        ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.30"),
    }
    assert pii.find_spans("card 4111 1111 1111 1112") == []
    assert [s[0] for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_spans("part 219-09-9999") == []
    assert [s[0] for s in pii.find_spans("social security 219-09-9999")] == ["national_id"]
    assert pii.find_spans(None) == pii.find_spans("") == []
    plain, backed = pii.find_spans("4111111111111111"), pii.find_spans("credit card 4111111111111111")
    assert plain[0][3] < backed[0][3]


# Published sample account numbers; no account has them.
def test_account_numbers_end_before_other_words():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, accounts in {
        f"{german} BIC COBADEFFXXX": [german], f"{german} EUR 500": [german], f"{german} 7": [german],
        f"REF AB12 {german} {british} OK": [german, british], "DE89370400440532013000 EUR": ["DE89370400440532013000"],
        "DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX": [], f"NO9386011117947 {british}": ["NO9386011117947", british],
    }.items():
        assert [text[a:b] for k, a, b, _ in pii.find_spans(text) if k == "iban"] == accounts, text


def test_personal_data_spans_equal_plain_patterns():
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 14 <= len(d := re.sub("[ -]", "", t)) <= 19 and pii.luhn(d),
        "phone": lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15,
    }
    rng = random.Random(2)
    for n in range(3000):
        text = "".join(rng.choice("a@@..001122+- ()9" + string.ascii_letters * (n % 2)) for _ in range(rng.randrange(60)))
        plain = {(k, *m.span()) for k, p in forms.items() for m in re.finditer(p, text) if checks[k](m[0])}
        assert {s[:3] for s in pii.find_spans(text) if s[0] in forms} == plain, repr(text)


def test_personal_data_in_long_texts_takes_linear_time(spark):
    texts = ["7" * 300_000, "a" * 300_000, "a@" * 100_000, "1." * 100_000, None]
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    assert {r["doc_id"]: len(r["spans"]) for r in pii.personal_data(df).collect()} == {0: 0, 1: 0, 2: 0, 3: 25_000, 4: 0}


def test_shortest_runs_cover_every_long_run():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.randrange(1, 14 if rng.random() < 0.3 else 6) for _ in range(12)]
        found = list(shortest_runs(words, 10))
        assert len(set(found)) == len(found) and all(sum(words[a : b + 1]) >= 10 for a, b in found)
        for first in range(12):
            for last in range(first, 12):
                inside = {i for a, b in found if first <= a and b <= last for i in range(a, b + 1)}
                assert inside == (set(range(first, last + 1)) if sum(words[first : last + 1]) >= 10 else set())


def test_later_repeated_lines_go(spark):
    passage = "\n".join(["One short line", "another few words here", "and the end of this passage now"])
    long_line = " ".join(f"word{i}" for i in range(12))
    rows = [
        (1, f"Start of one\n{passage}\n\nown ending", "x", 1), (2, f"{passage}\nNew words", "x", 1),
        (3, f"{long_line}\nkept\n{long_line}", "x", 1), (4, "One short line\nkept too", "x", 1),
        (5, long_line, None, None), (6, None, None, None), (7, "", None, None), (None, "no id", "y", 2),
    ]
    got = {r["doc_id"]: r for r in drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r["text"] for i, r in got.items()} == {
        1: rows[0][1], 2: "New words", 3: f"{long_line}\nkept", 4: rows[3][1], 5: "", 6: None, 7: "", None: "no id",
    }
    assert {i: r["n_lines_removed"] for i, r in got.items() if r["n_lines_removed"]} == {2: 3, 3: 1, 5: 1}
    assert drop_repeated_lines(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_filters_on_shortened_texts_do_not_shorten_them_again(spark):
    line = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, line, None, 1), (2, line, None, 1), (3, f"{line}\nkept", None, 1)], DOCS)
    left = drop_repeated_lines(spark, docs).where("n_lines_removed = 0 or trim(text) != ''")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, line), (3, "kept")]


def test_short_lines_beside_different_long_lines_stay(spark):
    rows = [(i, f"Short line {i % 5}\n" + " ".join(f"own{i}x{k}" for k in range(12)), None, 1) for i in range(60)]
    got = drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["text"], r["n_lines_removed"]) for r in got} == {(i, t, 0) for i, t, _, _ in rows}


def test_repeated_passages_around_frequent_lines_go_whole(spark):
    rows = []
    for i in range(8):
        frequent = " ".join(f"often{i}x{k}" for k in range(12))
        passage = f"before {i}\n{frequent}\nafter {i}"
        rows += [(i, frequent, None, 1), (100 + i, passage, None, 1), (200 + i, f"own {i}\n{passage}\nend {i}", None, 1)]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS)).collect()}
    for i in range(8):
        assert [got[i], got[100 + i], got[200 + i]] == [rows[3 * i][1], f"before {i}\nafter {i}", f"own {i}\nend {i}"]


def similar_rows():
    rng = random.Random(8)
    rows, texts = [], []
    frequent = invented_words(rng, 60)
    for i in range(220):
        if texts and rng.random() < 0.6:
            words = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
                if words:
                    words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        else:
            words = invented_words(rng, rng.choice([1, 3, 4, 40, 150, 300]), 10**6) + frequent * (i % 3 == 0)
        texts.append(words)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words).upper(), None, 1))
    return rows + [(1000, None, None, None), (1001, "", None, 1), (1002, " \n", None, 1), (1003, "  a", None, 1)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    rows = similar_rows()

    def shingle_set(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingle_set(t) for i, t, _, _ in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = components(ids, links)
    assert len(links) > 50
    got = similar_documents(spark, spark.createDataFrame(rows, DOCS), words=words, percent=percent).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), low[i]) for i in ids}


def test_similar_documents_of_odd_tables(spark):
    assert similar_documents(spark, spark.createDataFrame([], DOCS)).count() == 0
    text = " ".join(f"v{i}" for i in range(30))
    rows = [(5, text, "a", 1), (5, text, "a", 1), (3, text, None, 1), (None, text, None, 1)]
    got = similar_documents(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["doc_id"]) == [(3, 3), (5, 3), (5, 3)]
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]


def test_each_text_of_an_id_can_link(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, first), (7, first), (7, second), (9, second), (12, f"{second} more")]
    got = similar_documents(spark, spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(1, 1), (7, 1), (9, 1), (12, 1)}


def repeated_lines(texts: dict[int, str], min_words: int) -> dict[int, set[int]]:
    """Lines of each text that lie in a run of enough words which occurred earlier, by trying all runs at all places."""
    split = {i: [s for line in t.split("\n") if (s := line.strip())] for i, t in texts.items()}
    seen: dict[tuple, tuple] = {}
    for i in sorted(split):
        for a in range(len(split[i])):
            for b in range(a, len(split[i])):
                seen.setdefault(tuple(split[i][a : b + 1]), (i, b))
    gone = {i: set() for i in split}
    for i, own in split.items():
        for a in range(len(own)):
            for b in range(a, len(own)):
                first, last = seen[tuple(own[a : b + 1])]
                if sum(len(s.split()) for s in own[a : b + 1]) >= min_words and (first < i or last < a):
                    gone[i] |= set(range(a, b + 1))
    return gone


def test_repeated_lines_equal_a_search_of_all_runs(spark):
    rng = random.Random(21)
    lines = [" ".join(invented_words(rng, rng.choice([1, 2, 4, 7, 12]))) for _ in range(14)]
    texts = {i: "\n".join(rng.choice(lines + [f"own {i}", ""]) for _ in range(rng.randrange(14))) for i in range(120)}
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in texts.items()], DOCS)
    got = {r["doc_id"]: r["n_lines_removed"] for r in drop_repeated_lines(spark, docs, min_words=10).collect()}
    assert got == {i: len(gone) for i, gone in repeated_lines(texts, 10).items()}
    assert sum(n > 0 for n in got.values()) > 30


def test_similar_documents_remove_their_intermediate_tables(spark):
    base = f"{checkpoint_dir(spark)}/shopfloor"
    before = set(folder_names(spark, base))
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 60 - i % 3]), None, 1) for i in range(9)] + [(9, " ".join(words[::-1]), None, 1)]
    got = similar_documents(spark, spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: 0 for i in range(9)} | {9: 9}
    left = {name.rpartition("-")[0] for name in set(folder_names(spark, base)) - before}
    assert left <= {"shingle-counts", "copies", "near-pairs", "group-links", "links"}
