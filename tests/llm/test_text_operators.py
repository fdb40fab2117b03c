"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from loanscope.llm import exchange
from loanscope.llm.attribution import RULES, section_tokens
from loanscope.llm.bytestrings import remove_repeated_strings
from loanscope.llm.matrices import packed_matrices
from loanscope.llm.packing import pack_documents
from loanscope.llm.privacy import pattern_spans, private_spans, sanitise_documents
from loanscope.llm.simhash import near_duplicates
from loanscope.llm.tokens import default_tokenizer, encoder
from loanscope.llm.windows import remove_repeated_windows

SCHEMA = "text string, vertex int, doc_id long, `group` string, component string"


def table(spark, texts):
    """Documents with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(t, i % 3, i, "x", None) for i, t in enumerate(texts)], SCHEMA)


def mixed_texts(seed, n=120):
    """Null, empty and short texts, runs of one letter, shared passages and exact copies."""
    pick = random.Random(seed)
    shared = ["".join(pick.choice("ab é\n") for _ in range(70)) for _ in range(4)]
    texts = [None, "", "   ", "a", "a" * 90, "  \t"]
    while len(texts) < n:
        parts = [pick.choice(["a" * pick.randint(1, 50), "ab " * pick.randint(1, 20), pick.choice(shared)[pick.randint(0, 20):],
                              " ".join(pick.choice("abcdef") for _ in range(pick.randint(1, 20)))])
                 for _ in range(pick.randint(1, 5))]
        texts.append(pick.choice(texts) if pick.random() < 0.2 else "".join(parts))
    return texts


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(exchange, "GROUP_BYTES", 3000)


def test_token_ids_equal_the_library():
    pick = random.Random(1)
    signs = ["'", "s", "t", "re", "ve", "ll", "m", " ", "  ", "\n", "\t", "é", "Z", "1", "²", ".", "-", "\xa0", "—", "中",
             "😀", "'s", "́", "\x1c", "<|endoftext|>"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 12))) for _ in range(3000)] + [None]
    own = Tokenizer.from_file(default_tokenizer())
    own.encode_special_tokens = True
    ids, at = encoder(default_tokenizer()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert own.encode(text or "", add_special_tokens=False).ids == ids[at[i]:at[i + 1]].tolist()


@pytest.mark.parametrize("width", [3, 8])
def test_repeated_windows_against_plain_version(spark, small_groups, width):
    texts = mixed_texts(width)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for a in range(len(found) - width + 1):
            run = tuple(found[a:a + width])
            if run in seen:
                gone[a:a + width] = [True] * width
            seen.add(run)
        expected[i] = (len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode())
    rows = remove_repeated_windows(table(spark, texts), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in rows)


@pytest.mark.parametrize("length, most", [(20, 2000), (33, 2000), (20, 2), (33, 5), (33, 0)])
def test_repeated_strings_against_plain_version(spark, small_groups, length, most):
    texts = mixed_texts(length)
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    rows = remove_repeated_strings(table(spark, texts), length, most).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = raw[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert (r.n_bytes, r.n_removed) == (len(text), gone.sum())
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert len(r.removed) == (np.diff(np.concatenate([[0], gone, [0]])) == 1).sum()


def plain_fingerprint(text):
    found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_against_all_pairs(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(400)) for _ in range(6)]
    texts = [None, "", "One", "one", "One two", *base, *base]
    for _ in range(60):
        found = pick.choice(base).split()
        for _ in range(pick.randint(1, 3)):
            found[pick.randrange(len(found))] = "new"
        texts.append(" ".join(found))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            group[i] = min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
    rows = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert len(set(group)) < len(set(prints))


def test_packing_places_every_token(spark, monkeypatch):
    monkeypatch.setattr("loanscope.llm.packing.GROUP_ITEMS", 40)
    monkeypatch.setattr("loanscope.llm.packing.FAN_IN", 2)
    texts = mixed_texts(9, 300)
    rows = pack_documents(table(spark, texts), default_tokenizer(), capacity=64).collect()
    model, sequences, docs = encoder(default_tokenizer()), {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(texts):
        at = 0
        for k, (piece, start, length) in enumerate(sorted(docs[i])):
            assert (piece, start) == (k, at) and (k == 0 or length == 64)
            at += length
        assert at == len(model.encode(pa.array([text]))[0]) + 1
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.03 * total / 64 + 1


def test_matrices_hold_every_document(spark):
    texts = mixed_texts(4)
    pieces = {}
    for m in packed_matrices(table(spark, texts), default_tokenizer(), width=64).collect():
        ids, positions, begin = np.frombuffer(m.ids, "<u4"), np.frombuffer(m.positions, "<u4"), 0
        assert len(ids) == m.n_rows * m.width == m.segment_ends[-1]
        for end, doc, start in zip(m.segment_ends, m.doc_ids, m.doc_starts):
            assert positions[begin:end].tolist() == list(range(end - begin))
            assert begin // m.width == (end - 1) // m.width
            if doc is not None:
                pieces.setdefault(doc, {})[start] = ids[begin:end].tolist()
            begin = end
    own = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        whole = [t for _, part in sorted(pieces[i].items()) for t in part]
        assert whole == own.encode(text or "", add_special_tokens=False).ids + [50256]


@pytest.mark.parametrize("rule", RULES)
def test_section_tokens_add_up(spark, rule):
    texts = [None, "", "\n", "a\n\nb", "one two\nthree 😀\n", "x" * 300 + "\n" + "y"]
    docs = spark.createDataFrame([(i, "Head\nline", t) for i, t in enumerate(texts)], "doc_id long, title string, text string")
    rows = section_tokens(docs, default_tokenizer(), ("title", "text"), rule).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        whole = encoder(default_tokenizer()).encode(pa.array(["Head\nline\n" + (text or "")]))[0]
        assert sum(r.n_tokens for r in own) == pytest.approx(len(whole))
        assert len([r for r in own if r.field == "text"]) == (text or "").count("\n") + 1
        assert max(r.end for r in own if r.field == "text") == len(text or "")


def test_patterns_against_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def luhn(d):
        return sum(n - 9 * (n > 9) for n in (int(c) * (1 + i % 2) for i, c in enumerate(d[::-1]))) % 10 == 0

    checks = [lambda m, d: True, lambda m, d: all(int(p) <= 255 for p in m.split(".")),
              lambda m, d: 14 <= len(d) <= 19 and luhn(d), lambda m, d: 10 <= len(d) <= 15]
    pick = random.Random(2)
    signs = ["1", "25", "0", "12", ".", " ", "-", "@", "a", "b.c", "+", "(", "_", "é", "x@y.z", "1.2.3.4",
             "4111 1111 1111 1111", "+1 (377) 555-0271", "\n"]  # made up for the test
    for _ in range(5000):
        text = "".join(pick.choice(signs) for _ in range(pick.randint(0, 25)))
        assert pattern_spans(text) == sorted(
            (m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text)
            if checks[k](m[0], re.sub("[^0-9]", "", m[0])))


def test_very_long_numbers_are_no_addresses():
    assert pattern_spans("1.2.3." + "9" * 5000) == []
    assert pattern_spans("1.2.3." + "0" * 5000 + "7") == [(0, 1, 5007)]


def test_disclosing_terms_go_with_the_value(spark):
    # Names and addresses are made up for the test.
    pick = random.Random(3)
    common = [f"w{i}" for i in range(40)]
    fill = lambda n: " ".join(pick.choice(common) for _ in range(n))
    texts = [f"{fill(9)} Zebulon {fill(2)} zeb@example.com {fill(9)}" for _ in range(6)]
    texts += [f"copied Quorum text q@example.com {common[0]}"] * 6
    texts += [fill(30) for _ in range(60)] + [None, ""]
    found = {r.doc_id: r.spans for r in private_spans(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        told = {text[s.start:s.end] for s in found[i]}
        assert told == ({"Zebulon", "zeb@example.com"} if i < 6 else {"q@example.com"} if i < 12 else set())
    clean = {r.doc_id: r for r in sanitise_documents(table(spark, texts)).collect()}
    assert set(clean[0].asDict()) == {"text", "vertex", "doc_id", "group", "component"}
    assert "Zebulon" not in clean[0].text and "[email]" in clean[0].text
    assert clean[20].text == texts[20] and clean[72].text is None


def test_disclosing_terms_go_from_all_texts(spark):
    # Names and addresses are made up for the test.
    pick = random.Random(4)
    fill = lambda n: " ".join(pick.choice([f"w{i}" for i in range(40)]) for _ in range(n))
    line = "w1 w2 w3 w4 w5 w6 w7 w8 zeb@example.com w1 w2 w3 w4 w5 w6 w7 w8"
    texts = [f"Zebulon {fill(30)} {line} {fill(20)} Zebulon" for _ in range(6)]
    texts += [f"{fill(12)} zebulon {fill(12)}"] + [fill(30) for _ in range(100)]
    found = {r.doc_id: r.spans for r in private_spans(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        told = [text[s.start:s.end] for s in found[i]]
        assert told == (["Zebulon", "zeb@example.com", "Zebulon"] if i < 6 else ["zebulon"] if i == 6 else [])


@pytest.mark.parametrize("times", [1, 3])
def test_near_copies_disclose_nothing(spark, times):
    """Texts with values, copied with one word changed each; twice as many other documents change nothing."""
    # Names and addresses are made up for the test.
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    fill = lambda n: " ".join(pick.choice(words) for _ in range(n))
    story = [fill(150) for _ in range(8)]
    texts = [f"{s} v{i}@example.com {fill(1)} the end" for i, s in enumerate(story) for _ in range(12)]
    texts += [f"{fill(80)} Zebulon {fill(9)} zeb@example.com" for _ in range(4)] + [fill(100) for _ in range(200 * times)]
    found = private_spans(table(spark, texts)).collect()
    told = {texts[r.doc_id][s.start:s.end].lower() for r in found for s in r.spans if s.kind == "term"}
    assert told == {"zebulon"}


def test_disclosing_terms_equal_plain_counts(spark):
    # Names and addresses are made up for the test.
    pick = random.Random(6)
    texts = []
    for i in range(150):
        own = [pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 4) for _ in range(25)]
        texts.append(" ".join(own + [f"{v}@example.com" for v in ("x1", "y2") if pick.random() < 0.05 + 0.9 * ((v[0] * 3) in own)]))
    docs = [({w for w in t.split() if "@" not in w}, {w for w in t.split() if "@" in w}) for t in texts]
    expected = set()
    for value in ("x1@example.com", "y2@example.com"):
        for term in set().union(*(d[0] for d in docs)):
            having = [value in v for w, v in docs if term in w]
            chance = sum(value in v for _, v in docs) / len(docs)
            if sum(having) >= 3 and sum(having) / len(having) >= max(0.5, 2 * chance):
                expected.add(term)
    found = private_spans(table(spark, texts)).collect()
    assert {texts[r.doc_id][s.start:s.end] for r in found for s in r.spans if s.kind == "term"} == expected != set()


def test_empty_tables(spark, small_groups):
    empty = table(spark, ["x"]).filter("doc_id < 0")
    path = default_tokenizer()
    for result in (remove_repeated_windows(empty), remove_repeated_strings(empty), near_duplicates(empty),
                   pack_documents(empty, path), packed_matrices(empty, path), section_tokens(empty, path),
                   private_spans(empty)):
        assert result.count() == 0


def test_windows_hash_is_stable_text(spark):
    row = remove_repeated_windows(table(spark, ["  b\x0ba  c "])).first()
    assert hashlib.sha256(row.kept.encode()).hexdigest() == hashlib.sha256("b a  c".encode()).hexdigest()
