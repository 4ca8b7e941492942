"""Conversation repair, fill-in-middle texts and token files against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest

from venturelens.llm import conversations as conv
from venturelens.llm.infilling import infill_documents, restore_documents, rotate
from venturelens.llm.token_files import (Encoder, WaveletMatrix, count_token, find_token, read_documents,
                                         write_token_files)

TEXTS = ["", None, "a", "one two  three ", " lead\n next\t tab ", "é漢字 𝄞▁ mixed 12345 !?", "has <P> in it", "x" * 70000,
         "word " * 20000, "I'll don't 's", "same text", "same text", "<|endoftext|> in a text", " wide  space"]


def _documents(spark, texts=TEXTS):
    rows = [(i * 7 % 101, t, "k", i) for i, t in enumerate(texts)] + [(None, "no id", "k", 0), (7, None, "k", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, output int").repartition(3)


# --- conversations -------------------------------------------------------------------------

def _plain_repair(rows: bytes) -> tuple[int, str]:
    """Cheapest first path by trying all edits, cheapest unfinished path first."""
    import heapq

    open_, done = [(0, "", 0, conv.START)], set()
    while True:
        cost, path, at, state = heapq.heappop(open_)
        if at == len(rows) and state in conv.ENDS:
            return cost, path
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(open_, (cost + 3, path + "I", at, conv.NEXT[state]))
        if at < len(rows):
            heapq.heappush(open_, (cost + 4, path + "D", at + 1, state))
            if not rows[at] & conv.UNUSABLE:
                flaw, role = 3 * bool(rows[at] & conv.CUT), rows[at] & 3
                heapq.heappush(open_, (cost + flaw + 3, path + "R", at + 1, conv.NEXT[state]))
                if role == conv.NEXT[state] or (role, state) == (conv.SYSTEM, conv.START):
                    heapq.heappush(open_, (cost + flaw, path + "K", at + 1, role))


def test_repair_is_the_cheapest_and_first(monkeypatch):
    codes = (0, 1, 2, 3, 6, 7, 10)
    short = [bytes(p) for n in range(5) for p in product(codes, repeat=n)]
    rng = random.Random(5)
    long = [bytes(rng.choices(codes, (1, 1, 8, 8, 1, 1, 2), k=rng.randint(5, 60))) for _ in range(200)]
    expected = [_plain_repair(r) for r in short + long]
    assert [conv.repair(r) for r in short + long] == expected
    monkeypatch.setattr(conv, "BLOCK", 3)
    assert [conv.repair(r) for r in short + long] == expected


def test_conversations_are_repaired(spark):
    turns = [("a", 0, "user", "Hello."), ("a", 1, "assistant", "Hi there."), ("a", 1, "assistant", "Hi there."),
             ("a", 4, "user", "cut off"), ("b", None, "tool", " "), ("c", 3, None, None), ("c", 5, "user", "Why?"),
             (None, 1, "user", "No id."), *[("long", i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(300)]]
    data = spark.createDataFrame([(*t, "x") for t in turns], "conv_id string, turn int, role string, text string, place string") \
        .repartition(5)
    audited = conv.audit_conversations(data).cache()
    found = {r["conv_id"]: tuple(r)[1:8] for r in audited.collect()}
    assert found["a"] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert found["b"] == (0, 1, 0, 0, 0, 4, "D")
    assert found["c"] == (1, 1, 0, 0, 1, 7, "DKI")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI")
    assert found["long"] == (0, 0, 0, 0, 0, 6, "I" + "K" * 300 + "I")
    repaired = conv.repaired_turns(data, audited)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines["a"] == ["user:Hello.", "assistant:Hi there."]
    assert lines["long"][0] == "user:" and len(lines["long"]) == 302 and "b" not in lines
    digests = dict(conv.conversation_digests(repaired).collect())
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    assert conv.audit_conversations(data.limit(0)).count() == 0


# --- fill-in-middle ------------------------------------------------------------------------

def _plain_infill(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_match_plain_slices_and_restore(spark):
    rng = random.Random(2)
    made = ["".join(rng.choices("ab <P>S.é漢\n", k=rng.randint(1, 40))) for _ in range(300)]
    docs = _documents(spark, TEXTS + made)
    found = restore_documents(infill_documents(docs)).collect()
    texts = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
    expected = [(i, *_plain_infill(i, t), t or "") for i, t in texts]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (3, 4), (200_001, 77), (70_000, 140_001)])
def test_rotation_exchanges_blocks(sizes):
    left, right = (bytes(np.random.default_rng(n).integers(0, 256, n, dtype=np.uint8)) for n in sizes)
    text = bytearray(b"start" + left + right + b"end")
    rotate(text, 5, 5 + len(left), 5 + len(left) + len(right))
    assert bytes(text) == b"start" + right + left + b"end"


# --- token files -----------------------------------------------------------------------------

def _tokenizer_json(name="byte_bpe_50k.json"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (512, 2), (5000, 9), (70_000, 50_000)])
def test_wavelet_matrix_answers_like_the_sequence(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype("<u4")
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.unpack(), ids)
    places = np.arange(size)[:: max(1, size // 300)]
    assert np.array_equal(matrix.access(places), ids[places])
    for token in {0, 1, top - 1, top * 4, *ids[:5].tolist()}:
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))
        for end in (0, size // 3, size):
            assert matrix.count(token, end) == np.count_nonzero(ids[:end] == token)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    encode = Encoder(_tokenizer_json(name))
    texts = [t or "" for t in TEXTS]
    whole = encode.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(e, dtype="<u4").tolist() for e in encode(texts)] == [e.ids for e in whole]


def test_a_word_is_encoded_once_whatever_stands_beside_it():
    encode = Encoder(_tokenizer_json())
    encode(["a word, a word. a word! a word"])
    assert sorted(encode.known) == [b" a", b" word", b"!", b",", b".", b"a"]


def test_odd_texts_encode_like_whole_texts():
    encode, rng = Encoder(_tokenizer_json()), random.Random(5)
    # Made-up strings of letters, marks and all kinds of white space.
    chars = " \n\t'sabtel.,1\u3000\xa0\x85\x1c\u2009é\xad×<|\u0301漢"
    texts = ["".join(rng.choices(chars, k=rng.randrange(40))) for _ in range(5000)]
    whole = encode.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(e, dtype="<u4").tolist() for e in encode(texts)] == [e.ids for e in whole]


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    docs, path = _documents(spark), scratch_dir + "/tokens"
    tokenizer = Encoder(_tokenizer_json()).tokenizer
    for _ in range(2):  # writing again replaces the files
        write_token_files(docs, path, _tokenizer_json(), end_id=2, shard_tokens=2000, task_bytes=50_000)
    found = sorted(read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    ids = [np.frombuffer(r["ids"], dtype="<u4").tolist() for r in found]
    assert sorted(ids) == sorted(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect())
    assert [r["n_tokens"] for r in found] == list(map(len, ids))
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert spark.read.parquet(path).count() > 3
    for token in (2, ids[3][0]):
        places = sorted((repr(r["doc_id"]), i) for r, own in zip(found, ids) for i, t in enumerate(own) if t == token)
        assert sorted((repr(r["doc_id"]), r["place"]) for r in find_token(spark, path, token).collect()) == places
        assert sum(r["occurrences"] for r in count_token(spark, path, token).collect()) == len(places)
    write_token_files(docs.limit(0), path, _tokenizer_json(), end_id=2)
    assert read_documents(spark, path).count() == 0
