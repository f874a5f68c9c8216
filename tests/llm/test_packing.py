"""Packing: ids as the tokenizer gives them, whole documents, gapless sequences."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storewatch.llm.packing import WordEncoder, pack_documents, plan_sequences
from tests.llm.rows import documents, empty, odd_texts, sentences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
WHOLE, BY_WORD = Tokenizer.from_file(PATH + ".json"), WordEncoder(PATH + ".tiktoken")


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab 's\n\t.é漢1  \x1c", max_size=40))
def test_words_have_the_ids_of_the_whole_text(text):
    ids = WHOLE.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(BY_WORD.encode(text), "<u4").tolist() == ids


def test_an_added_token_has_its_own_id():
    for text in ("end <|endoftext|> start", "<|endoftext|><|endoftext|>", "a <|endoftext|", " <|endoftext|>\n b"):
        ids = WHOLE.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(BY_WORD.encode(text), "<u4").tolist() == ids


def test_long_words_are_not_remembered():
    BY_WORD.encode("x " + "漢字" * 500)
    assert max(map(len, BY_WORD)) <= 32


def test_pieces_hold_every_document(spark):
    texts = odd_texts() + [(100 + i, sentences(i, 20 + 13 * i)) for i in range(60)]
    rows = pack_documents(documents(spark, texts), with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], bytes(r["ids"])))
    for doc_id, text in texts:
        if doc_id in (6, None):  # an id of two rows, and none
            continue
        mine = sorted(pieces[doc_id])
        ids = [*WHOLE.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p[2] for p in mine), "<u4").tolist() == ids
        assert [p[0] for p in mine] == list(range(-(-len(ids) // 2048)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack_documents(empty(spark)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 32), st.integers(1, 40)), max_size=12))
def test_plans_place_each_rank_once(lengths):
    counts = np.zeros(33, np.int64)
    for length, n in lengths:
        counts[length] += n
    used = {}
    for length, first, sequence, offset, n in plan_sequences(counts).tolist():
        for i in range(n):
            used.setdefault(length, []).append(first + i)
            assert offset + length <= 32
    assert {k: sorted(v) for k, v in used.items()} == {
        k: list(range(n)) for k, n in enumerate(counts.tolist()) if n}
