"""Encoding against the tokenizers library, and packing against its own constraints."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import pytest
from odd_rows import documents, no_documents, sentence
from tokenizers import Tokenizer

from traitlens.llm.jobs import packed_pieces
from traitlens.llm.packing import cut_into_pieces, pack_pieces
from traitlens.llm.tokens import ByteBpe, encode_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_texts_encode_as_the_library_does(spark, library):
    texts = [
        sentence(1, 50),
        "a" * 9000 + " b",
        "x \n" + "ACGT" * 3000 + "  \n",
        " " * 6000 + "end",
        "-=" * 4000,
        "before<|endoftext|>after",
        "漢字🙂 don't  stop",
    ]
    docs = documents(spark, texts, token_ids="1", decoded="'old'", _unsplit="7")
    rows = encode_texts(docs, VOCABULARY, decode=True).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        text = row.text or ""
        assert array("I", bytes(row.token_ids)).tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text and row._unsplit == 7
    assert encode_texts(no_documents(spark), VOCABULARY).count() == 0


def test_joined_leaves_equal_one_pass(library):
    bpe = ByteBpe(open(VOCABULARY, encoding="utf-8").read())
    choose = random.Random(2)
    for letters in ("theinrs", "ACGT", "éß漢🙂", "-=#*", " \n\t", "a1!' "):
        for _ in range(60):
            text = "".join(choose.choice(letters) for _ in range(choose.randint(0, 400)))
            whole = library.encode(text, add_special_tokens=False).ids
            assert bpe.encode_packed(text) == array("I", whole).tobytes()
            runs: dict[int, list[list[int]]] = {}
            for run, _, part in bpe.fragments(text, 16):
                runs.setdefault(run, []).append(bpe.encode(part))
            joined = [token for leaves in runs.values() for token in bpe.join_all(leaves)]
            assert joined == whole


def test_packing_is_gapless_and_tight(spark):
    texts = [sentence(seed, 5 + 37 * seed % 400) for seed in range(300)] + [sentence(7, 3000)] * 2
    encoded = encode_texts(documents(spark, texts), VOCABULARY)
    pieces = cut_into_pieces(encoded, end_token=2, capacity=1024)
    packed = pack_pieces(pieces.drop("text"), capacity=1024, block_items=64).toPandas()
    total, by_document = 0, packed.sort_values("piece").groupby("doc_id")
    for row in encoded.collect():
        ids = array("I", bytes(row.token_ids)).tolist() + [2]
        own = by_document.get_group(row.doc_id)
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert all(length == 1024 for length in own.length[1:])
        assert b"".join(map(bytes, own.piece_ids)) == array("I", ids).tobytes()
        total += len(ids)
    packed = packed.sort_values(["sequence_id", "offset"])
    sequences = packed.groupby("sequence_id").length
    assert (packed.offset == sequences.cumsum() - packed.length).all()
    assert sequences.sum().max() <= 1024
    assert sequences.ngroups <= -(-total // 1024) * 1.02 + 1


def test_packing_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, length long")
    assert pack_pieces(nothing).count() == 0


def test_packed_documents_have_the_library_ids(spark, library):
    texts = [sentence(seed, seed * 9) for seed in range(60)] + ["<|endoftext|> x", "a" * 9000, " " * 5000, "same"] * 2
    found = packed_pieces(documents(spark, texts), VOCABULARY).toPandas()
    for doc_id, text in enumerate([*texts, "", "", " \n\t "]):
        ids = array("I", [*library.encode(text, add_special_tokens=False).ids, 2])
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        own = found[found.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == cuts[:-1]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
    places = found.sort_values(["sequence_id", "offset"])
    assert (places.offset == places.groupby("sequence_id").length.cumsum() - places.length).all()
