"""Alignment of two tokenizers against a plain loop over all token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from odd_rows import documents, no_documents, sentence
from tokenizers import Tokenizer, decoders

from traitlens.llm import alignment

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force(texts: list[str | None]) -> list[tuple]:
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    symbols = {token: x for x, token in ((x, library.id_to_token(x)) for x in range(50257))}
    byte_of = {chr(x): x for x in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    byte_of |= {chr(256 + at): x for at, x in enumerate(x for x in range(256) if chr(x) not in byte_of)}
    assert len(symbols) == 50257 and decoders.ByteLevel().decode(["Ġa"]) == " a"
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def ranges(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        found, at = [], 0
        for token, written in tokens:
            found.append((token, at, at + len(written)))
            at += len(written)
        return found

    aligned, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        a = [(x, bytes(byte_of[c] for c in library.id_to_token(x))) for x in a]
        b = [(x, model.id_to_piece(x)) for x in model.encode(text or "")]
        b = [
            (x, bytes([int(p[3:5], 16)]) if model.is_byte(x) else p.replace("▁", " ").encode())
            for x, p in b
        ]
        whole = f" {text}".encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            aligned.append(None)
            continue
        a, b = ranges(a), ranges(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if max(s, t) < min(e, f)]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(
                ",".join(str(x) for x, s, e in side if start <= s and e <= stop) for side in (a, b)
            )
            for start, stop in zip([0, *ends], ends)
        ]
        counts.update(links)
        aligned.append((len(a), len(b), links, groups))
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [
        (0, 0, 0, 0, "", 0, 0)
        if x is None
        else (
            x[0],
            x[1],
            len(x[3]),
            len(x[2]),
            hashlib.sha256(";".join(x[3]).encode()).hexdigest(),
            sum(counts[link] == best[link[1]] for link in x[2]),
            sum(counts[link] for link in x[2]),
        )
        for x in aligned
    ]


def test_alignment_equals_a_plain_loop(spark, monkeypatch):
    texts = [sentence(seed, 3 + seed) for seed in range(40)] + [
        "same text twice",
        "same text twice",
        "a <|endoftext|> <s> <0x41> 漢字🙂 don't  stop \n\n end ",
        "a mark ▁ that one side turns into a space",
        "\0 null byte and   wide spaces é",
        "A" * 700,
        "  ",
    ]
    # Small runs, so that counts come from several levels of merging.
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    docs = documents(spark, texts, row="'kept'", run="1", n_a="'replaced'", radix="2").repartition(7)
    rows = alignment.align_tokenizers(docs, VOCABULARY, PIECES).collect()
    assert rows[0].asDict().keys() >= {"row", "run", "radix"} and rows[0].row == "kept"
    expected = brute_force([*texts, None, "", " \n\t "])
    names = "n_a n_b n_groups n_links groups_sha256 n_best count_sum".split()
    found = {row.doc_id: tuple(row[name] for name in names) for row in rows}
    assert len(rows) == len(expected)
    assert found == dict(enumerate(expected))


def test_alignment_of_nothing(spark):
    assert alignment.align_tokenizers(no_documents(spark), VOCABULARY, PIECES).count() == 0
