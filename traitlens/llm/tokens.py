"""Byte-level BPE encoding and decoding of whole texts.

Ordinary texts are encoded where they lie. A run without any place to split it
(a base64 block, a DNA sequence, a page of dashes) is costly for one task, so
such runs are cut into leaves that are encoded in parallel. Neighbouring leaves
are then joined as a tree: a window of tokens around the join is encoded anew
and grows until its first and last tokens are those that both sides had before.
From there on, both sides are what one pass over the whole run gives.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import free_name, text_slices, with_arrays, with_fields
from traitlens.session import stored

# How this family of vocabularies splits text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters of an unsplit run that one task encodes in one go.
LEAF_CHARS = 4096


def _byte_of_symbol() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + place): byte for place, byte in enumerate(hidden)
    }


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in ``tokenizer.json`` form."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        byte_of = _byte_of_symbol()
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
            if self.added
            else None
        )
        self._bpe = tiktoken.Encoding(
            "byte_level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                bytes(byte_of[symbol] for symbol in token): rank
                for token, rank in spec["model"]["vocab"].items()
                if token not in self.added
            },
            special_tokens=self.added,
        )

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; added tokens in it keep their own ids."""
        if not any(token in text for token in self.added):
            return self._bpe.encode_ordinary(text)
        ids: list[int] = []
        for part in self._added_pattern.split(text):
            if part in self.added:
                ids.append(self.added[part])
            else:
                ids.extend(self._bpe.encode_ordinary(part))
        return ids

    def encode_packed(self, text: str) -> bytes:
        """What :meth:`encode` gives, as little-endian unsigned 32-bit integers."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode_plain(self, text: str) -> list[int]:
        """Token ids of ``text`` with added tokens in it taken as ordinary text."""
        return self._bpe.encode_ordinary(text)

    def plain_tokens(self) -> list[bytes]:
        """The bytes of every id, added tokens included."""
        return [self._bpe.decode_single_token_bytes(x) for x in range(self._bpe.n_vocab)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, added tokens included."""
        return self._bpe.decode_bytes(ids).decode("utf-8", errors="replace")

    def _starts_character(self, token: int) -> bool:
        return self._bpe.decode_single_token_bytes(token)[0] & 0xC0 != 0x80

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of an unsplit run from those of its two halves."""
        width = 8
        while True:
            start = max(0, len(left) - width)
            while start and not self._starts_character(left[start]):
                start -= 1
            stop = min(len(right), width)
            while stop < len(right) and not self._starts_character(right[stop]):
                stop += 1
            window = self.decode(left[start:] + right[:stop])
            ids = self._bpe.encode_ordinary(window)
            left_agrees = start == 0 or ids[:2] == left[start : start + 2]
            right_agrees = stop == len(right) or ids[-2:] == right[stop - 2 : stop]
            if left_agrees and right_agrees:
                return left[:start] + ids + right[stop:]
            width *= 2

    def join_all(self, leaves: list[list[int]]) -> list[int]:
        """Join neighbours pair by pair until one list is left."""
        while len(leaves) > 1:
            pairs = [leaves[at : at + 2] for at in range(0, len(leaves), 2)]
            leaves = [self.join(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
        return leaves[0]

    def fragments(self, text: str, leaf_chars: int) -> Iterator[tuple[int, int, str]]:
        """Cut ``text`` into (run, leaf, characters) that can be encoded apart.

        Leaves with the same run number must be joined by :meth:`join_all`;
        everything else is concatenated. White space before a long run stands
        alone, since how it splits depends on what follows it.
        """
        run, plain = 0, []
        parts = self._added_pattern.split(text) if self._added_pattern else [text]
        for part in parts:
            pieces = [part] if part in self.added else regex.findall(SPLIT_PATTERN, part)
            for piece in pieces:
                if piece in self.added or (len(piece) < leaf_chars and not piece.isspace()):
                    plain.append(piece)
                    continue
                if plain:
                    yield run, 0, "".join(plain)
                    run, plain = run + 1, []
                for leaf, at in enumerate(range(0, len(piece), leaf_chars)):
                    yield run, leaf, piece[at : at + leaf_chars]
                run += 1
        if plain:
            yield run, 0, "".join(plain)


_LOADED: dict[str, ByteBpe] = {}


def _loaded(vocabulary_json: str) -> ByteBpe:
    """One encoder for each Python worker, which serves many tasks."""
    if vocabulary_json not in _LOADED:
        _LOADED.clear()
        _LOADED[vocabulary_json] = ByteBpe(vocabulary_json)
    return _LOADED[vocabulary_json]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _unpacked(ids: bytes) -> list[int]:
    return array("I", ids).tolist()


def _may_be_unsplit(text: str, leaf_chars: int) -> bool:
    """True for every text with ``leaf_chars`` characters in a row that are all or never white space.

    Such a run covers one of the stretches looked at, each half as long.
    """
    half = leaf_chars // 2
    stretches = (text[at : at + half] for at in range(0, len(text) - half + 1, half))
    return any(x.isspace() or len(x.split(None, 1)) == 1 for x in stretches)


def encode_split_texts(
    docs: DataFrame, vocabulary_path: str, text: str = "text", leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``token_ids`` as :func:`encode_texts` does, in one pass, but null for some texts.

    Null marks texts that may have a long unsplit run. Store the result, and give those
    texts to :func:`encode_texts`.
    """
    docs = docs.drop("token_ids")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for batch, texts in text_slices(batches, text):
            ids = [None if _may_be_unsplit(x, leaf_chars) else bpe.encode_packed(x) for x in texts]
            yield with_arrays(batch, token_ids=pa.array(ids, pa.binary()))

    return docs.mapInArrow(encode, with_fields(docs, "token_ids binary"))


def encode_texts(
    docs: DataFrame,
    vocabulary_path: str,
    text: str = "text",
    decode: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, as little-endian unsigned 32-bit integers.

    ``vocabulary_path`` names a byte-level BPE ``tokenizer.json`` that the
    driver can read. With ``decode``, ``decoded`` holds the text that the ids
    give back. A null text counts as an empty one and has no ids; repeated rows
    are encoded each. A text with an unsplit run of ``leaf_chars`` characters
    or more is cut up and encoded by several tasks.
    """
    session = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = session.sparkContext.broadcast(file.read())
    added = ["token_ids", "decoded"] if decode else ["token_ids"]
    docs = docs.drop(*added)
    schema = with_fields(docs, "token_ids binary", *(["decoded string"] if decode else []))

    def append(encoded: Callable[[ByteBpe, pa.RecordBatch, list[str]], list[list[int]]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bpe = _loaded(vocabulary.value)
            for batch, texts in text_slices(batches, text):
                ids = encoded(bpe, batch, texts)
                columns = {"token_ids": pa.array(map(_packed, ids), pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(bpe.decode, ids), pa.string())
                yield with_arrays(batch, **columns)

        return run

    unsplit = F.coalesce(
        (F.length(text) >= leaf_chars)
        & F.col(text).rlike(rf"\S{{{leaf_chars}}}|\s{{{leaf_chars}}}"),
        F.lit(False),
    )
    ordinary = docs.filter(~unsplit).mapInArrow(
        append(lambda bpe, _, texts: [bpe.encode(x) for x in texts]), schema
    )
    own = free_name(docs, "_unsplit")
    runs = stored(docs.filter(unsplit).withColumn(own, F.monotonically_increasing_id()), "runs")
    if runs.isEmpty():
        return ordinary

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for batch, texts in text_slices(batches, text):
            for row, value in zip(batch.column("_unsplit").to_pylist(), texts):
                found = list(bpe.fragments(value, leaf_chars))
                yield pa.RecordBatch.from_pydict(
                    {
                        "_unsplit": [row] * len(found),
                        "run": [x[0] for x in found],
                        "leaf": [x[1] for x in found],
                        "part": [x[2] for x in found],
                    },
                    pa.schema(
                        {
                            "_unsplit": pa.int64(),
                            "run": pa.int64(),
                            "leaf": pa.int64(),
                            "part": pa.string(),
                        }
                    ),
                )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for batch, parts in text_slices(batches, "part"):
            ids = pa.array([_packed(bpe.encode(x)) for x in parts], pa.binary())
            yield with_arrays(batch.select(["_unsplit", "run", "leaf"]), ids=ids)

    def join_leaves(group: pa.Table) -> pa.Table:
        bpe = _loaded(vocabulary.value)
        by_run: dict[int, list[list[int]]] = {}
        for part in group.select(["run", "leaf", "ids"]).sort_by(
            [("run", "ascending"), ("leaf", "ascending")]
        ).to_pylist():
            by_run.setdefault(part["run"], []).append(_unpacked(part["ids"]))
        whole = [token for leaves in by_run.values() for token in bpe.join_all(leaves)]
        columns = {"_unsplit": [group.column("_unsplit")[0].as_py()], "token_ids": [_packed(whole)]}
        types = {"_unsplit": pa.int64(), "token_ids": pa.binary()}
        if decode:
            columns["decoded"], types["decoded"] = [bpe.decode(whole)], pa.string()
        return pa.Table.from_pydict(columns, pa.schema(types))

    joined = (
        runs.select(F.col(own).alias("_unsplit"), text)
        .mapInArrow(cut, "_unsplit long, run long, leaf long, part string")
        .repartition("_unsplit", "run", "leaf")
        .mapInArrow(encode_leaves, "_unsplit long, run long, leaf long, ids binary")
        .groupBy("_unsplit")
        .applyInArrow(
            join_leaves,
            "_unsplit long, token_ids binary" + (", decoded string" if decode else ""),
        )
    )
    return ordinary.unionByName(runs.join(joined.withColumnRenamed("_unsplit", own), own).drop(own))
