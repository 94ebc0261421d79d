"""Jobs over the tables of a source folder, one for each training-data operator.

Each takes ``(spark, source_dir)`` and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.llm.alignment import align_tokenizers
from traitlens.llm.chat_rotation import rotate_perspectives
from traitlens.llm.licenses import fit_licence_index, scan_licences
from traitlens.llm.packing import cut_into_pieces, pack_pieces
from traitlens.llm.pii import BASE_KINDS, find_pii, fit_span_classifier
from traitlens.llm.quality import apply_quality_rules, fit_quality_model
from traitlens.llm.sharding import shard_records, winning_shard
from traitlens.llm.simhash import near_duplicates
from traitlens.llm.tokens import encode_split_texts, encode_texts
from traitlens.llm.toxicity import fit_toxicity_model, score_toxicity
from traitlens.llm.vectors import top_inner_products
from traitlens.llm.warc import assemble_captures, read_warc, write_warc
from traitlens.llm.whitening import fit_whitening, whiten
from traitlens.session import stored, work_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Token that ends each document in a packed sequence.
END_TOKEN = 2
# Score from which a document counts as toxic.
TOXIC_FROM = 0.3
# Rows with such an id ask for their neighbours.
QUERY_EVERY = 20
NEIGHBOURS = 20
# Shards of a corpus, and the bytes that a record takes besides its text.
SHARDS = 40
RECORD_BYTES = 16


def _table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet").select(*columns)


def _vocabulary(path: str | None) -> str:
    """``path``, or else the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_pieces(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and give each piece its place in a training sequence."""
    vocabulary = _vocabulary(vocabulary_path)

    def pieces(encoded: DataFrame) -> DataFrame:
        return cut_into_pieces(encoded, END_TOKEN).select(
            "doc_id", "text", "piece", "start", "length", F.crc32("piece_ids").alias("ids_crc32")
        )

    encoded = encode_split_texts(docs.select("doc_id", "text"), vocabulary)
    # Texts are only kept where they have yet to be encoded.
    waiting = F.when(F.col("token_ids").isNull(), F.coalesce("text", F.lit("")))
    found = stored(pieces(encoded.withColumn("text", waiting)), "encoded-pieces")
    unsplit = found.filter("piece is null").select("doc_id", "text")
    found = found.filter("piece is not null")
    if not unsplit.isEmpty():
        found = found.unionByName(pieces(encode_texts(unsplit, vocabulary)))
    return pack_pieces(found.drop("text"))


def rotate_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers, with loss masks."""
    return rotate_perspectives(
        _table(spark, source_dir, "conversations", "conv_id", "turn", "role", "text")
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packed_pieces(_table(spark, source_dir, "documents", "doc_id", "text"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    trusted = _table(spark, source_dir, "labels", "doc_id", "quality").filter("quality = 1")
    judged = apply_quality_rules(docs, fit_quality_model(docs, trusted))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, against all vectors."""
    vectors = _table(spark, source_dir, "embeddings", "vec_id", "embedding")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(vectors, queries, NEIGHBOURS)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    return encode_texts(docs, _vocabulary(None), decode=True).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    found = find_pii(docs, fit_span_classifier(docs)).select("doc_id", "pii")

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return found.selectExpr(
        "doc_id",
        *[
            f"cast(size(filter(pii, s -> s.base and s.kind = '{kind}')) as long) as n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({listed('filter(pii, s -> s.base)')}, 256) as base_sha256",
        f"{listed('pii')} as spans",
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each capture."""
    path = work_dir(spark, "archives")
    pages = _table(spark, source_dir, "pages", "page_id", "url", "html")
    write_warc(pages, path, written_at="2024-01-01T00:00:00Z")
    captures = assemble_captures(read_warc(spark, path, payloads=False))
    return captures.selectExpr(
        "cast(metadata.fields['pageId'] as long) as page_id",
        "coalesce(response.payload_bytes, cast(metadata.fields['payloadLength'] as long))"
        " as payload_bytes",
        "response.payload_digest as payload_digest",
        "response.record_type as record_type",
        "cast(nullif(split_part(response.refers_to, ':', 3), '') as long) as refers_to",
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, source_dir, "documents", "doc_id", "text"))
    return groups.select(
        "doc_id",
        F.expr("lower(lpad(hex(simhash), 16, '0'))").alias("fingerprint"),
        "component_id",
    )


def scan_document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    found = scan_licences(docs, fit_licence_index(docs))
    return found.selectExpr(
        "doc_id",
        "n_words",
        "cast(size(phrase_starts) as long) as n_base",
        "array_min(phrase_starts) as first_word",
        "array_max(phrase_starts) as last_word",
        "array_join(phrase_labels, ',') as base_labels",
        "array_join(array_sort(array_union(phrase_labels, notice_labels)), ',') as labels",
        "licence_score as score",
    )


def score_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    labels = _table(spark, source_dir, "labels", "doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def align_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with corpus-wide counts."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    return align_tokenizers(docs, _vocabulary(None), piece_model)


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the eight directions in which embeddings vary most."""
    vectors = _table(spark, source_dir, "embeddings", "vec_id", "embedding")
    model = fit_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.expr("try_cast(deviation as long)").alias("deviation"),
            "whitened",
            F.get(shares, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    shards = dict.fromkeys(range(SHARDS), 1.0)
    records = _table(spark, source_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        winning_shard(F.col("doc_id"), shards | {SHARDS: 1.0}).alias("grown_shard"),
    )
    return shard_records(records, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
