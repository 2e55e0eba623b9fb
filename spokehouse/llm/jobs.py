"""The text operators applied to whole tables, with their production settings.

Each function takes (spark, folder of tables) and returns one row for every
document or page, with checksums of what its operator made in place of long
texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (alignment, bpe, containment, content_sort, language, main_text, packing, sharding, simhash,
                            token_files, top_k, toxicity)
from spokehouse.session import scratch_root

TOXIC_FROM = 0.3
_SKETCH = {"shingle_words": containment.SHINGLE_WORDS, "fraction": containment.FRACTION,
           "least": containment.LEAST_HASHES}


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe_file() -> str:
    """The sentencepiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A stable split of the documents by id; null ids count as an empty id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, with profiles from the four fifths that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(5) == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict_language(docs, profiles, keep=["doc_id", held_out.alias("held_out")])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's sketch, compared to the next document's and to that of an edited text.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    replaced = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    found = containment.fingerprint_documents(_table(spark, folder, "documents"), edited, **_SKETCH)
    hashes, of_edited, of_next = F.col("hashes"), F.col("edited_hashes"), F.col("next_hashes")
    return found.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        containment.as_text(hashes).alias("fingerprint"), containment.as_text(of_edited).alias("edited_fingerprint"),
        containment.similarity(hashes, of_edited, _SKETCH["fraction"], _SKETCH["least"]).alias("near_edited"),
        containment.similarity(hashes, of_next, _SKETCH["fraction"], _SKETCH["least"]).alias("near_next"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages")) \
        .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and describe each document's ids."""
    path = scratch_root(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, byte_bpe_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, with a model from labels of the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, keep=["doc_id", held_out.alias("held_out")]) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), byte_bpe_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the row with the largest id stays."""
    return content_sort.exact_groups(_table(spark, folder, "documents"), keep="largest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components they form at two bits or fewer."""
    found = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the streaming coder and decode it again."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), byte_bpe_file())
    return bpe.decode_documents(encoded, byte_bpe_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    return sharding.assign_shards(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector."""
    return top_k.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common its links are in the corpus."""
    aligned = alignment.align_documents(_table(spark, folder, "documents"), byte_bpe_file(), piece_bpe_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
