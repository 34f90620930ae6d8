"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table, with digests."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char_length,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from creditloom.llm import presets
from creditloom.llm.bpe import encode_documents
from creditloom.llm.chat import pack_conversations, restore_conversations
from creditloom.llm.embedding_dedup import find_embedding_duplicates
from creditloom.llm.jaccard_join import cluster_near_duplicates
from creditloom.llm.language_id import fit_language_model, identify_languages
from creditloom.llm.mixing import mix_sources
from creditloom.llm.sharding import shard_documents
from creditloom.llm.suffix_dedup import remove_repeats
from creditloom.llm.top_k import quantize_embeddings, top_inner_products
from creditloom.llm.toxicity import fit_toxicity, score_toxicity
from creditloom.sources.tables import read_table

_CONVERSATION_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = presets.fold(5) == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte repeats of earlier documents; return removal counts and an output digest."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, connected component and keep flag."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by quantized inner product for each id divisible by 20."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of four-word shingles with a threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack and restore each conversation, then hash its turns and the text included in the loss."""
    tokenizer = presets.load_multilingual_tokenizer()
    restored_df = restore_conversations(pack_conversations(turns, tokenizer), tokenizer)
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    parts_df = restored_df.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        "loss_text",
        char_length("formatted").alias("formatted_chars"),
    )
    ordered_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered_df.mapInArrow(_digest_parts, _CONVERSATION_DIGEST_SCHEMA)


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally. SHA-256 is sequential, so parts must be sorted."""

    def compute_digest(conv_id: int, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts.update(
                turns=part["n_turns"],
                loss=len(part["loss_text"]),
                all=part["formatted_chars"],
            )
        return {
            "conv_id": conv_id,
            "n_turns": counts["turns"],
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": counts["loss"],
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": counts["all"],
        }

    parts = (part for batch in batches for part in batch.to_pylist())
    digests = starmap(compute_digest, groupby(parts, itemgetter("conv_id")))
    return (pa.RecordBatch.from_pylist(list(rows)) for rows in batched(digests, 10_000))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, weighted by domain, language and source."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(presets.prepare_mix_input(docs), presets.TRAINING_MIX)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = presets.fold(3) == 1
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, presets.load_multilingual_tokenizer(), verify=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
