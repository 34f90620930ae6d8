"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Null and empty texts pass through the three filters
unchanged and are dropped during mixing because they have no tokens. From the second stage on, rows
with a null id are dropped, and duplicate ids are resolved by keeping the text that sorts last.
Extra columns are passed through regardless of name, and an empty input produces an empty result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, sha2, size

from creditloom.llm import presets
from creditloom.llm.bpe import encode_documents
from creditloom.llm.frames import deduplicate_by_key
from creditloom.llm.jaccard_join import drop_near_duplicates
from creditloom.llm.mixing import mix_sources
from creditloom.llm.suffix_dedup import strip_repeats
from creditloom.llm.toxicity import drop_toxic, fit_toxicity
from creditloom.runtime import materialize
from creditloom.sources.tables import read_table

# Limit mixing to one epoch so it does not reintroduce duplicates after deduplication.
SINGLE_PASS_MIX = replace(presets.TRAINING_MIX, share=0.8, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. One of five label folds is held out."""
    train_labels = read_table(spark, sf_dir, "labels").where(presets.fold(5) != 0)
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a word 5-gram Jaccard threshold of 0.8, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte passages that occur in an earlier document and recompute ``n_chars``."""
    stripped_df = strip_repeats(docs, length=50)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn("n_chars", char_length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the target weights as one epoch allows."""
    docs = deduplicate_by_key(docs)
    sampled_df = mix_sources(presets.prepare_mix_input(docs), SINGLE_PASS_MIX)
    sampled_df = sampled_df.select(col("doc_id").alias("drawn"))
    return docs.join(sampled_df, docs["doc_id"] == sampled_df["drawn"], "left_semi")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and the SHA-256 of the decoded bytes."""
    return encode_documents(
        docs, presets.load_multilingual_tokenizer(), verify=True
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
