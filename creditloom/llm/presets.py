"""Production settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, regexp_count, when

from creditloom.llm.bpe import Tokenizer
from creditloom.llm.mixing import MixConfig

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Sources are weighted equally within a language. English has 3x the weight of any other language.
TRAINING_MIX = MixConfig(
    weights={
        ("snippet",): 0.05,
        ("article",): 0.65,
        ("long_form",): 0.30,
        ("*", "en"): 3,
    },
    max_epochs=3,
)
MIN_ARTICLE_LENGTH = 100
MIN_LONG_FORM_LENGTH = 2000


def load_multilingual_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level tokenizer from ``directory`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fold(num_folds: int) -> Column:
    """Assign each document a zero-based fold using the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string")) % num_folds


def prepare_mix_input(docs: DataFrame) -> DataFrame:
    """Prepare documents for mixing, using word count to estimate tokens and assign the domain."""
    word_count = regexp_count("text", lit(r"\S+"))
    counts_df = docs.select("doc_id", "lang", "source", word_count.alias("n_tokens"))
    domain = (
        when(col("n_tokens") >= MIN_LONG_FORM_LENGTH, "long_form")
        .when(col("n_tokens") >= MIN_ARTICLE_LENGTH, "article")
        .otherwise("snippet")
    )
    return counts_df.withColumn("domain", domain)
