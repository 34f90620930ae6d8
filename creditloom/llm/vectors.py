"""Vector validation and dimension helpers shared by the embedding operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, when

from creditloom.llm.frames import deduplicate_by_key


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate ``vec_id, embedding`` by id, nulling vectors with a null or non-finite value."""
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    return vectors.select(
        "vec_id", when(is_finite, col("embedding")).alias("embedding")
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector length (at least 1), used for zero-padding."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, max(width or 0, 1)
