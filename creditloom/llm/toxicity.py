"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence.

A text's terms are its words and their four- to eight-byte prefixes, which match inflected forms.
Over the full vocabulary, the signal from the few toxic words would be diluted. Each term that is
significantly more frequent in toxic examples therefore gets its own dimension, and one extra
dimension counts all words. Texts are TF-IDF vectors in that space, with document frequencies from
the whole corpus. Neighbour search is exact (:mod:`creditloom.llm.kernels.block_max`) and votes are
weighted by inverse distance. Platt scaling, fitted on leave-one-out votes, gives probabilities.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creditloom.errors import TooLargeError
from creditloom.llm import exchange
from creditloom.llm.frames import deduplicate_by_key, spread, select_texts, valid_text
from creditloom.llm.kernels.arrays import (
    changes,
    flatten_bytes,
    flatten_values,
    to_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
    lookup_positions,
    split_text_batches,
)
from creditloom.llm.kernels.block_max import BlockMaxIndex, SparseRows
from creditloom.llm.kernels.hashing import (
    LOW_BYTE_MASKS,
    hash_spans,
    read_uint64_windows,
    mix64,
    shingle_sets,
    find_word_spans,
)
from creditloom.runtime import checkpoint

MAX_POSTINGS = 10_000_000

_STEM_LENGTHS = range(4, 9)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_CLUSTER_SIGNATURE_SIZE = 6
# Keeps the inverse-distance weight finite when an example matches the text exactly.
_MIN_DISTANCE = 0.05

_SCORE_SCHEMA = (
    "doc_id long, score double, "
    "evidence array<struct<example_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. ``max_examples`` caps the labelled sample and ``max_terms`` the vocabulary.

    To be selected, a term needs a likelihood-ratio statistic of at least ``significance`` and must
    be at least ``enrichment`` times as frequent in toxic examples as in clean ones.
    """

    max_examples: int = 30_000
    max_terms: int = 20_000
    significance: float = 12.0
    enrichment: float = 10.0
    neighbours: int = 15
    evidence: int = 3


@dataclass(frozen=True)
class _TermSpace:
    """TF-IDF feature space. Dimension 0 counts all words; dimension i counts ``terms[i - 1]``."""

    terms: np.ndarray
    idf: np.ndarray | None = None

    def counts(self, texts: pa.Array) -> SparseRows:
        rows, terms, word_counts = _extract_terms(texts)
        dimensions = lookup_positions(terms, self.terms) + 1
        width = len(self.terms) + 1
        flat_indices = rows[dimensions > 0] * width + dimensions[dimensions > 0]
        flat_indices, counts = np.unique(
            np.r_[np.arange(len(texts)) * width, flat_indices], return_counts=True
        )
        counts[flat_indices % width == 0] = np.maximum(word_counts, 1)
        return SparseRows(
            (flat_indices % width).astype(np.int32),
            counts,
            np.bincount(flat_indices // width),
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with weights ``(1 + ln count) * idf``."""
        counts = self.counts(texts)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        rows = lengths_to_row_indices(counts.lengths)
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the example index, ids and labels by slot, and sigmoid calibration."""

    settings: ToxicitySettings
    space: _TermSpace
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    slope: float = 0.0
    intercept: float = -np.inf

    def votes(self, slots: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the toxic fraction of each row's neighbours, weighted by inverse distance."""
        weights = 1 / (np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _MIN_DISTANCE)
        return (weights * self.toxic[slots]).sum(axis=1) / np.maximum(
            weights.sum(axis=1), 1e-300
        )

    def judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the ``score`` and ``evidence`` for each text."""
        slots, cosines = self.index.nearest(
            self.space.vectors(texts), self.settings.neighbours
        )
        scores = _sigmoid(self.slope * self.votes(slots, cosines) + self.intercept)
        slots = slots[:, : self.settings.evidence]
        cosines = cosines[:, : self.settings.evidence]
        fields = self.ids[slots].ravel(), self.toxic[slots].ravel(), cosines.ravel()
        examples = pa.StructArray.from_arrays(fields, ["example_id", "toxic", "cosine"])
        evidence = to_list_column(examples, np.full(len(slots), slots.shape[1]))
        return {"score": pa.array(scores), "evidence": evidence}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a sample of the ``docs`` listed in ``labels`` (``doc_id, toxic`` as 0 or 1).

    Null labels and labels of unknown documents are ignored; conflicting labels resolve to toxic.
    Exact and near duplicates with the same label are deduplicated. Raises
    ``TooLargeError`` above ``MAX_POSTINGS`` index entries, as every task receives a copy.
    """
    texts = spread(select_texts(docs))
    examples = _sample_examples(texts, labels, settings.max_examples)
    space = _fit_idf(
        _TermSpace(_select_discriminative_terms(examples, settings)), texts
    )

    def vectorize(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        terms, weights, lengths = space.vectors(batch["text"])
        passthrough = {name: batch[name] for name in ("doc_id", "toxic", "draw")}
        features = {
            "terms": to_list_column(terms, lengths),
            "weights": to_list_column(weights, lengths),
        }
        return passthrough | features

    schema = (
        "doc_id long, toxic boolean, draw long, terms array<int>, weights array<double>"
    )
    example_vectors = checkpoint(_map_texts(examples, vectorize, schema))
    if (example_vectors.agg(F.sum(F.size("terms"))).first()[0] or 0) > MAX_POSTINGS:
        raise TooLargeError(
            f"more than {MAX_POSTINGS:,} postings; lower max_examples or max_terms"
        )
    table = example_vectors.toArrow().sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )
    rows = _to_sparse_rows(
        table["terms"].combine_chunks(), table["weights"].combine_chunks()
    )
    # Cluster examples into blocks by their highest-weighted term to tighten the block-max bounds.
    by_weight = np.lexsort(
        (-rows.weights, rows.terms == 0, lengths_to_row_indices(rows.lengths))
    )
    slots = np.argsort(
        rows.terms[by_weight][lengths_to_offsets(rows.lengths)[:-1]], kind="stable"
    )
    index = BlockMaxIndex(rows.take(slots), len(space.idf))
    ids = table["doc_id"].to_numpy()[slots]
    toxic = table["toxic"].to_numpy()[slots]
    model = ToxicityModel(settings, space, index, ids, toxic)
    return _calibrate_model(model, example_vectors) if toxic.any() else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, evidence`` for every row, based only on its full ``text``.

    ``score`` is the probability of being toxic. ``evidence`` lists the nearest examples, with ties
    broken by text hash. Null or empty text scores the same as a single non-toxic word. If the model
    has no toxic examples, all scores are 0. Rows with duplicate or null ids are scored like any
    other.
    """

    def score_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"doc_id": batch["doc_id"], **model.judge(batch["text"])}

    return _map_texts(spread(select_texts(docs)), score_batch, _SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Keep rows that score below ``cutoff``, preserving all columns; see :func:`score_toxicity`.

    Each row is scored in the task that reads it, which avoids joining scores back to the texts.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        scores = [model.judge(batch["text"])["score"] for batch in batches]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return docs.where(score(valid_text()) < cutoff)


def _map_texts(
    texts: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(transform(batch)) for batch in split_text_batches(batches)
        )

    return texts.mapInArrow(map_batches, schema)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and fingerprint of each term occurrence, and each row's word count."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = flatten_bytes(cleaned)
    starts, lengths, word_counts = find_word_spans(_IS_WORD_BYTE.take(data), offsets)
    word_rows = lengths_to_row_indices(word_counts)
    prefixes = read_uint64_windows(data)[starts]
    occurrences = [(word_rows, hash_spans(data, starts, lengths))]
    for stem_length in _STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= stem_length)
        occurrences.append(
            (word_rows[eligible], prefixes[eligible] & LOW_BYTE_MASKS[stem_length])
        )
    rows, terms = exchange.concat_parts(occurrences)
    return rows, terms.view(np.int64), word_counts


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id, text, toxic, draw`` for at most ``limit`` deduplicated labelled texts.

    A large cluster of near duplicates would make all its words look discriminative. Texts with the
    same label are treated as near duplicates when their MinHash signatures match in any LSH band.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    doc_labels = doc_labels.dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(limit)
    sample = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "draw", xxhash64("text")
    )
    sample = deduplicate_by_key(checkpoint(sample))

    def compute_lsh_bands(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        shingles, sizes = shingle_sets(batch["text"], 3)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        salts = mix64(np.arange(2 * _CLUSTER_SIGNATURE_SIZE))
        minhashes = np.stack(
            [np.minimum.reduceat(mix64(shingles ^ salt), starts) for salt in salts], 1
        )
        bands = (minhashes[:, ::2] ^ minhashes[:, 1::2]).ravel().view(np.int64)
        passthrough = {name: batch[name] for name in ("doc_id", "toxic", "draw")}
        return passthrough | {
            "marks": to_list_column(bands, (sizes > 0) * _CLUSTER_SIGNATURE_SIZE)
        }

    signatures = _map_texts(
        sample,
        compute_lsh_bands,
        "doc_id long, toxic boolean, draw long, marks array<long>",
    )
    lsh_buckets = signatures.select("*", explode("marks").alias("mark")).groupBy(
        "toxic", "mark"
    )
    member_ids = sort_array(collect_list(struct("draw", "doc_id")))["doc_id"]
    duplicates = lsh_buckets.agg(F.slice(member_ids, 2, limit).alias("ids"))
    duplicates = duplicates.select(explode("ids").alias("doc_id"))
    return sample.join(broadcast(checkpoint(duplicates)), "doc_id", "left_anti")


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Select the terms most associated with toxic examples, using a G-test on term presence."""

    def extract_term_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, terms, _ = _extract_terms(batch["text"])
        encoded = pa.array(terms).dictionary_encode()
        row_term_keys = np.sort(rows << 32 | encoded.indices.to_numpy())
        rows, codes = np.divmod(row_term_keys[changes(row_term_keys)], 1 << 32)
        return encoded.dictionary.to_numpy()[codes], np.asarray(batch["toxic"])[rows]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, toxic in exchange.coalesce_parts(
            map(extract_term_labels, split_text_batches(batches)), 3_000_000
        ):
            encoded = pa.array(terms).dictionary_encode()
            codes, n_terms = encoded.indices.to_numpy(), len(encoded.dictionary)
            counts = [
                np.bincount(codes[mask], minlength=n_terms) for mask in (toxic, ~toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], names=["term", "toxic", "clean"]
            )

    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    counts = examples.mapInArrow(
        count_terms, "term long, toxic long, clean long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic = col("toxic")
    clean = col("clean")
    total = class_sizes[True] + class_sizes[False]
    pooled_rate = (toxic + clean) / total
    contingency_cells = [
        (observed, size * rate)
        for present, size in ((toxic, class_sizes[True]), (clean, class_sizes[False]))
        for observed, rate in (
            (present, pooled_rate),
            (size - present, 1 - pooled_rate),
        )
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    is_enriched = (
        toxic * class_sizes[False] >= settings.enrichment * class_sizes[True] * clean
    )
    significant_terms = counts.where(
        is_enriched & (g_statistic >= settings.significance)
    )
    top_terms = significant_terms.orderBy(g_statistic.desc(), "term").limit(
        settings.max_terms
    )
    return top_terms.toArrow()["term"].to_numpy()


def _fit_idf(space: _TermSpace, texts: DataFrame) -> _TermSpace:
    def count_doc_freqs(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        dimensions, counts = np.unique(
            space.counts(batch["text"]).terms, return_counts=True
        )
        return {"dimension": dimensions, "texts": counts}

    partial_counts = _map_texts(texts, count_doc_freqs, "dimension int, texts long")
    totals = (
        partial_counts.groupBy("dimension").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(len(space.terms) + 1)
    doc_freqs[totals["dimension"].to_numpy()] = totals["texts"].to_numpy()
    return replace(space, idf=1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs)))


def _to_sparse_rows(terms: pa.Array, weights: pa.Array) -> SparseRows:
    return SparseRows(flatten_values(terms)[0], *flatten_values(weights))


def _calibrate_model(model: ToxicityModel, example_vectors: DataFrame) -> ToxicityModel:
    def predict_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_sparse_rows(batch["terms"], batch["weights"])
            slots, cosines = model.index.nearest(vectors, model.settings.neighbours + 1)
            is_self_match = model.ids[slots] == batch["doc_id"].to_numpy()[:, None]
            neighbours = np.argsort(is_self_match, axis=1, kind="stable")[:, :-1]
            votes = model.votes(
                *(np.take_along_axis(x, neighbours, 1) for x in (slots, cosines))
            )
            yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})

    predictions = example_vectors.mapInArrow(
        predict_leave_one_out, "vote double, toxic boolean"
    ).toArrow()
    predictions = predictions.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    slope, intercept = _fit_sigmoid(
        predictions["vote"].to_numpy(), predictions["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_sigmoid(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept using Newton's method with step halving."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    design = np.stack([votes, np.ones(len(votes))], axis=1)
    coefficients = np.zeros(2)

    def loss(parameters: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ parameters) - targets * (design @ parameters)
        )

    for _ in range(50):
        probabilities = _sigmoid(design @ coefficients)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - probabilities))[0]
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        coefficients += step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
