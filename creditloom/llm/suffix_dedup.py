"""Remove substrings that already occur in an earlier document, using a distributed suffix sort.

1. Tasks extract anchored suffixes from their texts (:mod:`creditloom.llm.kernels.suffixes`), sort
   them into one run per bucket and front-code each run.
2. Spark shuffles the runs. Each bucket's task merges its runs with loser trees
   (:mod:`creditloom.llm.kernels.loser_tree`), producing that partition of the suffix array and its
   longest common prefix (LCP) lengths, which identify the repeats.
3. The repeated spans are grouped by document and removed from the texts.

A bucket holds the suffixes of about ``BUCKET_BYTES`` of text regardless of corpus size. With very
many buckets the shuffle takes several hops, each merging runs and repartitioning them more finely,
so runs stay long and trees stay shallow. Suffixes are deduplicated before every hop.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    decode,
    encode,
    inline,
    is_valid_utf8,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from creditloom.llm import exchange
from creditloom.llm.exchange import Routing
from creditloom.llm.frames import (
    find_frequent_keys,
    materialize_and_release,
    deduplicate_by_key,
    spread,
    select_texts,
)
from creditloom.llm.kernels import suffixes
from creditloom.llm.kernels.arrays import (
    to_list_column,
    lengths_to_offsets,
    group_rows_by_key,
    split_text_batches,
)
from creditloom.llm.kernels.loser_tree import as_strings, merge_runs
from creditloom.llm.kernels.suffixes import Spans, Suffixes

BUCKET_BYTES = 6 << 20
RUN_SUFFIXES = 300_000

# Hot seeds, which occur in many distinct contexts in a sample, are spread across buckets to reduce
# skew. This affects only load balancing.
CROWD_SAMPLE = 0.01
CROWD_SIZE = 50
MAX_HOT_SEEDS = 1_000_000

_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Matches a partial UTF-8 character: continuation bytes at the start, or a truncated one at the end.
_PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return ``doc_id, spans`` for each document that repeats a substring of one with a smaller id.

    A byte is a repeat if it lies in a substring of ``length`` UTF-8 bytes that also occurs in such
    a document. ``spans`` lists the maximal repeated ranges in order, as half-open byte offsets.
    Matches never cross document boundaries, and repeats within one document are ignored. Null,
    empty and short texts have no spans. Rows with a null id are dropped, and duplicate ids keep the
    greatest text.
    """
    return _find_repeated_spans(deduplicate_by_key(select_texts(docs)), length)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per document; see :func:`repeated_spans` for rules.

    ``kept`` holds the bytes outside the spans. It is binary, as a span may end inside a character.
    """
    texts = deduplicate_by_key(select_texts(docs))
    with_spans = texts.join(_find_repeated_spans(texts, length), "doc_id", "left")
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    retained_bytes = array_join(
        _split_around_spans(col("text"), col("spans")), ""
    ).cast("binary")
    n_bytes = octet_length("text").cast("long")
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", retained_bytes.alias("kept")
    )


def strip_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all other columns.

    Characters split by a span boundary are also removed. Documents that become empty are dropped;
    those without repeats are unchanged, even if null or empty. See :func:`repeated_spans`.
    """
    docs = deduplicate_by_key(docs)
    with_spans = docs.select("doc_id", struct("*").alias("row"))
    with_spans = with_spans.join(
        _find_repeated_spans(select_texts(docs), length), "doc_id", "left"
    )
    segments = _split_around_spans(make_valid_utf8("row.text"), col("spans"))
    stripped_text = array_join(transform(segments, _trim_partial_characters), "")
    stripped_rows = F.filter(
        array(col("row").withField("text", stripped_text)), lambda row: row.text != ""
    )
    output_rows = when(col("spans").isNull(), array("row")).otherwise(stripped_rows)
    return with_spans.select(inline(output_rows))


def _trim_partial_characters(segment: Column) -> Column:
    """Trim partial UTF-8 characters from both ends of a segment of otherwise valid text."""
    latin1_text = decode(segment.cast("binary"), "ISO-8859-1")
    trimmed = encode(
        regexp_replace(latin1_text, _PARTIAL_UTF8_PATTERN, ""), "ISO-8859-1"
    )
    return when(is_valid_utf8(segment), segment).otherwise(trimmed.cast("string"))


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the segments of a text before, between and after its spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))

    def extract_segments(content: Column) -> Column:
        return zip_with(
            starts, ends, lambda a, b: content.substr(a + 1, b - a).cast("string")
        )

    # Bind the text as a lambda argument so it is cast to binary once rather than once per segment.
    return transform(array(text.cast("binary")), extract_segments)[0]


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    if not 2 <= length <= 1000:
        raise ValueError("the length of a repeat must be from 2 to 1000 bytes")
    routing = Routing.for_texts(texts, BUCKET_BYTES)
    # A span record is about a quarter of the size of its source suffix.
    span_routing = Routing.with_buckets(math.ceil(routing.buckets / 4))
    sorter = _SuffixSort(length, routing, span_routing, _find_hot_seeds(texts, length))

    # Sort within partitions so that a retried task produces identical runs.
    sorted_texts = spread(texts).sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(sorter.first_runs, exchange.BLOCK_SCHEMA)
    for hop in range(1, routing.hops + 1):
        blocks = routing.each_bucket(blocks, partial(sorter.merge, hop))
    schema = f"doc_id long, spans {_SPANS_TYPE}"
    spans = span_routing.deliver(
        blocks, itemgetter(0), _group_spans_by_document, schema
    )
    return materialize_and_release(spans, "repeated-spans")


def _find_hot_seeds(texts: DataFrame, length: int) -> np.ndarray:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct, _ in _iter_deduplicated_suffixes(
            batches, length, np.empty(0, np.uint64)
        ):
            yield pa.record_batch({"key": distinct.routes().view(np.int64)})

    sampled = texts.sample(CROWD_SAMPLE, seed=0).mapInArrow(extract_seeds, "key long")
    return np.sort(
        find_frequent_keys(sampled, CROWD_SIZE, MAX_HOT_SEEDS)[0].view(np.uint64)
    )


def _iter_deduplicated_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, crowded: np.ndarray
) -> Iterator[tuple[Suffixes, Spans]]:
    extract_suffixes = partial(suffixes.anchored, length=length, crowded=crowded)
    chunks = chain.from_iterable(map(extract_suffixes, split_text_batches(batches)))
    for columns in exchange.coalesce_parts(chunks, RUN_SUFFIXES):
        yield suffixes.deduplicate_suffixes(Suffixes(*columns))


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side stages of the distributed suffix sort.

    Each block holds some of the already resolved spans, followed by a front-coded run.
    """

    length: int
    routing: Routing
    span_routing: Routing
    crowded: np.ndarray

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffix_batch, spans in _iter_deduplicated_suffixes(
            batches, self.length, self.crowded
        ):
            yield self._deal(
                0,
                self.routing.origin(suffix_batch.doc + suffix_batch.position),
                suffix_batch,
                spans,
            )

    def merge(
        self, hop: int, bucket: int, blocks: Iterator[list[np.ndarray]]
    ) -> pa.RecordBatch:
        """Merge a bucket's runs and emit repartitioned runs, or repeated spans on the last hop."""
        columns = exchange.concat_parts([*block, [len(block[-1])]] for block in blocks)
        spans = Spans(*columns[:3])
        run_offsets = lengths_to_offsets(columns[-1])
        suffix_batch, run_lcp = suffixes.decoded(columns[3:-1], self.length)
        del columns
        is_last_hop = hop == self.routing.hops
        if len(run_lcp):
            order, merged_lcp = merge_runs(suffix_batch.after, run_lcp, run_offsets)
            if is_last_hop:
                new_spans = suffixes.find_repeated_windows(
                    suffix_batch, order, merged_lcp
                )
            else:
                suffix_batch, new_spans = suffixes.deduplicate_suffixes(
                    suffix_batch.take(order)
                )
            spans = Spans(*exchange.concat_parts([spans, new_spans]))
        if not is_last_hop:
            return self._deal(hop, bucket, suffix_batch, spans)
        spans = spans.merged()
        origin = bucket % self.span_routing.buckets
        return exchange.partition_by_bucket(
            self.span_routing.targets(0, origin, spans.doc), spans
        )

    def _deal(
        self, hop: int, bucket: int, suffix_batch: Suffixes, spans: Spans
    ) -> pa.RecordBatch:
        spans = spans.merged()
        suffix_groups, span_groups = (
            group_rows_by_key(self.routing.targets(hop, bucket, keys))
            for keys in (suffix_batch.routes(), spans.doc)
        )
        empty_indices, blocks = np.empty(0, np.int64), {}
        for target in sorted(suffix_groups.keys() | span_groups.keys()):
            run = suffix_batch.take(suffix_groups.get(target, empty_indices))
            if hop == 0:
                run = run.take(np.argsort(as_strings(run.after)))
            span_columns = [
                column[span_groups.get(target, empty_indices)] for column in spans
            ]
            blocks[target] = exchange.serialize_block(
                [*span_columns, *suffixes.front_encode(run)]
            )
        return exchange.blocks_to_batch(blocks)


def _group_spans_by_document(
    _: int, blocks: Iterator[list[np.ndarray]]
) -> pa.RecordBatch:
    spans = Spans(*exchange.concat_parts(blocks)).merged()
    doc_ids, counts = np.unique(spans.doc, return_counts=True)
    ranges = pa.StructArray.from_arrays([spans.start, spans.end], ["start", "end"])
    return pa.record_batch({"doc_id": doc_ids, "spans": to_list_column(ranges, counts)})
