"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded by content
instead. Each window is assigned to a shard by its anchor (a minimizer): the minimum hash of the shorter word n-grams
it contains. Identical windows have identical anchors, and adjacent windows usually share an anchor, so they are
shuffled together as one passage. A passage whose anchor occurs in no other document cannot match and is not shuffled.
Each shard is indexed and queried with its own passages; matching statistics of at least the window length
identify the spans to remove.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.arrays import (
    WordSpans,
    to_binary_array,
    mark_run_starts,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sliding_hashes,
    sliding_minima,
)
from marketyard.llm.corpus import (
    columns_except,
    text_digest,
    doc_rank,
    unpack_struct,
    releasing_shuffles,
    text_or_empty,
)
from marketyard.llm.fm_index import FMIndex
from marketyard.llm.tasks import (
    Columns,
    make_block_udf,
    compress_text,
    decompress,
    map_blocks,
    map_groups,
)
from marketyard.operators.joins import skew_join
from marketyard.scratch import materialize

_TEXT_REF_COLUMNS = ["text_id", "doc_rank"]
_ANCHORS_SCHEMA = "text_id binary, doc_rank long, n_words long, anchors array<long>"
_PASSAGES_SCHEMA = "source_id binary, doc_rank long, offset long, anchor long, crowded boolean, text string"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"text_id binary, first_rank long, n_words long, spans {_SPANS_TYPE}"
# Each distinct text is searched once, for the first document that contains it. Later copies are duplicates in full.
_DOC_SPANS_SQL = (
    "if(doc_rank > first_rank, array(named_struct('start', 0L, 'end', n_words)), spans)"
)
_RESULT_COLUMNS = ["n_words", "n_removed", "removed_spans"]


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 50, shard_passages: int = 6000, crowd: int = 4000
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input. Returns all rows and columns, with duplicate spans removed from `text` and the rest of it unchanged. Adds
    `n_words`, `n_removed` and `removed_spans` (word positions, end exclusive), replacing columns with those names.

    Each index holds about `shard_passages` passages. An anchor that occurs more than `crowd` times is treated as a hot
    key: its windows are repartitioned by the hash of the full window, so boilerplate cannot skew a shard. Neither
    parameter affects the result.

    Null text has no words and stays null. Rows with the same `doc_id` are not deduplicated against each other, and
    null IDs sort last. Empty input produces an empty result.
    """
    keyed_df = docs_df.select(
        text_digest(text_or_empty()).alias("text_id"),
        doc_rank(),
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.isnull("text").alias("was_null"),
        text_or_empty().alias("text"),
    )
    with releasing_shuffles(docs_df.sparkSession):
        duplicates_df = _find_duplicate_spans(
            keyed_df.select(*_TEXT_REF_COLUMNS, "text"),
            window,
            max(1, window // 3),
            shard_passages,
            crowd,
        )

    joined_df = skew_join(
        keyed_df.withColumn("text", compress_text(F.col("text"))),
        duplicates_df,
        "text_id",
    )
    remove_spans_udf = make_block_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}",
    )
    result_df = joined_df.select(
        "row", "was_null", remove_spans_udf("text", F.expr(_DOC_SPANS_SQL)).alias("cut")
    )
    result_df = result_df.withColumn(
        "row",
        F.col("row").withField("text", F.when(~F.col("was_null"), F.col("cut.text"))),
    )
    return result_df.select(
        *unpack_struct("row", columns_except(docs_df, *_RESULT_COLUMNS)),
        *unpack_struct("cut", _RESULT_COLUMNS),
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, anchor_words: int, shard_passages: int, crowd: int
) -> DataFrame:
    """Return `first_rank` and the duplicate `spans` for each distinct text of at least `window` words.

    The spans cover words that occur in an earlier document, and may overlap. Passages with a hot (`crowded`) anchor
    are processed recursively as texts, using the full window as the anchor.
    """
    window_kwargs = {"window": window, "anchor_words": anchor_words}
    anchors_df = map_blocks(
        texts_df, partial(_extract_anchors, **window_kwargs), _ANCHORS_SCHEMA
    )
    grouped_by_text = anchors_df.filter("size(anchors) > 0").groupBy(
        "text_id", "n_words", "anchors"
    )
    distinct_df = materialize(grouped_by_text.agg(F.min("doc_rank").alias("doc_rank")))

    compressed_df = texts_df.select(
        *_TEXT_REF_COLUMNS, compress_text(F.col("text")).alias("body")
    )
    candidates_df = skew_join(
        _find_shared_anchors(distinct_df, crowd if anchor_words < window else None),
        compressed_df,
        _TEXT_REF_COLUMNS,
        "inner",
    )
    passages_df = map_blocks(
        candidates_df, partial(_extract_passages, **window_kwargs), _PASSAGES_SCHEMA
    )
    passages_df = materialize(passages_df.withColumn("text_id", text_digest("text")))

    shard_input_df = (
        passages_df.filter("NOT crowded")
        .groupBy("anchor", "text")
        .agg(F.min("doc_rank").alias("first_rank"))
    )
    shard_input_df = shard_input_df.withColumn("text_id", text_digest("text"))
    matches_df = map_groups(
        shard_input_df,
        "anchor",
        partial(_find_shard_duplicates, window=window),
        _MATCHES_SCHEMA,
        shard_passages,
    )
    hot_passages_df = passages_df.filter("crowded").select(*_TEXT_REF_COLUMNS, "text")
    if not hot_passages_df.isEmpty():
        matches_df = matches_df.unionByName(
            _find_duplicate_spans(
                hot_passages_df, window, window, shard_passages, crowd
            )
        )

    matched_df = skew_join(
        passages_df.select("source_id", "offset", *_TEXT_REF_COLUMNS),
        matches_df,
        "text_id",
        "inner",
    )
    source_span = F.expr(
        "named_struct('start', offset + span.start, 'end', offset + span.end)"
    )
    spans_by_source = matched_df.withColumn(
        "span", F.explode(F.expr(_DOC_SPANS_SQL))
    ).groupBy(F.col("source_id").alias("text_id"))
    first_ranks_df = distinct_df.selectExpr(
        "text_id", "doc_rank AS first_rank", "n_words"
    )
    return first_ranks_df.join(
        spans_by_source.agg(F.collect_set(source_span).alias("spans")),
        "text_id",
        "left",
    )


def _find_shared_anchors(texts_df: DataFrame, crowd: int | None) -> DataFrame:
    """Return each text's anchors that also occur in another document (`shared`), and the hot ones among them (`crowded`)."""
    anchors_df = texts_df.select(
        *_TEXT_REF_COLUMNS, F.explode("anchors").alias("anchor")
    )
    anchor_stats_df = anchors_df.groupBy("anchor").agg(
        (F.min("doc_rank") < F.max("doc_rank")).alias("shared"),
        (F.lit(False) if crowd is None else F.count("*") > crowd).alias("crowded"),
    )
    shared_by_text = skew_join(
        anchors_df, anchor_stats_df.filter("shared").drop("shared"), "anchor", "inner"
    ).groupBy(*_TEXT_REF_COLUMNS)
    return shared_by_text.agg(
        F.expr("collect_set(anchor) AS shared"),
        F.expr("collect_set(if(crowded, anchor, NULL)) AS crowded"),
    )


def _compute_passage_bounds(
    words: WordSpans, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start word, word count and anchor of each passage.

    A passage is a run of at most `window` consecutive windows with the same anchor.
    """
    text_indices, starts = words.windows(window)
    anchors = sliding_minima(
        sliding_hashes(words.hashes(), anchor_words), window - anchor_words + 1
    )[starts]
    window_indices = np.arange(len(starts))
    index_in_run = window_indices - np.maximum.accumulate(
        window_indices * mark_run_starts(text_indices, anchors)
    )
    first_windows = np.flatnonzero(index_in_run % window == 0)
    sizes = np.diff(np.r_[first_windows, len(starts)]) + window - 1
    return (
        text_indices[first_windows],
        starts[first_windows],
        sizes,
        anchors[first_windows].view(np.int64),
    )


def _extract_anchors(block: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    words = WordSpans(block["text"])
    text_indices, _, _, anchors = _compute_passage_bounds(words, window, anchor_words)
    return (
        *block.select(_TEXT_REF_COLUMNS).columns,
        words.counts,
        to_list_array(anchors, text_indices.searchsorted(range(len(block) + 1))),
    )


def _extract_passages(block: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    words = WordSpans(decompress(block["body"]))
    passages = _compute_passage_bounds(words, window, anchor_words)
    is_shared = np.isin(passages[-1], block["shared"].flatten().to_numpy())
    text_indices, starts, sizes, anchors = (column[is_shared] for column in passages)
    is_hot = np.isin(anchors, block["crowded"].flatten().to_numpy())
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[starts + sizes - 1].tolist()
    )
    texts = pa.array([data[start:end] for start, end in byte_ranges], pa.binary()).view(
        pa.string()
    )
    return (
        *block.select(_TEXT_REF_COLUMNS).take(text_indices).columns,
        starts - words.offsets[text_indices],
        anchors,
        is_hot,
        texts,
    )


def _find_shard_duplicates(shard: pa.RecordBatch, window: int) -> Columns:
    words = pc.ascii_split_whitespace(shard["text"])
    encoded_words = words.flatten().dictionary_encode()
    offsets = sizes_to_offsets(pc.list_value_length(words).to_numpy())
    passages = encoded_words.indices.to_numpy(), offsets, shard["first_rank"].to_numpy()
    match_lengths = FMIndex(
        *passages, len(encoded_words.dictionary)
    ).matching_statistics(*passages)
    starts = np.flatnonzero(match_lengths >= window)
    spans = _mask_to_spans(
        _ranges_to_mask(starts, starts + match_lengths[starts], offsets[-1]), offsets
    )
    return shard["text_id"], shard["first_rank"], np.diff(offsets), spans


def _remove_spans(bodies: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by `spans`, along with each word's trailing whitespace."""
    words = WordSpans(decompress(bodies))
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    word_mask = _ranges_to_mask(starts, ends, len(words.starts))

    next_starts = np.minimum(
        np.r_[words.starts, len(words.data)][1:],
        np.repeat(words.text_offsets[1:], words.counts),
    )
    byte_mask = _ranges_to_mask(
        words.starts[word_mask], next_starts[word_mask], len(words.data)
    )
    bytes_removed = sizes_to_offsets((next_starts - words.starts) * word_mask)[
        words.offsets
    ]
    texts = to_binary_array(
        words.data[~byte_mask], words.text_offsets - bytes_removed
    ).view(pa.string())
    results = [
        texts,
        words.counts,
        np.diff(sizes_to_offsets(word_mask)[words.offsets]),
        _mask_to_spans(word_mask, words.offsets),
    ]
    return pa.StructArray.from_arrays(results, ["text", *_RESULT_COLUMNS])


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert runs of true values in `mask` to spans for each text, relative to the start of that text."""
    text_indices = offsets_to_parent_indices(offsets)
    run_bounds = np.r_[np.flatnonzero(mark_run_starts(text_indices, mask)), len(mask)]
    starts, ends = (
        bound[mask[run_bounds[:-1]]] for bound in (run_bounds[:-1], run_bounds[1:])
    )
    base_offsets = offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, starts.searchsorted(offsets))
