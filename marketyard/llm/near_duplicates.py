"""Near-duplicate detection by a Jaccard self-join on word n-grams: MinHash LSH, then verification on the full sets.

Exact duplicates are collapsed first. Texts that share a band hash are candidates, but candidate pairs are never
materialized, since one bucket may hold a third of the corpus. Instead, texts with candidates are partitioned into
cells of bounded size, and two cells that share a bucket form a tile. Each task compares a tile's n-gram sets by matrix
multiplication and returns one row per text. Every pair belongs to exactly one tile, so each link is counted once.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.arrays import (
    WordSpans,
    mark_run_starts,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sliding_hashes,
)
from marketyard.llm.corpus import MAX_RANK, text_digest, doc_rank, text_or_empty
from marketyard.llm.tasks import (
    Columns,
    compress_text,
    decompress,
    map_blocks,
    map_groups,
)
from marketyard.operators.components import connected_components
from marketyard.operators.joins import skew_join
from marketyard.scratch import materialize

# Per-text overhead in a tile, added to the text's size in bytes. This bounds the number of texts in a cell.
_ROW_OVERHEAD_BYTES = 2000
_MATRIX_COLUMNS = 2048


class LshBanding(NamedTuple):
    """LSH parameters for a signature of `bands` times `rows` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class JoinSettings(NamedTuple):
    """Settings for the similarity join.

    Two texts are linked if the Jaccard similarity of their n-grams of `gram_words` words is at least `threshold`.
    A pair exactly at the threshold is found with probability at least `recall`, and more similar pairs almost surely.
    Pairs below the threshold are never linked. `max_hashes` limits the signature length, and `cell_bytes` limits the
    size of a cell, which is half of a task's input.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    cell_bytes: int = 2_000_000


def choose_banding(threshold: float, recall: float, max_hashes: int) -> LshBanding:
    """Return the most selective banding (most rows per band) that reaches `recall` at `threshold` in `max_hashes`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if LshBanding(max_hashes // rows, rows).recall(threshold) >= recall:
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `n_links` and `class_size` for each input row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates. A class is a
    connected component of those links. Its ID is its minimum `doc_id`, or null if none of its rows has one.

    Words are split on ASCII whitespace. A text shorter than one n-gram is treated as a single n-gram of all its words,
    so null, empty and blank texts are duplicates of each other. Repeated rows also count as duplicates. Other columns
    are ignored, and empty input produces an empty result.
    """
    doc_keys_df = docs_df.select(
        F.col("doc_id").cast("long"), text_digest(text_or_empty()).alias("text_id")
    )
    class_id = F.nullif(F.col("leader.first_rank"), F.lit(MAX_RANK)).alias("class_id")
    return skew_join(
        doc_keys_df, _compute_duplicate_classes(docs_df, settings), "text_id"
    ).select("doc_id", class_id, "n_links", "class_size")


def deduplicate_by_class(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the minimum `doc_id` from each `jaccard_join` class, preserving all columns."""
    duplicate_ids_df = (
        _compute_duplicate_classes(docs_df, settings)
        .filter("text_id != leader.text_id")
        .select("text_id")
    )
    keyed_df = docs_df.select(
        text_digest(text_or_empty()).alias("text_id"),
        doc_rank(),
        F.struct("*").alias("row"),
    )
    first_rows_df = keyed_df.groupBy("text_id").agg(
        F.min_by("row", "doc_rank").alias("row")
    )
    return first_rows_df.join(duplicate_ids_df, "text_id", "left_anti").select("row.*")


def _compute_duplicate_classes(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `n_links`, `class_size` and the class representative (`leader`) for each distinct text."""
    texts_df = _deduplicate_texts(docs_df, settings)
    links_df = materialize(_verify_candidate_pairs(docs_df, texts_df, settings))
    components_df = connected_components(
        links_df.selectExpr("text_id AS a", "root AS b")
    ).toDF("text_id", "component")
    vertices_df = texts_df.select(
        "text_id", "copies", F.struct("first_rank", "text_id").alias("itself")
    )
    degrees_df = links_df.groupBy("text_id").agg(F.sum("partners").alias("partners"))
    linked_df = materialize(
        degrees_df.join(components_df, "text_id").join(vertices_df, "text_id")
    )
    classes_df = linked_df.groupBy("component").agg(
        F.min("itself").alias("leader"), F.sum("copies").alias("class_size")
    )
    linked_df = skew_join(
        linked_df.select("text_id", "partners", "component"), classes_df, "component"
    )
    return vertices_df.join(linked_df, "text_id", "left").selectExpr(
        "text_id",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(class_size, copies) AS class_size",
        "coalesce(leader, itself) AS leader",
    )


def _deduplicate_texts(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    banding = choose_banding(settings.threshold, settings.recall, settings.max_hashes)
    keyed_df = docs_df.select(
        text_digest(text_or_empty()).alias("text_id"),
        doc_rank(),
        (F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES).alias(
            "weight"
        ),
        text_or_empty().alias("text"),
    )

    def hash_block(block: pa.RecordBatch) -> Columns:
        return *block.columns[:-1], compute_band_hashes(
            block["text"], settings.gram_words, banding
        )

    hashed_df = map_blocks(
        keyed_df,
        hash_block,
        "text_id binary, doc_rank long, weight long, buckets array<long>",
    )
    grouped_by_text = hashed_df.groupBy("text_id", "weight", "buckets")
    return materialize(
        grouped_by_text.agg(
            F.count("*").alias("copies"), F.min("doc_rank").alias("first_rank")
        )
    )


def _verify_candidate_pairs(
    docs_df: DataFrame, texts_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return, per tile and linked text, the number of matching rows (`partners`) and its local component `root`."""
    text_buckets_df = texts_df.select("text_id", F.explode("buckets").alias("bucket"))
    shared_buckets_df = (
        text_buckets_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    text_buckets_df = materialize(
        skew_join(text_buckets_df, shared_buckets_df, "bucket", "inner")
    )
    cells_df = materialize(
        _assign_cells(text_buckets_df, texts_df, settings.cell_bytes)
    )

    bucket_cells_df = (
        skew_join(text_buckets_df, cells_df, "text_id", "inner")
        .select("bucket", "cell")
        .distinct()
    )
    cell_pairs_df = skew_join(
        bucket_cells_df.toDF("bucket", "low"),
        bucket_cells_df.toDF("bucket", "high"),
        "bucket",
        "inner",
    )
    tiles_df = cell_pairs_df.filter("low <= high").select("low", "high").distinct()
    tile_cells_df = tiles_df.selectExpr(
        "xxhash64(low, high) AS tile",
        "explode(array_distinct(array(low, high))) AS cell",
    )

    compressed_df = docs_df.select(
        text_digest(text_or_empty()).alias("text_id"),
        compress_text(text_or_empty()).alias("body"),
    )
    cell_texts_df = compressed_df.dropDuplicates(["text_id"]).join(cells_df, "text_id")
    verify = partial(
        _verify_tile, gram_words=settings.gram_words, threshold=settings.threshold
    )
    schema = "text_id binary, partners long, root binary"
    return map_groups(
        skew_join(cell_texts_df, tile_cells_df, "cell", "inner"), "tile", verify, schema
    )


def _assign_cells(
    text_buckets_df: DataFrame, texts_df: DataFrame, cell_bytes: int
) -> DataFrame:
    """Co-locate similar texts in one cell where they fit, so that most are shuffled to a single tile.

    A text's `home` is the largest bucket of any of its candidates. Each home bucket is split into as many cells as its
    total weight requires. Any assignment would cover all candidate pairs; this one only makes verification cheaper.
    """
    largest_bucket_df = text_buckets_df.groupBy("text_id").agg(
        F.max(F.struct("size", "bucket")).alias("home")
    )
    bucket_homes_df = (
        text_buckets_df.join(largest_bucket_df, "text_id")
        .groupBy("bucket")
        .agg(F.max("home").alias("home"))
    )
    text_homes_df = (
        skew_join(text_buckets_df, bucket_homes_df, "bucket")
        .groupBy("text_id")
        .agg(F.max("home")["bucket"].alias("home"))
    )
    text_homes_df = text_homes_df.join(
        texts_df.select("text_id", "weight", "copies"), "text_id"
    )
    cell_counts_df = text_homes_df.groupBy("home").agg(
        F.ceil(F.sum("weight") / cell_bytes).alias("parts")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("text_id"), F.col("parts")))
    return skew_join(text_homes_df, cell_counts_df, "home").select(
        "text_id", "copies", cell.alias("cell")
    )


def compute_band_hashes(
    texts: pa.Array, gram_words: int, banding: LshBanding
) -> pa.Array:
    """Return the hash of each band of each text's MinHash signature."""
    ngram_hashes, offsets = _hash_ngrams(texts, gram_words)
    base_hashes = (mix64(ngram_hashes) >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    permuted = np.empty_like(base_hashes)
    signature = [
        np.minimum.reduceat(
            np.multiply(base_hashes, multiplier, out=permuted), offsets[:-1]
        )
        for multiplier in multipliers
    ]
    band_hashes = np.arange(banding.bands, dtype=np.uint64)[:, None]
    for row in np.reshape(signature, (banding.rows, banding.bands, -1)):
        band_hashes = mix64(mix64(band_hashes) + row)
    return to_list_array(
        band_hashes.T.ravel().view(np.int64), np.arange(len(texts) + 1) * banding.bands
    )


def _hash_ngrams(texts: pa.Array, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams and the per-text offsets into them. Every text has at least one."""
    words = WordSpans(texts)
    pad_counts = np.maximum(gram_words - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    offsets = sizes_to_offsets(words.counts + pad_counts - gram_words + 1)
    starts = np.arange(offsets[-1]) + offsets_to_parent_indices(offsets) * (
        gram_words - 1
    )
    return sliding_hashes(padded, gram_words)[starts], offsets


def _verify_tile(tile: pa.RecordBatch, gram_words: int, threshold: float) -> Columns:
    cells = tile["cell"].to_numpy()
    left_indices = np.flatnonzero(cells == cells.min())
    right_indices = np.flatnonzero(cells == cells.max())
    is_similar = (
        _jaccard_matrix(
            *_hash_ngrams(decompress(tile["body"]), gram_words),
            left_indices,
            right_indices,
        )
        >= threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if cells.min() == cells.max() else is_similar
    )
    src = np.r_[left_indices[rows], right_indices[columns]]
    dst = np.r_[right_indices[columns], left_indices[rows]]
    match_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    linked_indices = np.flatnonzero(match_counts)
    return (
        tile["text_id"].take(linked_indices),
        match_counts[linked_indices],
        tile["text_id"].take(roots[linked_indices]),
    )


def _jaccard_matrix(
    ngram_hashes: np.ndarray,
    offsets: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the pairwise Jaccard similarity of the left and right texts. Self-similarity entries are not valid."""
    num_texts = len(offsets) - 1
    ngram_text_keys = np.sort(
        np.unique(ngram_hashes, return_inverse=True)[1] * num_texts
        + offsets_to_parent_indices(offsets)
    )
    ngram_ids, text_indices = np.divmod(
        ngram_text_keys[mark_run_starts(ngram_text_keys)], num_texts
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(mark_run_starts(ngram_ids[is_shared])) - 1
    text_indices = text_indices[is_shared]

    intersection_sizes = np.zeros((len(left_indices), len(right_indices)))
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (num_texts, min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence[left_indices] @ incidence[right_indices].T
    return intersection_sizes / (
        set_sizes[left_indices, None] + set_sizes[right_indices] - intersection_sizes
    )
