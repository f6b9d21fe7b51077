"""A persistent, reusable permutation index for vector search that supports appends.

Each entry depends only on its own vector and the pivots, so new rows are indexed without rewriting
existing ones. A saved index consists of Parquet files and versioned manifests that list them, so
an interrupted write leaves the latest version intact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, lit, xxhash64
from pyspark.sql.types import StructType

from ridelog.llm.permutations import as_matrix, normalize_vectors, nearest_pivots
from ridelog.sources.files import VersionLog
from ridelog.sources.scratch import materialize, scratch_scope
from ridelog.sources.tables import read_parquet, create_small_dataframe, write_parquet

_PIVOTS_SCHEMA = "pivot int, direction array<float>"


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for building and searching the index.

    The index samples 4 * sqrt(row count) pivots, capped at `max_pivots`. Each entry stores its
    `prefix_length` nearest pivots and appears in the posting lists of the first `postings`. The
    initial search scores a `shortlist_share` fraction of each probed list. It is tuned on
    `audit_queries` sampled queries, and recall is measured on a held-out sample of the same size.
    Each task compares about `block_size` entries against the same number of queries.
    """

    recall: float = 0.95
    max_pivots: int = 16_384
    prefix_length: int = 96
    postings: int = 4
    shortlist_share: float = 0.15
    audit_queries: int = 200
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.postings <= self.prefix_length < 2**8:
            raise ValueError("expected 0 < postings <= prefix_length < 256")
        if not (0 < self.max_pivots <= 2**15 and self.shortlist_share > 0):
            raise ValueError(
                "expected 1 to 32,768 pivots and a positive shortlist share"
            )


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized `entries` of `vec_id`, `vector` and `prefix` (indices of the nearest `pivots`).

    The pivot dimension equals the largest entry dimension. Queries can request up to `max_k`
    neighbours.
    """

    entries: DataFrame
    pivots: np.ndarray
    max_k: int
    settings: SearchSettings


def build_index(
    embeddings_df: DataFrame, max_k: int, settings: SearchSettings = SearchSettings()
) -> PermutationIndex:
    """Index the vectors returned by `select_valid_vectors`. The index is empty if there are none."""
    vectors_df = materialize(
        _collapse_duplicate_vectors(select_valid_vectors(embeddings_df), max_k)
    )
    count, width = count_and_width(vectors_df)
    pivots = np.zeros((0, 0), np.float32)
    if count:
        n_pivots = min(settings.max_pivots, math.ceil(4 * math.sqrt(count)))
        sample = as_matrix(draw(vectors_df, n_pivots, settings.seed)["vector"], width)
        pivots = np.unique(normalize_vectors(sample).astype(np.float32), axis=0)
    entries_df = materialize(with_prefixes(vectors_df, pivots, settings.prefix_length))
    return PermutationIndex(entries_df, pivots, max_k, settings)


def save_index(index: PermutationIndex, index_dir: str) -> None:
    """Save `index` as the latest version in `index_dir`. Files of older versions are not deleted."""
    spark = index.entries.sparkSession
    pivots_df = create_small_dataframe(spark, enumerate(index.pivots), _PIVOTS_SCHEMA)
    manifest = {
        "pivots": _write(pivots_df, index_dir, "pivots"),
        "entries": [_write(index.entries, index_dir, "entries")],
        "schema": index.entries.schema.jsonValue(),
        "width": index.pivots.shape[1],
        "max_k": index.max_k,
        "settings": asdict(index.settings),
    }
    version_log = VersionLog(spark, index_dir)
    version_log.publish(version_log.latest() + 1, manifest)


def open_index(spark: SparkSession, index_dir: str) -> PermutationIndex:
    """Load the latest index version from `index_dir`, including any appended rows."""
    return _load_index(spark, index_dir, _read_latest_manifest(spark, index_dir)[1])


def add_to_index(embeddings_df: DataFrame, index_dir: str) -> None:
    """Idempotently append the rows whose ids are not already in the saved index.

    Pivots are not resampled. Searches maintain their recall but probe more posting lists as the
    data drifts from the pivots, so rebuild the index once it reaches several times its initial size.
    """
    spark = embeddings_df.sparkSession
    version, manifest = _read_latest_manifest(spark, index_dir)
    index = _load_index(spark, index_dir, manifest)
    with scratch_scope(spark):
        if not len(index.pivots):
            save_index(
                build_index(embeddings_df, index.max_k, index.settings), index_dir
            )
            return
        vectors_df = _collapse_duplicate_vectors(
            select_valid_vectors(embeddings_df), index.max_k
        )
        stored_type, input_type = (
            dict(df.dtypes)["vector"] for df in (index.entries, vectors_df)
        )
        if stored_type != input_type:
            raise ValueError(f"the index holds {stored_type}, not {input_type}")
        new_df = materialize(vectors_df.join(index.entries, "vec_id", "left_anti"))
        count, width = count_and_width(new_df)
        if count:
            pivots = pad_pivots(index.pivots, width)
            entries_df = with_prefixes(new_df, pivots, index.settings.prefix_length)
            parts = [*manifest["entries"], _write(entries_df, index_dir, "entries")]
            updated_manifest = manifest | {"entries": parts, "width": pivots.shape[1]}
            VersionLog(spark, index_dir).publish(version + 1, updated_manifest)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the minimum `vector` per id among finite, nonzero embeddings with no null elements."""
    vectors_df = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    return (
        vectors_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def count_and_width(vectors_df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, width or 0


def pad_pivots(pivots: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad the pivots to at least `width` dimensions. Existing prefixes are unaffected."""
    return np.pad(pivots, [(0, 0), (0, max(0, width - pivots.shape[1]))])


def draw(vectors_df: DataFrame, size: int, seed: int) -> pa.Table:
    """Collect a seeded sample of at most `size` rows."""
    return vectors_df.orderBy(xxhash64(lit(seed), "vec_id")).limit(size).toArrow()


def with_prefixes(vectors_df: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    """Add a `prefix` column with each vector's `length` nearest pivots, closest first."""
    length = min(length, len(pivots))

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = nearest_pivots(
                as_matrix(batch["vector"], pivots.shape[1]), pivots, length
            )
            prefix_array = pa.FixedSizeListArray.from_arrays(prefixes.ravel(), length)
            yield batch.append_column("prefix", prefix_array.cast(pa.list_(pa.int16())))

    schema = vectors_df.withColumn("prefix", lit(None).cast("array<short>")).schema
    return vectors_df.mapInArrow(add_prefixes, schema)


def _collapse_duplicate_vectors(vectors_df: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 lowest ids per distinct vector, since ties are broken by lowest id.

    Spark also applies the limit before the shuffle, so heavily duplicated vectors cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors_df.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _write(df: DataFrame, index_dir: str, kind: str) -> str:
    """Write a new part and return its path relative to `index_dir`, so the index can be moved."""
    relative_path = f"{kind}/{uuid4().hex}"
    write_parquet(df, f"{index_dir}/{relative_path}")
    return relative_path


def _read_latest_manifest(spark: SparkSession, index_dir: str) -> tuple[int, dict]:
    version_log = VersionLog(spark, index_dir)
    if not (version := version_log.latest()):
        raise FileNotFoundError(f"no index has been saved in {index_dir}")
    return version, version_log.read(version)


def _load_index(
    spark: SparkSession, index_dir: str, manifest: dict
) -> PermutationIndex:
    entry_paths = [f"{index_dir}/{part}" for part in manifest["entries"]]
    entries_df = read_parquet(
        spark, StructType.fromJson(manifest["schema"]), entry_paths
    )
    pivots_df = read_parquet(
        spark, StructType.fromDDL(_PIVOTS_SCHEMA), [f"{index_dir}/{manifest['pivots']}"]
    )
    pivots = as_matrix(
        pivots_df.toArrow().sort_by("pivot")["direction"], manifest["width"], np.float32
    )
    return PermutationIndex(
        entries_df, pivots, manifest["max_k"], SearchSettings(**manifest["settings"])
    )
