"""Join documents on the Jaccard similarity of their word shingles.

Documents with identical shingles are first deduplicated into one set. The Chosen Path algorithm
groups candidates by their sketches, and only the candidates' text is reread to verify links
exactly. There are no false positives, and a true link is missed only if no run finds it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from ridelog.llm.chosen_path import candidate_groups
from ridelog.llm.documents import DOCUMENT_KEY, document_key, split_by_verdict
from ridelog.llm.exact_links import exact_links
from ridelog.llm.shingles import shingle_set, sketch
from ridelog.llm.tasks import flat_map_texts
from ridelog.operators.components import connected_components
from ridelog.sources.scratch import materialize, materialize_and_clean_up


@dataclass(frozen=True)
class JoinSettings:
    """Matching criteria and search parameters for the similarity join.

    `recall` is the minimum probability of finding a pair exactly at the threshold; more similar
    pairs are more likely to be found. Buckets of up to `bucket_size` sets are searched by brute
    force, and each task compares two blocks of `block_size` sets exactly.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 128
    block_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs`.

    `n_links` counts the other rows with similarity of at least `threshold`, including exact
    duplicates. A class is a connected component of the link graph, labeled by its smallest ID.

    Words are split on ASCII whitespace and are case-sensitive. Text shorter than a shingle forms a
    single shingle, so null, empty and blank texts are duplicates of each other. Repeated rows are
    also duplicates. A class has a null ID only if all its rows do. Empty input yields no classes.
    Extra columns are ignored.
    """
    return _assign_classes(docs, settings).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per class of `similarity_classes`, by smallest ID, preserving all columns."""

    def build_keep_flags() -> DataFrame:
        linked = _assign_classes(docs, settings).filter(col("n_links") > 0)
        is_representative = col("keeper") == _document_sort_key()
        return linked.select(*DOCUMENT_KEY, is_representative.alias("stays")).distinct()

    joined, unmatched = split_by_verdict(
        docs, materialize_and_clean_up(docs.sparkSession, build_keep_flags)
    )
    deduplicated = joined.filter(coalesce("stays", lit(True))).dropDuplicates(
        DOCUMENT_KEY
    )
    return deduplicated.select("doc").union(unmatched.select("doc")).select("doc.*")


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by ID, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)


def _assign_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's document key, `n_links` and class representative (`keeper`)."""
    texts = docs.select("doc_id", "text")
    fingerprints = materialize(
        flat_map_texts(
            texts.select(*document_key(), "text"),
            "content binary, sketch binary",
            lambda: partial(_fingerprint, width=settings.shingle_words),
        )
    )
    distinct_sets = fingerprints.groupBy("content", "sketch").agg(
        count("*").alias("copies"), F.min(_document_sort_key()).alias("eldest")
    )
    sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    )

    groups = candidate_groups(
        sets, settings.threshold, settings.recall, settings.bucket_size, settings.seed
    )
    members = _read_candidates(texts, sets, groups, settings.shingle_words)
    links = materialize(exact_links(members, settings.threshold, settings.block_size))

    # Both sides are materialized, so Spark broadcasts the results or splits skewed join keys.
    return fingerprints.join(
        _resolve_set_representatives(sets, links), "content", "left"
    ).select(
        *DOCUMENT_KEY,
        coalesce("keeper", _document_sort_key()).alias("keeper"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _fingerprint(text: str, width: int) -> list[tuple[bytes, bytes]]:
    shingles = shingle_set(text, width)
    return [(xxhash.xxh3_128_digest(shingles.tobytes()), sketch(shingles))]


def _read_candidates(
    texts: DataFrame, sets: DataFrame, groups: DataFrame, width: int
) -> DataFrame:
    """Return group members with `shingles` computed from each set's lowest-ID document."""
    # Each set is in a bounded number of small buckets, so its list of groups is also bounded.
    groups_by_set = groups.groupBy("set_id").agg(collect_list("group").alias("groups"))
    candidate_sets = groups_by_set.join(sets, "set_id").select(
        "set_id", "groups", "copies", *[f"eldest.{key}" for key in DOCUMENT_KEY]
    )
    joined, _ = split_by_verdict(texts, materialize(candidate_sets))
    matched = joined.filter(isnotnull("set_id")).select(
        "set_id", "groups", "copies", "doc.text"
    )
    shingled = flat_map_texts(
        matched.dropDuplicates(["set_id"]),
        "shingles array<long>",
        lambda: lambda text: [(shingle_set(text, width).view(np.int64),)],
    )
    return materialize(
        shingled.withColumn("group", explode_outer("groups")).drop("groups")
    )


def _resolve_set_representatives(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `content`, representative (`keeper`) and `n_links` for sets with linked documents."""
    classes = connected_components(links.select("set_id", "lowest")).toDF(
        "set_id", "class"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = materialize(
        sets.join(classes.join(link_counts, "set_id"), "set_id", "left")
        .select("content", "eldest", "class", n_links.alias("n_links"))
        .filter(col("n_links") > 0)
    )
    has_class = isnotnull("class")
    representatives = (
        linked.filter(has_class).groupBy("class").agg(F.min("eldest").alias("keeper"))
    )
    near_dups = linked.join(materialize(representatives), "class")
    exact_dups = linked.filter(~has_class).withColumn("keeper", col("eldest"))
    return materialize(
        near_dups.unionByName(exact_dups).select("content", "keeper", "n_links")
    )
