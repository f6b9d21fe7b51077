"""Score document quality by deviation from per-language norms, using only DataFrame functions.

Each text is described by two histograms: character classes and common-word frequencies. Each is
compared with the language's norm by Jensen-Shannon distance. Short texts are noisy, so the
divergence expected from sampling alone is subtracted first. With hundreds of word bins, that
correction cancels a short text's entire divergence, so underuse of common words is also measured
over a few rank bands. Texts are scanned once to build profiles, from which both the norms and the
verdicts are computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ridelog.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    document_key,
    split_by_verdict,
    text_or_empty,
    with_computed,
    words_of,
)
from ridelog.operators.joins import join_on
from ridelog.operators.screen import BroadcastBloomFilter
from ridelog.sources.scratch import materialize, materialize_and_clean_up

_SYMBOLS = "#*$%&|<>"

# Uppercase letters, digits and prose punctuation. The remaining character classes are lowercase
# or caseless letters, whitespace, and everything else.
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，""")
_CLASS_COUNT = len(_MARKED_CLASSES) + 3

_COMMON_WORDS = 256
_COMMON_WORD_SHARE = 0.0001
_COMMON_WORD_USES = 5
_ALPHABETIC = r"\A\p{L}[\p{L}\p{M}]*\z"

# By Zipf's law, rank bands that double in width cover similar shares of a text.
_BANDS = [(2**n // 2, 2**n) for n in range(_COMMON_WORDS.bit_length())]
_COUNTING_BUCKETS = 2**15
_LOOKUP_BUCKETS = 128

_FAMILY_KEY = ["lang", "family"]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.25
    min_language_documents: int = 10

    def base_failed(self) -> Column:
        """Return whether a document is too short or has too many words in repeated trigrams."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < max(1, self.min_words)) | is_repetitive


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return each row's document key, `lang`, `family`, counts, `char_histogram` and `wording`.

    `family` is a MinHash signature of the two smallest word trigram hashes, shared by duplicates
    and most near-duplicates. `wording` stores the words as a space-separated string, which is more
    compact than an array.
    """
    df = docs.select(*document_key(), "lang", text_or_empty().alias("text"))
    df = with_computed(df, words=words_of())
    words = col("words")

    def hash_trigram(last_word: Column, index: Column) -> Column:
        return xxhash64(get(words, index), get(words, index + 1), last_word)

    # Strip lowercase or caseless letters and whitespace in one pass, so the other classes are
    # counted on the much shorter `marks` string.
    df = with_computed(
        df,
        length=length("text"),
        word_chars=length(concat_ws("", words)).cast("long"),
        marks=regexp_replace("text", r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        windows=transform(F.slice(words, 3, size(words)), hash_trigram),
        n_words=size(words).cast("long"),
    )
    marks = col("marks")
    class_counts = [
        col("word_chars") - length(marks),
        col("length") - col("word_chars"),
        *[_count_characters(char_class, marks) for char_class in _MARKED_CLASSES],
    ]
    df = with_computed(
        df,
        n_symbols=_count_characters(_SYMBOLS, marks).cast("long"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        repeats=_sorted_if_repeated(col("windows")),
        named=array(*[try_divide(count, "length") for count in class_counts]),
    )
    min_hash = array_min("windows")
    derived_columns = {
        "family": xxhash64(min_hash, array_min(array_remove("windows", min_hash))),
        "wording": concat_ws(" ", words),
        "n_repeat_words": _words_in_repeats(col("repeats")).cast("long"),
        "char_histogram": _with_remainder(col("named")),
    }
    output_columns = [
        *DOCUMENT_KEY,
        *_FAMILY_KEY,
        *_COUNTS,
        "char_histogram",
        "wording",
    ]
    return materialize(df.withColumns(derived_columns).select(output_columns))


def compute_language_norms(
    profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the reference `char_shares`, `common_words` and `word_shares` for each `lang`.

    All documents that pass the base rules are included. Each near-duplicate family is weighted as
    one text, so that neither long nor heavily duplicated texts dominate. Character shares are
    medians, which are robust to outliers. Common words are the most frequent alphabetic words in
    descending order; the last word share covers all other words. Languages with fewer than
    `min_language_documents` distinct texts are omitted.
    """
    valid_profiles = profiles.filter(~rules.base_failed())
    means = [avg(col("char_histogram")[n]) for n in range(_CLASS_COUNT)]
    family_stats = materialize(
        valid_profiles.groupBy(_FAMILY_KEY).agg(
            F.count("*").alias("members"),
            count_distinct("text_hash").alias("texts"),
            array(*means).alias("char_histogram"),
        )
    )
    # Round to bound the number of distinct values the median aggregate has to track.
    medians = [
        F.median(F.round(col("char_histogram")[n], 3)) for n in range(_CLASS_COUNT)
    ]
    language_stats = materialize(
        family_stats.groupBy("lang")
        .agg(
            F.count("*").alias("families"),
            F.sum("texts").alias("texts"),
            array(*medians).alias("medians"),
        )
        .filter(col("texts") >= rules.min_language_documents)
    )
    common_words = _common_words(
        _with_weights(valid_profiles, family_stats), language_stats
    )
    char_shares = transform(
        "medians", lambda median: try_divide(median, _array_sum(col("medians")))
    )
    return materialize(
        _join_by_language(language_stats, common_words, "left").select(
            "lang",
            char_shares.alias("char_shares"),
            col("common.word").alias("common_words"),
            _with_remainder(col("common.share")).alias("word_shares"),
        )
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    norms: DataFrame | None = None,
) -> DataFrame:
    """Return a quality verdict and its metrics for each row of `docs` (`doc_id`, `text`, `lang`).

    `base_failed` flags text that is too short or too repetitive. `kept` also requires all three
    distances to be within their thresholds: `char_distance`, `word_distance` and `word_shortfall`,
    which compares rank bands of common words and penalises only underuse. `norms` come from
    `compute_language_norms` and default to those of `docs`; prefer a trusted corpus if available.

    Null text has no words and fails. A null `lang` is treated as a separate language. Distances are
    null and ignored for texts under `min_words` and for languages without a norm. Duplicate rows
    each get a verdict, empty input produces an empty result, and extra columns are ignored.
    """
    verdict_columns = [
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
        "word_shortfall",
    ]
    return _apply_quality_rules(docs, rules, norms).select(
        "doc_id", *_COUNTS, *verdict_columns
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    norms: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns.

    Rows with the same id and text are kept or dropped together, even if their languages differ.
    """

    def find_rejected() -> DataFrame:
        rejected = _apply_quality_rules(docs, rules, norms).filter(~col("kept"))
        return rejected.select(*DOCUMENT_KEY, "kept").distinct()

    joined, unmatched = split_by_verdict(
        docs, materialize_and_clean_up(docs.sparkSession, find_rejected)
    )
    return (
        joined.filter(isnull("kept")).select("doc.*").union(unmatched.select("doc.*"))
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, norms: DataFrame | None
) -> DataFrame:
    profiles = profile_documents(docs)
    norms = compute_language_norms(profiles, rules) if norms is None else norms

    df = _join_by_language(profiles, _with_lookups(norms), "left")
    n_words = col("n_words")

    def lookup_rank(word: Column) -> Column:
        return try_element_at(get("word_ranks", _bucket(word, _LOOKUP_BUCKETS)), word)

    ranks = array_compact(transform(split("wording", " "), lookup_rank))
    df = with_computed(df, ranks=sort_array(ranks))
    df = _with_band_histogram(_with_word_histograms(df))
    char_distance = _jensen_shannon_distance(
        col("char_histogram"), col("char_shares"), col("word_chars") + n_words
    )
    word_distance = _jensen_shannon_distance(
        col("own_shares"), col("usual_shares"), n_words, size("word_shares")
    )
    band_distance = _jensen_shannon_distance(
        col("band_histogram"), col("band_shares"), n_words
    )
    df = with_computed(
        df,
        base_failed=rules.base_failed(),
        char_distance=when(n_words >= rules.min_words, char_distance),
        word_distance=when(n_words >= rules.min_words, word_distance),
        word_shortfall=when(n_words >= rules.min_words, band_distance),
    )
    is_char_outlier = col("char_distance") > rules.max_char_distance
    is_word_outlier = (
        greatest("word_distance", "word_shortfall") > rules.max_word_distance
    )
    is_outlier = coalesce(is_char_outlier | is_word_outlier, lit(False))
    return df.withColumn("kept", ~col("base_failed") & ~is_outlier)


def _with_weights(profiles: DataFrame, family_stats: DataFrame) -> DataFrame:
    """Add a `weight` of 1 / family size. A Bloom filter lets unique texts skip the shuffle."""
    duplicate_families = materialize(
        family_stats.filter(col("members") > 1).select(*_FAMILY_KEY, "members")
    )
    bloom_filter = BroadcastBloomFilter.of(duplicate_families, _FAMILY_KEY)
    joined = join_on(
        bloom_filter.passing(profiles),
        duplicate_families,
        _FAMILY_KEY,
        "left",
        null_safe=True,
    )
    df = joined.unionByName(bloom_filter.stopped(profiles), allowMissingColumns=True)
    return df.withColumn("weight", 1 / coalesce("members", lit(1)))


def _common_words(weighted_profiles: DataFrame, language_stats: DataFrame) -> DataFrame:
    """Return the `common` words and their shares for each `lang`, most frequent first.

    Hash buckets are counted first as a prefilter. A word cannot be more frequent than its bucket,
    so this drops no common words and keeps nearly all rare words out of the shuffle.
    """
    occurrences = weighted_profiles.select(
        *_FAMILY_KEY, "weight", "n_words", explode(split("wording", " ")).alias("word")
    ).withColumn("bucket", _bucket(col("word"), _COUNTING_BUCKETS))
    frequency = F.sum(col("weight") / col("n_words")).alias("use")
    share = F.round(col("use") / col("families"), 6)

    def filter_frequent(df: DataFrame) -> DataFrame:
        return _join_by_language(df, language_stats, "inner").filter(
            share >= _COMMON_WORD_SHARE
        )

    buckets = materialize(
        filter_frequent(occurrences.groupBy("lang", "bucket").agg(frequency))[
            ["lang", "bucket"]
        ]
    )
    candidates = join_on(
        occurrences, buckets, ["lang", "bucket"], "left_semi", null_safe=True
    )
    # In a small corpus, a word found in only one text could also meet the share threshold.
    in_multiple_families = F.min("family") < F.max("family")
    has_min_support = in_multiple_families & (
        F.round(F.sum("weight"), 6) >= _COMMON_WORD_USES
    )
    is_eligible = (has_min_support & col("word").rlike(_ALPHABETIC)).alias("eligible")
    word_stats = (
        candidates.groupBy("lang", "word")
        .agg(frequency, is_eligible)
        .filter("eligible")
    )
    # Shares sum to 1, so the share threshold limits the list to 10,000 words per language.
    ranked = sort_array(collect_list(struct(share.alias("share"), "word")), asc=False)
    return (
        filter_frequent(word_stats)
        .groupBy("lang")
        .agg(F.slice(ranked, 1, _COMMON_WORDS).alias("common"))
    )


def _with_lookups(norms: DataFrame) -> DataFrame:
    """Add the non-empty `bands`, their `band_shares` and the per-bucket `word_ranks` maps.

    Spark map lookups are linear scans, so the ranks are hash-bucketed into many small maps.
    """
    n_common_words = size("common_words")
    entries = transform(
        "common_words", lambda word, rank: struct(word.alias("word"), rank)
    )
    bands = [struct(lit(a).alias("first"), lit(b).alias("end")) for a, b in _BANDS]

    def build_rank_map(bucket: Column) -> Column:
        bucket_entries = F.filter(
            entries, lambda entry: _bucket(entry["word"], _LOOKUP_BUCKETS) == bucket
        )
        return map_from_entries(bucket_entries)

    def compute_band_share(band: Column) -> Column:
        width = least(band["end"], n_common_words) - band["first"]
        return _array_sum(F.slice("word_shares", band["first"] + 1, width))

    non_empty_bands = F.filter(
        array(*bands), lambda band: band["first"] < n_common_words
    )
    lookups = {
        "band_shares": _with_remainder(transform("bands", compute_band_share)),
        "word_ranks": transform(
            sequence(lit(0), lit(_LOOKUP_BUCKETS - 1)), build_rank_map
        ),
    }
    return materialize(
        norms.withColumn(
            "bands", when(n_common_words > 0, non_empty_bands)
        ).withColumns(lookups)
    )


def _with_word_histograms(df: DataFrame) -> DataFrame:
    """Add observed (`own_shares`) and expected (`usual_shares`) word shares from sorted `ranks`.

    Common words absent from the text are merged into the last bin, which leaves the divergence
    unchanged. Overuse of common words is not penalised, so their total is capped at the expected one.
    """

    def get_run_end(rank: Column, index: Column) -> Column:
        return when(~rank.eqNullSafe(get("ranks", index + 1)), index + 1)

    def compute_observed_share(end: Column, run_index: Column) -> Column:
        return try_divide(end - coalesce(get("ends", run_index - 1), lit(0)), "scale")

    expected_total = 1 - element_at("word_shares", -1)
    df = with_computed(
        df,
        ends=array_compact(transform("ranks", get_run_end)),
        scale=greatest("n_words", try_divide(size("ranks"), expected_total)),
    )
    other_share = 1 - try_divide(size("ranks"), "scale")
    expected_shares = transform(
        "ends", lambda end: get("word_shares", get("ranks", end - 1))
    )
    return with_computed(
        df,
        own_shares=concat(
            transform("ends", compute_observed_share), array(other_share, lit(0.0))
        ),
        usual_shares=_with_remainder(
            concat(expected_shares, F.slice("word_shares", -1, 1))
        ),
    )


def _with_band_histogram(df: DataFrame) -> DataFrame:
    """Add each text's share per rank band. Excess over the expected share counts as other words."""

    def compute_capped_share(band: Column, index: Column) -> Column:
        ranks_in_band = F.filter(
            "ranks", lambda rank: (rank >= band["first"]) & (rank < band["end"])
        )
        return least(
            try_divide(size(ranks_in_band), "n_words"), get("band_shares", index)
        )

    df = with_computed(df, own_bands=transform("bands", compute_capped_share))
    return df.withColumn("band_histogram", _with_remainder(col("own_bands")))


def _bucket(word: Column, n_buckets: int) -> Column:
    return pmod(F.hash(word), lit(n_buckets))


def _join_by_language(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Null-safe join on `lang`. Spark broadcasts a small `lookup`, or splits skewed partitions."""
    return join_on(df, lookup, ["lang"], how, null_safe=True)


def _count_characters(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _sorted_if_repeated(trigrams: Column) -> Column:
    """Return each trigram's hash and position sorted by hash, or an empty array if none repeat."""
    indexed = transform(
        trigrams, lambda hashed, index: struct(hashed.alias("hash"), index.alias("at"))
    )
    has_repeats = size(array_distinct(trigrams)) < size(trigrams)
    return when(has_repeats, sort_array(indexed)).otherwise(array())


def _words_in_repeats(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(trigrams, index + offset)["hash"] for offset in (-1, 1)
        )
        return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

    def get_word_positions(trigram: Column) -> Column:
        return array(*[trigram["at"] + offset for offset in range(3)])

    return size(
        array_distinct(
            flatten(transform(F.filter(trigrams, is_repeated), get_word_positions))
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _with_remainder(shares: Column) -> Column:
    return array_append(shares, greatest(lit(0.0), 1 - _array_sum(shares)))


def _jensen_shannon_distance(
    observed: Column, expected: Column, n_samples: Column, n_bins: Column | None = None
) -> Column:
    """Compute the Jensen-Shannon distance, bias-corrected for `n_samples` drawn from `n_bins`."""
    n_bins = size(expected) if n_bins is None else n_bins

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(
            zip_with(observed, expected, lambda p, q: kl_term(p, q) + kl_term(q, p))
        )
        / 2
    )
    sampling_bias = try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
    return when(
        expected.isNotNull(), sqrt(greatest(lit(0.0), divergence - sampling_bias))
    )
