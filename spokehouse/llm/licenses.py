"""Per-file license detection, based on the file's own notices or its ancestor folders.

A file's *passages* are matched against templates by TF-IDF cosine similarity over word unigrams and
bigrams. Passages are the sentences and lines anywhere in a file, plus the full text of a license
file. Those without a *prefilter word* from the templates cannot reach the threshold and are not
scored. Because headers span several sentences, two more passages are built by concatenation: one
from all sentences with a prefilter word, and one from all sentences with a licensing keyword.

Files are processed with native DataFrame operations. Only passages are shuffled, not other text.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from spokehouse.llm import texts
from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.operators.skew import lookup
from spokehouse.sources.parquet import StagingArea, materialize

# SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"
# "All rights reserved" often precedes a license grant, so any other match takes precedence.
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights|permission|redistribut|warrant|public domain|free software"
    r"|proprietary|unauthori[sz]ed|liable|cc0 "
)
# A sentence ends at a period (except the one in "v. 2.0") or at a line with no letters.
_SENTENCE_BREAK_PATTERN = r"\.(?<!\bv\.)\s+|\n[^\p{L}\n]*\n"
_WORD_PATTERN = r"\d++(?:\.\d++)++|[\p{L}\d]+"
# Similarities are rounded to this many decimals.
_DECIMALS = 9

_RESULT_COLS = ("license", "similarity", "origin", "license_path")


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_similarity: float = 0.6,
    keep: Sequence[str] = ("doc_id", "path"),
) -> DataFrame:
    """Detect the ``license`` of each row in ``files``, which needs ``path`` and ``text`` columns.

    ``license_path`` is the file the license was found in, ``similarity`` is the match score, and
    ``origin`` is one of:

    - ``license_file``: the file has a name like LICENSE or COPYING. If no template reaches
      ``min_similarity``, its license is NOASSERTION, which its folder inherits like any other.
    - ``header``: one of the file's own passages reaches ``min_similarity``.
    - ``inherited``: taken from the license file in the same folder or the nearest ancestor.
    - ``none``: there is no such folder, or the path is null. The other result columns are null.

    Paths are slash-separated and should start with the project name. If a file or folder has
    several matches, the highest similarity wins, with ties broken by license and then path.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    with StagingArea() as staging:
        weights_df = staging.store(
            _compute_template_weights(files.sparkSession, templates), "templates"
        )
        file_passages_df = files.select(
            texts.carried(keep, _RESULT_COLS),
            monotonically_increasing_id().alias("file"),
            "path",
            _parent_folder().alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(
                is_license_file, _select_prefilter_words(weights_df, min_similarity)
            ).alias("passages"),
        )
        file_passages_df = staging.store(file_passages_df, "passages")
        best_matches_df = _find_best_matches(
            file_passages_df, weights_df, min_similarity
        )
        license_name = coalesce(
            "license", when(col("is_license_file"), UNKNOWN_LICENSE)
        )
        direct_match = struct(
            license_name.alias("license"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
            col("path").alias("license_path"),
        )
        file_licenses_df = file_passages_df.join(
            best_matches_df, "file", "left"
        ).select(
            *("carried", "file", "folder", "is_license_file"),
            when(isnotnull(license_name), direct_match).alias("own"),
        )
        file_licenses_df = materialize(file_licenses_df, "licenses")

    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    return (
        lookup(
            file_licenses_df,
            _resolve_inherited_licenses(file_licenses_df),
            "folder",
            "left",
            spread_by="file",
        )
        .select(
            "carried",
            coalesce("own", "inherited").alias("found"),
            origin.alias("origin"),
        )
        .select(
            "carried.*",
            "found.license",
            "found.similarity",
            "origin",
            "found.license_path",
        )
    )


def _parent_folder() -> Column:
    """Return the normalized parent folder of ``path`` with a trailing slash, or "" at the root."""
    return regexp_replace(regexp_replace("path", r"(?<=^|/)\.?/", ""), r"[^/]+\z", "")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _select_prefilter_words(weights_df: DataFrame, min_similarity: float) -> list[str]:
    """Select words such that any passage reaching ``min_similarity`` contains at least one.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the terms
    in the passage. Words are therefore picked greedily from each template until the norm of the
    terms containing none of them falls below the threshold.
    """
    idf, template_vectors = {}, defaultdict(dict)
    for row in weights_df.collect():
        idf[row.term] = row.idf
        for posting in row.postings:
            template_vectors[posting.template][
                tuple(row.term.split(" "))
            ] = posting.unit_weight

    prefilter_words = set()
    for remaining in template_vectors.values():
        while (
            remaining
            and math.hypot(*remaining.values()) >= min_similarity - 10**-_DECIMALS
        ):
            # Any order is correct, but long, high-IDF words make the most selective filter.
            word = max(
                (w for term in remaining for w in term),
                key=lambda w: (len(w) * idf[w], w),
            )
            remaining = {
                term: weight for term, weight in remaining.items() if word not in term
            }
            prefilter_words.add(word)
    return sorted(prefilter_words)


def _extract_passages(is_license_file: Column, prefilter_words: list[str]) -> Column:
    def has_prefilter_word(text: Column) -> Column:
        return exists(_tokenize(text), lambda word: word.isin(prefilter_words))

    def build_passages(sentences: Column) -> Column:
        candidates = F.filter(sentences, has_prefilter_word)
        lines = F.filter(split(array_join(candidates, "\n"), "\n"), has_prefilter_word)
        keyword_sentences = F.filter(
            sentences, lambda sentence: lower(sentence).rlike(_LICENSE_KEYWORD_PATTERN)
        )
        concatenated = (
            array_join(group, " ") for group in (candidates, keyword_sentences)
        )
        return concat(
            candidates, lines, array(*concatenated, when(is_license_file, text))
        )

    text = texts.valid_text()
    sentences = split(text, _SENTENCE_BREAK_PATTERN)
    # Transform a single-element array so the sentence split is evaluated only once.
    passages = array_distinct(
        array_compact(transform(array(sentences), build_passages)[0])
    )
    return when(is_license_file | has_prefilter_word(text), passages)


def _term_frequencies(passages_df: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each ``term`` (unigram or bigram) in ``passage``."""
    words = col("words")
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    return (
        passages_df.withColumn("words", _tokenize(col("passage")))
        .select(*key, explode(concat(words, bigrams)).alias("term"))
        .groupBy(*key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _compute_template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each term's ``idf`` across licenses and its L2-normalized weight per template."""
    template_rows = [
        [name, template_text]
        for name, license_texts in templates.items()
        for template_text in dict.fromkeys(
            [*license_texts, f"SPDX-License-Identifier: {name}"]
        )
    ]
    exploded = posexplode(lit(template_rows).cast("array<array<string>>")).alias(
        "template", "pair"
    )
    passages_df = spark.range(0, 1, 1, 1).select(exploded)
    passages_df = passages_df.withColumns(
        {"license": col("pair")[0], "passage": col("pair")[1]}
    )
    n_licenses = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _term_frequencies(passages_df, "template", "license")
        .withColumn("idf", 1 + log((1 + len(templates)) / (1 + n_licenses)))
        .withColumn("unit_weight", weight / l2_norm)
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "license", "unit_weight")).alias("postings")
        )
    )


def _find_best_matches(
    file_passages_df: DataFrame, weights_df: DataFrame, min_similarity: float
) -> DataFrame:
    # All later steps group within a file, so repartitioning by file is their only shuffle.
    passages_df = file_passages_df.select(
        "file", posexplode("passages").alias("number", "passage")
    )
    # A one-word match against a longer template may be ordinary prose, such as the German "Mit.".
    # Accept it only if the passage is uppercase or contains a licensing keyword.
    has_license_cue = (upper("passage") == col("passage")) | lower("passage").rlike(
        _LICENSE_KEYWORD_PATTERN
    )
    passages_df = passages_df.withColumn("stands_out", has_license_cue).repartition(
        "file"
    )
    is_notice = (count("*") > 1) | bool_or(
        col("stands_out") | (col("unit_weight") == 1)
    )
    terms_df = _term_frequencies(passages_df, "file", "number", "stands_out")
    # Out-of-vocabulary terms get the highest IDF of any template term.
    weight = col("tf") * coalesce("idf", weights_df.agg(F.max("idf")).scalar())
    l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("file", "number")))
    cosine = F.round(
        F.sum(col("weight") / col("length") * col("unit_weight")), _DECIMALS
    )
    # Safe to broadcast: the weights are derived from templates passed in as Python strings.
    return (
        terms_df.join(broadcast(weights_df), "term", "left")
        .withColumn("weight", weight)
        .select(
            "file",
            "number",
            "stands_out",
            "weight",
            l2_norm.alias("length"),
            "postings",
        )
        .select("file", "number", "stands_out", "weight", "length", inline("postings"))
        .groupBy("file", "number", "template", "license")
        .agg(cosine.alias("similarity"), is_notice.alias("is_notice"))
        .filter(col("is_notice") & (col("similarity") >= min_similarity))
        .groupBy("file")
        .agg(min_by(struct("license", "similarity"), _match_sort_key()).alias("best"))
        .select("file", "best.*")
    )


def _match_sort_key(*tie_breakers: str) -> Column:
    return struct(
        col("license") == PROPRIETARY_LICENSE,
        -col("similarity"),
        "license",
        *tie_breakers,
    )


def _resolve_inherited_licenses(file_licenses_df: DataFrame) -> DataFrame:
    """Resolve each ``folder``'s license from its own license file or its nearest ancestor's."""
    folder_licenses_df = (
        file_licenses_df.filter("is_license_file")
        .select(col("folder").alias("ancestor"), "own", "own.*")
        .groupBy("ancestor")
        .agg(min_by("own", _match_sort_key("license_path")).alias("own"))
    )
    depths = sequence(lit(0), regexp_count("folder", lit("/")))
    ancestor_path = concat(expr("substring_index(folder, '/', depth)"), lit("/"))
    ancestors_df = (
        file_licenses_df.select("folder")
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", when(col("depth") > 0, ancestor_path).otherwise(""))
    )
    return (
        lookup(ancestors_df, folder_licenses_df, "ancestor", spread_by="folder")
        .groupBy("folder")
        .agg(max_by("own", "depth").alias("inherited"))
    )
