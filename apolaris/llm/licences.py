"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, joined on term to compute cosine similarity.
Inheritance is resolved by joining each directory's ancestors to the directories that contain a licence file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.licence_templates import PROPRIETARY_LICENCE, TEMPLATES
from apolaris.llm.tables import materialise_and_release_shuffles
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.joins import lookup_join, salted_join

Templates = Mapping[str, Sequence[str]]

LICENCE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser))?\z"

# Keyword fragments that identify a line as part of a licence notice.
LICENCE_KEYWORD_PATTERN = "licen|copyright|rights reserved|permi[st]|distribut|public domain|warrant|disclaim|creative commons|cc by"

# Maximum number of consecutive lines without a keyword allowed within a single notice.
MAX_LINES_BETWEEN_KEYWORDS = 3

# Paragraphs are separated by lines with no letters or digits, such as an empty comment line.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"

# Minimum cosine similarity for a notice to count as a verbatim match rather than a fragment of a related licence.
VERBATIM_MATCH_THRESHOLD = 0.9


def scan_licences(
    files: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.5
) -> DataFrame:
    """Detect the ``licence`` of each file, given its ``doc_id``, ``repository``, ``path`` and ``text``.

    A file's own licence comes from the notice with the highest evidence score among those whose cosine similarity to a
    template is at least ``threshold``. A file with no match inherits from the nearest directory containing a licence
    file. If that licence file is unrecognised, the licence is null and higher directories are ignored. Ties resolve to
    the name that sorts last.

    Also returns ``similarity``, ``stated_in`` (the path of the file the result came from, or null if there is none)
    and ``other_licences`` (a sorted array of that file's other verbatim matches and, if inherited, the licences of its
    sibling licence files). A null text has no notice, a null path has no directory, and null repositories are treated
    as one repository. Duplicate rows are preserved.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_licence_file = F.coalesce(
        F.col("path").rlike(LICENCE_FILE_PATTERN), F.lit(False)
    )
    files_with_notices = materialise_and_release_shuffles(
        _with_notices(
            files.filter(F.col("doc_id").isNotNull()).select(
                "doc_id", "repository", "path", "text"
            )
        )
        .withColumns(
            {
                "is_licence_file": is_licence_file,
                "file_no": F.monotonically_increasing_id(),
            }
        )
        .withColumn(
            "notices",
            F.array_compact(
                F.array_append("notices", F.when(is_licence_file, F.lower("text")))
            ),
        )
        .withColumn(
            "directory",
            F.slice(path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))),
        )
        .drop("text")
    )
    notices = materialise_and_release_shuffles(
        files_with_notices.select("file_no", F.explode("notices").alias("notice"))
    )
    matches = match_templates(notices.select("notice").distinct(), templates).filter(
        F.col("similarity") >= threshold
    )
    grants_rights = F.col("licence") != PROPRIETARY_LICENCE
    best_match = F.max(
        F.struct(grants_rights.alias("grants"), "evidence", "licence", "similarity")
    )
    verbatim_licences = F.sort_array(
        F.collect_set(
            F.when(
                grants_rights & (F.col("similarity") >= VERBATIM_MATCH_THRESHOLD),
                F.col("licence"),
            )
        )
    )
    match_summary = best_match.withField(
        "others", F.array_remove(verbatim_licences, best_match["licence"])
    ).alias("own")
    own_licences = (
        salted_join(notices, matches, ["notice"]).groupBy("file_no").agg(match_summary)
    )
    classified_files = materialise_and_release_shuffles(
        files_with_notices.drop("notices").join(own_licences, "file_no", "left")
    )

    files_with_inherited = lookup_join(
        classified_files,
        _resolve_directory_licences(classified_files),
        ["repository", "directory"],
        "left",
    )
    uses_own_licence = F.col("own").isNotNull() | F.col("is_licence_file")
    resolved = F.when(uses_own_licence, F.struct("own", "path")).otherwise(
        F.col("inherited")
    )
    return files_with_inherited.select(
        "doc_id",
        "repository",
        "path",
        resolved["own"]["licence"].alias("licence"),
        resolved["own"]["similarity"].alias("similarity"),
        resolved["path"].alias("stated_in"),
        F.coalesce(resolved["own"]["others"], F.array()).alias("other_licences"),
    )


def _with_notices(files: DataFrame) -> DataFrame:
    """Add ``notices``, the candidate spans anywhere in the text that contain a licence keyword.

    Candidates are sentences, lines, paragraphs, adjacent pairs of lines or paragraphs, and blocks of lines. Several
    span sizes are tried because cosine similarity is high only when the notice and template are of similar length.
    """
    lines = F.col("lines")
    keyword_line_indices = F.col("cued")
    files = with_columns_once(files, lines=F.split(F.lower("text"), "\n"))
    matched_indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(LICENCE_KEYWORD_PATTERN), index)
    )
    files = with_columns_once(files, cued=F.array_compact(matched_indices))
    candidate_text = F.when(F.array_size(keyword_line_indices) > 0, F.lower("text"))
    files = with_columns_once(
        files, paragraphs=F.split(candidate_text, PARAGRAPH_BREAK)
    )

    def find_block_boundaries(step: int) -> Column:
        def is_boundary(line_index: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(keyword_line_indices, index + step) - line_index)
                > MAX_LINES_BETWEEN_KEYWORDS + 1,
                F.lit(True),
            )

        return F.filter(keyword_line_indices, is_boundary)

    def join_lines(first: Column, last: Column) -> Column:
        return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")

    def build_paragraph_candidates(paragraph: Column, index: Column) -> Column:
        paragraph_pair = F.concat_ws("\n", paragraph, F.get("paragraphs", index + 1))
        return F.when(
            paragraph.rlike(LICENCE_KEYWORD_PATTERN), F.array(paragraph, paragraph_pair)
        )

    paragraphs = F.flatten(
        F.array_compact(F.transform("paragraphs", build_paragraph_candidates))
    )
    keyword_lines = F.transform(keyword_line_indices, lambda index: lines[index])
    sentences = F.flatten(
        F.transform(keyword_lines, lambda line: F.split(line, r"(?<=[.;])\s+"))
    )
    line_pairs = F.transform(
        keyword_line_indices, lambda index: join_lines(index, index + 1)
    )
    blocks = F.zip_with(find_block_boundaries(-1), find_block_boundaries(1), join_lines)
    notices = F.concat(
        keyword_lines,
        F.filter(sentences, lambda sentence: sentence.rlike(LICENCE_KEYWORD_PATTERN)),
        line_pairs,
        blocks,
        paragraphs,
    )
    return files.withColumn(
        "notices", F.coalesce(F.array_distinct(notices), F.array())
    ).drop(lines, keyword_line_indices, "paragraphs")


def match_templates(notices: DataFrame, templates: Templates = TEMPLATES) -> DataFrame:
    """Match each distinct lower-case ``notice`` to the ``licence`` of its most similar template.

    Notices that share no terms with any template are dropped. ``similarity`` is the cosine similarity. ``evidence``
    also increases with match length, so a full clause outranks a short boilerplate phrase in the same file.
    """
    weights, unseen_idf = _compute_template_weights(notices.sparkSession, templates)
    terms = materialise_and_release_shuffles(
        _compute_term_frequencies(
            notices.withColumn("notice_id", F.xxhash64("notice")), "notice_id", "notice"
        )
    )
    weighted_terms = lookup_join(terms, weights, ["term"], "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(unseen_idf))
    )
    norms = weighted_terms.groupBy("notice_id").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    dot_products = (
        weighted_terms.select("notice_id", "weight", F.inline("holders"))
        .groupBy("notice_id", "template_no", "licence")
        .agg(F.sum(F.col("weight") * F.col("unit_weight")).alias("product"))
    )
    similarity = F.round(F.col("product") / F.col("norm"), 9)
    evidence = F.round(F.col("product") * similarity**2, 9)
    closest = F.max(
        F.struct(similarity.alias("similarity"), "licence", evidence.alias("evidence"))
    )
    best_matches = (
        dot_products.join(norms, "notice_id")
        .groupBy("notice_id")
        .agg(closest.alias("closest"))
    )
    return notices.join(
        best_matches, F.xxhash64("notice") == F.col("notice_id")
    ).select("notice", "closest.*")


def _compute_term_frequencies(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return each ``term`` (unigram or bigram) of each text with ``tf``, its sublinear term frequency."""
    normalised_text = F.replace(F.col(text_col), F.lit("licenc"), F.lit("licens"))
    tokenised = with_columns_once(
        df,
        words=F.regexp_extract_all(
            normalised_text, F.lit(r"\p{L}++|\d++(?:\.\d++)?"), 0
        ),
    )
    bigrams = F.transform(
        "words",
        lambda word, index: F.concat(word, F.lit(" "), F.get("words", index + 1)),
    )
    terms = tokenised.select(
        key_col, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(key_col, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _compute_template_weights(
    spark: SparkSession, templates: Templates
) -> tuple[DataFrame, float]:
    """Return an inverted index of the templates (``term``, ``idf``, ``holders``) and the IDF for unseen terms."""
    template_rows = [
        (licence, text.lower())
        for licence, licence_texts in templates.items()
        for text in (f"SPDX-License-Identifier: {licence}", *licence_texts)
    ]
    licences, texts = zip(*template_rows)
    templates_df = spark.createDataFrame(
        pa.table({"template_no": range(len(texts)), "licence": licences, "text": texts})
    )
    terms = _compute_term_frequencies(
        templates_df.withColumn("template", F.struct("template_no", "licence")),
        "template",
        "text",
    )

    weight = F.col("tf") * F.col("idf")
    posting = F.struct("template.template_no", "template.licence", "unit_weight")
    weights = (
        terms.withColumn(
            "idf", F.log(1 + len(texts) / F.count("*").over(Window.partitionBy("term")))
        )
        .withColumn(
            "unit_weight",
            weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("holders"))
    )
    return weights, math.log(1 + len(texts))


def _resolve_directory_licences(classified_files: DataFrame) -> DataFrame:
    """Return the nearest ``inherited`` licence for each ``repository`` and ``directory`` covered by a licence file."""
    best_match = F.max(F.struct("own", "path"))
    other_licences = F.array_except(
        F.collect_set("stated"),
        F.array(best_match["own"]["licence"], F.lit(PROPRIETARY_LICENCE)),
    )
    licensed_directories = (
        classified_files.filter("is_licence_file")
        .withColumn(
            "stated",
            F.explode_outer(F.array_append("own.others", F.col("own.licence"))),
        )
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(
            best_match.withField("own.others", F.sort_array(other_licences)).alias(
                "inherited"
            )
        )
    )
    depths = F.sequence(F.lit(0), F.array_size("directory"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    directories = (
        classified_files.select("repository", "directory")
        .distinct()
        .withColumn("ancestor", ancestors)
    )
    return (
        lookup_join(directories, licensed_directories, ["repository", "ancestor"])
        .groupBy("repository", "directory")
        .agg(F.max_by("inherited", F.array_size("ancestor")).alias("inherited"))
    )
