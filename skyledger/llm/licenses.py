"""Detect licences by TF-IDF cosine similarity to templates, falling back to the nearest ancestor licence file."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import let, or_empty
from skyledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from skyledger.runtime import checkpoint

UNRECOGNISED = "NOASSERTION"

# Matched against lowercase input: keywords (every notice has one), licence file names, and a word or version number.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "permission",
    "unencumbered",
    "dedication",
    "commons",
)
_LICENSE_FILE_PATTERN = r"^((un)?licen[cs]e|copying|copyright)([-_][a-z0-9_.-]+)?(\.(txt|md|rst|html|lesser))?$"
_WORD_PATTERN = r"[a-z0-9]+(?:\.[0-9]+)?"
# The IDF of a term that does not distinguish between licences, because it occurs in all of them or in none.
_MIN_IDF = 1.0


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, path, license, similarity, origin, license_path`` for each row of ``doc_id, path, text``.

    A notice may appear anywhere in a text. The most similar template determines the licence, if it reaches
    ``min_similarity``; "all rights reserved" applies only if no other licence matches. ``origin`` is then
    ``license_file`` or ``notice``. Any other file gets the licence of the nearest enclosing directory with a licence
    file, with origin ``inherited``, or nulls if there is none. A licence file that matches no template is
    ``NOASSERTION``, which is inherited in place of any licence higher up the tree.

    Paths are slash-separated and should start with the repository name. A null path is excluded from inheritance,
    and a null text has no notice. Ties are broken by licence name, then by path. Duplicate rows each get the same
    result. Other columns are ignored.
    """
    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    files = files.select(
        "doc_id",
        "path",
        F.when(
            F.size(path_parts) > 0, F.slice(path_parts, 1, F.size(path_parts) - 1)
        ).alias("directory"),
        F.coalesce(
            F.lower(F.try_element_at(path_parts, F.lit(-1))).rlike(
                _LICENSE_FILE_PATTERN
            ),
            F.lit(False),
        ).alias("is_license"),
        F.lower(or_empty("text")).alias("text"),
    )
    files = files.withColumn(
        "passages", let(F.col("text"), _extract_candidate_notices)
    ).drop("text")
    # Files with identical notices are matched once. Files without notices get a per-file join key to avoid skew.
    notice_key = F.when(F.size("passages") > 0, F.xxhash64("passages")).otherwise(
        F.xxhash64("doc_id", "path")
    )
    files = checkpoint(files.withColumn("wording", notice_key))
    notices = files.select("wording", F.explode("passages").alias("passage")).distinct()
    matches = checkpoint(_match_templates(notices, templates, min_similarity))

    declared = F.coalesce("license", F.when(F.col("is_license"), UNRECOGNISED))
    own_license = F.struct(
        declared.alias("license"), "similarity", F.col("path").alias("license_path")
    )
    files = files.join(matches, "wording", "left").withColumn(
        "own", F.when(declared.isNotNull(), own_license)
    )
    files = checkpoint(files.select("doc_id", "path", "directory", "is_license", "own"))

    origin = F.when(F.col("is_license"), "license_file").when(
        F.col("own").isNotNull(), "notice"
    )
    origin = origin.when(F.col("inherited").isNotNull(), "inherited").alias("origin")
    resolved = files.join(
        _resolve_inherited_licenses(files), "directory", "left"
    ).withColumn("found", F.coalesce("own", "inherited"))
    return resolved.select(
        "doc_id",
        "path",
        "found.license",
        "found.similarity",
        origin,
        "found.license_path",
    )


def _extract_candidate_notices(text: Column) -> Column:
    """Extract the paragraphs, lines and sentences containing a licence keyword, plus a licence file's full text."""

    def has_keyword(passage: Column) -> Column:
        return F.exists(
            F.lit(list(_LICENSE_KEYWORDS)), lambda keyword: F.contains(passage, keyword)
        )

    # A paragraph ends at a line that is blank or contains only comment markers.
    passages = (
        F.split(text, boundary)
        for boundary in (r"\n[ \t\r#*/;%-]*+\n", r"\n", r"\n|(?<=[.!?])\s")
    )
    candidates = F.when(
        has_keyword(text), F.filter(F.concat(*passages), has_keyword)
    ).otherwise(F.array())
    return F.array_distinct(
        F.when(F.col("is_license"), F.array_append(candidates, text)).otherwise(
            candidates
        )
    )


def _match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``wording``. Terms are unigrams and bigrams."""
    index = _build_template_index(notices.sparkSession, templates)

    def extract_terms(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = F.explode(
        let(F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0), extract_terms)
    ).alias("term")
    # Every aggregation except the last groups by passage, so they all reuse this shuffle.
    passages = notices.withColumn("part", F.xxhash64("passage")).repartition(
        "wording", "part"
    )
    term_counts = (
        passages.select("wording", "part", terms)
        .groupBy("wording", "part", "term")
        .count()
    )
    weighted = term_counts.join(F.broadcast(index), "term", "left")
    weighted = weighted.withColumn(
        "weight", (1 + F.log("count")) * F.coalesce("idf", F.lit(_MIN_IDF))
    )
    vectors = weighted.groupBy("wording", "part").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        F.collect_list(
            F.when(F.col("idf").isNotNull(), F.struct("weight", "postings"))
        ).alias("known"),
    )
    products = vectors.select("wording", "part", "norm", F.inline("known")).select(
        "*", F.inline("postings")
    )
    cosine = F.round(
        F.sum(F.col("weight") * F.col("template_weight") / F.col("norm")), 9
    ).alias("similarity")
    scored = products.groupBy("wording", "part", "license", "template").agg(cosine)
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        "license",
        "similarity",
    )
    best = (
        scored.filter(F.col("similarity") >= min_similarity)
        .groupBy("wording")
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select("wording", "best.license", "best.similarity")


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of each template term, its ``idf`` and its weights in the normalised template vectors.

    Document frequency is counted per licence, so a term's weight reflects how well it distinguishes between licences.
    """
    template_terms = []
    for name, texts in templates.items():
        for text in (*texts, f"SPDX-License-Identifier: {name}"):
            words = re.findall(_WORD_PATTERN, text.lower())
            template_terms.append(
                (name, Counter([*words, *map(" ".join, zip(words, words[1:]))]))
            )
    doc_frequency = Counter(
        term
        for _, term in {
            (name, term) for name, terms in template_terms for term in terms
        }
    )
    idf = {
        term: _MIN_IDF + math.log(len(templates) / count)
        for term, count in doc_frequency.items()
    }
    postings = {term: [] for term in idf}
    for template_id, (name, terms) in enumerate(template_terms):
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append(
                {
                    "license": name,
                    "template": template_id,
                    "template_weight": weight / norm,
                }
            )
    index = pa.table(
        {
            "term": list(idf),
            "idf": list(idf.values()),
            "postings": list(postings.values()),
        }
    )
    return spark.createDataFrame(index)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the result for the nearest licence file at or above each ``directory``, omitting those without one."""
    sort_key = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "own.license", "path"
    )
    directory_licenses = files.filter("is_license").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licenses = checkpoint(
        directory_licenses.agg(F.min_by("own", sort_key).alias("grant"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestor = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    directory_ancestors = (
        files.select("directory").distinct().withColumn("ancestor", ancestor)
    )
    nearest = F.max_by("grant", F.size("ancestor")).alias("inherited")
    return checkpoint(
        directory_ancestors.join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest)
    )
