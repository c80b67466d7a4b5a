"""Licence detection by canonical digest, using only built-in Spark functions.

Each text is normalized to a canonical form, roughly following the SPDX matching guidelines, and its
digest is hash-joined to the digests of known licences. Per-line digests are joined too, because
most documents only contain a notice. No text is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.corpus import read_corpus, repartition_small_input
from daylake.llm.licence_texts import RESERVED, iter_licence_texts
from daylake.operators.joins import join_stored_lookup
from daylake.sources.storage import escape_glob, materialize

# Maps spelling variants found in licences to their canonical spelling.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "maximise": "maximize",
    "merchantibility": "merchantability",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    # Compounds, which may be written as one word, with a hyphen or as two words.
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "percent": "per cent",
    "sublicence": "sub license",
    "sublicense": "sub license",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n]{0,80}?"
# Matches a copyright statement, but not a line of licence terms starting with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?:copyright:?\h{0,8}(?:\(c\)|©|\d{4}|[<\[{]|the\b)|©|\(c\)\h{0,8}\d{4}).*"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_PUNCTUATION = r"[^\p{L}\p{N}\n+]+"


def normalize_lines(text: Column) -> Column:
    """Split text into lowercase lines, normalize spelling and collapse punctuation to a space.

    Copyright lines, list markers and empty lines are removed. Plus signs are preserved because they
    mean "or later" after a version number.
    """
    text = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\r"), F.lit("\n"))
    text = F.regexp_replace(
        text, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    text = F.regexp_replace(
        F.replace(text, F.lit(" & "), F.lit(" and ")), _PUNCTUATION, " "
    )
    lines = F.transform(
        F.split(text, "\n"), lambda line: _normalize_spelling(F.trim(line))
    )
    return F.array_remove(lines, "")


def _normalize_spelling(line: Column) -> Column:
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )
    words = F.transform(
        F.split(line, " "),
        lambda word: F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(
            word
        ),
    )
    return F.array_join(words, " ")


def canonical_text(lines: Column) -> Column:
    """Join the output of :func:`normalize_lines` into one line so matching ignores wrapping."""
    terms = F.when(
        F.size(lines) > 1, F.array_remove(lines, RESERVED.lower())
    ).otherwise(lines)
    return F.replace(
        F.array_join(terms, " "), F.lit("copyright owner"), F.lit("copyright holder")
    )


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` rows for common short licences, headers and notices."""
    catalog_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in iter_licence_texts()]
    )
    entries = F.from_json(
        F.lit(catalog_json), "array<struct<licence: string, text: string>>"
    )
    return spark.range(1).select(F.inline(entries))


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read ``licence`` and ``text`` from a directory with one ``<licence>.txt`` per licence."""
    files = spark.read.text(
        escape_glob(catalog_dir), wholetext=True, pathGlobFilter="*.txt"
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files.select(F.regexp_replace(file_name, r"\.txt$", ""), "value").toDF(
        "licence", "text"
    )


def scan_licences(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256``, ``licence`` and ``notices`` for each document.

    ``licence`` is the ``catalog`` licence matching the full text, or null. ``notices`` is a sorted
    array of the distinct licences matching individual lines. If several licences share a canonical
    text, the name that sorts first is used. Null, empty or wordless texts match nothing. Rows with
    the same id and canonical text are deduplicated.
    """
    lines = normalize_lines(F.col("text")).alias("lines")
    full_text = canonical_text(F.col("lines"))
    lookup = catalog.select("licence", lines).groupBy(
        F.sha2(full_text, 256).alias("digest")
    )
    lookup = lookup.agg(
        F.min("licence").alias("licence"), F.max(F.size("lines")).alias("n_lines")
    )
    lookup = materialize(lookup.filter("n_lines > 0").drop("n_lines"), "licences")
    normalized = (
        repartition_small_input(docs)
        .select("doc_id", lines)
        .withColumn("canonical_sha256", F.sha2(full_text, 256))
    )
    digests = normalized.selectExpr(
        "doc_id",
        "canonical_sha256",
        "posexplode_outer(array(canonical_sha256) || transform(lines, line -> sha2(line, 256)))"
        " AS (line_no, digest)",
    ).withColumn("entire", F.col("line_no") == 0)
    matches = join_stored_lookup(digests, lookup, ["digest"], "left").filter(
        "entire OR licence IS NOT NULL"
    )
    return matches.groupBy("doc_id", "canonical_sha256").agg(
        F.expr("get(collect_set(licence) FILTER (WHERE entire), 0) AS licence"),
        F.expr("sort_array(collect_set(licence) FILTER (WHERE NOT entire)) AS notices"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for full-text licence matches and notices using the built-in catalog."""
    return scan_licences(read_corpus(spark, data_dir), built_in_catalog(spark))
