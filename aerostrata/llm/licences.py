"""Detect licences by hashing a canonical form of their text.

Copies of a licence differ in case, punctuation, line breaks, comment markers, titles, copyright notices and a
few spellings. Normalisation removes these differences, so a single hash join finds all copies, while a text
with any other change, such as an added restriction, does not match.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
    xxhash64,
)

from aerostrata.frames import checkpoint_and_count, literal_frame
from aerostrata.llm.copies import (
    SOURCE_PARTITION,
    aggregate_per_row,
    with_source_partition,
)
from aerostrata.operators.joins import lookup_join

KNOWN_LICENCES_SCHEMA = "licence string, text string"

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "unlicence": "unlicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Words that introduce or state licence terms, and so cannot be part of a copyright holder's name.
TERMS = """
    all are commercial distributed everyone except forbidden is licenced licensed may must no non-commercial
    noncommercial not only permission permitted prohibited redistribution released shall spdx this unless use you
""".split()

# A full stop after one of these does not end a holder's name. The same applies to initials and years.
ABBREVIATIONS = "al co corp dr gmbh inc jr llc ltd prof pty sr st".split()

_SEPARATOR = r"[^\p{L}\p{N}]"
_WORD_END = r"(?![\p{L}\p{N}@])"

# A holder's name extends to the end of the line or sentence, or to the first word in TERMS.
_NOT_SENTENCE_END = (
    rf"(?:(?<![.;!])|(?<=\b(?:[a-z]|\d{{4}}|{'|'.join(ABBREVIATIONS)})\.))"
)
_NAME_PART = (
    rf"{_NOT_SENTENCE_END}\h*+(?!\(?(?:{'|'.join(TERMS)}){_WORD_END})\S{{1,100}}+(?!\S)"
)
_HOLDER = rf"(?:{_NAME_PART}){{0,40}}+(?:{_SEPARATOR}{{0,200}}+all{_SEPARATOR}++rights{_SEPARATOR}++reserved)?"

# Require a symbol, year or placeholder to distinguish a notice from licence text that mentions copyright.
_COPYRIGHT_NOTICE = rf"(?:copyright:?\h*+(?:\(c\)|©|(?=\d{{4}}|[<\[{{]))|©|\(c\)\h*+(?=\d{{4}})){_HOLDER}"

# In the preamble, a notice needs none of those markers. Titles of short licences also have many variants.
_TITLE_WORD = r"(?:the\h+)?(?:licen[cs]e|mit|expat|isc|0?bsd|(?:new|modified|revised|simplified)\h+bsd|(?:\d|two|three).clause)"
_PREAMBLE = (
    rf"\A(?:{_SEPARATOR}*+(?:{_TITLE_WORD}{_WORD_END}|copyright{_WORD_END}{_HOLDER}))*+"
)

# The third clause of the BSD licence embeds the holder's name.
_NAMED_HOLDER = rf"(?s)neither{_SEPARATOR}+the{_SEPARATOR}+names?{_SEPARATOR}+of{_SEPARATOR}.{{1,120}}?{_SEPARATOR}nor{_SEPARATOR}"
_WORD_START = "(?<![a-z])"


def common_licences(spark: SparkSession) -> DataFrame:
    """Return the texts of short open licences and the standard notices of longer ones, by SPDX identifier."""
    sections = (
        Path(__file__).with_name("licences.txt").read_text("utf-8").split("\n== ")[1:]
    )
    entries = (section.split("\n", 1) for section in sections)
    return literal_frame(
        spark,
        [(name, text) for name, texts in entries for text in texts.split("\n--\n")],
        KNOWN_LICENCES_SCHEMA,
    )


def standard_licences(spark: SparkSession) -> DataFrame:
    """Return the common licences, plus long ones such as Apache, GPL and MPL with a ``digest`` instead of text."""
    lines = (
        Path(__file__).with_name("licence_digests.txt").read_text("utf-8").splitlines()
    )
    long_licences = literal_frame(
        spark,
        [line.split() for line in lines if line[0] != "#"],
        "digest string, licence string",
    )
    return common_licences(spark).unionByName(long_licences, allowMissingColumns=True)


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read known licences from a folder of ``<licence>.txt`` files, the layout used by the SPDX list."""
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def _spelling_pattern(spelling: str) -> str:
    return spelling.replace(" ", f"{_SEPARATOR}+")


def _with_canonical_lines(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines``, an array of normalised lines containing only letters and digits."""
    plain = col("plain")
    respelled = reduce(
        lambda acc, pair: regexp_replace(
            acc, _WORD_START + _spelling_pattern(pair[0]), pair[1]
        ),
        SPELLINGS.items(),
        plain,
    )
    # Check for any variant first, so most texts skip the per-variant replacements.
    has_variant = plain.rlike(
        f"{_WORD_START}(?:{'|'.join(map(_spelling_pattern, SPELLINGS))})"
    )
    normalised = replace(
        when(has_variant, respelled).otherwise(plain), lit("&"), lit("and")
    )
    without_holder = when(
        plain.contains("neither"), regexp_replace(plain, _NAMED_HOLDER, "neither nor ")
    ).otherwise(plain)
    return (
        df.withColumn(
            "plain",
            regexp_replace(
                regexp_replace(lower("text"), _COPYRIGHT_NOTICE, ""), _PREAMBLE, ""
            ),
        )
        .withColumn("plain", without_holder)
        .withColumn(
            "lines", split(regexp_replace(normalised, r"[^\p{L}\p{N}\n]+", ""), "\n")
        )
        .drop("text", "plain")
    )


def _digest(canonical: Column) -> Column:
    return sha2(nullif(canonical, lit("")), 256)


def licence_digests(known: DataFrame) -> DataFrame:
    """Build a lookup table from ``digest`` to ``licence`` for the ``known`` licences.

    Each text is hashed as given, with its name as a title, and without list numbers. Any ``digest`` column
    in ``known`` is included unchanged. If licences share a digest, the name that sorts first is used.
    """
    titled_text = concat("licence", lit(" License\n"), "text")
    variants = array("text", titled_text, regexp_replace("text", r"(?m)^\h*\d\.\h", ""))
    canonical = _with_canonical_lines(
        known.select("licence", explode(variants).alias("text"))
    )
    digests = canonical.select(
        "licence", _digest(array_join("lines", "")).alias("digest")
    )
    if "digest" in known.columns:
        digests = digests.union(known.select("licence", "digest"))
    return digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(
    docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Match documents to ``known`` licences, returning ``key``, ``text_digest``, ``licence`` and ``notices``.

    ``text_digest`` is the SHA-256 of the full canonical text, and ``licence`` is the known licence with that
    digest, or null. Documents are more likely to mention a licence than to be one, so each line is also
    looked up, and ``notices`` is the sorted list of licences matched that way.

    A text that is null or empty after normalisation has no digest, licence or notices. Texts are never
    truncated. Duplicate rows each produce a result, null keys are treated like any other key, other columns
    are ignored, and empty input returns no rows. ``known`` has the columns of ``KNOWN_LICENCES_SCHEMA``;
    it is broadcast if its row count is small enough, and salted otherwise.
    """
    digests, digest_count = checkpoint_and_count(licence_digests(known))
    canonical = _with_canonical_lines(
        with_source_partition(
            docs.select(col(key).alias("key"), col(text).alias("text"))
        )
    )
    # Texts that differ only in line breaks share a digest, but may have different notices.
    hashed = canonical.withColumns(
        {"text_digest": _digest(array_join("lines", "")), "layout": xxhash64("lines")}
    )
    group_keys = ["key", "text_digest", "layout"]
    text_and_line_digests = concat(
        array("text_digest"), transform(coalesce("lines", array()), _digest)
    )
    exploded = hashed.select(
        SOURCE_PARTITION,
        *group_keys,
        posexplode_outer(text_and_line_digests).alias("line", "digest"),
    )
    matched = lookup_join(
        exploded,
        digests,
        ["digest"],
        [SOURCE_PARTITION, "key", "line"],
        "left",
        digest_count,
    )
    summary = aggregate_per_row(
        matched.filter("line = 0 OR licence IS NOT NULL"),
        group_keys,
        col("line") == 0,
        expr("max(if(line = 0, licence, null)) AS licence"),
        expr("sort_array(collect_set(if(line > 0, licence, null))) AS notices"),
    )
    return summary.drop("layout").withColumnRenamed("key", key)
