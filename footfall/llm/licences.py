"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Licence-related sentences are normalised and mapped to the ids of known sentence patterns. Ordered
rules then rewrite sequences of ids into licences, so licence variants are distinguished by their
clauses, regardless of line wrapping or comment markers.

Everything runs as row-level built-in Spark SQL expressions, with no shuffle.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.licence_rules import (
    CATEGORIES,
    HEADER_SENTENCE_IDS,
    LEGAL_KEYWORDS,
    LICENSING_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from footfall.llm.sql_text import let, quoted
from footfall.plans.barriers import computed_once

UNKNOWN = "unknown"

_MAX_HEADER_SENTENCES = 50
# Terminal punctuation before whitespace (except in "v." or "ver."), or a line with no words.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)(?=\s)|\n[^\p{L}\p{N}\n]*+\n"


def _contains_legal_keyword(text_sql: str, keywords: Collection[str]) -> str:
    keyword_literals = ", ".join(map(quoted, keywords))
    return f"exists(array({keyword_literals}), word -> contains({text_sql}, word))"


def _normalise_sentence(sentence_sql: str) -> str:
    standardised = (
        f"replace(replace({sentence_sql}, 'licence', 'license'), '©', ' copyright ')"
    )
    return f"trim(regexp_replace({standardised}, {quoted(r'[^\p{L}\p{N}]+')}, ' '))"


def _match_sentence_ids(sentence_sql: str, patterns: Mapping[str, str]) -> str:
    """Build SQL for the ids of the patterns that a normalised sentence matches, in text order.

    A licence-related sentence that matches no pattern yields ``UNKNOWN``.
    """
    match_exprs = []
    for sentence_id, pattern in patterns.items():
        regex = quoted(rf"\b(?:{pattern})\b")
        id_sql = quoted(sentence_id)
        if re.search(r"\((?!\?)", pattern):
            version = (
                f"replace(nullif(regexp_extract(plain, {regex}, 1), ''), ' ', '.')"
            )
            id_sql = f"concat_ws('@', {id_sql}, rpad({version}, 3, '.0'))"
        match_end = (
            f"regexp_instr(plain, {regex}) + length(regexp_extract(plain, {regex}, 0))"
        )
        match_exprs.append(
            f"if(plain RLIKE {regex}, struct({match_end} AS end, {id_sql} AS name), NULL)"
        )
    matched_ids = f"sort_array(filter(array({', '.join(match_exprs)}), hit -> hit IS NOT NULL)).name"
    is_unrecognised = f"size(names) = 0 AND plain RLIKE {quoted(LICENSING_PATTERN)}"
    ids_or_unknown = let(
        "names", matched_ids, f"if({is_unrecognised}, array({quoted(UNKNOWN)}), names)"
    )
    return let("plain", sentence_sql, ids_or_unknown)


def extract_licence_sentence_ids(
    text_col: str,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Collection[str] = LEGAL_KEYWORDS,
) -> Column:
    """Return the ids of the legal sentences in a text column, in order. Null yields an empty array."""
    sentences = f"split(lowered, {quoted(_SENTENCE_END_PATTERN)})"
    unwrapped = (
        f"transform({sentences}, own -> regexp_replace(own, {quoted(r'\s+')}, ' '))"
    )
    legal_sentences = f"filter({unwrapped}, sentence -> {_contains_legal_keyword('sentence', keywords)})"
    sentence_ids = f"transform({legal_sentences}, sentence -> {_match_sentence_ids(_normalise_sentence('sentence'), patterns)})"
    # A phrase may wrap across lines, so the full-text prefilter checks only its last word.
    prefilter_keywords = sorted(
        {keyword.split()[-1] if len(keyword) > 8 else keyword for keyword in keywords}
    )
    result_sql = f"if({_contains_legal_keyword('lowered', prefilter_keywords)}, flatten({sentence_ids}), array())"
    return F.expr(let("lowered", f"lower(`{text_col}`)", result_sql))


def _build_sequence_pattern(sentence_ids: str) -> str:
    """Build a regex for a sequence of ``<name@version>`` ids, capturing the first id's version."""
    parts = []
    for index, sentence_id in enumerate(sentence_ids.split()):
        version = "(?:@[0-9.]+)?" if index else "(@[0-9.]+)?"
        parts.append(
            f"(?:<{re.escape(sentence_id.rstrip('?'))}{version}>){'?' * sentence_id.endswith('?')}"
        )
    return "".join(parts)


def match_rules(sentence_ids: Column, rules: Sequence[LicenceRule] = RULES) -> Column:
    """Return ``name, category`` for each distinct licence matched by the sentence ids, in order.

    Unknown sentences, such as a heavily reworded clause, do not break a sequence.
    """
    known_ids = F.array_remove(sentence_ids, UNKNOWN)
    sequence = F.concat(F.lit("<"), F.array_join(known_ids, "><"), F.lit(">"))
    header_pattern = "".join(
        f"<{re.escape(name)}>" for name in HEADER_SENTENCE_IDS.split()
    )
    for rule in rules:
        pattern = f"(?:{header_pattern}){{0,{_MAX_HEADER_SENTENCES}}}{_build_sequence_pattern(rule.sentences)}"
        replacement = f"[{rule.name.format(version='$1')} {rule.category}]"
        sequence = F.regexp_replace(sequence, pattern, replacement)
    matches = F.regexp_extract_all(
        F.translate(sequence, "@", "-"), F.lit(r"\[(.*?)\]"), 1
    )
    return F.transform(
        F.when(F.size(sentence_ids) > 0, F.array_distinct(matches)).otherwise(
            F.array()
        ),
        lambda licence: F.struct(
            F.substring_index(licence, " ", 1).alias("name"),
            F.substring_index(licence, " ", -1).alias("category"),
        ),
    )


def _scan(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[LicenceRule]
) -> DataFrame:
    matched_categories = F.array_intersect(F.lit(list(CATEGORIES)), "matched.category")
    fallback_category = F.when(F.size("sentences") > 0, UNKNOWN).otherwise("none")
    return (
        docs.select(
            passthrough_col, extract_licence_sentence_ids("text").alias("sentences")
        )
        .withColumn("matched", match_rules(F.col("sentences"), rules))
        .withColumn("licences", F.col("matched.name"))
        .withColumn(
            "category",
            F.coalesce(
                F.try_element_at(matched_categories, F.lit(-1)), fallback_category
            ),
        )
        .drop("matched")
    )


def scan_licences(docs: DataFrame, rules: Sequence[LicenceRule] = RULES) -> DataFrame:
    """Return ``doc_id, sentences, licences, category`` for every row, including duplicates.

    ``category`` is that of the most restrictive licence found. If none is found, it is ``unknown``
    for a text with legal sentences and ``none`` otherwise, including for null and empty texts.
    """
    return _scan(docs, F.col("doc_id"), rules)


def filter_by_licence_category(
    docs: DataFrame,
    allowed_categories: Collection[str],
    rules: Sequence[LicenceRule] = RULES,
) -> DataFrame:
    """Keep rows whose licence ``category`` is in ``allowed_categories``, preserving all columns."""
    scanned_docs = _scan(docs, F.struct("*").alias("row"), rules)
    flagged_docs = computed_once(
        scanned_docs, allowed=F.col("category").isin(*allowed_categories)
    )
    return flagged_docs.filter("allowed").select("row.*")
