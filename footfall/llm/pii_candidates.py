"""Build Spark SQL expression strings that generate candidate PII spans and extract their features.

Every regex runs in linear time and constant stack space: matching starts only at the boundary of a
run of matching characters, and repeated groups never backtrack.
"""

from dataclasses import dataclass

from footfall.llm.sql_text import let, quoted, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_CHARS_BEFORE, _CHARS_AFTER = 32, 12
_DIGITS_EXPR = "regexp_replace(value, '[^0-9]+', '')"


def luhn_checksum(digits_expr: str) -> str:
    """Build SQL for a digit string's Luhn checksum, a multiple of 10 for valid card numbers."""
    weighted_digit = (
        "if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
    )
    terms = f"transform(split(reverse({digits_expr}), ''), (digit, place) -> ascii({weighted_digit}) - 48)"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _is_card(min_digits: int) -> str:
    passes_luhn = f"{luhn_checksum('digits')} % 10 = 0"
    return let(
        "digits",
        _DIGITS_EXPR,
        f"length(digits) BETWEEN {min_digits} AND 19 AND {passes_luhn}",
    )


_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|(?<=0))"
_IS_IPV4 = f"value RLIKE {quoted(rf'^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$')}"
_HAS_DIGIT = "has_digit"


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that generates candidates from the leftmost non-overlapping matches of ``pattern``.

    Attributes:
        needs: a cheap SQL prefilter on the text that must be true for any match to exist.
        holds: a SQL predicate that validates the matched ``value``. Failing matches are dropped.
        base: whether its spans are always redacted, bypassing the classifier.
    """

    kind: str
    pattern: str
    needs: str = _HAS_DIGIT
    holds: str = "true"
    base: bool = False


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_NO_WORD_BEFORE = "(?<![A-Za-z0-9])"
_NO_WORD_AFTER = "(?![A-Za-z0-9])"
_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ | AT )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) |\.)"
_SECRET_NAME_PATTERN = (
    "password|passwd|pwd|passphrase|secret|token|api_key|apikey|access_key"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", holds=_IS_IPV4, base=True
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", holds=_is_card(16), base=True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="contains(text, '+')",
        holds=f"length({_DIGITS_EXPR}) BETWEEN 8 AND 15",
        base=True,
    ),
    # Email addresses obfuscated to hide them from crawlers.
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_OBFUSCATED_AT_PATTERN}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[A-Za-z0-9-]++)++",
        needs=f"text RLIKE {quoted(r'[tT@](?:(?<=at|AT)[\])}]|(?<= AT| @) )')}",
    ),
    # IPv6 addresses (colon-separated hex groups). Also matches times of day.
    CandidateGenerator(
        "ip",
        rf"(?<![A-Za-z0-9:])[0-9A-Fa-f]{{1,4}}+(?:::?[0-9A-Fa-f]{{1,4}}+){{2,7}}+{_NO_WORD_AFTER}",
    ),
    # Card numbers of any length, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        rf"{_NO_WORD_BEFORE}(?<![0-9]-)[0-9]{{4}}"
        rf"(?:[0-9]{{9,15}}+|(?:[ .-][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}+)"
        rf"{_NO_WORD_AFTER}",
    ),
    # Phone numbers with three digit groups, even when adjacent to other numbers.
    CandidateGenerator(
        "phone",
        rf"{_NO_WORD_BEFORE}(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ .-])"
        rf"[0-9]{{3,4}}[ .-][0-9]{{3,4}}{_NO_WORD_AFTER}(?![ .-][0-9]{{1,5}}(?![0-9.]))",
    ),
    # Any other digit sequence with the length of a phone number.
    CandidateGenerator(
        "phone",
        r"[+(]?[0-9](?:(?:[ ./-]|\) ?| \()?[0-9])++",
        holds=f"length({_DIGITS_EXPR}) BETWEEN 7 AND 15",
    ),
    CandidateGenerator(
        "national_id",
        rf"{_NO_WORD_BEFORE}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_NO_WORD_AFTER}",
    ),
    CandidateGenerator(
        "iban",
        rf"{_NO_WORD_BEFORE}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
        + _NO_WORD_AFTER,
    ),
    # API keys (long tokens that contain a digit or are all uppercase). Also matches checksums.
    CandidateGenerator(
        "secret",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
        needs=f"{_HAS_DIGIT} OR contains(text, 'AKIA')",
        holds="value RLIKE '[A-Za-z]' AND value RLIKE '[0-9]|^[A-Z]++$'",
    ),
    # Any value assigned to a credential-like name.
    CandidateGenerator(
        "secret",
        rf"""(?<=[:= "'])(?<=(?i:{_SECRET_NAME_PATTERN})["']? ?[:=] ?["']?)[^\s"',;]{{6,}}+""",
        needs="contains(text, '=') OR contains(text, ':')",
    ),
)

# Context keywords for each PII kind in English, French, German and Spanish, plus keywords that
# indicate a non-sensitive number or code.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|host|client|address|adresse|from",
    "card": "card|visa|mastercard|amex|credit|carte|kreditkarte|tarjeta",
    "phone": "phone|tel|telefon|teléfono|téléphone|call|mobile|cell|fax|whatsapp|handy|móvil",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": f"{_SECRET_NAME_PATTERN}|key|bearer|authorization",
    "harmless": (
        "order|invoice|isbn|sku|serial|version|build|commit|sha|sha256|md5|checksum|uuid|ref|"
        "tracking|ticket|item|part|total|price|population|timestamp|date|years|pages|model|"
        "commande|facture|bestellung|rechnung|pedido|factura"
    ),
}


def _has_context_keyword(kind: str) -> str:
    return f"before RLIKE {quoted(rf'(?iu)(?<!\p{{L}})(?:{_CONTEXT_KEYWORDS[kind]})(?!\p{{L}})')}"


def _count(pattern: str) -> str:
    return f"regexp_count(value, {quoted(pattern)})"


def _rlike_expr(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE {quoted(pattern)}"


_YEAR, _DAY = "(?:19|20)[0-9]{2}", "[0-3]?[0-9]"
_CONTEXT_WHEN_CLAUSES = " ".join(
    f"WHEN {quoted(kind)} THEN {_has_context_keyword(kind)}" for kind in KINDS
)

# SQL expressions over a candidate's ``kind``, ``value``, and ``before`` and ``after`` context.
FEATURES = {
    **{f"is_{kind}": f"kind = {quoted(kind)}" for kind in KINDS},
    "length": "length(value)",
    "digits": _count("[0-9]"),
    "capitals": _count("[A-Z]"),
    "small_letters": _count("[a-z]"),
    "digit_groups": _count("[0-9]+"),
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "spaces": _count(" "),
    "dashes": _count("-"),
    "dots": _count("[.]"),
    "colons": _count(":"),
    "case_changes": _count("[a-z][A-Z]"),
    "dialling_marks": _rlike_expr(r"^\+|\([0-9]+\)"),
    "leading_zero": _rlike_expr(r"^\(?0"),
    "hexadecimal": _rlike_expr("^[0-9a-f-]++$"),
    "key_prefix": _rlike_expr(
        "^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-|hf_)"
    ),
    "card_prefix": _rlike_expr("^(?:4|5[1-5]|2[2-7]|3[04-8]|6[025])"),
    "passes_luhn": _is_card(13),
    "date_like": _rlike_expr(
        rf"^{_YEAR}(?:[./-]{_DAY}){{2}}|^(?:{_DAY}[./-]){{2}}{_YEAR}$"
    ),
    "year_range": _rlike_expr(f"^{_YEAR}[ /-]{_YEAR}$"),
    "placeholder": _rlike_expr(
        r"(?i)^[$<{*%]|[(\[]|^x{4}|example|your|required|none|null"
    ),
    "own_cue": f"CASE kind {_CONTEXT_WHEN_CLAUSES} END",
    "harmless_cue": _has_context_keyword("harmless"),
    "assigned": _rlike_expr("""[:=] ?["']?$""", "before"),
    "attached": _rlike_expr(r"[\p{L}\p{N}/#$€£_.-]$", "before")
    + " OR "
    + _rlike_expr(r"^[\p{L}\p{N}/_%]|^[-.:,][\p{L}\p{N}]", "after"),
    "unit_after": _rlike_expr(
        r"(?i)^ ?(?:[$€£]|(?:usd|eur|km|kg|bytes|people|units)\b)", "after"
    ),
}


def _extract_matches(generator: CandidateGenerator) -> str:
    """Build SQL for ``kind, start, end, base, value, before, after`` of each match in ``text``.

    Spark returns matched strings without offsets, so offsets are computed as a prefix sum of match
    and gap lengths. The gaps also provide the surrounding context without another search.
    """
    pattern = quoted(generator.pattern)
    lengths = (
        "transform(values, (value, number) -> length(gaps[number]) + length(value))"
    )
    spans = f"""transform(values, (value, number) -> if({generator.holds}, struct(
        {quoted(generator.kind)} AS kind,
        ends[number] - length(value) AS start,
        ends[number] AS end,
        {generator.base} AS base,
        value AS value,
        right(gaps[number], {_CHARS_BEFORE}) AS before,
        left(gaps[number + 1], {_CHARS_AFTER}) AS after
    ), NULL))"""
    spans_with_offsets = let(
        "gaps",
        f"split(text, {pattern})",
        let("ends", prefix_scan(lengths, "{} + {}"), spans),
    )
    matches = f"if({generator.needs}, regexp_extract_all(text, {pattern}, 0), array())"
    return let(
        "values", matches, f"if(size(values) > 0, {spans_with_offsets}, array())"
    )


def generate_candidates(text_expr: str) -> str:
    """Build SQL for the candidates from all generators, which may overlap. Null text yields none."""
    candidates = f"concat({', '.join(map(_extract_matches, CANDIDATE_GENERATORS))})"
    valid_candidates = f"filter({candidates}, proposal -> proposal IS NOT NULL)"
    return let(
        "text",
        f"coalesce({text_expr}, '')",
        let(_HAS_DIGIT, "text RLIKE '[0-9]'", valid_candidates),
    )


def features(candidate_expr: str) -> str:
    """Build SQL that evaluates ``FEATURES`` for a candidate as an array of doubles."""
    feature_vector = (
        f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
    )
    for field in ("kind", "value", "before", "after"):
        feature_vector = let(field, f"{candidate_expr}.{field}", feature_vector)
    return feature_vector
