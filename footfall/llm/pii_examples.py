"""Synthetic labelled sentences for training the PII model when no annotated text is available.

Each sentence contains one value, PII or non-PII, generated at random from a template: ``#`` is a
digit, ``N`` a digit from 2 to 9, ``h`` a hex digit, ``a`` and ``A`` lowercase and uppercase letters,
``X`` an uppercase letter or digit, ``x`` any letter or digit, and a trailing ``L`` a Luhn check
digit. A backslash escapes the next character. No real personal data is used.
"""

import json
from dataclasses import asdict, dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.pii_candidates import luhn_checksum

_ALPHABETS = {
    "#": digits,
    "N": digits[2:],
    "h": digits + "abcdef",
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "X": ascii_uppercase + digits,
    "x": ascii_letters + digits,
}


@dataclass(frozen=True)
class _TemplateFamily:
    """Value templates for one PII kind (``None`` for non-PII), with their prefixes and suffixes."""

    kind: str | None
    masks: tuple[str, ...]
    leads: tuple[str, ...] = ("",)
    tails: tuple[str, ...] = ("",)


def _escape_literal(text: str) -> str:
    return "".join(f"\\{character}" for character in text)


_PHONE_PREFIXES = (
    "Phone: ",
    "call me on ",
    "Tel. ",
    "mobile ",
    "Fax ",
    "Telefon: ",
    "teléfono ",
)
_NUMBER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking ",
    "serial ",
    "SKU ",
    "ref ",
    "Rechnung ",
)
_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    "pwd = '",
    'token = "',
    "api_key: ",
    "secret=",
)
_AT = _escape_literal("at")
_DOT = _escape_literal("dot")

_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "email",
        (
            f"aaaaa [{_AT}] aaaaaa [{_DOT}] com",
            f"aaaa.aaaaaa({_AT})aaaaa.org",
            "aaaaaa## @ aaaaaaa.de",
            f"aaa_aaaa {_escape_literal('AT')} aaaa DOT aaaaa DOT edu",
        ),
        ("", "", "E-mail: ", "write to ", "contact "),
    ),
    _TemplateFamily(
        "ip",
        (
            "2001:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
            "2hhh:hhh:h:hh:hhhh:hhh:hhhh:h",
            "2001:hhh::hhhh:hhh:hhhh",
            "fe80::hhhh:hhhh:hhhh:hhhh",
            "2hhh:hhhh::h",
        ),
        ("", "", "client ", "IP: ", "login from "),
    ),
    _TemplateFamily(
        "card",
        (
            "4##############L",
            "53#############L",
            "4### #### #### ###L",
            "51##.####.####.###L",
            "6011-####-####-###L",
            "37############L",
            "34## ###### ####L",
            "36###########L",
        ),
        ("", "", "card ", "Visa: ", "credit card number ", "tarjeta "),
    ),
    _TemplateFamily(
        "phone",
        (
            "(N##) N##-####",
            "+1 (N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+## ## #### ####",
            "0N# #### ####",
            "0N ## ## ## ##",
            "(0N#) #######",
        ),
        ("",) * 5 + _PHONE_PREFIXES,
    ),
    _TemplateFamily(
        "phone",
        (
            "N#########",
            "N##-####",
            "0N## ######",
            "0N#/########",
            "N## ### ###",
            "N## N## ####",
        ),
        _PHONE_PREFIXES,
    ),
    _TemplateFamily(
        "national_id", ("###-##-####",), ("", "SSN: ", "social security number ")
    ),
    _TemplateFamily(
        "national_id", ("#########", "### ## ####"), ("SSN ", "social security no. ")
    ),
    _TemplateFamily(
        "iban",
        (
            "DE## #### #### #### #### ##",
            "FR## #### #### #### #### #### ###",
            "GB## AAAA #### #### #### ##",
            "ES######################",
            "BE##############",
        ),
        ("", "IBAN: ", "account ", "Konto "),
    ),
    _TemplateFamily(
        "secret",
        (
            _escape_literal("AKIA") + "X" * 16,
            _escape_literal("AKIA") + "A" * 16,
            _escape_literal("ghp_") + "x" * 36,
            "sk-" + "x" * 32,
            _escape_literal("xoxb-") + "############-" + "x" * 24,
            _escape_literal("AIza") + "x" * 35,
        ),
        ("", "", "", "key ", "Authorization: Bearer "),
    ),
    _TemplateFamily(
        "secret",
        ("h" * 18, "h" * 32, "h" * 40, "x" * 12, "x" * 24, "Aaaaaaa##!", "aaaaaa####"),
        _SECRET_PREFIXES,
    ),
    _TemplateFamily(
        None,
        (
            "#######",
            "#########",
            "N#########",
            "###-###-####",
            "####-####-##",
            "###-##-####",
        ),
        _NUMBER_PREFIXES,
    ),
    _TemplateFamily(
        None,
        ("1###############", "9###########L", "#############", "8### #### #### ####"),
        ("", "", *_NUMBER_PREFIXES),
    ),
    _TemplateFamily(None, ("AA##XXXXXXXX", "# # # # # # #", "A" * 18, "A" * 21)),
    _TemplateFamily(
        None,
        ("978-#-###-#####-#", "978##########", "#-###-#####-#"),
        ("", "ISBN ", "ISBN: "),
    ),
    _TemplateFamily(
        None,
        (
            "20##-0N-1#",
            "1#.0N.19##",
            "0N/2#/20##",
            "19##-20##",
            "20##-11-2# 1#:3#",
            "1#:2#:4#",
        ),
        ("", "", "on ", "date: ", "from "),
    ),
    _TemplateFamily(
        None,
        (
            "N ### ###",
            "N#.###.###",
            "N## ### ###",
            "N######",
            "N########",
            "N####.##",
            "#.#######",
        ),
        ("", "", "total ", "population ", "$", "about "),
        ("", "", " EUR", " people", " bytes", " km"),
    ),
    _TemplateFamily(
        None,
        ("1#.#.#####.###", "#.##.####", "16########", "17###########", "N# N# N# N#"),
        ("", "", "version ", "build ", "timestamp "),
    ),
    _TemplateFamily(
        None,
        ("h" * 32, "h" * 40, "h" * 64, "hhhhhhhh-hhhh-4hhh-8hhh-hhhhhhhhhhhh"),
        (
            "",
            "",
            "commit ",
            "sha256: ",
            "checksum=",
            "uuid ",
            "https://example.org/files/",
        ),
    ),
    _TemplateFamily(
        None,
        ("aaaaaa_aaaaaaa_v#_aaaa", "aaa-aaaaa-aaaaaaa-20##", "AaaaAaaaaaAaaaaaa##"),
    ),
    _TemplateFamily(
        None,
        tuple(
            map(
                _escape_literal,
                ("required", "${SECRET}", "<your-key>", "********", "getenv(name)"),
            )
        ),
        _SECRET_PREFIXES,
    ),
)

_TEXT_PREFIXES = (
    "",
    "",
    "Thanks, ",
    "as we said before ",
    "Das ist gut.\n",
    "et puis ",
    "en la lista ",
)
_TEXT_SUFFIXES = ("", ".", " and so on", ", merci.", "\nNext line", " und mehr")


def _seeded_choice(options: Column, seed: int, salt: str) -> Column:
    hash_value = F.xxhash64(F.lit(seed), F.lit(salt), "doc_id")
    return F.get(options, F.pmod(hash_value, F.size(options)).cast("int"))


def _fill_template(template: Column, seed: int) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(alphabets, symbol), F.right(symbol, F.lit(1))
        )
        char_index = F.pmod(
            F.xxhash64(F.lit(seed), "doc_id", position), F.length(alphabet)
        )
        return F.substr(alphabet, char_index + 1, F.lit(1))

    symbols = F.regexp_extract_all(
        F.regexp_replace(template, "L$", ""), F.lit(r"\\?."), 0
    )
    return F.array_join(F.transform(symbols, sample_char), "")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``doc_id, text, spans`` rows, with a ``kind, start, end`` span per PII value."""
    array_fields = "masks array<string>, leads array<string>, tails array<string>"
    schema = f"array<struct<kind string, {array_fields}>>"
    families = F.from_json(
        F.lit(json.dumps(list(map(asdict, _TEMPLATE_FAMILIES)))), schema
    )
    prefix = F.concat(
        _seeded_choice(F.lit(list(_TEXT_PREFIXES)), seed, "opening"),
        _seeded_choice(F.col("leads"), seed, "lead"),
    )
    suffix = F.concat(
        _seeded_choice(F.col("tails"), seed, "tail"),
        _seeded_choice(F.lit(list(_TEXT_SUFFIXES)), seed, "ending"),
    )
    checksum_expr = luhn_checksum("concat(regexp_replace(value, '[^0-9]', ''), '0')")
    value_expr = (
        f"if(endswith(mask, 'L'), concat(value, pmod(-{checksum_expr}, 10)), value)"
    )
    span_expr = (
        "struct(kind, length(before) AS start, length(before) + length(value) AS end)"
    )
    return (
        spark.range(count)
        .toDF("doc_id")
        .select("doc_id", F.inline(F.array(_seeded_choice(families, seed, "family"))))
        .withColumns(
            {"mask": _seeded_choice(F.col("masks"), seed, "mask"), "before": prefix}
        )
        .withColumns({"value": _fill_template(F.col("mask"), seed), "after": suffix})
        .withColumn("value", F.expr(value_expr))
        .selectExpr(
            "doc_id",
            "concat(before, value, after) AS text",
            f"if(kind IS NULL, array(), array({span_expr})) AS spans",
        )
    )
