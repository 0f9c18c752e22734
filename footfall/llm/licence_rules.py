"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns are matched against normalised text: lower case, "license" in one spelling, and
single spaces in place of all punctuation, so that "CC BY-NC 4.0" becomes ``cc by nc 4 0``. A pattern
may capture a version, which is appended to the sentence id after ``@``.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these when lower-cased, so others can be skipped.
LEGAL_KEYWORDS = (
    "licen",
    "lizenz",
    "copyright",
    "©",
    "rights",
    "rechte vorbehalten",
    "droits",
    "derechos",
    "permission",
    "warrant",
    "distribut",
    "public domain",
    "creative",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "advertising",
    "misrepresented",
)

# Identifies a sentence as licence-related even if it matches no known sentence pattern.
LICENSING_PATTERN = "licen[sc]|lizenz|copyright"

_GRANT_PATTERN = (
    r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )"
    r"(?:(?:(?:re)?licensed|released|distributed|published|available|provided|shared) under"
    r"|(?:governed|covered) by|subject to|modify it under|spdx license identifier|^license"
    r"|sous license|bajo (?:la )?licencia|unter der)"
    r"(?: (?:the|a|an|terms|and|conditions|of|either)){0,8}"
)
# Allows a second licence in the same sentence: "under the MIT license or the Apache license".
_GRANT_PREFIX_PATTERN = (
    rf"{_GRANT_PATTERN}(?:(?: \w+){{1,8}}? (?:or|and)(?: (?:under|the|a)){{0,2}})?? "
)
_VERSION_PATTERN = r"(?: license)?(?: (?:version |v ?)?|v)([1-4](?: [0-9])?)"
_FSF_SUFFIX_PATTERN = (
    r"(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_GNU_NAMES = {
    "gpl": "general public license",
    "lgpl": "(?:lesser|library) general public license",
    "agpl": "affero general public license",
}
_CC_TERM_PATTERNS = {
    "nc": "(?:nc|non ?commercial)",
    "sa": "(?:sa|share ?alike)",
    "nd": "(?:nd|no ?deriv(?:s|atives))",
}
_CC_CATEGORIES = {
    "by": "permissive",
    "by-sa": "copyleft",
    "by-nd": "restricted",
    "by-nc": "restricted",
    "by-nc-sa": "restricted",
    "by-nc-nd": "restricted",
}


def _build_cc_pattern(variant: str) -> str:
    terms = "".join(f" {_CC_TERM_PATTERNS[term]}" for term in variant.split("-")[1:])
    cc_prefix = rf"(?:^|{_GRANT_PREFIX_PATTERN})(?:cc|creative commons)|creativecommons org licenses"
    no_extra_terms = f"(?! {'| '.join(_CC_TERM_PATTERNS.values())})"
    return rf"(?:{cc_prefix}) (?:by|attribution){terms}\b{no_extra_terms}(?:{_VERSION_PATTERN})?"


SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: copyright| c)? (?:19|20)\d\d",
    "all-rights-reserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "no-copying": (
        r"(?:may not|no part(?: \w+){1,6} may) be (?:copied|reproduced|(?:re)?distributed)"
        r"(?: \w+){0,30}? without(?: \w+){0,4} permission"
    ),
    "public-domain": r"(?<!\bnot )(?:released into|dedicated to|placed in|is in) the public domain",
    "unlicense": rf"this is free and unencumbered software|{_GRANT_PREFIX_PATTERN}unlicense",
    "cc0": rf"(?:^|{_GRANT_PREFIX_PATTERN})(?:creative commons )?(?:cc0|zero)|org publicdomain zero",
    **{f"cc-{variant}": _build_cc_pattern(variant) for variant in _CC_CATEGORIES},
    "mit": rf"{_GRANT_PREFIX_PATTERN}mit|^(?:the )?mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc": rf"{_GRANT_PREFIX_PATTERN}isc",
    "isc-grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
    ),
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-2": rf"{_GRANT_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3": rf"{_GRANT_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd": rf"{_GRANT_PREFIX_PATTERN}bsd(?! [23] clause)",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "apache": rf"(?:{_GRANT_PREFIX_PATTERN}|^)apache(?: software)?(?= license| v?[12])(?:{_VERSION_PATTERN})?",
    "mpl": rf"{_GRANT_PREFIX_PATTERN}(?:mozilla public|mpl)(?:{_VERSION_PATTERN})?",
    "epl": rf"{_GRANT_PREFIX_PATTERN}(?:eclipse public|epl)(?:{_VERSION_PATTERN})?",
    **{
        acronym: rf"{_GRANT_PREFIX_PATTERN}(?:gnu )?(?:{name}|{acronym}){_FSF_SUFFIX_PATTERN}(?:{_VERSION_PATTERN})?"
        for acronym, name in _GNU_NAMES.items()
    },
    "or-later": "or(?: at your option)?(?: any)? later",
    "as-is": r"provided(?: \w+){0,8} as is|on an as is basis|without any warranty",
}


@dataclass(frozen=True)
class LicenceRule:
    """A licence and the sequence of sentence ids that identifies it. ``?`` marks an id as optional.

    ``{version}`` in the name expands to a dash and the version captured by the first sentence, if
    any.
    """

    name: str
    category: str
    sentences: str


_BSD_BASE_CLAUSES = "bsd-grant bsd-source bsd-binary"

# Earlier rules consume the sentences they match, so a sequence must precede any that it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} bsd-advertising bsd-endorsement",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} bsd-endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenceRule("BSD-3-Clause", "permissive", "bsd-3"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd-2"),
    LicenceRule("BSD", "permissive", "bsd"),
    LicenceRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenceRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenceRule("MIT", "permissive", "mit"),
    LicenceRule("ISC", "permissive", "isc-grant isc-notice"),
    LicenceRule("0BSD", "permissive", "isc-grant as-is"),
    LicenceRule("ISC", "permissive", "isc"),
    LicenceRule("Zlib", "permissive", "as-is? zlib-grant zlib-origin"),
    LicenceRule("Apache{version}", "permissive", "apache"),
    LicenceRule("MPL{version}", "weak_copyleft", "mpl"),
    LicenceRule("EPL{version}", "weak_copyleft", "epl"),
    LicenceRule("LGPL{version}-or-later", "weak_copyleft", "lgpl or-later"),
    LicenceRule("LGPL{version}", "weak_copyleft", "lgpl"),
    LicenceRule("AGPL{version}-or-later", "copyleft", "agpl or-later"),
    LicenceRule("AGPL{version}", "copyleft", "agpl"),
    LicenceRule("GPL{version}-or-later", "copyleft", "gpl or-later"),
    LicenceRule("GPL{version}", "copyleft", "gpl"),
    *(
        LicenceRule(f"CC-{variant.upper()}{{version}}", category, f"cc-{variant}")
        for variant, category in _CC_CATEGORIES.items()
    ),
    LicenceRule("CC0-1.0", "public_domain", "cc0 public-domain?"),
    LicenceRule("Unlicense", "public_domain", "unlicense public-domain?"),
    LicenceRule("Public-Domain", "public_domain", "public-domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "no-copying"),
    LicenceRule("All-Rights-Reserved", "proprietary", "all-rights-reserved"),
)

# Most open licences start with this header. When it directly precedes one, it is treated as part of
# that licence rather than as a proprietary notice.
HEADER_SENTENCE_IDS = "copyright all-rights-reserved"
