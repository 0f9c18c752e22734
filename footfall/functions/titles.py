"""Filter rules that distinguish articles from other wiki pages."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import punctuation

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-article wiki namespaces. Those in the second list also have a matching "_talk" namespace.
_NAMESPACES_WITHOUT_TALK = "media special talk topic".split()
_NAMESPACES_WITH_TALK = """
    book category draft education_program file gadget gadget_definition help mediawiki module
    portal template timedtext user wikipedia
""".split()

# Extensions of the media and text files that a wiki serves under a page title.
_FILE_EXTENSIONS = """
    djvu flac gif ico jpeg jpg mid oga ogg ogv opus png svg tif tiff txt wav webm xcf
""".split()


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return text.rlike(f"^(?:{'|'.join(map(re.escape, prefixes))})")


def _may_contain_any(title: Column, affixes: Iterable[str]) -> Column:
    """Prefilter on the affixes' punctuation to avoid the cost of lowercasing most titles."""
    punct_chars = {
        next((c for c in reversed(affix) if c in punctuation), "") for affix in affixes
    }
    return _any(title.contains(char) for char in sorted(punct_chars))


def starts_lower_case(title: Column) -> Column:
    """Return whether a title starts with ASCII ``a`` to ``z``, a non-article on every site."""
    return (title >= "a") & (title < chr(ord("z") + 1))


@dataclass(frozen=True)
class ArticleFilterRules:
    """The domains to include in a report and the non-article titles to exclude.

    Prefixes and suffixes are case-insensitive literals; domains and pages must match exactly.
    """

    domains: tuple[str, ...]
    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    pages: tuple[str, ...] = ()

    def covers(self, domain: Column) -> Column:
        """Return whether the domain is included in the report."""
        return domain.isin(*self.domains)

    def may_cover(self, raw_line: Column) -> Column:
        """Prefilter out most lines from other domains before decoding, with no false negatives."""
        first_chars = {domain[:1] for domain in self.domains} | {"%"}
        return _any(raw_line.startswith(char) for char in sorted(first_chars))

    def has_barred_prefix(self, title: Column) -> Column:
        """Return whether the title has an excluded prefix, such as a non-article namespace."""
        lower_prefixes = (prefix.lower() for prefix in self.prefixes)
        return _may_contain_any(title, self.prefixes) & _starts_with_any(
            F.lower(title), lower_prefixes
        )

    def has_barred_suffix(self, title: Column) -> Column:
        """Return whether the title has an excluded file extension or disambiguation suffix."""
        # Reversing lets the regex anchor at the start instead of being tried at every position.
        reversed_suffixes = (suffix.lower()[::-1] for suffix in self.suffixes)
        matches = _starts_with_any(F.reverse(F.lower(title)), reversed_suffixes)
        return _may_contain_any(title, self.suffixes) & matches

    def is_special_page(self, title: Column) -> Column:
        """Return whether the title is an excluded site page, such as the main page."""
        return title.isin(*self.pages)

    def objections(self, title: Column) -> dict[str, Column]:
        """Return the title exclusion predicates by rule name, in the order reports apply them."""
        return {
            "namespace": self.has_barred_prefix(title),
            "suffix": self.has_barred_suffix(title),
            "special_page": self.is_special_page(title),
            "first_letter": starts_lower_case(title),
        }

    def admits(self, domain: Column, title: Column) -> Column:
        """Return whether a page is in an included domain and matches no exclusion rule."""
        return self.covers(domain) & ~_any(self.objections(title).values())


ENGLISH_ARTICLE_RULES = ArticleFilterRules(
    domains=("en", "en.m"),
    prefixes=(
        *(f"{name}:" for name in _NAMESPACES_WITHOUT_TALK + _NAMESPACES_WITH_TALK),
        *(f"{name}_talk:" for name in _NAMESPACES_WITH_TALK),
    ),
    suffixes=(
        *(f".{extension}" for extension in _FILE_EXTENSIONS),
        "_(disambiguation)",
    ),
    pages=("-", "404.php", "Main_Page"),
)
