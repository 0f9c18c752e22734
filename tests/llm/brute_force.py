"""Plain Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from xxhash import xxh64_intdigest


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def ngrams(words: Sequence[str], n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n))))


def quality_measures(text: str | None) -> tuple:
    """Return the five quality metrics and whether the text fails the base rules."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(trigrams := ngrams(words, 3))
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def contamination(
    text: str | None, items: Iterable[tuple], ngram_size: int = 13
) -> tuple:
    """Return the word count, matched word count, matched item IDs and contamination flag."""
    ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        for gram in ngrams(item_words, min(ngram_size, len(item_words))):
            ids_by_ngram.setdefault(gram, set()).add(item_id)
    words, hit_positions, matched_ids = plain_words(text), set(), set()
    for length in set(map(len, ids_by_ngram)):
        for start, gram in enumerate(ngrams(words, length)):
            if gram in ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= ids_by_ngram[gram]
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def simhash(text: str | None) -> int:
    words = split_on_whitespace(_ascii_lower(text))
    shingles = ngrams(words, min(4, len(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def groups(nodes: Iterable, is_adjacent) -> set[frozenset]:
    """Return the connected components of the graph defined by ``is_adjacent``."""
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        components.add(frozenset(component))
    return components


def hamming_groups(fingerprints: Iterable[int], max_distance: int) -> set[frozenset]:
    return groups(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def ngram_counts(texts: Iterable[str | None], order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram holds the total word count."""
    counts: Counter = Counter()
    for words in map(plain_words, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(ngrams(words, n))
    return counts


def stupid_backoff(
    text: str | None, counts: Counter, order: int, held_out: Counter
) -> tuple:
    """Return the total, backed-off and unseen word counts, and the sum of the log10 scores."""

    def count(gram: tuple) -> int:
        return counts[gram] - held_out[gram]

    def score(gram: tuple) -> float:
        if not gram:
            return 1 / max(count(()), 1)
        return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score(gram[1:])

    words = plain_words(text)
    grams = [tuple(words[max(0, i - order + 1) : i + 1]) for i in range(len(words))]
    return (
        len(words),
        sum(not count(gram) for gram in grams),
        sum(not count(gram[-1:]) for gram in grams),
        math.fsum(math.log10(score(gram)) for gram in grams),
    )


def mix_targets(
    sizes: dict, weights: Sequence[float] = (5, 2, 1), cap: int = 3
) -> dict:
    """Return each source's weighted target size, limited to ``cap`` times its original size."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            key: remaining * w / sum(uncapped_weights.values())
            for key, w in uncapped_weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > cap * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = float(cap * sizes[source])
            del uncapped_weights[source]


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


_BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_pii(text: str | None) -> list[tuple]:
    """Return ``kind, start, end`` for each PII match, grouped by kind and ordered by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
