"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

NON_SPACES = r"[^\x20\x09-\x0D]+"
ALPHANUMERICS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_lowercase(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def runs(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. Non-empty input with fewer than ``n`` words gives a single tuple."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def measure_contamination(text, items, overlap) -> tuple[int, list[int], list[int]]:
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    words = tokenize_lowercase(text, ALPHANUMERICS)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for window in runs(
            tokenize_lowercase(item_text, ALPHANUMERICS), overlap.window
        ):
            n = min(overlap.shingle, len(window))
            shingles = set(runs(window, n))
            for start, span in enumerate(runs(words, len(window))):
                if overlap.verbatim and span != window:
                    continue
                if 100 * len(shingles & set(runs(span, n))) >= overlap.percent * len(
                    shingles
                ):
                    hit_positions.update(range(start, start + len(span)))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def group_near_duplicates(texts, similarity) -> list[tuple[int, int, int]]:
    """Return each text's shingle count, near-duplicate count and its group's lowest index."""
    shingles = [
        set(runs(tokenize_lowercase(text, NON_SPACES), similarity.words))
        for text in texts
    ]
    groups, n_links = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            n_links.update((a, b))
            target_group, source_group = sorted((groups[a], groups[b]))
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [(len(shingles[i]), n_links[i], groups[i]) for i in range(len(texts))]


def rule_statistics(text: str | None) -> dict[str, int | bool]:
    text = text or ""
    words = re.findall(NON_SPACES, text)
    lines = [line for line in text.split("\n") if re.search(NON_SPACES, line)]
    ngrams = runs(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def plain_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each unobfuscated secret, ordered by start and kind."""
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assign_pattern, text, re.I | re.A)
    findings = [
        *(
            ("assign", *m.span(0 if whole_matches else 2))
            for m in assignments
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(findings, key=lambda secret: secret[1])
