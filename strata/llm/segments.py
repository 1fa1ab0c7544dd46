"""A semi-Markov conditional random field for short entities in text.

A region of text is cut into tokens, and a labelling splits the tokens into
segments: single tokens outside any entity, or entities of up to ``LONGEST``
tokens. Features look at a whole candidate span, so one can ask for a checksum
or a number of digits; dynamic programming sums or maximises over all splits
and types at once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np

TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
LONGEST = 20
#: Regions of more tokens are first searched by a bound on the scores, some
#: starts at a time. The result is the same.
LARGE, STARTS = 200, 1 << 15
#: Score of an entity before anything is learnt: none is found without cause.
PRIOR = -4.0

Span = tuple[str, int, int]


def token_bounds(text: str) -> list[int]:
    """Where tokens start, and the end of the text."""
    return [m.start() for m in TOKEN.finditer(text)] + [len(text)]


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    double = "0246813579"
    return (sum(map(int, digits[-1::-2]))
            + sum(int(double[int(d)]) for d in digits[-2::-2])) % 10 == 0


def span_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What a candidate span looks like, as a whole and at its edges."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    parts = span.split(".")
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "0", span))
    near = [re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", c))
            for c in (text[start - 1:start], text[end:end + 1])]
    return ("any", f"digits {len(digits)}", f"shape {shape[:24]}",
            f"check {12 <= len(digits) <= 19 and luhn(digits)}"
            f" {'a' in shape}",
            f"bytes {len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}",
            f"at {span.count('@')} {'.' in span.partition('@')[2]}",
            f"plus {span[0] == '+'} {9 <= len(digits) <= 15}",
            f"left {near[0]}", f"right {near[1]}")


class Field:
    """Weights of span features for each type of entity."""

    def __init__(self, kinds: tuple[str, ...]):
        self.kinds = kinds
        self.weights: dict[str, list[float]] = {"any": [PRIOR] * len(kinds)}

    def scores(self, features: tuple[str, ...]) -> list[float]:
        rows = [w for f in features if (w := self.weights.get(f))]
        return [sum(c) for c in zip(*rows)]

    def candidates(self, text: str, bounds: list[int]) -> Iterator[tuple]:
        """``(first token, end token, features)``, in order of the start."""
        for i, a in enumerate(bounds[:-1]):
            if not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i + 1, min(i + LONGEST, len(bounds) - 1) + 1):
                b = bounds[j]
                if text[b - 1].isalnum() and re.search("[0-9@]", text[a:b]):
                    yield i, j, span_features(text, a, b)

    def group(self, name: str, *values) -> np.ndarray:
        """For each type, the most that a feature of this name can add.

        Only features whose text starts with ``name`` and that pass all tests in
        ``values`` count; one never learnt adds nothing.
        """
        rows = [w for f, w in self.weights.items() if f.startswith(name)
                and all(test(f[len(name):]) for test in values)]
        return np.max([[0.0] * len(self.kinds), *rows], axis=0)

    def likely(self, text: str, bounds: list[int]) -> Iterator[tuple]:
        """The ``candidates`` that may score above zero.

        A bound on the score comes from counts over tokens, for many spans at
        once. Features are computed only for spans that it leaves.
        """
        def exact(feature: str) -> np.ndarray:
            return np.array(self.weights.get(feature, [0.0] * len(self.kinds)))

        def near(side: str) -> np.ndarray:
            # By character; the last row is for all beyond ASCII.
            rows = [exact(f"{side} " + ("a" if c.isalpha() else "0" if
                                        c.isdigit() else c))
                    for c in map(chr, range(128))]
            return np.array([*rows, self.group(f"{side} ")])

        digits_of = np.array([exact(f"digits {n}") for n in range(64)]
                             + [self.group("digits ")])
        plus = np.array([[exact(f"plus {a} {b}") for b in (False, True)]
                         for a in (False, True)])
        at = np.array([exact("at 0 False"), self.group("at ")])
        dots_of = np.array([exact("bytes False"), self.group("bytes ")])
        check = np.array([[exact(f"check False {a}"), self.group("check ")]
                          for a in (False, True)])
        shape = np.array([[self.group("shape ", lambda f: len(f) == min(n, 24),
                                      lambda f: ("a" in f) == a)
                           for a in (False, True)] for n in range(LONGEST + 1)])
        left, right = near("left"), near("right")

        where = np.array(bounds)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"),
                              np.uint32)
        head = np.minimum(chars[where[:-1]], 128).astype(np.int16)
        last = np.minimum(chars[where[1:] - 1], 128).astype(np.int16)
        known = np.array([c.isalnum() for c in map(chr, range(128))] + [True])
        starts = known[head] | np.isin(head, [ord("+"), ord("(")])
        is_digit = (head >= 48) & (head < 58)
        sizes = np.diff(where)

        def total(values: np.ndarray) -> np.ndarray:
            return np.r_[0, np.cumsum(values)]
        n_digits = total(is_digit * sizes)
        n_letters = total(known[head] & ~is_digit & (head < 128))
        n_at, n_dots = total(head == ord("@")), total(head == ord("."))
        # No character stands before the first token or after the last.
        before = np.r_[exact("left ")[None], left[last[:-1]]]
        after = np.r_[right[head[1:]], exact("right ")[None]]
        for first in range(0, len(head), STARTS):
            found = []
            for size in range(1, LONGEST + 1):
                i = np.arange(first, min(first + STARTS, len(head) - size + 1))
                j = i + size
                digits, ats = n_digits[j] - n_digits[i], n_at[j] - n_at[i]
                good = starts[i] & known[last[j - 1]] & (digits + ats > 0)
                i, j, digits, ats = i[good], j[good], digits[good], ats[good]
                letters = (n_letters[j] > n_letters[i]).astype(int)
                most = (exact("any") + before[i] + after[j - 1]
                        + digits_of[np.minimum(digits, 64)]
                        + plus[(head[i] == ord("+")).astype(int),
                               ((digits >= 9) & (digits <= 15)).astype(int)]
                        + at[(ats > 0).astype(int)]
                        + dots_of[(n_dots[j] - n_dots[i] == 3).astype(int)]
                        + check[letters, ((digits >= 12) & (digits <= 19))
                                .astype(int)] + shape[size, letters])
                left_over = (most > -1e-9).any(axis=1)
                found.append(np.c_[i[left_over], j[left_over]])
            found = np.concatenate(found)
            for i, j in found[np.lexsort(found.T[::-1])].tolist():
                a, b = bounds[i], bounds[j]
                if (text[a].isalnum() or text[a] in "+(") and text[
                        b - 1].isalnum():
                    yield i, j, span_features(text, a, b)

    def best(self, text: str) -> list[Span]:
        """The most probable entities, as ``(kind, start, end)``."""
        bounds = token_bounds(text)
        # Only likely candidates are held, so long tables of numbers fit.
        ends: dict[int, list[tuple]] = {}
        search = self.likely if len(bounds) > LARGE else self.candidates
        for i, j, features in search(text, bounds):
            score, kind = max(zip(self.scores(features), self.kinds))
            if score > 0:
                ends.setdefault(j, []).append((i, score, kind))
        value, back = [0.0], [None]
        for j in range(1, len(bounds)):
            score, step = value[-1], None
            for i, gain, kind in ends.get(j, ()):
                if value[i] + gain > score:
                    score, step = value[i] + gain, (i, kind)
            value.append(score)
            back.append(step)
        spans, j = [], len(bounds) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                spans.append((kind, bounds[i], bounds[j]))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def learn(self, examples: list[tuple[str, list[Span]]], rounds: int = 4,
              rate: float = 0.3) -> None:
        """Raise the likelihood of the given entities by gradient steps."""
        made = []
        for text, spans in examples:
            bounds = token_bounds(text)
            made.append((bounds, list(self.candidates(text, bounds)),
                         set(spans)))
        for turn in range(rounds):
            for bounds, found, spans in made:
                self._step(bounds, found, spans, rate / (1 + turn))

    def _step(self, bounds: list[int], found: list[tuple], spans: set[Span],
              rate: float) -> None:
        def add(a: float, b: float) -> float:
            a, b = max(a, b), min(a, b)
            return a + math.log1p(math.exp(b - a))

        scored = [(i, j, f, self.scores(f)) for i, j, f in found]
        size = len(bounds)
        before, after = [-math.inf] * size, [-math.inf] * size
        before[0] = after[-1] = 0.0
        by_end = sorted(scored, key=lambda s: s[1])
        at = 0
        for j in range(1, size):
            before[j] = before[j - 1]
            while at < len(by_end) and by_end[at][1] == j:
                for s in by_end[at][3]:
                    before[j] = add(before[j], before[by_end[at][0]] + s)
                at += 1
        at = len(scored) - 1  # candidates come in order of their start
        for i in range(size - 2, -1, -1):
            after[i] = after[i + 1]
            while at >= 0 and scored[at][0] == i:
                for s in scored[at][3]:
                    after[i] = add(after[i], after[scored[at][1]] + s)
                at -= 1
        for i, j, features, scores in scored:
            for k, (kind, s) in enumerate(zip(self.kinds, scores)):
                chance = math.exp(min(0.0, before[i] + s + after[j]
                                      - before[-1]))
                miss = ((kind, bounds[i], bounds[j]) in spans) - chance
                if abs(miss) > 1e-3:
                    for f in features:
                        self.weights.setdefault(
                            f, [0.0] * len(self.kinds))[k] += rate * miss
