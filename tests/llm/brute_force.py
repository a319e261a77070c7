"""Plain-Python versions of the word operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction


def words_of(text):
    return re.findall(r"[^\x20\t-\r]+", text or "")


def all_runs(words):
    """Every ``(start, length, period)``: try each period at each place and keep those with no smaller period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(6, 4 * q):
                part = words[start : start + length]
                if not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def most_turns(runs):
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def spellings(words):
    """Rows of word, form, root, n, n_near, form_n; words one edit apart share their halves but one, so only those are compared."""
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    halves = {}
    for w in n:
        for key in {("<", w[:3]), (">", w[-3:])}:
            halves.setdefault(key, []).append(w)
    near = {w: {v for key in (("<", w[:3]), (">", w[-3:])) for v in halves[key] if one_edit(w, v)} for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
