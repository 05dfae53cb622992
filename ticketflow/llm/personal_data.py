"""Personal data by patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. The field finds what they
can't name, such as passwords, keys and numbers in unusual notation: it scores whole candidate spans by
their shape, checksum, mixture of characters and the words before them, and dynamic programming over spans
of at most ``LONGEST`` tokens picks boundaries and types together. It is trained on made-up sentences.

Only stretches of text around a digit or ``@`` can hold a candidate, so plain prose costs one search.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]
BASE = ["email", "ip", "card", "phone"]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
LONGEST = 12
#: Words of a line with a digit or @, as long as a span could reach from one to the next; the words before them are
#: added by ``stretches``.
MARKED = re.compile(rf"[0-9@]\S*+(?:(?:[^\S\n]{{1,2}}[^\s0-9@]++){{0,{LONGEST - 2}}}[^\S\n]{{1,2}}[^\s0-9@]*+[0-9@]\S*+)*+")


def luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(int(d) if i % 2 == 0 else double[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """start, end and kind of all matches of the fixed patterns; leftmost and apart within each kind."""
    spans = [(a, b, "email") for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=order)


def order(span: tuple[int, int, str]) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


@lru_cache(100_000)
def shape(text: str) -> str:
    """Letters and digits by their class, runs shortened."""
    return re.sub(r"(.)\1+", r"\1\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", text))))


def span_features(text: str, start: int, end: int, before: list[str]) -> list[str]:
    """Features of a whole span; ``before`` holds the last tokens in front of it."""
    part = text[start:end]
    digits, letters = NOT_DIGIT.sub("", part), sum(c.isalpha() for c in part)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(part, part[1:]))
    cue = next((w.lower() for w in reversed(before) if w.isalpha()), "")
    glued = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    joined = end + 1 < len(text) and text[end] in ".-@:/" and text[end + 1].isalnum()
    n = len(digits)
    classes = shape(part) if len(part) <= 256 else shape.__wrapped__(part)  # long texts aren't worth their place in the cache
    found = ["bias", "shape " + classes[:24], f"digits {min(n, 20)}", f"length {len(part) // 4 if len(part) < 64 else 16}", "cue " + cue[:12],
             f"mixed {n > 0 and letters > 2} {min(changes, 6)} {len(part) >= 14}",
             f"case {part.upper() == part} {part.lower() == part} {part.isalnum()} {n > 0 and letters > 2} {len(part) >= 14}", f"glued {glued} {joined}", f"edge {shape(part[0])}{shape(part[-1])}",
             f"at {part.count('@')} {part.count('.')}", "after " + (before[-1] if before and not before[-1].isalnum() else "")]
    return found + [f"checksum {luhn(digits)}"] if 12 <= n <= 19 else found


def candidates(text: str) -> Iterator[list[tuple[int, int, int, list[str]]]]:
    """For each token, the candidate spans that begin there: end token, start, end and features."""
    tokens = ((t.start(), t.end(), t.group(), any(c.isdigit() or c == "@" for c in t.group())) for t in TOKEN.finditer(text))
    ahead, before, i = deque(islice(tokens, LONGEST)), deque(maxlen=3), 0
    while ahead:
        (start, last, first, _), held, found = ahead[0], False, []
        for j, (a, end, word, marked) in enumerate(ahead, i + 1):
            held = held or marked
            if a - last > 1:
                break
            last = end
            if held and (first.isalnum() or first in "+(") and word.isalnum():
                found.append((j, start, end, span_features(text, start, end, list(before))))
        yield found
        before.append(first)
        ahead.popleft()
        ahead.extend(islice(tokens, 1))
        i += 1


def segments(text: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """Number of tokens, and first token, end token, start, end and features of every candidate span."""
    begun = list(candidates(text))
    return len(begun), [(i, *c) for i, found in enumerate(begun) for c in found]


class Field:
    """Weights of span features by kind; text outside spans goes token by token and scores nothing.

    ``follow`` scores a kind by the one before it on the same stretch ("" at its beginning)."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self.follow: dict[tuple[str, str], float] = defaultdict(float)

    def scores(self, features: list[str]) -> list[float]:
        return [sum(self.weights.get((k, f), 0.0) for f in features) for k in KINDS]

    def best(self, text: str) -> list[tuple[int, int, str]]:
        """The spans of the best segmentation: start, end, kind."""
        ending = defaultdict(list)
        # For each of the last places and each kind of the last span: the best score and the way there.
        table: dict[int, dict[str, tuple[float, tuple | None]]] = {0: {"": (0.0, None)}}
        n = 0
        for n, found in enumerate(candidates(text), 1):
            for j, start, end, features in found:
                for kind, score in zip(KINDS, self.scores(features)):
                    ending[j].append((n - 1, start, end, kind, score))
            here = dict(table[n - 1])
            for i, start, end, kind, score in ending.pop(n, ()):
                for last, (total, way) in table[i].items():
                    value = total + score + self.follow.get((last, kind), 0.0)
                    if kind not in here or value > here[kind][0]:
                        here[kind] = (value, (start, end, kind, way))
            table[n] = here
            table.pop(n - LONGEST, None)
        way, spans = max(table[n].values(), key=lambda x: x[0])[1], []
        while way:
            spans.append(way[:3])
            way = way[3]
        return spans[::-1]

    def expected(self, n: int, found: list) -> tuple[dict, dict]:
        """Each candidate's and each succession's probability, by the forward and backward sums."""
        kinds = ["", *KINDS]
        scored = [(i, j, self.scores(f)) for i, j, _, _, f in found]
        ending, starting = defaultdict(list), defaultdict(list)
        for c, (i, j, s) in enumerate(scored):
            ending[j].append((c, i, s))
            starting[i].append((c, j, s))
        step = {(a, b): math.exp(self.follow.get((a, b), 0.0)) for a in kinds for b in KINDS}
        ahead = [{k: 0.0 for k in kinds} for _ in range(n + 1)]
        ahead[0][""] = 1.0
        for j in range(1, n + 1):
            ahead[j].update(ahead[j - 1])
            for _, i, s in ending[j]:
                for k, x in zip(KINDS, s):
                    ahead[j][k] += math.exp(min(x, 40)) * sum(ahead[i][a] * step[a, k] for a in kinds)
        back = [{k: 0.0 for k in kinds} for _ in range(n)] + [{k: 1.0 for k in kinds}]
        spans, steps, total = defaultdict(float), defaultdict(float), sum(ahead[n].values())
        for i in range(n - 1, -1, -1):
            back[i].update(back[i + 1])
            for c, j, s in starting[i]:
                for k, x in zip(KINDS, s):
                    rest = math.exp(min(x, 40)) * back[j][k]
                    for a in kinds:
                        back[i][a] += step[a, k] * rest
                        p = ahead[i][a] * step[a, k] * rest / total
                        spans[c, k] += p
                        steps[a, k] += p
        return spans, steps

    def learn(self, examples: list[tuple[str, list[tuple[int, int, str]]]], rounds: int = 5, rate: float = 0.5) -> Field:
        """Gradient steps on the likelihood of each text's true segmentation."""
        squares: dict = defaultdict(lambda: 1.0)
        prepared = [(segments(text), {(a, b): k for a, b, k in spans}) for text, spans in examples]
        for _ in range(rounds):
            for (n, found), true in prepared:
                spans, steps = self.expected(n, found)
                slope: dict = defaultdict(float)
                last = ""
                for c, (_, _, start, end, features) in enumerate(found):
                    kind = true.get((start, end))
                    if kind:
                        steps[last, kind] -= 1
                        last = kind
                    for k in KINDS:
                        g = (k == kind) - spans[c, k]
                        if abs(g) > 1e-4:
                            for f in features:
                                slope[k, f] += g
                for weights, part in ((self.weights, slope), (self.follow, {s: -p for s, p in steps.items()})):
                    for key, g in part.items():
                        g -= 0.001 * weights[key]
                        squares[key] += g * g
                        weights[key] += rate * g / math.sqrt(squares[key])
        return self


def made_up(seed: int, n: int) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Invented sentences with invented personal data, and ordinary numbers that aren't any."""
    pick = random.Random(seed)
    chars = lambda letters, low, high: "".join(pick.choice(letters) for _ in range(pick.randint(low, high)))
    word = lambda: chars("abcdefghilmnoprstuvé", 1, 9)
    digits = lambda low, high=0: chars("0123456789", low, high or low)

    def card() -> str:
        body = pick.choice("3456") + digits(pick.choice((13, 14, 14, 14)))
        number = next(body + d for d in "0123456789" if luhn(body + d))
        gap = pick.choice(("", "", " ", "-", "."))
        return gap.join(number[i:i + 4] for i in range(0, len(number), 4))

    def phone() -> str:
        area, first, last = digits(3), digits(3), digits(4)
        return pick.choice((f"+{digits(1, 2)} ({area}) {first}-{last}", f"+{digits(1, 2)} {area} {first} {last}", f"({area}) {first}-{last}", f"+{digits(1, 3)}{area}{first}{last}"))

    def secret() -> tuple[str, str, str]:
        value = pick.choice((lambda: chars("0123456789abcdef", 16, 40), lambda: "AKIA" + chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16, 16),
                             lambda: chars("ABCDEFGHKLMNPQRSTUVWXYZabcdefghkmnopqrstuvwxyz23456789", 20, 40)))()
        cue = pick.choice(("password", "token", "secret", "key", "passwd", ""))
        sign, quote = pick.choice(("=", " = ", ": ")), pick.choice(("", '"'))
        return (cue + sign + quote, value, quote) if cue else ("", value, "")

    def number_row(longest: int) -> str:
        return " ".join(digits(1, longest) for _ in range(pick.randint(4, 14)))

    true = {"email": lambda: ("", f"{word()}{pick.choice(('.', '_', ''))}{word()}{digits(1, 3) if pick.random() < 0.4 else ''}@{chars('abcdeimnorst', 3, 9)}.{pick.choice(('example', 'test', 'org', 'com'))}", ""),
            "ip": lambda: ("", ".".join(str(pick.randint(0, 255)) for _ in range(4)), ""), "card": lambda: ("", card(), ""),
            "phone": lambda: ("", phone(), ""), "secret": secret}
    other = [lambda: str(pick.randint(0, 3000)), lambda: f"version {pick.randint(0, 9)}.{pick.randint(0, 20)}", lambda: f"{digits(1, 3)},{digits(3)}", lambda: f"{digits(1, 2)}:{digits(2)}",
             lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1, 3)}.{digits(1, 2)}%", lambda: f"{word()}{digits(1, 3)}", lambda: digits(5, 18), lambda: f"{word()} @ {word()}",
             lambda: f"{digits(1, 2)}.{digits(1, 2)}.{digits(2, 4)}", lambda: f"id {digits(6, 12)}", lambda: f"{digits(1, 4)} x {digits(1, 4)}", lambda: f"§ {digits(1, 3)} ({digits(1)})",
             lambda: f"https://{word()}.org/{word()}/{digits(2, 8)}", lambda: f"{digits(3)}-{digits(1)}-{digits(2, 5)}-{digits(3)}-{digits(1)}", lambda: f"{chars('ABCDEFG', 1, 3)}-{digits(2, 6)}",
             lambda: number_row(pick.randint(1, 5))]
    rows = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(pick.randint(0, 3))), []
        for _ in range(pick.choice((1, 1, 2))):
            text += " " if text else ""
            if pick.random() < 0.55:
                kind = pick.choice(KINDS)
                before, value, after = true[kind]()
                spans.append((len(text) + len(before), len(text) + len(before) + len(value), kind))
                text += before + value + after
            else:
                text = text + pick.choice(other)()
            text += pick.choice(("", ".", ",", "")) + " " + " ".join(word() for _ in range(pick.randint(0, 2)))
        rows.append((text, spans))
    return rows


def trained_field(sentences: int = 1500) -> Field:
    return Field().learn(made_up(1, sentences))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where candidates can be: marked pieces with the rest of their first word and up to three words before."""
    free = 0
    for m in MARKED.finditer(text):
        begin = max(free, m.start() - 80)
        while begin > free and text[begin - 1].isalnum():
            begin -= 1
        ahead = text[begin:m.start()]
        yield m.start() - len(" ".join(ahead.split(" ")[-4:])), m.end()
        free = m.end()


def all_spans(text: str, field: Field) -> tuple[list, list]:
    """The patterns' spans, and these with the field's that don't touch them."""
    base = pattern_spans(text)
    found = list(base)
    taken = sorted((a, b) for a, b, _ in base)
    reach = list(accumulate((b for _, b in taken), max))
    for start, end in stretches(text):
        for a, b, kind in field.best(text[start:end]):
            before = bisect_left(taken, (b + start,))  # spans that begin before this one ends
            if not before or reach[before - 1] <= a + start:
                found.append((a + start, b + start, kind))
    return base, sorted(found, key=order)


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the checksum cover the patterns' matches, ``spans`` also the field's, each written
    ``kind:start:end`` in code points, in order, comma-joined. Null text counts as empty. Repeated rows
    get equal results. Other columns are ignored; an empty table gives no rows.
    """
    field = field or trained_field()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        for texts in batches:
            rows = []
            for text in texts:
                base, found = all_spans(text or "", field)
                rows.append((*(sum(s[2] == k for s in base) for k in BASE), listed(base), listed(found)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return docs.select("doc_id", search("text").alias("s")).select(
        "doc_id", "s.n_email", "s.n_ip", "s.n_card", "s.n_phone", F.sha2("s.base", 256).alias("base_sha256"), "s.spans")
