"""Find credentials by fixed patterns and by formats learned from the credentials they find.

The patterns' matches serve as labelled examples.  For each kind, examples are
merged into a probabilistic automaton by grammar inference (ALERGIA, Carrasco
and Oncina, 1994): a prefix tree of character classes whose states are merged
when their continuations are statistically alike.  Examples with different
alphabets, such as hex digits in either case, have automata of their own, so
that a rare format isn't merged into a frequent one.  One more automaton learns
from ordinary strings.  Every other token-like string of the texts is scored
by its likelihood under each automaton; reported are those that are as likely
as real examples and likelier to be one than to be ordinary.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.text import ASCII_LOWER, batches, texts
from basketflow.operators.ranking import freeze

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}
# Everything as long as the shortest credential.
_TOKEN = re.compile(rb"[A-Za-z0-9+/_.=-]{6,}")

# Formats are learned from at most this many different examples of each kind,
# chosen by hash.
EXAMPLES = 5000
# Probability of wrongly telling two like states apart.
ALPHA = 0.01
# A string fits a format if its likelihood per character lies among those of all but this share of the examples.
UNLIKELY = 0.01
# It must be likelier under the format than as an ordinary string by this many bits.
ORDINARY_BITS = 4
# Shapes of strings whose scores a task remembers.
REMEMBERED = 300_000


def _mask(members: bytes) -> bytes:
    """Translation table that turns ``members`` into x and all else into spaces."""
    return bytes(0x78 if b in members else 0x20 for b in range(256))


_HEX_MASK = _mask(b"0123456789abcdef")


def _runs(text: bytes, mask: bytes, pattern: re.Pattern, least: int) -> Iterator[tuple[int, int]]:
    """Maximal runs of the masked bytes that are at least ``least`` long."""
    flat, full, at = text.translate(mask), b"x" * least, 0
    while (hit := flat.find(full, at)) >= 0:
        at = pattern.match(text, hit).end()
        yield hit, at


def base_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, start of the credential itself)`` in bytes, by start and then kind."""
    found = []
    lower = text.translate(ASCII_LOWER)
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [(start, 2, end, start) for start, end in _runs(text, _HEX_MASK, _HEX, LEAST["hex"])]
    return sorted(found)


# Character classes: digits, hex and other letters by case; other characters stand for themselves.
_CLASSES = bytes.maketrans(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0" * 10 + b"a" * 6 + b"g" * 20 + b"A" * 6 + b"G" * 20
)


LENGTH_CLASSES = 64


class FormatAutomaton:
    """Probabilistic automaton over character classes, learned from examples by merging prefix-tree states."""

    def __init__(self, examples: list[bytes], alpha: float = ALPHA):
        self.next: list[dict[int, int]] = [{}]
        self.passed: list[dict[int, int]] = [defaultdict(int)]
        self.ended = [0]
        for example in examples:
            at = 0
            for symbol in example.translate(_CLASSES):
                self.passed[at][symbol] += 1
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    self.passed.append(defaultdict(int))
                    self.ended.append(0)
                at = self.next[at][symbol]
            self.ended[at] += 1
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        kept, tree = [0], True
        while tree:
            # Merging can move trees below any kept state, so all their edges are looked at again.
            tree = [(s, symbol, to) for s in kept for symbol, to in self.next[s].items() if to not in kept]
            if tree:
                # The state that most examples reach is judged on the firmest ground.
                parent, symbol, state = max(tree, key=lambda edge: (self._count(edge[2]), -edge[2]))
                for other in kept:
                    if self._alike(other, state):
                        self.next[parent][symbol] = other
                        self._fold(other, state)
                        break
                else:
                    kept.append(state)
        # Merging forgets how long the examples are.
        self.lengths = Counter(_length_class(len(e)) for e in examples)
        self.examples = len(examples)
        rates = sorted(self.bits(e.translate(_CLASSES)) / (len(e) + 1) for e in examples)
        tail = int(len(rates) * UNLIKELY / 2)
        self.range = (rates[tail], rates[-1 - tail]) if rates else (math.inf, math.inf)

    def _count(self, state: int) -> int:
        return self.ended[state] + sum(self.passed[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding test on how often each symbol follows, here and in all states below."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._count(a), self._count(b)
            if not n or not m:
                continue
            margin = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > margin:
                return False
            for symbol in self.passed[a].keys() | self.passed[b].keys():
                if abs(self.passed[a].get(symbol, 0) / n - self.passed[b].get(symbol, 0) / m) > margin:
                    return False
            # The second state still roots a tree, so this ends.
            pairs += [(self.next[a][s], to) for s, to in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to ``into`` and what follows it."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ended[into] += self.ended[state]
            for symbol, count in self.passed[state].items():
                self.passed[into][symbol] += count
            for symbol, to in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], to))
                else:
                    self.next[into][symbol] = to

    def bits(self, shape: bytes) -> float:
        """Log2 likelihood of a string of character classes; minus infinity for what no example led to."""
        at = 0
        total = math.log2((self.lengths[_length_class(len(shape))] + 1) / (self.examples + LENGTH_CLASSES))
        for symbol in shape:
            count = self.passed[at].get(symbol)
            if not count:
                return -math.inf
            total += math.log2(count / (self._count(at) - self.ended[at]))
            at = self.next[at][symbol]
        return total

    def accepts(self, shape: bytes) -> bool:
        """True if the string is neither less nor more likely than nearly all examples: repetitive strings are more so."""
        return self.range[0] <= self.bits(shape) / (len(shape) + 1) <= self.range[1]


def _length_class(length: int) -> int:
    """Lengths within about a fifth of each other share a class."""
    return min(int(4 * math.log2(length)) if length else 0, LENGTH_CLASSES - 1)


def _free_tokens(text: bytes, base: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Token-like strings that overlap none of the ``base`` spans, which are sorted by start."""
    i, covered = 0, 0  # everything up to ``covered`` may overlap a span that starts before the token ends
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while i < len(base) and base[i][0] < end:
            covered = max(covered, base[i][2])
            i += 1
        if covered <= start:
            yield start, end


def alphabet(shape: bytes) -> tuple[bool, bool, bool]:
    """Whether a string of character classes has small letters, capitals, and letters that aren't hex digits."""
    return b"a" in shape or b"g" in shape, b"A" in shape or b"G" in shape, b"g" in shape or b"G" in shape


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> dict[str, dict[tuple | None, FormatAutomaton]]:
    """Automata by ``alphabet`` for each kind, and one (by None) for ``ordinary`` strings.

    Each kind has up to ``examples`` different strings to learn from.

    The examples of a kind are credentials that the patterns find in ``docs``.
    Ordinary strings are those that no pattern touches and that stand in more
    than one text, as credentials seldom do.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of all other strings, those with the lowest hashes; the same ones in every task.
        lowest: list[tuple[int, bytes]] = []
        seen: dict[bytes, int] = {}
        for batch in batches(rows):
            found, others = Counter(), Counter()
            for text in texts(batch["text"]):
                base = base_spans(text)
                found.update({(KINDS[kind], text[own:end]) for _, kind, end, own in base})
                others.update({text[s:e] for s, e in _free_tokens(text, base)} if base else set(_TOKEN.findall(text)))
            for token, n in others.items():
                if token in seen:
                    seen[token] += n
                    continue
                entry = (-zlib.crc32(token), token)
                if len(lowest) < examples:
                    heapq.heappush(lowest, entry)
                elif entry > lowest[0]:
                    del seen[heapq.heapreplace(lowest, entry)[1]]
                else:
                    continue
                seen[token] = n
            yield _examples(found)
        yield _examples({("ordinary", token): n for token, n in seen.items()})

    counted = docs.select("text").mapInArrow(run, "kind string, example binary, texts long")
    known = freeze(counted.groupBy("kind", "example").agg(F.sum("texts").alias("texts")), "credentials")
    learned = {}
    for kind in (*KINDS, "ordinary"):
        fit = known.where((F.col("kind") == kind) & (F.lit(kind != "ordinary") | (F.col("texts") > 1)))
        chosen = fit.orderBy(F.crc32("example"), "example").limit(examples).collect()
        groups = defaultdict(list)
        for row in chosen:
            example = bytes(row["example"])
            groups[None if kind == "ordinary" else alphabet(example.translate(_CLASSES))].append(example)
        learned[kind] = {letters: FormatAutomaton(own) for letters, own in groups.items()}
    return learned


def _examples(found: dict[tuple[str, bytes], int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([k for k, _ in found], pa.string()),
            pa.array([v for _, v in found], pa.binary()),
            pa.array(found.values(), pa.int64()),
        ],
        ["kind", "example", "texts"],
    )


def recognise(formats: dict[str, dict[tuple | None, FormatAutomaton]], shape: bytes) -> int | None:
    """Number of the kind whose format a string of character classes has, if any."""
    letters, best, found = alphabet(shape), -math.inf, None
    for i, kind in enumerate(KINDS):
        automaton = formats[kind].get(letters)
        if automaton and len(shape) >= LEAST[kind] and automaton.accepts(shape) and automaton.bits(shape) > best:
            best, found = automaton.bits(shape), i
    ordinary = formats["ordinary"].get(None)
    return found if ordinary is None or best > ordinary.bits(shape) + ORDINARY_BITS else None


def find_secrets(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    ``spans`` lists ``kind, start, end, learned`` in code points, end
    exclusive, by start and then kind.  Those with ``learned`` false are the
    patterns' leftmost non-overlapping matches; the others are strings in the
    format of a kind that no pattern matched or touched.  Null texts count as
    empty; other columns are ignored; repeated rows are scanned alike.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, examples))

    known: dict[bytes, int | None] = {}

    def kind_of(token: bytes) -> int | None:
        shape = token.translate(_CLASSES)
        if shape not in known:
            if len(known) >= REMEMBERED:
                known.clear()
            known[shape] = recognise(formats.value, shape)
        return known[shape]

    def spans(text: bytes) -> list[dict]:
        base = base_spans(text)
        found = [(start, kind, end, False) for start, kind, end, _ in base]
        # Most texts have no string in a learned format, so places are looked up only if there is one.
        if any(kind_of(token) is not None for token in set(_TOKEN.findall(text))):
            for start, end in _free_tokens(text, base):
                kind = kind_of(text[start:end])
                if kind is not None:
                    found.append((start, kind, end, True))
        if text.isascii():
            return [{"kind": KINDS[k], "start": s, "end": e, "learned": more} for s, k, e, more in sorted(found)]
        place, at, points = {}, 0, 0
        for offset in sorted({o for s, _, e, _ in found for o in (s, e)}):
            points += len(text[at:offset].decode())
            place[offset], at = points, offset
        return [{"kind": KINDS[k], "start": place[s], "end": place[e], "learned": more} for s, k, e, more in sorted(found)]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())]))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = pa.array([spans(t) for t in texts(batch["text"])], kind)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind: string, start: long, end: long, learned: boolean>>",
    )
