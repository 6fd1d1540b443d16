"""Secret scanning with formats learned from known credentials.

Fixed patterns find credentials that announce themselves. Their values teach
one probabilistic automaton per kind: the values form a prefix tree, and states
whose futures are statistically compatible are merged, which turns examples
into a format. Every other long run of credential characters in a text is then
scored by how much likelier it is under a format than as ordinary text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagedoor.llm.frames import slices, texts_of, written

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_KEYS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Whatever may be a credential: long runs of the characters they are made of.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
# What the parts of a run look like if it is no credential: a number, or a word in usual case that may end in a few digits.
PLAIN_PART = re.compile(r"[0-9]+|[A-Z]+[0-9]{0,3}|[A-Za-z][a-z]*[0-9]{0,3}")
# The kind number of plain runs, after those of the credentials.
PLAIN = len(KINDS)
# One in so many plain runs may be as odd as a credential, such as words in capitals, without raising the bar.
OUTLIERS = 2_000
# Lengths at which common starts are looked for, first and last of each pass. Later characters count as well, but make no states.
START_LENGTHS = ((0, 3), (4, 15), (16, 63))

Span = tuple[int, int, int]


def announced(text: str) -> list[Span]:
    """Kind number, start and end of each credential the fixed patterns find, by start and kind."""
    lower, found = text.lower(), []
    if any(key in lower for key in ASSIGN_KEYS):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], span[0]))


@dataclass(frozen=True)
class Format:
    """A probabilistic automaton: for each state the log2 probability of each next character and its target."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]
    unseen: float = -12.0

    def bits(self, value: str, least: float = -math.inf) -> float:
        """Log2 probability of ``value``; stops at the first character that brings it under ``least``."""
        state, total = 0, 0.0
        for char in value:
            step = self.steps[state].get(char)
            if step is None:
                total += self.unseen
            else:
                total += step[0]
                state = step[1]
            if total < least:
                return total
        return total + self.ends[state]


class _Merger:
    """The tree of common starts of examples, whose compatible states are merged into an automaton.

    ``starts`` holds, for each common start, how many examples go on with each character; "" stands for their end.
    """

    def __init__(self, starts: dict[str, dict[str, int]], strictness: float, least: int):
        number = {start: i for i, start in enumerate(sorted(starts, key=lambda start: (len(start), start)))}
        self.count = [dict(starts[start]) for start in number]
        self.next = [{char: number[start + char] for char in starts[start] if char and start + char in number}
                     for start in number]
        self.width = math.sqrt(0.5 * math.log(2 / strictness))
        self.least = least

    def compatible(self, a: int, b: int) -> bool:
        """Whether the futures of two states agree as far as both have enough examples to tell."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if min(n, m) < self.least:
                continue
            apart = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for char in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(char, 0) / n - self.count[b].get(char, 0) / m) > apart:
                    return False
                if char in self.next[a] and char in self.next[b]:
                    todo.append((self.next[a][char], self.next[b][char]))
        return True

    def fold(self, into: int, other: int) -> None:
        """Add the examples of ``other``, still a tree, to ``into`` and the states after it."""
        todo = [(into, other)]
        while todo:
            a, b = todo.pop()
            for char, n in self.count[b].items():
                self.count[a][char] = self.count[a].get(char, 0) + n
            for char, state in self.next[b].items():
                if char in self.next[a]:
                    todo.append((self.next[a][char], state))
                else:
                    self.next[a][char] = state

    def merge(self) -> list[dict[str, int]]:
        """Settle states one by one, the best attested first: each joins a compatible one or stays.

        Returns where each settled state goes by each character.
        """
        settled = {0: 0}
        while True:
            rest = [(-self.count[x][char], x, char) for x in settled for char, y in self.next[x].items()
                    if y not in settled]
            if not rest:
                return [{char: settled[y] for char, y in self.next[x].items()} for x in settled]
            _, x, char = min(rest)
            state = self.next[x][char]
            same = next((known for known in settled if self.compatible(known, state)), None)
            if same is None:
                settled[state] = len(settled)
            else:
                self.next[x][char] = same
                self.fold(same, state)


@dataclass(frozen=True)
class Formats:
    """The learned formats of each kind, that of ordinary runs, and the bits a credential must be ahead by."""

    kinds: dict[int, Format]
    ordinary: Format
    ahead: float = math.inf

    def lead(self, value: str) -> tuple[float, int]:
        """By how many bits the best format explains ``value`` better than ordinary text does, and its kind."""
        plain = self.ordinary.bits(value)
        return max(((f.bits(value, plain) - plain, -kind) for kind, f in self.kinds.items()), default=(-math.inf, 0))


def example_values(docs: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of all different credentials that the fixed patterns find, and of all different plain runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = set()
            for text in texts_of(batch):
                spans = announced(text)
                found.update((kind, ASSIGN.match(text, a, b)[2] if kind == 0 else text[a:b]) for kind, a, b in spans)
                found.update((PLAIN, text[a:b]) for a, b in unannounced(text, spans) if is_plain(text[a:b]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind for kind, _ in found], pa.int32()), pa.array([value for _, value in found], pa.string())],
                names=["kind", "value"])

    return docs.select("text").mapInArrow(find, "kind int, value string").distinct()


def common_starts(values: DataFrame, least: dict[int, int]) -> dict[int, dict[str, dict[str, int]]]:
    """For each kind, the starts that at least ``least`` of its values share, and how many go on with each character.

    Starts are counted a few lengths at a time, since only values with a common start can share a longer one.
    """
    spark = values.sparkSession
    found: dict[int, dict[str, dict[str, int]]] = {kind: {} for kind in least}
    enough = F.broadcast(spark.createDataFrame(list(least.items()), "kind int, least long"))
    shared = [(kind, "") for kind in least]
    for first, last in START_LENGTHS:
        if not shared:
            break
        going_on = F.broadcast(spark.createDataFrame(shared, "kind int, start string"))
        counted = (
            values.withColumn("start", F.substring("value", 1, first)).join(going_on, ["kind", "start"], "left_semi")
            .select("kind", "value", F.explode(F.sequence(F.lit(first), F.least(F.lit(last), F.length("value")))).alias("at"))
            .groupBy("kind", F.expr("substring(value, 1, at)").alias("start"), F.expr("substring(value, at + 1, 1)").alias("char"))
            .count()
            .groupBy("kind", "start").agg(F.sum("count").alias("n"), F.collect_list(F.struct("char", "count")).alias("next"))
            .join(enough, "kind").filter("n >= least")
        )
        shared = []
        for kind, start, _, following, _ in counted.collect():
            found[kind][start] = dict(sorted(map(tuple, following)))
            if len(start) == last:
                shared += [(kind, start + char) for char, n in following if char and n >= least[kind]]
    return found


def count_steps(values: DataFrame, moves: dict[int, list[dict[str, int]]]) -> dict[int, Format]:
    """The automaton of each kind with the probabilities that all its values give it.

    A character that leads to no state of its own leads to the first one.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int, str]] = Counter()
        for batch in batches:
            for kind, value in zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist()):
                state = 0
                for char in value:
                    counts[kind, state, char] += 1
                    state = moves[kind][state].get(char, 0)
                counts[kind, state, ""] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[i] for key in counts], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.string()))]
            + [pa.array(counts.values(), pa.int64())], names=["kind", "state", "char", "n"])

    steps = values.filter(F.col("kind").isin(list(moves))).mapInArrow(walk, "kind int, state int, char string, n long")
    counts = {kind: [{} for _ in states] for kind, states in moves.items()}
    for kind, state, char, n in steps.groupBy("kind", "state", "char").agg(F.sum("n")).collect():
        counts[kind][state][char] = n
    return {kind: Format(
        [{char: (math.log2(n / (sum(seen.values()) + 10)), moves[kind][state].get(char, 0))
          for char, n in sorted(seen.items()) if char} for state, seen in enumerate(states)],
        [math.log2((seen.get("", 0) + 0.1) / (sum(seen.values()) + 10)) for seen in states])
        for kind, states in counts.items()}


def usual_lead(values: DataFrame, formats: Formats) -> int:
    """The lead in whole bits, at least 0, that no more than one in ``OUTLIERS`` of all plain runs exceeds."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [math.ceil(max(0.0, formats.lead(value)[0])) for value in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64())], names=["bits"])

    leads = values.filter(F.col("kind") == PLAIN).select("value").mapInArrow(compare, "bits long").groupBy("bits").count()
    counts = sorted(map(tuple, leads.collect()), reverse=True)
    above = sum(n for _, n in counts) // OUTLIERS
    for bits, n in counts:
        if n > above:
            return bits
        above -= n
    return 0


def unannounced(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of each long run that touches none of ``spans``."""
    covered = [(a, b) for _, a, b in spans]
    for m in RUN.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b in covered):
            yield m.span()


def is_plain(run: str) -> bool:
    """Whether a run is made of words and numbers alone, as host names, paths and card numbers are."""
    return all(PLAIN_PART.fullmatch(part) for part in re.split(r"[+/_.=-]+", run) if part)


def learn_formats(docs: DataFrame, fewest: int = 30, least_bits: float = 20.0, strictness: float = 1e-3) -> Formats:
    """Infer the formats of the credentials that the fixed patterns find in ``docs``.

    All different values count. Spark counts them; only the starts that one in a
    hundred values of a kind shares, and the steps of the automata made of these,
    reach the driver. A kind with under ``fewest`` values teaches nothing, nor
    does any kind if there are as few plain runs to tell it from. A credential
    must be ahead by ``least_bits`` more than plain runs are, a few odd ones
    aside, which are never taken for credentials. Plain runs hold none, so neither
    what counts as ordinary nor the bar depends on how many unknown credentials
    the texts hold.
    """
    values = written(example_values(docs), "example-values")
    least = {kind: max(20, n // 100) for kind, n in values.groupBy("kind").count().collect() if n >= fewest}
    if PLAIN not in least or len(least) == 1:
        return Formats({}, Format([{}], [0.0]))
    moves = {kind: _Merger(starts, strictness, least[kind]).merge() for kind, starts in common_starts(values, least).items()}
    kinds = count_steps(values, moves)
    learned = Formats(kinds, kinds.pop(PLAIN))
    return Formats(learned.kinds, learned.ordinary, least_bits + usual_lead(values, learned))


def find_secrets(text: str, formats: Formats) -> tuple[list[Span], list[Span]]:
    """Spans the fixed patterns find, and all spans, those by format included; by start, then kind."""
    base = announced(text)
    if not formats.kinds:
        return base, base
    added = []
    for a, b in unannounced(text, base):
        bits, kind = formats.lead(text[a:b])
        if bits >= formats.ahead and not is_plain(text[a:b]):
            added.append((-kind, a, b))
    return base, sorted(base + added, key=lambda span: (span[1], span[0])) if added else base


def _listed(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{a}:{b}" for kind, a, b in spans])


FOUND_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """Find the secrets of every whole text.

    Returns ``doc_id``, the number of fixed-pattern finds of each kind, the
    SHA-256 of their list, and ``spans``: all finds as ``kind:start:end`` in code
    points. A null text counts as empty and has none. Repeated rows get equal
    answers, an empty table gives no rows, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(text, formats) for text in texts_of(batch)]
            counts = [pa.array([sum(kind == k for kind, _, _ in base) for base, _ in found], pa.int64())
                      for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                 pa.array([_listed(spans) for _, spans in found], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND_SCHEMA)


def redact_secrets(docs: DataFrame, formats: Formats, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; null texts stay null."""
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        kept, done = [], 0
        for _, a, b in find_secrets(text, formats)[1] if text else ():
            if b > done:
                kept += [text[done:max(a, done)], mark if a >= done else ""]
                done = b
        return "".join(kept) + text[done:] if done else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([clean(text) for text in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else column for i, column in enumerate(batch.columns)], schema=batch.schema)

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema])
    return docs.mapInArrow(redact, schema)
