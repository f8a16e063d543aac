"""Find secrets by fixed forms and by the formats that known credentials follow.

The credentials that the fixed forms find are labelled examples. From the
examples of each kind a probabilistic automaton is inferred: their prefix
tree, with states merged where the strings that go on from them are
statistically alike. Every other long token is then scored by how much
likelier its format is under such an automaton than under one inferred from
ordinary long words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import texts, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens long enough to be a credential.
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
END = "end"
#: Character classes and their sizes; any other character is a class of its own.
CLASSES = {"digit": "0123456789", "a-f": "abcdef", "g-z": "ghijklmnopqrstuvwxyz", "A-Z": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
CLASS_OF = {char: name for name, chars in CLASSES.items() for char in chars}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def scan(text: str) -> tuple[list[tuple[str, int, int, str]], list[tuple[str, int, int, str]]]:
    """Secrets of the fixed forms, by start and kind, and the other long tokens."""
    found, others = [], []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    tokens = list(LONG_TOKEN.finditer(text))
    for token in tokens:
        for kind, pattern, least in (("access", ACCESS, 20), ("hex", HEX, 24)):
            found += [(kind, *m.span(), m[0]) for m in pattern.finditer(text, *token.span()) if len(m[0]) >= least]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    at = reach = 0  # spans that begin before the token's end, and how far they go
    for token in tokens:
        while at < len(found) and found[at][1] < token.end():
            reach = max(reach, found[at][2])
            at += 1
        if reach <= token.start():
            others.append(("format", *token.span(), token[0]))
    return found, others


def symbols(token: str) -> list[str]:
    return [CLASS_OF.get(char, char) for char in token]


@dataclass(frozen=True)
class Automaton:
    """Transitions with probabilities: for each state, symbol to (next state, log2 probability)."""

    states: tuple[dict[str, tuple[int, float]], ...]

    def score(self, token: str, floor: float = -10.0) -> float:
        """Log2 likelihood of a character, on average. What the automaton never saw gets ``floor``."""
        state, total = 0, 0.0
        path = symbols(token)
        for symbol in path:
            state, weight = self.states[state].get(symbol, (state, floor))
            total += weight - math.log2(len(CLASSES.get(symbol, "?")))
        return total / max(1, len(path))


def infer(examples: Sequence[str], alpha: float = 0.01) -> Automaton:
    """Merge compatible states of the examples' prefix tree.

    States are tried from the root outwards against those already kept. Two
    are compatible if the shares of each next symbol, and of ending, differ
    by no more than a Hoeffding bound at level ``alpha`` allows, and so do
    those of the states that follow.
    """
    goes: list[dict[str, int]] = [{}]
    seen: list[Counter] = [Counter()]
    for token in examples:
        at = 0
        for symbol in symbols(token):
            seen[at][symbol] += 1
            if symbol not in goes[at]:
                goes[at][symbol] = len(goes)
                goes.append({})
                seen.append(Counter())
            at = goes[at][symbol]
        seen[at][END] += 1
    width = math.sqrt(0.5 * math.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = seen[a].total(), seen[b].total()
            if not n or not m:
                continue
            bound = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(seen[a][s] / n - seen[b][s] / m) > bound for s in seen[a].keys() | seen[b].keys()):
                return False
            pairs.extend((goes[a][s], goes[b][s]) for s in goes[a].keys() & goes[b].keys() if goes[a][s] != goes[b][s])
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree under ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            seen[a].update(seen[b])
            for symbol, after in goes[b].items():
                if symbol in goes[a]:
                    pairs.append((goes[a][symbol], after))
                else:
                    goes[a][symbol] = after

    kept, fringe = [0], deque((0, s) for s in sorted(goes[0]))
    while fringe:
        source, symbol = fringe.popleft()
        state = goes[source][symbol]
        if state in kept:
            continue
        for other in kept:
            if compatible(other, state):
                goes[source][symbol] = other
                fold(other, state)
                fringe.extend((k, s) for k in kept for s in sorted(goes[k]) if goes[k][s] not in kept and (k, s) not in fringe)
                break
        else:
            kept.append(state)
            fringe.extend((state, s) for s in sorted(goes[state]))
    number = {state: i for i, state in enumerate(kept)}
    return Automaton(tuple({s: (number[goes[k][s]], math.log2(seen[k][s] / seen[k].total())) for s in goes[k]} for k in kept))


def _examples(tokens: DataFrame, max_examples: int) -> dict[str, list[str]]:
    """Up to ``max_examples`` distinct values of each kind, picked by a hash."""
    found = {}
    for kind in KINDS:
        values = tokens.where(F.col("kind") == kind).select(F.left("value", F.lit(200)).alias("value")).distinct()
        found[kind] = [r["value"] for r in values.orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()]
    return found


def find_secrets(docs: DataFrame, max_examples: int = 2_000, margin: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``value``) for every row, those of the fixed forms first.

    Kinds are ``assign``, ``access`` and ``hex``, the fixed forms, and
    ``format`` for tokens whose likelihood under an automaton of some kind is
    higher by ``margin`` bits a character than under that of ordinary words.
    Positions are code points, ends exclusive; ``value`` is the credential.
    Automata are fitted on at most ``max_examples`` values a kind, of up to
    200 characters; all tokens are scored, whole. Without examples of a kind
    nothing is scored by it. A null text counts as empty and has no spans.
    """
    docs = texts(docs)
    doc_id = dict(docs.dtypes)["doc_id"]

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            pairs = [scan(text.as_py()) for text in batch.column("text")]
            sides = [[[dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in p[i]] for p in pairs] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(s, kind) for s in sides)], ["doc_id", "spans", "others"])

    found = written(docs.mapInArrow(scanned, f"doc_id {doc_id}, spans {SPANS}, others {SPANS}"), "secrets")
    examples = _examples(found.select(F.inline(F.concat("spans", "others"))), max_examples)
    ordinary = infer(examples.pop("format"))
    known = [infer(values) for values in examples.values() if values]

    def secret(token: str) -> bool:
        usual = ordinary.score(token)
        return any(automaton.score(token) > usual + margin for automaton in known)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("others").to_pylist()
            kept = [[s for s in row if secret(s["value"])] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("spans"), pa.array(kept, batch.schema.field("spans").type)], ["doc_id", "spans", "more"]
            )

    judged = found.mapInArrow(scored, f"doc_id {doc_id}, spans {SPANS}, more {SPANS}")
    return judged.select("doc_id", F.concat("spans", "more").alias("spans"))
