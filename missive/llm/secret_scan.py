"""Secrets in whole texts, found by one automaton for all rules.

The rules' regular expressions are compiled together: read backwards, joined, made
deterministic by subset construction and minimised. One pass over the bytes of a text, from
its end to its start, then marks every byte at which some rule's match begins. Matches are
taken from the leftmost mark on, as long as they reach, and never overlap within a rule.

Expressions use literals, ``\\`` escapes, classes, groups, ``|`` and the repeats
``? * + {n} {n,}``; every rule matches its longest text. Offsets are code points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter, getitem

import numpy as np
from pyspark.sql import DataFrame

from missive.llm.common import map_rows


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by ``body``; bodies shorter than ``least`` are dropped."""

    kind: str
    head: str
    body: str
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         r"[A-Za-z0-9+/_.=-]+", 6, any_case=True),
    Rule("access", "", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", "", r"[0-9a-f]{24,}", 24),
    Rule("private_key", "", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "", r"gh[pousr]_[A-Za-z0-9]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")

PART = re.compile(r"\\x([0-9a-fA-F]{2})|\\(.)|(.)", re.S)


def parse(pattern: str, any_case: bool) -> tuple:
    """The expression as nested ("set", bytes), ("cat", parts), ("alt", parts) and
    ("rep", part, least, unbounded)."""
    at = 0

    def char() -> int:
        nonlocal at
        found = PART.match(pattern, at)
        at = found.end()
        return int(found[1], 16) if found[1] else ord(found[2] or found[3])

    def byte_set(codes: Iterable[int]) -> tuple:
        codes = set(codes)
        if any_case:
            codes |= {ord(chr(c).swapcase()) for c in codes if c < 128}
        return "set", frozenset(codes)

    def choice() -> tuple:
        nonlocal at
        options, parts = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append(("cat", parts))
                parts = []
                continue
            if pattern[at] == "(":
                at += 1
                part = choice()
                at += 1
            elif pattern[at] == "[":
                at += 1
                codes: set[int] = set()
                while pattern[at] != "]":
                    low = high = char()
                    if pattern[at] == "-" and pattern[at + 1] != "]":
                        at += 1
                        high = char()
                    codes |= set(range(low, high + 1))
                at += 1
                part = byte_set(codes)
            else:
                part = byte_set([char()])
            repeat = re.compile(r"([?*+])|\{(\d+)(,?)\}").match(pattern, at)
            if repeat:
                at = repeat.end()
                if repeat[1] == "?":
                    part = ("alt", [part, ("cat", [])])
                else:
                    least = int(repeat[2]) if repeat[2] else int(repeat[1] == "+")
                    part = ("rep", part, least, bool(repeat[1] or repeat[3]))
            parts.append(part)
        return ("alt", options + [("cat", parts)]) if options else ("cat", parts)

    return choice()


class Automaton:
    """A minimal deterministic automaton over bytes for several expressions.

    ``start`` is a state: a list with the next state for every byte and, last, a bit mask of
    the expressions that match what was read so far. With ``backwards`` the expressions are
    read from their ends and a match may begin anywhere.
    """

    def __init__(self, trees: list[tuple], backwards: bool = False):
        self.steps: list[list[tuple[frozenset, int]]] = []
        self.jumps: list[list[int]] = []
        self.backwards = backwards
        first = self.node()
        ends = {}
        for number, tree in enumerate(trees):
            begin = self.node()
            self.jumps[first].append(begin)
            ends[self.build(tree, begin)] = 1 << number

        spread = np.zeros(256, dtype=np.int64)
        for codes in {codes for steps in self.steps for codes, _ in steps}:
            member = np.isin(np.arange(256), list(codes))
            spread = np.unique(spread * 2 + member, return_inverse=True)[1]
        samples = np.unique(spread, return_index=True)[1].tolist()

        again = self.closure({first}) if backwards else frozenset()
        found = {self.closure({first}): 0}
        order, table = list(found), []
        for states in order:
            row = []
            for byte in samples:
                reached = self.closure({to for s in states for codes, to in self.steps[s]
                                        if byte in codes}) | again
                if reached not in found:
                    found[reached] = len(order)
                    order.append(reached)
                row.append(found[reached])
            table.append(row)
        masks = np.array([sum(ends[s] for s in states if s in ends) for states in order])
        self.start = self.linked(np.array(table), masks, spread)

    def node(self) -> int:
        self.steps.append([])
        self.jumps.append([])
        return len(self.steps) - 1

    def build(self, tree: tuple, at: int) -> int:
        """Add the states that read the tree from state ``at``; return the last one."""
        kind, content = tree[0], tree[1]
        if kind == "set":
            end = self.node()
            self.steps[at].append((content, end))
            return end
        if kind == "cat":
            for part in reversed(content) if self.backwards else content:
                at = self.build(part, at)
            return at
        if kind == "alt":
            end = self.node()
            for part in content:
                begin = self.node()
                self.jumps[at].append(begin)
                self.jumps[self.build(part, begin)].append(end)
            return end
        for _ in range(tree[2]):
            at = self.build(content, at)
        if tree[3]:
            loop = self.node()
            self.jumps[at].append(loop)
            self.jumps[self.build(content, loop)].append(loop)
            return loop
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, waiting = set(states), list(states)
        while waiting:
            for state in self.jumps[waiting.pop()]:
                if state not in seen:
                    seen.add(state)
                    waiting.append(state)
        return frozenset(seen)

    @staticmethod
    def linked(table: np.ndarray, masks: np.ndarray, spread: np.ndarray) -> list:
        """Merge states that no text tells apart and link the rest as lists."""
        block = np.unique(masks, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1]
            if finer.max() == block.max():
                break
            block = finer.ravel()
        rows: list[list] = [[] for _ in range(block.max() + 1)]
        for state in np.unique(block, return_index=True)[1]:
            targets = block[table[state]][spread]
            rows[block[state]] += [rows[t] for t in targets] + [int(masks[state])]
        return rows[block[0]]

    def reach(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at ``at``, or -1."""
        state, end = self.start, at if self.start[-1] else -1
        for position in range(at, len(data)):
            state = state[data[position]]
            if state[-1]:
                end = position + 1
            elif state is state[0] and all(to is state for to in state[:-1]):
                break
        return end


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        heads = [parse(rule.head, rule.any_case) for rule in rules]
        bodies = [parse(rule.body, rule.any_case) for rule in rules]
        self.begins = Automaton([("cat", [h, b]) for h, b in zip(heads, bodies)], backwards=True)
        self.heads = [Automaton([tree]) for tree in heads]
        self.bodies = [Automaton([tree]) for tree in bodies]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in order, in code points."""
        data = text.encode("utf-8")
        marks = bytes(map(itemgetter(-1), accumulate(data[::-1], getitem, initial=self.begins.start)))
        if marks.count(0) == len(marks):
            return []
        found, free = [], [0] * len(self.rules)
        for mark in sorted(len(data) - m.start() for m in re.finditer(rb"[^\0]", marks)):
            which = marks[len(data) - mark]
            for number, rule in enumerate(self.rules):
                if which >> number & 1 and mark >= free[number]:
                    body = self.heads[number].reach(data, mark)
                    free[number] = end = self.bodies[number].reach(data, body)
                    if end - body >= rule.least:
                        found.append((mark, number, end))
        if len(data) != len(text):
            points, at, count = {}, 0, 0
            for offset in sorted({x for start, _, end in found for x in (start, end)}):
                count += len(data[at:offset].decode("utf-8"))
                points[offset], at = count, offset
            found = [(points[start], number, points[end]) for start, number, end in found]
        return found


@lru_cache(maxsize=4)
def scanner_of(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner for each Python worker."""
    return Scanner(rules)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets array<struct<kind, start, end>>) for every document; null texts have
    none. Each pass over a text looks for up to eight rules."""
    def make():
        scanners = {i: scanner_of(rules[i:i + 8]) for i in range(0, len(rules), 8)}

        def secrets(text: str) -> list[dict]:
            spans = sorted((start, first + number, end) for first, scanner in scanners.items()
                           for start, number, end in scanner.spans(text))
            return [{"kind": rules[number].kind, "start": start, "end": end} for start, number, end in spans]

        return lambda batch: {"doc_id": batch["doc_id"], "secrets": [secrets(text or "") for text in batch["text"]]}

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a SHA-256 over the base spans, and all
    spans as ``kind:start:end`` joined by commas, by start and then by the order of the rules."""
    def make():
        scanner = scanner_of(RULES)

        def work(rows: dict) -> dict:
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in rows["text"]:
                spans = [(RULES[number].kind, f"{RULES[number].kind}:{start}:{end}")
                         for start, number, end in scanner.spans(text or "")]
                for kind in BASE_KINDS:
                    out[f"n_{kind}"].append(sum(k == kind for k, _ in spans))
                base = ",".join(span for kind, span in spans if kind in BASE_KINDS)
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(",".join(span for _, span in spans))
            return {"doc_id": rows["doc_id"]} | out

        return work

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, n_assign long, n_access long, n_hex long, "
                    "base_sha256 string, spans string")
