"""Byte-pair encoding and decoding of whole texts with a given word-level vocabulary.

The encoder finds the longest token at every position of a word with an Aho-Corasick
automaton and walks forward, stepping back only where two neighbouring tokens could not
both survive the merges. Whether they can is a property of the pair alone, read off the merges
that made the two and kept in a compatibility table, so the result equals that of applying
all merges in order of rank while the work stays linear in the word's length.

The vocabulary file is read in every task from a path that all executors can open.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.common import map_rows

SPACE = regex.compile(r"\p{White_Space}+")
#: Controls at which ``str.split`` splits though they are no white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHED_WORDS = 300_000
CACHED_LENGTH = 64
#: Capitals that Unicode added lately, which ``str.lower`` leaves as they are, and their small letters.
NEW_LETTERS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
               0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
               **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
NEW_CAPITAL = regex.compile("[" + "".join(map(chr, NEW_LETTERS)) + "]")
CACHED_PAIRS = 500_000
UNMADE = (-1, None, None)


class Cache(dict):
    """Results of a function of short keys, made when first asked for. When ``most`` are there, those
    not asked for since the last time are forgotten."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.earlier = make, most, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= self.most:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it
    is printable Latin-1, otherwise the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes text as the vocabulary file describes.

    Inside a word, a character below 256 is a byte and one above is the same byte at the end
    of the word, which the vocabulary treats as a different symbol.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}

        def symbols(token: str) -> str:
            inner = token.removesuffix(self.end)
            codes = [letters[c] for c in inner]
            if inner != token:
                codes[-1] += 256
            return "".join(map(chr, codes))

        names = dict(model["vocab"]) | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbols = {i: symbols(token) for token, i in model["vocab"].items()}
        self.ids = {text: i for i, text in self.symbols.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(names[a], names[b]): (rank, names[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.made = {whole: (rank, *pair) for pair, (rank, whole) in self.rank.items()}
        #: Whether every token is made by one merge only, which comes after those of its parts.
        self.ordered = len(self.made) == len(self.rank) and all(
            self.made.get(part, UNMADE)[0] < rank for pair, (rank, _) in self.rank.items() for part in pair)

        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        self.matcher = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.matcher.add_word(text, i)
        self.matcher.make_automaton()
        self.size = {i: len(text) for text, i in self.ids.items()}
        self.shorter = {i: next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1)
                                 if text[:n] in self.ids), None) for text, i in self.ids.items()}

        self.names = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.names[i] = token
        self.numbers = list(map(str, range(len(self.names))))

        self.compatible = Cache(self.fits, CACHED_PAIRS)
        self.words = Cache(self.encode_word, CACHED_WORDS)

    def merged(self, text: str) -> list[int]:
        """The definition: merge the neighbours of lowest rank until none is left."""
        tokens = [self.ids[c] for c in text]
        while True:
            found = min((self.rank[pair] + (at,) for at, pair in enumerate(zip(tokens, tokens[1:]))
                         if pair in self.rank), default=None)
            if found is None:
                return tokens
            _, whole, at = found
            tokens[at:at + 2] = [whole]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens stay as they are when their joined text is merged.

        Undoes the merges next to the border, last one first. The tokens stay unless two that
        met there would have merged before one of them went into a longer token.
        """
        left, right = pair
        if not self.ordered:
            return self.merged(self.symbols[left] + self.symbols[right]) == [left, right]
        rank, made = self.rank, self.made
        before = len(rank)
        while True:
            if (left, right) in rank and rank[left, right][0] < before:
                return False
            left_rank, _, left_end = made.get(left, UNMADE)
            right_rank, right_start, _ = made.get(right, UNMADE)
            if left_rank > right_rank:
                before, left = left_rank, left_end
            elif right_start is not None:
                before, right = right_rank + 1, right_start
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8")
        text = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        longest, size, shorter, fits = self.matcher.iter_long, self.size, self.shorter, self.compatible
        tokens = [token for _, token in longest(text)]
        stay = next((n for n, pair in enumerate(zip(tokens, tokens[1:]), 1) if not fits[pair]), None)
        if stay is None:
            return tuple(tokens)  # no step back is needed
        token = tokens[stay]
        del tokens[stay:]
        closed = set()
        at, whole, left = sum(map(size.__getitem__, tokens)), len(text), tokens[-1]
        while at < whole:
            while token is not None:
                end = at + size[token]
                if end not in closed and (left is None or fits[left, token]):
                    break
                token = shorter[token]
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= size[token]
                left = tokens[-1] if tokens else None
            else:
                tokens.append(token)
                left, at = token, end
                if at < whole:
                    token = next(longest(text, at))[1]
        return tuple(tokens)

    def encode_word(self, word: str) -> tuple[int, ...]:
        pieces = self.pieces.findall(word)
        if len(pieces) == 1:
            return self.encode_piece(pieces[0])
        return tuple(chain.from_iterable(map(self.words.__getitem__, pieces)))  # a piece is a word of its own

    def encode_plain(self, text: str) -> list[int]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not text.isascii():
            text = NEW_CAPITAL.sub(lambda found: chr(NEW_LETTERS[ord(found[0])]), text)
        words = SPACE.split(text) if any(mark in text for mark in SEPARATORS) else text.split()
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        """Token ids; the strings of special tokens count as those tokens."""
        parts = self.special_text.split(text)
        if len(parts) == 1:
            return self.encode_plain(text)
        ids: list[int] = []
        for part in parts:
            ids += [self.special[part]] if part in self.special else self.encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens as written in the vocabulary, joined by one space."""
        return " ".join(map(self.names.__getitem__, ids))

    def written(self, ids: list[int]) -> str:
        """The ids as decimal numbers, joined by one space."""
        return " ".join(map(self.numbers.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept warm from task to task."""
    return WordTokenizer(path)


def encode_texts(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every whole text: (doc_id, ids array<int>). A null text has no tokens."""
    def make():
        tokenizer = tokenizer_of(vocabulary)
        return lambda rows: {"doc_id": rows["doc_id"],
                             "ids": [tokenizer.encode(t or "") for t in rows["text"]]}

    return map_rows(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                    make, "doc_id long, ids array<int>")


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode it again; return the number of tokens and the SHA-256 of
    the ids (decimal, joined by one space) and of the decoded text, one row per document."""
    def make():
        tokenizer = tokenizer_of(vocabulary)

        def work(rows: dict) -> dict:
            out = {"doc_id": rows["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in rows["text"]:
                ids = tokenizer.encode(text or "")
                out["n_tokens"].append(len(ids))
                for name, value in (("ids_sha256", tokenizer.written(ids)),
                                    ("decoded_sha256", tokenizer.decode(ids))):
                    out[name].append(hashlib.sha256(value.encode("utf-8")).hexdigest())
            return out

        return work

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
