"""Byte-pair encoding and decoding of whole texts in constant memory.

The encoder is a streaming transducer. From the merge list it computes how
many symbols past a token can still change that token (the lookahead); a
token is emitted as soon as that many symbols follow it, so a word of any
length needs a buffer of fixed size. The decoder is a state machine that
turns the bytes of tokens into text and holds back at most one unfinished
character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import arrow

_SHIFT = 24
_ID = (1 << _SHIFT) - 1
_NO_RULE = 1 << 62


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on, in order."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Merges:
    """A merge list with its symbols, and the lookahead it needs."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        chars = printable_bytes()
        self.inner = [vocab.get(c) for c in chars]
        self.final = [vocab.get(c + suffix) for c in chars]
        self.rules: dict[int, int] = {}
        pairs = []
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.rules.setdefault(left << _SHIFT | right, rank << _SHIFT | whole)
            pairs.append((left, right, whole))
        self.lookahead, self.longest = self._reach(pairs)
        order = np.argsort(keys := np.array([*self.rules], "i8"))
        self.keys, self.found = keys[order], np.array([*self.rules.values()], "i8")[order]

    @staticmethod
    def _reach(pairs: list[tuple[int, int, int]]) -> tuple[int, int]:
        """How far beyond its end the text can influence a token, in symbols.

        A neighbour on the right matters only if it takes away a piece at the
        right edge of the token before the token is complete, by a rule of
        lower rank; whether it does depends, in turn, on the neighbour's own
        right edge. Rules are visited by rank, so each chain of such rules
        extends chains that are already measured.
        """
        length: dict[int, int] = {}
        made: dict[int, tuple[int, int]] = {}  # token -> rank of its rule, right part
        taking: dict[int, tuple[list[int], list[int]]] = {}  # left part -> ranks, longest reach so far

        def reach(token: int, before: int) -> int:
            most = 0
            while True:
                ranks, longest = taking.get(token, ((), ()))
                if at := bisect_left(ranks, before):
                    most = max(most, longest[at - 1])
                if token not in made:
                    return most
                rank, token = made[token]
                before = min(before, rank)

        for rank, (left, right, whole) in enumerate(pairs):
            length[whole] = max(length.get(whole, 0), length.get(left, 1) + length.get(right, 1))
            far = length.get(right, 1) + reach(right, rank)
            ranks, longest = taking.setdefault(left, ([], []))
            ranks.append(rank)
            longest.append(max(far, longest[-1] if longest else 0))
            made.setdefault(whole, (rank, right))
        tokens = {*taking, *made}
        return (max((reach(t, len(pairs)) for t in tokens), default=0),
                max(length.values(), default=1))

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the rules to ``ids`` in place: lowest rank first, then leftmost."""
        find = self.rules.get
        ranks = [find(a << _SHIFT | b, _NO_RULE) for a, b in zip(ids, islice(ids, 1, None))]
        while ranks and (low := min(ranks)) != _NO_RULE:
            i = ranks.index(low)
            ids[i:i + 2] = [low & _ID]
            del ranks[i]
            if i:
                ranks[i - 1] = find(ids[i - 1] << _SHIFT | ids[i], _NO_RULE)
            if i < len(ranks):
                ranks[i] = find(ids[i] << _SHIFT | ids[i + 1], _NO_RULE)
        return ids

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.found[at], _NO_RULE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of many short words: like :meth:`merge`, one step of every
        word at a time."""
        if not words or not len(self.keys) or None in self.inner or None in self.final:
            return [array("i", self.merge([*self.symbols(w)])).tobytes() for w in words]
        length = np.array([*map(len, words)])
        raw, last = np.frombuffer(b"".join(words), "u1"), np.cumsum(length) - 1
        ids = np.array(self.inner)[raw]
        ids[last] = np.array(self.final)[raw[last]]
        word = np.repeat(np.arange(len(words)), length)
        rule = np.full(len(ids), _NO_RULE)
        rule[:-1] = self._find(ids[:-1], ids[1:])
        rule[last] = _NO_RULE
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            count = np.diff(first, append=len(ids))
            low = np.repeat(np.minimum.reduceat(rule, first), count)
            live = low != _NO_RULE
            if not live.all():
                done.append((word[~live], ids[~live]))
                word, ids, rule, low = word[live], ids[live], rule[live], low[live]
            at = np.flatnonzero(rule == low)
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = rule[at] & _ID
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            place = np.cumsum(keep)[at] - 1
            rule[at] = rule[at + 1]
            word, ids, rule = word[keep], ids[keep], rule[keep]
            for i in (place[place > 0] - 1, place[place < len(ids) - 1]):
                same = i[word[i] == word[i + 1]]
                rule[same] = self._find(ids[same], ids[same + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        flat = ids[order].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def symbols(self, word: bytes) -> Iterator[int]:
        table = self.inner
        for at in range(0, len(word) - 1, 4096):
            yield from (s for b in word[at:min(at + 4096, len(word) - 1)]
                        if (s := table[b]) is not None)
        if word and (last := self.final[word[-1]]) is not None:
            yield last

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a word of any length, each emitted once it is stable."""
        size, source = 2 * (self.lookahead + self.longest), iter(symbols)
        held: list[int] = []
        while True:
            more = list(islice(source, size - len(held)))
            held += more
            if len(held) < size:
                yield from self.merge(held)
                return
            at = 0
            for token in self.merge(list(held)):
                end = at + self.width(token)
                if end + self.lookahead > len(held):
                    break
                yield token
                at = end
            del held[:at]

    def width(self, token: int) -> int:
        """Symbols that a token covers."""
        try:
            return self._width[token]
        except AttributeError:
            self._width = {}
            for key, value in self.rules.items():
                left, right = key >> _SHIFT, key & _ID
                self._width.setdefault(value & _ID, self._width.get(left, 1) + self._width.get(right, 1))
            return self.width(token)
        except KeyError:
            return 1


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split at white space, and before a comma or full stop that ends a piece. The separators 0x1C to 0x1F aren't white space
    to a tokenizer, unlike to most string functions."""
    texts = texts.fill_null("")
    if pc.any(pc.match_substring_regex(texts, "[\\x1c-\\x1f]")).as_py():
        space = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
        return pa.array([space.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    if not pc.any(pc.match_substring(texts, "<|")).as_py():  # there can't be a special token
        # A-Z become a-z anyway, and a letter ends a word. Then fewer different pieces are left to encode.
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([,.])(\s|$)", r"\1 \2\3")
    return pc.utf8_split_whitespace(texts)


class Encoder:
    """Encodes text as a tokenizer file describes: special tokens first, then
    normalized words, then merges. It remembers up to ``limit`` pieces of text."""

    def __init__(self, spec: dict, limit: int = 200_000):
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split":
            raise ValueError("unsupported tokenizer file: normalizer or word pattern")
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.buffer = 2 * (self.merges.lookahead + self.merges.longest)
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _parts(self, piece: str) -> list[str | int]:
        """Words of a piece without white space, and ids of special tokens."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        found: list[str | int] = []
        for part in self.at_special.split(piece) if self.at_special else [piece]:
            if part in self.special:
                found.append(self.special[part])
            else:  # lower-case character by character: a final sigma is no exception
                found += self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def _learn(self, new: list[str]) -> None:
        parts = [self._parts(p) for p in new]
        words = [w for w in {w for found in parts for w in found} if isinstance(w, str)]
        short = [w for w in words if len(w) * 4 < self.buffer]
        ids = dict(zip(short, self.merges.merge_words([w.encode() for w in short])))
        for word in words:
            if word not in ids:
                ids[word] = array("i", self.merges.stream(self.merges.symbols(word.encode()))).tobytes()
        for piece, found in zip(new, parts):
            self.known[piece] = b"".join(ids[w] if isinstance(w, str) else np.int32(w).tobytes() for w in found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them.
        A null has none."""
        split = split_words(texts)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self.known) > self.limit:
            self.known = {}
        self._learn([p for p in pieces if p not in self.known])
        found = [self.known[p] for p in pieces]
        size = np.array([*map(len, found)], "i8") // 4
        flat, at = np.frombuffer(b"".join(found), "<i4"), np.cumsum(size) - size
        code = coded.indices.to_numpy()
        count = size[code]
        ends = np.concatenate([[0], np.cumsum(count)]).astype("i8")
        ids = flat[np.arange(ends[-1]) + np.repeat(at[code] - ends[:-1], count)]
        return ids, ends[split.offsets.to_numpy()]


class Decoder:
    """Token ids to text, piece by piece. Without a decoder in the tokenizer
    file the tokens are written as the vocabulary spells them, one blank
    between; with ``plain`` they become the text that they stand for."""

    BLOCK = 1 << 16

    def __init__(self, spec: dict, plain: bool = False):
        suffix = spec["model"]["end_of_word_suffix"] or ""
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        special = {t["content"] for t in spec["added_tokens"]}
        self.between = b"" if plain else b" "
        self.spelled = [b""] * (max(tokens.values()) + 1)
        byte_of = {c: b for b, c in enumerate(printable_bytes())}
        for token, i in tokens.items():
            if plain and token not in special:
                ends = bool(suffix) and token.endswith(suffix)
                body = token[:-len(suffix)] if ends else token
                self.spelled[i] = bytes(byte_of[c] for c in body) + b" " * ends
            else:
                self.spelled[i] = token.encode()

    def stream(self, ids: np.ndarray) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), self.BLOCK):
            block = self.between.join(map(self.spelled.__getitem__, ids[at:at + self.BLOCK].tolist()))
            yield state.decode(self.between + block if at else block)
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids))


@lru_cache(maxsize=2)
def _coders(text: str) -> tuple[Encoder, Decoder]:
    spec = json.loads(text)
    return Encoder(spec), Decoder(spec)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to ``docs``.

    Whole texts are encoded with the merge list of the tokenizer file at
    ``tokenizer_path`` and the ids are decoded again. A null or empty text
    has no ids and decodes to the empty string. Other columns pass through;
    columns already named ``token_ids`` or ``decoded`` are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = arrow.with_fields(docs, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                               T.StructField("decoded", T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(spec.value)
        for whole in batches:
            for batch in arrow.slices(whole):
                ids, bounds = encoder.encode(batch.column(text))
                decoded = pa.array([decoder.decode(ids[a:b]) for a, b in pairwise(bounds)], pa.string())
                yield arrow.append(batch, token_ids=pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(ids)), decoded=decoded)
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    return docs.mapInArrow(run, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Per document, the number of tokens and fingerprints of ids and text."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
