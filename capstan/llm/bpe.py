"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

Encoding speculates and verifies. Each new word is first cut greedily into the
longest vocabulary entries. The cut is the exact encoding if no merge rule
could ever have joined symbols across any of its cuts, which is tested for all
adjacent token pairs of a block at once; only words with a failing pair are
merged step by step. Text is normalised and cut into words by the rules of the
``tokenizers`` file (canonical composition, lower case, white space dropped).
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capstan.llm.words import text_blocks

WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
CACHE_CHARACTERS = 2_500_000  # of each of two generations
SHORT = 40  # symbols

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters whose classes may differ between Unicode versions: the tokenizer itself handles their texts.
_UNSETTLED = re.compile("[^\x00-\x1b\x20-ԯ‐-⁞　-ヿ一-龥가-힣]")


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one ``tokenizers`` file of this kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["end_of_word_suffix"] != WORD_END or spec["decoder"] is not None:
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        self.rules = Tokenizer.from_file(path)
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.vocab.values(), *self.special.values()])
        self.tokens = np.full(size, "", dtype=object)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = np.array([[self.vocab[a], self.vocab[b], self.vocab[a + b]] for a, b in model["merges"]])
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1)
        self.left[merges[:, 2]], self.right[merges[:, 2]] = merges[:, 0], merges[:, 1]
        self.rank[merges[:, 2]] = np.arange(len(merges))
        if len(np.unique(merges[:, 2])) < len(merges) or (
                np.maximum(self.rank[merges[:, 0]], self.rank[merges[:, 1]]) >= np.arange(len(merges))).any():
            raise ValueError("every merge must make a new token from earlier ones")
        codes = merges[:, 0] * size + merges[:, 1]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.pair_rank = dict(zip(zip(merges[:, 0].tolist(), merges[:, 1].tolist()), range(len(merges))))
        self.merged = merges[:, 2].tolist()
        self.inner, self.final = self._entries(merges)
        self.reach: dict[str, int] = {}  # length of the longest inner entry by its first three characters
        for entry in self.inner:
            self.reach[entry[:3]] = max(self.reach.get(entry[:3], 2), len(entry))
        self.alphabet = dict(enumerate(_byte_alphabet()))
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Pieces met lately, and those before them that may be met again.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.cached = 0

    def _entries(self, merges: np.ndarray) -> tuple[dict[str, int], dict[str, int]]:
        """Tokens that merging can reach, split into those inside and those at the end of a word."""
        sound = self.separate(merges[:, 0], merges[:, 1], joined=True).tolist()
        reached = [True] * len(self.tokens)
        for (a, b, c), ok in zip(merges.tolist(), sound):
            reached[c] = ok and reached[a] and reached[b]
        inner, final = {}, {}
        for token, i in self.vocab.items():
            if reached[i] and token.endswith(WORD_END) and token != WORD_END:
                final[token[:-len(WORD_END)]] = i
            elif reached[i]:
                inner[token] = i
        return inner, final

    def separate(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether merging leaves each adjacent pair (a, b) apart.

        Walks back in time from the finished tokens, undoing the later of the
        two symbols at the cut. A rule joining the symbols that met at some
        time applies if its turn came before either was merged elsewhere;
        among equal pairs the left one goes first. ``joined``: the pair itself
        may merge, only earlier clashes count.
        """
        ok = np.ones(len(a), bool)
        live = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            if not joined:
                code = x * len(self.tokens) + y
                at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
                turn = np.where(self.codes[at] == code, self.order[at], NEVER)
                clash = (turn < x_until) & (turn <= y_until) & (turn != NEVER)
                ok[live[clash]] = False
            else:
                clash, joined = np.zeros(len(live), bool), False
            go = ~clash & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            live, x, y, x_until, y_until = live[go], x[go], y[go], x_until[go], y_until[go]
            undo_y = self.rank[y] >= self.rank[x]
            x_until = np.where(undo_y, x_until, self.rank[x])
            y_until = np.where(undo_y, self.rank[y], y_until)
            x, y = np.where(undo_y, x, self.right[x]), np.where(undo_y, self.left[y], y)
        return ok

    def propose(self, word: str) -> list[int]:
        """Greedy cut of a word into the longest entries."""
        ids, start, size = [], 0, len(word)
        while (token := self.final.get(word[start:])) is None:
            end = min(start + self.reach.get(word[start:start + 3], 2), size - 1)
            while (token := self.inner.get(word[start:end])) is None:
                end -= 1
            ids.append(token)
            start = end
        ids.append(token)
        return ids

    def merge(self, word: str) -> list[int]:
        """Exact encoding of one word: always the earliest rule, leftmost first."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + WORD_END]]
        if len(ids) <= SHORT:
            return self._merge_short(ids)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = self.pair_rank
        due = [(r, i) for i in range(len(ids) - 1) if (r := rank.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(due)
        while due:
            r, i = heapq.heappop(due)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or rank.get((ids[i], ids[j])) != r:
                continue
            ids[i], ids[j] = self.merged[r], -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (s := rank.get((ids[i], ids[k]))) is not None:
                    heapq.heappush(due, (s, i))
            if (h := before[i]) >= 0 and (s := rank.get((ids[h], ids[i]))) is not None:
                heapq.heappush(due, (s, h))
        return [i for i in ids if i >= 0]

    def _merge_short(self, ids: list[int]) -> list[int]:
        """The same by looking through all pairs each time, which is faster for few symbols."""
        rank, none = self.pair_rank.get, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (r := min(ranks)) < none:
            i = ranks.index(r)
            ids[i:i + 2] = [self.merged[r]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, given in the vocabulary's byte alphabet."""
        cuts = list(map(self.propose, words))
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        flat = np.fromiter(chain.from_iterable(cuts), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(cuts)), sizes)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[same] * len(self.tokens) + flat[same + 1], return_inverse=True)
        ok = self.separate(pairs // len(self.tokens), pairs % len(self.tokens))
        for i in np.unique(owner[same[~ok[which]]]).tolist():
            cuts[i] = self.merge(words[i])
        return cuts

    def _pieces(self, text: str) -> list[str]:
        """Normalised text between white space; a special token keeps a leading space as its mark."""
        if self.cut_special and "<" in text and len(parts := self.cut_special.split(text)) > 1:
            return [p for i, part in enumerate(parts) for p in ([" " + part] if i % 2 else self._pieces(part))]
        if _UNSETTLED.search(text):
            return self.rules.normalizer.normalize_str(text).split(" ")
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()

    def _words(self, piece: str) -> list[str]:
        if piece.isascii() and piece.isalpha():
            return [piece]
        if _UNSETTLED.search(piece):
            return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(piece)]
        words = _WORD.findall(piece)
        if piece.isascii() and piece.isprintable():
            return words
        return [w.encode().decode("latin-1").translate(self.alphabet) for w in words]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met lately: their distinct words together."""
        found = [[] if p[:1] == " " else self._words(p) for p in pieces]
        words = list({w for ws in found for w in ws})
        cuts = self.encode_words(words)
        packed = np.fromiter(chain.from_iterable(cuts), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(cut) for cut in cuts)]
        ids = {word: packed[a:b] for word, a, b in zip(words, ends, ends[1:])}
        for piece, ws in zip(pieces, found):
            special = self.special[piece[1:]].to_bytes(4, "little") if piece[:1] == " " else b""
            self.cache[piece] = special + b"".join([ids[w] for w in ws])
            self.cached += len(piece) + 20

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers; null is empty."""
        if self.cached > CACHE_CHARACTERS:
            self.older, self.cache, self.cached = self.cache, {}, 0
        pieces = [self._pieces(text or "") for text in texts]
        new = set().union(*pieces).difference(self.cache)
        for piece in new.intersection(self.older):
            self.cache[piece] = self.older.pop(piece)
            self.cached += len(piece) + 20
        if new := list(new.difference(self.cache)):
            self._learn(new)
        return [b"".join(map(self.cache.__getitem__, ps)) for ps in pieces]

    def decode(self, ids: bytes) -> str:
        """Tokens joined by single spaces, as the file has no decoder of its own."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@functools.lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a file, loaded once for each Python worker."""
    return WordBpe(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column as binary: 4 bytes each, little-endian. Null is encoded as empty text."""
    path = path or default_path()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        return pa.array([ids for block in text_blocks(texts) for ids in bpe.encode(block)], pa.binary())

    return encode.asNondeterministic()(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """Text of packed token ids; null stays null."""
    path = path or default_path()

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        parts = [pa.array([bpe.decode(p.as_buffer()) if p.is_valid else None for p in packed.slice(i, 500)], pa.string())
                 for i in range(0, len(packed), 500)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode.asNondeterministic()(ids)


def round_trip(text: Column, path: str | None = None) -> Column:
    """``encoded`` and ``decoded`` at once, as a struct of ``ids`` and ``text``: one worker holds the vocabulary."""
    path = path or default_path()

    @F.arrow_udf("struct<ids binary, text string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        parts = []
        for block in text_blocks(texts):
            ids = bpe.encode(block)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["ids", "text"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.binary()), ("text", pa.string())]))

    return both.asNondeterministic()(text)


def encode_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    packed ids) and ``decoded_sha256`` (of the decoded text). Null and empty
    texts have no tokens. Repeated rows repeat; other columns are ignored.
    """
    done = docs.select("doc_id", round_trip(F.col("text"), path).alias("done"))
    return done.select(
        "doc_id",
        F.expr("cast(octet_length(done.ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("done.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("done.text").cast("binary"), 256).alias("decoded_sha256"))
