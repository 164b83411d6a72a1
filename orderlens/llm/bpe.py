"""Byte-level byte-pair encoding and decoding of whole texts.

All words that a batch of texts brings in new are encoded together, as one long linked list
of tokens with a gap after each pre-token. A queue holds the positions that can merge
with their next token, in one bucket per merge rank. A two-level bitmap marks the buckets
in use, so finding the lowest rank takes two find-first-set steps. A bucket's positions
merge at once; those whose pair has changed since they were queued are skipped. The cost
follows the number of merges, however long a single pre-token is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import per_worker

#: Splits a text into the pre-tokens that merges never cross.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Distinct words that a Python worker remembers between batches.
REMEMBERED_WORDS = 200_000
#: Texts, and new words among them, that are encoded at a time.
TEXTS_AT_ONCE = 2_000
WORDS_AT_ONCE = 150_000
_WORD_BITS = 8
#: A blank after a non-blank always starts a new pre-token.
_WORD_START, _BLANK_RUN = re.compile(r"(?<=\S) "), re.compile(r"\s ")
#: Ids travel between the steps as little-endian 32-bit integers.
ID_BYTES = np.dtype("<i4")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions by merge rank; ``pop`` empties the bucket of the lowest rank in use."""

    def __init__(self, ranks: int):
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(ranks)]
        self.words = [0] * ((ranks >> _WORD_BITS) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        edges = [0, *starts.tolist(), len(ranks)]
        for i, rank in enumerate([int(ranks[0]), *ranks[starts].tolist()]):
            bucket = self.buckets[rank]
            if not bucket:
                word = rank >> _WORD_BITS
                self.words[word] |= 1 << (rank & (1 << _WORD_BITS) - 1)
                self.top |= 1 << word
            bucket.append(positions[edges[i]:edges[i + 1]])

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        self.words[word] = bits ^ low
        if bits == low:
            self.top ^= 1 << word
        rank = (word << _WORD_BITS) + low.bit_length() - 1
        bucket, self.buckets[rank] = self.buckets[rank], []
        positions = np.concatenate(bucket)
        positions.sort()
        return rank, positions


class BytePairEncoder:
    """Encodes texts by a table of token ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        #: Stands for no token and no merge.
        self.none = none = max(ranks.values()) + 1
        self.queue = RankQueue(none)
        self.byte_ids = np.array([ranks.get(bytes([b]), none) for b in range(256)])
        pairs = sorted((ranks[token[:i]] * (none + 1) + ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pair_keys, self.pair_ranks = np.array([*pairs, (1 << 62, none)]).T.copy()
        # After some merges a pair of still lower rank can appear, which must go first.
        # Their positions merge one at a time in each pre-token.
        self.hasty = np.zeros(none + 1, bool)
        for part in np.divmod(self.pair_keys[:-1], none + 1):
            self.hasty[part[part > self.pair_ranks[:-1]]] = True

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self.none + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.none)

    def merge(self, pretokens: list[bytes]) -> list[bytes]:
        """Ids of each pre-token: always merge the leftmost pair of the lowest rank."""
        if not pretokens:
            return []
        none, queue = self.none, self.queue
        tokens = np.append(self.byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)], none)
        size = len(tokens) - 1
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        stops = np.cumsum(lengths)
        # The last place stands for whatever lies outside a pre-token.
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        after[stops - 1] = after[size] = before[stops - lengths] = size
        alive = np.ones(size, bool)
        pair = self.merge_rank(tokens, tokens[after])
        places = np.flatnonzero(pair < none).astype(np.int32)
        queue.push(pair[places], places)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if len(at) > 1:
                at = at[np.append(True, at[1:] != at[:-1])]
            if self.hasty[rank] and len(at) > 1:
                _, first = np.unique(np.searchsorted(stops, at, "right"), return_index=True)
                later = np.delete(at, first)
                if len(later):
                    queue.push(np.full(len(later), rank), later)
                at = at[first]
            elif len(at) > 1:
                # Of pairs that overlap, as in a row of equal letters, take every other.
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():
                    row = np.arange(len(at))
                    at = at[(row - np.maximum.accumulate(np.where(chained, 0, row))) % 2 == 0]
            gone = after[at]
            alive[gone] = False
            pair[gone] = none
            tokens[at] = rank
            after[at] = beyond = after[gone]
            before[beyond] = at
            changed = np.concatenate([at, before[at]])
            pair[changed] = ranks = self.merge_rank(tokens[changed], tokens[after[changed]])
            open_pairs = ranks < none
            queue.push(ranks[open_pairs], changed[open_pairs])
        ids = tokens[:-1][alive].astype(ID_BYTES).tobytes()
        edges = [0, *(ID_BYTES.itemsize * np.cumsum(alive)[stops - 1]).tolist()]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a pre-token that is itself a token is not merged."""
        parts = list(map(self.pattern.findall, words))
        ids = {}
        for part in set(chain.from_iterable(parts)):
            rank = self.ranks.get(part.encode())
            ids[part] = None if rank is None else rank.to_bytes(ID_BYTES.itemsize, "little")
        unknown = [part for part, known in ids.items() if known is None]
        ids.update(zip(unknown, self.merge([part.encode() for part in unknown]), strict=True))
        return [b"".join(map(ids.__getitem__, word)) for word in parts]


def split_words(text: str) -> list[str]:
    """The text cut at each blank that surely starts a pre-token, without those blanks."""
    return _WORD_START.split(text) if _BLANK_RUN.search(text) else text.split(" ")


class WordMemory:
    """Encodes texts word by word and remembers words between batches."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        #: By word without the blank before it; a text's first word, which has none, in a tuple.
        self.known: dict = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each whole text; a null text has none."""
        texts = [text or "" for text in texts]
        words = set()
        for text in texts:
            first, *others = split_words(text)
            words.update(others)
            words.add((first,))
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        new = list(new)
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            spelled = [word[0] if isinstance(word, tuple) else " " + word for word in part]
            self.known.update(zip(part, self.encode_words(spelled), strict=True))
        for text in texts:
            first, *others = split_words(text)
            yield np.frombuffer(self.known[first,] + b"".join(map(self.known.__getitem__, others)), ID_BYTES)


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 with_decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text column.

    Null and empty texts give an empty array; text that looks like a special
    token is ordinary text. Other columns and repeated rows pass through. The rank table
    (about a megabyte, whatever the corpus) is broadcast. ``with_decoded`` adds the binary column
    ``decoded``, made from the ids by the same worker, to prove that nothing was lost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in docs.columns if c not in (text, "token_ids", *["decoded"] * with_decoded)]
    made = [F.array(F.lit(0)).alias("token_ids"), *[F.lit(b"").alias("decoded")] * with_decoded]
    schema = docs.select(*kept, *made).schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = per_worker("bpe", shared.value, lambda r: WordMemory(BytePairEncoder(r).encode_words))
        tokens = token_bytes(shared.value) if with_decoded else []
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                encoded = part[kept].assign(token_ids=list(memory.encode(part[text])))
                if with_decoded:
                    encoded["decoded"] = [decode(ids, tokens) for ids in encoded.token_ids]
                yield encoded

    return docs.select(*kept, text).mapInPandas(encode, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes that ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([decode(x, shared.value) for x in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("token_ids"))
