"""Byte-pair encoding of lower-cased words, as a streaming transducer, and its decoding.

A merge list fixes how far text that is still to come can change tokens already found: its
lookahead. The transducer holds no more of a word than twice that, and emits a token once the
lookahead beyond it has been read, however long the word is. Decoding is a state machine too:
it turns token bytes into text as they come and keeps only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate, takewhile

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import per_worker
from orderlens.llm.memory import Remembered

#: Token ids travel as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
#: Texts that are encoded at a time, ids that are decoded at a time, and bytes of remembered words.
TEXTS_AT_ONCE, IDS_AT_ONCE, REMEMBERED_BYTES = 500, 1 << 16, 128 << 20
#: Controls that Python takes for white space but Unicode doesn't.
_NOT_SPACE = regex.compile(r"[\x1c-\x1f]")
_SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take those from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols to the left new text can reach when it changes tokens.

    Merges apply in the order of the list, each once, wherever its pair stands. New text
    changes the last ``left`` of an older token by a merge ``left + right`` over its edge; what
    comes before it changes only by a later merge whose right side begins with that ``left``.
    The longest such chain bounds the reach. Needs a list where each merge joins single symbols
    or results of earlier merges.
    """
    first: dict[str, str] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        start, beyond = right, 0
        while start:
            beyond = max(beyond, reach.get(start, 0))
            start = first.get(start)
        reach[left] = max(reach.get(left, 0), len(left) + beyond)
        if left + right in first:
            raise ValueError(f"two merges make {left + right!r}")
        first[left + right] = left
    return max(reach.values(), default=0)


class Transducer:
    """Encodes one word at a time; ``feed`` takes its bytes in parts and ``finish`` ends it."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        alphabet = byte_alphabet()
        self.inner = [vocabulary[c] for c in alphabet]
        self.last = [vocabulary[c + word_end] for c in alphabet]
        self.never = len(merges)
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        self.made = [vocabulary[a + b] for a, b in merges]
        self.width = {i: len(token.removesuffix(word_end)) for token, i in vocabulary.items()}
        self.lookahead = lookahead(merges)
        self.held = b""

    def merge(self, tokens: list[int]) -> list[int]:
        """``tokens`` after all merges: the earliest in the list first, from the left."""
        rank, never = self.rank, self.never
        ranks = [rank.get(pair, never) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            tokens[at:at + 2] = self.made[lowest],
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get((tokens[at - 1], tokens[at]), never)
            if at < len(ranks):
                ranks[at] = rank.get((tokens[at], tokens[at + 1]), never)
        return tokens

    def feed(self, part: bytes) -> list[int]:
        """Tokens that no further part can change."""
        emitted: list[int] = []
        for at in range(0, len(part), self.lookahead + 1):
            self.held += part[at:at + self.lookahead + 1]
            # The last byte waits, as the word may end with it.
            sure = len(self.held) - 1 - self.lookahead
            if sure > self.lookahead:
                tokens = self.merge([self.inner[b] for b in self.held[:-1]])
                ends = list(takewhile(lambda end: end <= sure, accumulate(self.width[t] for t in tokens)))
                emitted += tokens[:len(ends)]
                self.held = self.held[ends[-1] if ends else 0:]
        return emitted

    def finish(self) -> list[int]:
        """The word's remaining tokens; the next part begins another word."""
        word, self.held = self.held, b""
        return self.merge([*[self.inner[b] for b in word[:-1]], self.last[word[-1]]]) if word else []


class WordEncoder:
    """Encodes whole texts by a tokenizer file.

    Supports the ``tokenizers`` library's files whose normalizer composes characters (NFC), joins
    white space and lower-cases, and whose byte-level merges mark the end of words. Strings of
    special tokens in a text become those tokens.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
            raise ValueError("not a tokenizer of lower-cased words with marked ends")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        strings = sorted(self.special, key=len, reverse=True)
        self.special_strings = regex.compile(f"({'|'.join(map(regex.escape, strings))})") if strings else None
        self.words = Remembered(self.encode_words, REMEMBERED_BYTES)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each string without white space."""
        parts: dict[str, bytes] = {}
        for word in words:
            # Without its last letter's context, a capital sigma always becomes the inner one.
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            found = self.pattern.findall(plain)
            for part in found:
                if part not in parts:
                    ids = self.transducer.feed(part.encode()) + self.transducer.finish()
                    parts[part] = np.array(ids, ID_TYPE).tobytes()
            yield b"".join([parts[part] for part in found])

    def split(self, text: str) -> list[str]:
        """The parts of ``text`` between white space."""
        return _SPACES.split(text) if _NOT_SPACE.search(text) else text.split()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text; a null text has none."""
        pieces = []
        for text in texts:
            text = text or ""
            special = self.special_strings and self.special_strings.search(text)
            pieces.append([self.split(part) for part in (self.special_strings.split(text) if special else [text])])
        known = self.words.having({word for parts in pieces for part in parts[::2] for word in part})
        for parts in pieces:
            # Every other part is a special token.
            yield b"".join([ID_TYPE.type(self.special[part[0]]).tobytes() if i % 2
                            else b"".join(map(known.__getitem__, part)) for i, part in enumerate(parts)])


class ByteToText:
    """Turns tokens into text as they come, keeping the bytes of an unfinished character."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        return self.state.decode(b"".join(map(self.tokens.__getitem__, ids.tolist())))

    def finish(self) -> str:
        return self.state.decode(b"", final=True)

    def text(self, ids: bytes) -> str:
        """The text of a whole sequence, without the blank behind its last word."""
        numbers = np.frombuffer(ids, ID_TYPE)
        parts = [self.feed(numbers[at:at + IDS_AT_ONCE]) for at in range(0, len(numbers), IDS_AT_ONCE)]
        return "".join([*parts, self.finish()]).removesuffix(" ")


def token_bytes(tokenizer_json: str, spelled: bool = False) -> list[bytes]:
    """What each token adds to a decoded text, by id.

    Tokens that end a word add a blank. ``spelled`` gives instead each token as the vocabulary
    writes it with a blank behind, which is how a tokenizer file without a decoder is decoded.
    """
    spec = json.loads(tokenizer_json)
    end = spec["model"]["end_of_word_suffix"]
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = [b""] * (max([*spec["model"]["vocab"].values(), *special.values()]) + 1)
    byte = {c: b for b, c in enumerate(byte_alphabet())}
    for token, i in [*spec["model"]["vocab"].items(), *special.items()]:
        if spelled or i in special.values():
            tokens[i] = token.encode() + b" "
        else:
            tokens[i] = bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)
    return tokens


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", spelled: bool | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text column: the ids as little-endian 32-bit integers.

    Null, empty and blank texts give no ids. Other columns and repeated rows pass through; columns
    named like a new one are replaced. ``spelled`` adds ``decoded``, the text that the ids stand for,
    written as ``token_bytes`` says. The tokenizer file (some megabytes, whatever the corpus) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    added = ["token_ids"] + ["decoded"] * (spelled is not None)
    kept = [c for c in docs.columns if c not in (text, *added)]
    schema = docs.select(*kept, *[F.lit(b"").alias("token_ids"), F.lit("").alias("decoded")][:len(added)]).schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = per_worker("word encoder", shared.value, WordEncoder)
        decoder = None if spelled is None else ByteToText(token_bytes(shared.value, spelled))
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                encoded = part[kept].assign(token_ids=list(encoder.encode(part[text])))
                if decoder:
                    encoded["decoded"] = list(map(decoder.text, encoded.token_ids))
                yield encoded

    return docs.select(*kept, text).mapInPandas(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_json: str, spelled: bool = False) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that ``token_ids`` stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(tokenizer_json, spelled))

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        machine = ByteToText(shared.value)
        return pd.Series([None if x is None else machine.text(x) for x in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("token_ids"))
