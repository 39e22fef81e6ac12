"""Token ids and token counts of whole texts from a public tokenizer file.

Supported files are ``.json`` (the ``tokenizers`` library) and ``.model`` (``sentencepiece``).
Workers never open the file: its bytes travel in a broadcast, so only the driver needs the path.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Word-splitting rule of byte-level BPE vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A blank after white space does not start a new word; these are the frequent cases.
_RUNS = ("  ", "\n ", "\t ", "\r ")
_WORD_BREAK = re.compile(r"(?<!\s) ")


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's kind and bytes (a few MB, set by its vocabulary) for every worker."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((os.path.splitext(path)[1], f.read()))


class _WordTable(dict):
    """Values by word: a fixed table of frequent words, then whatever this worker has met.

    Holds ``limit`` words of up to ``letters`` letters at most.  The first words met are mostly the
    frequent ones, so a full table stays as it is and other words are encoded each time.  In
    scripts without blanks a "word" can be a whole text; those are never kept.
    """

    def __init__(self, value, frequent: dict | None = None, limit: int = 300_000, letters: int = 50):
        super().__init__(frequent or {})
        self._value, self._limit, self._letters = value, limit, letters

    def __missing__(self, word: str):
        value = self._value(word)
        if len(self) < self._limit and len(word) <= self._letters:
            self[word] = value
        return value


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter; this undoes it."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes whole texts exactly as the file's own library does, without special tokens added.

    Most BPE vocabularies never join a visible character with a blank after it, so a text can be
    cut at such blanks and each word encoded once per worker.  Any other kind of tokenizer
    encodes whole texts.

    With ``special_as_text`` the strings of special tokens inside a text are ordinary text.  In
    a ``.model`` file they always are.
    """

    def __init__(self, kind: str, data: bytes, special_as_text: bool = False):
        self._words, self._adds_blank = None, False
        if kind == ".model":
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=data)
            self._library = lambda text: model.encode(text, num_threads=1)
            self._vocabulary, self._special, self._merge = [], [], None
            pieces = map(model.id_to_piece, range(len(model)))
            if (model.encode("a  b ", out_type=str) == ["▁a", "▁", "▁b", "▁"]
                    and not any("▁" in piece.lstrip("▁") for piece in pieces)):
                self._adds_blank = True
                self._words = _WordTable(lambda word: array("I", self._library("a " + word)[1:]).tobytes())
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_buffer(data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self._library = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        rules = json.loads(data)
        if self._cuts_at_blanks(rules):
            self._special = [t["content"] for t in rules["added_tokens"]]
            self._vocabulary = list(rules["model"]["vocab"])
            self._merge = self._merger(rules)
            self._words = _WordTable(lambda word: array("I", self._encode_word(" " + word)).tobytes())

    @staticmethod
    def _cuts_at_blanks(rules: dict) -> bool:
        split = rules.get("pre_tokenizer") or {}
        added = rules.get("added_tokens") or []
        return (rules["model"].get("type") == "BPE" and not rules.get("normalizer")
                and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space")
                and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))

    def _merger(self, rules: dict):
        """A faster BPE over the same vocabulary, usable where ids follow the order of merges."""
        vocab = rules["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        ids = [vocab[a + b] for a, b in pairs]
        if any(a >= b for a, b in zip(ids, ids[1:])):
            return None
        import tiktoken
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in self._special}
        if {*ranks.values()} != {*range(len(ranks))}:
            return None
        return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    def _encode_word(self, word: str) -> list[int]:
        # Beyond Latin-1 the libraries' Unicode tables may differ, and special tokens need the library.
        if self._merge is None or max(word, default="") > "\xff" or any(s in word for s in self._special):
            return self._library(word)
        return self._merge(word)

    def _split(self, text: str) -> list[str]:
        """Words after the first; each stands for itself with the blank before it."""
        if text.isascii() and not any(run in text for run in _RUNS):
            return text.split(" ")
        return _WORD_BREAK.split(text)

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the text; none for a null or empty one."""
        if not text:
            return b""
        if self._words is None:
            return array("I", self._library(text)).tobytes()
        first, *rest = self._split(" " + text if self._adds_blank else text)
        return array("I", self._encode_word(first)).tobytes() + b"".join(map(self._words.__getitem__, rest))

    def counter(self, frequent: dict[str, int]):
        """A function giving a text's number of tokens, with ``frequent`` words known from the start."""
        if self._words is None or self._adds_blank:
            return lambda text: len(self._library(text)) if text else 0
        lengths = _WordTable(lambda word: len(self._encode_word(" " + word)), frequent)

        def count(text: str | None) -> int:
            if not text:
                return 0
            first, *rest = self._split(text)
            return len(self._encode_word(first)) + sum(map(lengths.__getitem__, rest))
        return count

    def frequent_words(self) -> dict[str, int]:
        """Token counts of the words that the vocabulary itself holds.

        A BPE vocabulary lists the most frequent words of its language, so this table is the
        natural first tier, and its size is bounded by the vocabulary.
        """
        if self._words is None or self._adds_blank:
            return {}
        letters = _byte_of_letter()
        words = {}
        for token in self._vocabulary:
            raw = bytes(letters.get(c, 0) for c in token)
            if raw[:1] == b" " and b" " not in raw[1:]:
                try:
                    word = raw[1:].decode()
                except UnicodeDecodeError:
                    continue
                words[word] = len(self._encode_word(" " + word))
        return words


@functools.lru_cache(maxsize=2)
def encoder(kind: str, data: bytes, special_as_text: bool = False) -> Encoder:
    """One encoder, with its cache, per worker process."""
    return Encoder(kind, data, special_as_text)


def token_bytes(kind: str, data: bytes) -> list[bytes]:
    """The text that each id of the vocabulary stands for, as bytes; blanks are blanks."""
    if kind == ".model":
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(map(model.id_to_piece, range(len(model))))]
    rules, letters = json.loads(data), _byte_of_letter()
    special = {t["content"] for t in rules.get("added_tokens") or []}
    texts = {i: token.encode() if token in special else bytes(letters[c] for c in token)
             for token, i in rules["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"].encode() for t in rules.get("added_tokens") or []}
    return [texts.get(i, b"") for i in range(max(texts) + 1)]
