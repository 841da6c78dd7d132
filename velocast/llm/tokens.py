"""Token ids of whole texts.

Latin texts take a short way: merge ranks for byte-level vocabularies, a cache
of pieces for vocabularies of lower-cased words. All others are cut into
space-led words. Both tokenizer families never put a token across the point
between a non-space character and a plain space that follows it, so the ids of a
text are the ids of these words, one after the other. Words repeat, so most
come from a cache.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import regex

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
# Characters on whose classes all Unicode tables and pattern engines agree.
_LATIN = re.compile("[\x00-\x1b\x20-ɏ]*")
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def tokenizer(definition: str):
    """The tokenizer of a definition, built once in each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.no_padding()
    made.no_truncation()
    return made


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def rank_encoding(definition: str):
    """The same byte-level vocabulary as merge ranks; None if the ids are not in merge order."""
    import tiktoken

    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    to_byte = byte_characters()
    vocab = model["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
    merged = [vocab["".join(m)] for m in merges]
    if model.get("normalizer") or merged != sorted(merged):
        return None
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(definition: str) -> Callable[[str], list[int]]:
    """Token ids of a short text, exactly as the tokenizers library gives them.

    Latin text of a byte-level vocabulary goes through the merge ranks, which
    give the same ids in a fraction of the time; everything else goes through
    the tokenizers library, whose Unicode tables decide.
    """
    whole = tokenizer(definition)
    slow = lambda text: whole.encode(text, add_special_tokens=False).ids
    if '"use_regex":true' not in definition.replace(" ", "") or (ranks := rank_encoding(definition)) is None:
        return slow

    def fast(text: str) -> list[int]:
        if not _LATIN.fullmatch(text):
            return slow(text)
        return ranks.encode(text, allowed_special="all") if "<|" in text else ranks.encode_ordinary(text)

    return fast


def words(text: str) -> list[str]:
    """Cut before each plain space that follows a non-space; that space is left out.

    Every part but the first stands for itself with a space before it.
    """
    return _CUT.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")


class WordCache(dict):
    """What ``make`` gives for each space-led word, in bounded memory.

    When ``size`` words are held they become the older generation, which goes
    when the next one is full; words that are met again move to the newer one.
    """

    def __init__(self, make: Callable[[str], object], size: int = 250_000, longest: int = 48):
        super().__init__()
        self.make, self.size, self.longest, self.older = make, size, longest, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.make(" " + word)
            if len(word) > self.longest:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value

    def all(self, text: str) -> list:
        """The values for all parts of ``text``, in order."""
        first, *rest = words(text)
        return [self.make(first), *map(self.__getitem__, rest)]


@lru_cache(maxsize=4)
def id_cache(definition: str) -> WordCache:
    """Ids of words as little-endian unsigned 32-bit numbers, kept for a worker's later tasks."""
    encode = encoder(definition)
    return WordCache(lambda text: pack(f"<{len(ids := encode(text))}I", *ids))


class PieceCache(dict):
    """What ``make`` gives for each short piece of text; emptied when ``size`` pieces are held."""

    def __init__(self, make: Callable[[str], bytes], size: int = 500_000, longest: int = 48):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest

    def __missing__(self, piece: str) -> bytes:
        value = self.make(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[piece] = value
        return value


def lower_word_pattern(definition: str) -> str | None:
    """The pattern that finds the pieces of a lower-cased text; None for tokenizers that work in another way."""
    made = json.loads(definition)
    steps = [s["type"] for s in (made["normalizer"] or {}).get("normalizers", [])]
    cuts = made["pre_tokenizer"].get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    return cuts[0]["pattern"]["Regex"] if cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] else None


@lru_cache(maxsize=4)
def latin_encoder(definition: str) -> Callable[[str], bytes] | None:
    """Encodes whole Latin texts without special tokens; None where only the tokenizers library can."""
    if pattern := lower_word_pattern(definition):
        find, model = regex.compile(pattern).findall, tokenizer(definition).model
        shown = {b: c for c, b in byte_characters().items()}

        def piece_ids(piece: str) -> bytes:
            ids = [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(shown))]
            return pack(f"<{len(ids)}I", *ids)

        known = PieceCache(piece_ids)
        return lambda text: b"".join(map(known.__getitem__, find(text.lower())))
    if '"use_regex":true' in definition.replace(" ", "") and (ranks := rank_encoding(definition)):
        return lambda text: ranks.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
    return None


def encode_bytes(definition: str, text: str | None) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit numbers; none for a null text."""
    if not text:
        return b""
    if "<|" not in text and _LATIN.fullmatch(text) and (encode := latin_encoder(definition)):
        return encode(text)
    return b"".join(id_cache(definition).all(text))
