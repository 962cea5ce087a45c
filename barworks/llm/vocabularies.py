"""Fast encoders for public merge vocabularies.

The tokenizers library spends most of its time outside the merging. If a vocabulary numbers its tokens in the order of
their merges, as is usual, tiktoken gives the same ids several times faster. Everything else goes to the library: other
vocabularies, words that need its normalisation, and words with an added token such as ``<|endoftext|>``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

Encoder = Callable[[list[str]], list[list[int]]]

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How word vocabularies do, which drop white space.
WORD_SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words that normalisation only lower-cases, and their parts by ``WORD_SPLITS``.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")


def byte_letters() -> dict[int, str]:
    """The character that vocabularies use for each byte: printable ones as they are, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


def by_ranks(model: dict, added: set[str], pattern: str) -> Callable[[str], list[int]] | None:
    """An encoder that merges by the ids of a vocabulary, if they follow the order of its merges.

    An end-of-word mark is written as a space, which the words themselves never hold.
    """
    from tiktoken import Encoding

    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    suffix = model["end_of_word_suffix"] or ""
    ids = {token: i for token, i in model["vocab"].items() if token not in added}
    merged = [ids["".join(pair)] for pair in model["merges"]]
    first = min(merged, default=0)
    if merged != list(range(first, first + len(merged))) or first != (512 if suffix else 256) or len(ids) != first + len(merged):
        return None
    spelled = {}
    for token, i in ids.items():
        ends = bool(suffix) and token.endswith(suffix)
        letters = token.removesuffix(suffix) if ends else token
        spelled[bytes(map(byte_of.__getitem__, letters)) + b" " * ends] = i
    return Encoding("ranks", pat_str=pattern, mergeable_ranks=spelled, special_tokens={}).encode_ordinary


@cache  # a Python worker runs many tasks
def word_encoder(path: str) -> Encoder:
    """A function from words to their token ids by a vocabulary file.

    For byte-level vocabularies a word may hold white space, as in ``SpacedWords``. For others it has none.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    stated = json.loads(tokenizer.to_str())
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    has_added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.I).search
    splits = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    fast = plain = None
    if stated["normalizer"] is None and splits.items() <= (stated["pre_tokenizer"] or {}).items() and not stated["model"]["end_of_word_suffix"]:
        fast, plain = by_ranks(stated["model"], added, BYTE_LEVEL_SPLITS), lambda word: word
    elif json.dumps(WORD_SPLITS) in json.dumps(stated["pre_tokenizer"]) and "Lowercase" in json.dumps(stated["normalizer"]):
        fast = by_ranks(stated["model"], added, r"[^ ]+ ")
        plain = lambda word: " ".join(_PARTS.findall(word.lower())) + " " if _PLAIN.fullmatch(word) else None

    def encode(words: list[str]) -> list[list[int]]:
        ready = [None if fast is None or has_added(word) else plain(word) for word in words]
        rest = iter(tokenizer.encode_batch_fast([w for w, r in zip(words, ready) if r is None], add_special_tokens=False))
        return [next(rest).ids if r is None else fast(r) for r in ready]

    return encode
