"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = r"\t\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Blanks that are split with regard to more than one word: side by side, other than two line feeds, or last.
CROWDED = rf"[{BLANK}][\n{BLANK}]|\n[{BLANK}]|\n\n\n|[\n{BLANK}]\z"


@cache
def vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a tokenizer file, without special tokens."""
    held = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {t["id"] for t in held["added_tokens"]}
    # The file writes each byte as one printable character: itself if it is printable, else the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(byte_of[c] for c in t): i for t, i in held["model"]["vocab"].items() if i not in special}


@cache
def special_tokens(path: str) -> dict[str, int]:
    """Strings and ids of the special tokens of a tokenizer file."""
    return {t["content"]: t["id"] for t in json.loads(Path(path).read_text(encoding="utf-8"))["added_tokens"]}


class WordTokenizer:
    """Token ids of many texts at once, where each different word is encoded once.

    A word's ids depend only on whether a space or a line feed stands before it, unless
    blanks are crowded or special tokens are spelt out; such texts are encoded as they are.  All
    others are cut into words and put together again from the ids of the different words.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.special = special or {}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.line_feed = ranks[b"\n"]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of a text with the special tokens it spells out."""
        return np.array(self.encoding.encode(text, allowed_special="all", disallowed_special=()), "<u4")

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of whole texts; null has none."""
        texts = pc.binary_join_element_wise("\n", pc.fill_null(texts, ""), "")
        crowded = pc.match_substring_regex(texts, CROWDED).to_numpy(zero_copy_only=False)
        for token in self.special:
            crowded = crowded | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        even = texts.filter(pa.array(~crowded))
        words = pc.split_pattern(pc.replace_substring(even, "\n", " \n"), " ")
        coded = words.flatten().dictionary_encode()
        pool, starts, sizes = self._encode_words(coded.dictionary)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat((starts[codes] - ends[:-1]).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        joined = pool[at]
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        # The line feed put before each text is taken off again.
        whole = iter([joined[a + 1:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        rest = iter(texts.filter(pa.array(crowded)).to_pylist())
        return [self.encode_whole(next(rest)[1:]) if c else next(whole) for c in crowded]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words one after another; where each begins, and how many it has.

        Words of a kind are encoded in one call; line feeds divide them.
        """
        first = pc.utf8_slice_codeunits(words, 0, 1)
        feeds = pc.equal(first, "\n").to_numpy(zero_copy_only=False)
        bare = pc.is_in(words, pa.array(["", "\n"])).to_numpy(zero_copy_only=False)
        starts, sizes = np.zeros(len(words), np.int64), (feeds & bare).astype(np.int64)
        pool = [np.array([self.line_feed], "<u4")]
        for chosen, before in ((feeds & ~bare, ""), (~feeds & ~bare, "\n ")):
            held = words.filter(pa.array(chosen))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held), before)
            ids = self.encode(before + joined[0].as_py() if len(held) else "")
            cuts = np.append(np.flatnonzero(ids == self.line_feed), len(ids))
            skip = int(before != "")
            starts[chosen] = cuts[:-1] + skip + sum(map(len, pool))
            sizes[chosen] = np.diff(cuts) - skip
            pool.append(ids)
        return np.concatenate(pool), starts, sizes
