"""Byte-pair encoding of distinct words by a depth-first walk of their trie.

Each node of the trie is a prefix, and its state is the last token of the prefix's
encoding. The token follows from the states above it: it is the suffix in the
vocabulary whose boundary with the last token before it survives all merges. A
prefix that many words share is thus encoded once, and a word's ids are read
backwards along its path.
"""

from __future__ import annotations

import functools
import json

from tidemark.llm import pieces

_NEVER = 1 << 60
#: Pairs of tokens whose boundary is remembered.
KEPT_PAIRS = 1 << 18


class PrefixEncoder:
    """Encodes words with the merges of a vocabulary whose last symbol carries a word-end mark."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], ending: str):
        self.vocabulary, self.ending = vocabulary, ending
        self.longest = max(len(x.removesuffix(ending)) for x in vocabulary)
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        parts: dict[int, tuple[int, int, int]] = {}
        for (a, b), rank in self.ranks.items():
            name = self._name(merges[rank])
            parts.setdefault(vocabulary[name], (a, b, rank))
        self.parts = parts
        self.fits = functools.lru_cache(KEPT_PAIRS)(self._fits)
        self.edge = functools.cache(self._edge)

    @staticmethod
    def _name(pair: tuple[str, str]) -> str:
        return "".join(pair)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side while ``token`` is built, and the merge that ends each."""
        until, found = _NEVER, []
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            *halves, until = self.parts[token]
            token = halves[side]

    def _fits(self, before: int, after: int) -> bool:
        """Whether the boundary between two tokens survives while both are built.

        Merges apply by rank, equal ones from the left. At each moment one token
        stands on either side; the boundary falls if their merge comes before the
        next merge of either.
        """
        left, right = self.edge(before, 1), self.edge(after, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ranks.get((a, b), _NEVER)
            if rank < a_ends and rank <= b_ends and rank != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _last(self, word: str, end: int, mark: str, states: list[int]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and its length."""
        for start in range(max(0, end - self.longest), end):
            token = self.vocabulary.get(word[start:end] + mark)
            if token is not None and (start == 0 or self.fits(states[start - 1], token)):
                return token, end - start
        raise ValueError("the vocabulary lacks a symbol of the text")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, given in the vocabulary's alphabet; sorted words are the trie in depth-first order."""
        found: list[list[int]] = [[]] * len(words)
        states: list[int] = []
        lengths: list[int] = []
        before = ""
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            shared = 0
            for a, b in zip(before, word[:-1], strict=False):
                if a != b or shared == len(states):
                    break
                shared += 1
            del states[shared:], lengths[shared:]
            for end in range(shared + 1, len(word)):
                token, length = self._last(word, end, "", states)
                states.append(token)
                lengths.append(length)
            token, length = self._last(word, len(word), self.ending, states)
            ids, left = [token], len(word) - length
            while left:
                ids.append(states[left - 1])
                left -= lengths[left - 1]
            found[place] = ids[::-1]
            before = word
        return found


@functools.cache
def word_level(path: str) -> tuple[pieces.Encoder, list[str]]:
    """An encoder for a vocabulary file with word ends, and the string of each id; kept per process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
    trie = PrefixEncoder(model["vocab"], merges, model["end_of_word_suffix"])
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    names = {i: x for x, i in (model["vocab"] | special).items()}
    return pieces.Encoder(lambda words: trie.encode(pieces.letters(words)), special, pieces.cut_words, pieces.fold, white=False), [names.get(i, "") for i in range(max(names) + 1)]
