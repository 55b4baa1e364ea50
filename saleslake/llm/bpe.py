"""Byte-pair encoding by speculation: propose tokens greedily, verify, merge only what fails.

Merging a word pair by pair is slow; taking the longest vocabulary entry at
each position is fast and mostly gives the same tokens. Whether it does can be
read off adjacent tokens alone: a sequence is what merging would give if and
only if no merge across any of its seams would have come first. All seams of
all new words of a batch are tested together in numpy, and only words with a
failing seam are merged exactly.

A tokenizer definition in the tokenizers library's JSON format is used as it
is; that library normalises and splits new words and does the exact merging.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.units import WORD, unit_blocks
from saleslake.plans.tables import load
from saleslake.session import ship_package

END = "\0"  # stands for the end-of-word suffix, so that it is one symbol
NEVER = np.iinfo(np.int64).max


class SpeculativeBPE:
    """Encodes and decodes like the tokenizers library does with the same definition."""

    def __init__(self, definition: str, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        ids = {self._marked(t): i for t, i in model["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ids = ids
        self.merges = {(ids[self._marked(a)], ids[self._marked(b)]): (rank, ids[self._marked(a + b)]) for rank, (a, b) in enumerate(pairs)}
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.most = most
        self.known: dict[str, bytes] = {}
        self._learn_tokens()

    def _marked(self, token: str) -> str:
        return token[: -len(self.suffix)] + END if self.suffix and token.endswith(self.suffix) and token != self.suffix else token

    def _learn_tokens(self) -> None:
        """How merging builds each token: its last merge's rank and two parts; -1 for single symbols.

        Only tokens that merging gives for their own text are proposed.
        """
        size = max([*self.ids.values(), *self.specials.values()]) + 1
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.length = np.zeros(size, np.int64)
        self.proposed = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for (a, b), (rank, made) in self.merges.items():
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        for token, i in self.ids.items():
            whole, last = self._merged(token)
            if whole == [i]:
                self.proposed.add_word(token, i)
                self.length[i] = len(token)
                if last:
                    self.rank[i], self.left[i], self.right[i] = self.merges[last][0], *last
        self.proposed.make_automaton()
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]

    def _symbols(self, word: str) -> list[int] | None:
        parts = [*word[:-2], word[-2:]] if word.endswith(END) and len(word) > 1 else list(word)
        found = [self.ids.get(p) for p in parts]
        return None if None in found else found

    def _merged(self, word: str) -> tuple[list[int], tuple[int, int] | None]:
        """Exact merging, least rank first and leftmost among equals; also the last pair merged."""
        symbols = self._symbols(word)
        if symbols is None:  # symbols beyond the vocabulary are left out
            parts = [*word[:-2], word[-2:]] if word.endswith(END) and len(word) > 1 else list(word)
            symbols = [self.ids[p] for p in parts if p in self.ids]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self.merges[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.merges]
        queue = [(rank, i, pair, made) for rank, made, i, pair in queue]
        heapq.heapify(queue)
        last = None
        while queue:
            _, i, pair, made = heapq.heappop(queue)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue
            last = pair
            symbols[i], symbols[j] = made, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (found := self.merges.get((symbols[k], symbols[after[k]]))):
                    heapq.heappush(queue, (found[0], k, (symbols[k], symbols[after[k]]), found[1]))
        return [s for s in symbols if s >= 0], last

    def _proposals(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest token at each position of all words in a row, each token's word, and which words they cover."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = np.fromiter(chain.from_iterable(self.proposed.iter_long("".join(words))), np.int64).reshape(-1, 2)
        tokens, owner = found[:, 1], np.searchsorted(np.cumsum(sizes), found[:, 0], side="right")
        covered = np.bincount(owner, self.length[tokens], len(words))
        return tokens, owner, covered == sizes - (not self.suffix)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of a[i] followed by that of b[i] gives just these two tokens.

        Undoes the merges next to each seam, latest first. A seam fails if its
        two neighbours could have merged before either became part of more.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        good = np.ones(len(a), bool)
        taken_a, taken_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        at = np.arange(len(a))
        while len(at):
            keys = a[at] * len(self.rank) + b[at]
            place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NEVER)
            # Of equal merges the leftmost comes first.
            fails = (across < taken_a[at]) & (across <= taken_b[at]) & (across < NEVER)
            good[at[fails]] = False
            at = at[~fails & ((self.rank[a[at]] >= 0) | (self.rank[b[at]] >= 0))]
            first = self.rank[a[at]] > self.rank[b[at]]
            x, y = at[first], at[~first]
            taken_a[x], a[x] = self.rank[a[x]], self.right[a[x]]
            taken_b[y], b[y] = self.rank[b[y]], self.left[b[y]]
        return good

    def _exact(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.removesuffix(END))]

    def words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words that end with their end mark."""
        if not words:
            return []
        tokens, owner, good = self._proposals(words)
        seam = np.flatnonzero(owner[1:] == owner[:-1])
        good[owner[seam[~self.compatible(tokens[seam], tokens[seam + 1])]]] = False
        ends = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        flat = tokens.tolist()
        return [flat[ends[i] : ends[i + 1]] if fits else self._exact(words[i]) for i, fits in enumerate(good.tolist())]

    def learn(self, texts: Iterable[str]) -> None:
        """Encodes the units of the texts that are not known yet, all at once."""
        units = {u for text in texts for block in unit_blocks(text, WORD) for u in block}
        unseen = [u for u in units if u not in self.known]
        if len(self.known) + len(unseen) > self.most:
            self.known.clear()
            unseen = list(units)
        if not unseen:
            return
        # Neither normalising nor splitting reaches over a space.
        joined = " ".join(unseen)
        if self.tokenizer.normalizer:
            joined = self.tokenizer.normalizer.normalize_str(joined)
        starts = np.cumsum([0, *(len(u) + 1 for u in joined.split(" "))])
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        owners = np.searchsorted(starts, [at for _, (at, _) in split], side="right") - 1
        found = [array("i") for _ in starts[1:]]
        for i, ids in zip(owners.tolist(), self.words([word + END for word, _ in split])):
            found[i].extend(ids)
        self.known.update((u, ids.tobytes()) for u, ids in zip(unseen, found, strict=True))

    def _plain(self, text: str) -> Iterator[bytes]:
        for units in unit_blocks(text, WORD):
            if not all(map(self.known.__contains__, units)):
                self.learn([" ".join(units)])
            yield from map(self.known.__getitem__, units)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written out in it count as such."""
        parts, at = [], 0
        for m in self.special.finditer(text):
            parts += [*self._plain(text[at : m.start()]), np.int32(self.specials[m[0]]).tobytes()]
            at = m.end()
        parts += self._plain(text[at:] if at else text)
        return np.frombuffer(b"".join(parts), np.int32)


@lru_cache(maxsize=1)
def _coder(definition: str) -> SpeculativeBPE:
    return SpeculativeBPE(definition)


@lru_cache(maxsize=1)
def _tokens(definition: str) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)


def _definition(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (columns doc_id and text; others are ignored).

    ``tokenizer`` is the path of a JSON definition whose split drops white
    space. A null or empty text has no ids.
    """
    ship_package(docs.sparkSession)
    definition = _definition(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                coder.learn(texts)
                found = [coder.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds text to (doc_id, ids): the tokens joined by one space, as a definition without a decoder has it."""
    ship_package(encoded.sparkSession)
    definition = _definition(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(definition.value)
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                texts = [" ".join(tokens[ids.values.to_numpy()]) if len(ids) else "" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def default_tokenizer() -> str:
    """The word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes all documents; returns digests of both results."""
    coded = decode(encode(load(spark, root, "documents"), default_tokenizer()), default_tokenizer())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
