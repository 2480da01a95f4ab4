"""BPE encoding and decoding by speculation: propose tokens, verify, repair.

A word is first cut greedily into the longest vocabulary entries. That cut is
the true BPE result exactly when no merge rule would ever have joined two
pieces across any of its cuts, which is checked for all neighbouring tokens of
a slice at once. Only words that fail are merged rule by rule, by the
tokenizer's own model.

White space never lies inside a token, so every blank-separated chunk has the
same ids wherever it stands; each task remembers chunks it has met, in a table
of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricelink.llm.texts import by_slice

#: Chunks in each of the two tables that one encoder remembers: the newer one and the one before it.
REMEMBERED_CHUNKS = 250_000
#: Merged words that it remembers.
REMEMBERED_WORDS = 200_000

#: The word pattern of the tokenizer, and the line feed that parts chunks here.
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

_LAST = 256  # added to the last byte of a word: tokens at a word's end are distinct
_NEVER = np.int64(1) << 40


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word-end BPE file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def _unassigned() -> np.ndarray:
    """For every code point, whether Python's own tables lack it and so can't tell its case or form."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])


def _has_unassigned(text: str) -> bool:
    return not text.isascii() and bool(_unassigned()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any())


class WordEncoder:
    """Encodes texts with a byte-level BPE vocabulary whose words end in ``</w>``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        vocabulary, rules = model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                             for m in model["merges"]]
        self.letters = {b: c for c, b in _byte_letters().items()}
        self._index_rules(vocabulary, rules)
        self._index_tokens(vocabulary)
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        model = self.tokenizer.model
        self.merge = functools.lru_cache(REMEMBERED_WORDS)(lambda word: [token.id for token in model.tokenize(word)])
        self.tried = self.failed = 0

    def _index_rules(self, vocabulary: dict[str, int], rules: list[tuple[str, str]]) -> None:
        """For each token: the rule that makes it, and the two tokens it is made of."""
        self.rank = np.full(self.size, -1, np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        pairs = np.empty(len(rules), np.int64)
        for rank, (a, b) in enumerate(rules):
            token, left, right = vocabulary[a + b], vocabulary[a], vocabulary[b]
            self.rank[token], self.left[token], self.right[token] = rank, left, right
            pairs[rank] = left * self.size + right
        self.rule_order = np.argsort(pairs)
        self.rule_pairs = pairs[self.rule_order]

    def _index_tokens(self, vocabulary: dict[str, int]) -> None:
        """An automaton over the tokens, as strings of byte symbols."""
        to_byte = _byte_letters()
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            ends = token.endswith("</w>") and len(token) > 4
            symbols = [to_byte[c] for c in (token[:-4] if ends else token)]
            if ends:
                symbols[-1] += _LAST
            self.automaton.add_word("".join(map(chr, symbols)), number)
        self.automaton.make_automaton()

    def _rule_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that joins each pair, or a rank never reached."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.rule_pairs, pairs), len(self.rule_pairs) - 1)
        return np.where(self.rule_pairs[at] == pairs, self.rule_order[at], _NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each pair of neighbouring tokens apart.

        Follows the two pieces that touch the cut back in time. They lie side by
        side until the earlier of the merges that swallowed them; a rule for the
        pair that comes before that merge would have joined them. Of equal
        rules, the one further left goes first.
        """
        good = np.ones(len(left), bool)
        active = np.arange(len(left))
        a, b = left.copy(), right.copy()
        a_until, b_until = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(active):
            rule = self._rule_of(a, b)
            joined = (rule < a_until) & (rule <= b_until) & (rule < _NEVER)
            good[active[joined]] = False
            undo_a = self.rank[a] >= self.rank[b]
            go_on = ~joined & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            a_until = np.where(undo_a, self.rank[a], a_until)[go_on]
            b_until = np.where(undo_a, b_until, self.rank[b])[go_on]
            a, b = (np.where(undo_a, self.right[a], a)[go_on],
                    np.where(undo_a, b, self.left[b])[go_on])
            active = active[go_on]
        return good

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk (a string without white space), as 32-bit little-endian bytes."""
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        data = np.frombuffer(" ".join(PIECES.findall(text)).encode(), np.uint8)
        breaks = data == 10
        apart = breaks | (data == 32)
        last = np.append(apart[1:], True)[~apart]
        symbols = data[~apart].astype(np.uint32) + last * np.uint32(_LAST)
        if not len(symbols):
            return [b""] * len(chunks)
        chunk_of = np.cumsum(breaks)[~apart]
        found = np.fromiter(chain.from_iterable(
            self.automaton.iter_long(symbols.astype("<u4").tobytes().decode("utf-32-le"))), np.int64)
        ends, tokens = found[::2], found[1::2]
        word_of = np.concatenate([[0], np.cumsum(last)[:-1]])
        words = word_of[ends]
        inner = np.flatnonzero(words[1:] == words[:-1])
        wrong = np.zeros(word_of[-1] + 1, bool)
        wrong[words[inner[~self.compatible(tokens[inner], tokens[inner + 1])]]] = True
        self.tried += len(wrong)
        self.failed += int(wrong.sum())
        bounds = np.concatenate([[0], np.flatnonzero(last) + 1])
        merged, lengths = self._merge(data[~apart], bounds, np.flatnonzero(wrong))
        right = ~wrong[words]
        owner_all = np.concatenate([words[right], np.repeat(np.flatnonzero(wrong), lengths)])
        order = np.argsort(owner_all, kind="stable")
        ids_all = np.concatenate([tokens[right], merged])[order].astype("<u4")
        chunk = chunk_of[bounds[:-1]][owner_all[order]]
        cuts = (np.searchsorted(chunk, np.arange(len(chunks) + 1)) * 4).tolist()
        packed = ids_all.tobytes()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _merge(self, data: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The ids of the numbered words by exact merging, and how many each has."""
        names = data.tobytes().decode("latin-1").translate(self.letters)
        merge, ids, lengths = self.merge, [], []
        for start, end in zip(bounds[words].tolist(), bounds[words + 1].tolist()):
            found = merge(names[start:end])
            ids += found
            lengths.append(len(found))
        return np.array(ids, np.int64), lengths

    def _encode_odd(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit little-endian bytes."""
        split = [text.split() for text in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks, self.older = {}, self.chunks
        known, older = self.chunks, self.older
        missing = set().union(*split).difference(known)
        back = {c: older[c] for c in missing if c in older}
        known.update(back)
        missing = list(missing.difference(back))
        # A few texts hold special tokens, characters newer than Python's tables, or separators that
        # only Python takes for blanks.
        odd = {c for c in missing if any(s in c for s in self.special)} if any(
            s in c for s in self.special for c in texts) else set()
        if _has_unassigned("".join(missing)):
            odd.update(filter(_has_unassigned, missing))
        plain = [c for c in missing if c not in odd] if odd else missing
        for start in range(0, len(plain), 20_000):
            part = plain[start:start + 20_000]
            known.update(zip(part, self.encode_chunks(part)))
        known.update((c, self._encode_odd(c)) for c in odd)
        get = known.__getitem__
        return [self._encode_odd(text) if _SEPARATORS.search(text) else b"".join(map(get, chunks))
                for text, chunks in zip(texts, split)]


_SEPARATORS = regex.compile("[\x1c-\x1f]")


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)


@functools.lru_cache(maxsize=1)
def token_names(path: str) -> list[str]:
    """The string of every token, by id."""
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]


def decode(ids: np.ndarray, names: list[str]) -> str:
    """The tokens' own strings joined by blanks: the vocabulary names no decoder."""
    return " ".join([names[i] for i in ids.tolist()])


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Each row's id and its text's ids (``ids``, packed little-endian 32-bit integers).

    A null or empty text has no ids. Repeated rows are encoded like any other.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        packed = encoder(vocabulary_path(vocabulary)).encode(texts)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                          names=["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(by_slice(encode), f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def token_digests(encoded: DataFrame, id_column: str = "doc_id",
                  vocabulary: str | None = None) -> DataFrame:
    """Decode packed ids and digest both sides of the trip.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    blanks) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = token_names(vocabulary_path(vocabulary))
        decimals = _decimals(len(names))
        counts, ids_hex, text_hex = [], [], []
        for packed in batch.column(1).to_pylist():
            ids = np.frombuffer(packed or b"", "<u4")
            counts.append(len(ids))
            ids_hex.append(hashlib.sha256(
                " ".join([decimals[i] for i in ids.tolist()]).encode()).hexdigest())
            text_hex.append(hashlib.sha256(decode(ids, names).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()),
             pa.array(text_hex, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(encoded[id_column].alias("id"), "ids")
    return rows.mapInArrow(by_slice(digest, "ids"),
                           f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                           ).withColumnRenamed("id", id_column)


@functools.lru_cache(maxsize=1)
def _decimals(size: int) -> list[str]:
    return [str(i) for i in range(size)]
