"""SentencePiece encoding and decoding by a lattice of pieces.

For each distinct word, all substrings up to the longest piece's length are looked up in the piece table; the
matches are the word's lattice, and a fold over it picks the pieces. The vocabulary is of the merging kind (BPE), so the fold takes matches from
the most to the least preferred and joins two neighbouring pieces where a match covers just them. Adding up
scores along a path (Viterbi) would give other pieces than the vocabulary's own encoder.

Every task builds the lattices of the words it meets, so no text or word is moved between executors.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words whose tokens a task remembers at a time.
REMEMBERED = 200_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The vocabulary of a SentencePiece model of the merging kind; a blank stands for its word mark."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.texts, self.ids, self.bytes, scores = [], {}, [0] * 256, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.texts.append(bytes([int(piece[3:5], 16)]))
                self.bytes[self.texts[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(b"")
            else:
                piece = piece.replace("▁", " ")
                self.texts.append(piece.encode("utf-8"))
                self.ids[piece], scores[piece] = i, model.get_score(i)
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        #: The longer pieces, 0 for the most preferred; None for mere beginnings of pieces.
        self.ranks = {p[:n]: None for p in scores for n in range(2, len(p))} | {p: order[s] for p, s in scores.items() if len(p) > 1}

    @cached_property
    def word(self) -> re.Pattern:
        """Words begin with their blanks. Line ends and tabs stand alone unless some longer piece holds them.
        No piece reaches over a border between words, so each can be encoded by itself."""
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ranks))
        return re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +")

    def split(self, text: str) -> list[str]:
        return self.word.findall(" " + text) if text else []

    def lattice(self, word: str) -> list[tuple[int, int, int]]:
        """rank, end and start (negative) of all matches of longer pieces: preferred ones first, of equals the leftmost."""
        n, ranks, found = len(word), self.ranks, []
        for start in range(n - 1):
            for end in range(start + 2, n + 1):
                piece = word[start:end]
                if piece not in ranks:
                    break
                if (rank := ranks[piece]) is not None:
                    found.append((rank, end, -start))
        found.sort()
        return found

    def numbers(self, word: str) -> list[int]:
        """The word's tokens; characters without a piece become bytes."""
        ends = list(range(1, len(word) + 1))  # where the piece that begins here ends; 0: none begins
        for _, end, start in self.lattice(word):
            middle = ends[-start]
            if 0 < middle < end and ends[middle] == end:
                ends[-start], ends[middle] = end, 0
        found = []
        for start, end in enumerate(ends):
            if end:
                known = self.ids.get(word[start:end])
                found += [known] if known is not None else [self.bytes[b] for b in word[start:end].encode("utf-8")]
        return found

    def text(self, tokens: np.ndarray) -> str:
        """The text without the blank that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, tokens.tolist()))[1:].decode("utf-8", "replace")


class WordTokens(dict):
    """Tokens of words as packed numbers, made when first asked for. Words not asked for in a long while are forgotten."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.older = pieces, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        tokens = self.older.pop(word, None) or array("i", self.pieces.numbers(word)).tobytes()
        self[word] = tokens
        return tokens

    def of(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces.split(text or ""))), np.intc)


def encode(text: Column, model_file: str | None = None) -> Column:
    """The ids of the text's pieces.

    They equal those of the model's own encoder, except that its word mark (U+2581) inside a text is
    written as bytes, so that decoding gives back every text exactly. Null and empty texts have none.
    """
    pieces = Pieces(model_file or default_model())

    @F.pandas_udf("array<int>")
    def numbered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordTokens(pieces)
        for texts in batches:
            yield pd.Series([known.of(t) for t in texts], dtype=object)

    return numbered(text)


def decode(tokens: Column, model_file: str | None = None) -> Column:
    """The text that ``tokens`` were made from; null gives null."""
    pieces = Pieces(model_file or default_model())

    @F.pandas_udf("string")
    def joined(rows: pd.Series) -> pd.Series:
        return rows.map(lambda ids: None if ids is None else pieces.text(ids))

    return joined(tokens)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, tokens and text_sha256, the checksum of the decoded text.

    Repeated rows get equal results. Other columns are ignored; an empty table gives no rows.
    """
    pieces = Pieces(model_file or default_model())

    @F.pandas_udf("tokens array<int>, text_sha256 string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordTokens(pieces)
        for texts in (batch.iloc[i:i + 500] for batch in batches for i in range(0, len(batch), 500)):
            rows = [known.of(t) for t in texts]
            yield pd.DataFrame({"tokens": rows, "text_sha256": [sha256(pieces.text(r).encode("utf-8")).hexdigest() for r in rows]})

    found = docs.select("doc_id", there_and_back("text").alias("t"))
    return found.select("doc_id", F.size("t.tokens").cast("long").alias("n_tokens"), "t.tokens", "t.text_sha256")
