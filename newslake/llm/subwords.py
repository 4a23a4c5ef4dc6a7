"""Subword encoding and decoding with a SentencePiece BPE model.

The distinct marked words of a batch are sorted, which lays them out as a trie
read depth-first: neighbours share a prefix, and the forward pass over that
prefix is kept and only continued for the letters that differ.  The pass is a
Viterbi recursion in which two pieces may follow each other only if BPE itself
splits their joint text that way; then exactly one last piece is possible for
every prefix, and the path is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.words import pieces

SPACE = "▁"  # stands for a space in pieces
_PIECE = 1 << 22  # bytes of text encoded at a time
# Encoded words remembered by a worker, and pairs of pieces known to follow each other.
MAX_WORDS = 1_000_000
MAX_PAIRS = 1 << 18
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Subwords:
    """Encoder and decoder for one model file's content."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.ids = {self.library.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        # Lengths of the pieces that end in three given letters, longest first and
        # two letters last, and all pairs that one piece can hold side by side.
        lengths, self.joined = defaultdict(lambda: {2}), set()
        for piece in self.ids:
            if len(piece) > 2:
                lengths[piece[-3:]].add(len(piece))
            self.joined.update(map(add, piece, piece[1:]))
        self.lengths = {letters: tuple(sorted(found, reverse=True)) for letters, found in lengths.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.content = [b"" if special(i) else self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(self.bytes):
            self.content[i] = bytes([value])
        self.follows = lru_cache(MAX_PAIRS)(self.splits_between)
        self.edges: dict[str, tuple[list, list]] = {}
        self.words: dict[str, bytes] = {}

    def growth(self, piece: str) -> tuple[list, list]:
        """How BPE builds up the first and the last part of a piece.

        Each part comes with the score of the merge that ends it; the whole
        piece, which nothing ends, comes last.
        """
        if piece not in self.edges:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                joint = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(joint)
                if best == -np.inf:
                    break
                at = joint.index(best)
                if at == 0:
                    first.append((parts[0], best))
                if at == len(parts) - 2:
                    last.append((parts[-1], best))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = [*first, (parts[0], -np.inf)], [*last, (parts[-1], -np.inf)]
        return self.edges[piece]

    def splits_between(self, left: str, right: str) -> bool:
        """Whether BPE splits the joint text of two pieces into just these; ``left`` may be empty.

        It does unless two parts that touch at the border merge before either
        merges within its own piece.  Of equal merges the leftmost comes first.
        """
        if not left:
            return self.growth(right)[0][-1][0] == right
        ends, begins = iter(self.growth(left)[1]), iter(self.growth(right)[0])
        (end, end_score), (begin, begin_score) = next(ends), next(begins)
        while True:
            across = self.scores.get(end + begin)
            if across is not None and across > end_score and across >= begin_score:
                return False
            if end_score >= begin_score:
                if end_score == -np.inf:
                    return True
                end, end_score = next(ends)
            else:
                begin, begin_score = next(begins)

    def cut(self, word: str) -> tuple[str, ...]:
        """Parts of a word between letters that no piece holds side by side."""
        if word[1:].isalpha() or self.joined.issuperset(map(add, word, word[1:])):
            return (word,)
        at = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return tuple([word[a:b] for a, b in zip([0, *at], [*at, len(word)])])

    def encode_words(self, words) -> None:
        """Encode marked words and their parts into ``self.words``, each as its ids in 32 bits."""
        parts = {word: self.cut(word) for word in words}
        lengths, known, follows = self.lengths.get, self.ids, self.follows
        before, starts = "", [0]  # starts[i]: where the last piece of the first i letters begins
        for word in sorted(set().union(*parts.values()).difference(self.words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths(word[max(0, end - 3) : end], (2,)):
                    start = end - length
                    if start >= 0:
                        piece = word[start:end]
                        if piece in known and follows(word[starts[start] : start], piece):
                            break
                else:
                    start = end - 1
                starts.append(start)
            ids, end = [], len(word)
            while end:
                start = starts[end]
                found = self.ids.get(word[start:end])
                if found is None:
                    ids += [self.bytes[b] for b in reversed(word[start:end].encode("utf-8", "replace"))]
                else:
                    ids.append(found)
                end = start
            ids.reverse()
            self.words[word] = array("i", ids).tobytes()
            before = word
        for word, cut in parts.items():
            if len(cut) > 1:
                self.words[word] = b"".join([self.words[part] for part in cut])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text in 32 bits; a null counts as empty."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
                split.append(UNITS.findall(SPACE + text.replace(" ", SPACE)))
            else:
                split.append((SPACE + text.replace(" ", " " + SPACE)).split(" "))
        if len(self.words) > MAX_WORDS:  # keep what this batch uses
            self.words = {word: self.words[word] for word in set().union(*split) if word in self.words}
        new = set().union(*split).difference(self.words)
        # Equal scores of white-space pieces leave their order to the library.
        runs = {word for word in new if word[1:2] == SPACE}
        for word in runs:
            self.words[word] = np.array(self.library.encode(word[1:].replace(SPACE, " ")), dtype=np.int32).tobytes()
        self.encode_words(new - runs)
        return [b"".join([self.words[word] for word in words]) for words in split]

    def forget(self) -> None:
        """Give back the memory of the words met so far."""
        self.words = {}
        self.follows.cache_clear()

    def decode(self, ids) -> str:
        """The text of ids; bytes that aren't UTF-8 become the replacement character."""
        text = b"".join([self.content[i] for i in ids])
        return text[text[:1] == b" " :].decode("utf-8", "replace")


@lru_cache(1)
def _loaded(model: bytes) -> Subwords:
    return Subwords(model)


def encode_subwords(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (array of piece ids) of every row's whole text.

    Null and empty texts have no tokens.  The ids are those the model's own
    library gives; letters it doesn't know are spelled as bytes.
    """
    with open(model_path or default_model_path(), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        subwords = _loaded(shared.value)
        try:
            for batch in batches:
                for part in pieces(batch, 1, _PIECE):
                    found = subwords.encode(part.column(1).to_pylist())
                    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
                    tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
                    yield pa.record_batch([part.column(0), tokens], ["id", "tokens"])
        finally:
            # The process goes on to other tasks, which need the memory.
            subwords.forget()

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, f"id {kind}, tokens array<int>")


def decode_subwords(rows: DataFrame, model_path: str | None = None, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """``id`` and ``text`` of every row of piece ids; null tokens give an empty text."""
    with open(model_path or default_model_path(), "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        subwords = _loaded(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text = [subwords.decode(ids or ()) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(text, pa.string())], ["id", "text"])

    kind = rows.select(id_col).schema[0].dataType.simpleString()
    return rows.select(F.col(id_col).alias("id"), F.col(tokens_col).cast("array<int>").alias("tokens")).mapInArrow(decode, f"id {kind}, text string")


def document_subwords(spark, data_dir: str) -> DataFrame:
    """The piece ids of every document and their number."""
    found = encode_subwords(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"), "tokens")
