"""Numbers of word pieces by greedy longest match, in time linear in the text.

A word is read with a space before it, as the vocabulary holds it, and is cut
into the longest piece that the vocabulary has, then the longest of the rest,
and so on.  The vocabulary is a trie whose failure links say where matching goes
on when the next byte has no branch, and how many finished pieces that pops, so
the count needs neither a second look at a byte nor the pieces themselves.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from agentlens.llm.text import slices

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 1 << 18


class PieceCounter:
    """The automaton of one vocabulary; every byte counts as a piece even if the vocabulary lacks it."""

    def __init__(self, pieces: Iterable[bytes]):
        self.branch: list[dict[int, int]] = [{}]
        ends = set()
        for piece in {*pieces, *(bytes([i]) for i in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if byte not in self.branch[node]:
                    self.branch[node][byte] = len(self.branch)
                    self.branch.append({})
                node = self.branch[node][byte]
            ends.add(node)
        self.fail, self.popped = [0] * len(self.branch), [0] * len(self.branch)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in self.branch[node].items():
                queue.append(child)
                if child in ends:
                    self.popped[child] = 1
                    continue
                back, popped = self.fail[node], self.popped[node]
                while byte not in self.branch[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                self.fail[child], self.popped[child] = self.branch[back][byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        node = pieces = 0
        for byte in word:
            while byte not in self.branch[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.branch[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a file with one base64-coded piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``documents`` with ``n_words`` and ``n_tokens``; NULL and blank texts have 0 of both.

    Words are runs of bytes other than space and \\x09-\\x0D, which itself makes
    no piece.  Every row and column is kept; columns named ``n_words`` or
    ``n_tokens`` are replaced.
    """
    counter = PieceCounter(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for part in slices(batches):
            n_words, n_tokens = [], []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                found = text.split() if text else []
                total = 0
                for word in found:
                    pieces = known.get(word)
                    if pieces is None:
                        pieces = known[word] = counter.count(b" " + word)
                    total += pieces
                n_words.append(len(found))
                n_tokens.append(total)
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], [*part.schema.names, "n_words", "n_tokens"])

    rest = documents.drop("n_words", "n_tokens")
    return rest.mapInArrow(count, rest.selectExpr("*", "0L AS n_words", "0L AS n_tokens").schema)


def count_document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document; the vocabulary is a file of the folder ``TOKENIZER_DIR`` by default."""
    pieces = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, pieces).drop("text")
