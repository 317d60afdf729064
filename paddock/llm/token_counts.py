"""Count the tokens of texts for a byte-pair tokenizer, without producing the tokens.

Characters are symbols in a linked list. A heap gives the adjacent pair whose merged piece ranks first;
merging it takes one symbol off the count. What is left is the number of tokens, plus the further bytes
of characters that the vocabulary lacks. No piece reaches across the start of a word, so texts are cut
there, and each worker counts a repeated word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.store import free_name

SPACE = "▁"
# Words that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 600_000
# The characters of the longest word that is remembered.
SHORT = 64


class Pieces(dict):
    """Piece to rank for one SentencePiece byte-pair model with byte fallback; lower ranks merge first."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = [i for i in range(model.vocab_size())
                   if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
        if not any(map(model.is_byte, special)):
            raise ValueError("the model has no byte fallback")
        plain = set(range(model.vocab_size())).difference(special)
        super().__init__({model.id_to_piece(i): -model.get_score(i) for i in plain})
        if any(SPACE in piece.lstrip(SPACE) or piece.startswith(SPACE * 2) and piece.strip(SPACE) for piece in self):
            raise ValueError("the model has pieces that reach across words")


def count_word(word: str, ranks: dict[str, float]) -> int:
    """The tokens of one string whose spaces are already marked."""
    symbols: list[str] = list(word)
    tokens = len(symbols)
    for symbol in symbols:
        if symbol not in ranks:
            tokens += len(symbol.encode()) - 1
    if len(symbols) == 1:
        return tokens
    get = ranks.get
    heap = [(rank, i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if (rank := get(pair)) is not None]
    heapify(heap)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    end = len(symbols)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == end or symbols[i] + symbols[j] != pair or not symbols[i]:
            continue  # one of the two has merged meanwhile
        symbols[i], symbols[j] = pair, ""
        tokens -= 1
        after[i] = k = after[j]
        if k != end:
            before[k] = i
            if (rank := get(longer := pair + symbols[k])) is not None:
                heappush(heap, (rank, i, longer))
        if (h := before[i]) >= 0 and (rank := get(longer := symbols[h] + pair)) is not None:
            heappush(heap, (rank, h, longer))
    return tokens


class Counter(dict):
    """Remembers the tokens of each word it has counted."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        # A line break that no piece holds parts words as well.
        stop = "" if any("\n" in piece for piece in ranks) else "\n"
        self.cut = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + (f"|{stop}" if stop else "")).findall

    def __missing__(self, word: str) -> int:
        tokens = count_word(word, self.ranks)
        if len(word) <= SHORT:  # text without spaces is one word
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = tokens
        return tokens

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.cut(SPACE + text.replace(" ", SPACE)))) if text else 0


def count_tokens(df: DataFrame, text: str, model_file: str, limit: int = 4096) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each text.

    Counts are those of the model's own library without begin, end or other added tokens. Null and empty
    texts have none. Rows keep their number and order; columns of ``df`` with the names of new ones keep
    them, the new ones then start with an underscore.
    """
    ranks = df.sparkSession.sparkContext.broadcast(dict(Pieces(model_file)))
    names = [free_name(df, n) for n in ("n_bytes", "n_tokens", "over_limit")]
    at = df.columns.index(text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks.value)
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, names[1]])

    out = df.mapInArrow(counted, T.StructType([*df.schema, T.StructField(names[1], T.LongType())]))
    return out.select(*df.columns, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias(names[0]), names[1],
                      (F.col(names[1]) > limit).alias(names[2]))


def document_tokens(spark: SparkSession, sf_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """The token count of every document, to plan context windows and token budgets."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], model)).drop("text")
