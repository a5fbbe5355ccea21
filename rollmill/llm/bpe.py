"""Byte-pair encoding and decoding of texts with a public vocabulary file.

Reads a tokenizer file of the JSON format in which the ``tokenizers`` library keeps
word-level BPE models (lower-cased words, a suffix on each word's last token), and
gives the same ids as that library without added special tokens: special tokens that
a text spells out are still recognised. Decoding concatenates the vocabulary's strings,
with a space between tokens, as the library does for a file without a decoder.

Words are encoded by merging neighbours in the order of their rank: a priority queue
holds the candidate merges of a doubly linked list of symbols, and entries made stale
by an earlier merge are skipped. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, small_batches

#: Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: White space by the Unicode property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Characters at which ``str.split`` also splits, though they aren't white space.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe(dict):
    """The model of one tokenizer file; as a mapping, the ids of the words met so far."""

    def __init__(self, model_json: str):
        super().__init__()
        file = json.loads(model_json)
        model = file["model"]
        self.vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.first = [self.vocabulary[c] for c in byte_characters()]
        self.last = [self.vocabulary[c + model["end_of_word_suffix"]] for c in byte_characters()]
        #: The rank of each pair of neighbours that can be merged, and what each rank's merge gives.
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[left], self.vocabulary[right]] = len(self.merged)
            self.merged.append(self.vocabulary[left + right])

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        """The ids of a text without white space, which may hold several words."""
        words = WORDS.findall(chunk)
        ids = self.encode_word(chunk) if words == [chunk] else tuple(chain.from_iterable(map(self.__getitem__, words)))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = ids
        return ids

    def encode_word(self, word: str) -> tuple[int, ...]:
        letters = word.encode()
        symbols: list[int | None] = [self.first[b] for b in letters]
        symbols[-1] = self.last[letters[-1]]
        ranks, n = self.ranks, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            right = after[at]
            if right == n or ranks.get((symbols[at], symbols[right])) != rank:
                continue  # stale: one of the two has been merged since
            symbols[at], symbols[right] = self.merged[rank], None
            after[at] = following = after[right]
            if following < n:
                before[following] = at
                if (pair := (symbols[at], symbols[following])) in ranks:
                    heapq.heappush(queue, (ranks[pair], at))
            if (left := before[at]) >= 0 and (pair := (symbols[left], symbols[at])) in ranks:
                heapq.heappush(queue, (ranks[pair], left))
        return tuple(s for s in symbols if s is not None)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._split_special(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # A capital sigma becomes the same letter at a word's end as elsewhere.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = WORDS.findall(part) if SEPARATORS.search(part) else part.split()
            ids += chain.from_iterable(map(self.__getitem__, chunks))
        return ids

    def _split_special(self, text: str) -> list[str]:
        found = [s for s in self.special if s in text]
        if not found:
            return [text]
        longest_first = sorted(map(regex.escape, found), key=len, reverse=True)
        return regex.split(f"({'|'.join(longest_first)})", text)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def load_model(model_json: str) -> WordBpe:
    """One model for each Python worker, which tasks of a job share one after another."""
    return WordBpe(model_json)


def _map_texts(
    documents: DataFrame, tokenizer_file: str, columns: str, row: Callable[[WordBpe, str], tuple]
) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``row`` gives for every text.

    The vocabulary, a few megabytes, travels to each executor once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model_json = documents.sparkSession.sparkContext.broadcast(f.read())
    small_batches(documents.sparkSession)
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_json.value)
        for batch in batches:
            rows = [row(model, text.as_py() or "") for text in batch["text"]]
            values = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | dict(zip(names, values)))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {columns}")


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``."""
    return _map_texts(documents, tokenizer_file, "ids array<long>", lambda model, text: (model.encode(text),))


def digest_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text, keeping only the number of tokens and digests.

    For comparing tokenizations of a corpus without storing them. Columns: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids, a space between them) and
    ``decoded_sha256``.
    """

    def digests(model: WordBpe, text: str) -> tuple[int, str, str]:
        ids = model.encode(text)
        return len(ids), _sha256(" ".join(map(str, ids))), _sha256(model.decode(ids))

    return _map_texts(documents, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize the documents with the word-level vocabulary in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digest_tokens(read_table(spark, input_dir, "documents"), tokenizer_file)
