"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A BPE model merges neighbouring pieces, best piece first.  With dropout every
candidate merge is first put to a keyed hash of the seed, the document's id,
the word's position in the text and the place in the word, and is skipped for
good where the hash falls below the rate.  So a seed always gives the same cut,
every occurrence of a word has its own, and all of them decode to the same text.

No piece has a blank after another character and none holds a line break, so
words are cut independently.  A task works on blocks of text and runs the merge
agendas of many words side by side in arrays.  Without dropout, it encodes every
distinct word of a block once.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read
from casebook.llm.words import BYTE_VALUES, blocks, mixed, utf8, word_hashes

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 1
ENCODED_BYTES = 1 << 20  # text that is cut into words together
ENCODED_WORDS = 1 << 16  # words whose agendas run side by side
_BLANK = "▁"  # how pieces write a blank
_NEVER = np.iinfo(np.int64).max
_NO_SYMBOL = np.iinfo(np.int32).min
# Words up to these lengths share an array; longer ones have an agenda each.
_WIDTHS = (1, 4, 6, 8, 10, 12, 16, 20, 28, 40, 64, 128)


class Pieces:
    """The model's pieces as lookup arrays."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        plain = {
            processor.id_to_piece(i): i
            for i in range(size)
            if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        }
        byte_ids = [i for i in range(size) if processor.is_byte(i)]
        self.byte_piece = np.array(byte_ids, np.int32)
        surface = [b""] * size
        for piece, i in plain.items():
            surface[i] = piece.replace(_BLANK, " ").encode()
        for value, i in enumerate(byte_ids):
            surface[i] = bytes([value])
        self.bytes = np.frombuffer(b"".join(surface), np.uint8)
        self.byte_bounds = np.cumsum([0, *map(len, surface)])
        # Characters without a piece are numbered below zero and end up as bytes.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(_BLANK)]
        self.of_char[ord(_BLANK)] = -1 - ord(_BLANK)
        for char in range(128):
            if self.of_char[char] < 0:
                self.of_char[char] = byte_ids[char]
        self.order = np.empty(size, np.int32)
        self.order[np.argsort([-processor.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
        merges = sorted(
            (plain[piece[:cut]] * size + plain[piece[cut:]], i)
            for piece, i in plain.items()
            for cut in range(1, len(piece))
            if piece[:cut] in plain and piece[cut:] in plain
        )
        self.size = size
        self.pairs, self.merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours make together, or -1."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def encode_words(self, chars: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of many words, end to end, and where each word's begin.

        ``chars`` are code points, ``bounds`` where the words begin (and the
        last ends), ``keys`` what varies the skipped merges of each word.
        """
        symbols, sizes = self.of_char[chars], np.diff(bounds)
        counts, found = np.zeros(len(keys), np.int64), []
        for least, most in zip((0, *_WIDTHS), _WIDTHS, strict=False):
            words = np.flatnonzero((sizes > least) & (sizes <= most))
            if len(words):
                column = np.arange(most)[:, None]
                inside = column < sizes[words]
                table = np.where(inside, symbols[np.minimum(bounds[words] + column, len(symbols) - 1)], _NO_SYMBOL)
                found += self._agendas(words, table, sizes[words], keys[words], dropout)
        for word in np.flatnonzero(sizes > _WIDTHS[-1]):
            found.append(self._long_agenda(word, symbols[bounds[word] : bounds[word + 1]], keys[word : word + 1], dropout))
        for words, own, _ in found:
            counts[words] = own
        starts = np.concatenate([[0], np.cumsum(counts)])
        pieces = np.zeros(starts[-1], np.int32)
        for words, own, held in found:
            pieces[_ranges(starts[words], starts[words] + own)] = held
        unknown = np.flatnonzero(pieces < 0)
        if len(unknown):
            raw = [self.byte_piece[list(chr(-1 - p).encode())] for p in pieces[unknown].tolist()]
            width = np.ones(len(pieces), np.int64)
            width[unknown] = [len(x) for x in raw]
            at = np.concatenate([[0], np.cumsum(width)])
            pieces = np.repeat(pieces, width)
            pieces[_ranges(at[unknown], at[unknown + 1])] = np.concatenate(raw)
            starts = at[starts]
        return pieces, starts

    def _candidate(self, left: np.ndarray, right: np.ndarray, begin: np.ndarray, end: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """The piece that each two neighbours make, -1 if there is none or the merge is skipped."""
        merge = self.merge_of(left, right)
        if dropout:
            place = (begin * (1 << 32) + end).astype(np.uint64)
            merge[mixed(keys + mixed(place)) >> np.uint64(32) < np.uint64(int(dropout * 2**32))] = -1
        return merge

    def _agendas(self, words: np.ndarray, piece: np.ndarray, sizes: np.ndarray, keys: np.ndarray, dropout: float) -> list[tuple]:
        """Run the agendas of words of similar length side by side, one merge of each word a round.

        ``piece`` has a column per word.  Returns ``(words, counts, pieces)``
        for the words as they finish.
        """
        width, n = piece.shape
        after = np.repeat(np.arange(1, width + 1)[:, None], n, axis=1)
        before = after - 2
        merge = np.full((width, n), -1)
        column, word = np.nonzero(np.arange(1, width + 1)[:, None] < sizes)
        merge[column, word] = self._candidate(piece[column, word], piece[column + 1, word], column, column + 2, keys[word], dropout)
        # A merge's turn and its place in one number: the smallest is the best piece, leftmost.
        agenda = np.where(merge >= 0, self.order[merge] * np.int64(width) + np.arange(width)[:, None], _NEVER)
        finished = []
        while True:
            best = agenda.min(axis=0)
            live = np.flatnonzero(best < _NEVER)
            if len(live) < 0.7 * len(words) or not len(live):
                done = best == _NEVER
                left = piece[:, done] != _NO_SYMBOL
                finished.append((words[done], left.sum(axis=0), piece[:, done].T[left.T]))
                words, sizes, keys, best = words[live], sizes[live], keys[live], best[live]
                piece, after, before, merge, agenda = (x[:, live] for x in (piece, after, before, merge, agenda))
                live = np.arange(len(words))
                if not len(live):
                    return finished
            at = best[live] % width
            gone = after[at, live]
            following = after[gone, live]
            piece[at, live] = merge[at, live]
            piece[gone, live] = _NO_SYMBOL
            agenda[gone, live] = agenda[at, live] = _NEVER
            after[at, live] = following
            inner = following < sizes[live]
            before[following[inner], live[inner]] = at[inner]
            previous = before[at, live]
            for left, right, where in ((at, following, inner), (previous, at, previous >= 0)):
                left, right, word = left[where], right[where], live[where]
                made = self._candidate(piece[left, word], piece[right, word], left, after[right, word], keys[word], dropout)
                merge[left, word] = made
                agenda[left, word] = np.where(made >= 0, self.order[made] * np.int64(width) + left, _NEVER)

    def _long_agenda(self, word: int, symbols: np.ndarray, key: np.ndarray, dropout: float) -> tuple:
        """The same for one very long word, with a heap as its agenda."""
        piece, n = symbols.copy(), len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        heap: list[tuple[int, int, int, int]] = []

        def push(left: np.ndarray) -> None:
            right = after[left]
            made = self._candidate(piece[left], piece[right], left, after[right], key, dropout)
            for at, end, new in zip(left.tolist(), after[right].tolist(), made.tolist(), strict=True):
                if new >= 0:
                    heapq.heappush(heap, (int(self.order[new]), at, end, new))

        push(np.arange(n - 1))
        while heap:
            _, at, end, new = heapq.heappop(heap)
            gone = after[at]
            if piece[at] == _NO_SYMBOL or gone >= n or after[gone] != end:
                continue  # one of the two has been merged with another neighbour
            piece[at], piece[gone], after[at] = new, _NO_SYMBOL, end
            if end < n:
                before[end] = at
                push(np.array([at]))
            if before[at] >= 0:
                push(before[at : at + 1].copy())
        held = piece[piece != _NO_SYMBOL]
        return np.array([word]), np.array([len(held)]), held

    def decode(self, pieces: np.ndarray) -> np.ndarray:
        """The pieces' bytes, end to end."""
        return self.bytes[_ranges(self.byte_bounds[pieces], self.byte_bounds[pieces + 1])]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_texts(pieces: Pieces, texts: pa.Array, text_keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, end to end, and where each text's begin.

    ``text_keys`` and a word's position in its text vary the merges it skips.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")  # the model puts a blank before a text
    data, offsets = utf8(pc.binary_join_element_wise(lead.cast(pa.large_string()), texts, pa.scalar("", pa.large_string())))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    blank, line_break = data == 32, data == 10
    starts = np.ones(len(data), bool)
    starts[1:] = (blank[1:] & ~blank[:-1]) | line_break[1:] | line_break[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(data))
    first = np.searchsorted(starts, offsets)
    if dropout:
        words = np.diff(first)
        keys = mixed(np.repeat(text_keys, words) + (np.arange(len(starts)) - np.repeat(first[:-1], words)).astype(np.uint64))
        sample = number = np.arange(len(starts))
    else:
        keys, sample, number = np.unique(word_hashes(data, starts, ends, BYTE_VALUES), return_index=True, return_inverse=True)
    found = []
    for at in range(0, len(sample), ENCODED_WORDS):
        some = sample[at : at + ENCODED_WORDS]
        letters = data[_ranges(starts[some], ends[some])]
        lengths = ends[some] - starts[some]
        sizes = np.add.reduceat((letters & 0xC0) != 0x80, np.cumsum(lengths) - lengths)
        chars = np.frombuffer(letters.tobytes().decode().encode("utf-32-le"), np.uint32)
        found.append(pieces.encode_words(chars, np.concatenate([[0], np.cumsum(sizes)]), keys[at : at + ENCODED_WORDS], dropout))
    ids = np.concatenate([own for own, _ in found])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(own) for _, own in found]))])
    counts = np.diff(bounds)[number]
    return ids[_ranges(bounds[number], bounds[number + 1])], np.concatenate([[0], np.cumsum(counts)])[first]


def _encode(model: bytes, dropout: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for block in blocks(batches, limit=ENCODED_BYTES):
            texts = block.column("text")
            keys = mixed(block.column("key").to_numpy().view(np.uint64))
            ids, bounds = encode_texts(pieces, texts, keys, dropout)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))],
                ["doc_id", "n_tokens", "tokens"],
            )

    return run


def _decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(np.array(ids, np.int64)).tobytes()[1:].decode() for ids in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def encode(documents: DataFrame, model: bytes, seed: int = SEED, dropout: float = DROPOUT) -> DataFrame:
    """``(doc_id, n_tokens, tokens)`` for every row of ``documents(doc_id, text)``.

    Every occurrence of a word is cut its own way.  ``dropout=0`` gives the model's own
    segmentation.  Null and empty texts have no tokens.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("key"))
    return texts.mapInArrow(_encode(model, dropout), "doc_id long, n_tokens long, tokens array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, text)`` for every row of ``encoded(doc_id, tokens)``; no tokens give an empty text."""
    return encoded.select("doc_id", "tokens").mapInArrow(_decode(model), "doc_id long, text string")


def read_model(folder: str | None = None) -> bytes:
    """The model file of ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the whole ``documents`` table."""
    return encode(read(spark, folder, "documents"), read_model())
