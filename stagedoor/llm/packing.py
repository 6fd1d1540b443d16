"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are tokenized, closed with an end id, and cut only where one alone is
longer than a sequence. Pieces are dealt to partitions of bounded size and
packed there by best-fit decreasing. Dual-feasible functions give each partition a
lower bound on the number of sequences its pieces need. Partitions that use more
exchange the pieces of their poorly filled sequences and pack them again.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import slices, texts_of, written

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
# ``gap``: sequences that the partition used beyond its lower bound.
PACKED_SCHEMA = PIECE_SCHEMA + ", row long, sequence_id long, offset long, used long, gap long"

END_ID = 0
# Words a task remembers with their ids, in about 70 MB; at the limit it starts over. Long words seldom come back.
WORDS_KEPT = 400_000
LONGEST_KEPT = 40
# ASCII signs that, at the end of a word, are a token group of their own. The letters left
# out have normal or lower-case forms that end in a mark, which joins the signs.
_TAIL = r"""([^\PL\x{130}\x{900}-\x{FFF}\x{FB1D}-\x{FB4F}])([.,;:!?|%$#*&"()]+)(\s|$)"""
# Signs that str.split() takes for white space and tokenizers do not.
_UNUSUAL_SPACE = re.compile("[\x1c-\x1f]")
_NO_FORM = "\0"


class LetterForms(dict[int, str]):
    """For ``str.translate``: how each letter inside a word reaches the tokenizer's model.

    A letter that would split its word, or change what stands around it, gives ``_NO_FORM``.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        # Added tokens are cut out before all else. If one is a plain word, it may be part of others.
        self.usable = not any(token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values())

    def __missing__(self, code: int) -> str:
        seen = f"a{chr(code)}a"
        if self.normalizer:
            seen = self.normalizer.normalize_str(seen)
        parts = [part for part, _ in self.pre_tokenizer.pre_tokenize_str(seen)] if self.pre_tokenizer else [seen]
        whole = self.usable and len(parts) == 1 and len(parts[0]) > 2 and parts[0][0] == parts[0][-1] == "a"
        self[code] = parts[0][1:-1] if whole else _NO_FORM
        return self[code]


class WordIds(dict[str, bytes]):
    """The ids of each word, found when the word is first looked up.

    Words of letters go straight to the tokenizer's model, which is several
    times faster than the way through its normalizer and its patterns.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.forms = tokenizer, tokenizer.model, LetterForms(tokenizer)

    def encode(self, text: str) -> bytes:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return struct.pack(f"<{len(found.ids)}I", *found.ids)

    def __missing__(self, word: str) -> bytes:
        form = word.translate(self.forms) if word.isalpha() and is_normalized("NFC", word) else _NO_FORM
        if _NO_FORM in form:
            ids = self.encode(word)
        else:
            tokens = self.model.tokenize(form)
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space, remembering the ids of each word.

    Such a tokenizer never joins signs across white space, so a text's ids are
    those of its words in turn. Words repeat, which makes this several times
    faster than encoding each text.
    """

    _loaded: dict[str, "WordTokenizer"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.words = WordIds(Tokenizer.from_file(path))

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """The worker's tokenizer for ``path``; it serves all tasks the worker runs, which forget their words at the end."""
        if path not in cls._loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        # Signs set apart from the word before them leave fewer different words.
        apart = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _TAIL, r"\1 \2\3").to_pylist()
        ids_of = self.words.__getitem__
        return [self.words.encode(text) if _UNUSUAL_SPACE.search(text) else b"".join(map(ids_of, text.split()))
                for text in apart]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Cut each document's ids, an end id included, into pieces of at most ``capacity`` ids."""
    end = np.asarray([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(tokenizer_path)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts_of(batch)), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        # The worker goes on to other tasks, which need the memory.
        tokenizer.words.clear()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that hold ``counts[n]`` pieces of each length ``n``.

    The capacity is ``len(counts) - 1``. For each threshold t up to half the
    capacity, the dual-feasible function takes pieces over ``capacity - t`` as
    a whole sequence, pieces under t as nothing and the rest at their length.
    The largest bound holds.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    rest = tokens[capacity - t] - np.where(t > 0, tokens[np.maximum(t - 1, 0)], 0)
    return int((whole + -(-rest // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the length used of each sequence.

    Longest pieces first, each goes to the fullest sequence that still has room.
    Open sequences are kept by their free length, with a bit set for each
    length in use, so a fit is found without a search.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = target, used[target]
        used[target] += length
        if left := room - length:
            by_room[left].append(target)
            rooms |= 1 << left
    return sequence, offset, np.asarray(used, np.int64)


def _pack_once(pieces: DataFrame, capacity: int, partition_rows: int, number: int, turn: int) -> DataFrame:
    """Pack ``number`` pieces in partitions of about ``partition_rows``; sequence ids of each turn are their own."""
    parts = max(1, -(-number // partition_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        first = (turn << 56) + (int(group["part"].iloc[0]) << 28)
        gap = len(used) - least_sequences(np.bincount(lengths, minlength=capacity + 1))
        return group.drop(columns="part").assign(
            sequence_id=first + sequence, offset=offset, used=used[sequence], gap=gap)

    part = F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(parts))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, PACKED_SCHEMA)


def _sequences_and_pieces(packed: DataFrame) -> tuple[int, int]:
    return tuple(packed.agg(F.count_if(F.col("offset") == 0), F.count("*")).first())


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, partition_rows: int = 100_000,
                   well_filled: float = 0.98) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the method finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is its end id alone. Repeated rows are packed once each, with
    equal piece columns and a place of their own. A null ``doc_id`` stays null.
    An empty table gives no rows. Returns one row per piece with
    ``sequence_id`` and ``offset``; ``used`` is the length used of its sequence, and ``gap``
    how many sequences the partition that packed it used beyond its lower bound.

    Partitions with a gap exchange the pieces of sequences filled to less than
    ``well_filled``; all others add what is at most half full, one sequence each. This
    goes on until no sequence is saved.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity).withColumn(
        "row", F.monotonically_increasing_id()), "pieces")
    packed = written(_pack_once(pieces, capacity, partition_rows, pieces.count(), 0), "packed")
    loose = ((F.col("gap") > 0) & (F.col("used") < int(well_filled * capacity))) | (F.col("used") <= capacity // 2)
    for turn in itertools.count(1):
        before, number = _sequences_and_pieces(packed.filter(loose))
        if before < 2:
            break
        again = written(_pack_once(
            packed.filter(loose).select(pieces.columns), capacity, partition_rows, number, turn), "repacked")
        if _sequences_and_pieces(again)[0] >= before:
            break
        packed = packed.filter(~loose).unionByName(again)
    return packed.drop("row")
