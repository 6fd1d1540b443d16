"""Language identification by compression.

Each language has a dictionary of raw text. A text compresses best with the
dictionary of its own language, so the smallest size names the language. The
relative distance to the second smallest is the margin; a narrow one marks the
answer as unsure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.llm.frames import slices, texts_of

UNDETERMINED = "und"
PREDICTED_SCHEMA = "doc_id long, lang_pred string, score double, sure boolean"
# Characters compressed at a time: short enough for the dictionary to matter throughout a long text.
BLOCK = 2_000


def language_dictionaries(docs: DataFrame, dictionary_bytes: int = 65_536, texts_each: int = 400) -> dict[str, bytes]:
    """Raw text of each ``lang``, up to ``dictionary_bytes`` bytes.

    Taken from at most ``texts_each`` texts per language, chosen by a hash of
    the text, with an equal share of the bytes for each text. The share starts
    at a hashed place, since many texts begin with the same boilerplate. Rows
    without text or language are not used.
    """
    share = max(64, dictionary_bytes // texts_each)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - 2 * share)).cast("int") + 1
    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", F.xxhash64("text").alias("h"), F.substring("text", start, F.lit(2 * share)).alias("part"))
    spread = (rows.groupBy("lang", F.pmod("h", F.lit(texts_each)).alias("slot"))
              .agg(F.min_by("part", "h").alias("part")))
    found: dict[str, list[str]] = {}
    for row in spread.orderBy("lang", "slot").collect():
        found.setdefault(row["lang"], []).append(row["part"])
    return {lang: _joined(parts, dictionary_bytes) for lang, parts in sorted(found.items())}


def _joined(parts: list[str], size: int) -> bytes:
    share = -(-size // len(parts))
    return "\n".join(part.lower()[:share] for part in parts).encode()[:size]


class CompressionClassifier:
    """Compressed sizes of a text under the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 5):
        self.compressors = {}
        for lang, raw in dictionaries.items():
            shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)

    def classify(self, text: str) -> tuple[str, float]:
        """The language of the smallest size, and by what share the second smallest is larger."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        text = text.lower()
        blocks = [text[i:i + BLOCK].encode("utf-8", "replace") for i in range(0, len(text), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Name the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, rising with the
    margin) and ``sure``, which is false where the margin is under
    ``least_margin``. A text that is null or has no letter is ``und`` with score
    0, as is every text if there are no dictionaries. Equal sizes go to the
    language first in the alphabet. Repeated rows get equal answers, an empty
    table gives no rows, and other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(dictionaries)
        for batch in slices(batches):
            found = [classifier.classify(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([1 - math.exp(-20 * margin) for _, margin in found], pa.float64()),
                 pa.array([lang != UNDETERMINED and margin >= least_margin for lang, margin in found], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "sure"])

    return docs.select("doc_id", "text").mapInArrow(predict, PREDICTED_SCHEMA)
