"""Token counts of whole texts under a SentencePiece vocabulary.

Most texts are encoded at once. A huge text is encoded in overlapping chunks,
so that memory follows the chunk and not the text. Neighbouring chunks are
spliced at a character boundary that is proven stable: no piece of the
vocabulary spans the two characters around it, so no merge can ever cross it,
and the tokens on either side are those of the whole text. If an overlap has no
such boundary that both chunks also cut at, the overlap is doubled; at worst it
reaches the end of the text.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from stockpile.llm.text import encoded, map_batches

CHUNK = 32_768
OVERLAP = 512
BLANK = "▁"  # how pieces write a space


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._chunk, self._overlap = chunk, overlap
        size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(size)]
        joined = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}
        self._joined = joined | {pair.replace(BLANK, " ") for pair in joined}
        # Characters that a token covers: a byte token covers one if it starts a character.
        self._width = np.array([len(piece) for piece in pieces])
        for i in filter(self._model.is_byte, range(size)):
            self._width[i] = not 0x80 <= int(pieces[i][3:5], 16) < 0xC0

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        counts = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if len(text) <= self._chunk]
        for i, ids in zip(short, self._model.encode([texts[i] for i in short], num_threads=1)):
            counts[i] = len(ids)
        for i, text in enumerate(texts):
            if len(text) > self._chunk:
                counts[i] = self._count_spliced(text)
        return counts

    def _ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[start:end]`` end, as positions in ``text``."""
        ids = self._model.encode(text[start:end])
        return start - 1 + np.cumsum(self._width[ids])  # the encoder puts a blank before its input

    def _splice(self, text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
        """A proven boundary strictly inside ``start`` to ``end`` at which both chunks cut."""
        for at in np.intersect1d(left, right).tolist():
            if start < at < end and text[at - 1 : at + 1] not in self._joined:
                return at
        return None

    def _count_spliced(self, text: str) -> int:
        total, begin, start, end = 0, 0, 0, self._chunk
        ends = self._ends(text, start, end)
        while end < len(text):
            overlap, at = self._overlap, None
            while at is None:
                # The next chunk starts inside this one; a wider overlap moves this chunk's end, too.
                following = max(end - self._overlap, begin + 1)
                stop = min(following + max(self._chunk, 2 * overlap), len(text))
                if overlap > self._overlap:
                    end = min(following + overlap, len(text))
                    ends = self._ends(text, start, end)
                    if end == len(text):
                        return total + int((ends > begin).sum()) if begin else len(ends)
                ahead = self._ends(text, following, stop)
                at = self._splice(text, ends, ahead, following, end)
                overlap *= 2
            total += int(((ends > begin) & (ends <= at)).sum()) if begin else int((ends <= at).sum())
            begin, start, end, ends = at, following, stop, ahead
        return total + (int((ends > begin).sum()) if begin else len(ends))


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of the vocabulary at ``path``, loaded once per Python process."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    ``vocabulary`` is the path of a SentencePiece model that every executor can open.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        tokens = np.array(token_counter(vocabulary).count(texts), np.int64)
        n_bytes = pa.array([len(encoded(text)) for text in texts], pa.int64())
        columns = [batch.column("doc_id"), n_bytes, pa.array(tokens), pa.array(tokens > limit)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return map_batches(documents.select("doc_id", "text"), count, schema)
