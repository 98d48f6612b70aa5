"""SentencePiece encoding and decoding by a streaming Viterbi search.

The vocabulary is a byte-pair model: its merge rules split a text in exactly one way. A
split is that one if and only if every two neighboring pieces, merged on their own, stay
those two pieces. So the search keeps one backpointer for each boundary, to the piece
that ends there and gets along with the piece before it, and needs no view of the whole
text: a piece reaches back ``max_piece`` characters at most. As soon as the backpointers of
all boundaries in that window lead to one common boundary, the ids before it are final
and are handed out, so a text of any length is encoded in a small moving window.

No piece continues after a word, so words converge at their ends. Their ids are kept in a
bounded table, since a few words make up most of a corpus.

Ids equal those of the SentencePiece library for the same model.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.common import in_stored_order, list_array, shared_bytes, texts, tokenizer_file
from addrkit.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Words with the spaces before them: runs of letters and digits, or of other signs, raised
# digits among them; else everything up to the next space. Whether two characters are cut
# apart depends on these two alone.
WORDS = (re.compile(f"{SPACE}*[^\\W_¹²³]+|{SPACE}*(?:[_¹²³]|[^{SPACE}\\w])+|{SPACE}+"),
         re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"))
# Entries kept per worker: words with their ids, in each of two generations; pairs of pieces
# with their verdict, and as many beginnings of words, up to BEGINNING characters long.
BEGINNING = 8
KEEP_WORDS = 220_000
KEEP_PAIRS = 200_000


class Encoder:
    """Encodes and decodes with one byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        v = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(v.get_piece_size())
        self.byte_ids = {int(v.id_to_piece(i)[1:-1], 16): i for i in size if v.is_byte(i)}
        special = {i for i in size if v.is_byte(i) or v.is_control(i) or v.is_unknown(i)}
        self.ids = {v.id_to_piece(i): i for i in size if i not in special}
        self.score = {p: v.get_score(i) for p, i in self.ids.items()}
        self.max_piece = max(map(len, self.ids))
        # Endings of pieces: where a text's ending is none of them, no longer piece ends.
        self.endings = {p[i:] for p in self.ids if len(p) > 1 for i in range(len(p))}
        # The finest way to cut texts into words that cuts no piece.
        whole = (w for w in WORDS if all(w.fullmatch(p) for p in self.ids))
        self.words = next(whole, None)
        if len(self.byte_ids) != 256 or not self.words:
            raise ValueError("needs byte fallback and pieces that end with their word")
        self.raw = [(v.id_to_piece(i).replace(SPACE, " ").encode() if i not in special else b"")
                    for i in size]
        for b, i in self.byte_ids.items():
            self.raw[i] = bytes([b])
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.begun: dict[str, str] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the merge rules: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stable(self, pair: tuple[str, str]) -> bool:
        """Whether two neighboring pieces stay as they are; the left is empty at the start."""
        if len(self.pairs) >= KEEP_PAIRS:
            self.pairs.clear()
        fits = self.pairs[pair] = self.merged(pair[0] + pair[1]) == [p for p in pair if p]
        return fits

    def stream(self, text: str):
        """Yield the pieces of ``text`` as soon as they are final."""
        ids, endings, verdicts, longest = self.ids, self.endings, self.pairs, self.max_piece
        before = ""   # the last piece handed out
        last = [""]   # the piece that ends at each boundary since then
        start = 0     # where in the text the first of these boundaries lies
        # Many words begin alike: the last piece of a short beginning is looked up.
        for end in range(1, min(BEGINNING, len(text)) + 1):
            piece = self.begun.get(text[:end])
            if piece is None:
                break
            last.append(piece)
        for end in range(len(last), len(text) + 1):
            for begin in range(end - 1, start - 1, -1):
                piece = text[begin:end]
                if piece in ids or begin == end - 1:
                    pair = (last[begin - start] or before, piece)
                    fits = verdicts.get(pair)
                    if fits or fits is None and self.stable(pair):
                        last.append(piece)
                        if end <= BEGINNING:
                            self.remember(text[:end], piece)
                        break
                if piece not in endings:
                    raise AssertionError(f"no piece ends at {end} of {text!r}")
            if len(last) > 4 * longest:
                alive = set(range(len(last) - longest, len(last)))
                while len(alive) > 1:
                    b = max(alive)
                    alive.remove(b)
                    alive.add(b - len(last[b]))
                final = alive.pop()
                if final:
                    yield from self.path(last, final)
                    before, start = last[final], start + final
                    last = ["", *last[final + 1:]]
        yield from self.path(last, len(last) - 1)

    def remember(self, beginning: str, piece: str) -> None:
        if len(self.begun) >= KEEP_PAIRS:
            self.begun.clear()
        self.begun[beginning] = piece

    @staticmethod
    def path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word)
        if ids is None:
            found: list[int] = []
            for piece in self.stream(word):
                found += [self.ids[piece]] if piece in self.ids else map(self.byte_ids.get, piece.encode())
            ids = tuple(found)
        if len(self.known) >= KEEP_WORDS:
            self.older, self.known = self.known, {}
        if len(word) <= 4 * self.max_piece:
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        known, out = self.known, []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            out += known.get(word) or self.word_ids(word)
        return np.array(out, np.int32)

    def decode(self, ids) -> str | None:
        if ids is None:
            return None
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The worker's encoder for a model, kept between batches."""
    return Encoder(model)


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``: null for a null text, empty for an empty one."""
    model = shared_bytes(docs.sparkSession, model_path or tokenizer_file(MODEL_FILE))

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        return list_array(map(encoder(model.value).encode, texts(text)), pa.int32())

    return docs.withColumn("piece_ids", ids("text"))


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text its ``piece_ids`` stand for.

    Gives back every text exactly, except that the sign U+2581, which stands for a space
    in the vocabulary, comes back as a space. Byte pieces that form no valid UTF-8 give
    U+FFFD; control pieces give nothing.
    """
    model = shared_bytes(encoded.sparkSession, model_path or tokenizer_file(MODEL_FILE))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array(map(encoder(model.value).decode, texts(ids)), pa.string())

    return encoded.withColumn("decoded", text("piece_ids"))


def encode_stage(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's id, source and language with its token ids, in the stored order.

    ``docs`` is a stored table. ``position`` is a document's place in it, from 0: sort by it
    to read the result in order.
    """
    docs = in_stored_order(docs.select("doc_id", "source", "lang", "text"))
    return encode(docs).select("doc_id", "source", "lang", "piece_ids",
                               F.size("piece_ids").alias("n_pieces"), "position")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text.

    Each text is decoded right after it is encoded, so its ids make one way to the JVM.
    """
    model = shared_bytes(spark, tokenizer_file(MODEL_FILE))

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def there_and_back(text: pa.Array) -> pa.Array:
        e, same = encoder(model.value), []

        def checked():
            for t in texts(text):
                ids = e.encode(t)
                same.append(ids is None or e.decode(ids.tolist()) == t)
                yield ids

        return pa.StructArray.from_arrays([list_array(checked(), pa.int32()), pa.array(same, pa.bool_())],
                                          names=["piece_ids", "restored"])

    docs = read_table(spark, data_dir, "documents").select("doc_id", there_and_back("text").alias("e"))
    return docs.select("doc_id", "e.piece_ids", F.size("e.piece_ids").alias("n_pieces"), "e.restored")
