"""SentencePiece encoding and decoding using Viterbi search over an Aho-Corasick automaton.

The automaton scans the text once, following output links to emit every piece that ends at each
position. Each match relaxes that position's best score, and backtracking recovers the best path.

In a unigram model, a transition's score is the piece's log probability. BPE scores are merge ranks,
which cannot meaningfully be summed. However, a sequence of pieces is the BPE encoding if and only
if every adjacent pair re-encodes to itself, so a BPE transition scores 0 for such a pair and
negative infinity otherwise. Both model types produce the same ids as SentencePiece.
"""

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import compress, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fairstream.llm.components import contract_to_stars
from fairstream.llm.rows import cache_per_worker, apply_row_udf, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# The space marker used in model files, and the decoded text of the unknown token.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Maximum entries in each per-worker cache (one for words, one for piece pairs).
MEMO_ENTRIES = 500_000

# Longer words rarely repeat, so they are not cached.
MEMO_WORD_CHARS = 32


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, with ids and scores keyed by piece text.

    ``byte_ids`` holds the ids of the 256 byte fallback tokens used to encode unknown characters. If
    it is empty, each run of unknown characters is encoded as ``unknown_id``.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    prefix: str


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only unigram and BPE models are supported. Models that normalise their input or need special
    handling for some pieces raise ``ValueError``, since tokenization would differ from training.
    """
    model_path = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(model_path.read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError("models that normalise their input are not supported")

    ids, scores, byte_ids = {}, {}, {}
    for piece_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(SPACE_MARK, " ")
        if entry.type == piece_types.NORMAL:
            ids[piece], scores[piece] = piece_id, entry.score
        elif entry.type == piece_types.BYTE:
            byte_ids[int(piece.strip("<>"), 16)] = piece_id
        elif entry.type not in (piece_types.CONTROL, piece_types.UNKNOWN):
            raise ValueError("user-defined and unused pieces are not supported")
    if any(" " in piece.lstrip(" ") or not ids.keys() >= set(piece) for piece in ids):
        raise ValueError(
            "pieces that span words or hold unknown characters are not supported"
        )
    return PieceModel(
        ids,
        scores,
        [byte_ids[byte] for byte in sorted(byte_ids)],
        trainer.unk_id,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        prefix=" " if normalizer.add_dummy_prefix else "",
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` for the full ``text`` and a ``round_trip`` flag for lossless decoding.

    With byte fallback, all valid text round-trips exactly. To guarantee this, a literal U+2581 is
    encoded as bytes, whereas SentencePiece treats it as a space. Ties between paths go to the one
    with the longer last piece. Null text yields nulls and empty text yields an empty array. Rows
    are encoded independently, so null ids, duplicate rows and empty DataFrames pass through.
    """
    get_tokenizer = _broadcast_tokenizer(docs, model)

    def encode_and_check(text_bytes: bytes | None) -> tuple:
        if text_bytes is None:
            return None, None
        text = text_bytes.decode(errors="surrogateescape")
        ids = get_tokenizer().encode(text)
        return ids, get_tokenizer().decode(ids) == text

    schema = "token_ids array<int>, round_trip boolean"
    return with_struct_fields(
        docs, apply_row_udf(encode_and_check, schema, F.col("text").cast("binary"))
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``. A null array yields null and an empty array ``""``.

    Null, control and out-of-vocabulary ids are ignored.
    """
    get_tokenizer = _broadcast_tokenizer(rows, model)

    def decode_ids(ids: list[int] | None) -> str | None:
        return None if ids is None else get_tokenizer().decode(ids)

    return rows.withColumn(
        "text", apply_row_udf(decode_ids, "string", F.array_compact("token_ids"))
    )


class Tokenizer:
    """Encodes and decodes individual texts with a ``PieceModel``.

    The caches hold no reference back to the tokenizer, so they are freed as soon as it is released.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._words = _build_pretokenizer_pattern(model.ids)
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._surfaces = _surfaces(model)
        search = _ViterbiSearch(model, self._pieces)
        self._packed_ids = _BoundedCache(
            lambda word: array("i", search.ids(word)).tobytes()
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids, without BOS or EOS tokens."""
        words = self._words.findall(self._model.prefix + text) if text else []
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, words)), np.intc
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ``ids`` to text."""
        parts = self._surfaces[
            np.asarray(ids, dtype=np.int64).clip(-1, len(self._surfaces) - 1)
        ]
        text = b"".join(parts.tolist()).decode(errors="replace")
        first_id = next(compress(ids, parts), None)
        return (
            text.removeprefix(self._model.prefix) if first_id in self._pieces else text
        )


class _ViterbiSearch:
    """Viterbi segmentation driven by an Aho-Corasick automaton over the vocabulary."""

    def __init__(self, model: PieceModel, pieces: dict[int, str]):
        self._model, self._pieces = model, pieces
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in model.ids.items():
            transition_score = 0.0 if model.is_bpe else model.scores[piece]
            self._automaton.add_word(piece, (piece_id, len(piece), transition_score))
        self._automaton.make_automaton()
        self._may_follow = _BoundedCache(
            partial(_is_valid_bpe_pair, pieces, model.scores)
        )

    def ids(self, word: str) -> list[int]:
        """Encode a word: optional leading spaces, then all known or all unknown characters."""
        model = self._model
        if word[-1] in model.ids:
            return self._best_path(word)
        unknown_chars = word.lstrip(" ")
        space_ids = self._best_path(word.removesuffix(unknown_chars))
        if not model.byte_ids:
            return [*space_ids, model.unknown_id]
        return space_ids + [
            model.byte_ids[byte]
            for byte in unknown_chars.encode(errors="surrogateescape")
        ]

    def _best_path(self, word: str) -> list[int]:
        # Index i holds the best path ending at character i (inclusive); -1 is the start state.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_id = [None] * (len(word) + 1)
        is_unigram = not self._model.is_bpe
        is_valid_pair = self._may_follow
        for end, (piece_id, length, score) in self._automaton.iter(word):
            path_score = best_scores[end - length] + score
            # A valid piece must exist and single characters are emitted last, so skip their check.
            if path_score > best_scores[end] and (
                is_unigram
                or length == 1
                or is_valid_pair[last_id[end - length], piece_id]
            ):
                best_scores[end], last_id[end] = path_score, piece_id
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_id[end])
            end -= len(self._pieces[last_id[end]])
        return ids[::-1]


def _is_valid_bpe_pair(
    pieces: dict[int, str], scores: dict[str, float], pair: tuple[int | None, int]
) -> bool:
    """Check whether BPE merges (highest score first, leftmost on ties) reproduce the pair."""
    original = [pieces[piece_id] for piece_id in pair if piece_id is not None]
    symbols = list("".join(original))
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -math.inf:
            break
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return symbols == original


class _BoundedCache(dict):
    """A memoization cache that stores results for short keys only and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MEMO_WORD_CHARS:
            self[key] = result
        return result


def _broadcast_tokenizer(rows: DataFrame, model: PieceModel) -> Callable[[], Tokenizer]:
    return cache_per_worker(
        rows.sparkSession, lambda *fields: Tokenizer(PieceModel(*fields)), *model
    )


def _surfaces(model: PieceModel) -> np.ndarray:
    """Build the id-to-bytes lookup table, with an empty final entry for out-of-range ids."""
    bytes_by_id = {piece_id: piece.encode() for piece, piece_id in model.ids.items()}
    bytes_by_id.update(
        (piece_id, bytes([byte])) for byte, piece_id in enumerate(model.byte_ids)
    )
    bytes_by_id[model.unknown_id] = UNKNOWN_TEXT.encode()
    return np.array(
        [bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 2)],
        dtype=object,
    )


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text where no piece can span, so words can be encoded separately.

    Characters that are adjacent in any piece form connected components, such as the Latin letters.
    A word is optional leading spaces followed by a run from one component, a run of unknown
    characters, or any other single character.
    """
    edges = {pair for piece in pieces for pair in pairwise(map(ord, piece.lstrip(" ")))}
    roots = dict(
        contract_to_stars(
            np.array(list(edges), dtype=np.int64).reshape(-1, 2).T
        ).T.tolist()
    )
    components = defaultdict(str)
    for codepoint in sorted({codepoint for pair in edges for codepoint in pair}):
        components[roots.get(codepoint, codepoint)] += chr(codepoint)
    alphabet = "".join(piece for piece in pieces if len(piece) == 1)
    patterns = [
        f"[{re.escape(chars)}]+"
        for chars in sorted(components.values(), key=len, reverse=True)
    ]
    patterns += [f"[^ {re.escape(alphabet)}]+", "[^ ]"]
    return re.compile(f" *+(?:{'|'.join(patterns)})| +")
