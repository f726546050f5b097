"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model compiles to a cascade. The *normaliser* is deterministic and rewrites characters and spaces. The *lexicon* is
a trie that reads a piece, writes its id and returns to its root; a character that is no piece has a fallback arc that
writes the ids of its UTF-8 bytes. Composing the cascade with a text gives the lattice of all its segmentations, and
the encoding is the shortest path in the tropical semiring, where weights add along a path and the least sum wins.

In a unigram model an arc weighs its piece's negated score. The scores of a BPE model are merge priorities, and the
path with the best sum of them is not what BPE writes. But a sequence is BPE's exactly if each two neighbours in it are
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE every arc therefore weighs 1, and the
cascade ends in an automaton whose state is the last piece and which has arcs only for the pieces that may follow it.

Texts are encoded where they are read, and nothing is shuffled.
"""

import math
import re
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from starcast.llm.tasks import map_batches
from starcast.llm.tokens import ID_LIST_TYPE, encode_by_part

UNKNOWN_TEXT = " ⁇ "
# How much less likely than the rarest piece a unigram model takes an unknown character to be.
UNKNOWN_PENALTY = 10.0

_MAX_SHARED_PREFIX = 64
# A byte that UTF-8 never uses.
_SPLIT_MARKER = b"\xff"


class Normalizer:
    """The deterministic first stage. The model file holds its character rules as a double-array trie over UTF-8."""

    def __init__(self, model: PieceModel):
        self._model = model
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_size], "<u4"
        ).tolist()
        self._outputs = model.character_map[4 + trie_size :]
        reserved = sorted(
            (
                piece.text
                for piece in model.pieces
                if piece.kind == PieceType.USER_DEFINED
            ),
            key=len,
        )
        self.reserved = (
            re.compile(f"({'|'.join(map(re.escape, reversed(reserved)))})")
            if reserved
            else None
        )

    def _children(self, state: int) -> int:
        unit = self._units[state]
        return state ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def _rewritten(self, text: str) -> str:
        """The text with the longest rule applied at each place."""
        source, target, at = text.encode(), bytearray(), 0
        while at < len(source):
            state = 0
            output = source[at : at + 1]
            end = at + 1
            for place in range(at, len(source)):
                state = self._children(state) ^ source[place]
                if self._units[state] & 0x800000FF != source[place]:
                    break
                if self._units[state] & 0x100:
                    start = self._units[self._children(state)] & 0x7FFFFFFF
                    output = self._outputs[start : self._outputs.index(0, start)]
                    end = place + 1
            target += output
            at = end
        return target.decode()

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._units:
            parts = self.reserved.split(text) if self.reserved else [text]
            text = "".join(
                part if place % 2 else self._rewritten(part)
                for place, part in enumerate(parts)
            )
        if self._model.squeeze_spaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        text = " " * self._model.dummy_prefix + text.replace(SPACE_MARK, " ")
        return text.rstrip(" ") if self._model.squeeze_spaces else text


class _MergeSteps(dict):
    """How BPE builds each piece alone: before every merge its priority and the outermost symbols, and then the end.

    A piece that BPE never builds has no steps.
    """

    def __init__(self, priorities: dict[str, float]):
        self.priorities = priorities

    def __missing__(self, piece: str) -> list[tuple[float, str, str]]:
        symbols, steps = list(piece), []
        while True:
            merges = [
                self.priorities.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            priority = max(merges, default=-math.inf)
            steps.append((priority, symbols[0], symbols[-1]))
            if priority == -math.inf:
                return self.setdefault(piece, [] if merges else steps)
            place = merges.index(priority)
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]


class _BpeState(dict):
    """A state of the BPE automaton: whether each piece may follow ``last``, worked out when composition first asks."""

    __slots__ = ("_last", "_steps")

    def __init__(self, last: str, steps: _MergeSteps):
        self._last, self._steps = last, steps

    def _stay_apart(self, piece: str) -> bool:
        """Replay both pieces' merges in order, the leftmost of equals first, and see if one across them comes up."""
        left = self._steps[self._last]
        right = self._steps[piece]
        on_left = 0
        on_right = 0
        while True:
            (left_priority, _, end), (right_priority, start, _) = (
                left[on_left],
                right[on_right],
            )
            if (
                left_priority
                < self._steps.priorities.get(end + start, -math.inf)
                >= right_priority
            ):
                return False
            if left_priority < right_priority:
                on_right += 1
            elif left_priority > -math.inf:
                on_left += 1
            else:
                return True

    def __missing__(self, piece: str) -> bool:
        return self.setdefault(
            piece,
            bool(self._steps[piece]) and (not self._last or self._stay_apart(piece)),
        )


class Transducer:
    """The compiled cascade of one model. Each task compiles its own on first use."""

    def __init__(self, model: PieceModel):
        self._model = model

    def _pieces(self, *kinds: PieceType) -> dict[str, int]:
        return {
            piece.text: number
            for number, piece in enumerate(self._model.pieces)
            if piece.kind in kinds
        }

    @cached_property
    def _scores(self) -> dict[str, float]:
        return {
            piece.text: piece.score
            for piece in self._model.pieces
            if piece.kind == PieceType.NORMAL
        }

    @cached_property
    def _normalizer(self) -> Normalizer:
        return Normalizer(self._model)

    @cached_property
    def _merge_steps(self) -> _MergeSteps:
        return _MergeSteps(self._scores)

    def _after(self, piece: str) -> _BpeState | None:
        return _BpeState(piece, self._merge_steps) if self._model.is_bpe else None

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(text[1:-1], 16): number
            for text, number in self._pieces(PieceType.BYTE).items()
        }

    @cached_property
    def _unknown(self) -> tuple[int, float]:
        """The id and the weight of a character that is no piece."""
        (number,) = self._pieces(PieceType.UNKNOWN).values()
        return number, UNKNOWN_PENALTY - min(self._scores.values())

    def _lexicon(self, alphabet: set[str]) -> dict:
        """The part of the lexicon that texts over an alphabet can reach.

        A state maps a character to the next state and to the arc, if any, that leads from there back to the root:
        ``(piece, weight, ids, automaton state)``. The ids are last first, since paths are read backwards.
        """
        (unknown_id, unknown_weight), best_score = self._unknown, max(
            0.0, *self._scores.values()
        )
        outputs = {}
        for character in alphabet:
            ids = (
                [self._byte_ids[byte] for byte in reversed(character.encode())]
                if self._byte_ids
                else [unknown_id]
            )
            outputs[character] = unknown_weight, ids
        for piece, number in self._pieces(
            PieceType.NORMAL, PieceType.USER_DEFINED
        ).items():
            if alphabet.issuperset(piece):
                outputs[piece] = -self._scores.get(
                    piece, len(piece) * best_score - 0.1
                ), [number]
        root: dict = {}
        for piece, (weight, ids) in sorted(outputs.items()):
            state = root
            for character in piece[:-1]:
                state, _ = state.setdefault(character, ({}, None))
            state[piece[-1]] = {}, (
                piece,
                1 if self._model.is_bpe else weight,
                ids,
                self._after(piece),
            )
        return root

    def _shortest_paths(self, words: list[str]) -> pa.ListArray:
        """Compose with each word in turn. What is known about the prefix shared with the word before is kept.

        After each character a column holds the lexicon states in the middle of a piece, each with the shortest path
        ``(weight, automaton state, last ids, path before)`` up to where that piece began. The root comes last.
        """
        root = self._lexicon(set("".join(words)))
        frozen = self._frozen
        columns = [[(root, (0, self._after(""), [], None))]]
        shared = ""
        output, offsets = array("i"), array("i", [0])
        for word in words:
            while not word.startswith(shared):
                shared = shared[:-1]
                columns.pop()
            column = columns[-1]
            for character in word[len(shared) :]:
                following, least, shortest = [], math.inf, None
                for state, path in column:
                    if character in state:
                        state, arc = state[character]
                        if state:
                            following.append((state, path))
                        if (
                            arc
                            and path[0] + arc[1] < least
                            and (path[1] is None or path[1][arc[0]])
                        ):
                            _, weight, ids, after = arc
                            least = path[0] + weight
                            shortest = least, after, ids, path
                following.append((root, shortest))
                column = following
                if len(columns) <= _MAX_SHARED_PREFIX:
                    columns.append(column)
            shared = word[:_MAX_SHARED_PREFIX]
            backwards = []
            path = column[-1][1]
            while path:
                backwards += path[2]
                path = path[3]
            output.extend([frozen[word]] if word in frozen else backwards[::-1])
            offsets.append(len(output))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(output))

    @cached_property
    def _frozen(self) -> dict[str, int]:
        """The pieces that BPE takes as they are and never merges."""
        return self._pieces(PieceType.USER_DEFINED) if self._model.is_bpe else {}

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        order = pc.sort_indices(words)
        ordered = words.take(order).cast(pa.string()).to_numpy(False).tolist()
        return self._shortest_paths(ordered).take(pc.sort_indices(order))

    @cached_property
    def _spans_words(self) -> bool:
        return any(
            " " in text.lstrip(" ")
            for text in self._pieces(PieceType.NORMAL, PieceType.USER_DEFINED)
        )

    @cached_property
    def _spans_lines(self) -> bool:
        return any(
            "\n" in text
            for text in self._pieces(PieceType.NORMAL, PieceType.USER_DEFINED)
        )

    def _with_cuts(self, text: str) -> bytes:
        """The normalised text in UTF-8, cut wherever every path has to pass through the root."""
        normal = self._normalizer(text)
        parts = map(
            str.encode,
            self._normalizer.reserved.split(normal) if self._frozen else [normal],
        )
        if not self._spans_words:
            parts = (
                part.replace(b" ", _SPLIT_MARKER + b" ").replace(
                    b" " + _SPLIT_MARKER, b" "
                )
                for part in parts
            )
        utf8 = _SPLIT_MARKER.join(parts)
        return (
            utf8
            if self._spans_lines
            else utf8.replace(b"\n", _SPLIT_MARKER + b"\n" + _SPLIT_MARKER)
        )

    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        return pc.split_pattern(
            pa.array([self._with_cuts(text.as_py()) for text in texts], pa.binary()),
            _SPLIT_MARKER,
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text. Without byte fallback, a run of unknown characters is one unknown id."""
        encoded = encode_by_part(texts, self._words, self._encode_words)
        if self._byte_ids:
            return encoded
        lists = (ids.values.to_numpy() for ids in encoded)
        return pa.array(
            [
                ids[(ids != self._unknown[0]) | (np.diff(ids, prepend=-1) != 0)]
                for ids in lists
            ],
            ID_LIST_TYPE,
        )

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The inverted lexicon: the UTF-8 bytes that each id writes, and last those of an id that is none."""

        def surface(text: str, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(text[1:-1], 16)])
            return (
                {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}
                .get(kind, text)
                .encode()
            )

        surfaces = [surface(piece.text, piece.kind) for piece in self._model.pieces]
        return pa.array([*surfaces, UNKNOWN_TEXT.encode()])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that the normaliser put first."""
        model, size = self._model, len(self._model.pieces)
        ids = np.where((ids >= 0) & (ids < size), ids, size)
        parts, n_dropped = self._surfaces.take(ids), 0
        for number, part in (
            zip(ids, parts) if model.dummy_prefix or model.squeeze_spaces else ()
        ):
            prefixed = bool(number < size and model.pieces[number].text.startswith(" "))
            n_dropped += prefixed
            if len(part.as_py()) > prefixed or (prefixed and not model.squeeze_spaces):
                break
        return (
            parts.buffers()[2]
            .to_pybytes()[n_dropped : parts.total_values_length]
            .decode(errors="replace")
        )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add to every row ``ids``, the SentencePiece encoding of its whole ``text``, without begin or end marks.

    A null or empty text has no ids. Of equally short paths the one with the longer last piece wins. Repeated rows are
    each encoded, an empty table stays empty, and other columns pass through, except that ``ids`` is replaced.
    """
    transducer = Transducer(PieceModel.read(model_path))
    return docs.withColumn("ids", map_batches("text", transducer.encode, ID_LIST_TYPE))


def decode_pieces(docs: DataFrame, model_path: str, name: str = "text") -> DataFrame:
    """Add, or replace, the column ``name`` with the text of ``ids``.

    That is the normalised text: for a model without character rules the original, except that ``▁`` has become a
    space. Null or empty ``ids`` give the empty text, and a null or foreign id reads as the unknown piece.
    """
    transducer = Transducer(PieceModel.read(model_path))

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = (
            (
                transducer.decode(ids.values.fill_null(-1).to_numpy())
                if ids.is_valid
                else ""
            )
            for ids in rows
        )
        return pa.array(texts, pa.string(), size=len(rows))

    return docs.withColumn(name, decode("ids"))
