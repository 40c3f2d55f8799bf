"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges of a rank file are compiled into a transducer that reads bytes and
emits token ids. Of a prefix of the input only its last token can still
change, and which one it is follows from the tokens before it: a token may
follow another exactly if the merges, applied to the two together, leave them
apart. A later token can only start where the bytes since then are the head of a
token, so the lookahead is bounded: tokens are emitted as soon as all such places
agree on them. A state is the last token that is certain and the bytes read since.
States and transitions are made when inputs have asked for them several times; what
follows on a rarer transition is searched token by token instead, for most new words
never come again.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.blocks import in_small_batches, text_blocks

# Contractions, words, numbers and other signs, each with a leading space, and
# runs of white space: the split of the 50k byte-level vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# Bounds of what a worker remembers.
MAX_STATES = 50_000
MAX_PAIRS = 400_000
MAX_STRETCHES = 300_000
# A transition is made when it is asked for this many times.
VISITS = 20
# What a run of bytes can be: a token, the head of a longer one, or both.
TOKEN, HEAD = 1, 2
DECODE_TOKENS = 1 << 16
# A space before more white space or at the end, which the split may join to its left.
WIDE_SPACE = regex.compile(r" (?:\p{White_Space}|\Z)").search


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 token, space, id per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class State:
    """Where the transducer stands: the last certain token, the bytes read since,
    the length of the last token up to each of their positions, and the positions
    where a later token may start."""

    __slots__ = ("left", "read", "lasts", "live", "steps", "end")

    def __init__(self, left: bytes, read: bytes, lasts: tuple[int, ...], live: list[int]):
        self.left, self.read, self.lasts, self.live = left, read, lasts, live
        # A number counts the visits of a transition that is not made yet.
        self.steps: dict[int, tuple[State, tuple[int, ...]] | int] = {}
        self.end: tuple[int, ...] | None = None

    def path(self, at: int) -> list[bytes]:
        """Tokens from the last certain one up to position ``at``."""
        tokens = []
        while at > 0:
            start = at - self.lasts[at]
            tokens.append(self.read[start:at])
            at = start
        return tokens[::-1]


class Transducer:
    """Merges as states that read a byte and emit the ids that became certain."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.kinds = dict.fromkeys(ranks, TOKEN)
        for token in ranks:
            for size in range(1, len(token)):
                self.kinds[token[:size]] = self.kinds.get(token[:size], 0) | HEAD
        self.grow_tree()
        self.joined: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def grow_tree(self) -> None:
        """All tokens as a tree of bytes. A node's entry -1 is the longest token on the way
        to it, and ``shorter`` gives the next shorter token at the same place."""
        self.tree: dict[int, dict | bytes] = {}
        self.shorter: dict[bytes, bytes] = {}
        for token in sorted(self.ranks, key=len):
            node, longest = self.tree, b""
            for byte in token:
                node = node.setdefault(byte, {})
                longest = node.get(-1, longest)
            node[-1], self.shorter[token] = token, longest
        nodes = [(self.tree, b"")]
        while nodes:
            node, longest = nodes.pop()
            longest = node.setdefault(-1, longest)
            nodes += [(below, longest) for byte, below in node.items() if byte >= 0]

    def reset(self) -> None:
        self.start = State(b"", b"", (0,), [0])
        self.after_emission: dict[tuple[bytes, bytes], State] = {}
        self.count = 0

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Apply the merges to a short input, lowest rank and leftmost first, until only
        ``parts_left`` parts are left or none can be merged."""
        rank_of, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i:i + 2], none) for i in range(len(data) - 1)]
        while len(ranks) >= parts_left and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
        return parts

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that the last merge of a token joins, twice the token for a single
        byte, and nothing for a token that no merges lead to."""
        if token not in self.joined:
            parts = self.merged(token, 2)
            self.joined[token] = (token, token) if len(token) == 1 else \
                tuple(parts) if len(parts) == 2 else None
        return self.joined[token]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merges leave two tokens side by side apart. Undoes the merges of both from
        the last one on, and looks whether what then meets would have been joined before the
        next merge came."""
        if not (self.halves(left) and self.halves(right)):
            return False
        ranks = self.ranks
        limit, first, second = len(ranks), ranks[left], ranks[right]
        while True:
            if ranks.get(left + right, limit) < limit:
                return False
            undo_left = len(left) > 1 and (first > second or len(right) == 1)
            if undo_left:
                limit, left = first, self.halves(left)[1]
                first = ranks[left]
            elif len(right) > 1:
                # Of equal merges the left one comes first.
                limit, right = second + 1, self.halves(right)[0]
                second = ranks[right]
            else:
                return True

    def may_follow(self, left: bytes, right: bytes) -> bool:
        key = (left, right)
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) >= MAX_PAIRS:
                self.apart.clear()
            known = self.stay_apart(left, right) if left else self.halves(right) is not None
            self.apart[key] = known
        return known

    def extend(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The step for a byte that this state has met several times."""
        left, read, lasts = state.left, state.read + bytes((byte,)), state.lasts
        size, last, live, sure = len(read), 0, [], []
        for start in state.live:
            token = read[start:]
            kind = self.kinds.get(token, 0)
            if not last and kind & TOKEN and self.may_follow(
                    read[start - lasts[start]:start] if start else left, token):
                last = size - start
            if kind & HEAD:
                live.append(start)
        following = State(left, read, (*lasts, last or 1), [*live, size])
        if following.live[0]:
            following, sure = self.emit(following)
        self.count += 1
        step = state.steps[byte] = following, tuple([self.ranks[token] for token in sure])
        return step

    def emit(self, state: State) -> tuple[State, list[bytes]]:
        """Split off the tokens on which every way to go on agrees."""
        sure = []
        for tokens in zip(*map(state.path, state.live)):
            if any(token != tokens[0] for token in tokens):
                break
            sure.append(tokens[0])
        if not sure:
            return state, sure
        cut = sum(map(len, sure))
        left, read = sure[-1], state.read[cut:]
        rest = self.after_emission.get((left, read))
        if rest is None:
            rest = self.after_emission[left, read] = State(
                left, read, (0, *state.lasts[cut + 1:]), [at - cut for at in state.live])
        return rest, sure

    def search(self, left: bytes, data: bytes) -> list[int]:
        """Ids of all ``data`` that follows the token ``left``: the longest token that may
        follow comes first, and where none may, the one before gives way to a shorter one.
        Each place is reached in one way only, so none is tried twice."""
        tree, shorter, known, at, path = self.tree, self.shorter, self.apart.get, 0, [left]
        while at < len(data):
            node = tree
            for byte in data[at:]:
                if byte not in node:
                    break
                node = node[byte]
            token = node[-1]
            while True:
                follows = known((path[-1], token))
                if self.may_follow(path[-1], token) if follows is None else follows:
                    break
                token = shorter[token]
                while not token:
                    token = path.pop()
                    at -= len(token)
                    token = shorter[token]
            path.append(token)
            at += len(token)
        return [self.ranks[token] for token in path[1:]]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if self.count > MAX_STATES:
            self.reset()
        state, ids = self.start, []
        for at, byte in enumerate(piece):
            step = state.steps.get(byte, 1)
            if step.__class__ is int:
                if step < VISITS:
                    state.steps[byte] = step + 1
                    return ids + self.search(state.left, state.read + piece[at:])
                step = self.extend(state, byte)
            state, sure = step
            if sure:
                ids += sure
        if state.end is None:
            state.end = tuple(self.ranks[token] for token in state.path(len(state.read)))
        return [*ids, *state.end]


class Encoder(dict):
    """Ids of stretches of text as little-endian 32-bit integers, remembered.

    The split never joins a single space to what stands before it, so a text
    without longer white space around spaces is cut there first, and the ids of
    each stretch between two spaces are looked up. When much is remembered, only
    what is used again stays.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.transducer = Transducer(ranks)
        # Only characters with the White_Space property are white space.
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")
                                    .replace(r"\S", r"\P{White_Space}")).findall

    def word(self, piece: str) -> bytes:
        """Ids of one piece of the split; the same word stands beside many signs."""
        ids = self.words.get(piece)
        if ids is None:
            ids = array("I", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) < 64:
                self.words[piece] = ids
        return ids

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            ids = b"".join(map(self.word, self.pieces(stretch)))
        if len(stretch) < 64:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MAX_STRETCHES:
            self.older = dict(self)
            self.clear()
            self.words.clear()
        if WIDE_SPACE(text):
            return self.__missing__(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


class Decoder:
    """Text of a stream of ids. A character whose bytes lie in several tokens
    appears when its last byte has arrived; invalid bytes become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        """The tokens' bytes, gathered from one array of all tokens."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shifts = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[shifts + np.arange(len(shifts))].tobytes()

    def stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for some in ids:
            yield machine.decode(self.joined(some))
        yield machine.decode(b"", final=True)

    def decode(self, ids: bytes) -> str:
        values = np.frombuffer(ids, "<u4")
        return "".join(self.stream(values[i:i + DECODE_TOKENS]
                                   for i in range(0, len(values), DECODE_TOKENS)))


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> tuple[Encoder, Decoder]:
    """One per Python worker, so tasks share what earlier ones compiled."""
    table = read_ranks(ranks)
    return Encoder(table, pattern), Decoder(table)


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                 pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """``key, token_ids`` of every row: ids as little-endian 32-bit integers.

    ``ranks`` is the content of a rank file. A null or empty text has no ids.
    Repeated rows give repeated results; other columns play no part. Texts are
    encoded whole, each task holding a few megabytes of them at a time. With
    ``decoded``, a column of that name holds the text that the ids give again, made
    by the same worker.
    """
    def run(batches):
        encoder, decoder = _codec(ranks, pattern)
        for block in text_blocks(batches, "text"):
            ids = [encoder.encode(t or "") for t in block.column("text").to_pylist()]
            columns = {"key": block.column("key"), "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(decoder.decode, ids), pa.string())
            yield pa.record_batch(columns)

    rows = in_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, token_ids binary" + (", decoded string" if decoded else "")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: bytes, key: str = "doc_id",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``key, token_ids, decoded`` for rows made by :func:`encode_texts`."""
    def run(batches):
        _, decoder = _codec(ranks, pattern)
        for block in text_blocks(batches, "token_ids"):
            texts = [decoder.decode(ids or b"") for ids in block.column("token_ids").to_pylist()]
            yield pa.record_batch([*block.columns, pa.array(texts, pa.string())],
                                  names=["key", "token_ids", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), "token_ids")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, token_ids binary, decoded string") \
        .withColumnRenamed("key", key)
