"""Byte-pair encoding (BPE) as a finite-state transducer, with a streaming decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). This defines a nondeterministic
transducer over token boundaries, which is determinised lazily: a state represents all candidate tokenizations that
are still viable, and a token is emitted once they all start with it. The lookahead is bounded by the vocabulary, not
by the text.
"""

import base64
import math
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from rollmatch.llm.arrays import to_flat_bytes

type Tokens = tuple[int, ...]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class Vocabulary:
    """Byte-level BPE ranks, compiled into the merge rule that produces each token. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.reachable = {byte: ranks[byte] for byte in _SINGLE_BYTES}
        self._halves: dict[int, tuple[int, int]] = {}
        for token in sorted(ranks, key=ranks.get):
            if merge_pair := _find_last_merge(token, ranks):
                if not all(part in self.reachable for part in merge_pair):
                    raise ValueError(f"Token {token!r} ranks before one of its halves")
                self._halves[ranks[token]] = ranks[merge_pair[0]], ranks[merge_pair[1]]
                self.reachable[token] = ranks[token]
        self._merged = {merge_pair: token for token, merge_pair in self._halves.items()}
        self.beginnings = {
            token[:length]
            for token in self.reachable
            for length in range(1, len(token))
        }
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        id_to_bytes = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                }
            )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same two tokens.

        Their merges are undone in reverse order. At each step, the two parts at the boundary must not have a merge
        that precedes the one that consumed either part. Among equal ranks, the leftmost merge is applied first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def spell(self, ids: np.ndarray | list[int]) -> bytes:
        """Decode token ids to their concatenated bytes."""
        token_bytes = self._spellings.take(pa.array(ids, pa.int32()))
        if token_bytes.null_count:
            raise IndexError("An id is not in the vocabulary")
        return to_flat_bytes(token_bytes)[0].tobytes()


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Run BPE on the token's bytes and return the last pair merged, or ``None`` if no merge produces the token."""
    parts = [_SINGLE_BYTES[byte] for byte in token]
    while len(parts) > 2:
        rank, idx = min(
            (ranks.get(left + right, math.inf), idx)
            for idx, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts if len(parts) == 2 else None


class Transducer:
    """Transducer from bytes to tokens. A state is identified by the bytes consumed but not yet emitted.

    Arcs are built lazily and cached. The cache is cleared when it reaches ``max_arcs``, which only affects speed.
    """

    START = b""

    def __init__(self, vocabulary: Vocabulary, max_arcs: int = 150_000):
        self._vocabulary = vocabulary
        self._max_arcs = max_arcs
        self._arcs: dict[bytes, tuple[Tokens, bytes]] = {}
        self._finals: dict[bytes, Tokens] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A match in the vocabulary maps to that token, regardless of merges."""
        if (token_id := self._vocabulary.ranks.get(piece)) is not None:
            return [token_id]
        tokens, state = self.advance(self.START, piece)
        tokens += self.final_output(state)
        return tokens

    def advance(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` and return the tokens that later input cannot change, along with the new state."""
        tokens, arcs = [], self._arcs
        for byte in data:
            pending = state + _SINGLE_BYTES[byte]
            emitted, state = arcs.get(pending) or self._determinise(pending)
            tokens += emitted
        return tokens, state

    def final_output(self, state: bytes) -> Tokens:
        """Return the tokens emitted if input ends in ``state``, choosing the last token compatible with its prefix."""
        if not state:
            return ()
        if cached := self._finals.get(state):
            return cached
        for start in range(len(state)):
            if (
                last_token := self._vocabulary.reachable.get(state[start:])
            ) is not None:
                prefix_tokens = self.final_output(state[:start])
                if not prefix_tokens or self._vocabulary.stay_apart(
                    prefix_tokens[-1], last_token
                ):
                    break
        self._finals[state] = tokens = (*prefix_tokens, last_token)
        return tokens

    def _determinise(self, pending: bytes) -> tuple[Tokens, bytes]:
        """Build the arc for ``pending``. A candidate is viable if its remaining bytes are a prefix of some token."""
        if max(len(self._arcs), len(self._finals)) >= self._max_arcs:
            self._arcs.clear()
            self._finals.clear()
        common_prefix = self.final_output(pending)
        for start in range(len(pending)):
            if common_prefix and pending[start:] in self._vocabulary.beginnings:
                candidate = self.final_output(pending[:start])
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
        self._arcs[pending] = arc = (
            common_prefix,
            pending[sum(map(self._vocabulary.lengths.get, common_prefix)) :],
        )
        return arc


class StreamDecoder:
    """Incrementally decodes tokens to text, handling tokens that end in the middle of a character.

    An incomplete UTF-8 sequence is buffered between calls. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unfinished = b""

    def feed(self, ids: np.ndarray | list[int]) -> str:
        data = self._unfinished + self._vocabulary.spell(ids)
        # UTF-8 is self-synchronising, so the decoder state depends only on the last three bytes.
        self._unfinished = _pending_utf8_bytes(data[-3:])
        return data[: len(data) - len(self._unfinished)].decode(errors="replace")

    def finish(self) -> str:
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


# Valid second bytes for these lead bytes, which exclude overlong encodings, surrogates and values above U+10FFFF.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


def _pending_utf8_bytes(data: Iterable[int]) -> bytes:
    """Run the UTF-8 state machine over ``data`` and return the trailing incomplete sequence, if any."""
    pending = b""
    n_missing = 0
    allowed = _CONTINUATION_BYTES
    for byte in data:
        if n_missing and byte in allowed:
            pending = pending + _SINGLE_BYTES[byte]
            n_missing = n_missing - 1
            allowed = _CONTINUATION_BYTES
        elif 0xC2 <= byte <= 0xF4:
            pending = _SINGLE_BYTES[byte]
            n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            allowed = _SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
        else:
            n_missing = 0
    return pending if n_missing else b""
