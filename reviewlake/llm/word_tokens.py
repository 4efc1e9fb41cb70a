"""Token ids of whole texts, word by word."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.llm.columns import utf8

# Letters of most words: a to z and the small ones from U+00DF to U+00FF.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(i) for i in range(0xDF, 0x100) if i != 0xF7)
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_STOPPED = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])[.,]\Z")
_STOPS = {b".", b","}
_SPACE = re.compile(rb"[\t-\r ]")
SEGMENT_BYTES = 1 << 23
# Words that are encoded at once; the tokenizer takes some 500 bytes for each.
BLOCK_WORDS = 20_000
CACHED_WORDS = 1_000_000
MARK = b"\x01"
SEPARATOR = b" " + MARK + b" "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def segments(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, cut at white space only."""
    start = 0
    while len(text) - start > size:
        space = _SPACE.search(text, start + size)
        if not space:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


class WordTokens:
    """Encodes texts with a tokenizer that ignores case and white space and
    joins neither characters across white space nor letters with a full stop
    or comma, so that the ids of a text are those of its words one after
    another.  Most words of a corpus recur; their ids are kept until
    ``forget``, for at most ``CACHED_WORDS`` words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._ids: dict[bytes, bytes] = {}
        [self._mark] = self._encoded(self._tokenizer, MARK)
        # Words of LETTERS alone skip the normalizer if it keeps these, and
        # need no marks if their last tokens have a suffix.
        self._bare = None
        normalizer, suffix = self._tokenizer.normalizer, getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix and (normalizer is None or normalizer.normalize_str(LETTERS) == LETTERS):
            self._bare = Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = self._tokenizer.pre_tokenizer
            vocabulary = self._tokenizer.get_vocab()
            self._last = np.zeros(max(vocabulary.values()) + 1, bool)
            self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, text: bytes) -> bytes:
        """Ids of UTF-8 ``text``, each as four little-endian bytes."""
        return b"".join(ids for part in segments(text, SEGMENT_BYTES)
                        for ids in self._encode(pa.array([part], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each text; a null is empty.  Many short
        texts are encoded together."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        start = done = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, done + SEGMENT_BYTES, "right"))
            if stop > start:
                yield from self._encode(texts.slice(start, stop - start))
            else:
                stop = start + 1
                yield self.encode(texts[start].as_py().encode())
            start, done = stop, int(ends[stop - 1])

    def forget(self) -> None:
        """Frees the memory of the kept words."""
        self._ids = {}

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        counts = pc.list_value_length(words).to_numpy()
        found = words.flatten().dictionary_encode()
        known = self._known(found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        ids, ends = utf8(pa.array(known, pa.large_binary()).take(found.indices))
        for start, end in pairwise(ends[np.cumsum([0, *counts])].tolist()):
            yield ids[start:end].tobytes()

    def _known(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of the distinct ``words``."""
        new = [word for word in words if word not in self._ids]
        if len(self._ids) + len(new) > CACHED_WORDS:
            self._ids, new = {}, words
        if new:
            # A word before a stop or comma is mostly known without it.
            stopped = [word for word in new if word[-1:] in _STOPS and _STOPPED.search(word, len(word) - 3)]
            bare = {word[:-1] for word in stopped}
            self._learn(bare.union(_STOPS, new).difference(stopped, self._ids))
            for word in stopped:
                self._ids[word] = self._ids[word[:-1]] + self._ids[word[-1:]]
        return list(map(self._ids.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        # One long text is encoded much faster than its words one by one.
        letters = list(filter(_WORD.fullmatch, words)) if self._bare else []
        for block in batched(letters, BLOCK_WORDS):
            ids = self._encoded(self._bare, b" ".join(block))
            self._keep(block, ids, np.flatnonzero(self._last[ids]) + 1)
        # A mark that no word holds tells where other words end.
        for block in batched(words.difference(letters), BLOCK_WORDS):
            plain = [word for word in block if MARK not in word]
            ids = self._encoded(self._tokenizer, SEPARATOR.join([*plain, b""]))
            marks = np.flatnonzero(ids == self._mark)
            self._keep(plain, np.delete(ids, marks), marks - np.arange(len(marks)))
            for word in set(block).difference(plain):
                self._ids[word] = self._encoded(self._tokenizer, word).tobytes()

    def _keep(self, words: Sequence[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keeps the ``ids`` of ``words``, which lie end to end."""
        content = ids.tobytes()
        for word, (start, end) in zip(words, pairwise([0, *(4 * ends).tolist()]), strict=True):
            self._ids[word] = content[start:end]

    @staticmethod
    def _encoded(tokenizer, text: bytes) -> np.ndarray:
        [found] = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, "<u4")


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The encoder of this Python worker.  The worker goes on to other tasks,
    so each task has to ``forget`` its words."""
    return WordTokens(definition)
