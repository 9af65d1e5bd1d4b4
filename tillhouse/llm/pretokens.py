"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Word boundaries match `SPLIT_PATTERN` exactly. They are computed from character classes, vectorized
over a whole chunk of texts, which is many times faster than matching the regex word by word.
"""

import functools
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillhouse.llm import arrays

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_words(
    texts: pa.Array, is_seam: np.ndarray | None = None
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words in `texts` and per-text word offsets. Texts must not be null.

    If `is_seam` is given (see `find_unmergeable_pairs`), also split at unmergeable byte pairs.
    """
    text_starts = arrays.sizes_to_offsets(pc.binary_length(texts).to_numpy())
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    classes = _classify_bytes(content)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_starts] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last character of a whitespace run that precedes non-whitespace. If it is a
    # plain space, attach it to the next word.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_start[1:-1]
    )
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True

    if is_seam is not None:
        is_boundary[1:-1] |= is_seam.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(boundaries, data), np.searchsorted(
        boundaries, text_starts
    )


def find_unmergeable_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a boolean mask of the byte pairs that do not occur in any token.

    No BPE merge can span such a pair, so splitting there leaves the token ids unchanged. This keeps
    encoding time linear on very long runs of random letters.
    """
    is_unmergeable = np.ones(1 << 16, bool)
    is_unmergeable[
        [left << 8 | right for token in tokens for left, right in pairwise(token)]
    ] = False
    return is_unmergeable


def _classify_bytes(content: bytes) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    class_table = _build_char_class_table()
    classes = np.frombuffer(
        content.translate(class_table[:256].tobytes()), np.uint8
    ).copy()
    data = np.frombuffer(content, np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = class_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


@functools.cache
def _build_char_class_table() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
