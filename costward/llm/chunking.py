"""Content-defined chunking of text with a gear rolling hash (Xia et al., 2014)."""

from typing import NamedTuple

import numpy as np
import xxhash

from costward.llm.arrays import is_space, splitmix64

# The gear hash is ``(hash << 1) + GEAR[byte]`` in 16 bits, so it depends on the last 16 bytes.
GEAR = splitmix64(np.arange(256)).astype(np.uint16)
MAX_CHUNK_WORDS = 12
# Shorter chunks are hashed together with the preceding words to avoid spurious matches.
MIN_DIGEST_WORDS = 8


class Chunks(NamedTuple):
    """Chunk boundaries as byte and word offsets (including the final end), and chunk digests."""

    byte_bounds: np.ndarray
    word_bounds: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash before each byte and after the last, in four window doublings."""
    hashes = np.zeros(len(data) + 1, GEAR.dtype)
    GEAR.take(data, out=hashes[1:], mode="clip")
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << np.uint16(window)
    return hashes


def chunk_text(text: bytes) -> Chunks:
    """Split text before the word with the minimum gear hash in each ``MAX_CHUNK_WORDS`` window.

    Boundaries depend only on nearby words, so an insertion only affects nearby boundaries. Unlike
    testing the hash against a mask, sliding-window minima bound chunk length without forced splits.
    Chunks average 6.5 words and include their trailing whitespace.
    """
    data = np.frombuffer(text, np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = ~is_space(data)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]

    # Pack the word index into the low 32 bits so that each window minimum also gives its argmin.
    minima = gear_hashes(data)[starts].astype(np.int64) << 32 | np.arange(len(starts))
    window = 1
    while window < MAX_CHUNK_WORDS:
        step = min(window, MAX_CHUNK_WORDS - window)
        minima = np.minimum(minima[:-step], minima[step:])
        window = window + step
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[minima & 0xFFFFFFFF] = is_boundary[0] = is_boundary[-1] = True
    bounds = np.flatnonzero(is_boundary)

    first_word_idx = np.maximum(
        np.minimum(bounds[:-1], bounds[1:] - MIN_DIGEST_WORDS), 0
    )
    digest_spans = zip(starts[first_word_idx].tolist(), ends[bounds[1:] - 1].tolist())
    digests = b"".join(
        [xxhash.xxh3_64_digest(text[start:end]) for start, end in digest_spans]
    )
    return Chunks(
        np.append(starts, len(data))[bounds], bounds, np.frombuffer(digests, "<i8")
    )
