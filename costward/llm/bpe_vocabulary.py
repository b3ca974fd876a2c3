"""Byte-level BPE vocabulary with pre-tokenization, merging and decoding."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.pre_tokenizers import ByteLevel

from costward.llm.arrays import (
    TOKEN_ID,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    lengths_to_offsets,
    replace_masked,
)

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fast path: most segments are a single word of Latin-1 letters, which Arrow can match natively.
_SINGLE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Tokenizer model options that are rejected because they change merge behavior.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairVocabulary:
    """Tokens and merge rules from a ``tokenizers`` JSON file that uses plain byte-level BPE."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        self._byte_ids = np.array([vocab[symbol] for symbol in symbol_to_byte])
        bpe_tokens = vocab.keys() - self.special_ids.keys()
        id_to_bytes = {
            vocab[token]: bytes(map(symbol_to_byte.get, token)) for token in bpe_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        # Unknown ids all map to an extra, empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self._pairs = pd.Index(left << 32 | right)
        merge_ranks = np.full(len(self._spellings), -1)
        merge_ranks[self._merged] = np.arange(len(pairs))
        if (
            np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(pairs))
        ).any():
            raise ValueError(
                "Every merge must rank after those that make its two parts"
            )

    def split_words(self, segments: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text segment into words, treating special tokens as separate words."""
        needs_split = ~np.array(pc.match_substring_regex(segments, _SINGLE_WORD))
        texts = segments.filter(needs_split).to_numpy(zero_copy_only=False)
        joined = "".join(texts)
        is_plain = _is_printable(joined) and not self._special.search(joined)
        split = WORD_PATTERN.findall if is_plain else self._split_with_care
        unsplit = pa.ListArray.from_arrays(np.arange(len(segments) + 1), segments)
        return replace_masked(
            unsplit, needs_split, pa.array(list(map(split, texts)), unsplit.type)
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids by repeatedly merging its best-ranked adjacent pair.

        The loop is vectorized across words and runs until no merge rule applies. All occurrences
        of a word's best pair are merged at once, left to right. This is exact because any newly
        created pair ranks later.
        """
        data, offsets = flatten_bytes(words)
        no_rank = len(self._pairs)
        final_ids = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        positions = np.arange(len(data))
        ids = final_ids.copy()
        word_ids = np.arange(len(words)).repeat(np.diff(offsets))
        ranks = np.full(len(data), no_rank)
        stale = positions
        while len(positions):
            pair_idx = stale[word_ids.take(stale + 1, mode="clip") == word_ids[stale]]
            pair_idx = pair_idx[pair_idx + 1 < len(positions)]
            ranks[stale] = no_rank
            pair_ranks = self._pairs.get_indexer(
                ids[pair_idx] << 32 | ids[pair_idx + 1]
            )
            ranks[pair_idx] = np.where(pair_ranks < 0, no_rank, pair_ranks)
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_ids))
            )
            is_active = min_ranks < no_rank
            merge_idx = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            final_ids[positions[merge_idx]] = ids[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            keep_mask[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False
            changed = np.zeros(len(positions), bool)
            changed[merge_idx] = changed[merge_idx - 1] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            ids = ids[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(changed[active])
        return to_binary_array(
            final_ids[keep_mask].astype(TOKEN_ID),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode token id sequences. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        data, offsets = flatten_bytes(ids)
        token_ids = data.view(TOKEN_ID).clip(max=len(self._spellings) - 1)
        texts = concat_ranges(
            self._spellings.take(token_ids), offsets // TOKEN_ID.itemsize
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _split_with_care(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(part)
            elif _is_printable(part):
                words += WORD_PATTERN.findall(part)
            else:
                # Regex engines disagree on recently added Unicode letters, so defer to tokenizers.
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                words += [part[start:end] for _, (start, end) in spans]
        return words


def _is_printable(text: str) -> bool:
    """Check that all non-whitespace characters are printable and in Python's Unicode tables."""
    return "".join(text.split()).isprintable()


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other position in each consecutive run, starting with the first."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible Latin-1, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
        or any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")
