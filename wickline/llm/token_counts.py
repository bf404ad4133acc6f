"""Byte-level BPE token counting with vectorized merges.

Each task splits a batch of texts into pre-tokens and stores the distinct ones in a ragged array of
symbols. Each iteration merges the lowest-ranked pair of every pre-token at once. Fully merged
pre-tokens are counted and removed from the array. No shuffle is required.
"""

from __future__ import annotations

import itertools
import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CLASSES = (r"\p{L}", r"\p{N}")

# Buffer texts until there are _GATHERED distinct pre-tokens, then merge in batches of _MERGED.
_GATHERED = 400_000
_MERGED = 20_000


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's BPE merge rules, stored as arrays.

    ``pairs`` holds the sorted codes of mergeable pairs and ``ranks`` their ranks. ``products`` maps
    each rank to its merged symbol, and ``byte_symbols`` maps each byte to a symbol. ``unassigned``
    holds the letters and digits that are newer than the tokenizer's Unicode version.
    """

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    special_tokens: tuple[str, ...]
    unassigned: frozenset[str]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec, path)
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        ranks = np.argsort(pairs).astype(np.int32)
        return cls(
            byte_symbols=np.array(
                [vocabulary[char] for char in _bytes_to_unicode()], np.int32
            ),
            pairs=pairs[ranks],
            ranks=ranks,
            products=np.array(
                [vocabulary[left + right] for left, right in merges], np.int32
            ),
            special_tokens=tuple(token["content"] for token in spec["added_tokens"]),
            unassigned=_unassigned_characters(),
        )

    def pre_tokens(self, text: str) -> list[str]:
        pattern = PRE_TOKEN
        if not text.isascii() and (
            excluded := "".join(sorted(self.unassigned.intersection(text)))
        ):
            for char_class in _CLASSES:
                pattern = pattern.replace(char_class, f"[{char_class}--[{excluded}]]")
        return regex.findall(pattern, text, regex.VERSION1)

    def count_texts(self, texts: Iterable[str]) -> Iterator[int]:
        """Yield the token count of each text. Each special token counts as one token."""
        special_tokens = sorted(self.special_tokens, key=len, reverse=True)
        split_on_special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        ).split
        texts = iter(texts)
        while True:
            pre_token_ids, buffer = defaultdict(itertools.count().__next__), []
            for text in texts:
                segments = split_on_special(text)
                pre_tokens = itertools.chain.from_iterable(
                    map(self.pre_tokens, segments)
                )
                ids = np.fromiter(map(pre_token_ids.__getitem__, pre_tokens), np.int32)
                buffer.append((ids, len(segments) - 1))
                if len(pre_token_ids) >= _GATHERED:
                    break
            if not buffer:
                return
            counts = [
                self.count_symbols(batch)
                for batch in itertools.batched(pre_token_ids, _MERGED)
            ]
            counts = np.concatenate([np.empty(0, np.int64), *counts])
            yield from (
                int(counts[ids].sum()) + num_special for ids, num_special in buffer
            )

    def count_symbols(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the symbol count of each non-empty pre-token after applying all merges."""
        encoded = [pre_token.encode() for pre_token in pre_tokens]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.byte_symbols[np.frombuffer(b"".join(encoded), np.uint8)]
        no_merge_rank = len(self.products)
        # Rank of the pair starting at each symbol. The last symbol of a pre-token gets a sentinel
        # rank above all others.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(lengths) - 1] = no_merge_rank + 1
        counts = np.zeros_like(lengths)
        active = np.arange(len(lengths))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < no_merge_rank
            counts[active] = lengths

            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            )
            merge_idx = _drop_overlapping_pairs(merge_idx)
            symbols[merge_idx] = self.products[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx + 1]
            keep_mask = np.repeat(can_merge, lengths)
            merged_mask = np.zeros(len(symbols), bool)
            keep_mask[merge_idx + 1], merged_mask[merge_idx] = False, True
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]

            merge_idx = np.flatnonzero(merged_mask[keep_mask])
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            stale_idx = stale_idx[ranks[stale_idx] <= no_merge_rank]
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left.astype(np.int64) << 32 | right
        idx = np.minimum(self.pairs.searchsorted(codes), len(self.pairs) - 1)
        return np.where(self.pairs[idx] == codes, self.ranks[idx], len(self.products))


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, column: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``column`` with the token count of the untruncated ``text``.

    No BOS or EOS tokens are added, and null text has zero tokens. Each row is counted
    independently of its other columns. The tokenizer file is read only on the driver.
    """
    merge_table = MergeTable.load(tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = merge_table.count_texts(text.as_py() or "" for text in texts)
        return pa.array(counts, pa.int64())

    return docs.withColumn(column, arrow_udf(count_tokens, "bigint")("text"))


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as "aaaa", starting from the left."""
    is_run_start = np.diff(starts, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, starts, 0))
    return starts[(starts - run_start) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    fallbacks = map(chr, itertools.count(256))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def _unassigned_characters() -> frozenset[str]:
    """Return characters that ``regex`` treats as letters or digits but ``tokenizers`` does not."""
    alphanumeric = f"[{''.join(_CLASSES)}]+"
    regex_matches = regex.findall(
        alphanumeric, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    normalizer = tokenizers.normalizers.Replace(tokenizers.Regex(alphanumeric), "")
    return frozenset(normalizer.normalize_str("".join(regex_matches)))


def _check_supported(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in model_options)
        or any(token[name] for token in spec["added_tokens"] for name in token_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
