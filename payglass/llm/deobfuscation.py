"""Undo leetspeak, spacing and repetition with a noisy-channel model (after Kernighan, Church and Gale, 1990).

Each text is converted to a lattice. A character may decode to itself or to a letter that it resembles. After a letter,
it may also be deleted if it is a separator or a repetition. The channel model assigns a cost to each candidate, and a
character 4-gram model trained on the whole corpus assigns one to the decoded text. The Viterbi algorithm finds the
lowest-cost path. Costs are negative natural log probabilities.

The model has only three characters of context, so diverging paths merge again in clean text. The decoder therefore
runs only on the spans around suspect characters, which a vectorised scan finds, and copies the rest unchanged.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Maps each substitute character (digit, symbol or Cyrillic homoglyph) to the letters it may replace.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "!": "il",
        "$": "s",
        "(": "c",
        "*": "aeiou",
        "+": "t",
        "@": "a",
        "|": "il",
        "£": "l",
        "€": "e",
    },
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
}

# Characters inserted between the letters of a word. The invisible ones are the soft hyphen and zero-width characters.
SEPARATORS = " *,-./_~"
INVISIBLE_CHARS = "\N{SOFT HYPHEN}\N{ZWSP}\N{ZWNJ}\N{ZWJ}\N{WORD JOINER}\N{ZWNBSP}"

# Channel costs. Deletion is cheap in a run of three repeated or three spaced-out characters, and expensive elsewhere.
STAND_IN_COST = 2.0
EVIDENT_DROP_COST = 0.3
DOUBLE_DROP_COST = 7.0
SEPARATOR_DROP_COST = 10.0

# Cost of keeping a separator between spaced-out characters, where a word boundary is unlikely.
EVIDENT_GAP_COST = 2.0

# Likewise, a substitute is rarely literal if its word has another one next to a letter. Punctuation often is literal.
AS_WRITTEN_COST, _PUNCTUATION = 4.0, "!(*|"

# Symbol encoding: 0 for non-alphanumerics, 1 to 26 for a to z ignoring accents, then any digit and any other letter.
_DIGIT, _OTHER_LETTER = 27, 28
_BITS, _ORDER = 5, 4
_N_SYMBOLS = 1 << _BITS
_N_CONTEXTS = 1 << _BITS * (_ORDER - 1)
_N_GRAMS = 1 << _BITS * _ORDER

# Words such as "mp3" are excluded from the counts, so the cost of a transition to or from a digit is capped instead.
_MOST_DIGIT_COST, _MOST_COST = 5.0, 13.0

_REACH = 5
_MARGIN = "\0" * (2 * _REACH + _ORDER)
_END_OF_TEXT = "\x03"
_CHARS_PER_BATCH = 1 << 16


class NoisyChannel:
    """The channel model, which describes how each code point may have resulted from obfuscation."""

    def __reduce__(self) -> tuple:
        """Pickle without the lookup tables. They are large but cheap to build, so each task rebuilds them."""
        return NoisyChannel, ()

    def lattices(self, texts: Iterable[str]) -> Iterator[Lattice]:
        """Yield lattices of the lowercased, NFKC-normalised texts, batching short texts and splitting long ones."""
        chunks, n_chars = [], 0
        for chunk in (chunk for text in texts for chunk in _split_into_chunks(text)):
            chunks.append(chunk)
            n_chars += len(chunk) + len(_MARGIN)
            if n_chars >= _CHARS_PER_BATCH:
                yield self._lattice(_MARGIN.join(["", *chunks, ""]))
                chunks, n_chars = [], 0
        if chunks:
            yield self._lattice(_MARGIN.join(["", *chunks, ""]))

    def _lattice(self, text: str) -> Lattice:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        symbols, is_substitute, is_separator, is_obfuscated = (
            table.take(code_points) for table in self._tables
        )
        is_word_char = (symbols > 0) | (is_substitute & ~is_separator)
        is_latin = (symbols > 0) & (symbols < _DIGIT)

        isolated = (
            np.flatnonzero(is_word_char[1:-1] & ~is_word_char[:-2] & ~is_word_char[2:])
            + 1
        )
        is_close = np.diff(isolated) <= 4
        is_letter = is_latin[isolated]
        spaced_triples = np.flatnonzero(
            is_close[:-1]
            & is_close[1:]
            & (is_letter[:-2] | is_letter[1:-1] | is_letter[2:])
        )
        for first, last in zip(
            isolated[spaced_triples].tolist(), isolated[spaced_triples + 2].tolist()
        ):
            is_obfuscated[first:last] |= is_separator[first:last]

        repeats = (
            np.flatnonzero((code_points[1:] == code_points[:-1]) & is_word_char[1:]) + 1
        )
        triple_ends = repeats[1:][np.diff(repeats) == 1]
        triple_ends = triple_ends[symbols[triple_ends] % _DIGIT > 0]
        is_obfuscated[triple_ends] = is_obfuscated[triple_ends - 1] = True

        drop_costs = np.array([inf, SEPARATOR_DROP_COST], np.float32).take(
            is_separator.view(np.uint8)
        )
        drop_costs[repeats] = np.where(
            is_substitute[repeats], EVIDENT_DROP_COST, DOUBLE_DROP_COST
        )
        drop_costs[is_obfuscated] = EVIDENT_DROP_COST
        next_to_letter = is_latin[:-2] | is_latin[2:]
        between_letters = is_latin[:-2] & is_latin[2:]
        is_obfuscated[1:-1] |= is_substitute[1:-1] & (
            between_letters | (next_to_letter & is_word_char[1:-1])
        )
        in_word = is_word_char | (is_separator & is_obfuscated)
        return Lattice(
            text,
            symbols,
            drop_costs,
            is_obfuscated,
            _mark_accompanied_substitutes(
                is_substitute & is_word_char, is_obfuscated, in_word
            ),
        )

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        """Lookup tables indexed by code point: its symbol, and whether it is a substitute, a separator or invisible."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        class_masks = [
            np.strings.isalpha(code_points.view("U1")),
            np.strings.isdigit(code_points.view("U1")),
        ]
        symbols = np.select(class_masks, [_OTHER_LETTER, _DIGIT]).astype(np.uint8)
        for code_point in np.flatnonzero(symbols[:0x2000] == _OTHER_LETTER):
            base = unicodedata.normalize("NFD", chr(code_point))[0]
            if "a" <= base <= "z":
                symbols[code_point] = _encode_letter(base)
        return [
            symbols,
            *(
                np.isin(code_points, list(map(ord, chars)))
                for chars in (CHAR_SUBSTITUTIONS, SEPARATORS, INVISIBLE_CHARS)
            ),
        ]


@dataclass(frozen=True)
class Lattice:
    """A batch of texts separated by padding, with a symbol and a deletion cost for each character.

    ``is_evident`` marks characters that are clearly obfuscated. ``is_accompanied`` marks substitutes whose word
    contains another clearly obfuscated character.
    """

    text: str
    symbols: np.ndarray
    drop_costs: np.ndarray
    is_evident: np.ndarray
    is_accompanied: np.ndarray

    @cached_property
    def grams(self) -> np.ndarray:
        """The ID of the 4-gram ending at each character."""
        grams = self.symbols.astype(np.int32)
        grams[1:] |= grams[:-1] << _BITS
        grams[2:] |= grams[:-2] << 2 * _BITS
        return grams

    def plain_grams(self) -> np.ndarray:
        """Return the 4-grams with no clearly obfuscated character, so the model does not learn common obfuscations."""
        has_obfuscation = self.is_evident.copy()
        has_obfuscation[1:] |= self.is_evident[:-1]
        has_obfuscation[2:] |= has_obfuscation[:-2].copy()
        return self.grams[~has_obfuscation]

    def readings(
        self, start: int, end: int
    ) -> Iterator[list[tuple[str, int | None, float]]]:
        """Yield each character's candidate decodings as (text, symbol, channel cost). A deletion has symbol None."""
        columns = self.symbols, self.drop_costs, self.is_evident, self.is_accompanied
        column_slices = (column[start:end].tolist() for column in columns)
        for character, symbol, drop_cost, is_obfuscated, is_accompanied in zip(
            self.text[start:end], *column_slices
        ):
            is_separator = character in SEPARATORS
            literal_cost = (
                AS_WRITTEN_COST
                if is_accompanied and character not in _PUNCTUATION
                else 0.0
            )
            candidates = [
                (
                    character,
                    symbol,
                    (
                        EVIDENT_GAP_COST
                        if is_obfuscated and is_separator
                        else literal_cost
                    ),
                )
            ]
            if character in CHAR_SUBSTITUTIONS and (is_obfuscated or not is_separator):
                candidates += [
                    (letter, _encode_letter(letter), STAND_IN_COST)
                    for letter in CHAR_SUBSTITUTIONS[character]
                ]
            if drop_cost < inf:
                candidates.append(("", None, drop_cost))
            yield candidates


class Restorer:
    """A character language model built from 4-gram ``counts``, and the decoder that uses it.

    The decoder prunes any path whose cost exceeds that of the best path by more than ``beam``.
    """

    def __init__(self, counts: np.ndarray, beam: float = 12.0):
        self.channel = NoisyChannel()
        self.costs = _compute_smoothed_costs(counts)
        self.beam = beam

    def restore(self, texts: Iterable[str]) -> Iterator[str]:
        """Yield the most likely original of each text, in lower case. Texts are decoded independently."""
        pending_chunks: list[str] = []
        for lattice in self.channel.lattices(texts):
            parts, offset = [], 0
            for start, end in self._doubtful_stretches(lattice):
                parts += [
                    lattice.text[offset:start],
                    self.best_path(lattice, start, end),
                ]
                offset = end
            *final_chunks, remainder = (
                "".join([*parts, lattice.text[offset:]])
                .replace(_MARGIN, "")
                .split(_END_OF_TEXT)
            )
            for final_chunk in final_chunks:
                yield "".join([*pending_chunks, final_chunk])
                pending_chunks = []
            pending_chunks.append(remainder)

    def best_path(self, lattice: Lattice, start: int, end: int) -> str:
        """Viterbi-decode a span, given its surrounding text. A state encodes the last symbols of the current word."""
        gram_cost, prune_threshold = self.costs.item, inf
        paths = {int(lattice.grams[start - 1]) % _N_CONTEXTS: (0.0, None)}
        right_context = (
            [("", symbol, 0.0)]
            for symbol in lattice.symbols[end : end + _ORDER - 1].tolist()
        )
        for candidates in (*lattice.readings(start, end), *right_context):
            next_paths: dict[int, tuple] = {}
            min_cost = inf
            for state, (path_cost, backpointer) in paths.items():
                for output, symbol, cost in (
                    candidates if path_cost <= prune_threshold else ()
                ):
                    if symbol is not None:
                        gram = state << _BITS | symbol
                        next_state = symbol and gram % _N_CONTEXTS
                        cost = path_cost + cost + gram_cost(gram)
                    elif state % _N_SYMBOLS in (0, _DIGIT):
                        continue
                    else:
                        next_state, cost = state, path_cost + cost
                    if next_state not in next_paths or cost < next_paths[next_state][0]:
                        next_paths[next_state] = cost, (backpointer, output)
                        min_cost = cost if cost < min_cost else min_cost
            paths = next_paths
            prune_threshold = min_cost + self.beam
        ((_, backpointer),) = paths.values()
        reversed_outputs = []
        while backpointer:
            backpointer, output = backpointer
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))

    def _doubtful_stretches(self, lattice: Lattice) -> Iterable[tuple[int, int]]:
        """Return the spans around characters that are clearly obfuscated or whose deletion alone lowers the cost."""
        positions = np.flatnonzero(lattice.drop_costs < inf)
        positions = positions[lattice.symbols[positions - 1] % _DIGIT > 0]
        literal_costs = self.costs.take(lattice.grams)
        savings = literal_costs[positions] - lattice.drop_costs[positions]
        grams_after_drop = lattice.grams[positions - 1]
        for step in range(1, _ORDER):
            grams_after_drop = (
                grams_after_drop & _N_CONTEXTS - 1
            ) << _BITS | lattice.symbols[step:][positions]
            savings += literal_costs[step:][positions] - self.costs.take(
                grams_after_drop
            )
        suspect_positions = np.union1d(
            np.flatnonzero(lattice.is_evident), positions[savings > 0]
        )
        if not len(suspect_positions):
            return ()
        span_breaks = np.flatnonzero(np.diff(suspect_positions) >= 2 * _REACH + _ORDER)
        first_positions = suspect_positions[np.append(0, span_breaks + 1)]
        last_positions = suspect_positions[np.append(span_breaks, -1)]
        return zip(
            (first_positions - _REACH).tolist(), (last_positions + _REACH + 1).tolist()
        )


def train(docs: DataFrame) -> Restorer:
    """Train a ``Restorer`` on the character 4-grams of every full ``text``.

    The count table has 2 ** 20 entries regardless of corpus size. Null and empty texts contribute nothing, and
    duplicate rows are counted each time. An empty corpus gives a uniform distribution over symbols.
    """
    channel = NoisyChannel()

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_GRAMS, np.int64)
        for lattice in channel.lattices(
            text.as_py() or "" for batch in batches for text in batch["text"]
        ):
            np.add.at(counts, lattice.plain_grams(), 1)
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        count_grams, "gram long, n long"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return Restorer(
        np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), _N_GRAMS)
    )


def restore_texts(docs: DataFrame, restorer: Restorer) -> DataFrame:
    """Add ``restored``, the full ``text`` lowercased and deobfuscated. A null text is treated as empty."""

    @arrow_udf("string")
    def restore_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            restorer.restore(text.as_py() or "" for text in texts), texts.type
        )

    return docs.withColumn("restored", restore_batch(make_valid_utf8("text")))


def _split_into_chunks(text: str) -> Iterator[str]:
    """Yield the normalised text and its end marker in bounded chunks, preferring line breaks, then word boundaries."""
    normalised = (
        unicodedata.normalize("NFKC", text)
        .lower()
        .replace(_MARGIN[0], " ")
        .replace(_END_OF_TEXT, " ")
    )
    start = 0
    while (limit := start + _CHARS_PER_BATCH) < len(normalised):
        end = (
            normalised.rfind("\n", start, limit) + 1
            or normalised.rfind(" ", start, limit) + 1
            or limit
        )
        yield normalised[start:end]
        start = end
    yield normalised[start:] + _END_OF_TEXT


def _mark_accompanied_substitutes(
    is_substitute: np.ndarray, is_obfuscated: np.ndarray, in_word: np.ndarray
) -> np.ndarray:
    """Return a mask of the substitutes whose word (a run of ``in_word``) contains another obfuscated character."""
    boundaries = np.flatnonzero(~in_word)
    positions = np.flatnonzero(is_substitute)
    obfuscated_per_word = np.bincount(
        np.searchsorted(boundaries, np.flatnonzero(is_obfuscated & in_word)),
        minlength=len(boundaries) + 1,
    )
    mask = np.zeros_like(is_substitute)
    mask[positions] = (
        obfuscated_per_word[np.searchsorted(boundaries, positions)]
        > is_obfuscated[positions]
    )
    return mask


def _encode_letter(letter: str) -> int:
    return ord(letter) - ord("a") + 1


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return the cost of each 4-gram's last symbol, using interpolated Witten-Bell smoothing (Witten and Bell, 1991).

    Contexts are truncated at the start of the word, and a gap between words costs the same regardless of its length.
    """
    truncated_grams = np.arange(_N_GRAMS)
    for shift in range(_BITS, _BITS * _ORDER, _BITS):
        truncated_grams[(truncated_grams >> shift) % _N_SYMBOLS == 0] %= 1 << shift
    counts = np.bincount(truncated_grams, counts * (truncated_grams > 0), _N_GRAMS)
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    max_costs = np.full((_N_SYMBOLS, _N_SYMBOLS), _MOST_COST)
    max_costs[_DIGIT, :] = max_costs[:, _DIGIT] = _MOST_DIGIT_COST
    max_costs[0, 0] = 0
    return (
        np.minimum(-np.log(probabilities), max_costs)
        .astype(np.float32)
        .ravel()[truncated_grams]
    )
