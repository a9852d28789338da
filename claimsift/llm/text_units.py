"""The units by which one text is compared with others, and their removal. Runs inside tasks."""

import sys
import unicodedata
from dataclasses import dataclass
from re import Pattern

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_SPACE, _LINE_END = ord(" "), ord("\n")


def folding_table(categories: str) -> np.ndarray:
    """For each code point: its lower case if it is of these Unicode categories, else a space."""

    def folded(character: str) -> int:
        is_kept = unicodedata.category(character)[0] in categories
        return ord(character.lower()[0]) if is_kept else _SPACE

    return np.fromiter(map(folded, map(chr, range(sys.maxunicode + 1))), np.uint32)


class _HashedWords:
    """The hashes of a text's folded words, and where the words stand."""

    def __init__(self, text: str, folding: np.ndarray):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        folded = folding.take(codes)
        spelt = folded.tobytes().decode("utf-32-le").encode().split()
        edges = np.flatnonzero(np.diff(folded != _SPACE, prepend=False, append=False))
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelt), np.uint64, len(spelt)
        )
        self.sums = np.concatenate(([np.uint64(0)], self.hashes.cumsum())).view(
            np.int64
        )
        self.starts = np.append(edges[::2], len(text))
        self.chars_before = np.concatenate(
            ([0], (edges[1::2] - edges[::2] + 1).cumsum())
        )
        self._line_ends = np.append(np.flatnonzero(codes == _LINE_END), len(text))

    def bounds(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where ranges of words start and end: with the signs after them, but not a line end."""
        next_line_ends = self._line_ends[
            self._line_ends.searchsorted(self.starts[stop - 1])
        ]
        return self.starts[first], np.minimum(self.starts[stop], next_line_ends)

    def digest(self, first: int, stop: int) -> bytes:
        return xxhash.xxh3_128_digest(self.hashes[first:stop])


@dataclass(frozen=True)
class TextSplitter:
    """Cuts a text after each ``unit_end``, and into runs of its windows of ``passage_words``."""

    unit_end: Pattern
    min_chars: int
    passage_words: int | None

    def _runs(self, words: _HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word of each run, the word after its last, and its seed.

        A window's seed is the least hash of any stretch of half its length within it (Schleimer et
        al., 2003). A run spans all windows that take their seed from the same place. So every
        window belongs to one run, and equal windows to different runs with equal seeds.
        """
        if self.passage_words is None or len(words.hashes) < self.passage_words:
            return np.empty(0, int), np.empty(0, int), np.empty(0, int)
        length = self.passage_words // 2 + 1
        hashes = words.sums[length:] - words.sums[:-length]
        choices = sliding_window_view(hashes, self.passage_words - length + 1)
        chosen = choices.argmin(axis=1) + np.arange(len(choices))
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        return first, last + self.passage_words, hashes[chosen[first]]

    def units(
        self, text: str, folding: np.ndarray
    ) -> list[tuple[int, int, bool, int, bytes]]:
        """Each unit's start and end, whether it is a run, its seed, and the digest of its words.

        The seed of a line or paragraph is a short hash of all its words.
        """
        words = _HashedWords(text, folding)
        cuts = np.array(
            [0, *(end.end() for end in self.unit_end.finditer(text)), len(text)]
        )
        bounds = words.starts.searchsorted(cuts)
        is_long = np.diff(words.chars_before[bounds]) > max(self.min_chars, 1)
        sums = np.diff(words.sums[bounds])
        whole = np.stack((cuts[:-1], cuts[1:], bounds[:-1], bounds[1:], sums), axis=1)[
            is_long
        ]

        first, stop, seeds = self._runs(words)
        runs = np.stack((*words.bounds(first, stop), first, stop, seeds), axis=1)
        return [
            (start, end, found is runs, seed, words.digest(first_word, stop_word))
            for found in (whole, runs)
            for start, end, first_word, stop_word, seed in found.tolist()
        ]

    def windows(
        self, text: str, runs: list[dict], folding: np.ndarray
    ) -> list[tuple[int, int, bytes, bytes | None]]:
        """Each window's start, end and digest, and the digest of the run that it opens, if any."""
        words, found = _HashedWords(text, folding), []
        for run in runs:
            first, stop = words.starts.searchsorted((run["start"], run["end"])).tolist()
            places = np.arange(first, stop - self.passage_words + 1)
            starts, ends = words.bounds(places, places + self.passage_words)
            for place, start, end in zip(
                places.tolist(), starts.tolist(), ends.tolist()
            ):
                digest = words.digest(place, place + self.passage_words)
                found.append(
                    (start, end, digest, run["digest"] if place == first else None)
                )
        return found


def _merge_spans(units: list[dict]) -> list[dict]:
    spans = []
    for unit in units:
        if spans and unit["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], unit["end"])
        else:
            spans.append(dict(unit))
    return spans


def cut_out(
    text: str | None, units: list[dict] | None
) -> tuple[int, int, str | None, list[dict]]:
    """The text without the units, which are sorted, and the spans that they merge into.

    Before these come the number of whole units, and that of the unbroken runs of repeated words.
    """
    units = units or []
    spans = _merge_spans(units)
    runs = [unit for unit in units if unit["is_run"]]
    starts = (0, *(span["end"] for span in spans))
    ends = (*(span["start"] for span in spans), None)
    left = text and "".join(text[start:end] for start, end in zip(starts, ends))
    return len(units) - len(runs), len(_merge_spans(runs)), left, spans
