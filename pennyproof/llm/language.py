"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training sample, using a suffix
automaton with one transition per byte. The phrase count times the bits needed to encode a phrase estimates the
cross-entropy, and the language with the lowest estimate is predicted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.llm.texts import (
    LETTERS,
    TextBlock,
    concat_ranges,
    apply_text_kernel,
    sanitise_text,
    to_struct_array,
)

UNDETERMINED = "und"
SAMPLE_CHARS = 1 << 18
PASSAGE_CHARS = 256
# Segment size for vectorised parsing. Each segment boundary adds at most one phrase per language.
SEGMENT_BYTES = 256
_PADDING = 0
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton of a sample, stored as (state, byte, next state) rows. State 0 is the initial state."""

    edges: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally. It has at most two states and three edges per sample byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            max_lengths.append(length)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                suffix_links[last] = suffix_links[target] = add_state(
                    dict(transitions[target]),
                    suffix_links[target],
                    max_lengths[state] + 1,
                )
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = suffix_links[last]
                    state = suffix_links[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3), len(sample))


class CrossParser:
    """Dense transition table for a suffix automaton, where a missing edge starts a new phrase.

    Each entry is twice the row offset of the next state, plus one if the byte starts a phrase.
    """

    def __init__(self, automaton: SuffixAutomaton):
        states, edge_bytes, targets = automaton.edges.T
        alphabet = np.concatenate([[_PADDING], np.unique(edge_bytes)])
        width = len(alphabet) + 1
        self.columns = np.full(256, width - 1, np.uint8)
        self.columns[alphabet] = np.arange(len(alphabet))

        fallback_row = np.ones(width, np.int32)
        fallback_row[self.columns[_PADDING]] = 0
        fallback_row[self.columns[edge_bytes[states == 0]]] += (
            2 * width * targets[states == 0]
        )
        self.table = np.tile(fallback_row, targets.max(initial=0) + 1)
        self.table[states * width + self.columns[edge_bytes]] = 2 * width * targets + (
            states == 0
        )
        # A phrase is encoded as a position in the sample, or as a literal byte that is not in the sample.
        self.bits_per_phrase = np.log2(automaton.sample_bytes + 256)

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of the `segments` byte matrix."""
        entries, phrase_counts = np.zeros((2, segments.shape[1]), np.int32)
        for columns in self.columns.take(segments):
            entries = self.table.take((entries >> 1) + columns)
            phrase_counts += entries & 1
        return phrase_counts


def extract_letters(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercase letter runs, each followed by a space, and the resulting byte count per text."""
    texts = TextBlock(pc.utf8_lower(block))
    is_letter = texts.among(LETTERS)
    keep_mask = is_letter | np.roll(is_letter, 1)
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), texts.bounds)
    return np.where(is_letter, texts.data, np.uint8(ord(" ")))[keep_mask], np.diff(
        texts.bounds - dropped_before
    )


def train_language_models(
    labelled_docs: DataFrame, sample_chars: int = SAMPLE_CHARS
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton per `lang`, sampling at most `sample_chars` characters across all languages.

    The sample is split equally between languages. Passages are sampled by hash from anywhere in the texts, so the
    result is independent of ids, row order and duplicate rows. Rows with a null `lang` or no letters are ignored.
    The transition tables use about 250 bytes per sampled character of alphabetic text in each task.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    max_passages = sample_chars // PASSAGE_CHARS
    lang_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_passages + 1)
        .collect()
    )
    if len(lang_counts) > max_passages:
        raise ValueError(
            f"Raise sample_chars: it must allow {PASSAGE_CHARS} characters for every language."
        )
    if not lang_counts:
        return {}

    passages_per_lang = max_passages // len(lang_counts)
    # Oversample so that the quota is met even if each text yields only one passage.
    sample_rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, (2 * passages_per_lang + 32) / count)
        )
    )
    passages = (
        texts.filter(
            F.pmod(F.xxhash64("text"), 1 << 53)
            < sample_rates[F.col("lang")] * (1 << 53)
        )
        .select(
            "lang",
            F.explode(
                F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
            ).alias("text"),
        )
        .distinct()
        .withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.hash("text"), "text")
            ),
        )
        .filter(F.col("draw") <= passages_per_lang)
    )
    samples = (
        passages.groupBy("lang").agg(F.sort_array(F.collect_list("text"))).collect()
    )
    return {
        lang: SuffixAutomaton.of(extract_letters(pa.array(sample))[0].tobytes())
        for lang, sample in sorted(samples)
    }


def identify_language(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Predict each row's language without a shuffle, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    The prediction uses the full text only: ids may be null or duplicated, and other columns are ignored. `score` is
    the predicted language's softmax probability, where each extra phrase divides a language's weight by e. Ties go
    to the first language in sort order. Null texts and texts without letters get `und` with score 0, as do all
    texts if `automata` is empty. Empty input gives empty output.
    """
    languages = sorted(automata) or [UNDETERMINED]
    parsers: list[CrossParser] = []

    def classify_block(block: pa.Array) -> pa.StructArray:
        if not parsers:
            parsers.extend(
                CrossParser(automata.get(lang) or SuffixAutomaton.of(b""))
                for lang in languages
            )
        letters, lengths = extract_letters(block)
        segments, text_indices = _split_into_segments(letters, lengths)
        bits_per_phrase = np.array([[parser.bits_per_phrase] for parser in parsers])
        bits = bits_per_phrase * [
            np.bincount(text_indices, parser.phrases(segments), len(block))
            for parser in parsers
        ]
        extra_phrases = (bits - bits.min(axis=0)) / bits_per_phrase.mean()
        return to_struct_array(
            lang=pa.array(languages).take(bits.argmin(axis=0)),
            score=1 / np.exp(-extra_phrases).sum(axis=0),
            bits_per_byte=bits.min(axis=0) / np.maximum(lengths, 1),
        )

    predictions = docs.select(
        "doc_id",
        (sanitise_text("text").rlike(_LETTER_PATTERN) & F.lit(bool(automata))).alias(
            "known"
        ),
        apply_text_kernel(
            classify_block, "lang string, score double, bits_per_byte double"
        ).alias("best"),
    )
    return predictions.select(
        "doc_id",
        F.when(F.col("known"), F.col("best.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("known"), F.col("best.score")).otherwise(0.0).alias("score"),
        F.when(F.col("known"), F.col("best.bits_per_byte")).alias("bits_per_byte"),
    )


def _split_into_segments(
    letters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of `SEGMENT_BYTES`, returning the matrix and each column's text index."""
    segment_counts = -(-lengths // SEGMENT_BYTES)
    segment_lengths = np.minimum(
        np.repeat(lengths, segment_counts)
        - SEGMENT_BYTES * concat_ranges(segment_counts),
        SEGMENT_BYTES,
    )
    segments = np.full((len(segment_lengths), SEGMENT_BYTES), _PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < segment_lengths[:, None]] = letters
    return segments.T, np.repeat(np.arange(len(lengths)), segment_counts)
