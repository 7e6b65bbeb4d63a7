"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample text. A better
match yields longer phrases: ``phrases * log2(sample length) / text length`` estimates the cross
entropy, and the language with the lowest value is predicted. A suffix automaton of each sample
finds the longest matches with one table lookup per byte.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets, run_starts
from tillhouse.llm.frames import text_or_empty, unpack, repartition_if_small
from tillhouse.llm.memory import limit_arrow_batch_size
from tillhouse.operators.ranking import top_k

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# A transition table cell holds the target state in its high bits and the input byte in its low
# bits. The empty-cell sentinel matches no byte.
_BYTE_BITS = 9
_EMPTY_CELL = (1 << _BYTE_BITS) - 1
# Texts are split into lanes of this many bytes and parsed in lockstep. Each starts a new phrase.
_LANE_BYTES = 512
_LANES_PER_BATCH = 8192
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double"


def normalize(text: str) -> bytes:
    """Encode text as lowercase UTF-8, collapsing each run of ASCII non-letters to one space."""
    return b" ".join(text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split())


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions; paths from state 0 are the sample's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def build_transition_table(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed suffix automaton and the restart state for each first byte of a phrase.

    Most states have one transition, so the table is compressed by row displacement (Tarjan and Yao,
    1979). A state is identified by its row offset and has a transition on a byte if the cell at
    ``state + byte`` stores that byte. State 0 has no transitions and is entered after a byte that
    does not occur in the sample.
    """
    transitions = build_suffix_automaton(sample)
    offsets, offset, occupied_mask = [], 0, 0
    for targets in transitions:
        row_mask = sum(1 << byte for byte in targets)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= row_mask
        offsets.append(offset)
    cells = np.full(offset + 256, _EMPTY_CELL, np.int64)
    restart_states = np.zeros(256, np.int64)
    for offset, targets in zip(offsets, transitions):
        for byte, target in targets.items():
            cells[offset + byte] = offsets[target] << _BYTE_BITS | byte
    for byte, target in transitions[0].items():
        restart_states[byte] = offsets[target]
    return cells, restart_states


def count_phrases(
    lanes: np.ndarray, cells: np.ndarray, restart_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the phrases and the bytes unseen in the sample for each zero-padded lane."""
    phrase_counts = np.zeros(len(lanes), np.int64)
    for start in range(0, len(lanes), _LANES_PER_BATCH):
        batch = slice(start, start + _LANES_PER_BATCH)
        states = np.zeros(len(lanes[batch]), np.int64)
        for input_bytes in map(np.int64, np.ascontiguousarray(lanes[batch].T)):
            entries = cells.take(states + input_bytes)
            ends_phrase = (entries & _EMPTY_CELL) != input_bytes
            states = np.where(
                ends_phrase, restart_states.take(input_bytes), entries >> _BYTE_BITS
            )
            phrase_counts[batch] += ends_phrase
    padding = (lanes == 0).sum(axis=1)
    return phrase_counts - padding, (restart_states == 0)[lanes].sum(axis=1) - padding


@dataclass(frozen=True)
class LanguageModel:
    """The normalized sample text of each language, from which its automaton is built."""

    samples: dict[str, bytes]


def fit_languages(
    labeled_docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    sample_documents: int = 256,
    language_bytes: int = 96 << 10,
    model_bytes: int = 768 << 10,
    max_languages: int = 4096,
) -> LanguageModel:
    """Build a bounded sample text per language from labeled rows that contain a letter.

    Up to ``sample_documents`` texts per label are sampled by hash. They contribute equally to a
    sample of at most ``language_bytes``, reduced if the combined samples would exceed
    ``model_bytes``. Each excerpt starts at a hash-based offset so that shared headers do not
    dominate. Texts are deduplicated. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    rows = labeled_docs.select(
        F.col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    rows = rows.withColumn("draw", F.xxhash64("text"))
    num_languages = rows.select("lang").distinct().count()
    if num_languages > max_languages:
        raise ValueError(
            f"found {num_languages} labels, but max_languages is {max_languages}"
        )
    if not num_languages:
        return LanguageModel({})
    byte_budget = min(language_bytes, model_bytes // num_languages)

    def build_sample(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(
            {normalize(text) for text in group.text}, key=lambda t: (len(t), t)
        )
        sample = b""
        for i, text in enumerate(texts):
            size = (byte_budget - len(sample)) // (len(texts) - i)
            start = zlib.crc32(text) % (max(len(text) - size, 0) + 1)
            sample += (text + b" ")[start : start + size]
        return pd.DataFrame({"lang": [group.lang.iloc[0]], "sample": [sample]})

    text_hashes = rows.select("lang", "draw").distinct()
    sampled_hashes = top_k(text_hashes, ["lang"], ["draw"], sample_documents)
    sampled_rows = rows.join(F.broadcast(sampled_hashes), ["lang", "draw"], "semi")
    offset = F.pmod(
        "draw", F.greatest(F.length("text") - byte_budget, F.lit(0)) + 1
    ).cast("int")
    excerpt = F.substring("text", offset + 1, byte_budget)
    excerpts = sampled_rows.select("lang", excerpt.alias("text")).distinct()
    samples = excerpts.groupBy("lang").applyInPandas(
        build_sample, "lang string, sample binary"
    )
    return LanguageModel(
        {row.lang: bytes(row.sample) for row in sorted(samples.collect())}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cross_entropy`` (bits per byte), based on the full text.

    ``score`` ranges from 0 to 1. It is the predicted language's probability relative to the others,
    times the fraction of the text's bytes seen in its sample, so unseen scripts score low. Ties are
    broken alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model is empty. Duplicate rows get identical results, and existing columns
    with the output names are overwritten.
    """
    languages = np.array(sorted(model.samples), dtype=object)
    samples = [model.samples[language] for language in languages]
    phrase_bits = np.log2([max(len(sample), 2) for sample in samples])
    automata = docs.sparkSession.sparkContext.broadcast(
        [build_transition_table(s) for s in samples]
    )

    @F.pandas_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pd.Series) -> pd.DataFrame:
        predictions = pd.DataFrame(
            {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": np.nan},
            index=texts.index,
        )
        has_letter = regex.compile(_LETTER).search
        texts = texts.loc[
            [len(languages) > 0 and bool(has_letter(text)) for text in texts]
        ]
        sizes = np.array([len(text) for text in texts], np.int64)
        starts = run_starts(
            sizes_to_offsets(sizes)[:-1] // (_LANE_BYTES * _LANES_PER_BATCH)
        )
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            batch = texts.iloc[start:end]
            best_indices, scores, entropies = _cross_parse(
                batch, automata.value, phrase_bits
            )
            predictions.loc[batch.index, "lang_pred"] = languages[best_indices]
            predictions.loc[batch.index, ["score", "cross_entropy"]] = np.c_[
                scores, entropies
            ]
        return predictions

    limit_arrow_batch_size(docs.sparkSession)
    scored_docs = repartition_if_small(docs).select(
        F.struct("*").alias("row"),
        predict_language(text_or_empty(text_column)).alias("verdict"),
    )
    return unpack(
        scored_docs.select("row", "verdict.*"), "lang_pred", "score", "cross_entropy"
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows that score at least ``min_score`` in one of the model's languages.

    An empty model cannot rule out any language, so it only drops texts that contain no letters.
    """
    if not model.samples:
        return docs.where(F.col(text_column).rlike(_LETTER))
    packed = docs.select(
        F.struct("*").alias("document"), F.col(text_column).alias("text")
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return (
        identify_languages(packed, model).where(is_known_language).select("document.*")
    )


def _cross_parse(
    texts: pd.Series,
    automata: list[tuple[np.ndarray, np.ndarray]],
    phrase_bits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best language's index, score and cross entropy for each text."""
    normalized = [normalize(text) for text in texts]
    sizes = np.array([len(text) for text in normalized])
    padded = b"".join(text + bytes(-len(text) % _LANE_BYTES) for text in normalized)
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)
    lane_offsets = sizes_to_offsets(-(-sizes // _LANE_BYTES))[:-1]
    lane_counts = np.array([count_phrases(lanes, *automaton) for automaton in automata])
    phrase_counts, unseen_counts = np.add.reduceat(
        lane_counts, lane_offsets, axis=2
    ).swapaxes(0, 1)

    bits = phrase_counts * phrase_bits[:, None]
    best_indices = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    # Each extra phrase relative to the best language lowers the likelihood by a factor of e.
    odds = np.exp((min_bits - bits) / phrase_bits[best_indices])
    coverage = 1 - unseen_counts[best_indices, np.arange(len(sizes))] / sizes
    return best_indices, coverage / odds.sum(axis=0), min_bits / sizes
