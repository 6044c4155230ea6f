"""Dense toxicity features: lexicon densities, targeted insults, capitalization and obfuscation."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import find_sorted, group_indices, prefix_sums
from farehouse.llm.hashing import StringHasher, distinct_indices_by_group
from farehouse.llm.texts import (
    CAPITAL,
    EXCLAMATION,
    LETTER,
    PUNCTUATION,
    STOP,
    SYMBOL,
    Texts,
    count_kinds,
)

# Common English insults and profanity. Other words and languages are learned from the labels.
ABUSIVE_WORDS = tuple("""
    asshole bastard bitch bullshit clown crap cretin dickhead disgusting dumb dumbass fool fuck
    fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic
    prick scum scumbag shit slut stupid trash twat ugly useless vile wanker whore worthless
    """.split())

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú tus usted ustedes vosotros
    """.split())

# Characters that replace letters in obfuscated words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MASK_CHAR = "*"

# Tokens are looked up both in full and by prefix so that inflected forms match.
STEM_LENGTHS = (4, 6)

# Minimum log-likelihood ratio for a learned term to enter each lexicon, by increasing confidence.
EVIDENCE_THRESHOLDS = {"suspect": 4.0, "likely": 9.0, "certain": 30.0}

_PROXIMITY_TOKENS = 5


def _normalize_char(character: str) -> int:
    if (
        character in (*LEET_SUBSTITUTIONS, MASK_CHAR)
        or unicodedata.category(character)[0] in "LMN"
    ):
        return ord(LEET_SUBSTITUTIONS.get(character, character.lower()[0]))
    return 0


class Tokens:
    """Token and stem hashes for a batch of texts, after lowercasing and normalizing leetspeak."""

    def __init__(self, texts: Texts):
        codes = texts.translated(_normalize_char)
        self.spans = spans = texts.runs(codes > 0)
        self.owner = group_indices(spans.offsets)
        hasher = StringHasher(codes, spans.starts)
        stem_ends = (
            np.minimum(spans.ends, spans.starts + length) for length in STEM_LENGTHS
        )
        self.words = hasher.up_to(spans.ends)
        self.terms = [self.words]
        self.terms += [
            hasher.up_to(ends) + np.uint64(n << 32)
            for n, ends in enumerate(stem_ends, 1)
        ]


def hash_words(words: tuple[str, ...]) -> np.ndarray:
    return np.unique(Tokens(Texts(pa.array(words, pa.string()))).words)


def toxicity_evidence(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, prior: float
) -> np.ndarray:
    """Score how strongly each term indicates toxicity, given its document frequency per class.

    The score is the log-likelihood ratio of the term's share of toxic documents against `prior`.
    It is 0 unless that share is well above chance; see `min_toxic_share`.
    """
    toxic_share = toxic_freq / (toxic_freq + clean_freq).clip(min=1)
    log_ratio = toxic_freq * np.log(toxic_share.clip(min=prior) / prior)
    log_ratio += clean_freq * np.log((1 - toxic_share).clip(min=1e-12) / (1 - prior))
    return np.where(toxic_share >= min_toxic_share(prior), log_ratio, 0)


def min_toxic_share(prior: float) -> float:
    """Return a term's minimum share of toxic documents: two thirds of the way from `prior` to 1."""
    return (prior + 2) / 3


@dataclass(frozen=True)
class Lexicon:
    """Hashes of predefined words, and sorted learned terms with toxic and clean document counts."""

    listed: np.ndarray
    second_person: np.ndarray
    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    prior: float

    def weigh(self, terms: np.ndarray, train_labels: np.ndarray) -> np.ndarray:
        """Return each term's `toxicity_evidence`, leaving its own document out of the counts."""
        term_idx = find_sorted(self.terms, terms)
        known_idx = np.flatnonzero(term_idx >= 0)
        term_idx = term_idx[known_idx]
        labels = train_labels[known_idx]
        weights = np.zeros(len(terms), np.float32)
        weights[known_idx] = toxicity_evidence(
            self.toxic[term_idx] - (labels == 1),
            self.clean[term_idx] - (labels == 0),
            self.prior,
        )
        return weights

    def features(self, texts: Texts, train_labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the features of all texts, keyed by feature name.

        `train_labels` is 0 or 1 for texts used to build the lexicon, and -1 otherwise. Training
        texts use leave-one-out counts to prevent target leakage.
        """
        tokens, kinds = Tokens(texts), texts.kinds()
        spans = tokens.spans
        n_tokens = tokens.spans.counts.clip(min=1)

        def count(mask: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.owner[mask], minlength=len(texts))

        def count_distinct(mask: np.ndarray) -> np.ndarray:
            row_idx = tokens.owner[mask]
            return np.bincount(
                row_idx[distinct_indices_by_group(tokens.words[mask], row_idx)],
                None,
                len(texts),
            )

        is_listed = find_sorted(self.listed, tokens.words) >= 0
        token_labels = train_labels[tokens.owner]
        evidence = np.maximum.reduce(
            [self.weigh(terms, token_labels) for terms in tokens.terms]
        )
        is_second_person = find_sorted(self.second_person, tokens.words) >= 0
        # Pronouns co-occur with insults so often that they would otherwise be learned as insults.
        evidence[is_second_person] = 0
        lexicon_masks = {
            name: is_listed | (evidence >= threshold)
            for name, threshold in EVIDENCE_THRESHOLDS.items()
        }
        lexicon_masks["listed"] = is_listed

        hits = np.flatnonzero(lexicon_masks["likely"])
        window_starts = np.maximum(
            hits - _PROXIMITY_TOKENS, spans.offsets[tokens.owner[hits]]
        )
        window_ends = np.minimum(
            hits + _PROXIMITY_TOKENS + 1, spans.offsets[tokens.owner[hits] + 1]
        )
        pronoun_cumsum = prefix_sums(is_second_person)
        targeted_hits = hits[
            pronoun_cumsum[window_ends] > pronoun_cumsum[window_starts]
        ]

        letter_counts = prefix_sums(kinds <= CAPITAL, np.int32)
        letter_counts = letter_counts[spans.ends] - letter_counts[spans.starts]
        is_obfuscated = (letter_counts > 0) & (letter_counts < spans.lengths)

        char_counts = count_kinds(kinds, texts.offsets)
        n_letters = (char_counts[:, LETTER] + char_counts[:, CAPITAL]).clip(min=1)
        return {
            **{
                f"{name}_density": count(mask) / n_tokens
                for name, mask in lexicon_masks.items()
            },
            **{f"{name}_hits": count(mask) for name, mask in lexicon_masks.items()},
            **{
                f"{name}_variety": count_distinct(mask)
                for name, mask in lexicon_masks.items()
            },
            "second_person": count(is_second_person) / n_tokens,
            "aimed_insults": count(targeted_hits) / n_tokens,
            "capitals": char_counts[:, CAPITAL] / n_letters,
            "exclamations": char_counts[:, EXCLAMATION] / n_tokens,
            "punctuation": (char_counts[:, STOP] + char_counts[:, PUNCTUATION])
            / n_tokens,
            "symbols": char_counts[:, SYMBOL] / n_tokens,
            "disguised": count(is_obfuscated) / n_tokens,
            "disguised_insults": count(is_obfuscated & lexicon_masks["likely"])
            / n_tokens,
            "single_letters": count(spans.lengths == 1) / n_tokens,
            "length": np.log1p(spans.counts),
        }
