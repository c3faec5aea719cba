"""Toxicity scoring based on fuzzy lexicon matches and their context.

The lexicon gives each match a prior probability of being abusive. Words in the context window and
quotation marks then adjust the log-odds, so "you idiot" scores higher than 'she was called an
"idiot"'. Matches are combined by noisy-OR: a text is toxic if any of its matches is abusive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kpiwatch.llm import ragged
from kpiwatch.llm.abuse_lexicon import Lexicon, learn_lexicon
from kpiwatch.llm.batches import Columns, annotate
from kpiwatch.llm.chunks import Chunk, split_block, iter_text_chunks
from kpiwatch.llm.hashing import hash_spans
from kpiwatch.llm.lexicon_trie import MAX_EDITS, NO_TERM, LexiconTrie
from kpiwatch.llm.logistic import sigmoid
from kpiwatch.llm.sampling import SampleLimits, collect_sample
from kpiwatch.llm.texts import TextBlock
from kpiwatch.llm.wording import MAX_QUOTATION_BYTES, WORDING_BLOCK_BYTES, TokenizedText

WINDOW_WORDS = 5
_WINDOW_BYTES = 256

# English cue words for reported speech and direct address, with their prior log-odds weights.
# Training learns equivalent cues for any language.
_CUES = {
    "said says called calls calling wrote quote quoted reported word term insult slur": -1.5,
    "you your yourself ur u": 1.0,
}
_QUOTED_SHIFT = -4.0

# Non-word features: padding, quotation and a nearby lexicon term. Terms spelled similarly to
# ordinary words also get a feature for being the only match in the text, and one per edit distance.
_NOTHING, _QUOTED, _OTHER_TERM, _ALONE, _CROWDED = range(5)
_FIRST_WORD = _CROWDED + MAX_EDITS + 1
_HASH_BITS = 18
# Prior standard deviations of the word weights and of all other feature weights.
_WORD_SPREAD, _OTHER_SPREAD = 0.5, 2.0
# Clip the regularization gradient so that strong cue words can move far from their prior.
_MAX_RESTRAINT = 2.0
_STEPS, _STEP_SIZE = 300, 0.5

_MATCH = (
    "start: long, end: long, term: string, edits: long, quoted: boolean, chance: double"
)


def _word_features(hashes: np.ndarray) -> np.ndarray:
    return _FIRST_WORD + (hashes >> 64 - _HASH_BITS).astype(np.int32)


def _prior_weights() -> np.ndarray:
    weights = np.zeros(_FIRST_WORD + (1 << _HASH_BITS), np.float32)
    weights[_QUOTED] = _QUOTED_SHIFT
    for cues, weight in _CUES.items():
        weights[_word_features(TextBlock.of(pa.array([cues])).words().hashes())] = (
            weight
        )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context feature weights, and a bias (the log-odds for a text with no matches).

    Only the lexicon is required; the default weights work without training.
    """

    lexicon: Lexicon
    weights: np.ndarray = field(default_factory=_prior_weights)
    bias: float = -4.0


class _Matches(NamedTuple):
    """The row index, prior log-odds and context features of each lexicon match.

    The remaining fields hold its byte span, matched term, edit distance and whether it is quoted.
    """

    rows: np.ndarray
    log_odds: np.ndarray
    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the context-adjusted log-odds that each match is abusive."""
        return self.log_odds + weights[self.features].sum(axis=1, dtype=float)


def fit_toxicity_model(
    labelled: DataFrame,
    lexicon: Lexicon | None = None,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on ``doc_id, text, label`` rows, where label 1 is toxic and 0 is non-toxic.

    If no lexicon is given, one is learned from all labelled rows. Context weights are fitted on a
    sample bounded by ``limits``. Other label values are ignored; if no rows remain, the learned
    lexicon flags nothing as toxic.
    """
    labelled = labelled.select("doc_id", "text", "label").where(col("label").isin(0, 1))
    prior_model = ToxicityModel(lexicon or learn_lexicon(labelled))
    sample = collect_sample(labelled, limits)
    trie = prior_model.lexicon.trie()
    chunks = iter_text_chunks(
        sample.texts, WORDING_BLOCK_BYTES, 2 * MAX_QUOTATION_BYTES
    )
    if not len(sample.labels):
        return prior_model
    matches = _find_all_matches(chunks, prior_model.lexicon, trie)
    return _fit_weights(
        prior_model, matches, sample.labels, sample.weights / sample.weights.mean()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``n_abusive``, the count of likely abusive matches.

    Null and empty texts score the same as any text with no matches. Long texts are scanned in full
    in overlapping chunks, and scores are not normalized by length. Rows are scored independently,
    regardless of id, and empty input returns no rows. Existing output columns are overwritten.
    """
    trie = model.lexicon.trie()

    def score_block(block: TextBlock) -> Columns:
        matches = _find_block_matches(block, model.lexicon, trie)
        rows = matches.rows
        margins = matches.margins(model.weights)
        hazards = np.bincount(rows, np.logaddexp(0, margins), len(block))
        return {
            "score": -np.expm1(-hazards - np.logaddexp(0, model.bias)),
            "n_abusive": np.bincount(rows[margins > 0], minlength=len(block)),
        }

    return annotate(
        docs,
        "score double, n_abusive long",
        score_block,
        block_bytes=WORDING_BLOCK_BYTES,
    )


def explain_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the lexicon ``matches`` that contribute to each text's score, for moderator review.

    Each match has ``start`` and ``end`` UTF-8 byte offsets, the lexicon ``term``, the edit distance
    (``edits``), a ``quoted`` flag and the probability that it is abusive (``chance``). Matches are
    ordered by position, and texts are never truncated. Null and empty texts have no matches,
    duplicate rows are processed independently, and empty input returns no rows. An existing
    ``matches`` column is overwritten.
    """
    trie = model.lexicon.trie()
    terms = pa.array(model.lexicon.terms, pa.string())

    def explain_block(block: TextBlock) -> Columns:
        matches = _find_block_matches(block, model.lexicon, trie)
        fields = {
            "start": matches.starts,
            "end": matches.ends,
            "term": terms.take(matches.terms),
            "edits": matches.edits,
            "quoted": matches.quoted,
            "chance": sigmoid(matches.margins(model.weights)),
        }
        row_offsets = np.searchsorted(matches.rows, np.arange(len(block) + 1))
        return {
            "matches": ragged.list_array(
                pa.record_batch(fields).to_struct_array(), row_offsets
            )
        }

    schema = f"matches array<struct<{_MATCH}>>"
    return annotate(docs, schema, explain_block, block_bytes=WORDING_BLOCK_BYTES)


def _find_block_matches(
    block: TextBlock, lexicon: Lexicon, trie: LexiconTrie
) -> _Matches:
    chunks = split_block(block, WORDING_BLOCK_BYTES, 2 * MAX_QUOTATION_BYTES)
    return _find_all_matches(chunks, lexicon, trie)


def _find_all_matches(
    chunks: Iterable[Chunk], lexicon: Lexicon, trie: LexiconTrie
) -> _Matches:
    """Combine the matches from all chunks and add the ``_ALONE`` feature.

    A match is isolated if the probabilities of the other matches in its text sum to less than 0.5.
    """
    chunk_matches, bytes_read = [], Counter()
    for chunk in chunks:
        chunk_matches.append(
            _matches(chunk, bytes_read[chunk.rows.start], lexicon, trie)
        )
        bytes_read[chunk.rows.start] += chunk.end - chunk.start
    matches = _Matches(*map(np.concatenate, zip(*chunk_matches)))
    probs = sigmoid(matches.log_odds)
    other_prob_sums = np.bincount(matches.rows, probs)[matches.rows] - probs
    is_isolated = (other_prob_sums < 0.5) & (matches.features[:, 0] != _NOTHING)
    return matches._replace(
        features=np.column_stack((matches.features, is_isolated * np.int32(_ALONE)))
    )


def _matches(
    chunk: Chunk, chunk_offset: int, lexicon: Lexicon, trie: LexiconTrie
) -> _Matches:
    words = TokenizedText.of(chunk.block)
    term_ids, edits = trie.nearest(words.vocabulary)
    candidates = np.flatnonzero(term_ids != NO_TERM)
    probs = np.zeros(len(term_ids))
    is_harmless = [
        word in lexicon.harmless
        for word in words.vocabulary.take(candidates).to_pylist()
    ]
    probs[candidates] = np.where(
        is_harmless, 0, lexicon.chances[term_ids[candidates], edits[candidates]]
    )

    spans = words.spans
    match_indices = np.flatnonzero((probs > 0)[words.codes])
    match_indices = match_indices[
        (spans.starts[match_indices] >= chunk.start)
        & (spans.starts[match_indices] < chunk.end)
    ]
    rows = np.searchsorted(spans.offsets, match_indices, "right") - 1
    codes = words.codes[match_indices]
    context_features = _window_features(
        words, match_indices, rows, is_term=(probs > 0) & (edits == 0)
    )
    edit_features = np.isin(term_ids[codes], lexicon.crowded) * (
        _CROWDED + edits[codes]
    )
    features = np.column_stack(
        (edit_features, words.quoted[match_indices] * _QUOTED, context_features)
    ).astype(np.int32)
    block_to_text_shift = chunk_offset - chunk.start - chunk.block.offsets[rows]
    return _Matches(
        rows=chunk.rows.start + rows,
        log_odds=-np.log(1 / probs[codes] - 1),
        features=features,
        starts=spans.starts[match_indices] + block_to_text_shift,
        ends=spans.ends[match_indices] + block_to_text_shift,
        terms=term_ids[codes],
        edits=edits[codes],
        quoted=words.quoted[match_indices],
    )


def _window_features(
    words: TokenizedText, found: np.ndarray, rows: np.ndarray, is_term: np.ndarray
) -> np.ndarray:
    """Return a feature id for each context word around each match, within the same text."""
    spans = words.spans
    window_offsets = np.r_[-WINDOW_WORDS:0, 1 : WINDOW_WORDS + 1]
    unclipped = found[:, None] + window_offsets
    centre = spans.starts[found, None]
    neighbours = np.clip(
        unclipped, spans.offsets[rows, None], spans.offsets[rows + 1, None] - 1
    )
    starts = spans.starts[neighbours]
    ends = spans.ends[neighbours]
    in_window = (neighbours == unclipped) & (
        np.maximum(centre - starts, ends - centre) <= _WINDOW_BYTES
    )
    features = np.full(neighbours.shape, _NOTHING)
    features[in_window] = _word_features(
        hash_spans(spans.data, starts[in_window], ends[in_window])
    )
    features[in_window & is_term[words.codes[neighbours]]] = _OTHER_TERM
    return features


def _fit_weights(
    start: ToxicityModel,
    matches: _Matches,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> ToxicityModel:
    """Fit MAP weights with AdaGrad, with ``start`` as the prior. Labels are per text, not match."""
    feature_ids, features = np.unique(matches.features, return_inverse=True)
    prior_mean = np.append(start.weights[feature_ids], start.bias).astype(float)
    prior_std = np.append(
        np.where(feature_ids < _FIRST_WORD, _OTHER_SPREAD, _WORD_SPREAD), _OTHER_SPREAD
    )
    trainable = np.append(feature_ids != _NOTHING, True)
    params = prior_mean.copy()
    grad_sq_sum = np.ones(len(prior_mean))
    # The lexicon was learned from the same texts, so its probabilities may be lowered, not raised.
    upper_bounds = np.append(
        np.where((feature_ids >= _ALONE) & (feature_ids < _FIRST_WORD), 0, np.inf),
        np.inf,
    )
    for _ in range(_STEPS):
        margins = matches.log_odds + params[features].sum(axis=1)
        hazards = np.bincount(matches.rows, np.logaddexp(0, margins), len(labels))
        hazards = hazards + np.logaddexp(0, params[-1])
        hazard_grad = sample_weights * (labels / -np.expm1(-hazards) - 1)
        match_grad = np.repeat(
            hazard_grad[matches.rows] * sigmoid(margins), features.shape[1]
        )
        feature_grad = np.bincount(features.ravel(), match_grad, len(feature_ids))
        gradient = np.append(feature_grad, hazard_grad.sum() * sigmoid(params[-1]))
        penalty_grad = np.clip(
            (params - prior_mean) / prior_std**2, -_MAX_RESTRAINT, _MAX_RESTRAINT
        )
        gradient = trainable * (gradient - penalty_grad)
        grad_sq_sum += gradient**2
        params = np.minimum(
            params + _STEP_SIZE * gradient / np.sqrt(grad_sq_sum), upper_bounds
        )
    weights = start.weights.copy()
    weights[feature_ids] = params[:-1]
    return ToxicityModel(start.lexicon, weights, float(params[-1]))
