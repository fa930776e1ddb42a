"""Toxicity scoring using positive-unlabelled (PU) learning on confirmed toxic documents and the corpus.

Moderation labels toxic texts far more reliably than clean ones, so no document is treated as a known negative.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import pu_learning
from orderloom.llm.batches import map_batches
from orderloom.llm.columns import null_to_empty, extract_terms
from orderloom.llm.copies import WeightedTexts, count_distinct_texts, weight_duplicates
from orderloom.llm.pu_learning import Examples
from orderloom.runtime.scratch import materialize, materialize_with_count, scope, staged
from orderloom.runtime.sizing import shuffle_partitions

TOXICITY_THRESHOLD = 0.3
# Feature selection thresholds: a term's log-likelihood ratio and the estimated toxic fraction of texts containing it.
_MIN_EVIDENCE, _MIN_TOXIC_SHARE = 7.0, 0.5
# L2 regularization strength, in units of misclassified positives.
_WEIGHT_PENALTY = 0.005
# Stemming strips suffixes of these lengths, so inflections too rare to learn individually share a feature.
_ENDING_CHARS, _MIN_STEM_CHARS = (1, 2), 3
# The size feature is roughly linear up to this many distinct terms, and logarithmic beyond.
_SIZE_UNIT = 500


class ToxicityModel(NamedTuple):
    """Linear classifier whose log odds are ``bias`` plus the ``weights`` of each distinct term and its stems.

    Stems end in ``*``. Long texts contain more toxic terms by chance, so a length penalty of
    ``allowance`` times the size feature is subtracted.
    """

    weights: Mapping[str, float]
    bias: float
    allowance: float = 0.0

    def score(self, text: Column) -> Column:
        """Return a toxicity score between 0 and 1 for a non-null text."""
        margin = self._margin(text) if self.weights else F.lit(self.bias)
        return 1 / (1 + F.exp(-margin))

    def _margin(self, text: Column) -> Column:
        vocabulary = pa.array(list(self.weights))
        weights = np.array(list(self.weights.values()), float)
        bias, length_penalty = self.bias, self.allowance

        def compute_margins(joined_terms: pa.Array) -> pa.Array:
            rows, features, sizes = _extract_features(joined_terms, vocabulary)
            return pa.array(
                np.bincount(rows, weights[features], len(sizes))
                - length_penalty * sizes
                + bias
            )

        return map_batches(_space_separated_terms(text), compute_margins, "double")


def train_toxicity_model(
    docs: DataFrame,
    positive_docs: DataFrame,
    prior: float,
    max_positives: int = 50_000,
    bag_size: int = 100_000,
) -> ToxicityModel:
    """Train a PU classifier from the ``doc_id`` values in ``positive_docs``; ``prior`` is the toxic fraction of ``docs``.

    Exact duplicates count as one text, which is positive if any of them is. At most ``max_positives``
    positives are sampled by hash. All of ``docs`` is used as unlabelled data, and every informative
    term or stem becomes a feature. Texts are partitioned into bags of about ``bag_size``; one
    classifier is trained per bag within a single task, and the coefficients are averaged.

    Null texts are treated as empty. Null, unknown and duplicate positive IDs are ignored. If there
    are no positives or no informative terms, the model predicts the prior for every text.
    """
    baseline_model = ToxicityModel({}, pu_learning.log_odds(prior))
    with scope(docs.sparkSession):
        texts = weight_duplicates(docs, "doc_id")
        positive_rows = materialize(
            texts.rows.drop("text").join(
                positive_docs.select("doc_id").distinct(), "doc_id"
            )
        )
        sampled_hashes = (
            positive_rows.select("text_hash")
            .distinct()
            .orderBy("text_hash")
            .limit(max_positives)
        )
        positives, positive_count = materialize_with_count(
            sampled_hashes.withColumn("confirmed", F.lit(True))
        )
        if not positive_count:
            return baseline_model
        corpus = texts.rows.join(F.broadcast(positives), "text_hash", "left")
        text_prior = _estimate_distinct_text_prior(prior, texts, positive_rows)
        bag_count = -(-texts.text_count // bag_size)
        vocabulary = _select_informative_terms(
            corpus, positive_count / texts.text_count, text_prior
        )
        if not vocabulary:
            return baseline_model
        *weights, length_penalty, bias = _train_bagged_classifier(
            corpus, vocabulary, bag_count, text_prior, positive_count
        )
    return ToxicityModel(
        {term: weight for term, weight in zip(vocabulary, weights) if weight},
        bias,
        length_penalty,
    )


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train from a labelled random sample, using rows with ``toxic`` = 1 as positives and their rate as the prior."""
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.zeroifnull(F.avg(is_toxic.cast("int")))).first()[0]
    return train_toxicity_model(docs, labels.filter(is_toxic), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1. Texts are not truncated, and null texts are scored as empty."""
    return docs.withColumn("toxicity", model.score(null_to_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(model.score(null_to_empty()) < threshold)


def _estimate_distinct_text_prior(
    prior: float, texts: WeightedTexts, positive_rows: DataFrame
) -> float:
    """Estimate the toxic fraction of distinct texts, assuming toxic rows are duplicated as often as known positives."""
    mean_weight = positive_rows.agg(
        F.avg(F.col("weight").cast("decimal(19, 18)"))
    ).first()[0]
    return min(1.0, prior * texts.row_count * float(mean_weight) / texts.text_count)


def _with_stems(term: Column) -> Column:
    """Return an array of the term followed by its stems, with null for stems that are too short."""
    lengths = [F.length(term) - suffix_length for suffix_length in _ENDING_CHARS]
    stems = [
        F.when(length >= _MIN_STEM_CHARS, F.concat(F.left(term, length), F.lit("*")))
        for length in lengths
    ]
    return F.array(term, *stems)


def _space_separated_terms(text: Column) -> Column:
    return F.array_join(extract_terms(text), " ")


def _extract_features(
    joined_terms: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and vocabulary indices of matching terms and stems, sorted as pairs, and each text's size feature.

    A stem appears once per term that produces it. Sizes are rounded to one decimal place so that texts
    with identical features still aggregate into a small number of examples.
    """
    term_lists = pc.split_pattern(joined_terms, " ")
    encoded = term_lists.flatten().dictionary_encode()
    distinct_terms = encoded.dictionary.cast(pa.string())
    term_ids = encoded.indices.to_numpy()
    forms = [distinct_terms]
    for suffix_length in _ENDING_CHARS:
        stems = pc.utf8_replace_slice(
            distinct_terms, -suffix_length, np.iinfo(np.int32).max, "*"
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(stems), _MIN_STEM_CHARS), stems, None)
        )
    vocab_indices = (
        pc.index_in(pa.concat_arrays(forms), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )
    token_features = vocab_indices[:, term_ids]
    form_idx, token_idx = np.nonzero(token_features >= 0)
    rows = term_lists.value_parent_indices().to_numpy()[token_idx]
    features = token_features[form_idx, token_idx]
    order = np.lexsort((features, rows))
    return (
        rows[order],
        features[order],
        np.log1p(term_lists.value_lengths().to_numpy() / _SIZE_UNIT).round(1),
    )


def _term_counts(corpus: DataFrame) -> DataFrame:
    """Compute positive (``hits``) and total (``texts``) document frequencies for each term or stem in a positive text.

    Stem totals are estimated from the aggregated term counts rather than by stemming every text. This assumes
    all texts containing a stem have as many inflections of it as the positives do. Duplicates count once.
    """
    doc_terms = extract_terms(F.col("text"))
    weight = F.col("weight")
    occurrences = corpus.select(
        "confirmed", "weight", F.explode(doc_terms).alias("term")
    )
    doc_frequencies = occurrences.groupBy("term").agg(
        count_distinct_texts(F.when(F.col("confirmed"), weight)).alias("hits"),
        count_distinct_texts(weight).alias("texts"),
    )
    stem_groups = doc_frequencies.withColumn(
        "term", F.explode(_with_stems(F.col("term")))
    ).groupBy("term")
    ratios = stem_groups.agg(
        F.try_divide(F.sum("texts"), F.sum("hits")).alias("texts_per_hit")
    ).dropna()
    terms_and_stems = F.array_distinct(F.flatten(F.transform(doc_terms, _with_stems)))
    positive_terms = corpus.filter("confirmed").select(
        "weight", F.explode(terms_and_stems).alias("term")
    )
    hits = positive_terms.groupBy("term").agg(
        count_distinct_texts(weight).alias("hits")
    )
    return hits.join(ratios, "term").select(
        "term", "hits", (F.col("hits") * F.col("texts_per_hit")).alias("texts")
    )


def _select_informative_terms(
    corpus: DataFrame, positive_rate: float, prior: float
) -> list[str]:
    """Select the terms and stems that are overrepresented in positive texts, using a likelihood-ratio test."""
    counts = _term_counts(corpus)
    hits = F.col("hits")
    total = F.col("texts")

    def llr_contribution(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(F.try_divide(count, total * expected_rate)))

    log_likelihood_ratio = llr_contribution(hits, positive_rate) + llr_contribution(
        total - hits, 1 - positive_rate
    )
    is_likely_toxic = (hits > total * positive_rate) & (
        hits / (total + 1) * prior / positive_rate >= _MIN_TOXIC_SHARE
    )
    informative_terms = counts.filter(
        is_likely_toxic & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).select("term")
    return sorted(row.term for row in informative_terms.collect())


def _train_bagged_classifier(
    corpus: DataFrame,
    vocabulary: list[str],
    bag_count: int,
    prior: float,
    positive_count: int,
) -> list[float]:
    vocab_array = pa.array(vocabulary)
    feature_count = len(vocabulary)

    def featurize(joined_terms: pa.Array) -> pa.Array:
        rows, features, sizes = _extract_features(joined_terms, vocab_array)
        feature_lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(sizes) + 1)).astype(np.int32), features
        )
        return pa.StructArray.from_arrays(
            [feature_lists, pa.array(sizes)], ["features", "size"]
        )

    example = map_batches(
        _space_separated_terms(F.col("text")),
        featurize,
        "struct<features: array<int>, size: double>",
    )
    featurized = corpus.select(
        "confirmed",
        "weight",
        F.pmod("text_hash", F.lit(bag_count)).cast("int").alias("bag"),
        example.alias("example"),
    ).select("bag", "confirmed", "weight", "example.*")
    aggregated = featurized.groupBy("bag", "confirmed", "features", "size").agg(
        count_distinct_texts(F.col("weight")).alias("count")
    )
    with staged(aggregated) as examples:
        positives = Examples.of(examples.filter("confirmed").toArrow())

        def train_bag(bag: pa.Table) -> pa.Table:
            coefficients = pu_learning.fit(
                positives,
                Examples.of(bag),
                feature_count,
                prior,
                _WEIGHT_PENALTY / positive_count,
            )
            return pa.table(
                {"position": range(len(coefficients)), "value": coefficients}
            )

        by_bag = examples.repartitionById(
            min(bag_count, shuffle_partitions(corpus.sparkSession)), "bag"
        ).groupBy("bag")
        classifiers = by_bag.applyInArrow(train_bag, "position long, value double")
        return [
            mean
            for _, mean in sorted(
                classifiers.groupBy("position").avg("value").collect()
            )
        ]
