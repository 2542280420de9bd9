"""Toxicity scoring with an SVM, using a string subsequence kernel and Nystroem approximation.

The kernel compares words, so an insult obfuscated by deleted, inserted or spaced-out letters stays
similar to the original. Training is multiple-instance learning (Andrews et al., NIPS 2002): a
sentence is scored by its highest-scoring word, the **witness**, and the model alternates between
selecting witnesses from labelled sentences and refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    exp,
    expr,
    make_valid_utf8,
    xxhash64,
)

from carekin.llm.corpus import sample_labelled_docs
from carekin.llm.kernels.subsequences import (
    MAX_LETTERS,
    Landmarks,
    WordClassifier,
    spell,
)
from carekin.llm.steps import per_text, self_contained
from carekin.operators.joins import salted_summary_join
from carekin.sources.scratch import cached, materialize, scratch_scope

MAX_DOCUMENTS = 8_000
MAX_WORDS = 1_000
NUM_LANDMARKS = 512
NUM_REFITS = 3
SVM_COST = 2.0
CUE_LETTERS = 5
STRONG_EVIDENCE_THRESHOLD = 4
# Features of a text's log-odds: the intercept, its two highest margins and its toxic word density.
_FEATURE_EXPRS = [
    "1.0D",
    "least(greatest(margin, -1), 1)",
    "least(greatest(second, -1), 1)",
    "least(sqrt(100 * density), 1.5)",
]


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier and the log-odds calibration weight for each of ``_FEATURE_EXPRS``."""

    margins: WordClassifier
    calibration: tuple[float, ...] = (-1.0, 3.0, 0.0, 2.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, witness)`` for each row, using only its text and no shuffle.

    Scores range from 0 to 1. If several words tie, the first is the witness. A text without letters
    has no witness and is scored as clean.
    """
    terms = zip(model.calibration, _FEATURE_EXPRS)
    log_odds = sum(weight * expr(feature_expr) for weight, feature_expr in terms)
    witness = make_valid_utf8(col("witness").cast("string")).alias("witness")
    scored = _with_margins(docs.select("doc_id", "text"), model.margins)
    return scored.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"), witness)


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, **options
) -> ToxicityModel:
    """Train and calibrate on at most ``max_documents`` documents that have a ``toxic`` label.

    Texts are deduplicated, and count as toxic if any duplicate is. ``options`` are passed to
    ``fit_on_sentences``.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, "toxic", max_documents)
        sample = materialize(sample.groupBy("text").agg(F.max("label").alias("toxic")))
        model = fit_on_sentences(label_sentences(sample), **options)
        scored = _with_margins(sample, model.margins).orderBy(
            xxhash64("margin", "second")
        )
        scored = (
            scored.limit(max_documents)
            .selectExpr(*_FEATURE_EXPRS, "double(toxic)")
            .toArrow()
        )
    *features, toxic = (column.to_numpy() for column in scored.columns)
    calibration = _fit_logistic_regression(
        np.column_stack(features), toxic, np.array(model.calibration)
    )
    return replace(model, calibration=tuple(calibration.tolist()))


@self_contained
def label_sentences(texts: DataFrame) -> DataFrame:
    """Derive labelled sentences ``(text, toxic)`` from texts with document-level labels.

    Every sentence of a clean text is labelled clean. Sentences of a toxic text are labelled toxic
    if they contain one of its cue words, and are dropped otherwise.
    """
    split_expr = r"explode(split(text, '(?<=[.!?])\\s+|\n')) AS text"
    bags = texts.withColumn("bag", xxhash64("text"))
    sentences = _with_normalised_words(bags.selectExpr("bag", "toxic", split_expr))
    cues = (
        _select_cue_words(sentences)
        .groupBy("bag")
        .agg(collect_list("word").alias("cues"))
    )
    with_cues = (
        sentences.filter("toxic")
        .join(cues, "bag")
        .filter("arrays_overlap(words, cues)")
    )
    return (
        sentences.filter("NOT toxic")
        .unionByName(with_cues.drop("cues"))
        .select("text", "toxic")
    )


def fit_on_sentences(
    sentences: DataFrame, landmarks: int = NUM_LANDMARKS, max_words: int = MAX_WORDS
) -> ToxicityModel:
    """Train on any number of ``(text, toxic)`` rows. With no toxic rows, all texts score low.

    Spark computes each sentence's witness. A word is labelled by majority vote of the sentences it
    is the witness of, and weighted by the net vote count. ``max_words`` limits the words each refit
    selects per class: the most frequent toxic words, and the highest-scoring clean words (hard
    negatives), which accumulate across refits.
    """
    bags = sentences.selectExpr(
        "xxhash64(text) AS bag", "boolean(toxic) AS toxic", "text"
    )
    bags = _with_normalised_words(bags.filter("toxic IS NOT NULL"))
    clean_words = bags.filter("NOT toxic").selectExpr(
        "toxic", "explode(words) AS witness"
    )
    cues = _select_cue_words(bags).selectExpr("true AS toxic", "word AS witness")
    toxic, clean = _select_top_words(cues.union(clean_words), "count(*)", max_words)
    classifier = _fit_word_classifier(toxic, clean, landmarks)
    for _ in range(NUM_REFITS):
        witnesses = _with_margins(bags.select("toxic", "text"), classifier)
        toxic, hard_negatives = _select_top_words(
            witnesses, "round(max(margin), 3)", max_words
        )
        clean = {
            word: count
            for word, count in (hard_negatives | clean).items()
            if word not in toxic
        }
        classifier = _fit_word_classifier(toxic, clean, landmarks)
    return ToxicityModel(classifier)


def _with_normalised_words(df: DataFrame) -> DataFrame:
    words = per_text(spell, "ARRAY<BINARY>", make_valid_utf8("text"))
    return materialize(df.withColumn("words", array_distinct(words)))


def _with_margins(df: DataFrame, classifier: WordClassifier) -> DataFrame:
    schema = "witness BINARY, margin DOUBLE, second DOUBLE, density DOUBLE"
    scores = per_text(classifier, schema, make_valid_utf8("text"))
    return df.withColumn("text", scores).select("*", "text.*").drop("text")


def _select_cue_words(bags: DataFrame) -> DataFrame:
    """Return ``(bag, word)`` for the cue words of each toxic bag.

    A cue word has strong evidence, or at least half the highest evidence in its bag. Evidence is
    the occurrence count in toxic bags, heavily discounted by occurrences in clean ones. A word can
    inherit the evidence of its character n-grams, so rare insults benefit from a shared stem.
    """
    tokens = bags.selectExpr("bag", "toxic", "explode(words) AS word")
    counts = tokens.groupBy("word").agg(
        expr("count_if(toxic) AS hits"), expr("count(*) AS uses")
    )
    ngrams = f"""
        transform(
            sequence(1, greatest(length(word) + 3 - {CUE_LETTERS}, 1)),
            at -> xxhash64(substring(concat(X'00', word, X'00'), at, {CUE_LETTERS}))
        )
    """
    ngrams = materialize(counts).selectExpr(
        "*", f"explode({ngrams} || array(xxhash64(0, word))) run"
    )
    evidence = expr("sum(hits) * pow(sum(hits) / (sum(uses) + 1), 4) AS evidence")
    ngram_scores = ngrams.groupBy("run").agg(evidence, expr("count(*) AS count"))
    ngram_scores = materialize(ngram_scores.filter("evidence > 0.05"))
    candidates = salted_summary_join(
        ngrams.filter("2 * hits > uses"), ngram_scores, "run"
    ).groupBy("word")
    candidates = candidates.agg(
        expr("max(uses) AS count"), expr("max(evidence) AS evidence")
    )

    cues = salted_summary_join(
        tokens.filter("toxic").distinct(), materialize(candidates), "word"
    )
    cues = cues.withColumn("best", F.max("evidence").over(Window.partitionBy("bag")))
    return cues.filter(
        f"evidence >= least(best / 2, {STRONG_EVIDENCE_THRESHOLD})"
    ).select("bag", "word")


def _select_top_words(
    witnesses: DataFrame, clean_order: str, limit: int
) -> tuple[dict[bytes, int], ...]:
    """Return the top toxic and clean words, each mapped to the net vote count for its label."""
    words = witnesses.groupBy("witness").agg(
        expr("sum(if(toxic, 1, -1)) AS votes"), expr(f"{clean_order} AS place")
    )

    def collect_top(condition: str, order_col: str) -> dict[bytes, int]:
        rows = (
            words.dropna()
            .filter(condition)
            .orderBy(desc(order_col), "witness")
            .take(limit)
        )
        return {bytes(row.witness): abs(row.votes) for row in rows}

    with cached(words):
        return collect_top("votes > 0", "votes"), collect_top("votes < 0", "place")


def _fit_word_classifier(
    toxic: dict[bytes, int], clean: dict[bytes, int], landmarks: int
) -> WordClassifier:
    """Fit an SVM on toxic and clean words, augmenting toxic words with one inserted character."""
    if not toxic:
        return WordClassifier(np.array([b"?"]), np.zeros(1))
    top_toxic = list(toxic)[: landmarks // 4]
    landmark_words = np.array([*top_toxic, *clean][:landmarks])
    toxic = toxic | {
        word[:pos] + b"?" + word[pos:]: toxic[word] / len(word)
        for word in top_toxic
        for pos in range(1, len(word))
    }
    basis = Landmarks(landmark_words)
    eigvals, eigvecs = np.linalg.eigh(basis.kernel(landmark_words))
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    features = basis.kernel(np.array([*toxic, *clean], f"S{MAX_LETTERS}")) @ whitening
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = SVM_COST * np.array([*toxic.values(), *clean.values()])
    return WordClassifier(landmark_words, whitening @ _fit_svm(features, labels, costs))


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss with Newton's method.

    The bias is fixed at -1, so a word unlike any training word is classified as clean.
    """
    weights = np.zeros(features.shape[1])
    support = np.ones(len(labels), bool)
    for _ in range(30):
        support_vectors = features[support]
        weighted = features[support].T * costs[support]
        hessian = np.eye(len(weights)) + weighted @ support_vectors
        weights = np.linalg.solve(hessian, weighted @ (labels[support] + 1))
        support, prev_support = labels * (features @ weights - 1) < 1, support
        if (support == prev_support).all():
            break
    return weights


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression regularized towards ``prior``, using a fixed Hessian bound."""
    weights = prior.copy()
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(500):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= preconditioner @ (features.T @ errors + weights - prior)
    return weights
