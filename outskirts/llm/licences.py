"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over unigrams and bigrams predicts each paragraph's licence family, or ``unknown`` for
non-licence text and unlisted licences. The weights are embedded in the query as literals, so inference uses only
built-in SQL functions and needs no shuffle. Notices wrapped over several lines are also classified as a whole.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.frames import with_expensive_column
from outskirts.llm.documents import select_id_and_text, sanitize_text, sample_per_label
from outskirts.llm.licence_texts import TEMPLATES, UNKNOWN, example_paragraphs
from outskirts.scratch import checkpointed

# Corpus paragraphs that match none of these terms are used as negative examples.
_LEGAL_WORDING = r"(?i)licen[cs]|copyright|rights|permission|permitted|public domain|commons|proprietary|gpl|\bcc"
_BUCKETS = 4096
_BIGRAMS_SQL = (
    "transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w))"
)
_TEMPLATE_SCHEMA = "struct<family: int, text: string, pairs: array<string>>"

# Search window for a wrapped notice, as a multiple of the template length. Stops widely scattered words from matching.
_STRETCH = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Regularisation strength, and limits on distinct examples per family (sampled by hash) and vocabulary size."""

    examples_per_family: int = 2000
    max_ngrams: int = 5000
    regularisation: float = 1e-4


@dataclass(frozen=True)
class LicenceModel:
    """A linear model whose calibrated log-odds for ``families`` are ``intercepts`` plus each n-gram's ``weights``.

    ``buckets`` is a hash table that maps an n-gram to its row index in ``weights``.
    """

    families: Sequence[str]
    buckets: Sequence[Mapping[str, int]]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]


@dataclass(frozen=True)
class ConfirmationThresholds:
    """The minimum probability to predict a family, and the minimum fraction of a template's bigrams to confirm it."""

    min_probability: float = 0.5
    min_overlap: float = 0.8


def build_training_examples(
    docs: DataFrame, n_documents: int = 300, paragraphs_per_document: int = 5
) -> DataFrame:
    """Return ``text`` and ``family`` for the built-in examples and a bounded sample of negatives from ``docs``."""
    rows = [{"text": text, "family": family} for text, family in example_paragraphs()]
    built_in = docs.sparkSession.range(0, 1, 1, 1).select(
        F.inline(_nested_literal(rows, "array<struct<text: string, family: string>>"))
    )
    negatives = F.filter(F.split("text", "\n"), lambda p: ~p.rlike(_LEGAL_WORDING))
    hash_sorted = F.sort_array(
        F.transform(negatives, lambda p: F.struct(F.hash(p), p.alias("text")))
    )
    sample = sample_per_label(
        docs.select("text", F.lit(UNKNOWN).alias("label")), n_documents
    )
    return built_in.union(
        sample.select(
            F.explode(F.slice(hash_sorted.text, 1, paragraphs_per_document)), "label"
        )
    )


def fit_licences(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LicenceModel:
    """Fit a licence classifier on ``text`` and ``family``, ignoring rows where either is null.

    The examples must include ``unknown`` and at least one other family. Only n-grams from the licence examples are used
    as features, so the model stays small regardless of the negative examples. A fifth of the examples is held out to
    calibrate the probabilities with a temperature and a bias shift for the unknown class.
    """
    sample = sample_per_label(
        examples.selectExpr("text", "family AS label"), config.examples_per_family
    )
    sample = checkpointed(
        _with_ngrams(sample, sanitize_text())
        .coalesce(1)
        .sortWithinPartitions("label", "draw")
    )
    families = sorted(sample.agg(F.collect_set("label")).first()[0])
    if UNKNOWN not in families or len(families) < 2:
        raise ValueError(
            f"Need examples of {UNKNOWN!r} and of a licence family, not of {families}"
        )
    counts = (
        sample.filter(F.col("label") != UNKNOWN)
        .select(F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .count()
    )
    vocabulary = counts.orderBy(F.desc("count"), "ngram").limit(config.max_ngrams)
    vocabulary = vocabulary.select("ngram", _bucket(F.col("ngram"))).collect()
    buckets = [{} for _ in range(_BUCKETS)]
    for index, (ngram, bucket) in enumerate(vocabulary):
        buckets[bucket][ngram] = index

    sample = sample.withColumn(
        "label", F.array_position(F.lit(families), F.col("label")).cast("int") - 1
    )
    is_holdout = F.expr("pmod(draw, 5) = 0")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [r.ngram for r in vocabulary], "ngrams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=config.regularisation,
        standardization=False,
        maxIter=40,
    )
    # The metadata keeps a family in the model even if all its examples are held out.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
    fitted = regression.fit(
        vectorizer.transform(sample.filter(~is_holdout)).withMetadata("label", metadata)
    )
    model = LicenceModel(
        families,
        buckets,
        fitted.coefficientMatrix.toArray().T.tolist(),
        list(fitted.interceptVector),
    )
    return _calibrate(model, sample.filter(is_holdout))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    thresholds: ConfirmationThresholds = ConfirmationThresholds(),
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    separator: str = "\n",
) -> DataFrame:
    """Split each document on the ``separator`` regex and return one classified row per paragraph.

    A template match that spans two or more paragraphs produces an extra row with their combined text and the index of
    the first. A row contained in such a longer span is flagged as a ``fragment``.

    Returns ``doc_id``, ``paragraph`` (zero-based), ``text``, ``family`` and its ``probability``, the family's closest
    ``template`` and its ``overlap``, ``confirmed`` and ``fragment``. Null or empty text yields one empty paragraph.
    """
    templates_by_family = _template_bigrams(docs, model.families, templates)
    df = _split_passages(docs, separator, templates_by_family, thresholds.min_overlap)
    df = with_expensive_column(
        _with_ngrams(df, F.col("text")), "log_odds", _log_odds(model)
    )
    df = with_expensive_column(df, "highest", F.array_max("log_odds"))
    sum_exp = F.aggregate(
        "log_odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("highest"))
    )
    df = with_expensive_column(df, "odds", sum_exp)
    top_class = F.array_position("log_odds", F.col("highest")).cast("int") - 1
    is_confident = 1 / F.col("odds") >= thresholds.min_probability
    df = df.withColumn(
        "choice",
        F.when(is_confident, top_class).otherwise(model.families.index(UNKNOWN)),
    )

    def score_template(template: Column) -> Column:
        n_shared = F.size(F.array_intersect(template.pairs, F.col("ngrams")))
        overlap = F.try_divide(n_shared, F.size(template.pairs))
        text = template.text.alias("template")
        bigrams = template.pairs.alias("pairs")
        return F.struct(
            overlap.alias("overlap"), n_shared.alias("shared"), text, bigrams
        )

    def supersedes_match(template: Column) -> Column:
        # A line ending in "CC BY" must not confirm that licence if the next line starts with "NC".
        return (template.family != F.col("choice")) & (
            F.size(F.array_except("closest.pairs", template.pairs)) == 0
        )

    family_templates = _nested_literal(
        templates_by_family, f"array<array<{_TEMPLATE_SCHEMA}>>"
    )[F.col("choice")]
    is_confirmed = (F.col("closest.overlap") >= thresholds.min_overlap) & ~F.exists(
        "around", supersedes_match
    )
    return with_expensive_column(
        df, "closest", F.array_max(F.transform(family_templates, score_template))
    ).select(
        "doc_id",
        "paragraph",
        "text",
        F.lit(list(model.families))[F.col("choice")].alias("family"),
        F.expr("exp(log_odds[choice] - highest) / odds AS probability"),
        "closest.template",
        "closest.overlap",
        F.coalesce(is_confirmed, F.lit(False)).alias("confirmed"),
        (F.size("around") > 0).alias("fragment"),
    )


def document_licences(paragraphs: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`classify_paragraphs` by ``doc_id``. Null ids are grouped as one document.

    Returns ``licence``, the confirmed family with the highest ``probability`` (ties go to the last alphabetically),
    with its ``paragraph`` and ``template``; all confirmed ``families``; and ``n_unconfirmed``, the number of
    non-fragment paragraphs classified as a licence that match no template. The licence is ``unknown`` if no paragraph
    is confirmed.
    """
    is_confirmed = F.col("confirmed")
    return (
        paragraphs.groupBy("doc_id")
        .agg(
            F.max(
                F.when(
                    is_confirmed,
                    F.struct("probability", "family", "paragraph", "template"),
                )
            ).alias("best"),
            F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(
                ~is_confirmed & ~F.col("fragment") & (F.col("family") != UNKNOWN)
            ).alias("n_unconfirmed"),
        )
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
            "best.probability",
            "best.paragraph",
            "best.template",
            "families",
            "n_unconfirmed",
        )
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as an expression that the optimiser constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _bucket(ngram: Column) -> Column:
    return F.hash(ngram).bitwiseAND(_BUCKETS - 1)


def _split_passages(
    docs: DataFrame, separator: str, templates: list[list[dict]], min_overlap: float
) -> DataFrame:
    """Return ``doc_id``, ``paragraph`` and ``text`` for each line and each multi-line template match.

    ``around`` lists the templates of the longer matches that enclose the passage.
    """

    def build_passage(first: Column, last: Column, text: Column) -> Column:
        enclosing = F.filter(
            "runs",
            lambda r: (r.first <= first)
            & (r.last >= last)
            & (r.last - r.first > last - first),
        )
        return F.struct(
            first.alias("paragraph"),
            text.alias("text"),
            enclosing.template.alias("around"),
        )

    def join_lines(span: Column) -> Column:
        return build_passage(
            span[0],
            span[1],
            F.array_join(F.slice("lines", span[0] + 1, span[1] - span[0] + 1), " "),
        )

    df = with_expensive_column(
        select_id_and_text(docs), "lines", F.split("text", separator)
    )
    df = _with_wrapped_runs(
        df, [t for family_templates in templates for t in family_templates], min_overlap
    )
    lines = F.transform("lines", lambda line, i: build_passage(i, i, line))
    spans = F.array_distinct(
        F.transform("runs", lambda run: F.array(run.first, run.last))
    )
    return df.select(
        "doc_id", F.inline(F.concat(lines, F.transform(spans, join_lines)))
    )


def _with_wrapped_runs(
    df: DataFrame, templates: list[dict], min_overlap: float
) -> DataFrame:
    """Add ``runs``: the ``first`` and ``last`` line and the ``template`` of each match that spans several ``lines``."""

    def is_match(bigrams: Column, template: Column) -> Column:
        return (
            F.try_divide(
                F.size(F.array_intersect(template.pairs, bigrams)),
                F.size(template.pairs),
            )
            >= min_overlap
        )

    def find_matches(template: Column) -> Column:
        def window_at(start: Column) -> Column:
            return F.slice("pairs", start + 1, _STRETCH * F.size(template.pairs))

        def build_run(start: Column) -> Column:
            end = start + F.array_max(
                F.transform(
                    template.pairs, lambda b: F.array_position(window_at(start), b)
                )
            )
            first, last = (F.col("line_of")[word_index] for word_index in (start, end))
            return F.struct(
                first.alias("first"), last.alias("last"), template.alias("template")
            )

        starts = F.transform(
            "pairs",
            lambda bigram, i: F.when(F.array_contains(template.pairs, bigram), i),
        )
        return F.transform(
            F.filter(
                F.array_compact(starts), lambda i: is_match(window_at(i), template)
            ),
            build_run,
        )

    # Prefilter on the full text: a template must match there to match any window, so most texts skip the search.
    all_bigrams = _nested_literal(
        sorted({bigram for t in templates for bigram in t["pairs"]}), "array<string>"
    )
    df = with_expensive_column(df, "words", _words(F.array_join("lines", " ")))
    df = with_expensive_column(df, "pairs", F.expr(_BIGRAMS_SQL))
    df = with_expensive_column(df, "found", F.array_intersect("pairs", all_bigrams))
    candidates = F.filter(
        _nested_literal(templates, f"array<{_TEMPLATE_SCHEMA}>"),
        lambda t: is_match(F.col("found"), t),
    )
    df = with_expensive_column(
        df, "held", F.when(F.size("found") > 0, candidates).otherwise(F.array())
    )
    word_to_line = F.flatten(
        F.transform("lines", lambda line, i: F.array_repeat(i, F.size(_words(line))))
    )
    df = with_expensive_column(df, "line_of", F.when(F.size("held") > 0, word_to_line))
    runs = F.filter(
        F.flatten(F.transform("held", find_matches)), lambda run: run.first < run.last
    )
    return with_expensive_column(df, "runs", runs)


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+"), 0)


def _with_ngrams(df: DataFrame, text: Column) -> DataFrame:
    """Tokenize ``text`` and add ``words`` (unigrams), ``pairs`` (bigrams) and ``ngrams`` (both)."""
    return (
        with_expensive_column(df, "words", _words(text))
        .withColumn("pairs", F.expr(_BIGRAMS_SQL))
        .withColumn("ngrams", F.concat("words", "pairs"))
    )


def _log_odds(model: LicenceModel) -> Column:
    # Spark map lookups are linear scans, so bucketing avoids scanning the whole vocabulary for every n-gram.
    buckets = _nested_literal(model.buckets, "array<map<string, int>>")
    weights = _nested_literal(model.weights, "array<array<double>>")
    feature_indices = F.transform(
        "ngrams", lambda ngram: F.try_element_at(buckets[_bucket(ngram)], ngram)
    )
    return F.aggregate(
        F.array_compact(F.array_distinct(feature_indices)),
        _nested_literal(model.intercepts, "array<double>"),
        lambda acc, i: F.zip_with(
            acc, weights[i], lambda total, weight: total + weight
        ),
    )


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Calibrate the model by grid search for the temperature and unknown-class shift with the lowest log loss."""
    unknown_id = model.families.index(UNKNOWN)
    loss_sql = "ln(aggregate(adjusted, 0D, (total, value) -> total + exp(value - adjusted[label])))"
    best = (
        with_expensive_column(holdout, "log_odds", _log_odds(model))
        .withColumn(
            "temperature", F.explode(F.lit([2 ** (step / 4) for step in range(-4, 5)]))
        )
        .withColumn("shift", F.explode(F.lit([step / 2 for step in range(-4, 5)])))
        .withColumn(
            "adjusted",
            F.expr(
                f"transform(log_odds, (v, i) -> v / temperature + if(i = {unknown_id}, shift, 0))"
            ),
        )
        .groupBy("temperature", "shift")
        .agg(F.expr(f"sum({loss_sql}) AS loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    temperature, shift = best[:2] if best else (1.0, 0.0)
    weights = [
        [round(weight / temperature, 4) for weight in row] for row in model.weights
    ]
    intercepts = [
        round(bias / temperature + shift * (k == unknown_id), 4)
        for k, bias in enumerate(model.intercepts)
    ]
    return LicenceModel(model.families, model.buckets, weights, intercepts)


def _template_bigrams(
    docs: DataFrame, families: Sequence[str], templates: Mapping[str, Sequence[str]]
) -> list[list[dict]]:
    """Return each template's ``text`` and distinct bigrams (``pairs``) by family, using the paragraph tokenizer."""
    texts = _nested_literal(
        [text for family_texts in templates.values() for text in family_texts],
        "array<string>",
    )
    df = _with_ngrams(
        docs.sparkSession.range(0, 1, 1, 1).select(F.explode(texts).alias("text")),
        F.col("text"),
    )
    bigrams_by_text = dict(df.select("text", F.array_distinct("pairs")).collect())
    return [
        [
            {"family": family_id, "text": text, "pairs": bigrams_by_text[text]}
            for text in templates.get(family, ())
        ]
        for family_id, family in enumerate(families)
    ]
