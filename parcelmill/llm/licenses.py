"""Detect licence notices with a trained paragraph classifier, and confirm them against templates.

A multinomial logistic regression over sparse word unigrams and bigrams labels each paragraph with a
licence family or `unknown`. It learns the families from their public notices, and `unknown` from
hard negatives and corpus paragraphs. The temperature and the `unknown` bias are then calibrated on
held-out examples. A prediction is confirmed only if the paragraph also contains most of one of the
family's templates.

Scoring uses only Spark SQL: n-grams are broadcast-joined to the vocabulary, and only their feature
indices are shuffled, never the paragraph text.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    log,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from parcelmill.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    let,
    literal_table,
    pack,
    unpack,
    word_ngrams,
    extract_words,
)
from parcelmill.llm.license_notices import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    generate_training_sentences,
)
from parcelmill.llm.sampling import bounded_sample
from parcelmill.llm.scratch import store
from parcelmill.sources.workspace import short_lived_stashes

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
_WORD_PATTERN = r"[a-z0-9\p{L}]+"
# N-grams of only stop words carry no signal, and would make most paragraphs match the vocabulary.
_STOP_WORDS = (
    "a an and are as at be by for in is it of on or that the this to with".split()
)

_N_VARIANTS = 6
_MAX_ITERATIONS = 2000
_TEMPERATURES = [round(0.25 * 2 ** (step / 4), 4) for step in range(15)]
_UNKNOWN_BIASES = [step / 4 for step in range(-12, 13)]


@dataclass(frozen=True)
class LicenseModel:
    """Parameters of a trained licence classifier.

    `weights` has a row per n-gram hash in `vocabulary` and a column per label, `unknown` first.
    `templates` lists, per label, the vocabulary indices of each template's n-grams. Calibration
    is already applied to `weights` and `intercepts`.
    """

    labels: list[str]
    vocabulary: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.75
) -> DataFrame:
    """Add each document's `findings`, its confirmed `licenses`, and the most probable `license`.

    A finding holds the zero-based `paragraph` index, the predicted `family`, its `probability`,
    the `overlap` with the family's closest template, and a `confirmed` flag that is true when the
    overlap is at least `min_overlap`. Each paragraph yields at most one family.

    If no finding is confirmed, as for a null or empty text, `license` is `unknown`. Ties go to the
    family whose name sorts last. Long texts are not truncated. Duplicate rows are preserved, empty
    input gives an empty result, and existing columns with the output names are overwritten.
    """
    paragraph_key = [*DOCUMENT_KEY, "paragraph"]
    # Paragraphs with no in-vocabulary n-grams are dropped here, and cannot be confirmed.
    featurized = _with_features(
        _split_paragraphs(docs), paragraph_key, model.vocabulary
    )
    logits = _logits(model.weights, model.intercepts)
    scored = featurized.select(
        *paragraph_key, "features", inline(array(let(logits, _top_prediction)))
    )

    overlap = _max_template_overlap(
        _array_literal(model.templates, 3, "int")[col("label")]
    )
    finding = struct(
        "paragraph",
        _array_literal(model.labels, 1, "string")[col("label")].alias("family"),
        "probability",
        overlap.alias("overlap"),
        (overlap >= min_overlap).alias("confirmed"),
    )
    doc_findings = scored.filter(col("label") > 0).groupBy(DOCUMENT_KEY)
    doc_findings = store(
        doc_findings.agg(sort_array(collect_list(finding)).alias("findings")),
        "findings",
    )

    findings = coalesce("findings", array())
    confirmed = F.filter(findings, lambda x: x["confirmed"])
    by_probability = transform(confirmed, lambda x: struct(x.probability, x.family))
    return unpack(
        pack(docs, *document_key()).join(doc_findings, DOCUMENT_KEY, "left"),
        {
            "license": coalesce(array_max(by_probability)["family"], lit(UNKNOWN)),
            "licenses": sort_array(array_distinct(confirmed["family"])),
            "findings": findings,
        },
    )


def train_license_model(
    docs: DataFrame,
    families: tuple[LicenseFamily, ...] = LICENSE_FAMILIES,
    *,
    max_background: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Fit and calibrate the classifier, sampling at most `max_background` corpus paragraphs.

    Sampled paragraphs that match no template serve as `unknown` examples and as surrounding
    context for half of the notices. If the corpus is empty, only the built-in examples are used.
    """
    spark = docs.sparkSession
    labels = [UNKNOWN, *(family.label for family in families)]
    training_sentences = generate_training_sentences(families, seed, _N_VARIANTS)
    rows = [
        {
            "id": index,
            "label": labels.index(label),
            "held_out": variant % 3 == 1,
            "text": text,
        }
        for index, (label, variant, text) in enumerate(training_sentences)
    ]
    with short_lived_stashes(spark):
        schema = "id int, label int, held_out boolean, text string"
        sentences = store(literal_table(spark, rows, schema), "notices")
        vocabulary = sorted(
            row.gram for row in _hash_ngrams(sentences, []).distinct().collect()
        )
        templates = _template_features(spark, families, vocabulary)
        background = _sample_background(
            docs, vocabulary, templates, max_background, seed
        )
        notices = _with_features(sentences, ["id", "label", "held_out"], vocabulary)
        examples = store(
            _build_training_examples(notices, background), "license-examples"
        )
        weights, intercepts = _fit_classifier(
            examples.filter(~col("held_out")), len(vocabulary)
        )
        temperature, bias = _calibrate(examples.filter("held_out"), weights, intercepts)

    weights = weights / temperature
    intercepts = intercepts / temperature
    intercepts[0] += bias
    return LicenseModel(
        labels, vocabulary, weights.tolist(), intercepts.tolist(), templates
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode_outer(split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    return docs.select(*document_key(), "text").select(*DOCUMENT_KEY, paragraphs)


def _hash_ngrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each `text` into unigram and bigram hashes (`gram`), skipping all-stop-word ones."""
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    tokenized = texts.select(
        *keys, explode(array(extract_words(normalized, _WORD_PATTERN))).alias("words")
    )
    word_pairs = tokenized.select(
        *keys, inline(word_ngrams("words", 2)).alias("word", "following")
    )
    word = col("word")
    next_word = col("following")
    is_content_word = [~token.isin(_STOP_WORDS) for token in (word, next_word)]
    unigram = when(is_content_word[0], xxhash64(word))
    bigram = when(is_content_word[0] | is_content_word[1], xxhash64(word, next_word))
    ngrams = word_pairs.select(*keys, explode(array(unigram, bigram)).alias("gram"))
    return ngrams.filter(col("gram").isNotNull())


def _with_features(
    texts: DataFrame, keys: Sequence[str], vocabulary: list[int]
) -> DataFrame:
    """Return the sorted vocabulary indices of each key's n-grams as `features`."""
    indexed_vocabulary = posexplode(_array_literal(vocabulary, 1, "long")).alias(
        "feature", "gram"
    )
    # Safe to broadcast: the vocabulary comes only from notices and does not grow with the corpus.
    vocabulary_df = broadcast(
        texts.sparkSession.range(1, numPartitions=1).select(indexed_vocabulary)
    )
    matched = _hash_ngrams(texts, keys).join(vocabulary_df, "gram")
    return matched.groupBy(*keys).agg(
        sort_array(collect_set("feature")).alias("features")
    )


def _template_features(
    spark: SparkSession, families: tuple[LicenseFamily, ...], vocabulary: list[int]
) -> list[list[list[int]]]:
    rows = [
        {
            "label": label,
            "number": index,
            "text": text.removeprefix("the ").removeprefix("a "),
        }
        for label, family in enumerate(families, 1)
        for index, text in enumerate(family.templates)
    ]
    templates_df = literal_table(spark, rows, "label int, number int, text string")
    templates = [[] for _ in range(len(families) + 1)]
    for row in sorted(
        _with_features(templates_df, ["label", "number"], vocabulary).collect()
    ):
        templates[row.label].append(row.features)
    return templates


def _sample_background(
    docs: DataFrame, vocabulary: list[int], templates: list, limit: int, seed: int
) -> DataFrame:
    """Return `features` and a one-based `id` for sampled paragraphs that match no template."""
    sampled_docs = bounded_sample(
        docs, max(limit // 4, 1), xxhash64(lit(seed), "doc_id", "text")
    )
    text_hash = xxhash64(lit(seed), "text")
    row_id = row_number().over(Window.orderBy(text_hash)).alias("id")
    paragraphs = _split_paragraphs(sampled_docs).orderBy(text_hash).limit(limit)
    sample = store(paragraphs.select(row_id, "text"), "background")
    featurized = sample.join(
        _with_features(sample, ["id"], vocabulary), "id", "left"
    ).select("id", coalesce("features", array()).alias("features"))
    return featurized.filter(
        _max_template_overlap(flatten(_array_literal(templates, 3, "int"))) <= 0.5
    )


def _build_training_examples(notices: DataFrame, background: DataFrame) -> DataFrame:
    context = background.select(
        (2 * col("id")).alias("id"), col("features").alias("near")
    )
    augmented = notices.join(context, "id", "left").withColumn(
        "features", sort_array(array_union("features", coalesce("near", array())))
    )
    negatives = background.withColumns(
        {"label": lit(0), "held_out": col("id") % 3 == 1}
    )
    # There are only a few thousand short rows. Sort in one partition for deterministic training.
    examples = augmented.drop("near").unionByName(negatives)
    return examples.repartition(1).sortWithinPartitions(examples.columns)


def _fit_classifier(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    feature_names = [str(index) for index in range(n_features)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names, "names", "features"
    )
    training_df = examples.select(
        "label", col("features").cast("array<string>").alias("names")
    )
    classifier = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=_MAX_ITERATIONS,
    )
    model = classifier.fit(vectorizer.transform(training_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The classifier did not converge in {_MAX_ITERATIONS} iterations."
        )
    return model.coefficientMatrix.toArray().T, model.interceptVector.toArray()


def _calibrate(
    held_out: DataFrame, weights: np.ndarray, intercepts: np.ndarray
) -> tuple[float, float]:
    """Grid search for the temperature and `unknown` bias with the lowest log loss."""
    logits = explode(array(_logits(weights.tolist(), intercepts.tolist())))
    trials = (
        held_out.select("label", logits.alias("logits"))
        .withColumn("temperature", explode(_array_literal(_TEMPERATURES, 1, "double")))
        .withColumn("bias", explode(_array_literal(_UNKNOWN_BIASES, 1, "double")))
    )

    def calibrate_logit(logit: Column, label: Column) -> Column:
        return logit / col("temperature") + when(label == 0, col("bias")).otherwise(0)

    loss = let(
        transform("logits", calibrate_logit),
        lambda z: _log_sum_exp(z) - z[col("label")],
    )
    losses = trials.groupBy("temperature", "bias").agg(avg(loss).alias("loss"))
    best = losses.orderBy("loss", "temperature", "bias").first()
    return best.temperature, best.bias


def _array_literal(values: list, depth: int, element_type: str) -> Column:
    return from_json(
        lit(json.dumps(values)), "array<" * depth + element_type + ">" * depth
    )


def _logits(weights: list[list[float]], intercepts: list[float]) -> Column:
    weight_matrix = _array_literal(weights, 2, "float")

    def add_feature_weights(acc: Column, feature: Column) -> Column:
        return zip_with(
            acc, weight_matrix[feature], lambda total, weight: total + weight
        )

    return aggregate(
        "features", _array_literal(intercepts, 1, "double"), add_feature_weights
    )


def _log_sum_exp(logits: Column) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + log(
            aggregate(logits, lit(0.0), lambda acc, z: acc + exp(z - max_logit))
        )

    return let(array_max(logits), shifted_log_sum_exp)


def _top_prediction(logits: Column) -> Column:
    max_logit = array_max(logits)
    label = (array_position(logits, max_logit) - 1).cast("int")
    return struct(
        label.alias("label"), exp(max_logit - _log_sum_exp(logits)).alias("probability")
    )


def _max_template_overlap(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in the row's `features`."""

    def compute_overlap(template: Column) -> Column:
        return size(array_intersect(template, "features")) / size(template)

    return array_max(transform(templates, compute_overlap))
