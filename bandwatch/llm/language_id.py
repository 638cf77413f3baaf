"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor comes from a trigram model fitted on labelled texts. The other two are estimated from the corpus by
aggregating text-only probabilities per declared language, host, domain and top-level domain. The text likelihood
dominates for long texts, short texts rely more on the host prior, and markup is weighted by its observed reliability.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.binding import let
from bandwatch.llm.documents import (
    document_key,
    apply_text_udf,
    unique_column_name,
    encode_utf8,
)
from bandwatch.llm.words import WITHOUT_PUNCTUATION, split_words
from bandwatch.operators.skew import HotKeys, join_lookup
from bandwatch.workspace import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

# Each language's table has 2**17 four-byte entries, so the broadcast model stays under 128 MiB.
MAX_LANGUAGES = 255
_TABLE_BITS = 17
# Trigrams are looked up in batches, capping lookup memory at 16 MiB regardless of text length.
_TRIGRAM_BATCH_SIZE = 2**14

# Expected fraction of out-of-language trigrams, used for smoothing.
_FOREIGN_SHARE = 0.05
# Pseudo-count, in documents, given to the parent distribution at each level of the host hierarchy.
_PARENT_WEIGHT = 10.0
# Prior probability that the declared language was set deliberately, before observing the corpus.
_DECLARED_LANGUAGE_WEIGHT = 0.8

_LETTERS_ONLY = WITHOUT_PUNCTUATION.translate(bytes.maketrans(b"0123456789", b" " * 10))


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed byte trigrams, relative to random bytes."""

    languages: Sequence[str]
    log_ratios: np.ndarray


def fit_text_model(
    labelled_df: DataFrame, *, text_col: str = "text", language_col: str = "lang"
) -> TextModel:
    """Fit a trigram model on labelled texts. Rows with a missing text or language contribute no counts."""
    train_df = labelled_df.select(
        F.col(language_col).cast("string"), encode_utf8(F.col(text_col))
    ).toDF("language", "text")
    train_df = train_df.filter(F.col("language") != UNDETERMINED)
    languages = sorted(
        row.language
        for row in train_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} names more than {MAX_LANGUAGES} languages")
    counts_df = train_df.mapInArrow(
        partial(_count_trigrams, languages), "language int, trigram int, count bigint"
    )
    totals = (
        counts_df.groupBy("language", "trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    probs = np.zeros((len(languages), 2**_TABLE_BITS), np.float32)
    probs[totals["language"].to_numpy(), totals["trigram"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - _FOREIGN_SHARE) * 2**_TABLE_BITS * probs + _FOREIGN_SHARE),
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    lowered = text if text.isascii() else text.decode(errors="replace").lower().encode()
    letters = np.frombuffer(
        b" " + b" ".join(split_words(lowered, _LETTERS_ONLY)) + b" ", np.uint8
    ).astype(np.uint32)
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return (packed * np.uint32(0x9E3779B1) >> (32 - _TABLE_BITS)).astype(np.intp)


def _count_trigrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**_TABLE_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"]):
            np.add.at(
                counts_by_language[language.as_py()], _hash_trigrams(text.as_py()), 1
            )
    for language, counts in counts_by_language.items():
        trigram_ids = np.flatnonzero(counts).astype(np.int32)
        language_ids = np.full_like(trigram_ids, languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "trigram": trigram_ids,
                "count": counts[trigram_ids],
            }
        )


def _make_text_scorer(log_ratios: Broadcast) -> Callable[[bytes], np.ndarray]:
    """Build a scorer that returns a text's likelihood per language, with ``und`` last, normalised to sum to 1."""
    table = log_ratios.value

    def score_text(text: bytes) -> np.ndarray:
        trigrams = _hash_trigrams(text)
        if not len(trigrams):
            return np.append(np.zeros(len(table)), 1.0)
        scores = np.zeros(len(table) + 1)
        for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
            scores[:-1] += table.take(
                trigrams[start : start + _TRIGRAM_BATCH_SIZE], axis=1
            ).sum(axis=1, dtype=float)
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        likelihoods = np.exp((scores - scores.max()) / 3)
        return likelihoods / likelihoods.sum()

    return score_text


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    origins: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ``document`` key, ``language``, ``confidence``, ``accepted`` flag and underlying signals.

    ``origins`` contains the id, ``host`` and ``declared`` language; see ``bandwatch.llm.web``. Null or missing values
    contribute no evidence. Duplicate ids in ``origins`` are resolved to the maximum ``(host, declared)`` pair.

    The language is ``und`` if the text is null, has no letters, or matches none of the model's languages. Ties are
    broken alphabetically. A row is accepted if its language is in ``wanted`` (default: all of the model's languages)
    and its probability is at least ``min_confidence``. Duplicate input rows each produce an output row, and other
    columns are ignored.
    """
    languages = [*model.languages, UNDETERMINED]
    scorer_factory = partial(
        _make_text_scorer, docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    )
    scored_df = docs.select(
        F.col(id_col).alias("id"),
        document_key(id_col, text_col).alias("document"),
        apply_text_udf(scorer_factory, "array<double>", F.col(text_col)).alias("own"),
    )
    if origins is None:
        scored_df = scored_df.withColumns(
            {name: F.lit(None).cast("string") for name in ("host", "declared")}
        )
    else:
        origin_df = origins.groupBy(F.col(id_col).alias("id")).agg(
            F.max(F.struct("host", "declared")).alias("origin")
        )
        scored_df = join_lookup(
            scored_df, origin_df.select("id", "origin.*"), ["id"], "left"
        )

    def argmax_language(probs_col: str) -> Column:
        return F.element_at(
            F.lit(languages),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )

    predictions_df = _with_posterior(materialize(scored_df), languages).select(
        "document",
        argmax_language("posterior").alias("language"),
        F.round(F.array_max("posterior"), 6).alias("confidence"),
        argmax_language("own").alias("text_language"),
        "declared",
        "host",
    )
    is_target_language = F.col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions_df.withColumn(
        "accepted", is_target_language & (F.col("confidence") >= min_confidence)
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    origins: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows accepted by ``identify_languages``, unchanged."""
    key_col = unique_column_name(docs, "document")
    predictions_df = identify_languages(
        docs, model, origins, id_col=id_col, text_col=text_col, **options
    )
    rejected_df = materialize(
        predictions_df.filter(~F.col("accepted"))
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    return join_lookup(
        keyed_df,
        rejected_df,
        [key_col],
        "left_anti",
        HotKeys(predictions_df, ["document"]),
    ).drop(key_col)


def _with_posterior(scored_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add a ``posterior`` column computed from the text likelihoods (``own``), ``host`` and ``declared`` language."""

    def sum_elementwise(probs_col: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.col(probs_col)[i]), F.lit(0.0))
                for i in range(len(languages))
            ]
        )

    def sum_by_key(df: DataFrame, key: str, probs_col: str) -> DataFrame:
        return materialize(
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(sum_elementwise(probs_col).alias(f"in_{key}"))
        )

    hosts_df = sum_by_key(scored_df, "host", "own").withColumns(
        {
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    hierarchy_df = hosts_df
    for level in ("domain", "suffix"):
        hierarchy_df = join_lookup(
            hierarchy_df, sum_by_key(hosts_df, level, "in_host"), [level]
        )
    joined_df = join_lookup(scored_df, materialize(hierarchy_df), ["host"], "left")
    joined_df = join_lookup(
        joined_df, sum_by_key(scored_df, "declared", "own"), ["declared"], "left"
    )

    corpus_counts = np.array(scored_df.agg(sum_elementwise("own")).first()[0]) + 1
    corpus_prior = F.lit((corpus_counts / corpus_counts.sum()).tolist())

    # Exclude the child's counts at each level, so no document is double-counted or contributes to its own prior.
    prior = corpus_prior
    for level, child_level in (
        ("in_suffix", "in_domain"),
        ("in_domain", "in_host"),
        ("in_host", "own"),
    ):
        prior = _smooth_counts(F.col(level), F.col(child_level), prior)

    def boost_declared_language(language: Column, prob: Column) -> Column:
        return (
            1 - _DECLARED_LANGUAGE_WEIGHT
        ) * prob + _DECLARED_LANGUAGE_WEIGHT * language.eqNullSafe(
            F.col("declared")
        ).cast(
            "int"
        )

    markup_prior = _normalise(
        F.zip_with(F.lit(languages), corpus_prior, boost_declared_language)
    )
    markup_posterior = _smooth_counts(F.col("in_declared"), F.col("own"), markup_prior)
    markup_likelihood = F.zip_with(
        markup_posterior, corpus_prior, lambda prob, base_rate: prob / base_rate
    )
    return joined_df.withColumn(
        "posterior",
        _normalise(
            _multiply_elementwise(
                _multiply_elementwise(F.col("own"), markup_likelihood), prior
            )
        ),
    )


def _smooth_counts(counts: Column, excluded_counts: Column, prior: Column) -> Column:
    """Smooth ``counts - excluded_counts`` towards ``prior`` and normalise. Fall back to ``prior`` without counts."""
    net_counts = F.coalesce(
        F.zip_with(counts, excluded_counts, lambda count, excluded: count - excluded),
        F.array(),
    )
    return _normalise(
        F.zip_with(
            net_counts,
            prior,
            lambda n, prob: F.greatest(n, F.lit(0.0)) + _PARENT_WEIGHT * prob,
        )
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)
