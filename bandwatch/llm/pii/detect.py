"""Detect and redact PII using a fitted span model. Rows are never shuffled."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.documents import unique_column_name
from bandwatch.llm.pii.candidates import FOR, candidates
from bandwatch.llm.pii.kinds import KINDS, LABELERS
from bandwatch.llm.pii.model import KindModel
from bandwatch.llm.spans import replace_spans

MIN_SCORE = 0.5


def find_personal_data(
    docs: DataFrame,
    model: Mapping[str, KindModel],
    *,
    text_col: str = "text",
    output_col: str = "personal_data",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add an array of PII spans with ``kind``, ``start``, ``end``, ``score`` and ``proven`` fields.

    ``score`` is the classifier's probability, or 0 if no labeler supports the span. Email addresses, IP addresses, card
    numbers and international phone numbers are accepted or rejected by an exact validator, regardless of score. Other
    kinds must score at least ``min_score``. Offsets are in code points. Spans are sorted by start, with ties in
    ``KINDS`` order, and spans of different kinds may overlap.

    Null or empty texts have no spans. Rows, including duplicates, are scored independently, and other columns pass
    through.
    """
    kind_models = [model[kind.name] for kind in KINDS]
    biases = F.lit([m.bias for m in kind_models])
    weights = F.from_json(
        F.lit(json.dumps([m.weights.tolist() for m in kind_models])),
        "array<array<array<double>>>",
    )

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            weights[span["kind"]],
            span["evidence"],
            lambda value_weights, value: value_weights[value],
        )
        log_odds = F.aggregate(
            terms, biases[span["kind"]], lambda acc, term: acc + term
        )
        is_supported = F.array_contains(
            F.slice(span["evidence"], 1, len(LABELERS)), FOR
        )
        score = F.when(is_supported, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
        return F.struct(
            *[span[name].alias(name) for name in ("start", "kind", "end", "proven")],
            score.alias("score"),
        )

    def format_span(span: Column) -> Column:
        return F.struct(
            F.lit([kind.name for kind in KINDS])[span["kind"]].alias("kind"),
            *[span[name].alias(name) for name in ("start", "end", "score")],
            span["proven"].isNotNull().alias("proven"),
        )

    scored_spans = F.transform(candidates(F.col(text_col)), score_span)
    accepted_spans = F.filter(
        scored_spans,
        lambda span: F.coalesce(span["proven"], span["score"] >= min_score),
    )
    return docs.withColumn(
        output_col, F.transform(F.sort_array(accepted_spans), format_span)
    )


def redact_personal_data(
    docs: DataFrame,
    model: Mapping[str, KindModel],
    *,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with its kind, e.g. ``[EMAIL]``. Preserves all rows and nulls."""
    spans_col = unique_column_name(docs, "personal_data")
    detected_df = find_personal_data(
        docs, model, text_col=text_col, output_col=spans_col, min_score=min_score
    )
    redacted = replace_spans(
        F.col(text_col),
        F.col(spans_col),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return detected_df.withColumn(text_col, redacted).drop(spans_col)
