"""Extract candidate PII spans from text, along with their labeler votes and features."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.binding import let
from bandwatch.llm.pii.kinds import KINDS, PiiKind, Labeler, Test
from bandwatch.llm.spans import prefix_scan

AGAINST, ABSTAIN, FOR = range(3)

# Features do not vote: the classifier learns, per kind, the effect of e.g. span length or a preceding colon. A
# feature's value is the 1-based index of its first matching pattern, or 0 if none match.
FEATURES = {
    "length": ("value", (r"\A.{24}", r"\A.{16}", r"\A.{10}")),
    "groups": ("value", (r"\A\w*+(?:\W++\w*+){3}", r"\A\w*+(?:\W++\w*+){2}", r"\W")),
    "lead": ("before", (r"(?:\A|\n) *\z", r"[:=] *\z", r"[.!?] +\z")),
    "sequel": ("after", (r"\A *(?:\r?\n|\z)", r"\A[.,;!?)]")),
}

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 12


def candidates(text: Column) -> Column:
    """Return an array of candidate spans with ``kind``, ``start``, ``end``, ``proven`` and ``evidence`` fields.

    ``kind`` is an index into ``KINDS``. Within a kind, candidates are the leftmost non-overlapping matches. ``proven``
    is null for kinds without an exact validator. ``evidence`` holds one vote per labeler followed by one value per
    feature. A null text has no candidates.
    """
    triggers = {kind.trigger: None for kind in KINDS}
    matches_by_kind = F.concat(
        *[_matches_after_trigger(text, trigger) for trigger in triggers]
    )
    return F.transform(
        F.flatten(F.transform(F.array_compact(matches_by_kind), _locate_matches)),
        _with_evidence,
    )


def _matches_after_trigger(text: Column, trigger: str | None) -> Column:
    """Return the matches and surrounding gaps for each kind with this trigger, or null for kinds with no matches."""

    def extract_matches(kind_index: int, kind: PiiKind) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split(text, kind.pattern).alias("gaps")
            return F.when(
                F.size(values) > 0,
                F.struct(F.lit(kind_index).alias("kind"), values.alias("found"), gaps),
            )

        return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), with_gaps)

    matches_by_kind = F.array(
        *[
            extract_matches(i, kind)
            for i, kind in enumerate(KINDS)
            if kind.trigger == trigger
        ]
    )
    return (
        F.when(text.rlike(trigger), matches_by_kind).otherwise(F.array())
        if trigger
        else matches_by_kind
    )


def _locate_matches(matches: Column) -> Column:
    """Derive offsets from cumulative match and gap lengths, since ``regexp_extract_all`` does not return positions."""
    values, gaps = matches["found"], matches["gaps"]

    def build_span(value: Column, index: Column, ends: Column) -> Column:
        return F.struct(
            matches["kind"].alias("kind"),
            (ends[index + 1] - F.length(value)).alias("start"),
            ends[index + 1].alias("end"),
            value.alias("value"),
            F.right(gaps[index], F.lit(_CHARACTERS_BEFORE)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CHARACTERS_AFTER)).alias("after"),
        )

    lengths = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    ends = prefix_scan(lengths, lambda acc, length: acc + length)
    return let(
        ends,
        lambda bound_ends: F.transform(
            values, lambda value, i: build_span(value, i, bound_ends)
        ),
    )


def _with_evidence(span: Column) -> Column:
    parts = {name: span[name] for name in ("value", "before", "after")}
    parts["around"] = F.concat(span["before"], F.lit("\0"), span["after"])

    def apply_labeler(labeler: Labeler) -> Column:
        rules = ((labeler.objects, AGAINST), (labeler.supports, FOR))
        return _case_when(
            [
                (_evaluate_predicate(pred, parts[labeler.part]), vote)
                for pred, vote in rules
                if pred
            ],
            ABSTAIN,
        )

    def dispatch_by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
        return _case_when(
            [(span["kind"] == i, build_expr(kind)) for i, kind in enumerate(KINDS)],
            None,
        )

    votes = dispatch_by_kind(lambda kind: F.array(*map(apply_labeler, kind.labelers)))
    features = [
        _case_when(
            [
                (parts[part].rlike(pattern), value)
                for value, pattern in enumerate(patterns, 1)
            ],
            0,
        )
        for part, patterns in FEATURES.values()
    ]
    return F.struct(
        *[span[name].alias(name) for name in ("kind", "start", "end")],
        dispatch_by_kind(lambda kind: kind.proof and kind.proof(span["value"])).alias(
            "proven"
        ),
        F.concat(votes, F.array(*features)).alias("evidence"),
    )


def _evaluate_predicate(predicate: Test, text: Column) -> Column:
    return text.rlike(predicate) if isinstance(predicate, str) else predicate(text)


def _case_when(cases: list[tuple[Column, object]], default: object) -> Column:
    if not cases:
        return F.lit(default)
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)
