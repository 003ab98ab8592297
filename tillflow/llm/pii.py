"""PII detection and masking using validated regex matches and a semi-Markov CRF.

The regexes detect email addresses, IPv4 addresses, card numbers and international phone numbers.
The model adds context-dependent and free-form entities: names, street addresses, birth dates,
identity and account numbers, credentials, national phone numbers and obfuscated email addresses.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.corpus import sanitize_text
from tillflow.llm.pii_examples import generate_synthetic_examples
from tillflow.llm.pii_patterns import Span, base_spans, sort_spans
from tillflow.llm.span_model import Example, SpanModel
from tillflow.llm.workers import Batches, map_batches

SAMPLE_ROWS = 3000

_EXCERPT_CHARS = 200
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_SCHEMA = pa.schema(
    {"base_spans": _SPANS_TYPE, "spans": _SPANS_TYPE, "masked": pa.string()}
)


def fit_span_model(
    docs: DataFrame,
    labelled_df: DataFrame | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> SpanModel:
    """Train on ``sample_rows`` synthetic examples, using at most that many ``docs`` for context.

    Up to ``sample_rows`` rows of ``labelled_df`` (text, and ``spans`` of kind, start and end) are
    also used. Rows are sampled by hash, so the model does not depend on partitioning.
    """
    text = sanitize_text()
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1)))
        + 1
    )
    excerpts = _sample_rows_by_hash(
        docs, sample_rows, F.substring(text, start, _EXCERPT_CHARS)
    )
    examples = generate_synthetic_examples(
        [excerpt for (excerpt,) in excerpts], sample_rows
    )
    if labelled_df is not None:
        for line, spans in _sample_rows_by_hash(
            labelled_df, sample_rows, text, F.col("spans")
        ):
            examples.append(
                Example(line, [Span(s.kind, s.start, s.end) for s in spans or []])
            )
    return SpanModel.fit(examples)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, regex ``base_spans``, all ``spans`` and the ``masked`` text for each row.

    Offsets are in code points. Texts are never truncated; a null or empty text has no spans.
    ``masked`` is null when no PII is found. Rows with a null id and duplicate rows are processed
    normally, and other columns are ignored. Does not shuffle.
    """
    return _with_findings(docs, F.col("doc_id"), model)


def mask_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input ``row`` as a struct, and its ``text`` with spans replaced by [KIND]."""
    findings_df = _with_findings(docs, F.struct("*").alias("row"), model)
    return findings_df.select("row", F.coalesce("masked", "row.text").alias("text"))


def detect_all_spans(
    text: str, regex_spans: list[Span], model: SpanModel
) -> list[Span]:
    """Merge ``regex_spans`` with the model's non-redundant predictions."""
    return _merge_spans(regex_spans, model.find(text))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace sorted ``spans`` with [KIND] tags. Overlapping spans share the first one's tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _merge_spans(regex_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    kinds_by_position: dict[int, set[str]] = {}
    for span in regex_spans:
        for position in range(span.start, span.end):
            kinds_by_position.setdefault(position, set()).add(span.kind)

    def is_new_span(span: Span) -> bool:
        regex_kinds = [
            kinds_by_position.get(position, ())
            for position in range(span.start, span.end)
        ]
        return not all(regex_kinds) and not any(
            span.kind in kinds for kinds in regex_kinds
        )

    return sort_spans([*regex_spans, *filter(is_new_span, model_spans)])


def _sample_rows_by_hash(df: DataFrame, max_rows: int, *columns: Column) -> list[Row]:
    """Sample up to ``max_rows`` distinct rows by text hash, prefiltering to about twice as many."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    sampled_df = df.where(text_hash < 2.0**63 * 2 * max_rows / max(df.count(), 1))
    distinct_df = sampled_df.select(text_hash.alias("place"), *columns).distinct()
    return distinct_df.orderBy("place").limit(max_rows).drop("place").collect()


def _with_findings(
    docs: DataFrame, passthrough_col: Column, model: SpanModel
) -> DataFrame:
    # Safe to broadcast: the model's size is bounded by the size of its training sample.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def build_findings(text: str, model_spans: list[Span]) -> dict:
        regex_spans = base_spans(text)
        spans = _merge_spans(regex_spans, model_spans)
        return {
            "base_spans": regex_spans,
            "spans": spans,
            "masked": mask_spans(text, spans) if spans else None,
        }

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].to_pylist()
            findings = pa.RecordBatch.from_pylist(
                [
                    *map(
                        build_findings, texts, broadcast_model.value.find_in_each(texts)
                    )
                ],
                _FINDINGS_SCHEMA,
            )
            yield findings.add_column(0, batch.field(0), batch.column(0))

    input_df = docs.select(passthrough_col, sanitize_text().alias("text"))
    return map_batches(
        input_df,
        scan_batches,
        StructType([input_df.schema[0], *from_arrow_schema(_FINDINGS_SCHEMA)]),
    )
