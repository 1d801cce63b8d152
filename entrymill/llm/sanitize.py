"""Redaction of PII and of the terms from which it could be inferred.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Masking them
is not enough if a name or street always co-occurs with one. An entity c has information content
IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log(p(c | t) / p(c)), both estimated from
document frequencies in the corpus. A term that reveals too large a fraction is generalized
everywhere, or removed if its generalization would still reveal too much (Sanchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_union,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from entrymill.functions.columns import let, with_computed_column
from entrymill.llm.corpus import ROW_KEY, select_texts
from entrymill.llm.spans import (
    SpanRule,
    find_spans,
    sort_spans,
    replace_spans,
    with_running_max_end,
)
from entrymill.llm.staging import (
    StageFn,
    StagedTable,
    join_sparse,
    join_staged,
    checkpoint_result,
    staging_area,
)
from entrymill.storage import checkpoint_dataframe

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"
_TERM_RULE = SpanRule("term", f"[{_TERM_CHARACTERS}]++")
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(_extract_digits(value)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
PII_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    SpanRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        accepts=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
    ),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", accepts=_is_card_number),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="+",
        accepts=lambda value: size(_extract_digits(value)).between(10, 15),
    ),
)


def masked_ending(term: Column) -> Column:
    """Generalize a term to its first three characters (at most half its length) followed by `*`."""
    return concat(left(term, least(lit(3), (length(term) / 2).cast("int"))), lit("*"))


@dataclass(frozen=True)
class SanitizationPolicy:
    """Entity detection rules and disclosure thresholds for sanitization.

    A term co-occurs with an entity if it appears anywhere else in a document that mentions it. It
    discloses the entity if it reveals at least `max_disclosure` of its information content and they
    co-occur in at least `min_support` distinct texts. Exact duplicates add no support, but edited
    copies do. `broader` generalizes a lowercase term; its results must not be terms themselves.
    """

    rules: Sequence[SpanRule] = PII_RULES
    max_disclosure: float = 0.95
    min_support: int = 3
    broader: Callable[[Column], Column] = masked_ending


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Redact each document, returning its `doc_id`, `spans` and `sanitized` text.

    A span has `kind` (the rule's kind, or `term`), `start`, `end` and `replacement`; spans are
    sorted by start, then by rule. Spans from different rules may overlap, but terms inside them are
    omitted. Null and empty texts yield no spans and an empty string; long texts are not truncated.
    Every input row yields one output row, even with a null id. Duplicate rows count as additional
    documents but add no support. Other columns are ignored.
    """
    texts = select_texts(docs)
    with staging_area(docs.sparkSession) as stage:
        disclosing_terms = _compute_disclosing_terms(texts, policy, stage)
        terms = texts.select(
            ROW_KEY, explode(_distinct_terms(col("text"))).alias("term")
        )
        edits = checkpoint_result(
            join_staged(
                terms,
                disclosing_terms,
                ["term"],
                "inner",
                ROW_KEY,
                _mean_row_bytes(disclosing_terms),
            )
            .groupBy(ROW_KEY)
            .agg(
                map_from_entries(collect_set(struct("term", "replacement"))).alias(
                    "edits"
                )
            )
        )
    with_spans = with_computed_column(
        join_sparse(texts, edits, ROW_KEY, "left"), "spans", _redaction_spans(policy)
    )
    sanitized = replace_spans(col("text"), col("spans"))
    return with_spans.select("doc_id", "spans", sanitized.alias("sanitized"))


def find_disclosing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each `term` that `sanitize` replaces, with its maximum `disclosure` and its `replacement`."""
    with staging_area(docs.sparkSession) as stage:
        return checkpoint_dataframe(
            _compute_disclosing_terms(select_texts(docs), policy, stage).rows
        )


def _split_terms(text: Column) -> Column:
    """Split text into lowercase terms. A leading or trailing separator produces an empty string."""
    return split(lower(text), f"[^{_TERM_CHARACTERS}]++")


def _distinct_terms(text: Column) -> Column:
    return array_except(_split_terms(text), array(lit("")))


def _with_generalizations(terms: Column, policy: SanitizationPolicy) -> Column:
    return let(
        terms,
        lambda originals: array_union(
            originals, transform(originals, lambda t: policy.broader(t))
        ),
    )


def _entity_spans(policy: SanitizationPolicy) -> Column:
    return concat(*(find_spans(col("text"), rule) for rule in policy.rules))


def _entity_mentions(policy: SanitizationPolicy) -> Column:
    """Return each mention's `entity` hash and a `span` that replaces the mention with a space."""
    return transform(
        _entity_spans(policy),
        lambda span: struct(
            xxhash64(span["kind"], lower(span["value"])).alias("entity"),
            struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                lit(" ").alias("replacement"),
            ).alias("span"),
        ),
    )


def _mean_row_bytes(table: StagedTable) -> int:
    """Estimate the mean row size in bytes from the data, since term length is unbounded."""
    (mean,) = table.rows.agg(
        avg(octet_length(concat_ws("", *table.rows.columns)))
    ).first()
    return 64 + int(mean or 0)


def _compute_disclosing_terms(
    texts: DataFrame, policy: SanitizationPolicy, stage: StageFn
) -> StagedTable:
    """Score terms and their generalizations, then choose a replacement for each disclosing term."""
    row_id = monotonically_increasing_id().alias("doc")
    corpus = stage(
        texts.select(row_id, ROW_KEY, _entity_mentions(policy).alias("found"))
    )
    mentions = corpus.rows.select("doc", ROW_KEY, inline("found"))
    entity_counts = stage(_find_frequent_entities(mentions, policy))
    entities_by_doc = stage(
        join_staged(mentions, entity_counts, ["entity"], "semi", "doc")
        .groupBy(ROW_KEY, "entity")
        .agg(sort_array(collect_set("span")).alias("spans"))
        .groupBy(ROW_KEY)
        .agg(collect_list(struct("entity", "spans")).alias("entities"))
    )
    cooccurrences = stage(
        _count_cooccurrences(join_sparse(texts, entities_by_doc, ROW_KEY), policy)
    ).rows

    forms = _with_generalizations(_distinct_terms(col("text")), policy)
    occurrences = texts.select(ROW_KEY, explode(forms).alias("form"))
    candidates = stage(cooccurrences.select("form").distinct())
    form_bytes = _mean_row_bytes(candidates)
    form_counts = stage(
        join_staged(occurrences, candidates, ["form"], "semi", ROW_KEY, form_bytes)
        .groupBy("form")
        .agg(count("*").alias("n_form"))
    )

    pair_stats = join_staged(cooccurrences, entity_counts, ["entity"], spread_by="form")
    pair_stats = join_staged(
        pair_stats, form_counts, ["form"], "inner", "entity", form_bytes
    )
    information_content = log(lit(corpus.count) / col("n_entity"))
    pmi = information_content + log(col("n_both") / col("n_form"))
    disclosing_forms = stage(
        pair_stats.groupBy("form")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .filter(col("disclosure") >= policy.max_disclosure)
    )

    terms = disclosing_forms.rows.filter(
        col("form").rlike(f"^{_TERM_RULE.pattern}$")
    ).select(
        col("form").alias("term"),
        "disclosure",
        policy.broader(col("form")).alias("form"),
    )
    removals = StagedTable(
        disclosing_forms.rows.select(
            "form", lit(REDACTION_PLACEHOLDER).alias("removal")
        ),
        disclosing_forms.count,
    )
    with_removals = join_staged(terms, removals, ["form"], "left", "term", form_bytes)
    replacement = coalesce("removal", "form", lit(REDACTION_PLACEHOLDER))
    return stage(
        with_removals.select("term", "disclosure", replacement.alias("replacement"))
    )


def _find_frequent_entities(
    mentions: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return each `entity` mentioned in at least `min_support` distinct texts, with its document count.

    Entities that occur in exactly the same documents have the same disclosure, except for their own
    terms. Keeping two representatives per such group avoids a quadratic blowup on address lists.
    """
    counts = (
        mentions.select("entity", "doc", f"{ROW_KEY}.content")
        .distinct()
        .groupBy("entity")
        .agg(
            count("*").alias("n_entity"),
            count_distinct("content").alias("n_texts"),
            bit_xor(xxhash64("doc")).alias("documents"),
        )
        .filter(col("n_texts") >= policy.min_support)
    )
    representatives = array_distinct(array(F.min("entity"), F.max("entity"))).alias(
        "two"
    )
    entity_groups = counts.groupBy("documents", "n_entity").agg(representatives)
    return entity_groups.select(explode("two").alias("entity"), "n_entity")


def _count_cooccurrences(
    docs_with_entities: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Count the documents in which each `entity` and `form` co-occur, keeping pairs that meet `min_support`."""
    forms = _with_generalizations(
        _distinct_terms(replace_spans(col("text"), col("spans"))), policy
    )
    return (
        docs_with_entities.select(f"{ROW_KEY}.content", "text", inline("entities"))
        .select("content", "entity", explode(forms).alias("form"))
        .groupBy("entity", "form")
        .agg(count("*").alias("n_both"), count_distinct("content").alias("support"))
        .filter(col("support") >= policy.min_support)
    )


def _redaction_spans(policy: SanitizationPolicy) -> Column:
    """Return spans for all entities, plus the terms in `edits` that no entity span covers."""

    def with_replacement(span: Column, replacement: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*fields, replacement.alias("replacement"))

    def drop_covered_terms(spans: Column) -> Column:
        return with_running_max_end(
            spans,
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != _TERM_RULE.kind)
                | (span["end"] > max_ends[i]),
            ),
        )

    edits = col("edits")
    entity_spans = transform(
        _entity_spans(policy),
        lambda s: with_replacement(s, format_string("[%s]", upper(s["kind"]))),
    )
    term_spans = transform(
        find_spans(col("text"), _TERM_RULE),
        lambda s: with_replacement(s, try_element_at(edits, lower(s["value"]))),
    )
    edited_spans = F.filter(term_spans, lambda span: span["replacement"].isNotNull())
    spans = concat(
        entity_spans, when(edits.isNotNull(), edited_spans).otherwise(array())
    )
    return let(
        sort_spans(spans, [rule.kind for rule in (*policy.rules, _TERM_RULE)]),
        drop_covered_terms,
    )
