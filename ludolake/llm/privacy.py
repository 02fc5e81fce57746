"""Detect and redact PII, along with terms that could re-identify it after masking.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization"
(2016). Protected entities are values matched by regex patterns, such as an email address. An
entity's information content is -log p(entity), and a term's disclosure score is its pointwise
mutual information (PMI) with the entity divided by that content. The score is 1 for a term that
occurs only near the entity and 0 for an independent term. All probabilities are relative document
frequencies in the corpus.

Candidate terms are selected by co-occurrence with an entity, so counting that same occurrence as
evidence would bias the score. Occurrences in the most frequent context are therefore excluded: a
term that co-occurs by chance has no others, no matter how often its document is duplicated.

All steps are Spark expressions, joins or aggregations. Up to a size limit, disclosing terms are
inlined as literals and only texts containing an entity are shuffled. Above the limit, the terms
are joined to the documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.expressions import let, array_scan, text_hash, text_or_empty
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized, working_tables

REMOVED, GENERALISED = "revealing", "suggestive"

_LITERAL_TERMS = 50_000
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


class EntityType(NamedTuple):
    """An entity type, defined by the leftmost non-overlapping regex matches that pass validation.

    `hint` is a cheaper regex used as a prefilter: texts that do not match it are skipped.
    """

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not affect the matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone_number),
)

# Matches values containing a digit assigned to names such as `token`, long quoted hex strings,
# bearer tokens, API keys with well-known prefixes, and PEM private keys.
_SECRET_PATTERNS = (
    r"""(?i:(?:api|access|secret|private)[_-]?key|token|secret|passw(?:or)?d)["']?\h*+[:=]\h*+"""
    r"""["']?(?=[^\s"']{0,64}[0-9])[^\s"']{8,}+["']?""",
    r'"[0-9A-Fa-f]{32,}+"',
    r"\bBearer [A-Za-z0-9._~+/-]{20,}+=*+",
    r"\b(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{30,}+|sk[_-][A-Za-z0-9_-]{20,}+)",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
)
SECRET_ENTITY_TYPE = EntityType(
    "secret", "|".join(_SECRET_PATTERNS), r'[:="_-]|Bearer|AKIA'
)


def _matches(text: Column, pattern: str, map_fn: Callable[..., Column]) -> Column:
    """Apply `map_fn(value, start, end, text_before, text_after)` to each match.

    Offsets are in code points.
    """

    def map_matches(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: map_fn(
                value, ends[i + 1] - F.length(value), ends[i + 1], gaps[i], gaps[i + 1]
            ),
        )

    def map_with_offsets(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            array_scan(strides, add), lambda ends: map_matches(values, gaps, ends)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: let(
            F.split(text, pattern), lambda gaps: map_with_offsets(values, gaps)
        ),
    )


def _contains_entity(text: Column, kind: EntityType) -> Column:
    values = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return F.when(text.rlike(kind.hint), F.exists(values, kind.is_valid)).otherwise(
        False
    )


def _span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _context_words(text: Column, words: int) -> Column:
    """Return the given number of leading words, or trailing words if `words` is negative."""
    return F.substring_index(F.regexp_replace(text, r"(?U)\s++", " "), " ", words)


@dataclass(frozen=True)
class Sanitizer:
    """Masks entities of the given `kinds` and every occurrence of terms that disclose them.

    A term is a case-insensitive run of letters and digits. It co-occurs with an entity if it is
    within `context_words` whitespace-delimited words of it, and must do so in at least
    `min_contexts` distinct contexts. Terms with a disclosure score of at least `generalise_at` are
    reduced to their first character, and those scoring at least `remove_at` are removed.

    Null text is treated as empty and stays null. Texts are searched in full regardless of length.
    Duplicate rows count as separate documents and are preserved. Text without entities or
    disclosing terms is unchanged, and other columns pass through regardless of their names. Empty
    input produces empty output.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    context_words: int = 8
    min_contexts: int = 2
    generalise_at: float = 0.8
    remove_at: float = 0.95

    def disclosures(self, documents: DataFrame) -> DataFrame:
        """Return (term, disclosure) for terms scoring at least `generalise_at` for any entity."""
        with working_tables() as keep:
            return keep(self._disclosures(documents, self._exposed_texts(documents)))

    def find(self, documents: DataFrame) -> DataFrame:
        """Add or replace a `spans` column containing the (kind, start, end) of each detection.

        Offsets are in code points and ends are exclusive. Spans follow the order of `kinds`, then
        `revealing` and `suggestive` terms, and are sorted by start within each kind. Spans of
        different kinds may overlap.
        """
        text = F.col("text")

        def find_entity_spans(kind: EntityType) -> Column:
            return F.when(
                _contains_entity(text, kind), self._mentions(text, kind)["span"]
            )

        def find_term_spans(kind: str) -> Column:
            def build_span(value: Column, start: Column, end: Column, *_) -> Column:
                is_disclosing = F.array_contains(kind, F.lower(value))
                return F.when(is_disclosing, _span(F.lit(kind), start, end))

            return F.when(
                F.size(kind) > 0,
                F.array_compact(_matches(text, _TERM_PATTERN, build_span)),
            )

        rows = documents.drop("spans").select(
            F.struct("*").alias("row"), text_or_empty().alias("text")
        )
        rows = self._with_held_terms(rows, self.disclosures(documents))
        spans = F.array(
            *map(find_entity_spans, self.kinds),
            *map(find_term_spans, (REMOVED, GENERALISED)),
        )
        return rows.withColumn("spans", F.flatten(F.array_compact(spans))).select(
            "row.*", "spans"
        )

    def sanitize(self, documents: DataFrame) -> DataFrame:
        """Redact `text`, leaving all other columns unchanged.

        Each entity is replaced with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans
        are merged and use the mask of the earliest span, with ties going to the longest.
        """
        nested = documents.select(F.struct("*").alias("row"), "text")
        spans = F.col("spans")
        text = F.when(F.size(spans) > 0, _mask_spans(F.col("text"), spans)).otherwise(
            F.col("text")
        )
        redacted_row = F.col("row").withField("text", text).alias("row")
        return self.find(nested).select(redacted_row).select("row.*")

    def _mentions(self, text: Column, kind: EntityType) -> Column:
        def build_mention(
            value: Column, start: Column, end: Column, before: Column, after: Column
        ):
            num_words = self.context_words + 1
            context = F.concat_ws(
                " ",
                _context_words(before, -num_words),
                _context_words(after, num_words),
            )
            mention = F.struct(
                _span(F.lit(kind.name), start, end).alias("span"),
                F.xxhash64(F.lit(kind.name), F.lower(value)).alias("entity"),
                context.alias("context"),
            )
            return F.when(kind.is_valid(value), mention)

        return F.array_compact(_matches(text, kind.pattern, build_mention))

    def _exposed_texts(self, documents: DataFrame) -> DataFrame:
        """Return each distinct text containing an entity, with its row count and mentions."""
        texts = documents.select(text_or_empty().alias("text"))
        text = F.col("text")
        has_entity = reduce(or_, (_contains_entity(text, kind) for kind in self.kinds))
        distinct_texts = texts.filter(has_entity).groupBy("text").count()
        mentions = F.concat(*(self._mentions(text, kind) for kind in self.kinds))
        entity_texts = distinct_texts.select(
            text_hash(), "*", mentions.alias("mentions")
        )
        return materialize(entity_texts, "exposed")

    def _disclosures(self, documents: DataFrame, entity_texts: DataFrame) -> DataFrame:
        entities = entity_texts.select(
            "count", F.explode(F.array_distinct("mentions.entity")).alias("entity")
        )
        entities = entities.groupBy("entity").agg(
            F.sum("count").alias("with_entity"), F.count("*").alias("texts")
        )
        entities = entities.filter(F.col("texts") >= self.min_contexts)
        mentions = entity_texts.select("key", "count", F.inline("mentions"))
        terms = _extract_terms(F.col("context"))
        contexts = lookup_join(mentions, entities, ["entity"]).withColumn(
            "terms", terms
        )
        contexts = contexts.select("*", F.xxhash64("terms").alias("wording"))
        pair_keys = "entity", "with_entity", "term"
        by_text = contexts.withColumn("term", F.explode("terms")).groupBy(
            *pair_keys, "key", "count"
        )
        by_context = by_text.agg(F.min("wording").alias("wording")).groupBy(
            *pair_keys, "wording"
        )
        by_pair = by_context.agg(F.sum("count").alias("count")).groupBy(*pair_keys)
        cooccurrence_count = (F.sum("count") - F.max("count")).alias("together")
        pairs = by_pair.agg(cooccurrence_count, F.count("*").alias("wordings"))
        pairs = materialize(
            pairs.filter(F.col("wordings") >= self.min_contexts), "sightings"
        )

        doc_terms = documents.select(
            F.explode(_extract_terms(text_or_empty())).alias("term")
        )
        doc_frequencies = doc_terms.groupBy("term").agg(F.count("*").alias("with_term"))
        information_content = F.log(
            F.lit(float(documents.count())) / F.col("with_entity")
        )
        pmi = F.log(F.col("together") / F.col("with_term")) + information_content
        disclosures = lookup_join(pairs, doc_frequencies, ["term"]).groupBy("term")
        disclosures = disclosures.agg(
            F.max(F.try_divide(pmi, information_content)).alias("disclosure")
        )
        return materialize(
            disclosures.filter(F.col("disclosure") >= self.generalise_at), "terms"
        )

    def _with_held_terms(self, rows: DataFrame, disclosures: DataFrame) -> DataFrame:
        """Add columns listing the terms to remove and to generalise in each row's `text`."""
        should_remove = F.col("disclosure") >= self.remove_at
        term = F.col("term")
        term_aggs = (
            F.collect_set(F.when(should_remove, term)).alias(REMOVED),
            F.collect_set(F.when(~should_remove, term)).alias(GENERALISED),
        )
        if disclosures.count() <= _LITERAL_TERMS:
            terms_by_kind = disclosures.agg(*term_aggs).first().asDict()
            release_materialized(disclosures)
            # Terms contain no quotes, and one SQL string is far cheaper to send than many literals.
            in_lists = {
                kind: "', '".join(terms) for kind, terms in terms_by_kind.items()
            }
            row_terms = {
                kind: F.expr(f"filter(terms, t -> t IN ('{in_lists[kind]}'))")
                for kind in in_lists
            }
            return rows.withColumn("terms", _extract_terms(F.col("text"))).withColumns(
                row_terms
            )

        row_terms = rows.select(
            text_hash(), _extract_terms(F.col("text")).alias("terms")
        )
        matched = row_terms.select("key", F.explode_outer("terms").alias("term")).join(
            disclosures, "term"
        )
        return lookup_join(
            rows.select("*", text_hash()),
            matched.groupBy("key").agg(*term_aggs),
            ["key"],
            "left",
        )


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_masks(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            mask = (
                F.when(span["kind"] == REMOVED, F.lit(""))
                .when(
                    span["kind"] == GENERALISED,
                    F.concat(chars[span["start"]], F.lit("*")),
                )
                .otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            )
            starts_new_mask = span["start"] >= max_ends[i]
            return F.when(
                starts_new_mask, F.concat(slice_text(max_ends[i], span["start"]), mask)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def to_sortable_span(span: Column) -> Column:
        sort_keys = span["start"].alias("start"), (-span["end"]).alias("order")
        return F.struct(
            *sort_keys, span["end"].alias("end"), span["kind"].alias("kind")
        )

    return let(
        F.sort_array(F.transform(spans, to_sortable_span)),
        lambda sorted_spans: let(
            array_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: apply_masks(chars, sorted_spans, max_ends),
            ),
        ),
    )
