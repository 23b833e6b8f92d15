"""Detect PII, and the terms that could re-identify it, using only built-in DataFrame functions.

Regexes detect the protected entities: emails, IP addresses, card numbers and phone numbers. Redacting these is not
enough if the surrounding words still identify them. Following Sánchez and Batet, "C-sanitized: A Privacy Model for
Document Redaction and Sanitization" (2016), the fraction of an entity c's information that a term t discloses is:

    PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Probabilities are relative document frequencies, and p(c, t) counts documents that contain both, at any distance. A
term that exceeds the disclosure threshold for an entity in its document is generalised throughout that document, or
removed if its generalised form also exceeds the threshold. Documents without a protected entity are unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.frames import (
    select_texts_with_id,
    write_durable_checkpoint,
    setting,
    working_tables,
)
from feedwright.operators.lookup import lookup
from feedwright.scratch import written_out

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
SPANS_SCHEMA = "array<struct<start bigint, rank int, kind string, `end` bigint, replacement string, covered bigint>>"
# Bin size, in characters, for the range join between terms and mentions. It does not affect results.
CELL_CHARS = 100


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(value)
    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class PiiType:
    """A PII type: its regex, a validator for matches, and a normaliser that maps a match to its canonical form."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and avoid stack overflows.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
        F.lower,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lambda value: value,
    ),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)
# Every match of any PII type contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"


def initial(term: Column) -> Column:
    """Generalise a term to its first letter and a full stop, as a fallback when no taxonomy is available."""
    return F.concat(F.substring(term, 1, 1), F.lit("."))


class PiiSanitiser:
    """Detect and redact PII, and the terms that reveal it, in ``documents`` (``doc_id``, ``text``).

    A term is a run of letters and digits, compared in lower case. It is revealing if its disclosure score exceeds
    ``max_disclosure``, no matter how few texts contain the entity. ``generalise`` maps a term to a broader one, or
    to null if there is none. ``disclosures`` lists every revealing pair as ``entity``, ``form`` and ``disclosure``.

    Null texts are treated as empty and have no spans. Rows with a null id are dropped. Duplicate rows each produce
    an output row and each count as a document. An entity that appears in every document has zero information
    content, so no term reveals it. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        max_disclosure: float = 0.8,
        generalise: Callable[[Column], Column] = initial,
    ) -> None:
        self._texts = select_texts_with_id(documents)
        with working_tables(documents.sparkSession):
            pii_texts = written_out(_deduplicate_pii_texts(self._texts), "holders")
            mentions = written_out(_extract_mentions(pii_texts), "mentions")
            n_docs = self._texts.count()
            entities = write_durable_checkpoint(
                _aggregate_entities(mentions).filter(F.col("with_entity") < n_docs),
                "entities",
            )
            cohorts = written_out(_cohorts_by_text(mentions, entities), "cohorts")
            candidates = _find_candidate_pairs(
                self._texts, pii_texts, cohorts, n_docs, max_disclosure, generalise
            )
            candidates = written_out(candidates, "candidates")
            revealing_pairs = _compute_disclosure_scores(candidates, n_docs).filter(
                F.col("disclosure") > max_disclosure
            )
            revealing_pairs = write_durable_checkpoint(revealing_pairs, "disclosures")
            self.disclosures = revealing_pairs.join(entities, "cohort").select(
                "entity", "form", "disclosure"
            )
            revealing_forms = written_out(
                _find_revealing_forms(candidates, revealing_pairs), "telling-forms"
            )
            term_spans = _build_term_spans(
                pii_texts, revealing_forms, mentions, generalise
            )
            self._spans = write_durable_checkpoint(
                _collect_spans(
                    mentions.select(*term_spans.columns).unionByName(term_spans)
                ),
                "spans",
            )

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, sanitised ``text``, and the ``spans`` replaced in the original text.

        A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``. Spans are
        ordered by start and kind. When spans overlap, only the first one's replacement is used for all of them.
        """
        # Only texts that contain PII go through the join.
        pii_texts = self._texts.filter(_contains_pii()).withColumn(
            "text_key", _text_key()
        )
        clean_texts = self._texts.filter(~_contains_pii()).withColumn(
            "spans", F.array().cast(SPANS_SCHEMA)
        )
        with_spans = lookup(
            pii_texts, self._spans, ["text_key"], spread_by="doc_id", how="inner"
        ).drop("text_key")
        return with_spans.unionByName(clean_texts).selectExpr(
            "doc_id",
            """concat(
                array_join(transform(spans, span -> IF(span.start < span.covered, '',
                    concat(substring(text, int(span.covered + 1), int(span.start - span.covered)), span.replacement)
                )), ''),
                substring(text, int(coalesce(array_max(spans.`end`), 0) + 1))
            ) AS text""",
            "transform(spans, span -> struct(span.kind, span.start, span.`end`, span.replacement)) AS spans",
        )


def _text_key() -> Column:
    return F.unhex(F.sha1("text"))


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _contains_pii() -> Column:
    has_valid_match = reduce(
        or_,
        (
            F.exists(_extract_matches(pii_type.pattern), pii_type.is_valid)
            for pii_type in PII_TYPES
        ),
    )
    return F.when(
        F.col("text").rlike(PII_PREFILTER_PATTERN), has_valid_match
    ).otherwise(False)


def _deduplicate_pii_texts(texts: DataFrame) -> DataFrame:
    by_text = texts.filter(_contains_pii()).groupBy(_text_key().alias("text_key"))
    return by_text.agg(F.count("*").alias("copies"), F.first("text").alias("text"))


def _locate_matches(pii_texts: DataFrame, pattern: str) -> DataFrame:
    """Return each match's ``value``, ``start`` and ``end``. Offsets are running sums of gap and match lengths."""
    gap_lengths = F.transform(F.split("text", pattern), lambda gap: F.length(gap))
    segments = F.arrays_zip(
        gap_lengths.alias("gap"), _extract_matches(pattern).alias("value")
    )
    # Repartition by text before exploding to avoid shuffling the much larger exploded data.
    matches = pii_texts.repartition("text_key").select(
        "text_key", "copies", F.posexplode(segments)
    )
    running_window = (
        Window.partitionBy("text_key")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("col.gap") + F.length("col.value")).over(running_window)
    with_end = matches.filter("col.value IS NOT NULL").select(
        "text_key", "copies", "col.value", end.alias("end")
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _extract_mentions(pii_texts: DataFrame) -> DataFrame:
    def extract_for_type(rank: int, pii_type: PiiType) -> DataFrame:
        valid_matches = _locate_matches(pii_texts, pii_type.pattern).filter(
            pii_type.is_valid(F.col("value"))
        )
        mention_columns = {
            "rank": F.lit(rank),
            "kind": F.lit(pii_type.name),
            "entity": F.concat(
                F.lit(f"{pii_type.name}:"), pii_type.canonical(F.col("value"))
            ),
            "replacement": F.lit(f"<{pii_type.name}>"),
        }
        return valid_matches.withColumns(mention_columns).drop("value")

    return reduce(
        DataFrame.unionByName,
        (extract_for_type(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES)),
    )


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return each ``entity`` with its document count (``with_entity``) and ``cohort``, a hash of its set of texts.

    Entities in the same cohort have identical disclosure scores and are scored once. This avoids a cross join of
    entities and terms for texts such as address lists.
    """
    cohort_hash = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2))
    )
    by_entity = (
        mentions.select("text_key", "copies", "entity").distinct().groupBy("entity")
    )
    return by_entity.agg(
        F.sum("copies").alias("with_entity"), cohort_hash.alias("cohort")
    )


def _cohorts_by_text(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    with_cohort = lookup(
        mentions, entities, ["entity"], spread_by="text_key", how="inner"
    )
    return with_cohort.select("text_key", "cohort", "with_entity").distinct()


def _extract_terms(pii_texts: DataFrame) -> DataFrame:
    return (
        _locate_matches(pii_texts, TERM_PATTERN)
        .withColumn("term", F.lower("value"))
        .drop("value")
    )


def _explode_term_forms(
    texts: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Explode each text into one row per distinct ``form``: its terms and their generalisations."""
    with_terms = texts.withColumn(
        "terms",
        F.transform(
            F.array_distinct(_extract_matches(TERM_PATTERN)), lambda term: F.lower(term)
        ),
    )
    forms = F.array_union("terms", F.transform("terms", lambda term: generalise(term)))
    return with_terms.withColumn("form", F.explode(forms)).drop("text", "terms")


def _disclosure_score(n_docs: int, joint_count: Column) -> Column:
    corpus_size = F.lit(float(n_docs))
    entity_count = F.col("with_entity").cast("double")
    pmi = F.log(corpus_size * joint_count / (entity_count * F.col("with_form")))
    return F.try_divide(pmi, F.log(corpus_size / entity_count))


def _find_candidate_pairs(
    texts: DataFrame,
    pii_texts: DataFrame,
    cohorts: DataFrame,
    n_docs: int,
    max_disclosure: float,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return each text's (``cohort``, ``form``) pairs, pruning those that cannot exceed ``max_disclosure``.

    A pair's co-occurrence count is at most the smaller of its two document frequencies, which gives an upper bound
    on its disclosure. The bound does not depend on the text, so counts for the remaining pairs are complete.
    """
    may_reveal = (
        _disclosure_score(n_docs, F.least("with_entity", "with_form")) > max_disclosure
    )
    form_counts = (
        _explode_term_forms(texts, generalise)
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
    )
    # The bound increases with entity frequency, so a form that cannot reveal a text's most frequent entity reveals none.
    max_entity_counts = cohorts.groupBy("text_key").agg(
        F.max("with_entity").alias("with_entity")
    )
    forms = _explode_term_forms(
        pii_texts.join(max_entity_counts, "text_key"), generalise
    )
    form_keys = _explode_term_forms(pii_texts, generalise).select("form")
    with_counts = lookup(
        forms,
        form_counts,
        ["form"],
        spread_by="text_key",
        how="inner",
        census=form_keys,
    )
    return (
        with_counts.filter(may_reveal)
        .drop("with_entity")
        .join(cohorts, "text_key")
        .filter(may_reveal)
    )


def _compute_disclosure_scores(candidates: DataFrame, n_docs: int) -> DataFrame:
    """Return, per ``cohort`` and ``form``, the fraction of each entity's information that the form discloses."""
    joint_counts = candidates.groupBy("cohort", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both")
    )
    return joint_counts.select(
        "cohort",
        "form",
        _disclosure_score(n_docs, F.col("with_both")).alias("disclosure"),
    )


def _find_revealing_forms(
    candidates: DataFrame, revealing_pairs: DataFrame
) -> DataFrame:
    """Return, per text, each ``form`` that reveals at least one of the text's entities."""
    matched = lookup(
        candidates,
        revealing_pairs,
        ["cohort", "form"],
        spread_by="text_key",
        how="inner",
    )
    return matched.select("text_key", "form").distinct()


def _find_revealing_terms(
    pii_texts: DataFrame, revealing_forms: DataFrame
) -> DataFrame:
    # Terms are already partitioned by text. Co-partition the forms so the join does not shuffle the terms again.
    with setting(
        pii_texts.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        target_terms = revealing_forms.withColumnRenamed("form", "term").repartition(
            "text_key"
        )
        return written_out(
            _extract_terms(pii_texts).join(target_terms, ["text_key", "term"]),
            "revealing-terms",
        )


def _build_term_spans(
    pii_texts: DataFrame,
    revealing_forms: DataFrame,
    mentions: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Build spans that replace each revealing term with its generalised form, or remove it if that is also revealing."""
    occurrences = _find_revealing_terms(pii_texts, revealing_forms)
    unredacted = _exclude_terms_in_mentions(occurrences, mentions).withColumn(
        "form", generalise(F.col("term"))
    )
    flagged = unredacted.join(
        revealing_forms.withColumn("too_telling", F.lit(True)),
        ["text_key", "form"],
        "left",
    )
    replacement = "IF(too_telling, '', coalesce(form, '')) AS replacement"
    return flagged.selectExpr(
        "text_key",
        "start",
        f"{len(PII_TYPES)} AS rank",
        f"'{TERM_KIND}' AS kind",
        "end",
        replacement,
    )


def _exclude_terms_in_mentions(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Drop terms that lie entirely within a PII mention."""
    bins = F.expr(
        f"explode(sequence(start DIV {CELL_CHARS}, (`end` - 1) DIV {CELL_CHARS}))"
    )
    join_condition = F.expr(
        f"""mention.text_key = word.text_key AND mention.cell = word.start DIV {CELL_CHARS}
        AND mention.start <= word.start AND mention.`end` >= word.`end`"""
    )
    return terms.alias("word").join(
        mentions.withColumn("cell", bins).alias("mention"), join_condition, "left_anti"
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's ``spans`` into a sorted array. ``covered`` is the maximum end offset of the preceding spans."""
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_covered = spans.withColumn(
        "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    span = F.struct("start", "rank", "kind", "end", "replacement", "covered")
    return with_covered.groupBy("text_key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
