"""Detect and redact PII, along with terms that could re-identify it after masking.

Regular expressions detect protected entities: e-mail addresses, IP addresses, card and phone
numbers. Corpus statistics then identify the terms that disclose them, following Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016). An entity ``e`` has
information content ``-log p(e)``, of which a term ``t`` discloses ``log(p(e | t) / p(e))``, with
probabilities estimated over all documents. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wickline.llm.tables import (
    WORD_PATTERN,
    broadcast_if_small,
    doc_key,
    to_keyed_docs,
    lookup_table,
)
from wickline.workspace import materialize

# Possessive quantifiers and look-behinds keep matching time linear and stack depth constant.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)
REDACTION_PLACEHOLDER = "[REDACTED]"

# Matches all texts with an entity and few others: an at sign, a dotted quad or nine digits.
_PREFILTER_PATTERN = r"[@0-9](?:(?<=@)|(?:\.[0-9]++){3}|(?:[ ().-]*+[0-9]){8})"
_IPV4_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, at) -> try_cast(digit AS int) * (1 + at % 2)),
    0, (total, part) -> total + IF(part > 9, part - 9, part))"""
# Chunk length, in code points, used when rewriting a text.
_CHUNK_SIZE = 256


def find_sensitive_spans(
    docs: DataFrame, disclosure: float = 0.9, min_texts: int = 1, stem_length: int = 3
) -> DataFrame:
    """Return the ``doc_key`` and sorted ``spans`` of each document that needs redaction.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind`` and
    ``replacement``. Matches of the same kind do not overlap, and invalid matches are dropped: IP
    octets must be at most 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and
    phone numbers need 9 to 15 digits. An entity is replaced by its kind, as in ``[EMAIL]``.

    In a document that contains an entity, a word is a ``term`` span if it discloses at least the
    fraction ``disclosure`` of that entity's information and co-occurs with it in at least
    ``min_texts`` distinct texts. The word is generalised to its first ``stem_length`` letters plus
    an asterisk, or fully redacted if it is no longer than ``stem_length`` or its stem also reaches
    the threshold. Documents without an entity are never modified.

    Null text is treated as empty. Rows with null or duplicate ids are processed normally. Spans
    with the same start follow the order of ``KINDS``.
    """
    texts = docs.select(doc_key().alias("doc_key"), "text")
    candidates = materialize(texts.where(col("text").rlike(_PREFILTER_PATTERN)))
    entities = materialize(_extract_entities(candidates))
    doc_secrets = materialize(_group_docs_by_secret(entities, min_texts))
    sensitive_keys = broadcast_if_small(
        doc_secrets.select("doc_key", "rows").distinct()
    )
    sensitive_texts = materialize(candidates.join(sensitive_keys, "doc_key").distinct())
    risky_terms = _find_risky_terms(
        texts, sensitive_texts, doc_secrets, disclosure, min_texts, stem_length
    )
    entity_spans = entities.withColumn(
        "replacement", expr("concat('[', upper(kind), ']')")
    )
    term_spans = _find_term_spans(sensitive_texts, risky_terms)
    return _collect_spans_by_document(
        entity_spans.unionByName(term_spans, allowMissingColumns=True)
    )


def with_sensitive_spans(docs: DataFrame, **settings: float) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``spans`` from ``find_sensitive_spans``.

    ``spans`` is an empty array if there is nothing to redact.
    """
    is_candidate = coalesce(col("text").rlike(_PREFILTER_PATTERN), lit(False))
    # Shuffle only the few texts that pass the prefilter.
    joined = to_keyed_docs(docs.where(is_candidate)).join(
        find_sensitive_spans(docs, **settings), "doc_key", "left"
    )
    return joined.unionByName(
        to_keyed_docs(docs.where(~is_candidate)), allowMissingColumns=True
    ).select("doc", coalesce("spans", array()).alias("spans"))


def sanitise(docs: DataFrame, **settings: float) -> DataFrame:
    """Redact the spans in ``text`` detected by ``find_sensitive_spans``.

    Rows, other columns and null texts are preserved. A span nested inside an earlier one gets no
    replacement of its own.
    """
    text, spans = col("doc.text"), col("spans")
    redacted = when(size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    doc = col("doc").withField("text", redacted)
    return (
        with_sensitive_spans(docs, **settings).select(doc.alias("doc")).select("doc.*")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace one or more ``spans`` in ``text``, in time linear in the text length.

    ``substr`` scans code points from the start of the string, so the text between spans is
    extracted only from the chunks that overlap it.
    """

    def render_segment(chunks: Column, span: Column) -> Column:
        gap_start = span.covered
        gap_end = greatest(span.start, span.covered)
        indices = sequence(
            (gap_start / _CHUNK_SIZE).cast("int"), (gap_end / _CHUNK_SIZE).cast("int")
        )
        chunk_text = array_join(
            transform(indices, lambda index: get(chunks, index)), ""
        )
        return concat(
            substr(chunk_text, gap_start % _CHUNK_SIZE + 1, gap_end - gap_start),
            span.replacement,
        )

    def concat_segments(chunks: Column) -> Column:
        outer_spans = F.filter(spans, lambda span: span.end > span.covered)
        return array_join(
            transform(outer_spans, lambda span: render_segment(chunks, span)), ""
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    # Bind the chunks to a lambda argument so they are evaluated once rather than once per span.
    head = transform(array(chunks), concat_segments)[0]
    return concat(head, substr(text, array_max(spans.end) + 1))


def _extract_matches(pattern: str) -> Column:
    """Extract each match in ``text`` as its ``value`` and the length of the preceding ``gap``."""
    values = regexp_extract_all("text", lit(pattern), 0)
    pairs = zip_with(
        split("text", pattern),
        values,
        lambda gap, value: struct(value.alias("value"), F.length(gap).alias("gap")),
    )
    return F.filter(pairs, lambda pair: pair["value"].isNotNull())


def _with_match_offsets(matches: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``start`` and ``end`` from a running sum of gap and match lengths in each partition."""
    running_window = Window.partitionBy(*partition_cols).orderBy("number")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(col("gap") + F.length("value")).over(running_window).cast("int")
    return matches.withColumn("end", end).withColumn(
        "start", col("end") - F.length("value")
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    """Extract valid entity matches, counting the duplicate input rows for each in ``rows``.

    ``entity`` is a hash of the kind and normalised value, so formatting variants share one id.
    """
    matches_by_kind = [
        struct(lit(name).alias("kind"), _extract_matches(pattern).alias("matches"))
        for name, pattern in PATTERNS.items()
    ]
    matches = (
        texts.select("doc_key", inline(array(*matches_by_kind)))
        .select("doc_key", "kind", posexplode("matches").alias("number", "match"))
        .groupBy("doc_key", "kind", "number", "match.value", "match.gap")
        .agg(count("*").alias("rows"))
    )
    kind = col("kind")
    num_digits = F.length("digits")
    is_valid = (
        when(kind == "ip", col("value").rlike(_IPV4_PATTERN))
        .when(kind == "card", num_digits.between(12, 19) & (expr(_LUHN_SUM) % 10 == 0))
        .when(kind == "phone", num_digits.between(9, 15))
        .otherwise(True)
    )
    normalised = when(kind.isin("card", "phone"), col("digits")).otherwise(
        lower("value")
    )
    return (
        _with_match_offsets(matches, "doc_key", "kind")
        .withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .where(is_valid)
        .select(
            "doc_key",
            kind,
            "start",
            "end",
            "rows",
            xxhash64(kind, normalised).alias("entity"),
        )
    )


def _group_docs_by_secret(entities: DataFrame, min_texts: int) -> DataFrame:
    """Return the documents of each ``secret`` found in at least ``min_texts`` distinct texts.

    Entities that occur in exactly the same documents have identical statistics and form one secret,
    whose document frequency is ``with_secret``. Each word in a mirrored contact directory is
    therefore joined to one secret rather than to every address in it.
    """
    mentions = entities.select("doc_key", "entity", "rows").distinct()
    secrets = (
        mentions.groupBy("entity")
        .agg(
            bit_xor(xxhash64("doc_key")).alias("secret"),
            F.sum("rows").alias("with_secret"),
            count_distinct("doc_key.text_hash").alias("texts"),
        )
        .where(col("texts") >= min_texts)
    )
    doc_secrets = mentions.join(lookup_table(secrets), "entity")
    return doc_secrets.select("doc_key", "rows", "secret", "with_secret").distinct()


def _stem(word: Column, length: int) -> Column:
    return concat(left(word, lit(length)), lit("*"))


def _extract_terms(texts: DataFrame, stem_length: int) -> DataFrame:
    """Explode each text into one row per distinct lowercase word and per distinct stem."""
    words = array_distinct(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    stems = transform("words", lambda word: _stem(word, stem_length))
    return (
        texts.withColumn("words", transform(words, lower))
        .withColumn("term", explode(array_union("words", stems)))
        .drop("text", "words")
    )


def _find_risky_terms(
    texts: DataFrame,
    sensitive_texts: DataFrame,
    doc_secrets: DataFrame,
    disclosure: float,
    min_texts: int,
    stem_length: int,
) -> DataFrame:
    """Return per-document ``verdicts``: words that reach ``disclosure`` and their replacements."""
    num_docs = max(texts.count(), 1)
    sensitive_doc_terms = _extract_terms(sensitive_texts, stem_length)
    # A term must co-occur with secrets at least this often to disclose even the rarest one.
    min_cooccurrence_rate = num_docs ** (disclosure - 1) * (1 - 1e-9)
    candidate_terms = lookup_table(
        _extract_terms(texts, stem_length)
        .selectExpr("term", "1L AS with_term", "0L AS near")
        .union(sensitive_doc_terms.selectExpr("term", "0L", "rows"))
        .groupBy("term")
        .agg(F.sum("with_term").alias("with_term"), F.sum("near").alias("near"))
        .where(col("near") >= min_cooccurrence_rate * col("with_term"))
        .drop("near")
    )
    cooccurrences = materialize(
        sensitive_doc_terms.join(candidate_terms, "term").join(
            broadcast_if_small(doc_secrets), ["doc_key", "rows"]
        )
    )
    information_content = -log(col("with_secret") / num_docs)
    pmi = information_content + log(col("with_both") / col("with_term"))
    risky_pairs = materialize(
        cooccurrences.groupBy("secret", "with_secret", "term", "with_term")
        .agg(
            F.sum("rows").alias("with_both"),
            count_distinct("doc_key.text_hash").alias("texts"),
        )
        .where(col("texts") >= min_texts)
        .where((pmi > 0) & (pmi >= disclosure * information_content))
        .select("secret", "term")
    )
    return _choose_replacements(
        cooccurrences.join(risky_pairs, ["secret", "term"], "left_semi"), stem_length
    )


def _choose_replacements(risky_terms: DataFrame, stem_length: int) -> DataFrame:
    """Generalise each risky word to its stem, unless the stem is also risky. Uses one shuffle."""
    term = col("term")
    is_stem = term.endswith("*")
    stem = _stem(term, stem_length)
    is_stem_risky = bool_or(is_stem).over(Window.partitionBy("doc_key", stem))
    replacement = when((F.length(term) > stem_length) & ~is_stem_risky, stem).otherwise(
        REDACTION_PLACEHOLDER
    )
    entry = struct(term.alias("value"), lit(0).alias("gap"), "verdict")
    return (
        risky_terms.groupBy("doc_key")
        .agg(collect_set(term).alias("terms"))
        .select("doc_key", explode("terms").alias("term"))
        .withColumn("verdict", replacement)
        .where(~is_stem)
        .groupBy("doc_key")
        .agg(collect_list(entry).alias("verdicts"))
    )


def _find_term_spans(sensitive_texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return a span and replacement for every occurrence of a word in a document's ``verdicts``.

    The ``verdicts`` entries are appended to the text's tokens and matched to them with per-document
    window functions, so only whole texts are shuffled.
    """

    def with_null_verdict(match: Column) -> Column:
        return match.withField("verdict", lit(None).cast("string"))

    entries = concat(
        transform(_extract_matches(WORD_PATTERN), with_null_verdict), "verdicts"
    )
    exploded = (
        sensitive_texts.hint("merge")
        .join(risky_terms, "doc_key")
        .select("doc_key", posexplode(entries).alias("number", "entry"))
        .select("doc_key", "number", "entry.*")
    )
    word_window = Window.partitionBy("doc_key", lower("value"))
    return (
        _with_match_offsets(exploded, "doc_key")
        .withColumn("replacement", F.max("verdict").over(word_window))
        .where("verdict IS NULL AND replacement IS NOT NULL")
        .select("doc_key", lit(TERM).alias("kind"), "start", "end", "replacement")
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect sorted spans per document. ``covered`` is the maximum ``end`` of preceding spans."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "rank", "end", "kind", "replacement", "covered")
    return (
        spans.withColumn("rank", array_position(lit(list(KINDS)), col("kind")))
        .withColumn("covered", coalesce(max_previous_end, lit(0)))
        .where((col("kind") != TERM) | (col("end") > col("covered")))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
