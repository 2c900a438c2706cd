"""Finding and redacting credentials, with built-in functions only and without a shuffle.

Three patterns find secrets by their form. Every other long token goes through a battery of
randomness tests, which finds keys of no known form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from desklens.llm import randomness
from desklens.llm.corpus import text_or_empty
from desklens.llm.expressions import let, cumulative_sums

RANDOM_KIND = "random"
SECRET_KINDS = ("assign", "access", "hex", RANDOM_KIND)
FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "<SECRET>"

# A value given to a credential's name, a cloud access key id, and a long hexadecimal number.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6
# Twenty characters or more from the alphabets of all encodings.
_TOKEN_PATTERN = r"[\w+/-]{20,}"
# No encoding has both kinds of signs, so a token that mixes them is tested in parts. Each reading
# takes unmixed tokens whole, and of the others what fits base62, base64 or base64url.
_MIXED_SYMBOLS_PATTERN = r"[+/][A-Za-z0-9]*+[-_]|[-_][A-Za-z0-9]*+[+/]"
_SUBTOKEN_PATTERNS = (r"[A-Za-z0-9]{20,}+", r"[A-Za-z0-9+/]{20,}+", r"[\w-]{20,}+")
_CANDIDATE_PATTERNS = [
    rf"(?<![\w+/-])(?:{'|'.join(_SUBTOKEN_PATTERNS)})(?![\w+/-])|{part}"
    for part in _SUBTOKEN_PATTERNS
]


def find_secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """The secrets in a text as ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start and then in the order of ``KINDS``; those of one kind do not overlap.
    The tokens of one text are the family within which false discoveries are controlled.
    """

    def has_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    def with_p_value(match: Column) -> Column:
        tests = randomness.randomness_p_values(
            match["text"], randomness.detect_alphabet(match["text"])
        )
        return match.withField("p", randomness.combine_p_values(tests))

    def sortable(kind: int, matches: Column) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(kind).alias("kind"),
                match["end"].alias("end"),
            ),
        )

    def named(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    tested = transform(_find_encoded_tokens(text), with_p_value)
    found = (
        F.filter(_find_regex_matches(text, _ASSIGNMENT_PATTERN), has_value),
        _find_regex_matches(text, _ACCESS_KEY_PATTERN),
        _find_regex_matches(text, _HEX_PATTERN),
        _merged(randomness.filter_random_tokens(tested, false_discovery_rate)),
    )
    spans = concat(*(sortable(kind, matches) for kind, matches in enumerate(found)))
    return transform(sort_array(spans), named)


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """``doc_id`` and the ``secret_spans`` of every row's whole text, as ``spans``.

    A null or empty text has none. Rows are independent, so null and repeated ids pass through, and
    no rows give no rows.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), false_discovery_rate).alias("spans"),
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """All rows, with each run of overlapping or touching secrets in ``text`` replaced.

    Texts without a secret, null texts and all other columns stay as they are.
    """
    text = col("text")

    def between(characters: Column, spans: Column) -> Column:
        # With starts and ends each sorted, clean text lies from one end to the next start.
        gaps = arrays_zip(
            concat(array(lit(0)), sort_array(spans["end"])).alias("start"),
            concat(spans["start"], array(size(characters))).alias("end"),
        )
        clean = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return transform(
            clean,
            lambda gap: array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    def redacted(spans: Column) -> Column:
        pieces = let(split(text, ""), lambda characters: between(characters, spans))
        return when(size(spans) > 0, array_join(pieces, placeholder)).otherwise(text)

    return docs.withColumn("text", let(find_secret_spans(text_or_empty()), redacted))


def _find_encoded_tokens(text: Column) -> Column:
    """Each long token, or part of a mixed one, that some encoding spells, once."""

    def distinct(tokens: Column) -> Column:
        def is_wanted(token: Column, i: Column) -> Column:
            is_new = (i == 0) | (token != tokens[i - 1])
            return is_new & randomness.detect_alphabet(token["text"]).isNotNull()

        return F.filter(tokens, is_wanted)

    in_parts = sort_array(
        concat(*(_find_regex_matches(text, reading) for reading in _CANDIDATE_PATTERNS))
    )
    tokens = when(text.rlike(_MIXED_SYMBOLS_PATTERN), in_parts).otherwise(
        _find_regex_matches(text, _TOKEN_PATTERN)
    )
    return let(tokens, distinct)


def _merged(spans: Column) -> Column:
    """``start`` and ``end`` of each run of overlapping spans."""

    def runs(edges: Column) -> Column:
        starts, ends = edges[0], edges[1]
        firsts = F.filter(starts, lambda start, i: (i == 0) | (start >= ends[i - 1]))
        lasts = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end <= starts[i + 1])
        )
        return arrays_zip(firsts.alias("start"), lasts.alias("end"))

    def sorted_edges(found: Column) -> Column:
        return array(sort_array(found["start"]), sort_array(found["end"]))

    return let(let(spans, sorted_edges), runs)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """``text``, ``start`` and ``end`` of each leftmost, non-overlapping match."""

    def placed(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        steps = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        located = zip_with(found, cumulative_sums(steps), placed)
        return when(size(found) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)
