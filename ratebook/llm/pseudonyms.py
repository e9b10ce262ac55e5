"""Keyed, format-preserving pseudonymisation of personal data (PII).

A card number maps to another valid card number, a date to another date, and so on. For a given key,
the mapping is deterministic across documents and runs, and distinct values get distinct pseudonyms.
It is a single expression of Spark built-in functions, with no lookup table or shuffle. Anyone with
the key can reverse it, so the output is pseudonymous, not anonymous.

Candidate matches can overlap, for example a card number and a number immediately before it. Each
line is therefore split into segments at the start of every candidate, and all candidates are
validated before matches are selected from left to right. This prevents an invalid candidate from
hiding a valid one.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.expressions import let, scan_left
from ratebook.llm.feistel import permute_within
from ratebook.llm.personal_formats import PII_FORMATS, PiiFormat

REDACTION_SETTING = "spark.sql.redaction.string.regex"
_SECRET_PATTERN = "secret:[0-9a-f]+"

# Every format contains a digit or an @, so lines with neither can be skipped.
_PII_PREFILTER_PATTERN = r"[\d@]"

# Context window around a candidate: the leading margin and the number of lookahead characters.
_MARGIN, _LOOK_AHEAD = "  ", 48


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII with pseudonyms, returning `doc_id`, the new `text` and `replacements` per row.

    `replacements` lists each `kind` and `pseudonym` in order. Values that fail format validation
    are left unchanged, as is all other text. If two valid values overlap, the first is replaced
    unless its format marks it as ambiguous (`gives_way`). A value must contain a digit or an @ and
    cannot span lines. Null and empty texts are preserved, and long texts are searched in full. Rows
    are processed independently, so duplicate rows and null ids pass through, and empty input
    returns an empty result.

    The expression embeds a secret derived from `key`. Its pattern is added to the session's
    `REDACTION_SETTING` so that Spark redacts it from printed query plans.
    """
    return _rewrite_pii(docs, key, formats, inverse=False)


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` using the same key, returning `doc_id` and the original `text`.

    Pseudonyms do not always preserve the original formatting, so a restored address or date may
    have different leading zeros, and a month name may be spelled out in full. A card number is not
    restored if its pseudonym happens to form another valid number with a card network prefix
    immediately before it.
    """
    return _rewrite_pii(docs, key, formats, inverse=True).drop("replacements")


def _rewrite_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key or not formats:
        raise ValueError("a key and at least one format are needed")
    _redact_secrets(docs.sparkSession)
    secret = f"secret:{sha256(key.encode()).hexdigest()}"
    # No value starts in the middle of an ASCII word, so checking that first skips most positions.
    format_patterns = "|".join(fmt.pattern for fmt in formats)
    candidate_pattern = f"(?<![A-Za-z](?=[A-Za-z]))(?:{format_patterns})"
    window_pattern = (
        f"(?s)(?=(.{{{len(_MARGIN)}}}{candidate_pattern}.{{0,{_LOOK_AHEAD}}}))."
    )

    def replace_match(match: Column) -> Column:
        return _build_replacement(match, formats, secret, inverse)

    def rewrite_line(line: Column) -> Column:
        padded = F.concat(F.lit(_MARGIN), line)
        # The first segment contains the margin and any text before the first candidate.
        segments = F.zip_with(
            F.split(padded, f"(?={candidate_pattern})"),
            F.array_prepend(F.regexp_extract_all(padded, F.lit(window_pattern), 1), ""),
            lambda text, window: _segment(text, _first_valid_match(window, formats)),
        )
        pieces = let(
            let(segments, _drop_ambiguous_overlaps),
            lambda resolved: _apply_replacements(resolved, replace_match),
        )
        has_candidate = line.rlike(_PII_PREFILTER_PATTERN) & line.rlike(
            candidate_pattern
        )
        rewritten = let(
            pieces, lambda parts: _concat_pieces(parts, "", skip=len(_MARGIN))
        )
        return F.when(has_candidate, rewritten).otherwise(_piece(line, F.array()))

    lines = F.transform(F.split("text", "\n"), rewrite_line)
    # Unlike a projection, a generator is never re-evaluated by a downstream filter or field access.
    return docs.select(
        "doc_id",
        F.inline(F.array(let(lines, lambda parts: _concat_pieces(parts, "\n")))),
    )


def _redact_secrets(spark: SparkSession) -> None:
    current_pattern = spark.conf.get(REDACTION_SETTING, None)
    if _SECRET_PATTERN not in (current_pattern or ""):
        spark.conf.set(
            REDACTION_SETTING,
            "|".join(filter(None, (current_pattern, _SECRET_PATTERN))),
        )


def _segment(text: Column, match: Column) -> Column:
    return F.struct(text.alias("text"), match.alias("found"))


def _piece(text: Column, replacements: Column) -> Column:
    return F.struct(text.alias("text"), replacements.alias("replacements"))


def _concat_pieces(pieces: Column, separator: str, skip: int = 0) -> Column:
    text = F.array_join(pieces["text"], separator)
    replacements = F.coalesce(F.flatten(pieces["replacements"]), F.array())
    return _piece(F.substr(text, F.lit(skip + 1)) if skip else text, replacements)


def _first_valid_match(window: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the first valid match (`value`, `format`, `gives_way`) directly after the margin."""

    def match_format(format_index: int, fmt: PiiFormat) -> Column:
        def validate(value: Column) -> Column:
            match = F.struct(
                value.alias("value"),
                F.lit(format_index).alias("format"),
                fmt.gives_way(value).alias("gives_way"),
            )
            return F.when(value != "", F.when(fmt.is_valid(value), match))

        pattern = f"(?s)^.{{{len(_MARGIN)}}}({fmt.pattern})"
        return let(F.regexp_extract(window, pattern, 1), validate)

    return F.coalesce(*(match_format(i, fmt) for i, fmt in enumerate(formats)))


def _drop_ambiguous_overlaps(segments: Column) -> Column:
    """Null out each ambiguous match that contains the start of an unambiguous match."""

    def update_distance(distance: Column, segment: Column) -> Column:
        is_unambiguous = segment["found"]["gives_way"].eqNullSafe(False)
        return F.when(is_unambiguous, 0).otherwise(distance + F.length(segment["text"]))

    def resolve_overlap(segment: Column, distance: Column) -> Column:
        match = segment["found"]
        keep_match = ~match["gives_way"] | (F.length(match["value"]) <= distance)
        return _segment(segment["text"], F.when(keep_match, match))

    distances = let(
        F.reverse(segments),
        lambda reversed_segments: scan_left(
            reversed_segments, F.lit(2**32), update_distance
        ),
    )
    return F.zip_with(
        segments, F.slice(F.reverse(distances), 1, F.size(segments)), resolve_overlap
    )


def _apply_replacements(
    segments: Column, replace_match: Callable[[Column], Column]
) -> Column:
    """Replace each segment's match, skipping matches that start inside a replaced value."""

    def get_replaced_length(overlap: Column, segment: Column) -> Column:
        """Count the characters from the start of the segment that belong to a replaced value."""
        match_length = F.coalesce(F.length(segment["found"]["value"]), F.lit(0))
        return F.when(overlap > 0, overlap).otherwise(match_length)

    def update_overlap(overlap: Column, segment: Column) -> Column:
        return F.greatest(
            get_replaced_length(overlap, segment) - F.length(segment["text"]), F.lit(0)
        )

    def rewrite_segment(segment: Column, overlap: Column) -> Column:
        suffix = F.substr(segment["text"], get_replaced_length(overlap, segment) + 1)
        matches = F.filter(
            F.array(segment["found"]), lambda x: x.isNotNull() & (overlap == 0)
        )
        replacements = F.transform(matches, replace_match)
        return let(
            replacements,
            lambda items: _piece(F.concat_ws("", items["pseudonym"], suffix), items),
        )

    overlaps = F.slice(
        scan_left(segments, F.lit(0), update_overlap), 1, F.size(segments)
    )
    return F.zip_with(segments, overlaps, rewrite_segment)


def _build_replacement(
    match: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Build the struct of `kind` and `pseudonym` for a valid match."""
    value = match["value"]

    def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
        cases = (
            F.when(match["format"] == i, build_expr(fmt))
            for i, fmt in enumerate(formats)
        )
        return F.coalesce(*cases)

    def parse_value(fmt: PiiFormat) -> Column:
        digits, radices = (part.cast("array<bigint>") for part in fmt.read(value))
        return F.struct(
            F.lit(fmt.kind).alias("kind"),
            digits.alias("digits"),
            radices.alias("radices"),
        )

    def is_allowed(digits: Column) -> Column:
        return dispatch_by_format(lambda fmt: fmt.allows(digits))

    def build_pseudonym(parsed: Column) -> Column:
        key = F.concat_ws("|", F.lit(secret), parsed["kind"])
        permuted = permute_within(
            parsed["digits"], parsed["radices"], key, is_allowed, inverse
        )
        formatted = let(
            permuted,
            lambda digits: dispatch_by_format(lambda fmt: fmt.write(value, digits)),
        )
        return F.struct(parsed["kind"].alias("kind"), formatted.alias("pseudonym"))

    return let(dispatch_by_format(parse_value), build_pseudonym)
