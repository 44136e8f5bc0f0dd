"""Regex-based PII candidate generators and the features used to classify their matches.

The patterns favor recall and may overlap. All run in linear time and constant stack space: repeated
groups are possessive or bounded, and matching never restarts in the middle of a character run.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.expressions import let, count_matching_chars, prefix_scan

# Keywords that commonly precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|ipv6|host|server|client|address",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|tel|call|mobile|cell|fax",
    "ssn": "ssn|social|taxpayer|insurance",
    "iban": "iban|account|bank|transfer",
    "secret": "password|passwd|passcode|passphrase|pwd|secret|token|key|apikey|bearer|auth",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)

# Keywords that commonly precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|part|tracking|version|build|commit|sha|sha1|md5|checksum|total|"
    "population|pages|date|time|ref|model"
)

CONTEXT_CHARS = 24

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
# Optional separator between a setting's name and its value.
_ASSIGNMENT_PATTERN = r"""["']?(?: ?[=:]| is| was)? ?["']?"""


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of `value` pass the Luhn checksum used by card numbers."""
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(
        digits, lambda d, i: F.when((i % 2 > 0) & (d < 9), 2 * d % 9).otherwise(d)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one `kind` from leftmost, non-overlapping `pattern` matches.

    `needs` is a much cheaper prefilter regex that matches whenever `pattern` does. A match that
    satisfies `is_certain` is treated as PII regardless of the model's prediction.
    """

    kind: str
    needs: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "email",
        r"[\[(]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: count_matching_chars(value, "[0-9]").between(14, 19)
        & passes_luhn(value),
    ),
    CandidateGenerator(
        "card", "[0-9]", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: count_matching_chars(value, "[0-9]").between(10, 15),
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?![.-]?[0-9])"
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ ./-]?[0-9]){5,11}"
    ),
    CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "[0-9]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{16,}+={0,2}"
    ),
    CandidateGenerator(
        "secret", "A[KS]IA", r"(?<![A-Z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Z0-9])"
    ),
    CandidateGenerator(
        "secret", "/", r"(?<![\w+/.:-])(?=[A-Za-z0-9+]*+/)[A-Za-z0-9+/]{24,}+={0,2}"
    ),
    CandidateGenerator(
        "secret",
        "-----BEGIN ",
        rf"-----BEGIN {_KEY_LABEL_PATTERN}[^-]*+-----END {_KEY_LABEL_PATTERN}",
    ),
    CandidateGenerator(
        "secret",
        "(?i)pass|secret|token|key",
        r"""(?i)(?<=(?:password|passcode|passphrase|secret|token|key) (?:is|was) ["']?)"""
        r"""[^\s"',;]{3,}[^\s"',;.]""",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{5,}[^\s"'=:,;.]"""
    ),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans: `kind`, `start` and `end` (code points), `certain`, `features`."""
    candidates = []
    for prefilter, generators in groupby(CANDIDATE_GENERATORS, attrgetter("needs")):
        matches = F.concat(
            *(_find_matches(text, generator) for generator in generators)
        )
        candidates.append(F.when(text.rlike(prefilter), matches).otherwise(F.array()))
    return F.transform(F.concat(*candidates), _with_features)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches, computing offsets as a prefix sum of gap and match lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            is_certain = (
                generator.is_certain(values[i])
                if generator.is_certain
                else F.lit(False)
            )
            return F.struct(
                F.lit(CANDIDATE_GENERATORS.index(generator)).alias("generator"),
                values[i].alias("value"),
                end.alias("end"),
                is_certain.alias("certain"),
                F.concat_ws("", F.get(values, i - 1), gaps[i]).alias("before"),
                F.concat_ws("", gaps[i + 1], F.get(values, i + 1)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, add), build_match)

    values_expr = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    gaps_expr = F.split(text, generator.pattern)
    return let(
        values_expr,
        lambda values: let(gaps_expr, lambda gaps: locate_matches(values, gaps)),
    )


def _with_features(match: Column) -> Column:
    value = match["value"]
    generator_index = match["generator"]
    kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
        generator_index
    ]
    left_context = F.right(match["before"], F.lit(CONTEXT_CHARS))

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        *(generator_index == i for i in range(len(CANDIDATE_GENERATORS))),
        F.length(value),
        *(
            count_matching_chars(value, chars)
            for chars in ("[0-9]", "[A-Z]", "[a-z]", "[g-z]", "[^0-9]")
        ),
        *(
            count_matching_chars(value, chars)
            for chars in ("[ ]", "[.]", "[-]", "[/]", "[:]", "[(]")
        ),
        F.length(F.regexp_extract(value, "^[0-9]*", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*", 0)),
        value.startswith("0"),
        value.rlike(r"^[(\[]?\p{L}[\p{Ll}-]*+[)\]!?]*+\z"),
        (count_matching_chars(value, "[A-Z]") * 5 > F.length(value))
        & value.rlike("[a-z]"),
        passes_luhn(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        left_context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{CONTEXT_KEYWORDS['secret']}){_ASSIGNMENT_PATTERN}\z"
        ),
        left_context.rlike(r"""(?i)(?:password|passwd|pwd)["']? ?[=:] ?["']?\z"""),
        left_context.rlike(r"(?:[\p{L}\d+]|\d[ .:/)-]{1,2})\z"),
        F.left(match["after"], F.lit(2)).rlike(r"^(?:[\p{L}\d@]|[ .:/-]\d)"),
    ]
    features = (feature.cast("int") for feature in format_features + context_features)
    return F.struct(
        kind.alias("kind"),
        (match["end"] - F.length(value)).alias("start"),
        match["end"].alias("end"),
        match["certain"].alias("certain"),
        F.array(*features).alias("features"),
    )
