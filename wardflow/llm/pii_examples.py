"""Synthetic labeled sentences for training the PII detector when real data is unavailable.

Every value is randomly generated from a template for either a PII kind or a non-PII lookalike,
then placed after a matching prefix and surrounded by random filler words.
Some sentences contain two adjacent numbers to mimic lists and flattened tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.pii_candidates import passes_luhn

# Template placeholders: each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "$": "0123456789ABCDEF",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
}

_HARMLESS, _CARD_IF_CHECKED = "", "card?"
_PHONE_PREFIXES = "call |phone: |Tel. |mobile |fax |call me at |phone number is "
_SECRET_PREFIXES = (
    'token = "|TOKEN = "|api_key=|secret: |Bearer |password=|PASSWORD=|the key is '
)
_NUMBER_PREFIXES = "|||order |invoice no. |serial |tracking |ref: |part |total "
_CARD_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|####.####.####.####"
)
_DIGEST_TEMPLATES = "|".join(
    digit * length for digit in "%$" for length in (18, 32, 40, 64)
)
_PROSE_SECRET_PREFIXES = (
    "my password is |the passcode was |the secret is |her token is |the key is "
)
_SLASHED_TOKEN_TEMPLATES = "|".join(
    f"{'*' * n}/{'*' * 7}{char}{'*' * 18}" for n in (3, 13, 30) for char in "/+*"
)
_PRIVATE_KEY_TEMPLATES = "|".join(
    f"-----BEGIN {kind}PRIVATE KEY-----\n{lines}-----END {kind}PRIVATE KEY-----"
    for kind, lines in (
        ("", "*" * 40 + "\n"),
        ("RSA ", ("*" * 31 + "/" + "*" * 32 + "\n") * 3),
    )
)
_PLAIN_WORD_TEMPLATES = "~~~~|~~~~~~|~~~~~~~~~~|^~~~~~~|~~~~-~~~~~~|~~~~~~~?"

# Entries are (kind, value templates, prefixes). Alternatives are pipe-delimited and may be empty.
_TEMPLATE_FAMILIES = (
    (
        "email",
        "~~~~~ [at] ~~~~~~ [dot] ~~~|~~~.~~~~(at)~~~~~.~~|~~~~##[at]~~~~.~~~",
        "|write to ",
    ),
    (
        "ip",
        "%%%%:%%%:%%%%:%:%%:%%%%:%%%:%%%%|%%%%:%%%::%%%%:%%|%%%%::%%%:%%%%:%%%%",
        "|host ",
    ),
    ("card", _CARD_TEMPLATES, "card |card number: |Visa |credit card no. "),
    (_CARD_IF_CHECKED, _CARD_TEMPLATES, ""),
    (_CARD_IF_CHECKED, "####.####.####.####", ""),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##",
        "|||" + _PHONE_PREFIXES,
    ),
    (
        "phone",
        "##########|###-####|0### ######|0##/#######|+## ### ####",
        _PHONE_PREFIXES,
    ),
    ("ssn", "###-##-####", "|SSN |social security no. "),
    ("ssn", "#########|### ## ####", "SSN: |social security no. |taxpayer id "),
    (
        "iban",
        "^^## #### #### #### #### ##|^^####################|^^## ^^^^ #### #### ##",
        "|IBAN ",
    ),
    ("secret", f"{_DIGEST_TEMPLATES}|#{'*' * 23}|#{'*' * 39}", _SECRET_PREFIXES),
    (
        "secret",
        f"AKIA{'&' * 16}|ASIA{'&' * 16}|~~~_#{'*' * 35}|~~-#{'*' * 31}",
        "|||key ",
    ),
    (
        "secret",
        "********|~~~~~~#|^~~~~~##!|************|~~~~~~~~~",
        'password: |pwd=|passwd = "',
    ),
    (
        "secret",
        "~~~~~~##|^~~~~~##!|~~~#~~~#|######|#*******|^~~~^~~~####",
        _PROSE_SECRET_PREFIXES,
    ),
    ("secret", _SLASHED_TOKEN_TEMPLATES, "||" + _SECRET_PREFIXES),
    ("secret", _PRIVATE_KEY_TEMPLATES, "|key: "),
    (_HARMLESS, _PLAIN_WORD_TEMPLATES, _PROSE_SECRET_PREFIXES),
    (
        _HARMLESS,
        _PLAIN_WORD_TEMPLATES,
        "key ~~~~~: |secret ~~~~~: |token of ~~~~: |the key: |secret: ",
    ),
    (
        _HARMLESS,
        "~~~/~~~~~/~~~~~~~/~~~~~~~~~#|~~~/~~~~/~~~~/^~~~~~^~~~~~~~~",
        "|in |key file ",
    ),
    (
        _HARMLESS,
        "#######|#########|##########|############|#############|##|####",
        _NUMBER_PREFIXES,
    ),
    (
        _HARMLESS,
        "####-##-##|##.##.####|##/##/####|####-####|##:##:##|####-##-## ##:##",
        "|date: ",
    ),
    (
        _HARMLESS,
        "### ### ###|## ### ###|#####.##|##.######|+#.###|+## ###",
        "||total |population ",
    ),
    (
        _HARMLESS,
        "978-#-###-#####-#|#.#.####.###|##.#.#####.####|#.#|3##.###.9##.#",
        "|version ",
    ),
    (_HARMLESS, _DIGEST_TEMPLATES, "|commit |sha1: |md5=|checksum "),
    (
        _HARMLESS,
        "~~~~~~-~~~~-####-~~~~~|~~~~~~~~~~~~~~~~##|^^^_########_######",
        "|see |file ",
    ),
    (
        _HARMLESS,
        "~~~~~~~|^~~~~~~~~|//~~~.~~~~~~.~~~/~~~~|~~~~_~~~#|^^^^^^^",
        "note: |name=|https:",
    ),
)
# Numbers that are recognizable without a prefix, so they can be placed next to each other.
_BARE_NUMBER_FAMILIES = (
    (
        "phone",
        "+# (###) ###-####|+## ## #### ####|+#-###-###-####|+## # ## ## ## ##",
        "",
    ),
    ("ip", "1##.##.#.1##|##.1##.##.##|1##.#.1##.1##", ""),
    (_CARD_IF_CHECKED, "################", ""),
    (_CARD_IF_CHECKED, _CARD_TEMPLATES, ""),
    (_HARMLESS, "##|####|#####.##|####-##-##", ""),
)
_PAIR_INTERVAL = 4
_FILLER_TEMPLATES = (
    "|~~ |~~~~ ~~~ |^~~~~~ ~~ ~~~~~, |~~~~~~~~ ~~~~ ~~~~~~. |^^^^ ^^^^^^ "
)
_SUFFIX_TEMPLATES = '|.|, ~~~| ~~~~~ ~~|. ^~~~|" ~~~|\n^~~~~| (~~~~)'


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` deterministic rows, each with a `text` and its ground-truth `spans`."""

    def choose_by_hash(choices: Column, *salts: Column | str) -> Column:
        return choices[
            F.pmod(F.xxhash64("id", *map(F.lit, salts)), F.size(choices)).cast("int")
        ]

    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def render_template(templates: Column, salt: str) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            return F.coalesce(
                choose_by_hash(F.split(alphabets[char], ""), salt, index), char
            )

        template = choose_by_hash(F.split(templates, r"\|"), salt)
        return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")

    def build_mention(family: Column, slot: str) -> Column:
        prefix = render_template(family[2], f"{slot} cue")
        value = render_template(family[1], f"{slot} value")
        return F.struct(
            family[0].alias("kind"), prefix.alias("cue"), value.alias("value")
        )

    def build_span(mention: Column, preceding_text: Column) -> Column:
        kind = mention["kind"]
        value = mention["value"]
        start = F.length(preceding_text)
        validated_kind = F.when(passes_luhn(value), "card").otherwise(_HARMLESS)
        return F.struct(
            F.when(kind == _CARD_IF_CHECKED, validated_kind)
            .otherwise(kind)
            .alias("kind"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
        )

    families, number_families = (
        F.lit([*map(list, table)])
        for table in (_TEMPLATE_FAMILIES, _BARE_NUMBER_FAMILIES)
    )
    is_pair = F.col("id") % _PAIR_INTERVAL == 0
    empty_family = F.lit([_HARMLESS, "", ""])
    first, second = F.col("first"), F.col("second")
    sentences = spark.range(count).withColumns(
        {
            "first": choose_by_hash(
                F.when(is_pair, number_families).otherwise(families), "first"
            ),
            "second": F.when(
                is_pair, choose_by_hash(number_families, "second")
            ).otherwise(empty_family),
        }
    )
    sentences = sentences.withColumns(
        {
            "words": render_template(F.lit(_FILLER_TEMPLATES), "words"),
            "first": build_mention(first, "first"),
            "gap": F.when(is_pair, " ").otherwise(""),
            "second": build_mention(second, "second"),
            "ending": render_template(F.lit(_SUFFIX_TEMPLATES), "ending"),
        }
    )
    text_before_first = F.concat("words", first["cue"])
    text_before_second = F.concat(text_before_first, first["value"], "gap")
    spans = F.array(
        build_span(first, text_before_first), build_span(second, text_before_second)
    )
    return sentences.select(
        F.concat(text_before_second, second["value"], "ending").alias("text"),
        F.filter(spans, lambda span: span["kind"] != _HARMLESS).alias("spans"),
    )
