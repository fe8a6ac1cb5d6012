"""Synthetic sentences with annotated PII, for training a detector when no labelled text exists.

All names, addresses, numbers and keys are randomly generated. The examples encode a labelling
policy: a standalone 16-digit number is a card even if its check digit is invalid, while a number of
any other length, or a hexadecimal digest, is PII only if the preceding words indicate it.
"""

import json
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# In a template, each of these placeholders expands to one random character, and ~ to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "!": "23456789",
    "^": ascii_uppercase,
    "&": "0123456789abcdef",
    "*": ascii_letters + digits,
}

# For each kind: standalone templates, templates that need a context prefix, and context prefixes.
_PII_TEMPLATES = {
    "email": (
        (
            "~@~.org",
            "~.~##@~.~.com",
            "~ [at] ~ [dot] net",
            "~(at)~.de",
            "~é~@~ü.fr",
            "~ @ ~.com",
        ),
        ("~@~",),
        ("mail", "e-mail:", "contact", "write to", "courriel :", "correo", "Kontakt:"),
    ),
    "ip": (
        (
            "1##.##.#.1##",
            "##[.]1##[.]#[.]##",
            "2001:db8:&&&&:&&::&&&",
            "&&&&:" * 7 + "&&&&",
        ),
        ("fe80::&&",),
        ("IP", "host", "server at", "client", "login from", "address"),
    ),
    "card": (
        ("#" * 16, "#### #### #### ####", "####-####-####-####", "####.####.####.####"),
        ("3### ###### #####", "3" + "#" * 14, "4" + "#" * 12),
        ("card", "card number:", "Visa", "paid with", "Karte", "carte", "tarjeta"),
    ),
    "phone": (
        (
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "0# ## ## ## ##",
            "0### #######",
        )
        + ("+## ### #######", "+# (###) ###-####", "0##/#######", "00## ## ### ####"),
        ("!#########", "!##-####", "!## ### ###"),
        (
            "phone",
            "Tel.",
            "call",
            "call us on",
            "mobile:",
            "fax",
            "Handy",
            "tél.",
            "móvil",
        ),
    ),
    "ssn": (
        ("###-##-####",),
        ("#########", "### ## ####"),
        ("SSN", "ssn:", "social security number", "taxpayer id"),
    ),
    "iban": (
        ("^^## #### #### #### #### ##", "^^" + "#" * 20, "^^## ^^^^ #### #### #### ##"),
        ("^^" + "#" * 13,),
        ("IBAN", "IBAN:", "account", "Konto", "compte", "cuenta", "transfer to"),
    ),
    "secret": (
        ("*" * 40, "~_" + "*" * 32),
        ("&" * 32, "&" * 40, "&" * 64, "*" * 24),
        ('token = "', "api_key=", "secret: ", "Bearer ", "password = '", 'KEY="'),
    ),
}

# Values that resemble PII but are not PII in any context.
_NON_PII_TEMPLATES = (
    ("20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "19##-20##", "20##-0#-1# 1#", "1#:3#:4#")
    + ("!.######", "!#.############", "! ### ###", "!.###.###", "!######", "!#######")
    + ("!########", "1#########", "1" + "#" * 12, "!" + "#" * 17, "978-#-###-#####-#")
    + (
        "# ## ## # ### ## # ##",
        "!##.!##.9##.!#",
        "~@2x.png",
        "~@#.#.##",
        "~ @ ~",
        "~::~",
    )
    + (
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "^^##########",
    )
    + (
        "~~~~~",
        "~~~~~~~",
        "^~~~~~",
        "^" * 24,
        "~-~-~-~-20##",
        "/~/~/v#/~/~",
        "~_~_~_~_~",
    )
)

# Hard negatives: values in a PII format that are labelled non-PII because of the prefixes below.
_HARD_NEGATIVE_TEMPLATES = (
    "#" * 16,
    "####-####-####-####",
    "!##-###-####",
    "###-##-####",
    "*" * 40,
    "&" * 40,
)
_NON_PII_PREFIXES = (
    "order",
    "Order no.",
    "invoice",
    "serial:",
    "tracking number",
    "part no",
    "SKU",
)
_NON_PII_PREFIXES += (
    'commit = "',
    "checksum=",
    "revision",
    "Rechnung",
    "commande",
    "pedido",
)


def generate_example_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 1
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``, about half of which contain PII."""
    rng = Random(seed)
    rows_json = json.dumps([_generate_sentence(rng) for _ in range(count)])
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )


def _generate_sentence(rng: Random) -> dict:
    kind, prefix = None, ""
    category_draw = rng.random()
    if category_draw < 0.5:
        kind = rng.choice(list(_PII_TEMPLATES))
        standalone_templates, contextual_templates, prefixes = _PII_TEMPLATES[kind]
        prefix = rng.choice(["", rng.choice(prefixes)])
        template = rng.choice(
            standalone_templates + contextual_templates
            if prefix
            else standalone_templates
        )
    elif category_draw < 0.65:
        template = rng.choice(_HARD_NEGATIVE_TEMPLATES)
        prefix = rng.choice(_NON_PII_PREFIXES)
    else:
        template = rng.choice(_NON_PII_TEMPLATES)
    if prefix and prefix[-1] not in " ='\"":
        prefix += " "
    left_context = (
        _fill_template(rng.choice(["", "~ ", "~, ~ ~ ", "~ ~ ~ ~. ", "~.\n"]), rng)
        + prefix
    )
    value = _fill_template(template, rng)
    right_context = _fill_template(
        rng.choice(["", ".", ", ~", " ~ ~.", ". ^~", "\n~"]), rng
    )
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    spans = (
        [{"kind": kind, "start": len(left_context), "end": len(left_context + value)}]
        if kind
        else []
    )
    return {
        "text": left_context + value + closing_quote + right_context,
        "spans": spans,
    }


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))
