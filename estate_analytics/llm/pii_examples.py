"""Synthetic annotated sentences for training the PII model when no labeled data is available.

Each sentence contains one or two random values, each either PII or a hard negative such as an order number.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.llm.pii_candidates import iban_remainder, luhn_sum

EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)
# Format placeholders: digit, hex digit, lowercase letter, uppercase letter or digit, and any alphanumeric character.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_CARD_FORMATS = [
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "4###.####.####.####",
    "37## ###### #####",
]
_IBAN_FORMATS = [
    "DE## #### #### #### #### ##",
    "FR#########################",
    "NL## ^^^^ #### #### ##",
]
_REFERENCE_PREFIXES = [
    "order ",
    "invoice no. ",
    "serial ",
    "tracking number ",
    "ref: ",
    "part ",
    "id=",
    "isbn ",
    "timestamp ",
]

# Each entry is (PII kind or None for a hard negative, value formats, possible prefixes).
EXAMPLE_TEMPLATES = [
    (
        "email",
        ["~~~~.~~~ [at] ~~~~~ [dot] com", "~~~~~(at)~~~~~~.org", "~~~~## @ ~~~~.net"],
        ["", "email: "],
    ),
    (
        "email",
        ["~~~~~ at ~~~~~~ dot com", "~~~.~~~~ at ~~~~ dot co dot uk"],
        ["", "contact ", "write to "],
    ),
    ("email", ["~~~~~ at ~~~~~~.com"], ["email ", "contact: ", "mail me: "]),
    (
        "ip",
        ["2001:db8:%%%%::%%%", "fe80::%%%%:%%%%:%%%%:%%%%", "2a0%" + ":%%%%" * 7],
        ["", "from host ", "ip "],
    ),
    ("card", _CARD_FORMATS, ["", "", "card ", "visa: ", "## ", "###-#### "]),
    (
        "phone",
        ["(5##) ###-####", "4##-###-####", "7##.###.####", "+1 (6##) ###-####"],
        ["", "", "call ", "tel: "],
    ),
    (
        "phone",
        ["0## #### ####", "0# ## ## ## ##", "0###/#######", "8#########"],
        ["call ", "phone: ", "tel. ", "fax "],
    ),
    ("national_id", ["5##-1#-2###"], ["", "ssn ", "social security number "]),
    (
        "national_id",
        ["4##1#2###", "3## 2# 1###"],
        ["ssn: ", "social security no. ", "tax number "],
    ),
    ("iban", _IBAN_FORMATS, ["", "iban ", "account: "]),
    (
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
        ["", "", "use ", "key: "],
    ),
    (
        "secret",
        ["%" * 18, "%" * 40, "*" * 12, "*" * 28, "~~~~~##"],
        ["password=", 'token = "', "api_key: ", "secret="],
    ),
    (None, ["~~~~ at ~~~~~~.com", "~~~~~~ at ~~~.org"], ["", "read ", "visit the "]),
    (None, ["##:##:##", "#:##:##", "%%:%%:%%:%%:%%:%%"], ["", "at ", "time "]),
    (
        None,
        [*_CARD_FORMATS, *_IBAN_FORMATS, "#" * 13, "#" * 18],
        ["", "", *_REFERENCE_PREFIXES],
    ),
    (
        None,
        ["#" * 9, "#" * 10, "0#.##.20##", "0#/##/19##", "0## ###"],
        ["", "", "", *_REFERENCE_PREFIXES],
    ),
    (None, ["###-###-####", "###-##-####", "0## #### ####"], _REFERENCE_PREFIXES),
    (
        None,
        ["%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        ["", "commit ", "checksum: ", "id=", "hash="],
    ),
    (
        None,
        ["~~~~~~~", "~~~~~~~~~~~", "#.##.##", "~~~~-~~~~~-~~~-~~~~~~-20##"],
        ["note: ", "mode=", 'name = "', ""],
    ),
    (
        None,
        ["//~~~~~.example/~~~~/###", "//~~~.example/~~~?~=******"],
        ["https:", "see http:"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` examples, each with a ``text`` and its PII ``spans`` (kind, start, end)."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
        )
    )


def _generate_example(rng: random.Random) -> dict:
    def fill_placeholders(template: str) -> str:
        return "".join(
            rng.choice(PLACEHOLDER_CHARSETS.get(char, char)) for char in template
        )

    def generate_filler_words() -> str:
        return fill_placeholders(
            "".join("~" * rng.randint(2, 9) + " " for _ in range(rng.randint(0, 5)))
        )

    text, spans = generate_filler_words(), []
    for kind, formats, prefixes in rng.choices(EXAMPLE_TEMPLATES, k=rng.randint(1, 2)):
        value = _with_check_digits(kind, fill_placeholders(rng.choice(formats)))
        prefix = fill_placeholders(rng.choice(prefixes))
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
        text += (
            prefix
            + value
            + '"' * prefix.endswith('"')
            + rng.choice([" ", " ", ". ", ", ", "\n"])
        )
    return {"text": text + generate_filler_words(), "spans": spans}


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:].replace(' ', '')):02}{value[4:]}"
    return value
