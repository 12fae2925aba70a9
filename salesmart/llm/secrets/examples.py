"""Synthetic labelled findings for training an initial model until reviewed findings are available.

Every value is generated from a hash of its row number; none is a real credential.
"""

from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.secrets.candidates import DICTIONARY, ISSUER_PREFIXES

_HEX = digits + "abcdef"
_BASE62 = digits + ascii_letters

# Preceding context that marks a value as a credential, an identifier, or neither.
_CREDENTIAL_PREFIXES = [
    'token = "',
    "API_KEY=",
    'api_key: "',
    "password = '",
    "DB_PASSWORD=",
    '"client_secret": "',
    "Authorization: Bearer ",
    "aws_secret_access_key = ",
    "log in as root, the password is ",
    "postgres://admin:",
    "?id=7&access_token=",
    'for example, secret = "',
]
_IDENTIFIER_PREFIXES = [
    "commit ",
    'sha256 = "',
    "checksum: ",
    '"etag": "',
    "request_id=",
    "order number ",
    "md5: ",
    "key fingerprint ",
    '"integrity": "',
    "the token was rotated in revision ",
]
_NEUTRAL_PREFIXES = [
    "",
    "and then it said ",
    "see ",
    'name = "',
    "value: ",
    '<div class="',
    "\n",
    "x=",
]
_SUFFIXES = [
    '"',
    '"\n',
    "",
    " and so on",
    "@db.example.com/main",
    "'  # for the test",
    ";\n",
]

_COMMON_PATHS = [
    "",
    "",
    "web",
    "notes.txt",
    "src/client.py",
    "config/settings.yml",
    "README.md",
]
_SECRET_PATHS = [*_COMMON_PATHS, ".env", "deploy/credentials.ini", "tests/client.py"]
_NON_SECRET_PATHS = [
    *_COMMON_PATHS,
    "tests/fixtures/user.json",
    "docs/tutorial.md",
    "yarn.lock",
    "go.sum",
]


def generate_training_findings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate deterministic findings with `value`, `before`, `after`, `path` and `is_secret`."""

    def random_int(salt: str, upper_bound: int, *extra_keys: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(salt), "id", *extra_keys), F.lit(upper_bound)
        ).cast("int")

    def choice(salt: str, options: list[str], *extra_keys: Column) -> Column:
        return F.get(
            F.split(F.lit("\t".join(options)), "\t"),
            random_int(salt, len(options), *extra_keys),
        )

    def random_string(alphabet: str, min_len: int, max_len: int) -> Column:
        positions = F.sequence(
            F.lit(1), min_len + random_int("length", max_len - min_len + 1)
        )
        characters = F.transform(
            positions,
            lambda n: F.substring(
                F.lit(alphabet), 1 + random_int("at", len(alphabet), n), 1
            ),
        )
        return F.array_join(characters, "")

    words = F.transform(
        F.sequence(F.lit(0), 1 + random_int("words", 4)),
        lambda n: choice("word", DICTIONARY, n),
    )
    components = spark.range(0, n_rows, 1, 1).withColumns(
        {
            "hex": random_string(_HEX, 20, 64),
            "base62": random_string(_BASE62, 16, 64),
            "base64": random_string(_BASE62 + "+/", 24, 400),
            "capitals": random_string(ascii_uppercase + digits, 16, 16),
            "password": random_string(_BASE62 + "!#%*", 8, 20),
            "number": random_string(digits, 8, 24),
            "prose": random_string("aeeinnorrsstthdl", 8, 28),
            "words": F.array_join(words, " "),
            "issuer": choice("issuer", ISSUER_PREFIXES),
        }
    )
    all_contexts = _CREDENTIAL_PREFIXES + _IDENTIFIER_PREFIXES + _NEUTRAL_PREFIXES
    non_secret_contexts = _IDENTIFIER_PREFIXES + _NEUTRAL_PREFIXES
    uuid = F.regexp_replace(
        F.md5("hex"), "(.{8})(.{4})(.{4})(.{4})(.+)", "$1-$2-$3-$4-$5"
    )
    ambiguous_values = [
        *map(F.col, ("hex", "base62", "base64", "password")),
        F.upper("hex"),
        uuid,
    ]
    issuer_tokens = [
        F.concat("issuer", body) for body in ("base62", "base64", "capitals")
    ]
    plain_values = [F.col("number"), F.col("prose"), F.upper("prose")]
    hard_negatives = [
        F.concat(
            "issuer",
            F.repeat(
                choice("filler", ["x", "X", "0", "*"]), 16 + random_int("fill", 24)
            ),
        ),
        F.repeat(choice("filler", ["x", "X", "0", "*"]), 8 + random_int("fill", 32)),
        F.replace("words", F.lit(" "), choice("separator", ["_", "-", "/", ".", ""])),
        F.concat(F.lit("${"), F.upper(F.translate("words", " ", "_")), F.lit("}")),
        F.concat(
            F.translate(F.initcap("words"), " ", ""),
            choice("suffix", ["", "2", "V1", "2024"]),
        ),
    ]
    templates = [
        *((value, _CREDENTIAL_PREFIXES, True) for value in ambiguous_values),
        *((value, all_contexts, True) for value in issuer_tokens),
        *((value, non_secret_contexts, False) for value in ambiguous_values),
        *((value, all_contexts, False) for value in hard_negatives),
        *((value, non_secret_contexts, False) for value in plain_values),
    ]
    findings = [
        F.struct(
            value.alias("value"),
            choice("before", contexts).alias("before"),
            choice("after", _SUFFIXES).alias("after"),
            choice("path", _SECRET_PATHS if is_secret else _NON_SECRET_PATHS).alias(
                "path"
            ),
            F.lit(is_secret).alias("is_secret"),
        )
        for value, contexts, is_secret in templates
    ]
    selected_finding = F.get(
        F.array(*findings), (F.col("id") % len(templates)).cast("int")
    )
    return components.select(F.inline(F.array(selected_finding)))
