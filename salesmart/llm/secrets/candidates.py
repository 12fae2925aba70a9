"""Regex patterns for candidate secrets and the features used to classify them."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 48

_KEY_BODY = r"[\w\s+/=:,.\\]++"
_PRIVATE_KEY = (
    rf"-----BEGIN[A-Z ]* PRIVATE KEY[A-Z ]*-----{_KEY_BODY}(?:-(?!-){_KEY_BODY})*+"
)
_KEY_END = r"-----END[A-Z ]*-----"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{6,}+(?=@)"
_QUOTED_VALUE = r"""(?<=["'])(?<=[=:]\s?["'])[^\s"']{8,}+(?=["'])(?<!://\S{0,256})"""
_BARE_VALUE = r"(?<=[=:]\s?)(?!//)(?=[\w!#%*+/^~-]*[\d!#%*])[\w!#$%*+/^~@-]{8,}+"
_LONG_TOKEN = (
    r"(?<![+/-])(?!//)(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{16}))"
    r"[\w+/-]++(?:\.[\w-]{8,}+){0,4}+={0,2}+"
)
# The two leading lookarounds reject nearly every position in prose before any alternative is tried.
CANDIDATE_PATTERN = (
    rf"(?<!\w)(?=\S{{7}})(?:{_PRIVATE_KEY}{_KEY_END}|{_URL_PASSWORD}|{_QUOTED_VALUE}"
    rf"|{_LONG_TOKEN}|{_BARE_VALUE})"
)

# Common words in identifiers, file names and placeholders.
DICTIONARY = """
access account action admin api app application array assets auth backup base bean buffer build
builder button cache change class click client cloud cluster code common component config connection
container content context controller count create custom data database default delete demo dev
docs document download dummy element enter env error event example exception factory fake field file
fixme form format function get handler header here home http image index info input insert instance
internal item java json key lib list listener local log login main manager max message method model
module name new node none null number object option page pass password path placeholder private
prod production project provider public query redacted release replace report request required
resource response result sample secret server service session set settings share source src static
storage stream string system table temp template test text the time todo token type undefined update
url user usr util value var version view web widget your
""".split()

# Context keywords that indicate a credential, a non-secret identifier, or sample data.
CREDENTIAL_WORDS = (
    "auth bearer credential key passphrase passwd password pwd secret token".split()
)
IDENTIFIER_WORDS = """
card checksum commit digest etag fingerprint guid hash id integrity md5 order public revision sha1
sha256 sha512 trace uuid version
""".split()
SAMPLE_WORDS = (
    "dummy example fake fixture mock placeholder readme sample test tutorial".split()
)
# Path keywords that indicate configuration files or generated files.
SETTINGS_WORDS = (
    "cfg conf config credentials env ini properties secrets settings yaml yml".split()
)
GENERATED_WORDS = "checksums lock log manifest map min sum".split()
# Token prefixes used by well-known services.
ISSUER_PREFIXES = """
AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- sk_live_ xoxb-
xoxp- -----BEGIN
""".split()


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return a candidate's numeric features, keyed by name. All arguments must be non-null."""
    length = F.greatest(F.length(value), F.lit(1))
    char_classes = F.translate(
        value,
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    line_before = F.lower(F.substring_index(before, "\n", -1))
    line_after = F.lower(F.substring_index(after, "\n", 1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    unmatched_chars = F.regexp_replace(F.lower(value), dictionary_pattern, "")

    def match_ratio(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def has_keyword(text: Column, keywords: list[str]) -> Column:
        return text.rlike(rf"(?<![a-z])(?:{'|'.join(keywords)})s?(?![a-z])")

    features = {
        "length": length,
        "class_transitions": match_ratio(char_classes, "a+|A+|0+|[^aA0]+"),
        "repeated_characters": match_ratio(value, r"(.)(?=\1)"),
        "digits": match_ratio(char_classes, "0"),
        "capitals": match_ratio(char_classes, "A"),
        "symbols": match_ratio(char_classes, "[^aA0]"),
        "issuer_prefix": value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        "named_as_credential": line_before.rlike(
            rf"(?:{'|'.join(CREDENTIAL_WORDS)})(?: is)?\W*$|://[^\s/]*:$"
        ),
        "credential_before": line_before.rlike("|".join(CREDENTIAL_WORDS)),
        "identifier_before": has_keyword(line_before, IDENTIFIER_WORDS),
        "assigned": line_before.rlike(r"""[=:]\s?["']?$"""),
        "sample_nearby": has_keyword(
            F.concat_ws(" ", line_before, line_after), SAMPLE_WORDS
        ),
        "sample_path": has_keyword(F.lower(path), SAMPLE_WORDS),
        "settings_path": has_keyword(F.lower(path), SETTINGS_WORDS),
        "generated_path": has_keyword(F.lower(path), GENERATED_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
