"""Synthetic labelled training data for the secret tagger.

A training set of real credentials would itself be a leak, so random values in common credential
formats are inserted into ordinary text, along with similar non-secret values as hard negatives.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# A text and the (start, end) span of each secret in it.
Example = tuple[str, list[tuple[int, int]]]

# Format wildcards: each is replaced by one random character from its alphabet.
_ALPHABETS = {
    "*": ascii_letters + digits,
    "^": ascii_uppercase + digits,
    "~": ascii_letters + digits + "+/",
    "%": digits + "abcdef",
    "#": digits,
    "?": ascii_lowercase,
    "!": "!#$%&*@_",
}

# Credentials identifiable by their provider prefix, regardless of context.
_PROVIDER_TOKEN_FORMATS = (
    "AKIA" + "^" * 16,
    "ASIA" + "^" * 16,
    "AIza" + "*" * 35,
    "ghp_" + "*" * 36,
    "gho_" + "*" * 36,
    "glpat-" + "*" * 20,
    "hf_" + "*" * 34,
    "npm_" + "*" * 36,
    "sk-" + "*" * 48,
    "sk_live_" + "*" * 24,
    f"xoxb-{'#' * 12}-{'#' * 12}-{'*' * 24}",
    f"eyJ{'*' * 33}.eyJ{'*' * 60}.{'*' * 43}",
)

# Values identifiable as secrets only from the preceding context.
_GENERIC_SECRET_FORMATS = (
    *("*" * length for length in (10, 12, 16, 20, 24, 32, 40)),
    *("%" * length for length in (16, 24, 32, 40, 64)),
    "^" * 24,
    "~" * 40,
    "~" * 22 + "==",
    "*****!****#",
    "^?????##!",
    "??????####",
)
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key auth"
    " credential client_secret db_password access_token"
).split()
_SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "my token is {}",
    "--password {}",
    "postgres://admin:{}@db.example.com/app",
)

# Negative examples: identifiers, addresses, numbers and placeholders.
_NON_SECRET_FORMATS = (
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "%" * 7,
    "?????.##@????#.example.com",
    "???.#@????#.example.com",
    "###.##.###.##",
    "+1 (###) 555-####",
    "#" * 16,
    "####",
    "####-##-##T##:##:##Z",
    "v#.##.#",
    "https://example.com/?????/####",
    "????_??????_##.txt",
    "getUserAccountById",
    "Base64Encoder",
    "???????",
    "true",
)
_PLACEHOLDERS = (
    "null",
    "None",
    "<your key>",
    "${SECRET}",
    "os.environ",
    "********",
    "required",
)
_NON_SECRET_NAMES = (
    "id name host port user version url email date path request_id timeout".split()
)
_DIGEST_NAMES = "commit sha256 md5 checksum etag revision".split()
_ASSIGNMENT_TEMPLATES = (
    "{}={{}}",
    "{} = {{}}",
    '{} = "{{}}"',
    "{}='{{}}'",
    "{}: {{}}",
    '"{}": "{{}}",',
)
_PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN {0}PRIVATE KEY-----\n{{}}\n-----END {0}PRIVATE KEY-----"
)
_PROSE = (
    "Choose a password that is long, and keep it secret from everyone.",
    "The token is valid for one hour. After that, the key must be renewed.",
    "Basic authorization sends a credential with each request: the bearer is trusted.",
)


def _random_value(rng: Random, formats: Sequence[str]) -> str:
    return "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
    )


def _random_assignment(rng: Random, names: Sequence[str]) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()])
    )


def _random_snippet(rng: Random) -> tuple[str, str, bool]:
    """Return a random ``(template, value, is_secret)``; the value fills the template's ``{}``."""
    match rng.choices(range(9), weights=(3, 1, 5, 2, 0.5, 5, 4, 1, 1))[0]:
        case 0:
            return "{}", _random_value(rng, _PROVIDER_TOKEN_FORMATS), True
        case 1:
            return (
                _random_assignment(rng, _SECRET_NAMES),
                _random_value(rng, _PROVIDER_TOKEN_FORMATS),
                True,
            )
        case 2:
            return (
                _random_assignment(rng, _SECRET_NAMES),
                _random_value(rng, _GENERIC_SECRET_FORMATS),
                True,
            )
        case 3:
            return (
                rng.choice(_SECRET_TEMPLATES),
                _random_value(
                    rng, _GENERIC_SECRET_FORMATS + _PROVIDER_TOKEN_FORMATS[-1:]
                ),
                True,
            )
        case 4:
            body_format = (
                ("~" * 64 + "\n") * rng.randint(1, 4) + "~" * rng.randint(20, 60) + "="
            )
            key_type = rng.choice(["", "RSA ", "EC ", "OPENSSH "])
            return (
                _PRIVATE_KEY_TEMPLATE.format(key_type),
                _random_value(rng, [body_format]),
                True,
            )
        case 5:
            return "{}", _random_value(rng, _NON_SECRET_FORMATS), False
        case 6:
            return (
                _random_assignment(rng, _NON_SECRET_NAMES),
                _random_value(rng, _NON_SECRET_FORMATS),
                False,
            )
        case 7:
            return (
                _random_assignment(rng, _DIGEST_NAMES),
                _random_value(rng, ["%" * 12, "%" * 40]),
                False,
            )
        case _:
            return (
                _random_assignment(rng, _SECRET_NAMES),
                rng.choice(_PLACEHOLDERS),
                False,
            )


def generate_labelled_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples: config files, or secret-free ``passages`` plus snippets."""
    rng, examples = Random(seed), []
    for _ in range(count):
        segments = [_random_snippet(rng) for _ in range(rng.randint(1, 3))]
        separator = rng.choice("\n   ")
        if separator == " ":
            passage = rng.choice(
                passages if passages and rng.random() < 0.9 else _PROSE
            )
            snippets = segments
            segments = [("{}", word, False) for word in passage.split(" ")]
            for snippet in snippets:
                segments.insert(rng.randint(0, len(segments)), snippet)
        text, spans = "", []
        for template, value, is_secret in segments:
            prefix, suffix = template.split("{}")
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + separator
        examples.append((text[:-1], spans))
    return examples
