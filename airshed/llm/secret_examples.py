"""Synthetic labelled findings for training the secret classifier until reviewed findings are available.

All values are generated, so none is a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Variable names for keys and passwords, and the separators between a name and its value.
_KEY_NAMES = "token api_key apiKey SECRET_KEY secret client_secret access_token auth credentials private_key".split()
_PASSWORD_NAMES = "password Password PASSWORD passwd pwd db_password ADMIN_PASSWORD userPassword".split()
_ASSIGNMENT_SEPARATORS = ("=", " = ", ": ", '="', ' = "', "='", '": "', " => '")
_URL_LOGIN_PREFIXES = (
    "postgres://admin:",
    "mysql://root:",
    "https://deploy:",
    "amqp://svc:",
    "mongodb://app:",
    "ftp://files:",
)

# Token prefixes used by well-known services.
_TOKEN_PREFIXES = ("ghp_", "sk_live_", "xoxb-", "AIza", "glpat-", "npm_", "sk-")

# Common words used to build human-style passwords and identifiers.
_WORDS = """autumn banana castle coffee dolphin dragon falcon forest garden guitar harbour island jungle kitten lemon
    marble monkey night ocean orange pepper pirate purple rabbit river rocket shadow silver soccer spring sunshine
    thunder tiger violet window winter wizard yellow blue cat fox moon red sky""".split()

# Placeholders and variable references used in place of secrets in documentation and source code.
_PLACEHOLDERS = """changeme change_me_please your_password_here YOUR_API_KEY your-token-here <insert-token> <password>
    example-secret REDACTED [redacted] placeholder dummy-value string undefined required optional password secret
    test_token replace-me sample_key TODO_replace default mysecret""".split()
_REFERENCES = """$NAME ${NAME} {{NAME}} %NAME% %(name)s os.environ[ os.getenv( settings.NAME config.get(
    process.env.NAME self.name request.name get_name() args.name System.getenv( <name>""".split()

# Paths where real secrets leak, and test or docs paths where even a well-formed secret is only an example.
_PATHS = (
    "src/app.py",
    "config/production.yml",
    "deploy/run.sh",
    "forum/thread",
    "web",
    "",
)
_EXAMPLE_PATHS = (
    "tests/fixtures/keys.py",
    "docs/examples/setup.md",
    "test/mocks/client.js",
)

_HEX = string.hexdigits[:16]
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings (`value`, `before`, `after`, `path`, `is_secret`), deterministic for a given seed."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        has_secret_value = rng.random() < 0.55
        has_example_path = rng.random() < 0.08
        prefix, value = (
            _generate_secret if has_secret_value else _generate_false_positive
        )(rng)
        before, after = (
            " ".join(
                _random_string(rng, string.ascii_lowercase, 3, 8) for _ in range(3)
            )
            for _ in range(2)
        )
        rows.append(
            {
                "value": value,
                "before": f"{before} {prefix}",
                "after": f" {after}",
                "path": rng.choice(_EXAMPLE_PATHS if has_example_path else _PATHS),
                "is_secret": has_secret_value and not has_example_path,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    """Return the preceding text and the value of a random synthetic secret."""
    access_key = rng.choice(("AKIA", "ASIA")) + _random_string(
        rng, string.ascii_uppercase + string.digits, 16, 16
    )
    return rng.choice(
        [
            (
                _random_assignment_prefix(rng, _KEY_NAMES),
                _random_string(rng, _HEX, 16, 64),
            ),
            (
                _random_assignment_prefix(rng, _KEY_NAMES),
                _random_string(rng, rng.choice((_ALPHANUMERIC, _BASE64)), 12, 64),
            ),
            (
                _random_password_prefix(rng),
                _random_string(
                    rng,
                    rng.choice((_HEX, _ALPHANUMERIC, _ALPHANUMERIC + "!#$%&*")),
                    8,
                    24,
                ),
            ),
            *(
                (_random_password_prefix(rng), _generate_human_password(rng))
                for _ in range(3)
            ),
            (rng.choice(("", "", "aws_access_key_id = ")), access_key),
            (
                rng.choice(("", _random_assignment_prefix(rng, _KEY_NAMES))),
                rng.choice(_TOKEN_PREFIXES)
                + _random_string(rng, _ALPHANUMERIC, 20, 40),
            ),
            ("Authorization: Bearer ", _random_string(rng, _ALPHANUMERIC, 20, 60)),
            (
                "-----BEGIN RSA PRIVATE KEY-----\n",
                _random_string(rng, _BASE64, 60, 600),
            ),
        ]
    )


def _generate_false_positive(rng: random.Random) -> tuple[str, str]:
    words = rng.sample(_WORDS, 4)
    prefix = rng.choice(
        (_random_assignment_prefix(rng, _KEY_NAMES), _random_password_prefix(rng))
    )
    name = rng.choice([*_KEY_NAMES, *_PASSWORD_NAMES, "_".join(words[:2])])
    identifiers = (
        "".join(words).upper(),
        "".join(map(str.title, words)),
        "_".join(words),
        "/".join(words) + "_v2",
    )
    return rng.choice(
        [
            (prefix, rng.choice(_PLACEHOLDERS)),
            (
                prefix,
                rng.choice(_REFERENCES)
                .replace("NAME", name.upper())
                .replace("name", name.lower()),
            ),
            (prefix, rng.choice("x*0X.#") * rng.randint(6, 40)),
            (
                _random_assignment_prefix(rng, _KEY_NAMES),
                rng.choice(("", "_", "-")).join(words[: rng.randint(1, 2)]),
            ),
            (
                rng.choice(("commit ", "sha256: ", "md5 checksum ", "revision ", "")),
                _random_string(rng, _HEX, 32, 64),
            ),
            (
                rng.choice(("request id ", "uuid: ", "")),
                str(uuid.UUID(int=rng.getrandbits(128))),
            ),
            (
                rng.choice(("order ", "tracking number ", "")),
                _random_string(rng, string.digits, 20, 30),
            ),
            (
                rng.choice(("data:image/png;base64,", 'integrity="sha512 ')),
                _random_string(rng, _BASE64, 40, 90),
            ),
            ("", rng.choice(identifiers)),
        ]
    )


def _generate_human_password(rng: random.Random) -> str:
    """Generate a password of one to four words, with optional capitalisation, leetspeak, and trailing number and symbol."""
    words = map(
        rng.choice((str.lower, str.title)),
        rng.sample(_WORDS, rng.choice((1, 1, 2, 3, 4))),
    )
    phrase = rng.choice(("", "", "-", "_")).join(words)
    if rng.random() < 0.25:
        phrase = phrase.translate(str.maketrans("aeios", "43105"))
    number = rng.choice(
        ("", rng.randrange(10), rng.randrange(1_000), rng.randrange(1_960, 2_040))
    )
    return f"{phrase}{number}{rng.choice(('', '', '', '!', '#', '&', '?'))}"


def _random_password_prefix(rng: random.Random) -> str:
    return (
        rng.choice(_URL_LOGIN_PREFIXES)
        if rng.random() < 0.3
        else _random_assignment_prefix(rng, _PASSWORD_NAMES)
    )


def _random_assignment_prefix(rng: random.Random, names: list[str]) -> str:
    return rng.choice(names) + rng.choice(_ASSIGNMENT_SEPARATORS)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
