"""Training examples for the secret tagger. Corpora have no secret labels, so synthetic secrets are injected."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

_ALNUM = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"
_URL_SAFE = _ALNUM + "-_"

# Config key names and common assignment formats.
_SECRET_NAMES = "password passwd pwd passphrase secret token apikey api_key client_secret access_key auth credentials"
_PUBLIC_NAMES = "id user_id uuid name user host port version commit sha checksum path file date size count colour"
_ASSIGNMENTS = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}: {value}",
    '"{name}": "{value}",',
)
_OTHER_ASSIGNMENTS = ("{name}='{value}'", "--{name} {value}", "the {name} is {value}")
_KEY_TEMPLATES = (
    "{value}",
    "{value}",
    "{value}.",
    "{value},",
    '"{value}"',
    "({value})",
    "Authorization: Bearer {value}",
    "https://example.com/v1?{name}={value}",
)
_KEY_PREFIXES = (
    "sk-",
    "sk_live_",
    "rk_test_",
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "npm_",
    "hf_",
    "AIza",
)
_FILLER = "the quick report of last week shows that most orders arrive on time and few are sent back"


class SecretInjector:
    """Injects synthetic secrets and hard negatives (harmless look-alikes) between the words of real lines."""

    def __init__(self, lines: Sequence[str], seed: int = 0):
        self._draw = random.Random(seed)
        self._lines = [words for line in lines if (words := line.split())] or [
            _FILLER.split()
        ]
        self._words = [
            word.lower()
            for line in self._lines
            for word in line
            if word.isascii() and word.isalpha()
        ]
        self._words += _FILLER.split()

    def example(self) -> tuple[str, list[tuple[int, int]]]:
        """Generate a short prose or config snippet and the code point spans of its secrets."""
        rng, text, spans = self._draw, "", []
        is_config = rng.random() < 0.15
        for _ in range(rng.randint(2, 4) if is_config else 1):
            words = [] if is_config else rng.choice(self._lines)
            insert_index = rng.randint(0, len(words))
            is_secret = rng.random() < 0.45
            template, name, value = self._secret() if is_secret else self._look_alike()
            name = rng.choice([name, name, name.upper(), name.capitalize()])
            prefix, suffix = (
                part.format(name=name) for part in template.split("{value}")
            )
            text += " ".join([*words[:insert_index], prefix])
            if is_secret:
                spans.append((len(text), len(text) + len(value)))
            text += " ".join([value + suffix, *words[insert_index:]]) + "\n"
        return text, spans

    def _secret(self) -> tuple[str, str, str]:
        rng, random_text = self._draw, self._random_text
        name = rng.choice(_SECRET_NAMES.split())
        assignment_template = rng.choice(_ASSIGNMENTS + _OTHER_ASSIGNMENTS)
        if rng.random() < 0.45:
            # These values are identifiable as secrets only by the key they are assigned to.
            passwords = [
                self._word().capitalize()
                + str(rng.randint(1, 9999))
                + rng.choice(["", "", "!", "#"]),
                self._word() + str(rng.randint(1, 999)),
                random_text(_ALNUM, 8, 18),
                random_text(_ALNUM, 3, 8)
                + rng.choice("!@#$%*_-")
                + random_text(_ALNUM, 4, 8),
                random_text(_HEX, 16, 64),
                random_text(_HEX, 16, 64).upper(),
            ]
            return assignment_template, name, rng.choice(passwords)
        keys = [
            random_text(_ALNUM, 20, 64),
            random_text(_ALNUM + "+/", 32, 64) + rng.choice(["", "", "=", "=="]),
            rng.choice(_KEY_PREFIXES) + random_text(_ALNUM, 20, 48),
            rng.choice(_KEY_PREFIXES) + random_text(_URL_SAFE, 24, 48),
            rng.choice(["AKIA", "ASIA"])
            + random_text(string.ascii_uppercase + string.digits, 16, 16),
            "eyJ{}.eyJ{}.{}".format(
                *(
                    random_text(_URL_SAFE, *length_range)
                    for length_range in ((17, 40), (30, 90), (43, 43))
                )
            ),
        ]
        return (
            rng.choice([assignment_template, rng.choice(_KEY_TEMPLATES)]),
            name,
            rng.choice(keys),
        )

    def _look_alike(self) -> tuple[str, str, str]:
        rng = self._draw
        word = self._word
        random_text = self._random_text
        if rng.random() < 0.2:
            template = rng.choice(
                [
                    "{name} {value}",
                    "the {name} is {value}",
                    "{name}, {value}",
                    "{name}. {value}",
                ]
            )
            placeholder = rng.choice(
                [
                    '""',
                    "None",
                    "null",
                    "true",
                    "****",
                    f"${{{word().upper()}}}",
                    f"<{word()}>",
                ]
            )
            template, value = rng.choice(
                [(template, word()), (rng.choice(_ASSIGNMENTS), placeholder)]
            )
            return template, rng.choice(_SECRET_NAMES.split()), value
        domain = f"{word()}{rng.choice(['', rng.randint(0, 99)])}.{rng.choice(['com', 'org', word()])}"
        values = [
            word(),
            random_text(string.digits, 1, 19),
            ".".join(str(rng.randint(0, 255)) for _ in range(rng.randint(2, 4))),
            rng.choice("- /").join(
                random_text(string.digits, 2, 4) for _ in range(rng.randint(3, 4))
            ),
            "-".join(random_text(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
            random_text(_HEX, 6, 12),
            f"{word()}{rng.choice(['', '.', '_'])}{word()}{rng.randint(1, 999)}@{domain}",
            f"https://www.{domain}/{word()}/{rng.randint(1, 99999)}",
            word()
            + "".join(word().capitalize() + word() for _ in range(rng.randint(1, 4))),
            rng.choice("_-/").join(word() for _ in range(rng.randint(2, 4)))
            + rng.choice(["", "2", "64"]),
            rng.choice([word(), word().capitalize(), word().upper()])
            + str(rng.randint(1, 2048)),
            "20{:02}-{:02}-{:02}T{:02}:{:02}:00Z".format(
                *(rng.randint(1, limit) for limit in (30, 12, 28, 23, 59))
            ),
        ]
        template = rng.choice(
            rng.choice([_ASSIGNMENTS + _OTHER_ASSIGNMENTS, _KEY_TEMPLATES[:6]])
        )
        return template, rng.choice(_PUBLIC_NAMES.split()), rng.choice(values)

    def _word(self) -> str:
        return self._draw.choice(self._words)

    def _random_text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._draw.choices(alphabet, k=self._draw.randint(min_length, max_length))
        )
