"""Synthetic training examples for corpora without labeled secrets: random fake credentials and hard negatives."""

import random
import string
import uuid
from functools import partial

Example = tuple[str, list[tuple[int, int]]]

# Names of settings that hold a credential, and of settings that do not.
SECRET_NAMES = (
    "password passwd pwd passphrase secret token key api_key apikey x-api-key access_key secret_key private_key "
    "client_secret auth_token access_token db_password credential auth"
).split()
NON_SECRET_NAMES = "id name host user path version commit checksum hash sha256 etag request_id file class timeout".split()

# Templates for statements that contain a setting or credential.
ASSIGNMENTS = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "'{name}' => '{value}',",
    "{word}({name}='{value}')",
    '{word}.{name}("{value}");',
    "<{name}>{value}</{name}>",
    "{word}{marks}{name}{marks}{value}{marks}",
)
MENTIONS = (
    "the {name} is {value} {word}",
    "--{name} {value}",
    "{name} {value}",
    "export {name}={value}",
)
HEADERS = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "{word}://{word}:{value}@{word}.example.org",
    "{word} -u {word} -p{value} {word}",
)

# Templates and keywords for secret-free lines that resemble common programming languages.
CODE_LINES = (
    "{keyword} {word}({word}, {word}={operand}):",
    "{word} = {operand}",
    "{word}.{word} = {operand} {sign} {operand};",
    "{keyword} {operand} {sign} {operand}:",
    "{keyword} ({operand} {sign} {operand}) {{",
    "{keyword} {word} {keyword} {operand}",
    "# {word} {keyword} {word} {word}.",
    "# {word} #{number}, {plain}! {word} *{word}* {number}{word} \\{word}{number}",
    "{word}: {operand},",
    "{{'{word}': {operand}}}",
    '{word}("{word}: %s" % {operand})',
    "{word} -p {word} --{word} ${word} -p{word}",
    "http://{word}:{number}/{word}?{word}={number}&{word}={word}",
)
OPERANDS = "{word} {word}.{word} {word}[{number}] {word}({word}) {word}['{word}'] {number} {plain} '' None".split()
KEYWORDS = "def if for in not return import from class var const let function while and or is the new int self".split()
OPERATORS = "== != + - * / % < >= && | += =".split()

# PEM block labels, mapped to whether the block holds a secret.
PEM_LABEL_IS_SECRET = {
    "RSA PRIVATE KEY": True,
    "PRIVATE KEY": True,
    "PUBLIC KEY": False,
    "CERTIFICATE": False,
}

# Well-known access token prefixes, which identify a secret regardless of context.
TOKEN_PREFIXES = ("ghp_", "glpat-", "sk_live_", "xoxb-", "AIza", "npm_")

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = string.digits + "abcdef"


def _join_examples(parts: list[Example], separator: str) -> Example:
    offset, spans = 0, []
    for part, part_spans in parts:
        spans += [(offset + start, offset + end) for start, end in part_spans]
        offset += len(part) + len(separator)
    return separator.join(part for part, _ in parts), spans


class ExampleGenerator:
    """Generates synthetic files and injects statements into corpus texts, which provide in-domain negatives."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.draw.choices(alphabet, k=self.draw.randint(min_length, max_length))
        )

    def _marked_secret(self) -> str:
        return self.draw.choice(
            [
                *(
                    prefix + self._drawn(_ALPHANUMERIC, 20, 40)
                    for prefix in TOKEN_PREFIXES
                ),
                "AKIA" + self._drawn(string.ascii_uppercase + string.digits, 16, 16),
                ".".join(
                    prefix + self._drawn(_ALPHANUMERIC + "-_", 17, 60)
                    for prefix in ("eyJh", "eyJz", "")
                ),
            ]
        )

    def _base64(self, min_length: int) -> str:
        return self._drawn(_BASE64, min_length, 60) + self._drawn("=", 0, 2)

    def _digest(self) -> str:
        identifier = str(uuid.UUID(int=self.draw.getrandbits(128)))
        return self.draw.choice(
            [
                self._drawn(_HEX, 7, 64),
                identifier,
                self._base64(11),
                self._chosen_password(),
            ]
        )

    def _chosen_password(self) -> str:
        words = [
            self._drawn(string.ascii_lowercase, 4, 7)
            for _ in range(self.draw.randint(1, 2))
        ]
        joined = self.draw.choice(["", "", "-", "_", "3", "0"]).join(
            map(self.draw.choice([str, str.title]), words)
        )
        return joined + self._drawn(string.digits, 1, 4)

    def _unmarked_secret(self) -> str:
        return self.draw.choice(
            [
                self._drawn(_HEX, 24, 64),
                self._drawn(_ALPHANUMERIC, 10, 48),
                self._base64(20),
                self._chosen_password(),
                self._drawn("!#$%&*", 1, 1).join(
                    self._drawn(_ALPHANUMERIC, 5, 9) + digit for digit in "47"
                ),
            ]
        )

    def _plain_value(self) -> str:
        words = self.draw.sample(NON_SECRET_NAMES, 3)
        return self.draw.choice(
            [
                self._drawn(string.ascii_lowercase, 2, 24),
                self._drawn(string.ascii_uppercase, 2, 24),
                self._drawn(string.digits, 1, 19) + self._drawn("LUfs", 0, 1),
                "0x"
                + self.draw.choice([str.lower, str.upper])(self._drawn(_HEX, 2, 16)),
                ".".join(self._drawn(string.digits, 1, 3) for _ in range(4)),
                "-".join(
                    self._drawn(string.digits, 2, 4)
                    for _ in range(self.draw.randint(2, 3))
                ),
                self._drawn(string.ascii_uppercase, 2, 5)
                + self._drawn(string.digits, 1, 4)
                + self._drawn("ABC", 0, 3),
                "/".join(self._word() for _ in range(3)),
                words[0] + words[1].title() + words[2].title(),
                "${" + "_".join(words).upper() + "}",
                "https://example.org/" + "/".join(words),
                f"{self._drawn(string.ascii_lowercase, 3, 16)}{self._drawn(string.digits, 0, 4)}@example.org",
            ]
        )

    def _word(self) -> str:
        """Generate a random identifier. It may contain a credential name but is not itself a secret."""
        setting_name = self.draw.choice(SECRET_NAMES + NON_SECRET_NAMES)
        stem = self.draw.choice(
            [self._drawn(string.ascii_lowercase, 1, 10), setting_name]
        )
        prefix = self._drawn(string.ascii_lowercase, 2, 8)
        bits = self.draw.choice(["2", "8", "32", "64", "256"])
        variants = [
            f"{prefix}_{stem}",
            prefix + stem.title(),
            f"{prefix}_{stem}".upper(),
            stem.title(),
            prefix + bits + stem,
        ]
        return stem if self.draw.random() < 0.6 else self.draw.choice(variants)

    def _filled(self, template: str, **values: str) -> str:
        factories = {
            "word": self._word,
            "number": lambda: self._drawn(string.digits, 1, 4),
            "keyword": lambda: self.draw.choice(KEYWORDS),
            "marks": lambda: self.draw.choice(["", "'", '"']).join(
                ["", self._drawn("[](),:=>  ", 1, 3), ""]
            ),
            "plain": self._plain_value,
            "sign": lambda: self.draw.choice(OPERATORS),
            "operand": lambda: self._filled(self.draw.choice(OPERANDS)),
        }
        parts = string.Formatter().parse(template)
        return "".join(
            text + (values.get(field) or factories[field]() if field else "")
            for text, field, _, _ in parts
        )

    def _statement(self, templates: tuple[str, ...]) -> Example:
        choices, names, make_value, is_secret = self.draw.choice(
            [
                (templates + HEADERS, SECRET_NAMES, self._unmarked_secret, True),
                (templates + HEADERS, SECRET_NAMES, self._unmarked_secret, True),
                (
                    templates + ("{value}",) * len(templates),
                    SECRET_NAMES + NON_SECRET_NAMES,
                    self._marked_secret,
                    True,
                ),
                (
                    templates + ("{value}",) * 3,
                    SECRET_NAMES + NON_SECRET_NAMES,
                    self._plain_value,
                    False,
                ),
                (templates + ("{value}",) * 3, NON_SECRET_NAMES, self._digest, False),
            ]
        )
        name = self.draw.choice([str.lower, str.upper])(self.draw.choice(names))
        value = make_value()
        prefix, suffix = (
            self._filled(part, name=name)
            for part in self.draw.choice(choices).split("{value}")
        )
        return (
            prefix + value + suffix,
            [(len(prefix), len(prefix) + len(value))] * is_secret,
        )

    def _armoured_block(self) -> Example:
        label = self.draw.choice(list(PEM_LABEL_IS_SECRET))
        width = self.draw.choice([64, 70, 76])
        lines = [
            self._drawn(_BASE64, width, width) for _ in range(self.draw.randint(1, 6))
        ]
        header = f"-----BEGIN {label}-----\n"
        body = "\n".join([*lines, self._base64(4)])
        return (
            f"{header}{body}\n-----END {label}-----",
            [(len(header), len(header + body))] * PEM_LABEL_IS_SECRET[label],
        )

    def _code_line(self) -> Example:
        template = self.draw.choice(CODE_LINES)
        return (
            self._filled(
                template.replace(" {sign} ", self.draw.choice([" {sign} ", "{sign}"]))
            ),
            [],
        )

    def file(self) -> Example:
        """Generate a few lines of source code, configuration or notes, labeled with their secret spans."""
        make_setting, make_note = (
            partial(self._statement, templates) for templates in (ASSIGNMENTS, MENTIONS)
        )
        weights = self.draw.choice([(16, 3, 1, 0.3), (1, 16, 1, 1), (0, 3, 16, 1)])
        factories = self.draw.choices(
            [self._code_line, make_setting, make_note, self._armoured_block],
            weights,
            k=5,
        )
        return _join_examples(
            [make() for make in factories],
            " " if weights[0] == 0 and self.draw.random() < 0.5 else "\n",
        )

    def around(self, text: str) -> Example:
        """Inject about one synthetic statement per 60 words, and return the full text with its secret spans."""
        parts: list[Example] = [(word, []) for word in text.split(" ")]
        for _ in range(len(parts) // 60 + 1):
            parts.insert(
                self.draw.randint(0, len(parts)),
                self._statement(ASSIGNMENTS + MENTIONS),
            )
        return _join_examples(parts, " ")
