"""Synthetic training examples for the PII model. All values are randomly generated."""

import random
import re
import string
from collections.abc import Sequence

from linkstrata.llm.pii_rules import Span, luhn_sum
from linkstrata.llm.semi_crf import Example

# Formats per entity type. # is a digit, w a word, W a capitalised word, o an octet (0-255),
# h a group of hex digits, k a long key, L the Luhn check digit and X an invalid one. Text in braces
# is literal.
ENTITY_FORMATS = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "W.W@w.w.w",
        "w_w##@w-w.w",
        "w.##@w#.w.w",
        "w [{at}] w [{dot}] w",
        "w.w [{at}] w [{dot}] w",
        "w ({at}) w ({dot}) w",
        "w[{at}]w.w",
        "w.w({at})w.w",
    ),
    "ip": ("o.o.o.o", "o.o.o.o", "h:h:h:h:h:h:h:h", "h:h::h:h"),
    "card": (
        "###############L",
        "#### #### #### ###L",
        "####-####-####-###L",
        "#### ###### ####L",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
    ),
    "national_id": ("###-##-####",),
    "secret": ("k",),
    "name": tuple(
        f"{{{title}}} {name_format}"
        for title in (
            "Mr",
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr",
            "Dr.",
            "Prof.",
            "Herr",
            "Frau",
            "Mme",
            "Sra.",
        )
        for name_format in ("W", "W W")
    ),
}
KINDS = tuple(ENTITY_FORMATS)

# Typical contexts, with * as the entity placeholder. A secret is identifiable only by its prefix.
CONTEXT_TEMPLATES = {
    "email": ("*", "*", "Email: *", "<*>", "contact *"),
    "ip": ("*", "*", "host *", "IP: *", "(*)"),
    "card": ("*", "*", "card *", "Card number: *"),
    "phone": ("*", "*", "call *", "Tel: *", "Phone: *"),
    "national_id": ("*", "SSN *", "SSN: *"),
    "secret": tuple(
        convert_case(name) + assignment
        for name in ("token", "api_key", "secret", "password")
        for assignment in (' = "*"', "=*", ": *", " = '*'")
        for convert_case in (str.lower, str.upper)
    ),
    "name": ("*", "*", "Dear *,"),
}

# Non-PII numbers and codes: dates, times, versions, prices, ranges and references.
HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "######",
    "#.#",
    "{version} #.#",
    "{Version} #.##.#",
    "#.#.####.###",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-##-## ##:##:##",
    "####-####",
    "###-###",
    "(####)",
    "$#,###.##",
    "#,###,###",
    "##%",
    "### ### ###",
    "## ## ## ## ## ##",
    "{ISBN} ###-#-##-######-#",
    "{order} ##########",
    "{order} ###############X",
    "#### #### #### ###X",
    "{commit} k",
    "k",
    '{id} = "k"',
    "{sha256:} k",
    "w#",
    "@w",
    "w @ $#.##",
    "w = ##",
)

# Base vocabulary, so that examples can be generated without any corpus words.
FILLER_WORDS = (
    "the",
    "of",
    "and",
    "for",
    "please",
    "see",
    "river",
    "stone",
    "mail",
    "example",
    "org",
)


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._chance = random.Random(seed)

    def _characters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._chance.choices(alphabet, k=self._chance.choice(lengths)))

    def _key(self) -> str:
        alphabets = (
            "0123456789abcdef",
            "0123456789ABCDEF",
            string.ascii_letters + string.digits,
        )
        return self._characters(
            self._chance.choice(alphabets), 19, 31, 39, 63
        ) + self._value("#")

    def _value(self, fmt: str) -> str:
        rng, text = self._chance, ""

        def compute_check_digit(offset: int = 0) -> str:
            return str((offset - luhn_sum(re.sub("[^0-9]", "", text) + "0")) % 10)

        generators = {
            "#": lambda: rng.choice(string.digits),
            "w": lambda: rng.choice(self._words),
            "W": lambda: rng.choice(self._words).title(),
            "o": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
            "h": lambda: self._characters("0123456789abcdef", 2, 3)
            + rng.choice(string.digits),
            "k": self._key,
            "L": compute_check_digit,
            "X": lambda: compute_check_digit(rng.randrange(1, 10)),
        }
        for literal, symbol in re.findall(r"\{([^}]*)\}|(.)", fmt):
            text += generators[symbol]() if symbol in generators else literal or symbol
        return text

    def _filler(self, min_words: int) -> str:
        formats = self._chance.choices(
            ("w ", "W ", "w, ", "w. ", "w.\n"), (8, 1, 1, 1, 1), k=3
        )
        return self._value("".join(formats[: self._chance.randint(min_words, 3)]))

    def example(self) -> Example:
        rng = self._chance
        text = self._filler(0)
        spans = []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.35:
                text += self._value(rng.choice(HARD_NEGATIVE_FORMATS))
            else:
                kind = rng.choice(KINDS)
                prefix, suffix = rng.choice(CONTEXT_TEMPLATES[kind]).split("*")
                value = self._value(rng.choice(ENTITY_FORMATS[kind]))
                spans.append(Span(len(text + prefix), len(text + prefix + value), kind))
                text += prefix + value + suffix
            text += rng.choice((" ", " ", " ", ", ", ". ", "! ", "\n")) + self._filler(
                0
            )
        return text.rstrip(), spans


def generate_synthetic_examples(
    count: int, words: Sequence[str] = (), seed: int = 0
) -> list[Example]:
    """Generate short texts of synthetic PII and hard negatives, with lower-case filler ``words``."""
    generator = _ExampleGenerator([*FILLER_WORDS, *words], seed)
    return [generator.example() for _ in range(count)]
