"""Generate the small labelled dataset used as the PII classifier's default training data.

All texts, names and numbers are synthetic. PII values and hard negatives are embedded in filler text, with and
without a preceding context keyword. This defines the labelling policy for numbers with no keyword: those formatted as
a card or phone number are PII, even with an invalid check digit, and all others are not.
"""

import random
import re
from ipaddress import IPv6Address

from panelcast.llm.pii_candidates import (
    CARD,
    COMMON_DOMAINS,
    PII_KEYWORDS,
    EMAIL,
    NON_PII_KEYWORDS,
    IP,
    PHONE,
    passes_luhn,
)

# Format templates: "#" is any digit and "N" is a non-zero digit. Plain formats are PII only after a context keyword.
_CARD_FORMATS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_PLAIN_CARD_FORMATS = ("#" * 13, "#" * 15, "#" * 19)
_PHONE_FORMATS = (
    *(
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "+N (###) ###-####",
        "+N ###-###-####",
    ),
    *(
        "0## #### ####",
        "0#### ######",
        "0# ## ## ## ##",
        "0##/#######",
        "(0##) #######",
    ),
    *(
        "+N# ## #### ####",
        "+N# ### ### ###",
        "+N# ###/######",
        "+N##########",
        "00N# ### #######",
    ),
)
_PLAIN_PHONE_FORMATS = ("#" * 10, "#" * 11, "###-####", "N## ### ###", "N## ## ## ##")
_NON_PII_FORMATS = (
    *(
        "20##-0N-1#",
        "1#.0N.20##",
        "0N/2#/19##",
        "20##-0N-2# 1#:3#:0#",
        "19##-20##",
        "(18##-19##)",
        "1#:2#:4#",
    ),
    *(
        "N ### ###",
        "N# ### ### ###",
        "N##.###.###",
        "N,###,###.##",
        "N####.####",
        "#.################",
        "-N#.######",
    ),
    *(
        "978-#-##-######-#",
        "978##########",
        "17########",
        "17###########",
        "N#######",
        "N####-####",
        "N##-N###",
    ),
    *(
        "N.#.####.###",
        "N#.##.#####",
        "10.N###/######",
        "N#(#) ###-###",
        "N# (20##) ###-###",
    ),
    *(
        "/item/################",
        "img_################",
        "?v=################",
        "##:##:##:##:##:##",
        "1::N",
    ),
)
_COMMON_WORDS = "the of and to in is for on with at by from it we you our your me us please see now here".split()
_SYLLABLES = "an en er in on re ti ou la de be ung que tion ment é ü ñ".split()
_PUNCTUATION = ("",) * 12 + (
    ".",
    ",",
    ";",
    ":",
    "!!",
    "?",
    " |",
    " -",
    "...",
    "*",
    "#",
    "%",
    "$",
    ".\n",
)

Span = tuple[str, int, int]


def generate_example_texts(
    count: int = 2000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return ``(text, spans)`` pairs, where each span is the kind, start and end of a PII value in the text."""
    rng = random.Random(seed)
    return [_TextGenerator(rng).write() for _ in range(count)]


class _TextGenerator:
    def __init__(self, rng: random.Random):
        self._dice, self._text, self._spans = rng, "", []

    def write(self) -> tuple[str, list[Span]]:
        for _ in range(3):
            self._filler(0 if not self._text else 3)
            self._dice.choices(
                [self._personal, self._side_by_side, self._harmless, self._announced],
                [5, 2, 6, 2],
            )[0]()
            self._text += self._dice.choice(_PUNCTUATION) + " "
        return self._text.rstrip(), self._spans

    def _personal(self) -> None:
        kind = self._dice.choice([EMAIL, IP, CARD, PHONE, PHONE])
        has_keyword = self._dice.random() < 0.5
        if has_keyword:
            self._announce(PII_KEYWORDS[kind])
        self._add(kind, has_keyword)

    def _side_by_side(self) -> None:
        first_kind, second_kind = self._dice.choices(
            [EMAIL, IP, IP, CARD, CARD, PHONE, PHONE], k=2
        )
        self._add(first_kind, False)
        self._text += self._dice.choice([" ", " ", " ", ", ", " / "])
        self._add(second_kind, False)

    def _add(self, kind: str, has_keyword: bool) -> None:
        value = {
            EMAIL: self._email,
            IP: self._address,
            CARD: self._card,
            PHONE: self._phone,
        }[kind](has_keyword)
        self._spans.append((kind, len(self._text), len(self._text) + len(value)))
        self._text += value

    def _email(self, has_keyword: bool) -> str:
        obfuscations = [
            ("@", "."),
            (" @ ", "."),
            ("[at]", "."),
            (" (at) ", "."),
            ("(@)", "."),
            ("@", " dot "),
        ]
        obfuscations += [
            (" [at] ", " [dot] "),
            ("(at)", "(dot)"),
            (" at ", " dot "),
            (" AT ", " DOT "),
        ]
        at, dot = self._dice.choice(obfuscations + [("@", ".")] * 3)
        local_part = dot.join(
            self._word() for _ in range(self._dice.randint(1, 2))
        ) + self._dice.choice(["", "", "84"])
        tld = self._dice.choice(COMMON_DOMAINS + ["example", "nl"])
        return (
            local_part
            + at
            + dot.join([*(self._word() for _ in range(self._dice.randint(1, 2))), tld])
        )

    def _address(self, has_keyword: bool) -> str:
        if self._dice.random() < 0.7:
            return self._dice.choice([".", ".", ".", "[.]", "(.)"]).join(
                map(str, self._dice.randbytes(4))
            )
        prefix = (0x2001 << 32 | self._dice.getrandbits(32)) << 80
        return str(
            IPv6Address(prefix | self._dice.getrandbits(self._dice.choice([8, 32, 80])))
        )

    def _card(self, has_keyword: bool) -> str:
        number = self._filled(_CARD_FORMATS + _PLAIN_CARD_FORMATS * has_keyword)
        if self._dice.random() < 0.5:
            return number
        candidates = (number[:-1] + digit for digit in "0123456789")
        return next(card for card in candidates if passes_luhn(re.sub(r"\D", "", card)))

    def _phone(self, has_keyword: bool) -> str:
        return self._filled(_PHONE_FORMATS + _PLAIN_PHONE_FORMATS * 2 * has_keyword)

    def _harmless(self) -> None:
        rng = self._dice
        year = self._dice.randint(1950, 2020)
        table_cells = (
            str(rng.randrange(10 ** rng.randint(1, 5)))
            for _ in range(rng.randint(2, 8))
        )
        weighted_options = {
            self._filled(_NON_PII_FORMATS): 20,
            " ".join(table_cells): 2,
            " ".join(map(str, range(year, year + rng.randint(2, 5)))): 1,
            rng.randbytes(rng.choice([16, 20, 32])).hex(): 3,
            f"{self._word()} at {rng.choice(['www.', ''])}{self._word()}.{rng.choice(COMMON_DOMAINS)}": 2,
            f"{self._word()} {rng.choice(['at', 'AT'])} {self._word()}.{self._word()}": 2,
            f"{self._word()} {rng.choice(['at', '@'])} {self._filled(('N.##', 'N#.#'))}": 1,
            f"{self._word()} @{self._word()}.{self._word()}": 1,
            f"{self._word()}::{self._word()}": 1,
        }
        self._text += rng.choices(
            list(weighted_options), list(weighted_options.values())
        )[0]

    def _announced(self) -> None:
        self._announce(NON_PII_KEYWORDS)
        self._text += self._filled(
            _CARD_FORMATS
            + _PLAIN_CARD_FORMATS
            + _PLAIN_PHONE_FORMATS
            + ("###-###-####", "###-#######-#######")
        )

    def _announce(self, keywords: list[str]) -> None:
        keyword = self._dice.choice([str.lower, str.title, str.upper])(
            self._dice.choice(keywords)
        )
        self._text += keyword + self._dice.choice(
            [" ", ": ", " no. ", " number ", " is ", " number is ", " me on ", " #"]
        )

    def _filler(self, min_words: int) -> None:
        for _ in range(self._dice.randint(min_words, 12)):
            word = (
                self._dice.choice(_COMMON_WORDS)
                if self._dice.random() < 0.4
                else self._word()
            )
            self._text += word + self._dice.choice(_PUNCTUATION) + " "

    def _word(self) -> str:
        return "".join(self._dice.choices(_SYLLABLES, k=self._dice.randint(2, 4)))

    def _filled(self, formats: tuple[str, ...]) -> str:
        return re.sub(
            "[#N]",
            lambda match: str(self._dice.randint(match[0] == "N", 9)),
            self._dice.choice(formats),
        )
