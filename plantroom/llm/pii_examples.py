"""Training sentences for the PII model: synthetic entities and hard negatives inserted into corpus text."""

import string
from collections.abc import Iterator, Sequence
from random import Random

from plantroom.llm.pii_patterns import Span, passes_luhn
from plantroom.llm.pii_segments import INTRODUCTIONS, TITLES

# In templates, # is a digit, ~ a hex digit, ^ a letter or digit, and {fields} are filled by ``_TemplateFormatter``.
# Maps each entity kind to its templates and the prefixes that may precede it.
_ENTITY_TEMPLATES = {
    "email": (
        [
            "{word}@{word}.com",
            "{word}.{word}@{word}.org",
            "{word}.##@{word}#.{word}.net",
            "{Word}_{word}#@{word}.co.uk",
        ],
        ["", "", "mail ", "contact: ", "<"],
    ),
    "ip": (
        ["{byte}.{byte}.{byte}.{byte}"] * 2
        + ["2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~", "fe80::~~~~:~~~:~~~~:~~~~"],
        ["", "", "host ", "from "],
    ),
    "card": (["{card}", "{card}", "{card: }", "{card:-}"], ["", "", "card "]),
    "phone": (
        [
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "(###) ###-####",
            "###-###-####",
            "0# ## ## ## ##",
        ],
        ["", "", "call ", "tel. ", "phone: "],
    ),
    "national_id": (["###-##-####"], ["", "SSN ", "id: "]),
    "secret": (
        ["~" * 32, "~" * 40, "^" * 20 + "#^#^#", "{word}_" + "^" * 28 + "#^#^#"],
        [
            'token = "',
            'token = "',
            'api_key="',
            "secret: ",
            "password=",
            "Bearer ",
            "key = '",
        ],
    ),
    "person": (
        ["{Word} {Word}", "{Word} {Word}", "{Word}", "{Word} {Word}-{Word}"],
        [f"{title}{period} " for title in TITLES for period in ("", ".")]
        + [f"{phrase} " for phrase in INTRODUCTIONS] * 2,
    ),
    "address": (
        [
            f"{number} {{Word}} {suffix}"
            for number in ("#", "##", "####")
            for suffix in ("Street", "Road", "Avenue", "Lane")
        ],
        ["", "at ", "address: "],
    ),
}
# Text that resembles an entity but is not PII.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "#.#",
        "#.#.#",
        "#,###.##",
        "$##.##",
        "##%",
        "+##",
        "###-###",
        "{word}#",
    ),
    *(
        "##:##",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "19##-20##",
        "{Word} ##, ####",
        "## {Word} ####",
    ),
    *(
        "version #.",
        "Version #.#",
        "v#.##.#",
        "{Word} {Word}, Version #.#.",
        "{WORD} {WORD}-{WORD} #.#.",
        "{WORD}-#.#",
    ),
    *(
        "(c) 20## {Word} {Word}.",
        "Copyright 20## {Word}",
        "page ###",
        "ISBN 978-#-###-#####-#",
        "order ##########",
    ),
    *(
        "# {Word} {Word}",
        "{Word} {Word} ##",
        "is {Word} {Word} #",
        "is {Word} #",
        "{Word}: {Word} #",
        "@{word}",
    ),
    *("{not_card}", "{not_card}", "3##.{byte}.4##.{byte}", "{byte}.{byte}.9##.{byte}"),
    *("commit " + "~" * 40, "checksum " + "~" * 32),
)
_FILLER_WORDS = "the of and to in that was for with on by from this have not are but they which one".split()
_CLOSING_DELIMITERS = {'"': '"', "'": "'", "<": ">"}

ENTITY_KINDS = tuple(_ENTITY_TEMPLATES)


def generate_synthetic_examples(
    corpus_words: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts with labelled spans, using consecutive words from a PII-free corpus as context."""
    rng = Random(seed)
    corpus_words = (
        list(corpus_words) if len(corpus_words) >= len(_FILLER_WORDS) else _FILLER_WORDS
    )
    formatter = _TemplateFormatter(
        rng,
        [word.lower() for word in corpus_words if word.isalpha() and word.isascii()]
        or _FILLER_WORDS,
    )

    def sample_words(max_words: int) -> list[str]:
        start = rng.randrange(len(corpus_words))
        return corpus_words[start : start + rng.randint(0, max_words)]

    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.choice([1, 1, 2])):
            text += "".join(f"{word} " for word in sample_words(4))
            if rng.random() < 0.35:
                text += formatter.fill(rng.choice(_HARD_NEGATIVE_TEMPLATES))
            else:
                kind = rng.choice(ENTITY_KINDS)
                template, prefix = map(rng.choice, _ENTITY_TEMPLATES[kind])
                entity = formatter.fill(template)
                spans.append((kind, len(text + prefix), len(text + prefix + entity)))
                text += prefix + entity + _CLOSING_DELIMITERS.get(prefix[-1:], "")
            text += rng.choice(["", "", "", ".", ",", "!!", ")", "***"]) + " "
        text = (text + " ".join(sample_words(4))).rstrip()
        use_uppercase = (
            rng.random() < 0.08
            and text.isascii()
            and all(kind != "person" for kind, _, _ in spans)
        )
        yield text.upper() if use_uppercase else text, spans


class _TemplateFormatter(string.Formatter):
    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words

    def fill(self, template: str) -> str:
        alphabets = {
            "#": string.digits,
            "~": string.hexdigits[:16],
            "^": string.ascii_letters + string.digits,
        }
        return self.format(
            "".join(self._random.choice(alphabets.get(char, char)) for char in template)
        )

    def get_value(self, key: str, *_) -> str:
        if key == "byte":
            return str(self._random.randrange(256))
        if key in ("card", "not_card"):
            payload = self.fill("#" * 15)
            return next(
                payload + digit
                for digit in string.digits
                if passes_luhn(payload + digit) == (key == "card")
            )
        word = self._random.choice(self._words)
        return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[key]

    def format_field(self, value: str, separator: str) -> str:
        return separator.join(
            value[start : start + 4] for start in range(0, len(value), 4)
        )
