"""Synthetic training examples for the PII model, for use with an unlabeled corpus.

Synthetic PII values and similar-looking negatives are inserted between words sampled from the
corpus. None of the values belongs to a real person.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random

from jazida.llm.pii_patterns import (
    is_card_number,
    is_valid_cpf,
    append_cpf_check_digits,
)
from jazida.llm.spans import Span

Example = tuple[str, list[Span]]

# Templates for each PII kind. Square brackets mark the PII span, # is a random digit, and
# placeholders in braces are expanded by ``_fill_template``.
_PII_TEMPLATES = {
    "email": (
        "[{user}@{word}.{zone}]",
        "[{user}@{word}#.{word}.{zone}]",
        "<[{user}@{word}.{zone}]>",
        "mailto:[{user}@{word}-{word}.{zone}]",
    ),
    "ip": ("[{byte}.{byte}.{byte}.{byte}]", "[{byte}.{byte}.{byte}.{byte}]:####"),
    "card": ("[{card}]", "[{grouped_card}]", "card [#### #### #### ####]"),
    "phone": (
        "[+# (###) ###-####]",
        "[+## ## #####-####]",
        "[+## ### #######]",
        "[+###########]",
        "[(###) ###-####]",
        "[(##) #####-####]",
        "[###-###-####]",
        "[###.###.####]",
        "{call} [###-####]",
        "{call} [##########]",
        "{call} [## ## ## ## ##]",
        "{call} [#### ######]",
    ),
    "national_id": ("[{cpf}]", "CPF [###########]", "[###-##-####]", "SSN [#########]"),
    "birth_date": ("{born} [{date}]",),
    "name": (
        "{title} [{Word}]",
        "{title} [{Word} {Word}]",
        "{greeting} [{Word} {Word}]",
        "{greeting} [{Word} {Word} {Word}]",
        "{title} [{Word} {Word}-{Word}]",
        "{title} [{full_name}]",
        "{greeting} [{full_name}]",
        "{title} [{Word} {particle} {Word}]",
        "{greeting} [{Word} {particle} {Word}]",
        "{title} [{initialled}]",
        "{greeting} [{initialled}]",
    ),
    "address": (
        "[{house} {Word} {street}]",
        "[{house} {Word} {Word} {street}]",
        "[{rua} {Word}, {house}]",
        "[{rua} {Word} {Word}, {house}]",
        "[{rua} {particle} {Word}, {house}]",
        "[{rua} {full_name}, {house}]",
        "[{house} {I}. {Word} {street}]",
    ),
}

PII_KINDS = tuple(_PII_TEMPLATES)

# Hard negatives: non-PII values that also contain digits or capital letters.
_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "##########",
    "#############",
    "################",
    "#.#",
    "#.#.#",
    "##.##",
    "#,###.##",
    "$###",
    "##%",
    "##:##",
    "##:##:##",
    "####-####",
    "(####)",
    "###-####",
    "### ### ###",
    "## ## ## ## ##",
    "#### #### #### ####",
    "9##.###.###.###",
    "###.###.###-##",
    "{date}",
    "on {date}",
    "{hex}",
    '= "{hex}"',
    "@{word}",
    "{word}##",
    "order #########",
    "version #.#.#.#",
    "ISBN ###-#-##-######-#",
    "{Word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "is {Word} {Word}",
    "{Word} #",
    "{house} {Word} {Word}",
    "{Word} {Word}, {Word} #.#",
    "{Word} {Word}, {house}",
    "{Word} {Word} {Word} {Word} {Word} {Word} {Word}",
    "{WORD}",
    "{WORD} {WORD} {WORD}",
    "{I}",
    "{full_name}",
    "{initialled}",
    "{Word} {short} {Word}",
    "{Word} {particle} {Word}",
    "{Word} {particle} {Word}, {house}",
    "{house} {short} {house}",
)

# Context words that precede a phone number, birth date or name.
CONTEXT_CUES = {
    "call": ("call", "phone", "Phone:", "Tel.", "tel:", "fax", "mobile", "telefone"),
    "born": (
        "born",
        "born on",
        "DOB:",
        "of birth:",
        "nascido em",
        "geboren am",
        "né le",
    ),
    "title": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Sr.",
        "Sra.",
        "Mr",
        "Herr",
        "Frau",
        "Mme",
    ),
    "greeting": ("name is", "Name:", "Dear", "signed by", "Regards,", "nome é"),
}

# Lowercase particles that appear in person and street names.
_PARTICLES = (
    "da",
    "de",
    "do",
    "das",
    "dos",
    "e",
    "y",
    "del",
    "de la",
    "de los",
    "di",
    "della",
    "du",
    "des",
    "van",
    "van der",
    "van den",
    "von",
    "bin",
)
PARTICLES = frozenset(" ".join(_PARTICLES).split())

# Candidate values for each template placeholder.
_PLACEHOLDER_VALUES = CONTEXT_CUES | {
    "zone": ("com", "org", "net", "de", "com.br"),
    "user": (
        "{word}",
        "{word}.{word}",
        "{word}.##",
        "{word}_{word}##",
        "{word}+{word}",
    ),
    "date": ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##", "# {Word} 19##"),
    "house": ("#", "##", "###", "####"),
    "street": ("Street", "Avenue", "Road", "Lane", "Drive"),
    "rua": ("Rua", "Avenida", "Calle", "Rue"),
    "particle": _PARTICLES,
    "short": (
        "a",
        "at",
        "in",
        "is",
        "on",
        "to",
        "and",
        "for",
        "in the",
        "em",
        "und",
        "et",
    ),
    "full_name": (
        "{WORD} {WORD}",
        "{WORD} {WORD} {WORD} {WORD}",
        "{Word} {Word} {particle} {Word}",
        "{Word} {particle} {Word} {Word}",
        "{Word} {Word} {particle} {Word} {particle} {Word}",
        "{Word} {I}'{Word}",
        "{Word} d'{Word}",
    ),
    "initialled": (
        "{Word} {I}. {Word}",
        "{I}. {Word}",
        "{I}. {I}. {Word}",
        "{Word} {I} {Word}",
    ),
}

_ENDINGS = (
    "",
    ".",
    ". {Word} {word}",
    ", {word}",
    "!",
    " {short} {Word}",
    *[" {word} {word}"] * 4,
)

_FILLER_WORDS = "the of and to in a for with that this text page report note".split()


def generate_examples(words: Sequence[str], count: int, seed: int) -> Iterator[Example]:
    """Generate labeled passages from ``words``, about half with PII and half hard negatives."""
    rng = Random(seed)
    words = [*words, *_FILLER_WORDS]
    for i in range(count):
        kind = PII_KINDS[i // 2 % len(PII_KINDS)] if i % 2 else None
        value = _fill_template(
            rng.choice(_PII_TEMPLATES[kind] if kind else _NEGATIVE_TEMPLATES),
            rng,
            words,
        )
        if kind is None and (is_card_number(value) or is_valid_cpf(value)):
            continue
        prefix = rng.choice(
            ["", "{word}. ", "{word}. {Word} ", *["{word} {word} "] * 6]
        )
        annotated = (
            _fill_template(prefix, rng, words)
            + value
            + _fill_template(rng.choice(_ENDINGS), rng, words)
        )
        spans = (
            [Span(annotated.index("["), annotated.index("]") - 1, kind, False)]
            if kind
            else []
        )
        yield re.sub(r"[][]", "", annotated), spans


def _fill_template(template: str, rng: Random, words: Sequence[str]) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        match placeholder[1]:
            case None:
                return str(rng.randrange(10))
            case "word":
                return rng.choice(words)
            case "Word":
                return (rng.choice(words) + rng.choice(words)).capitalize()
            case "WORD":
                return rng.choice(words).upper()
            case "I":
                return rng.choice(words)[0].upper()
            case "byte":
                return str(rng.randrange(rng.choice([10, 256])))
            case "hex":
                return rng.randbytes(rng.choice([4, 16, 20])).hex()
            case "cpf":
                digits = append_cpf_check_digits(rng.choices(range(10), k=9))
                return "{}{}{}.{}{}{}.{}{}{}-{}{}".format(*digits)
            case "card" | "grouped_card" as name:
                separator = rng.choice(" -") if name == "grouped_card" else ""
                prefix = _fill_template(separator.join(["####"] * 4), rng, words)[:-1]
                return next(
                    filter(is_card_number, (f"{prefix}{digit}" for digit in range(10)))
                )
            case name:
                return _fill_template(rng.choice(_PLACEHOLDER_VALUES[name]), rng, words)

    return re.sub(r"#|\{(\w+)\}", expand_placeholder, template)
