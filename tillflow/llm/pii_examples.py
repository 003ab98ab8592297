"""Synthetic training data for the span model: entities and hard negatives embedded in corpus text.

Corpora rarely have PII labels, and real PII should not be copied into a training set, so values
are generated randomly from the templates below.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import groupby

from tillflow.llm.pii_patterns import Span, luhn_remainder
from tillflow.llm.span_features import GIVEN_NAMES, MONTHS, STREETS, TITLES
from tillflow.llm.span_model import Example

# Template syntax: ‹› delimit the entity, {a|b} is a choice, # is a digit, <name> is a random value.
_ENTITY_TEMPLATES = {
    "email": (
        "{|Email: |write to |mailto:}‹<word>{|.<word>|_<word>|##|.##|+<word>}@<word>{|#}<domain>›",
        "{|Email: }‹<word>{|.<word>}{ [at] |[at]| (at) }<word>{ [dot] |[dot]| (dot) | dot |.}org›",
        "{|Email: |write to }‹<word>{||.<word>| dot <word>} {at|AT} <word> {dot|DOT} {org|com|de}›",
    ),
    "ip": (
        "{|from |host |IP: }‹<byte>.<byte>.<byte>.<byte>›",
        "{|from |IP: }‹2001:<quad>:<quad>:{<quad>:<quad>:<quad>:<quad>|:<quad>|}:<quad>›",
    ),
    "card": ("{|card |paid with |Visa: }‹<card>›",),
    "phone": (
        "{|Tel: |call }‹+{1|33|34|44|49}{ (###) ###-####| ### ### ####|-###-###-####| ## #######}›",
        "{|Phone: |call us at |fax }‹{(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##}›",
        "{Tel. |Telefon: |mobile |teléfono |phone number is }"
        "‹{0### #######|### ### ###|##########}›",
    ),
    "person": (
        "{|by |Dear |thanks, |and }‹<given> {|||<letter>. |<given> }<Word>{|||-<Word>}›",
        "{|with |Dear |said }‹<title>{|.} {||<given> |<Word> }<Word>›",
        "{Dear|Hi|Hello|thanks,|Regards,|Sincerely,|signed|Name:|name is|Author:|Liebe} ‹<name>›",
        "{by|by|by|By|written by|with|ask|Ask|contact|Contact|met|told|von|par|por} ‹<name>›",
        "‹<name>› {said|says|wrote|writes|asked|replied|lives|works|sagte|dijo}",
    ),
    "address": (
        "{|lives at |Address: |to }‹{#|##|###|####} <Word>{|| <Word>} <street>›",
        "{|Adresse: |in }‹{<Word> Straße ##|<Word> Weg #|## rue <Word>|Calle <Word> ##}›",
    ),
    "birth_date": (
        "{born |born on |DOB: |Date of birth: |geboren am |fecha de nacimiento: }‹<date>›",
    ),
    "national_id": (
        "{|SSN: |SSN |social security number |SSN is }‹###-##-####›",
        "{passport |Passport no. |passport number |DNI: |tax ID }‹{<letter>########|#########}›",
    ),
    "account": (
        "{|IBAN |IBAN: |to }‹{DE|ES|FR|GB}##{ #### #### #### #### ##| #### #### #### #### ####}›",
        "{|IBAN |IBAN: }‹{DE|ES|FR|GB}####################›",
        "{account |account number |Account no. |Konto: }‹{########|##########|############}›",
    ),
    "secret": (
        "{password|passwd|token|secret|api_key|Password}{=|: | = | is }‹<key>›",
        '{password|token|secret|api_key}{=|: | = }"‹<key>›"',
        "{|key |Bearer }‹{AKIA<capitals>|ghp_<key>|sk-<key>}›",
        "{||key }‹AKIA<capitals>›",
        "{password|passwd|pwd|token|secret|api_key|Password}{=|=|: | = }‹<phrase>{|||!}›",
        '{password|token|secret|api_key}{=|: | = }"‹<phrase>{|||!}›"',
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{on |since |updated |}<date>",
    "{version |Version |v|License, Version |CC BY-SA |BY |section |}{#|#.#|#.#.#|#.##.#}",
    "{|in |page |No. |about |Chapter |(}{#|##|###|19##|20##|#####|#,###|##.##|#.###.###}",
    "{$|€|}{#|##|###}.##{|%| kg}",
    "{|at }{##:##|##:##:##|#:## pm|#-#|##/##|19##-20##|+#|+##.#|# # ##|### ###}",
    "{|order |invoice |ISBN |item }{######|########|##########|############|978-#-###-#####-#}",
    "{|order |serial }<no card>",
    "{|<word> }<number>",
    "{|build }{9##.<byte>.<byte>.<byte>|<byte>.3##.<byte>.<byte>|<byte>.<byte>.<byte>.4##}",
    "{|commit |sha |checksum: |id=}<hex>",
    "{|the }{<word>#|<word>###|<letter>##|<letter><letter>###|##th|<word>_#|<word>-##}",
    "{@<word>|<word> @ <word>|<word>@<word>|http://<word>.org/<word>/###}",
    "{#|##|###} {<Word>|<Word> <Word>|<word> <word>}",
    "{key|token|account|call|security|password} {#|##|of ##|in 20##}",
    "{key|token|secret|password|name|thanks|dear}{|| is| of| for|,|.} <word>",
    "{|the |the |The |in |of |See }<Word> <Word>{|| <Word>| <Word> <Word>}",
    "{<word> at <word>|<word> at the <word>|the dot <word>|<word>{=|: | = }<word>}",
    "{<WORD>|<WORD> <WORD>|<WORD><WORD>|<word><Word><Word>|<Word><word><word>}",
)
_DATE_TEMPLATE = "{19##-0#-1#|0#/2#/19##|1#.0#.20##|<month> #, 19##|1# <month> 19##|<month> 2#, 20##}"
_FILLER_TEXT = (
    "The report was sent to the office, and a copy is on file. See New York or a map."
)
_POSSIBLE_PII_PATTERN = re.compile(
    "|".join(
        [r"[0-9@=]|[\[(]at[\])]", *(rf"\b{word}\b" for word in [*TITLES, *GIVEN_NAMES])]
    )
)
_PLACEHOLDER_PATTERN = re.compile(r"\{([^{}]*)\}|<([\w ]+)>|#")


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples that mix entities and hard negatives with ``excerpts`` text.

    Excerpt words that look like PII are excluded because they would be unlabelled.
    """
    rng = random.Random(seed)
    words = [
        word for text in excerpts for word in _iter_non_pii_words(text)
    ] + _FILLER_TEXT.split()

    def sample_filler() -> str:
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(5)])

    examples = []
    for _ in range(count):
        text, spans = sample_filler(), []
        for _ in range(rng.randint(1, 3)):
            if rng.random() < 0.35:
                text += _render_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                prefix, value, suffix = re.split(
                    "[‹›]", _render_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)
                )
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + suffix
            text += rng.choice([" ", " ", " ", ". ", ", ", ") "]) + sample_filler()
        examples.append(Example(text.rstrip(), spans))
    return examples


def _iter_non_pii_words(text: str) -> Iterator[str]:
    for is_capitalised, group in groupby(text.split(), lambda word: word[0].isupper()):
        words = list(group)
        if not is_capitalised or len(words) == 1:
            yield from (
                word for word in words if not _POSSIBLE_PII_PATTERN.search(word)
            )


def _render_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_card_number(remainder: int) -> str:
        payload = rng.choice("345") + random_string(string.digits, 14, 14)
        number = next(
            payload + d
            for d in string.digits
            if luhn_remainder(payload + d) == remainder
        )
        return rng.choice(["", "", " ", "-"]).join(re.findall("....", number))

    hex_digits = "0123456789abcdef"
    alphanumerics = string.ascii_letters + string.digits
    generators = {
        "word": lambda: random_string(string.ascii_lowercase, 3, 9),
        "Word": lambda: random_string(string.ascii_lowercase, 4, 9).capitalize(),
        "WORD": lambda: random_string(string.ascii_uppercase, 2, 12),
        "name": lambda: _render_template(
            "<Word> {|||<letter>. |<Word> }<Word>{|||-<Word>}", rng
        ),
        "phrase": lambda: _render_template(
            "{<word>|<Word>}{|<word>|<word>|<Word>|<word><word>}", rng
        ),
        "letter": lambda: random_string(string.ascii_uppercase, 1, 1),
        "given": lambda: rng.choice(GIVEN_NAMES),
        "title": lambda: rng.choice(TITLES),
        "street": lambda: rng.choice(STREETS),
        "month": lambda: rng.choice(MONTHS),
        "date": lambda: _render_template(_DATE_TEMPLATE, rng),
        "domain": lambda: rng.choice([".com", ".org", ".example.com", ".co.uk"]),
        "number": lambda: random_string(string.digits, 7, 12),
        "byte": lambda: str(rng.randrange(256)),
        "quad": lambda: random_string(hex_digits, 3, 4),
        "hex": lambda: random_string(hex_digits, 7, 40),
        "key": lambda: random_string(
            rng.choice([hex_digits, alphanumerics, string.ascii_letters]), 9, 41
        ),
        "capitals": lambda: random_string(
            string.ascii_uppercase + rng.choice(["", "234567"]), 16, 16
        ),
        "card": lambda: random_card_number(0),
        "no card": lambda: random_card_number(rng.randint(1, 9)),
    }

    def expand_placeholder(match: re.Match) -> str:
        if match[1] is not None:
            return _render_template(rng.choice(match[1].split("|")), rng)
        return generators[match[2]]() if match[2] else rng.choice(string.digits)

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
